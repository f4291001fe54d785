"""Single steps of the feed jobs as views over whole tables.

Each view runs one transformation of the document jobs over every message of the
feeds it applies to, keyed by (feed, msg_id), so a step can be inspected or reused
on its own: the parse, the validation verdict, numeric casts, state codes,
coordinate parsing, axis choice, reprojection and shapes, and the processing clock.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions import json_fields as J
from urbanflow.operators import feeds as FD
from urbanflow.plans.common import decoded
from urbanflow.sources.messages import FEEDS, read_messages


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def json_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message parsed once: whether it is a JSON object and its top-level member names."""
    parts = []
    for f in FEEDS:
        m = read_messages(spark, source_dir, f).select(F.lit(f).alias("feed"), "msg_id", J.parse(F.col("value")).alias("v"))
        members = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
        parts.append(m.select("feed", "msg_id", F.col("v").isNotNull().alias("parsed"),
                              members.isNotNull().alias("is_object"),
                              F.array_sort(F.map_keys(members)).alias("keys")))
    return _union(parts)


def record_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every input row of every feed with its validation verdict and the first failed check."""
    return _union([
        decoded(spark, source_dir, f).select(F.lit(f).alias("feed"), "msg_id", "publish_time",
                                             F.col("reason").isNull().alias("valid"), "reason")
        for f in FEEDS
    ])


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renamed fields: the source time kept as ``timestamp`` (intensity) and the geometry type as ``geotype`` / ``type``."""
    inten = FD.valid(decoded(spark, source_dir, "intensity")).select(
        F.lit("intensity").alias("feed"), "msg_id", F.lit("modified").alias("source_field"),
        F.lit("timestamp").alias("document_field"), F.col("timestamp").alias("value"))
    park = FD.valid(decoded(spark, source_dir, "parking")).select(
        F.lit("parking").alias("feed"), "msg_id", F.lit("geometry.type").alias("source_field"),
        F.lit("geotype").alias("document_field"), F.col("geotype").alias("value"))
    lanes = FD.valid(decoded(spark, source_dir, "lanes")).select(
        F.lit("lanes").alias("feed"), "msg_id", F.lit("geometry.type").alias("source_field"),
        F.lit("type").alias("document_field"), F.col("type").alias("value"))
    return _union([inten, park, lanes])


def flatten_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested members lifted to the top level: station ``extra.*``, and ``properties.*`` and ``geometry.*`` of racks and lanes."""
    st = FD.valid(decoded(spark, source_dir, "stations")).select(
        F.lit("stations").alias("feed"), "msg_id",
        F.to_json(F.struct("address", "banking", "bonus", "status", "uid"), {"ignoreNullFields": "false"}).alias("lifted"))
    pk = FD.valid(decoded(spark, source_dir, "parking")).select(
        F.lit("parking").alias("feed"), "msg_id",
        F.to_json(F.struct("plazas", "tipo", "id", "geotype", "coordinates"), {"ignoreNullFields": "false"}).alias("lifted"))
    ln = FD.valid(decoded(spark, source_dir, "lanes")).select(
        F.lit("lanes").alias("feed"), "msg_id",
        F.to_json(F.struct("estado", "type", "coordinates"), {"ignoreNullFields": "false"}).alias("lifted"))
    return st.unionByName(pk).unionByName(ln)


def numeric_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers carried as text or JSON numbers, with the double they cast to (null when not a number)."""
    parts = []
    for feed, fields in (("parking", {"plazas": "$.properties.plazas"}),
                         ("intensity", {"intensidad": "$.intensidad", "ycoord": "$.ycoord", "xcoord": "$.xcoord"})):
        d = decoded(spark, source_dir, feed)
        for name, path in fields.items():
            parts.append(d.select(F.lit(feed).alias("feed"), "msg_id", F.lit(name).alias("field"),
                                  J.text(F.col("v"), path).alias("raw"),
                                  F.col(name).alias("value")))
    return _union(parts)


def status_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw state of each valid traffic and lane message with the integer code it is coerced to."""
    t = FD.valid(decoded(spark, source_dir, "traffic")).select(
        F.lit("traffic").alias("feed"), "msg_id", J.json_text(F.col("v"), "value", "$.estado").alias("raw"), F.col("estado").alias("code"))
    ln = FD.valid(decoded(spark, source_dir, "lanes")).select(
        F.lit("lanes").alias("feed"), "msg_id", J.json_text(F.col("v"), "value", "$.properties.estado").alias("raw"),
        F.col("estado").alias("code"))
    return t.unionByName(ln)


def coordinate_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinate text of each traffic message parsed into ordered vertices (null when it is not an array of pairs)."""
    d = decoded(spark, source_dir, "traffic")
    return d.select("msg_id", J.text(F.col("v"), "$.coordinates").alias("coordinates_text"),
                    F.col("utm_line").alias("vertices"), F.size("utm_line").alias("vertex_count"))


def axis_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Easting and northing picked per feed: ``ycoord``/``xcoord`` for sensors, array positions 0 and 1 for all others.

    Lines give one row per vertex, numbered from 0 in ``vertex``; points have vertex 0.
    """
    pk = FD.valid(decoded(spark, source_dir, "parking")).select(
        F.lit("parking").alias("feed"), "msg_id", F.get(F.col("coordinates"), 0).alias("easting"),
        F.get(F.col("coordinates"), 1).alias("northing"))
    it = FD.valid(decoded(spark, source_dir, "intensity")).select(
        F.lit("intensity").alias("feed"), "msg_id", F.col("ycoord").alias("easting"), F.col("xcoord").alias("northing"))
    points = pk.unionByName(it).withColumn("vertex", F.lit(0))
    lines = [
        FD.valid(decoded(spark, source_dir, feed)).select("msg_id", F.posexplode("utm_line").alias("vertex", "at")).select(
            F.lit(feed).alias("feed"), "msg_id", F.get("at", F.lit(0)).alias("easting"), F.get("at", F.lit(1)).alias("northing"), "vertex")
        for feed in ("traffic", "lanes")
    ]
    return _union([points, *lines])


def utm_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid traffic and lane line reprojected vertex by vertex to ``[lon, lat]``, order kept."""
    t = FD.valid(decoded(spark, source_dir, "traffic")).select(
        F.lit("traffic").alias("feed"), "msg_id", F.col("utm_line").alias("utm"), F.col("location.coordinates").alias("lonlat"))
    ln = FD.valid(decoded(spark, source_dir, "lanes")).select(
        F.lit("lanes").alias("feed"), "msg_id", F.col("utm_line").alias("utm"), F.col("geometry.coordinates").alias("lonlat"))
    return t.unionByName(ln)


def geo_point_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``"lat,lon"`` location text of every valid station, rack and sensor document."""
    return _union([
        FD.valid(decoded(spark, source_dir, f)).select(F.lit(f).alias("feed"), "msg_id", "location")
        for f in ("stations", "parking", "intensity")
    ])


def line_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``{type: 'linestring', coordinates}`` shapes of the traffic and lane documents."""
    t = FD.valid(decoded(spark, source_dir, "traffic")).select(F.lit("traffic").alias("feed"), "msg_id",
                                                               F.col("location").alias("shape"))
    ln = FD.valid(decoded(spark, source_dir, "lanes")).select(F.lit("lanes").alias("feed"), "msg_id",
                                                              F.col("coordinates").alias("shape"))
    return t.unionByName(ln)


def geometry_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lane geometry with its coordinates replaced by the reprojected vertices and its type kept."""
    return FD.valid(decoded(spark, source_dir, "lanes")).select("msg_id", "geometry", "lane_id")


def ingest_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processing time stamped on each lane document (UTC, one value per run)."""
    return FD.valid(decoded(spark, source_dir, "lanes")).select("msg_id", "timestamp")
