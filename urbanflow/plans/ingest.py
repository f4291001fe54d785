"""Ingestion views: dead letters, dedup, exports, snapshots, state codes, schema drift, times, vertices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions import json_fields as J
from urbanflow.functions.codes import state_code
from urbanflow.functions.times import iso_instant, offset_minutes, seconds_between, utc_hour
from urbanflow.functions.utm import utm_to_latlon
from urbanflow.operators import feeds as FD
from urbanflow.operators.quantiles import exact_median
from urbanflow.plans.common import decoded, once_per_message, valid_messages
from urbanflow.session import work_dir
from urbanflow.sources.messages import FEEDS, read_messages, read_table


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def all_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every input row of the five feeds with its feed name."""
    return _union([read_messages(spark, source_dir, f).select(F.lit(f).alias("feed"), "*") for f in FEEDS])


# Reference answer of the dedup, in SQL over the five message tables.
MESSAGE_DEDUP_SQL = """
SELECT feed, msg_id, any_value(publish_time) AS publish_time, any_value(value) AS value
FROM (
  SELECT 'stations' AS feed, * FROM station_msgs
  UNION ALL SELECT 'traffic', * FROM traffic_msgs
  UNION ALL SELECT 'parking', * FROM parking_msgs
  UNION ALL SELECT 'intensity', * FROM intensity_msgs
  UNION ALL SELECT 'lanes', * FROM lane_msgs
) GROUP BY feed, msg_id
"""


def message_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (feed, msg_id): broker redeliveries dropped, distinct messages all kept."""
    return all_messages(spark, source_dir).dropDuplicates(["feed", "msg_id"])


def rejected_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dead-letter table: every message that fails its feed's validation, with its raw payload."""
    rows = _union([FD.rejected(f, decoded(spark, source_dir, f)) for f in FEEDS])
    return rows.groupBy("feed", "msg_id").agg(
        F.first("publish_time").alias("publish_time"),
        F.count(F.lit(1)).alias("deliveries"),
        F.first("value").alias("value"),
        F.first("reason").alias("reason"),
    )


def feed_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: input rows, documents produced and rows rejected (batch run of the five jobs)."""
    parts = []
    for f in FEEDS:
        d = decoded(spark, source_dir, f)
        parts.append(
            d.agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("reason").isNull()).alias("documents"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            ).select(F.lit(f).alias("feed"), "messages", "documents", "rejected")
        )
    return _union(parts)


# Where each feed's snapshot keeps its record array.
SNAPSHOT_ARRAYS = {
    "stations": "struct<network: struct<stations: array<string>>>",
    "traffic": "struct<resources: array<string>>",
    "intensity": "struct<resources: array<string>>",
    "parking": "struct<features: array<string>>",
    "lanes": "struct<features: array<string>>",
}
_SNAPSHOT_FIELDS = {"stations": ["network", "stations"], "traffic": ["resources"], "intensity": ["resources"],
                    "parking": ["features"], "lanes": ["features"]}


def _record_text(text: Column, value: Column) -> Column:
    """JSON text of an array element: ``text`` keeps the member order but lacks the quotes of strings and nulls."""
    return F.when(F.schema_of_variant(value) == "STRING", F.to_json(value)).otherwise(F.coalesce(text, F.lit("null")))


def snapshot_records(snapshots: DataFrame) -> Column:
    """The feed's record array of a usable snapshot (status 200, JSON object holding it), else null.

    Each element is kept as compact JSON text in its original member order.
    """
    expr = None
    for feed, schema in SNAPSHOT_ARRAYS.items():
        texts = F.from_json(F.col("body"), schema)
        for name in _SNAPSHOT_FIELDS[feed]:
            texts = texts[name]
        values = J.field(J.parse("body"), ".".join(["$", *_SNAPSHOT_FIELDS[feed]]), "array<variant>")
        arr = F.when(texts.isNotNull() & values.isNotNull(), F.zip_with(texts, values, _record_text))
        cond = (F.col("feed") == feed) & (F.col("http_status") == 200)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def split_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per record of each usable snapshot: snapshot_id, feed, fetched_at, position, record."""
    with_arr = snapshots.select("snapshot_id", "feed", "fetched_at", F.explode(F.array(snapshot_records(snapshots))).alias("_a"))
    return with_arr.select(
        "snapshot_id", "feed", "fetched_at", F.posexplode("_a").alias("position", "record")
    ).withColumn("position", F.col("position").cast("int"))


def snapshot_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_snapshots(read_table(spark, source_dir, "feed_snapshots"))


# Reference answer of the state-code table, in SQL over the raw traffic and lane messages.
STATE_CODES_SQL = """
WITH msgs AS (
  SELECT DISTINCT msg_id, value, '$.estado' AS path FROM traffic_msgs
  UNION ALL
  SELECT DISTINCT msg_id, value, '$.properties.estado' AS path FROM lane_msgs
), raw AS (
  SELECT json_extract_string(value, path) AS raw, json_type(value, path) AS kind
  FROM msgs
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT raw,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') OR kind = 'VARCHAR' AND regexp_full_match(raw, '[0-9]+')
            THEN CAST(raw AS BIGINT) ELSE 0 END AS code,
       count(*) AS messages
FROM raw WHERE raw IS NOT NULL
GROUP BY ALL
"""


def state_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw state text of the traffic and lane feeds with the code the document jobs give it.

    The number -1 gives -1 and the text "-1" gives 0, so one raw text can have two codes.
    """
    parts = []
    for feed, path in (("traffic", "$.estado"), ("lanes", "$.properties.estado")):
        m = FD.parsed(read_messages(spark, source_dir, feed))
        raw = J.json_text(F.col("v"), "value", path)
        code = state_code(raw, J.json_type(F.col("v"), path))
        parts.append(once_per_message(m.select("msg_id", raw.alias("raw"), code.alias("code"))).drop("msg_id"))
    return _union(parts).where(F.col("raw").isNotNull()).groupBy("raw", "code").agg(F.count(F.lit(1)).alias("messages"))


# Key paths each feed's declared message schema knows.
KNOWN_PATHS = {
    "stations": ["empty_slots", "free_bikes", "id", "name", "timestamp", "latitude", "longitude", "extra",
                 "extra.address", "extra.banking", "extra.bonus", "extra.last_update", "extra.slots",
                 "extra.status", "extra.uid"],
    "traffic": ["idtramo", "denominacion", "modified", "estado", "coordinates", "uri"],
    "parking": ["type", "properties", "properties.id", "properties.plazas", "properties.tipo", "geometry",
                "geometry.type", "geometry.coordinates"],
    "intensity": ["modified", "intensidad", "punto_medida", "angulo", "ycoord", "xcoord", "uri"],
    "lanes": ["type", "properties", "properties.estado", "geometry", "geometry.type", "geometry.coordinates"],
}


def key_paths(messages: DataFrame) -> DataFrame:
    """(feed, msg_id, publish_time, path) for every object member path, not descending into arrays.

    Nesting is walked one level per step; each level is checkpointed, and the walk
    stops at the first level with no objects left.
    """
    work_dir(messages.sparkSession)
    level = FD.parsed(messages).select(
        "feed", "msg_id", "publish_time",
        F.explode(F.try_variant_get(F.col("v"), "$", "map<string,variant>")).alias("path", "val"),
    )
    out = [level.select("feed", "msg_id", "publish_time", "path")]
    while True:
        level = level.select(
            "feed", "msg_id", "publish_time", "path",
            F.try_variant_get(F.col("val"), "$", "map<string,variant>").alias("_m"),
        ).where(F.col("_m").isNotNull())
        level = level.select(
            "feed", "msg_id", "publish_time", F.col("path").alias("_p"), F.explode("_m").alias("_k", "val")
        ).select("feed", "msg_id", "publish_time", F.concat_ws(".", "_p", "_k").alias("path"), "val").checkpoint()
        if level.isEmpty():
            break
        out.append(level.select("feed", "msg_id", "publish_time", "path"))
    return _union(out)


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """JSON key paths each feed's schema does not know, with message counts and first sighting."""
    msgs = message_dedup(spark, source_dir)
    known = spark.createDataFrame(
        [(f, p) for f, ps in KNOWN_PATHS.items() for p in ps], "feed string, path string"
    )
    paths = key_paths(msgs).join(F.broadcast(known), ["feed", "path"], "left_anti")
    return paths.groupBy("feed", "path").agg(
        F.count(F.lit(1)).alias("messages"), F.min("publish_time").alias("first_seen")
    )


SOURCE_TIME_FIELD = {"stations": "timestamp", "traffic": "modified", "intensity": "timestamp"}


def _source_times_sql() -> str:
    from urbanflow.plans.intensity import SENSOR_READINGS_SQL_CTE
    from urbanflow.plans.stations import STATION_OBSERVATIONS_SQL_CTE
    from urbanflow.plans.traffic import SEGMENT_READINGS_SQL_CTE

    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})"
    return f"""
WITH texts AS (
  SELECT 'stations' AS feed, msg_id, publish_time, ts_text AS source_text
    FROM (WITH {STATION_OBSERVATIONS_SQL_CTE} SELECT * FROM valid)
  UNION ALL SELECT 'traffic', msg_id, publish_time, modified FROM (WITH {SEGMENT_READINGS_SQL_CTE} SELECT * FROM valid)
  UNION ALL SELECT 'intensity', msg_id, publish_time, modified FROM (WITH {SENSOR_READINGS_SQL_CTE} SELECT * FROM valid)
), parsed AS (
  SELECT *, regexp_full_match(source_text, '{iso}') AS ok FROM texts
)
SELECT feed, msg_id, source_text, publish_time,
       CASE WHEN ok THEN TRY_CAST(source_text AS TIMESTAMPTZ) END AS source_time,
       CASE WHEN NOT ok OR ok IS NULL THEN NULL
            WHEN source_text LIKE '%Z' THEN 0
            ELSE CAST((CASE WHEN substr(source_text, -6, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(source_text, -5, 2) AS INTEGER) * 60 + CAST(substr(source_text, -2, 2) AS INTEGER))
                      AS INTEGER) END AS offset_minutes
FROM parsed
"""


_SOURCE_TIMES_BASE_SQL = _source_times_sql()

# Reference answer of the parsed source times.
SOURCE_TIMES_SQL = f"SELECT feed, msg_id, source_text, source_time, offset_minutes FROM ({_SOURCE_TIMES_BASE_SQL})"

# Reference answer of the late messages.
LATE_MESSAGES_SQL = f"""
SELECT feed, msg_id, source_time, publish_time, lag_seconds FROM (
  SELECT *, CAST(trunc((epoch_us(publish_time) - epoch_us(source_time)) / 1000000.0) AS BIGINT) AS lag_seconds
  FROM ({_SOURCE_TIMES_BASE_SQL}) WHERE source_time IS NOT NULL
) WHERE lag_seconds > 3600
"""


def source_times_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source times with ``publish_time`` kept, for the lateness views."""
    parts = []
    for feed, col in SOURCE_TIME_FIELD.items():
        m = valid_messages(spark, source_dir, feed)
        parts.append(m.select(F.lit(feed).alias("feed"), "msg_id", "publish_time", F.col(col).alias("source_text")))
    u = _union(parts)
    return u.select(
        "feed", "msg_id", "source_text",
        iso_instant(F.col("source_text")).alias("source_time"),
        offset_minutes(F.col("source_text")).alias("offset_minutes"),
        "publish_time",
    )


def source_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source timestamp text of each valid message parsed into a UTC instant and its offset."""
    return source_times_full(spark, source_dir).drop("publish_time")


def late_messages(spark: SparkSession, source_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Messages published more than ``threshold_seconds`` after their source time."""
    t = source_times_full(spark, source_dir).where(F.col("source_time").isNotNull())
    lag = seconds_between(F.col("publish_time"), F.col("source_time")).cast("bigint")
    return t.select("feed", "msg_id", "source_time", "publish_time", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > threshold_seconds
    )


def feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly volume, rejected count and exact median source-to-broker delay per feed."""
    parts = []
    for f in FEEDS:
        d = decoded(spark, source_dir, f)
        src = SOURCE_TIME_FIELD.get(f)
        # The delay is measured on valid messages only, whose source time is parsed.
        st = F.when(F.col("reason").isNull(), iso_instant(F.col(src))) if src else F.lit(None).cast("timestamp")
        parts.append(
            once_per_message(d.select(
                F.lit(f).alias("feed"), "msg_id", utc_hour(F.col("publish_time")).alias("hour"),
                F.col("reason").isNotNull().alias("is_rejected"),
                (F.unix_micros("publish_time") - F.unix_micros(st)).alias("lag_us"),
            ))
        )
    work_dir(spark)
    # Counts and every pass of the median read these few columns, so each feed is decoded once.
    u = _union(parts).drop("msg_id").checkpoint()
    counts = u.groupBy("feed", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_rejected").alias("rejected"))
    med = exact_median(u.select("feed", "hour", "lag_us"), ["feed", "hour"], "lag_us")
    return counts.join(med, ["feed", "hour"], "left").select(
        "feed", "hour", "messages", "rejected", (F.col("median") / F.lit(1_000_000.0)).alias("median_lag_seconds"))


def utm_points(spark: SparkSession, source_dir: str, zone: int = 30, northern: bool = True) -> DataFrame:
    """Every distinct UTM point of the rack and sensor feeds, reprojected to degrees."""
    racks = valid_messages(spark, source_dir, "parking").select(
        F.get(F.col("coordinates"), 0).alias("easting"), F.get(F.col("coordinates"), 1).alias("northing")
    )
    sensors = valid_messages(spark, source_dir, "intensity").select(
        F.col("ycoord").alias("easting"), F.col("xcoord").alias("northing")
    )
    pts = racks.unionByName(sensors).distinct()
    lat, lon = utm_to_latlon(F.col("easting"), F.col("northing"), zone, northern)
    return pts.select("easting", "northing", lat.alias("latitude"), lon.alias("longitude"))


def _vertices(df: DataFrame, key_col: Column, key_name: str, zone: int, northern: bool) -> DataFrame:
    ex = df.select("msg_id", key_col.alias(key_name), F.posexplode("utm_line").alias("position", "p"))
    e, n = F.get(F.col("p"), 0), F.get(F.col("p"), 1)
    lat, lon = utm_to_latlon(e, n, zone, northern)
    return ex.select(
        "msg_id", key_name, F.col("position").cast("int"), e.alias("easting"), n.alias("northing"),
        lon.alias("longitude"), lat.alias("latitude"),
    )


def traffic_vertices(spark: SparkSession, source_dir: str, zone: int = 30, northern: bool = True) -> DataFrame:
    """Each road segment message's vertices in order, in metres and degrees."""
    return _vertices(valid_messages(spark, source_dir, "traffic"), F.col("idtramo"), "idtramo", zone, northern)


def lane_vertices(spark: SparkSession, source_dir: str, zone: int = 30, northern: bool = True) -> DataFrame:
    """Each bike-lane message's vertices in order, in metres and degrees."""
    return _vertices(valid_messages(spark, source_dir, "lanes"), F.col("lane_id"), "lane_id", zone, northern)
