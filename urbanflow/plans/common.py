"""Shared derived datasets: decoded feeds, one row per message, observations and catalogues.

Every dataset here is a lazy DataFrame built from the message tables, so the plans
that use them are one Catalyst plan each, from parquet scan to result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.geo import polyline_length_m
from urbanflow.functions.times import iso_instant
from urbanflow.operators import feeds as FD
from urbanflow.sources.messages import read_messages


def decoded(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Every input row of the feed with its document columns and rejection reason."""
    return FD.decode(feed, read_messages(spark, source_dir, feed))


def once_per_message(df: DataFrame) -> DataFrame:
    """One row per ``msg_id``.  Redeliveries are exact copies, so any copy will do."""
    return df.dropDuplicates(["msg_id"])


def every_valid_message(spark: SparkSession, source_dir: str, feed: str, **extra: Column) -> DataFrame:
    """Valid messages of the feed, redelivered copies included, with ``extra`` columns read from the variant ``v``."""
    return FD.valid(decoded(spark, source_dir, feed)).withColumns(extra).drop("value", "v")


def valid_messages(spark: SparkSession, source_dir: str, feed: str, **extra: Column) -> DataFrame:
    """Valid messages of the feed, one per distinct ``msg_id``, with every document column.

    Copies are dropped after decoding: the shuffle then carries only the columns that
    the query goes on to use, never the raw text.
    """
    return once_per_message(every_valid_message(spark, source_dir, feed, **extra))


def newest_copy(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys`` with the values of its largest ``msg_id``.

    Each value is an aggregate of its own, so Spark drops those a query does not use
    together with everything computed for them.
    """
    return df.groupBy(*keys).agg(
        F.max("msg_id").alias("msg_id"), *[F.max_by(c, "msg_id").alias(c) for c in values])


# ---------------------------------------------------------------- stations

def station_messages(spark: SparkSession, source_dir: str, **extra: Column) -> DataFrame:
    """Valid station messages, one per msg_id, with ``instant`` parsed from ``timestamp``."""
    return valid_messages(spark, source_dir, "stations", instant=iso_instant(F.col("timestamp")), **extra)


STATION_VALUES = ["publish_time", "id", "name", "address", "status", "free_bikes", "empty_slots",
                  "latitude", "longitude", "banking", "bonus", "timestamp"]


def station_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station observations used by the station analytics.

    Valid messages with a uid and an ISO-8601 instant; among messages of one uid at
    one instant only the largest msg_id is kept.
    """
    msgs = every_valid_message(spark, source_dir, "stations", instant=iso_instant(F.col("timestamp")))
    return newest_copy(msgs.where(F.col("uid").isNotNull() & F.col("instant").isNotNull()), ["uid", "instant"],
                       STATION_VALUES)


# ---------------------------------------------------------------- traffic

def traffic_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_messages(spark, source_dir, "traffic", instant=iso_instant(F.col("modified")))


TRAFFIC_VALUES = ["publish_time", "denominacion", "modified", "estado", "utm_line", "location", "uri"]


def segment_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment readings used by the traffic analytics.

    Valid messages with an idtramo and a parseable ``modified``; among readings of one
    idtramo at one instant only the largest msg_id is kept.
    """
    msgs = every_valid_message(spark, source_dir, "traffic", instant=iso_instant(F.col("modified")))
    return newest_copy(msgs.where(F.col("idtramo").isNotNull() & F.col("instant").isNotNull()), ["idtramo", "instant"],
                       TRAFFIC_VALUES)


# ---------------------------------------------------------------- intensity

READING_VALUES = ["intensidad", "ycoord", "xcoord", "latitude", "longitude", "angulo", "uri"]


def reading_dedup_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """One reading per (punto_medida, modified); the largest msg_id gives the values."""
    msgs = every_valid_message(spark, source_dir, "intensity")
    out = msgs.groupBy("punto_medida", F.col("timestamp").alias("modified")).agg(
        *[F.max_by(c, "msg_id").alias(c) for c in READING_VALUES],
        F.max("msg_id").alias("msg_id"),
        F.count_distinct("msg_id").alias("copies"),
        F.min("publish_time").alias("first_publish"),
    )
    return out.withColumn("event_time", iso_instant(F.col("modified")))


def sensor_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings used by the intensity analytics: deduplicated, not negative, with an event time."""
    return reading_dedup_full(spark, source_dir).where(
        (F.col("intensidad") >= 0) & F.col("event_time").isNotNull() & F.col("punto_medida").isNotNull()
    )


# ---------------------------------------------------------------- racks and lanes

def rack_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_messages(spark, source_dir, "parking").select(
        "msg_id", "publish_time", "id", "plazas", "tipo",
        F.get(F.col("coordinates"), 0).alias("easting"), F.get(F.col("coordinates"), 1).alias("northing"),
        "latitude", "longitude",
    )


def lane_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid lane messages, one per msg_id, whose ``properties.id`` is a string."""
    return valid_messages(spark, source_dir, "lanes").where(F.col("lane_id").isNotNull()).select(
        "msg_id", "publish_time", "lane_id", "estado", "utm_line",
        F.col("geometry.coordinates").alias("coordinates"),
    )


def with_line_metrics(df: DataFrame, line: str = "utm_line") -> DataFrame:
    return df.withColumn("vertices", F.size(line).cast("int")).withColumn("length_m", polyline_length_m(F.col(line)))


