"""Message tables: one row per broker message, ``msg_id``, ``publish_time`` and ``value``.

Each feed lives in its own table.  The same reader gives a batch DataFrame for
backfills and a streaming DataFrame (a file stream over the table's folder or file)
for the continuous jobs.  ``as_messages`` shapes any other source with a ``value``
column the same way, such as ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEEDS = ("stations", "traffic", "parking", "intensity", "lanes")

# Message table of each feed.
FEED_TABLES = {
    "stations": "station_msgs",
    "traffic": "traffic_msgs",
    "parking": "parking_msgs",
    "intensity": "intensity_msgs",
    "lanes": "lane_msgs",
}

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), False),
        T.StructField("publish_time", T.TimestampType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


SCAN_PARTITIONS_CONF = "urbanflow.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal raw messages to ``urbanflow.scan.partitions`` tasks, if the session sets it.

    Decoding is CPU-bound, and a small table stored as one row group decodes on one core.
    Off by default: tables with many splits need no shuffle.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


def read_messages(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Batch read of one feed's messages with the declared message schema."""
    return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(source_dir, FEED_TABLES[feed])))


def stream_messages(
    spark: SparkSession, source_dir: str, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one feed's messages; new files in the table are picked up as they land."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source_dir, FEED_TABLES[feed]))


def as_messages(rows: DataFrame) -> DataFrame:
    """Rows of any source with a ``value`` column as messages.

    A source without ``msg_id`` gets a hash of the text, so equal texts count as one
    message redelivered; one without ``publish_time`` gets the time of arrival.
    """
    value = F.col("value").cast("string")
    msg_id = F.col("msg_id").cast("long") if "msg_id" in rows.columns else F.xxhash64(value)
    published = F.col("publish_time") if "publish_time" in rows.columns else F.current_timestamp()
    return rows.select(msg_id.alias("msg_id"), published.alias("publish_time"), value.alias("value"))


def stream_path(source_dir: str, table: str) -> str:
    """Glob naming exactly the table, so a single file and a folder of files both stream."""
    return f"{source_dir.rstrip('/')}/{{{table}.parquet}}"
