"""One history of the timed feeds from live messages and backfilled snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.times import iso_instant
from urbanflow.operators import feeds as FD
from urbanflow.plans.common import valid_messages
from urbanflow.plans.ingest import SOURCE_TIME_FIELD, split_snapshots
from urbanflow.sources.messages import read_table

# What identifies an observed thing in each feed, and the value that the history keeps of it.
HISTORY_FIELDS = {"stations": ("uid", "free_bikes"), "traffic": ("idtramo", "estado"), "intensity": ("punto_medida", "intensidad")}


def _observations(feed: str, valid: DataFrame, live: bool) -> DataFrame:
    """Observations with their order of precedence: live before backfilled, then the newest."""
    entity, value = HISTORY_FIELDS[feed]
    newest = F.struct(F.lit(live).alias("live"), F.col("msg_id").alias("number"), (F.lit(0) if live else F.col("position")).alias("position"))
    return valid.select(
        F.lit(feed).alias("feed"), F.col(entity).cast("string").alias("entity"), iso_instant(F.col(SOURCE_TIME_FIELD[feed])).alias("observed_at"),
        F.col(value).cast("double").alias("value"), newest.alias("precedence"),
    ).where("entity is not null and observed_at is not null")


def feed_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each observation of a station, road or sensor once, with how often it came live and in snapshots.

    The newest live message gives the value, or else the newest snapshot.  Rows without live messages are
    what the live feed missed.
    """
    snapshots = read_table(spark, source_dir, "feed_snapshots")
    parts = []
    for feed in HISTORY_FIELDS:
        records = split_snapshots(snapshots.where(F.col("feed") == feed)).select(
            F.col("snapshot_id").alias("msg_id"), F.col("fetched_at").alias("publish_time"), "position", F.col("record").alias("value"))
        parts += [_observations(feed, valid_messages(spark, source_dir, feed), True), _observations(feed, FD.valid(FD.decode(feed, records)), False)]
    live = F.col("precedence.live")
    return reduce(DataFrame.unionByName, parts).groupBy("feed", "entity", "observed_at").agg(
        F.max_by(F.struct("value"), "precedence")["value"].alias("value"), F.count_if(live).alias("messages"), F.count_if(~live).alias("records"))
