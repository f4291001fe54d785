"""Backfill of the five indexes from stored whole-feed snapshots.

The snapshot table is read as a stream.  Snapshots are split into records, each record
runs through its feed's document job, documents go to the feed's index and rejected
records to a quarantine that names snapshot and position.  The checkpoint remembers which
snapshots are done and a retried batch rewrites its own folders, so running the backfill
again adds only new snapshots.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.operators import feeds as FD
from urbanflow.plans.ingest import snapshot_records
from urbanflow.session import job_dir
from urbanflow.sources.messages import FEEDS, read_table, stream_path
from urbanflow.streaming.storage import read_parquet_or_empty, source_tag

SUMMARY_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("feed", T.StringType()), T.StructField("usable", T.BooleanType()),
    T.StructField("records", T.LongType()), T.StructField("documents", T.LongType()), T.StructField("rejected", T.LongType()),
])


def _snapshot_sink(indexes: dict[str, str], root: str, clock: _dt.datetime | None):
    """``foreachBatch`` function adding one batch of snapshots to the indexes."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id=snapshots-{batch_id}"
        now = clock or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        snapshots = batch.select("snapshot_id", "feed", "fetched_at", snapshot_records(batch).alias("records")).persist()
        try:
            for feed in FEEDS:
                messages = snapshots.where(F.col("feed") == feed).select(
                    "snapshot_id", F.lit(None).cast("long").alias("msg_id"), F.col("fetched_at").alias("publish_time"),
                    F.posexplode("records").alias("position", "value"))
                columns = FD.FEED_JOBS[feed].columns
                decoded = FD.decode(feed, messages, **({"clock": now} if feed == "lanes" else {})).select(
                    "snapshot_id", "position", "value", *columns, "reason").persist()
                doc_id = F.format_string(f"{feed}:snapshot-%d-%d", "snapshot_id", "position")
                FD.valid(decoded).select(doc_id.alias("doc_id"), *columns).write.mode("overwrite").parquet(f"{indexes[feed]}/{part}")
                decoded.where(F.col("reason").isNotNull()).select(
                    F.lit(feed).alias("feed"), "snapshot_id", "position", F.col("value").alias("record"), "reason"
                ).write.mode("overwrite").parquet(f"{root}/rejected/{feed}/{part}")
                decoded.unpersist()
            rejected = batch.sparkSession.read.parquet(*[f"{root}/rejected/{feed}/{part}" for feed in FEEDS])
            count = F.coalesce(F.size("records"), F.lit(0)).cast("long")
            failed = F.coalesce("failed", F.lit(0)).cast("long")
            snapshots.join(rejected.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("failed")), "snapshot_id", "left").select(
                "snapshot_id", "feed", F.col("records").isNotNull().alias("usable"), count.alias("records"),
                (count - failed).alias("documents"), failed.alias("rejected"),
            ).write.mode("overwrite").parquet(f"{root}/summary/{part}")
        finally:
            snapshots.unpersist()

    return sink


def backfill(
    spark: SparkSession, source_dir: str, root: str, indexes: dict[str, str] | None = None, clock: _dt.datetime | None = None,
) -> DataFrame:
    """Add the documents of all new snapshots to the indexes; return the counts of every snapshot so far.

    ``indexes`` names each feed's index folder; pass those of ``feed_jobs.feed_paths`` to
    extend the indexes of the running feed jobs.  By default they lie under ``root``.
    """
    indexes = indexes or {feed: f"{root}/index/{feed}" for feed in FEEDS}
    schema = read_table(spark, source_dir, "feed_snapshots").schema
    query = (
        spark.readStream.schema(schema).parquet(stream_path(source_dir, "feed_snapshots"))
        .select("snapshot_id", "feed", "fetched_at", "http_status", "body").dropDuplicates(["snapshot_id"])
        .writeStream.option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(_snapshot_sink(indexes, root, clock)).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_parquet_or_empty(spark, f"{root}/summary", SUMMARY_SCHEMA).select(*SUMMARY_SCHEMA.names)


def snapshot_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill indexes of their own from the snapshot table; one summary row per snapshot."""
    return backfill(spark, source_dir, job_dir(spark, "backfill", source_tag(source_dir)))
