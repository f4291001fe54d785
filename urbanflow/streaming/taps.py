"""Raw landing stream and a console tap, the plain source and console sinks of the feed jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.operators import feeds as FD
from urbanflow.session import job_dir, run_id
from urbanflow.sources.messages import FEEDS, stream_messages
from urbanflow.streaming.feed_jobs import FeedPaths, feed_paths, run_all_feeds
from urbanflow.streaming.storage import read_parquet_or_empty, source_tag


def stream_source(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land every message of the five feeds from their streams into one raw table, as it arrives."""
    base = root or job_dir(spark, "streams", source_tag(source_dir), "landing")
    streams = [stream_messages(spark, source_dir, f).select(F.lit(f).alias("feed"), "*") for f in FEEDS]
    q = (reduce(lambda a, b: a.unionByName(b), streams)
         .writeStream.format("parquet").partitionBy("feed")
         .option("path", f"{base}/table").option("checkpointLocation", f"{base}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    schema = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("publish_time", T.TimestampType()),
                           T.StructField("value", T.StringType()), T.StructField("feed", T.StringType())])
    return read_parquet_or_empty(spark, f"{base}/table", schema)


def console_tap(spark: SparkSession, source_dir: str, rows: int = 20) -> DataFrame:
    """Print a bounded view of each feed's documents per micro-batch; return the messages and documents of all batches."""
    counts = []
    for f in FEEDS:
        seen = {"messages": 0, "documents": 0}

        def show(batch: DataFrame, batch_id: int, feed: str = f, seen: dict = seen) -> None:
            decoded = FD.decode(feed, batch)
            found = decoded.agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("documents")).first()
            for name in seen:
                seen[name] += found[name]
            print(f"-- {feed} batch {batch_id}")
            FD.documents(feed, decoded).show(rows, truncate=80)

        # Every call reads the feed from the start, so its progress is kept apart from other calls.
        checkpoint = job_dir(spark, "console", source_tag(source_dir), f, run_id())
        q = stream_messages(spark, source_dir, f).writeStream.foreachBatch(show).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
        counts.append((f, seen["messages"], seen["documents"]))
    return spark.createDataFrame(counts, "feed string, messages bigint, documents bigint")


def index_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every feed's documents to its index table; report each index and its documents."""
    run_all_feeds(spark, source_dir, console_rows=0)
    rows = []
    for f in FEEDS:
        p: FeedPaths = feed_paths(spark, source_dir, f)
        rows.append(read_parquet_or_empty(spark, p.index, T.StructType([])).select(
            F.lit(f).alias("feed"), F.lit(p.index).alias("index_path")))
    u = reduce(lambda a, b: a.unionByName(b), rows)
    return u.groupBy("feed", "index_path").agg(F.count(F.lit(1)).alias("documents"))
