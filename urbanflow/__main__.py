"""Command line: ``python -m urbanflow JOB --source DIR [--out DIR] [--show N]``.

Runs one job over the feed tables in ``--source`` and writes its result as parquet
to ``--out``, or prints ``--show`` rows.  The job ``follow`` keeps the five indexes up
to date with arriving messages until it is stopped.  It reads the tables in ``--source`` or
subscribes to the queues in ``--queue``, and also fills the document store named by ``--store``.
Job state (checkpoints, index tables) goes under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from urbanflow.jobs import JOBS
from urbanflow.session import job_dir
from urbanflow.sources.messages import FEEDS
from urbanflow.sources.queue import subscribe
from urbanflow.streaming.document_store import DocumentStore, FileDocumentStore
from urbanflow.streaming.feed_jobs import fill_store, start_feed
from urbanflow.streaming.storage import source_tag


def named_store(name: str) -> DocumentStore:
    """The store in a folder, or what ``package.module:function`` returns."""
    module, colon, function = name.partition(":")
    if colon and "/" not in name:
        return getattr(importlib.import_module(module), function)()
    return FileDocumentStore(name)


def follow(spark: SparkSession, source_dir: str, every: str, queue: str | None = None, store: str | None = None, once: bool = False) -> None:
    """Run the five feed jobs until one of them fails or is stopped, or with ``once`` until all messages are read."""
    options = {"available_now": once, "processing_time": every}
    subscription = (lambda feed: subscribe(spark, f"{queue}/{feed}")) if queue else None
    if store:
        root = job_dir(spark, "follow", source_tag(f"{queue or source_dir} {store}"))
        queries = fill_store(spark, queue or source_dir, named_store(store), root, subscription, **options)
    else:
        queries = [start_feed(spark, queue or source_dir, feed, messages=subscription and subscription(feed), **options) for feed in FEEDS]
    if not once:
        spark.streams.awaitAnyTermination()
    for query in queries if once else []:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="urbanflow")
    ap.add_argument("job", choices=sorted([*JOBS, "follow"]))
    ap.add_argument("--source", help="folder holding the feed tables")
    ap.add_argument("--out", help="folder to write the result to, as parquet")
    ap.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    ap.add_argument("--every", default="30 seconds", help="time between micro-batches of follow")
    ap.add_argument("--queue", help="folder with a message queue per feed, for follow to subscribe to")
    ap.add_argument("--store", help="document store for follow to fill: a folder, or package.module:function that returns a client")
    ap.add_argument("--once", action="store_true", help="end follow when all present messages are read")
    args = ap.parse_args(argv)
    if not args.source and not (args.job == "follow" and args.queue):
        ap.error("name the tables with --source")
    spark = SparkSession.builder.appName(f"urbanflow-{args.job}").getOrCreate()
    if args.job == "follow":
        follow(spark, args.source, args.every, args.queue, args.store, args.once)
        return
    df = JOBS[args.job](spark, args.source)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
