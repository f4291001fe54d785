"""The joint history of live messages and snapshots, on made-up observations."""

import json

from pyspark.sql import functions as F

from tests.conftest import messages
from tests.test_feeds import INTENSITY, STATION, TRAFFIC
from urbanflow.plans.common import valid_messages
from urbanflow.plans.history import HISTORY_FIELDS, feed_history


def test_precedence_and_counts(spark, scratch):
    reading = lambda value, minute: dict(INTENSITY, intensidad=str(value), modified=f"2025-05-06T09:{minute}:00+02:00")
    live = messages(spark, [json.dumps(r) for r in (reading(1, 10), reading(2, 10), reading(3, 20), {**reading(9, 30), "modified": "soon"})])
    live.unionByName(live.limit(2)).write.parquet(f"{scratch}/intensity_msgs.parquet")
    messages(spark, [json.dumps(dict(STATION, free_bikes=None)), "junk"]).write.parquet(f"{scratch}/station_msgs.parquet")
    messages(spark, []).write.parquet(f"{scratch}/traffic_msgs.parquet")
    bodies = [
        (7, "intensity", {"resources": [reading(50, 10), reading(60, 40), reading(61, 40)]}), (8, "intensity", {"resources": [reading(70, 40)]}),
        (9, "stations", {"network": {"stations": [STATION]}}), (3, "traffic", {"resources": [TRAFFIC, dict(TRAFFIC, estado="3")]}),
    ]
    snapshots = spark.createDataFrame([(i, feed, 200, json.dumps(b)) for i, feed, b in bodies], "snapshot_id long, feed string, http_status int, body string")
    snapshots.withColumn("fetched_at", F.lit("2026-03-16 10:00:00").cast("timestamp")).write.parquet(f"{scratch}/feed_snapshots.parquet")
    found = {(r["feed"], r["entity"], r["observed_at"].minute): (r["value"], r["messages"], r["records"]) for r in feed_history(spark, scratch).collect()}
    assert found == {
        ("intensity", "44", 10): (2.0, 2, 1), ("intensity", "44", 20): (3.0, 1, 0), ("intensity", "44", 40): (70.0, 0, 3),
        ("stations", "7", 8): (None, 1, 1), ("traffic", "12", 10): (3.0, 0, 2),
    }


def test_live_messages_all_count(spark, data_dir):
    source = f"{data_dir}/odd"
    history = feed_history(spark, source).groupBy("feed").agg(F.sum("messages").alias("n")).collect()
    from urbanflow.functions.times import iso_instant
    from urbanflow.plans.ingest import SOURCE_TIME_FIELD

    for feed, n in map(tuple, history):
        timed = valid_messages(spark, source, feed).where(iso_instant(F.col(SOURCE_TIME_FIELD[feed])).isNotNull())
        assert n == timed.where(F.col(HISTORY_FIELDS[feed][0]).isNotNull()).count()
