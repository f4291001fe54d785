"""Streams agree with the batch plans, and restarts add nothing."""

import os
import time

import pytest
from pyspark.sql import functions as F
from urbanflow.plans import ingest, intensity, stations
from urbanflow.sources.messages import FEED_TABLES, read_messages
from urbanflow.streaming import state_jobs


def _sorted(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def split_source(spark, data_dir, tmp_path_factory):
    """The sf0.001 feed tables, each written as three files of consecutive arrival.

    Each file holds a contiguous range of publish times and the files are written
    one after another, so a stream reading one file per micro-batch sees the
    messages in roughly the order the broker delivered them.
    """
    out = str(tmp_path_factory.mktemp("split"))
    src = os.path.join(data_dir, "sf0.001")
    for table in FEED_TABLES.values():
        df = spark.read.parquet(f"{src}/{table}.parquet")
        cuts = df.approxQuantile("msg_id", [1 / 3, 2 / 3], 0.0)
        bounds = [None, *cuts, None]
        for lo, hi in zip(bounds, bounds[1:]):
            part = df
            if lo is not None:
                part = part.where(F.col("msg_id") > lo)
            if hi is not None:
                part = part.where(F.col("msg_id") <= hi)
            part.coalesce(1).write.mode("append").parquet(f"{out}/{table}.parquet")
            time.sleep(1.1)
    return out


def test_keyed_state_stream_equals_batch(spark, split_source, scratch):
    streamed = state_jobs.station_latest_state(spark, split_source, root=f"{scratch}/st", max_files_per_trigger=1)
    batch = stations.station_latest_state(spark, split_source)
    assert _sorted(streamed) == _sorted(batch)
    again = state_jobs.station_latest_state(spark, split_source, root=f"{scratch}/st")
    assert _sorted(again) == _sorted(batch)


def test_hourly_stream_equals_batch(spark, split_source, scratch):
    streamed = state_jobs.intensity_hourly_stream(spark, split_source, root=f"{scratch}/h", max_files_per_trigger=1)
    batch = intensity.intensity_hourly(spark, split_source)
    key = ["punto_medida", "hour"]
    s = {tuple(r[c] for c in key): (r.readings, round(r.total, 6)) for r in streamed.collect()}
    b = {tuple(r[c] for c in key): (r.readings, round(r.total, 6)) for r in batch.collect()}
    assert s == b


def test_hourly_stream_counts_readings_that_come_days_late(spark, split_source, scratch):
    """Dates and changed values are made up for the test: a week-old batch after a recent one, then new copies of its readings."""
    rows = read_messages(spark, split_source, "intensity").orderBy("msg_id").limit(200)
    old = rows.withColumn("value", F.regexp_replace("value", "2026-03-1[0-9]", "2026-03-12"))
    recent = rows.withColumn("msg_id", F.col("msg_id") + 10**9).withColumn("value", F.regexp_replace("value", "2026-03-1[0-9]", "2026-03-20"))
    changed = old.limit(20).withColumn("msg_id", F.col("msg_id") + 2 * 10**9).withColumn(
        "value", F.regexp_replace("value", r'("intensidad": ?"?)([0-9])', "$19$2"))
    for part in (recent, old, changed):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in/{FEED_TABLES['intensity']}.parquet")
        streamed = state_jobs.intensity_hourly_stream(spark, f"{scratch}/in", root=f"{scratch}/h")
        assert _sorted(streamed.drop("avg_intensity")) == _sorted(intensity.intensity_hourly(spark, f"{scratch}/in").drop("avg_intensity"))
    assert streamed.where("hour < '2026-03-13'").count() > 0


def test_dedup_stream_equals_batch(spark, split_source, scratch):
    streamed = state_jobs.message_dedup_stream(spark, split_source, root=f"{scratch}/d")
    batch = ingest.message_dedup(spark, split_source)
    assert _sorted(streamed.select("feed", "msg_id")) == _sorted(batch.select("feed", "msg_id"))
    assert streamed.groupBy("feed", "msg_id").count().where(F.col("count") > 1).count() == 0


def test_rack_history_stream_equals_batch(spark, split_source, scratch):
    from urbanflow.plans import racks_lanes

    streamed = state_jobs.rack_history_stream(spark, split_source, root=f"{scratch}/rh", max_files_per_trigger=1)
    assert _sorted(streamed) == _sorted(racks_lanes.rack_history(spark, split_source))
