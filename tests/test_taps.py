"""Landing and console streams against the message tables."""

import os

from pyspark.sql import functions as F

from urbanflow.plans import ingest
from urbanflow.sources.messages import FEEDS, read_messages
from urbanflow.streaming import taps


def test_console_counts_every_message_each_time(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    expected = {(r["feed"], r["messages"], r["documents"]) for r in ingest.feed_counts(spark, source).collect()}
    for _ in range(2):
        assert {tuple(r) for r in taps.console_tap(spark, source, rows=2).collect()} == expected


def test_landed_messages_are_those_of_the_tables(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        landed = taps.stream_source(spark, source, f"{scratch}/landing").groupBy("feed").agg(F.count("*"), F.sum(F.hash("msg_id", "value"))).collect()
    expected = {(f, *read_messages(spark, source, f).agg(F.count("*"), F.sum(F.hash("msg_id", "value"))).first()) for f in FEEDS}
    assert {tuple(r) for r in landed} == expected
