"""Strict decoding and the per-step views."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import messages
from urbanflow.functions import json_fields as J
from urbanflow.operators import feeds as FD
from urbanflow.plans import ingest, steps
from urbanflow.sources.messages import read_messages


def test_strict_mode_fails_on_invalid_message(spark):
    # Made-up payloads: one valid rack, one with a capacity that is not a number.
    good = '{"type":"Feature","properties":{"id":"1","plazas":"4","tipo":"A"},"geometry":{"type":"Point","coordinates":[725000.0,4370000.0]}}'
    bad = good.replace('"4"', '"n/a"')
    assert FD.decode("parking", messages(spark, [good]), strict=True).count() == 1
    with pytest.raises(Exception, match="invalid parking message"):
        FD.decode("parking", messages(spark, [good, bad]), strict=True).collect()


def test_step_views_agree_with_documents(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    verdicts = steps.record_validate(spark, src).where("valid").groupBy("feed").count().collect()
    for feed, count in map(tuple, verdicts):
        assert count == FD.documents(feed, FD.decode(feed, read_messages(spark, src, feed))).count()
    lines = steps.utm_lines(spark, src).where(F.size("utm") != F.size("lonlat"))
    assert lines.count() == 0
    codes = steps.status_code(spark, src).where(F.col("raw").rlike(r"\A[0-9]+\z") & (F.col("code") != F.col("raw").cast("bigint")))
    assert codes.count() == 0
    parsed = steps.json_decode(spark, src)
    assert parsed.where("is_object and not parsed").count() == 0


def test_axes_and_lifted_members_of_lines(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    axes, lifted = steps.axis_select(spark, src).cache(), steps.flatten_nested(spark, src).where("feed = 'lanes'").collect()
    for feed, line in (("lanes", lambda m: m["geometry"]["coordinates"]), ("traffic", lambda m: json.loads(m["coordinates"]))):
        valid = FD.valid(FD.decode(feed, read_messages(spark, src, feed))).select("msg_id", "value").collect()
        expected = {(r.msg_id, i): (p[0], p[1]) for r in valid for i, p in enumerate(line(json.loads(r.value)))}
        found = axes.where(F.col("feed") == feed).collect()
        assert expected and {(r.msg_id, r.vertex): (r.easting, r.northing) for r in found} == expected
        if feed == "lanes":
            sizes = {r.msg_id: len(line(json.loads(r.value))) for r in valid}
            assert {r.msg_id: len(json.loads(r.lifted)["coordinates"]["coordinates"]) for r in lifted} == sizes
            assert all(json.loads(r.lifted)["type"] == "LineString" for r in lifted)
    assert {r.feed for r in axes.select("feed").distinct().collect()} == {"parking", "intensity", "traffic", "lanes"}


def test_text_of_members_that_are_not_strings(spark):
    cases = {'{"a":"x"}': "x", '{"a":7}': "7", '{"a":2.0}': "2.0", '{"a":1e3}': "1e3", '{"a":1.50}': "1.50", '{"a":true}': "true", '{"a":null}': None,
             '{"b":1}': None, '{"a":{"z":1,"c":[1.0]}}': '{"z":1,"c":[1.0]}', '{"a":"first","a":"last"}': "last"}
    found = FD.parsed(messages(spark, list(cases))).select("value", J.json_text(F.col("v"), "value", "$.a")).collect()
    assert dict(map(tuple, found)) == cases


def test_snapshot_records_parse_back_to_their_elements(spark):
    elements = ["abc", "null", None, 1.5, {"z": 1, "a": "q\"uote"}, [1], True, "naïve"]
    rows = [(1, "traffic", 200, json.dumps({"resources": elements})), (2, "traffic", 200, '{"resources":[1]} <html>')]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, feed string, http_status int, body string")
    records = ingest.split_snapshots(snapshots.withColumn("fetched_at", F.current_timestamp())).orderBy("position").collect()
    assert [json.loads(r.record) for r in records] == elements
    assert {r.snapshot_id for r in records} == {1} and list(json.loads(records[4].record)) == ["z", "a"]
