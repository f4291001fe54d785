"""Tables in buckets: a batch writes the buckets it touches, and replaced ones go."""

import glob

from pyspark.sql import functions as F

from urbanflow.streaming.storage import BucketedTable, by_key


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "id string, n long")


def _add(stored, new):
    rows = new if stored is None else stored.unionByName(new)
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def _held(table):
    return {r["id"]: r["n"] for r in table.read().collect()}


def test_one_key_writes_one_bucket_and_replaced_versions_go(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", by_key("id", buckets=8))
    assert table.read() is None
    table.update(_rows(spark, *[(f"k{i}", 1) for i in range(40)]), _add, 0)
    assert len(table.buckets()) == 8
    for version in (1, 2, 3):
        table.update(_rows(spark, ("k7", 1)), _add, version)
        assert len(glob.glob(f"{scratch}/t/data/version={version}/_bucket=*")) == 1
    assert _held(table) == {f"k{i}": 4 if i == 7 else 1 for i in range(40)}
    # The bucket of k7 is left in the last two versions only.
    bucket = next(b for b, v in table.buckets().items() if v == 3)
    assert sorted(glob.glob(f"{scratch}/t/data/*/_bucket={bucket}")) == [f"{scratch}/t/data/version={v}/_bucket={bucket}" for v in (2, 3)]


def test_batch_run_again_changes_nothing(spark, scratch):
    for version, rows in ((0, [("a", 1), ("b", 1)]), (1, [("a", 5)]), (1, [("a", 5)])):
        BucketedTable(spark, f"{scratch}/t", by_key("id")).update(_rows(spark, *rows), _add, version)
    table = BucketedTable(spark, f"{scratch}/t", by_key("id"))
    assert _held(table) == {"a": 6, "b": 1}
    table.update(_rows(spark), _add, 2)
    assert _held(table) == {"a": 6, "b": 1}
