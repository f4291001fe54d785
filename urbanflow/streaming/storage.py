"""Folder helpers for job outputs: existence checks, per-batch folders and keyed tables in buckets.

Paths go through Hadoop's FileSystem, so the same code works on local disk, HDFS or
an object store.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.session import run_id


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def source_tag(source_dir: str) -> str:
    """Stable folder name for job state belonging to one source folder."""
    norm = source_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode()).hexdigest()[:12]
    return f"{os.path.basename(norm) or 'source'}-{digest}"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if exists(spark, path) and child_dirs(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


@contextmanager
def worked_out(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """The rows of ``df``, worked out once into files under ``folder`` that are removed afterwards.

    A cached partition is read whole by one task, however large it is; files are read in
    splits, and hold no executor memory.
    """
    spark, path = df.sparkSession, f"{folder}/{run_id()}"
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, own = _fs(spark, path)
        fs.delete(own, True)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see it whole or not at all."""
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{os.path.dirname(path)}/_{os.path.basename(path)}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.delete(target, False)
    fs.rename(draft, target)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, target = _fs(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def by_key(*keys: str, buckets: int = 16) -> Column:
    """Bucket of a row by a hash of its key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


class BucketedTable:
    """A table kept in buckets, of which a micro-batch rewrites only those that it touches.

    Version ``N`` is what the table holds after batch ``N``: a small file that names, for each bucket, the version
    that wrote it last.  It is derived from the version before and from batch ``N`` alone, so a
    retried batch writes the same rows again.  Buckets that neither of the last two versions needs are
    removed, if this object wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, bucket: Column):
        self.spark, self.path, self.bucket = spark, path.rstrip("/"), bucket
        self._own: set[tuple[str, int]] = set()

    def buckets(self, before: int | None = None) -> dict[str, int]:
        """The version that holds each bucket, as of the newest batch or of the last one ``before``."""
        fs, folder = _fs(self.spark, f"{self.path}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        versions = [int(n.removesuffix(".json")) for n in names if not n.startswith(("_", "."))]
        versions = [v for v in versions if before is None or v < before]
        return json.loads(_read_text(self.spark, f"{self.path}/versions/{max(versions)}.json")) if versions else {}

    def _folder(self, bucket: str, version: int) -> str:
        return f"{self.path}/data/version={version}/_bucket={bucket}"

    def read(self, buckets: dict[str, int] | None = None) -> DataFrame | None:
        """The rows of the given buckets, all of the newest version by default; null if there are none."""
        buckets = self.buckets() if buckets is None else buckets
        return self.spark.read.parquet(*[self._folder(b, v) for b, v in buckets.items()]) if buckets else None

    def update(self, new: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame], version: int) -> None:
        """Write the buckets of the ``new`` rows again, as ``combine(stored rows of these buckets, new)``."""
        new = new.withColumn("_bucket", self.bucket).persist()
        try:
            touched = {r["_bucket"] for r in new.select("_bucket").distinct().collect()}
            before = self.buckets(before=version)
            stored = self.read({b: v for b, v in before.items() if b in touched})
            rows = combine(stored, new.drop("_bucket")).withColumn("_bucket", self.bucket).hint("rebalance", "_bucket")
            rows.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.path}/data/version={version}")
        finally:
            new.unpersist()
        written = {name.removeprefix("_bucket="): version for name in child_dirs(self.spark, f"{self.path}/data/version={version}")}
        after = {b: v for b, v in before.items() if b not in touched} | written
        _write_text(self.spark, f"{self.path}/versions/{version}.json", json.dumps(after))
        self._own |= written.items()
        for bucket, old in self._own - before.items() - after.items():
            fs, folder = _fs(self.spark, self._folder(bucket, old))
            fs.delete(folder, True)
        self._own &= before.items() | after.items()
