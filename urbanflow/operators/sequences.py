"""Ordered-sequence operators (previous/next row, runs of equal values) that tolerate hot keys.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task, so a key
holding a third of the data would run on one core.  Here the window is partitioned
by key *and* a time bucket of the ordering column; rows at bucket edges get their
neighbour from a per-(key, bucket) summary, which is a partially aggregated
``groupBy`` and is small (one row per key and bucket).  Only those summaries are
windowed by key alone.

Keys must be non-null; callers drop rows with null keys first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.session import work_dir

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``prev`` and ``next``: structs of ``order + carry`` from the neighbouring rows of the same key.

    The result has the ``keys``, ``order`` and ``carry`` columns only.  Rows are ordered
    by ``order`` (the first column is a timestamp used for bucketing; later columns
    break ties).  ``prev`` is null on a key's first row and
    ``next`` on its last.  The bucket summaries are aggregated from the windowed rows,
    which are already partitioned by (key, bucket), so the input is shuffled once.
    """
    fields = list(dict.fromkeys(order + carry))
    columns = list(dict.fromkeys(keys + fields))
    row = F.struct(*[F.col(c) for c in fields])
    ordering = F.struct(*[F.col(c) for c in order])
    # The rows are read by the window and again by the join with the bucket
    # summaries; checkpointing them once into the shared checkpoint folder keeps the
    # upstream decode from running twice and survives the loss of an executor.
    work_dir(df.sparkSession)
    base = df.select(*columns, _bucket(F.col(order[0]), bucket_seconds).alias("_bucket")).checkpoint()
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = base.withColumns({"_lprev": F.lag(row).over(w), "_lnext": F.lead(row).over(w)})
    edges = local.groupBy(*keys, "_bucket").agg(
        F.min_by(row, ordering).alias("_first"), F.max_by(row, ordering).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    edges = edges.select(
        *keys, "_bucket", F.lag("_last").over(wb).alias("_bprev"), F.lead("_first").over(wb).alias("_bnext")
    )
    out = local.join(edges, keys + ["_bucket"], "left")
    return out.select(
        *columns,
        *(["_bucket"] if keep_bucket else []),
        F.coalesce("_lprev", "_bprev").alias("prev"),
        F.coalesce("_lnext", "_bnext").alias("next"),
    )


def with_runs(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    carry: list[str] | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Label maximal runs of consecutive rows with equal ``values`` (null equals null).

    Adds ``prev`` and ``next`` as in ``with_neighbours`` plus ``run_start``, the
    ordering struct of the run's first row, which identifies the run within its key.
    """
    carry = list(dict.fromkeys(values + (carry or [])))
    nb = with_neighbours(df, keys, order, carry, bucket_seconds, keep_bucket=True)
    same = None
    for c in values:
        eq = F.col("prev")[c].eqNullSafe(F.col(c))
        same = eq if same is None else (same & eq)
    is_start = F.col("prev").isNull() | ~same
    ordering = F.struct(*[F.col(c) for c in order])
    marked = nb.withColumn("_start", F.when(is_start, ordering))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_lstart", F.last("_start", ignorenulls=True).over(w))
    starts = marked.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_bucket_last_start"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        *keys, "_bucket", F.last("_bucket_last_start", ignorenulls=True).over(wb).alias("_carried")
    )
    out = marked.join(starts, keys + ["_bucket"], "left")
    return out.select(*dict.fromkeys(keys + order + carry), "prev", "next", F.coalesce("_lstart", "_carried").alias("run_start"))
