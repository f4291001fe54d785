"""Latest-value aggregation by key, as a partially aggregated ``groupBy`` (no window, no skew)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(keys: list[str], order: list[str], values: list[str]) -> Column:
    """``max_by`` of the ``values`` struct over the ``order`` struct; use inside ``agg``."""
    return F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))


def latest_rows(df: DataFrame, keys: list[str], order: list[str], values: list[str], *aggs: Column) -> DataFrame:
    """One row per key with ``values`` from its greatest ``order`` row, plus extra aggregates."""
    out = df.groupBy(*keys).agg(latest_by(keys, order, values).alias("_latest"), *aggs)
    return out.select(*keys, *[F.col("_latest")[c].alias(c) for c in values], *[c for c in out.columns if c not in keys and c != "_latest"])
