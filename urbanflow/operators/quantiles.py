"""Exact median by distributed rank selection, without collecting any group.

Values are 64-bit integers (for example delays in microseconds).  For every group
the two middle ranks are located by repeated bucket counting: each pass splits the
current interval of each (group, rank) into equal-width buckets, counts values per
bucket with a partially aggregated ``groupBy``, and keeps the bucket that holds the
rank.  The interval shrinks by the bucket count per pass, so 64-bit values need at
most a handful of passes; memory per task stays bounded by the bucket count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.session import work_dir

BUCKETS = 65536


def exact_median(df: DataFrame, groups: list[str], value: str, buckets: int = BUCKETS) -> DataFrame:
    """Per group, the exact median of the non-null integer ``value`` (mean of the two middle values when even).

    Returns ``groups`` and ``median`` (double); groups without values get no row.  ``df``
    is read once per pass, so give a written or checkpointed table where it is costly.
    """
    work_dir(df.sparkSession)
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("bigint").alias("_v"))
    stats = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    targets = stats.select(
        *groups, "_lo", "_hi",
        F.explode(F.array(
            F.struct(F.lit(0).alias("_t"), F.floor((F.col("_n") + 1) / 2).cast("bigint").alias("_k")),
            F.struct(F.lit(1).alias("_t"), (F.floor(F.col("_n") / 2) + 1).cast("bigint").alias("_k")),
        )).alias("_r"),
    ).select(*groups, F.col("_r._t").alias("_t"), F.col("_r._k").alias("_k"), "_lo", "_hi").checkpoint()
    while not targets.where(F.col("_lo") < F.col("_hi")).isEmpty():
        # Bucket width, at least 1, so the interval shrinks by ``buckets`` each pass.
        width = F.greatest(F.lit(1).cast("bigint"),
                           ((F.col("_hi") - F.col("_lo")) / F.lit(buckets)).cast("bigint") + 1)
        t = targets.withColumn("_w", width)
        j = vals.join(t, groups).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        counts = j.groupBy(*groups, "_t", "_k", "_lo", "_hi", "_w",
                           ((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("bigint").alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*groups, "_t").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = counts.withColumn("_cum", F.sum("_c").over(w))
        hit = cum.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        targets = hit.select(
            *groups, "_t",
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            (F.col("_lo") + F.col("_b") * F.col("_w")).alias("_lo"),
            F.least(F.col("_hi"), F.col("_lo") + (F.col("_b") + 1) * F.col("_w") - 1).alias("_hi"),
        ).checkpoint()
    # Once an interval is one value wide, that value is the rank's value.
    pairs = targets.groupBy(*groups).agg(F.sum("_lo").alias("_s"), F.count(F.lit(1)).alias("_m"))
    return pairs.select(*groups, (F.col("_s") / F.col("_m")).alias("median"))
