"""Connected components of an undirected graph with alternating large-star / small-star steps.

R. Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.  Each
step is a partially aggregated ``groupBy(min)`` and a join, so no node's neighbour
list is ever collected into one task, and the number of steps grows with the log of
the graph size rather than its diameter.  Each round's edge set is checkpointed to
cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.session import work_dir


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    return sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    d = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    moved = d.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` -> ``component`` (the smallest node id of its component).

    ``nodes`` has a ``node`` column; ``edges`` has ``a`` and ``b`` node ids.  Isolated
    nodes form their own component.
    """
    work_dir(edges.sparkSession)
    e = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).where(F.col("u") != F.col("v")).distinct()
    e = e.checkpoint()
    changed = True
    while changed:
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = not nxt.exceptAll(e).isEmpty() or not e.exceptAll(nxt).isEmpty()
        e = nxt
    sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    label = sym.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("node"), F.least("m", "u").alias("component"))
    return nodes.select("node").distinct().join(label, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
