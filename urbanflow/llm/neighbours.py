"""Approximate nearest neighbours by inner product, with stable projections and a kd-tree.

One more coordinate makes all vectors equally long, so the largest inner product is the
smallest Euclidean distance.  Gaussian projections to a few dimensions keep distances in a
known way: the squared projected distance over the true one follows a chi-square
distribution.  The directions are made orthogonal, which only narrows it.  A kd-tree over the projections deals the vectors into cells.

Each query first finds its best distances in its own cell.  It then visits the cells that
may hold nearer vectors and checks them in order of projected distance, until a chi-square
test says that a nearer one would have been met by now with the wanted probability.

The tree's cuts come from a bounded sample; every vector is indexed.  Vectors and queries
travel in blocks of bounded size, so a crowded cell is many tasks' work.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from urbanflow.llm.common import slices, written
from urbanflow.llm.quality import chi_square_quantile

_CELL_ROWS = 8192
_QUERY_ROWS = 512
_SAMPLE_ROWS = 50_000
_CHECKED_AT_ONCE = 1024
_ROUNDING = 1e-9


@dataclass
class Projection:
    """Gaussian directions, the length all vectors are brought to, and the tree's cuts.

    Node ``i`` of the tree splits ``axes[i]`` at ``cuts[i]``; its children are ``2i + 1`` and ``2i + 2``.
    """

    directions: np.ndarray
    length: float
    axes: np.ndarray
    cuts: np.ndarray

    def project(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        missing = 0 if query else np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return vectors @ self.directions[:-1] + np.multiply.outer(np.broadcast_to(missing, len(vectors)), self.directions[-1])

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - len(self.cuts)

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper corners of every node's box; the cells come last."""
        size = self.directions.shape[1]
        low, high = [np.full(size, -np.inf)], [np.full(size, np.inf)]
        for i, (axis, cut) in enumerate(zip(self.axes, self.cuts)):
            below, above = high[i].copy(), low[i].copy()
            below[axis] = above[axis] = cut
            low += [low[i], above]
            high += [below, high[i]]
        return np.array(low), np.array(high)


def grow_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes and cuts of a complete kd-tree that halves the points on their widest axis."""
    axes, cuts, level = [], [], [points]
    for _ in range(depth):
        below = []
        for own in level:
            axis = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
            cut = float(np.median(own[:, axis])) if len(own) else 0.0
            axes.append(axis)
            cuts.append(cut)
            below += [own[own[:, axis] <= cut], own[own[:, axis] > cut]]
        level = below
    return np.array(axes, np.int64), np.array(cuts)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _celler(projection: Broadcast):
    def run(batches):
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column("vector"))
                queries = batch.column("is_query").to_numpy(zero_copy_only=False)
                points, asked = (projection.value.project(vectors, query) for query in (False, True))
                cells = projection.value.cells(points), np.where(queries, projection.value.cells(asked), -1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *map(pa.array, cells)], names=[*batch.schema.names, "cell", "query_cell"]
                )

    return run


def _nearest(query: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray, near: np.ndarray, reach: float,
             k: int, slack: float, length: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Ids and scores of the ``k`` best vectors of a cell, and the squared distance that bounds the search.

    ``near`` holds squared projected distances and ``reach`` the best bound known so far.
    Vectors are checked from the nearest projection on, while ``near <= slack * bound``.
    """
    order = np.flatnonzero(near <= slack * reach)
    order = order[np.argsort(near[order], kind="stable")]
    constant = length**2 + query @ query
    found, scores = np.zeros(0, np.int64), np.zeros(0)
    for at in range(0, len(order), _CHECKED_AT_ONCE):
        rows = order[at : at + _CHECKED_AT_ONCE]
        if near[rows[0]] > slack * reach:
            break
        # A quick product leaves out what lies beyond the bound; its rounding may depend on the row's place.
        rows = rows[constant - 2 * (vectors[rows] @ query) <= reach + _ROUNDING * constant]
        rows = rows[ids[rows] != own_id]
        found = np.concatenate([found, ids[rows]])
        scores = np.concatenate([scores, np.einsum("ij,j->i", vectors[rows], query)])
        best = np.lexsort((found, -scores))[:k]
        found, scores = found[best], scores[best]
        if len(found) == k:
            reach = min(reach, constant - 2 * scores[-1])
    return found, scores, reach


def _searcher(projection: Broadcast, k: int, slack: float):
    """Searches the vectors of each row for the queries of the same row; ``reach`` bounds what is still to be found."""

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                at = {c: batch.column(c)[row].values for c in ("ids", "vectors", "query_ids", "queries", "reaches")}
                ids, asked_ids = at["ids"].to_numpy(), at["query_ids"].to_numpy()
                vectors, queries = _matrix(at["vectors"]), _matrix(at["queries"])
                points, asked = projection.value.project(vectors, False), projection.value.project(queries, True)
                out, sizes = [], (points**2).sum(axis=1)
                for i, query in enumerate(queries):
                    near = sizes - 2 * (points @ asked[i]) + asked[i] @ asked[i]
                    found, scores, reach = _nearest(query, asked_ids[i], ids, vectors, near, at["reaches"][i].as_py(), k,
                                                    slack, projection.value.length)
                    out.append((np.full(len(found), asked_ids[i]), found, scores, np.full(len(found), reach)))
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "vec_id", "score", "reach"])

    return run


def _visitor(projection: Broadcast, slack: float):
    """Names every other cell that may hold a nearer vector than the query has found in its own.

    Goes down the tree and leaves out whole branches that lie too far away.
    """

    def run(batches):
        low, high = projection.value.boxes()
        inner = len(projection.value.cuts)
        for batch in slices(batches, _QUERY_ROWS):
            if not len(batch):
                continue
            asked = projection.value.project(_matrix(batch.column("vector")), True)
            limit = slack * batch.column("reach").to_numpy()
            row, node = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for _ in range(inner.bit_length()):
                row, node = np.concatenate([row, row]), np.concatenate([2 * node + 1, 2 * node + 2])
                gap = np.maximum(np.maximum(low[node] - asked[row], asked[row] - high[node]), 0)
                near = (gap**2).sum(axis=1) <= limit[row]
                row, node = row[near], node[near]
            other = node - inner != batch.column("query_cell").to_numpy()[row]
            row, node = row[other], node[other]
            for at in range(0, len(row), _QUERY_ROWS):
                part = batch.take(pa.array(row[at : at + _QUERY_ROWS]))
                cells = pa.array(node[at : at + _QUERY_ROWS] - inner)
                yield pa.RecordBatch.from_arrays([*part.columns, cells], names=[*part.schema.names, "cell"])

    return run


def _blocks(rows: DataFrame, size: int, **columns: str) -> DataFrame:
    """Rows of each ``cell`` gathered into arrays of about ``size``, however crowded the cell."""
    counts = rows.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = rows.join(counts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    kept = F.collect_list(F.struct(*[F.col(c).alias(name) for name, c in columns.items()]))
    packed = dealt.groupBy("cell", "part").agg(kept.alias("rows"))
    return packed.select("cell", *[F.col("rows")[name].alias(name) for name in columns])


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, dimensions: int = 16,
                             confidence: float = 0.93, seed: int = 11) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries.  Nearest
    first, ties by smaller ``vec_id``; scores are inner products in double precision.
    A true neighbour is found with a probability of about ``confidence`` or more.

    Null and zero vectors, and those with null or non-finite components, take no part, nor
    do vectors of another length than the most frequent.  Rows that repeat a ``vec_id`` are
    candidates each, but never for their own id.  Fewer than ``k`` candidates are all
    returned; no usable vector gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, longest, total = rows.agg(F.mode(F.size("vector"), True), F.max(square), F.count("*")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == size)
    length = float(np.sqrt(longest))
    directions = np.linalg.qr(np.random.default_rng(seed).normal(size=(size + 1, dimensions)))[0] * np.sqrt(size + 1)
    projection = Projection(directions, length, np.zeros(0, np.int64), np.zeros(0))
    lot = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(lot < _SAMPLE_ROWS / total).select("vector").toArrow()["vector"].combine_chunks()
    depth = max(0, int(np.ceil(np.log2(total / _CELL_ROWS))))
    if depth and len(sample):
        depth = min(depth, int(np.log2(max(len(sample) / 16, 1))))
        projection.axes, projection.cuts = grow_tree(projection.project(_matrix(sample), False), depth)
    shared = spark.sparkContext.broadcast(projection)
    slack = chi_square_quantile(confidence, directions.shape[1])

    placed = written(
        rows.mapInArrow(_celler(shared), "vec_id long, vector array<double>, is_query boolean, cell long, query_cell long"),
        "placed-vectors",
    )
    cells = written(_blocks(placed, _CELL_ROWS, ids="vec_id", vectors="vector"), "vector-cells")
    asked = placed.where("is_query").select("vec_id", "vector", "query_cell")
    packing = {"query_ids": "vec_id", "queries": "vector", "reaches": "reach"}
    found = "query_id long, vec_id long, score double, reach double"

    at_home = asked.select("vec_id", "vector", F.col("query_cell").alias("cell"), F.lit(float("inf")).alias("reach"))
    own = written(_blocks(at_home, _QUERY_ROWS, **packing).join(cells, "cell").mapInArrow(_searcher(shared, k, slack), found), "own-cells")
    reaches = own.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("reach").alias("reach"))
    asked = asked.join(reaches, "vec_id", "left").na.fill(float("inf"), ["reach"])
    visits = asked.mapInArrow(_visitor(shared, slack), "vec_id long, vector array<double>, query_cell long, reach double, cell long")
    others = _blocks(visits, _QUERY_ROWS, **packing).join(cells, "cell").mapInArrow(_searcher(shared, k, slack), found)
    best = own.union(others)
    order = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
