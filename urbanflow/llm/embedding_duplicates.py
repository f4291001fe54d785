"""Near duplicates among vectors, by hashing random projections to the E8 lattice.

A table projects each vector to eight dimensions (or several times eight) and takes the nearest
point of the E8 lattice as its cell.  Similar vectors lie in one cell or in cells next to each
other, so a vector is compared with those of its own cell and of the neighbouring cells nearest
to it.  Several tables with other projections make it almost sure that a similar pair meets.  All
pairs that meet are checked by their cosine.

A crowd of copies could fill whole cells.  Vectors within half the allowed angle of one centre are
all similar to each other, so such a ball is counted without comparing its members.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.common import written
from urbanflow.llm.neighbours import usable
from urbanflow.operators.components import connected_components

_NEAR_CELLS = 8
_BLOCK_ROWS = 512
_CROWD_ROWS = 256
# Unrelated vectors share about one cell in this many, per eight dimensions.
_CELLS = 1400
# How far apart a pair at the threshold lies on average in each projected dimension, in lattice units.
_SPREAD = 0.22
_PAIRS_AT_ONCE = 1 << 16


def _shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice, which lead to the neighbouring cells."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if np.signbit(s).sum() % 2 == 0]
    return np.array(whole + halves)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered point whose coordinates have an even sum."""
    rounded = np.rint(points)
    off = points - rounded
    worst = np.abs(off).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0) * (rounded.sum(axis=-1, keepdims=True) % 2)
    np.put_along_axis(rounded, worst, np.take_along_axis(rounded, worst, -1) + step, -1)
    return rounded


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each point of eight coordinates."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=-1) <= ((points - half) ** 2).sum(axis=-1)
    return np.where(nearer[..., None], whole, half)


class LatticeTables:
    """Hash tables over unit vectors: each names a vector's home cell and the neighbouring cells nearest to it."""

    def __init__(self, size: int, threshold: float, tables: int, blocks: int = 1, seed: int = 5):
        rng = np.random.default_rng(seed)
        scale = _SPREAD / math.sqrt((2 - 2 * threshold) * blocks)
        self.shape = (tables, blocks, 8)
        self.directions = rng.normal(size=(size, tables * blocks * 8)) * scale
        self.offsets = rng.uniform(0, 2, self.shape)
        self.steps = _shortest_vectors()
        # A cell's name is a sum over its coordinates, so a step to a neighbour adds a fixed number.
        self.factors = rng.integers(-(1 << 62), 1 << 62, self.shape)
        self.step_names = np.einsum("sd,tbd->tbs", (2 * self.steps).astype(np.int64), self.factors)

    def cells(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Home cells (vector, table) and near cells (vector, table, rank)."""
        points = (units @ self.directions).reshape(-1, *self.shape) + self.offsets
        lattice = nearest_lattice_point(points)
        homes = ((2 * lattice).astype(np.int64) * self.factors).sum(axis=(2, 3))
        along = ((points - lattice) @ self.steps.T).reshape(len(units), self.shape[0], -1)
        nearest = np.argpartition(-along, _NEAR_CELLS, axis=-1)[..., :_NEAR_CELLS]
        names = np.broadcast_to(self.step_names.reshape(1, self.shape[0], -1), along.shape)
        return homes, homes[..., None] + np.take_along_axis(names, nearest, -1)


def _meet(homes: np.ndarray, near: np.ndarray, other_homes: np.ndarray, other_near: np.ndarray) -> np.ndarray:
    return (homes == other_homes) | (near == other_homes[..., None]).any(-1) | (other_near == homes[..., None]).any(-1)


def tables_needed(size: int, threshold: float, blocks: int, recall: float) -> int:
    """Tables that make a pair at the threshold meet with probability ``recall``, from random pairs."""
    rng = np.random.default_rng(0)
    one, other = rng.normal(size=(2, 4000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other *= math.sqrt(1 - threshold**2) / np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    table = LatticeTables(size, threshold, 1, blocks)
    met = _meet(*table.cells(one), *table.cells(threshold * one + other)).mean()
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(1 - met, 1e-9))))


def _units(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hasher(tables: Broadcast):
    def run(batches):
        for whole in batches:
            for at in range(0, len(whole), 2048):
                batch = whole.slice(at, 2048)
                homes, near = tables.value.cells(_units(batch.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(homes)), pa.array(list(near.reshape(len(near), -1)))], names=[*batch.schema.names, "homes", "near"]
                )

    return run


def _first_meetings(tables: LatticeTables, table: int, left: tuple, right: tuple) -> np.ndarray:
    """Whether each pair, met in ``table``, has not been met and counted elsewhere.

    Both sides come as their row numbers, home cells and near cells.  If each lies in a near cell of the
    other, they meet twice in one table, and the meeting at the higher row's home counts.
    """
    (rows, homes, near), (other_rows, other_homes, other_near) = left, right
    earlier = slice(0, table)
    before = _meet(homes[:, earlier], near[:, earlier], other_homes[:, earlier], other_near[:, earlier]).any(axis=1)
    twice = (near[:, table] == other_homes[:, table, None]).any(axis=1) & (other_near[:, table] == homes[:, table, None]).any(axis=1)
    return ~before & ~(twice & (rows > other_rows))


def _smallest_reachable(rows: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each place in ``rows``, the smallest row that the links between places lead to."""
    smallest = rows.copy()
    while True:
        least = np.minimum(smallest[one], smallest[other])
        if (least == smallest[one]).all() and (least == smallest[other]).all():
            return smallest
        np.minimum.at(smallest, one, least)
        np.minimum.at(smallest, other, least)


def _linker(tables: Broadcast, threshold: float):
    """Compares two blocks of vectors per row; gives each linked vector its new links and a row it is connected to."""

    def compare(table, own, ids, vectors, other_ids, other_vectors):
        units, other_units = _units(vectors), _units(other_vectors)
        close = units @ other_units.T >= threshold - 1e-9
        if own:
            close = np.triu(close, 1)
        one, other = np.nonzero(close)
        links, other_links = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
        kept = []
        for at in range(0, len(one), _PAIRS_AT_ONCE):
            i, j = one[at : at + _PAIRS_AT_ONCE], other[at : at + _PAIRS_AT_ONCE]
            near = np.einsum("pd,pd->p", units[i], other_units[j]) >= threshold
            i, j = i[near], j[near]
            kept.append((i, j))
            sides = []
            for places, rows, of in ((i, ids, units), (j, other_ids, other_units)):
                used, back = np.unique(places, return_inverse=True)
                homes, cells = tables.value.cells(of[used]) if len(used) else (np.zeros((0, 1)), np.zeros((0, 1, 1)))
                sides.append((rows[places], homes[back], cells[back]))
            if len(i):
                new = _first_meetings(tables.value, table, *sides)
                links += np.bincount(i[new], minlength=len(ids))
                other_links += np.bincount(j[new], minlength=len(other_ids))
        i, j = (np.concatenate(side) for side in zip(*kept)) if kept else (one, other)
        rows = np.concatenate([ids, other_ids])
        roots = _smallest_reachable(rows, i, j + len(ids))
        touched = np.unique(np.concatenate([i, j + len(ids)]))
        return rows[touched], np.concatenate([links, other_links])[touched], roots[touched]

    def run(batches):
        for batch in batches:
            for k in range(len(batch)):
                at = {c: batch.column(c)[k] for c in ("table", "own", "ids", "vectors", "other_ids", "other_vectors")}
                found = compare(at["table"].as_py(), at["own"].as_py(), at["ids"].values.to_numpy(), at["vectors"].values,
                                at["other_ids"].values.to_numpy(), at["other_vectors"].values)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["row", "links", "root"])

    return run


def _balls(placed: DataFrame, threshold: float) -> DataFrame:
    """``row`` and ``ball`` of vectors in a crowd around one direction, all within half the allowed angle of it.

    Centres are the mean directions of crowded cells of the first table, where at least about half of the
    vectors agree.  A vector belongs to the largest crowd among the cells that it visits.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    first = F.col("homes")[0]
    crowded = placed.groupBy(first.alias("cell")).agg(F.count("*").alias("members")).where(F.col("members") >= _CROWD_ROWS)
    inside = placed.select(first.alias("cell"), array_to_vector(F.col("vector").cast("array<double>")).alias("features"), (1 / norm).alias("weight"))
    centres = inside.join(crowded, "cell").groupBy("cell", "members").agg(
        vector_to_array(Summarizer.mean(F.col("features"), F.col("weight"))).alias("centre"), F.avg("weight").alias("weight")
    )
    length = F.sqrt(F.aggregate("centre", F.lit(0.0), lambda total, x: total + x * x))
    centres = centres.where(length * F.col("weight") >= 0.5).select("cell", "members", F.transform("centre", lambda x: x / length).alias("centre"))
    visits = placed.select("row", "vector", norm.alias("norm"), F.explode(F.concat(F.slice("homes", 1, 1), F.slice("near", 1, _NEAR_CELLS))).alias("cell"))
    cosine = F.aggregate(F.zip_with("vector", "centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x) / F.col("norm")
    close = visits.join(centres, "cell").where(cosine >= math.cos(math.acos(threshold) / 2) + 1e-9)
    return close.groupBy("row").agg(F.max(F.struct("members", "cell"))["cell"].alias("ball"))


def _blocks(rows: DataFrame) -> DataFrame:
    """Vectors of one cell and one ball (or none) in blocks of bounded size."""
    key = ["table", "cell", "ball"]
    crowded = rows.groupBy(*key).agg(F.count("*").alias("rows")).where(F.col("rows") > _BLOCK_ROWS)
    crowded = crowded.select(*[F.col(c).alias(f"_{c}") for c in key], F.ceil(F.col("rows") / _BLOCK_ROWS).alias("parts"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    part = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1)))
    packed = rows.join(crowded, same, "left").groupBy(*key, part.alias("part")).agg(F.collect_list(F.struct("row", "vector")).alias("rows"))
    return packed.select(*key, "part", F.col("rows.row").alias("ids"), F.col("rows.vector").alias("vectors"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Two vectors link if their cosine in double precision is at
    least ``threshold``; a pair right at the threshold is found with probability ``recall``, closer ones more surely.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest ``vec_id`` that
    links lead to, and ``kept`` marks the row that has it.

    Null and zero vectors, those with null or non-finite components and those of another length than the most
    frequent one link with nothing.  Rows that repeat a ``vec_id`` are vectors of their own, and a null ``vec_id`` never
    names a component with others.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = written(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                                  F.col("embedding").alias("vector")), "vectors")
    good = rows.where(usable("vector")).select("row", "vector")
    size, total = good.agg(F.mode(F.size("vector"), True), F.count("*")).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    blocks = max(1, math.ceil(math.log(total / _CELLS) / math.log(_CELLS)))
    tables = spark.sparkContext.broadcast(LatticeTables(size, threshold, tables_needed(size, threshold, blocks, recall), blocks))

    kind = good.schema["vector"].dataType.simpleString()
    placed = written(good.where(F.size("vector") == size).mapInArrow(
        _hasher(tables), f"row long, vector {kind}, homes array<long>, near array<long>"
    ), "placed-vectors")
    balls = written(_balls(placed, threshold), "balls")
    placed = placed.join(balls, "row", "left")
    members = placed.select("row", "vector", "ball", F.posexplode("homes").alias("table", "cell"))
    visitors = placed.select("row", "vector", "ball", F.posexplode("near").alias("place", "cell")).withColumn(
        "table", F.floor(F.col("place") / _NEAR_CELLS).cast("int")).drop("place")
    cells = written(_blocks(members), "lattice-cells")
    asking = cells.withColumn("home", F.lit(True)).unionByName(_blocks(visitors).withColumn("home", F.lit(False)))
    asked = cells.select("table", "cell", *[F.col(c).alias(f"other_{c}") for c in ("ball", "part", "ids", "vectors")])
    order = lambda prefix: F.struct(F.coalesce(f"{prefix}ball", F.lit(0)), F.col(f"{prefix}ball").isNull(), F.col(f"{prefix}part"))
    one_ball = F.coalesce(F.col("ball") == F.col("other_ball"), F.lit(False))
    pairs = asking.join(asked, ["table", "cell"]).where(~one_ball & (~F.col("home") | (order("") <= order("other_"))))
    own = F.col("home") & (order("") == order("other_"))
    linked = written(pairs.select("table", own.alias("own"), "ids", "vectors", "other_ids", "other_vectors").mapInArrow(
        _linker(tables, threshold), "row long, links long, root long"
    ), "vector-links")

    sizes = balls.groupBy("ball").agg(F.min("row").alias("root"), (F.count("*") - 1).alias("links"))
    linked = linked.unionByName(balls.join(sizes, "ball").select("row", "links", "root"))
    n_links = linked.groupBy("row").agg(F.sum("links").alias("n_links"))
    edges = linked.where("row <> root").select(F.col("row").alias("a"), F.col("root").alias("b"))
    found = written(connected_components(edges.select(F.explode(F.array("a", "b")).alias("node")), edges), "vector-components")
    named = found.join(rows.select(F.col("row").alias("node"), "vec_id"), "node").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    groups = found.join(named, "component").select(F.col("node").alias("row"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("row", "vec_id").join(n_links, "row", "left").join(groups, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
