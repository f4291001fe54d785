"""Exact nearest-neighbour and radius search on a grid, without cross joins.

Targets are hashed to grid cells; each query looks only at the cells around its
own, which is an equi-join on cell ids.  Nearest search runs over levels of growing
cell size and a query leaves as soon as its best candidate lies within the level's
cell size: every target that close is guaranteed to sit in the searched cells, so the
answer (ties included) is exact.  Queries left over go on to a coarser level; the
last level covers the whole domain.  No query is ever capped or dropped.

Great-circle search grids the points' 3-D positions on a sphere (the chord never
exceeds the arc, so a cube of side ``s`` around a query holds every target within
``s`` metres of arc).  Planar search grids UTM metres directly.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.geo import EARTH_RADIUS_M, haversine_m, planar_m, point_segment_m
from urbanflow.session import work_dir


def _xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)


def _cells(coords: list[Column], size: float) -> list[Column]:
    return [F.floor(c / F.lit(size)).cast("bigint") for c in coords]


def _neighbour_offsets(dims: int, reach: int) -> Column:
    offs = [list(o) for o in itertools.product(range(-reach, reach + 1), repeat=dims)]
    return F.array(*[F.array(*[F.lit(x).cast("bigint") for x in o]) for o in offs])


def _search_cells(df: DataFrame, cell_cols: list[str], dims: int, reach: int) -> DataFrame:
    """Explode each query into the cell ids of its neighbourhood."""
    df = df.withColumn("_off", F.explode(_neighbour_offsets(dims, reach)))
    for i, c in enumerate(cell_cols):
        df = df.withColumn(c, F.col(c) + F.get(F.col("_off"), i))
    return df.drop("_off")


def _best(cand: DataFrame) -> DataFrame:
    """Per query, the candidate of least distance, ties to the smaller target key."""
    return cand.groupBy("_qk").agg(
        F.min_by(F.struct("_d", "_tk"), F.struct("_d", "_tk")).alias("_b")
    ).select("_qk", F.col("_b._tk").alias("_tk"), F.col("_b._d").alias("_d"))


def _levels(start: float, growth: float, cover: float) -> list[float]:
    out = [start]
    if growth <= 1:
        raise ValueError("growth must be above 1")
    while out[-1] < cover:
        out.append(out[-1] * growth)
    return out


def _nearest(
    queries: DataFrame,
    targets: DataFrame,
    to_cells,
    dims: int,
    reach: int,
    dist: Column,
    levels: list[float],
) -> DataFrame:
    """Level loop shared by the nearest searches; returns (_qk, _tk, _d) for every query.

    Both sides are checkpointed once, and each level's results and leftovers are
    checkpointed too, so a level's plan never embeds the levels before it.
    """
    work_dir(queries.sparkSession)
    queries = queries.checkpoint()
    targets = targets.checkpoint()
    pending = queries
    results = []
    for i, size in enumerate(levels):
        last = i == len(levels) - 1
        t = to_cells(targets, size, True)
        q = _search_cells(to_cells(pending, size, False), [f"_c{j}" for j in range(dims)], dims, reach)
        cand = q.join(t, [f"_c{j}" for j in range(dims)]).select("_qk", "_tk", dist.alias("_d"))
        best = _best(cand)
        done = best if last else best.where(F.col("_d") <= F.lit(size))
        done = done.checkpoint()
        results.append(done)
        if last:
            break
        pending = pending.join(done.select("_qk"), "_qk", "left_anti").checkpoint()
        if pending.isEmpty():
            break
    found = results[0]
    for r in results[1:]:
        found = found.unionByName(r)
    return queries.select("_qk").join(found, "_qk", "left")


def nearest_on_sphere(
    queries: DataFrame,
    targets: DataFrame,
    query_key: str,
    target_key: str,
    query_pos: tuple[str, str] = ("latitude", "longitude"),
    target_pos: tuple[str, str] = ("latitude", "longitude"),
    start_m: float = 250.0,
    growth: float = 4.0,
) -> DataFrame:
    """For each query row, the nearest target by great-circle distance.

    Returns ``query_key``, ``target_key`` and ``distance_m`` for every query; the
    target columns are null when there are no targets.  Ties go to the smaller
    target key.
    """
    q = queries.select(F.col(query_key).alias("_qk"), F.col(query_pos[0]).alias("_qlat"), F.col(query_pos[1]).alias("_qlon"))
    t = targets.select(F.col(target_key).alias("_tk"), F.col(target_pos[0]).alias("_tlat"), F.col(target_pos[1]).alias("_tlon"))

    def to_cells(df: DataFrame, size: float, is_target: bool) -> DataFrame:
        pre = "_t" if is_target else "_q"
        xyz = _xyz(F.col(pre + "lat"), F.col(pre + "lon"))
        return df.select("*", *[c.alias(f"_c{j}") for j, c in enumerate(_cells(list(xyz), size))])

    dist = haversine_m(F.col("_qlat"), F.col("_qlon"), F.col("_tlat"), F.col("_tlon"))
    out = _nearest(q, t, to_cells, 3, 1, dist, _levels(start_m, growth, 2.0 * EARTH_RADIUS_M))
    return out.select(F.col("_qk").alias(query_key), F.col("_tk").alias(target_key), F.col("_d").alias("distance_m"))


def within_on_sphere(
    queries: DataFrame,
    targets: DataFrame,
    query_key: str,
    radius_m: float,
    query_pos: tuple[str, str] = ("latitude", "longitude"),
    target_pos: tuple[str, str] = ("latitude", "longitude"),
) -> DataFrame:
    """All (query, target) pairs within ``radius_m`` of arc: query columns ``_qk`` and every target column."""
    q = queries.select(F.col(query_key).alias("_qk"), F.col(query_pos[0]).alias("_qlat"), F.col(query_pos[1]).alias("_qlon"))
    qx = _xyz(F.col("_qlat"), F.col("_qlon"))
    q = q.select("*", *[c.alias(f"_c{j}") for j, c in enumerate(_cells(list(qx), radius_m))])
    q = _search_cells(q, ["_c0", "_c1", "_c2"], 3, 1)
    tx = _xyz(F.col(target_pos[0]), F.col(target_pos[1]))
    t = targets.select("*", *[c.alias(f"_c{j}") for j, c in enumerate(_cells(list(tx), radius_m))])
    pairs = q.join(t, ["_c0", "_c1", "_c2"])
    d = haversine_m(F.col("_qlat"), F.col("_qlon"), F.col(target_pos[0]), F.col(target_pos[1]))
    return pairs.withColumn("distance_m", d).where(F.col("distance_m") <= F.lit(radius_m)).drop("_c0", "_c1", "_c2", "_qlat", "_qlon")


def touching_links(points: DataFrame, key: str, x: str, y: str, radius_m: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the same keys as all pairs of points within ``radius_m`` would.

    Points in one cell of half that side always touch, so each is linked to the cell's
    smallest key only.  Neighbouring cells get one link if any of their points touch;
    points at the same spot are compared once.
    """
    work_dir(points.sparkSession)
    cells = _cells([F.col(x), F.col(y)], radius_m / 2)
    p = points.select(
        F.col(key).alias("b"), F.col(x).alias("_x"), F.col(y).alias("_y"), cells[0].alias("_c0"), cells[1].alias("_c1")
    ).checkpoint()
    p = p.join(p.groupBy("_c0", "_c1").agg(F.min("b").alias("a")), ["_c0", "_c1"])
    spots = p.select("a", "_x", "_y", "_c0", "_c1").distinct()
    # Each pair of cells meets once: from the one that comes first.
    ahead = [(i, j) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)]
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ahead])
    near = spots.withColumn("_o", F.explode(offsets)).select(
        F.col("a").alias("b"), F.col("_x").alias("_bx"), F.col("_y").alias("_by"),
        (F.col("_c0") + F.col("_o.i")).alias("_c0"), (F.col("_c1") + F.col("_o.j")).alias("_c1"))
    across = near.join(spots, ["_c0", "_c1"]).where(
        planar_m(F.col("_bx"), F.col("_by"), F.col("_x"), F.col("_y")) <= F.lit(radius_m))
    return p.select("a", "b").unionByName(across.select("a", "b")).where("a <> b").distinct()


def nearest_segment_planar(
    queries: DataFrame,
    segments: DataFrame,
    query_key: str,
    target_key: str,
    query_pos: tuple[str, str],
    start_m: float = 25.0,
    growth: float = 4.0,
) -> DataFrame:
    """For each query point, the nearest straight segment (``ax, ay, bx, by``) by planar distance.

    Segments are covered by the cells of points sampled along them at the level's
    cell size, so a long segment costs cells in proportion to its length; queries
    search two cells around their own, which reaches every segment within one cell
    size.  Returns ``query_key``, ``target_key``, ``distance_m`` for every query.
    """
    work_dir(queries.sparkSession)
    q = queries.select(F.col(query_key).alias("_qk"), F.col(query_pos[0]).alias("_qx"), F.col(query_pos[1]).alias("_qy")).checkpoint()
    t = segments.select(F.col(target_key).alias("_tk"), "ax", "ay", "bx", "by").checkpoint()
    extent = t.agg(
        F.max(F.greatest(F.abs("ax"), F.abs("bx"), F.abs("ay"), F.abs("by"))).alias("m")
    ).first()["m"] or 1.0
    qextent = q.agg(F.max(F.greatest(F.abs("_qx"), F.abs("_qy"))).alias("m")).first()["m"] or 1.0
    cover = 4.0 * max(extent, qextent, 1.0)

    def to_cells(df: DataFrame, size: float, is_target: bool) -> DataFrame:
        if not is_target:
            cells = _cells([F.col("_qx"), F.col("_qy")], size)
            return df.select("*", cells[0].alias("_c0"), cells[1].alias("_c1"))
        length = planar_m(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
        steps = F.greatest(F.lit(1), F.ceil(length / F.lit(size))).cast("int")
        s = df.withColumn("_n", steps).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n"))))
        frac = F.col("_i") / F.col("_n")
        px = F.col("ax") + frac * (F.col("bx") - F.col("ax"))
        py = F.col("ay") + frac * (F.col("by") - F.col("ay"))
        cells = _cells([px, py], size)
        return s.select("_tk", "ax", "ay", "bx", "by", cells[0].alias("_c0"), cells[1].alias("_c1")).distinct()

    dist = point_segment_m(F.col("_qx"), F.col("_qy"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    out = _nearest(q, t, to_cells, 2, 2, dist, _levels(start_m, growth, cover))
    return out.select(F.col("_qk").alias(query_key), F.col("_tk").alias(target_key), F.col("_d").alias("distance_m"))


