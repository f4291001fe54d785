"""Operators checked against brute force on small rows built here, odd rows included."""

import math
import random

import pytest
from pyspark.sql import functions as F

from urbanflow.functions.geo import EARTH_RADIUS_M
from urbanflow.operators.components import connected_components
from urbanflow.operators.sequences import with_neighbours, with_runs
from urbanflow.operators.spatial import (
    nearest_on_sphere, nearest_segment_planar, touching_links, within_on_sphere,
)


def _series(spark):
    import datetime as dt

    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    rows = []
    # key "hot" holds most rows; "one" a single row; ties in time broken by seq.
    for i in range(400):
        rows.append(("hot", base + dt.timedelta(seconds=rnd.randint(0, 3 * 3600)), i, rnd.choice([0, 0, 1, 2, None])))
    rows.append(("one", base, 0, 1))
    for i in range(30):
        rows.append(("b", base + dt.timedelta(seconds=37 * (i // 2)), i, i // 5))
    return spark.createDataFrame(rows, "k string, t timestamp, seq int, s int"), rows


def test_neighbours_match_sorted_order(spark):
    df, rows = _series(spark)
    got = {(r.k, r.seq): (r.prev.seq if r.prev else None, r.next.seq if r.next else None)
           for r in with_neighbours(df, ["k"], ["t", "seq"], ["s"], bucket_seconds=60).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered):
            expected[(k, r[2])] = (ordered[i - 1][2] if i else None, ordered[i + 1][2] if i + 1 < len(ordered) else None)
    assert got == expected


def test_runs_match_brute_force(spark):
    df, rows = _series(spark)
    got = {}
    for r in with_runs(df, ["k"], ["t", "seq"], ["s"], bucket_seconds=60).collect():
        got[(r.k, r.seq)] = r.run_start.seq
    expected = {}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        start = None
        for i, r in enumerate(ordered):
            if i == 0 or ordered[i - 1][3] != r[3]:
                start = r[2]
            expected[(k, r[2])] = start
    assert got == expected


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_on_sphere_matches_brute_force(spark):
    rnd = random.Random(5)
    targets = [(f"t{i:03d}", 39.4 + rnd.random() * 0.1, -0.45 + rnd.random() * 0.15) for i in range(60)]
    targets.append(("t999", targets[0][1], targets[0][2]))  # exact duplicate position: tie to smaller key
    queries = [(i, 39.4 + rnd.random() * 0.1, -0.45 + rnd.random() * 0.15) for i in range(40)]
    queries += [(100, 41.0, 2.0), (101, targets[0][1], targets[0][2])]  # far away, and on a target
    q = spark.createDataFrame(queries, "uid long, latitude double, longitude double")
    t = spark.createDataFrame(targets, "id string, latitude double, longitude double")
    got = {r.uid: (r.id, r.distance_m) for r in nearest_on_sphere(q, t, "uid", "id").collect()}
    for uid, la, lo in queries:
        best = min((_hav((la, lo), (tl, tn)), k) for k, tl, tn in targets)
        assert got[uid][0] == best[1]
        assert got[uid][1] == pytest.approx(best[0], rel=1e-9, abs=1e-6)
    empty = spark.createDataFrame([], "id string, latitude double, longitude double")
    assert all(r.id is None for r in nearest_on_sphere(q, empty, "uid", "id").collect())


def test_within_on_sphere_matches_brute_force(spark):
    rnd = random.Random(8)
    pts = [(i, 39.45 + rnd.random() * 0.02, -0.38 + rnd.random() * 0.02) for i in range(50)]
    q = spark.createDataFrame(pts[:20], "uid long, latitude double, longitude double")
    t = spark.createDataFrame([(f"r{i}", la, lo) for i, la, lo in pts[20:]], "id string, latitude double, longitude double")
    got = {(r._qk, r.id) for r in within_on_sphere(q, t, "uid", 300.0).collect()}
    expected = {(i, f"r{j}") for i, a, b in pts[:20] for j, c, d in pts[20:] if _hav((a, b), (c, d)) <= 300.0}
    assert got == expected


def _seg_dist(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / l2))
    return math.hypot(p[0] - (a[0] + t * dx), p[1] - (a[1] + t * dy))


def test_nearest_segment_matches_brute_force(spark):
    rnd = random.Random(11)
    segs = []
    for k in range(12):
        x, y = 720000 + rnd.random() * 8000, 4368000 + rnd.random() * 8000
        for _ in range(rnd.randint(1, 6)):
            nx, ny = x + rnd.uniform(-400, 400), y + rnd.uniform(-400, 400)
            segs.append((f"L{k:02d}", x, y, nx, ny))
            x, y = nx, ny
    segs.append(("L99", 700000.0, 4360000.0, 730000.0, 4390000.0))  # one very long segment
    sensors = [(f"s{i}", 720000 + rnd.random() * 9000, 4368000 + rnd.random() * 9000) for i in range(30)]
    sensors.append(("far", 600000.0, 4000000.0))
    q = spark.createDataFrame(sensors, "pm string, e double, n double")
    t = spark.createDataFrame(segs, "lane string, ax double, ay double, bx double, by double")
    got = {r.pm: (r.lane, r.distance_m) for r in nearest_segment_planar(q, t, "pm", "lane", ("e", "n")).collect()}
    for pm, e, n in sensors:
        best = min((_seg_dist((e, n), (ax, ay), (bx, by)), k) for k, ax, ay, bx, by in segs)
        assert got[pm][0] == best[1] and got[pm][1] == pytest.approx(best[0], abs=1e-6)


def test_components_match_union_find(spark):
    rnd = random.Random(2)
    ends = []
    for k in range(40):
        x, y = rnd.choice([0, 10, 20, 500, 1000]) + rnd.random() * 30, rnd.random() * 30
        ends.append((f"n{k:02d}", x, y))
    pts = spark.createDataFrame(ends, "k string, x double, y double")
    edges = touching_links(pts, "k", "x", "y", 5.0)
    nodes = pts.select(F.col("k").alias("node"))
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    parent = {k: k for k, _, _ in ends}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    for a, ax, ay in ends:
        for b, bx, by in ends:
            if a != b and math.hypot(ax - bx, ay - by) <= 5.0:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for k in parent:
        members.setdefault(find(k), []).append(k)
    expected = {k: min(ms) for ms in members.values() for k in ms}
    assert got == expected


def test_ends_at_one_place_need_few_links(spark):
    # A junction where 400 lanes end within a metre, and one more lane four metres off.
    rnd = random.Random(5)
    ends = [(f"n{k:03d}", 100 + rnd.random(), 100 + rnd.random()) for k in range(400)] + [("far", 104.0, 100.5)]
    links = touching_links(spark.createDataFrame(ends, "k string, x double, y double"), "k", "x", "y", 5.0)
    assert links.count() <= 410
    nodes = spark.createDataFrame([(k,) for k, _, _ in ends], "node string")
    assert {r.component for r in connected_components(nodes, links).collect()} == {"far"}


def test_chain_component_converges(spark):
    # A long chain: label propagation would need one round per link.
    nodes = spark.createDataFrame([(f"c{i:04d}",) for i in range(300)], "node string")
    edges = spark.createDataFrame([(f"c{i:04d}", f"c{i + 1:04d}") for i in range(299)], "a string, b string")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {"c0000"}


def test_exact_median_matches_brute_force(spark):
    import statistics

    from urbanflow.operators.quantiles import exact_median

    rnd = random.Random(4)
    rows = []
    for g in range(6):
        n = [1, 2, 7, 50, 301, 1000][g]
        for _ in range(n):
            rows.append((f"g{g}", rnd.choice([rnd.randint(-10**11, 10**11), rnd.randint(0, 5), 123456789])))
    rows.append(("g0", None))
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == statistics.median(vals)


def test_hot_key_is_spread_over_tasks(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    # One key holds nearly all rows over 48 hours; another key has a handful.
    rows = [("hot", base + dt.timedelta(seconds=30 * i), i) for i in range(5760)]
    rows += [("cold", base + dt.timedelta(hours=i), i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int")
    out = with_neighbours(df, ["k"], ["t"], ["v"]).withColumn("_part", F.spark_partition_id())
    parts = out.where("k = 'hot'").select("_part").distinct().count()
    assert parts > 1
    wrong = out.where("k = 'hot'").where((F.col("prev.v") != F.col("v") - 1) | (F.col("next.v") != F.col("v") + 1))
    assert wrong.count() == 0
    assert out.where("prev is null").count() == 2 and out.where("next is null").count() == 2


@pytest.mark.parametrize("number", [1e18, 1e30, -1.5e22, 1.2345678901234567e-05, -3e-7, 12345678.25, 0.0, 40.5, 5e-324])
def test_point_text_of_any_number_reads_back(spark, number):
    from urbanflow.functions.geo import point_text

    row = spark.createDataFrame([(number,)], "x double").select(point_text(F.col("x"), F.lit(1.0)).alias("t")).first()
    text = row["t"].split(",")[0]
    assert float(text) == number and "E" not in text


def test_only_a_whole_json_value_is_parsed(spark):
    from urbanflow.functions import json_fields as J

    texts = ['{"a": 1}', ' {"a": [1, 2]} ', '{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', "", "{", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = rows.select("i", J.parse("t").isNotNull().alias("ok")).orderBy("i").collect()
    assert [bool(r["ok"]) for r in parsed] == [True, True] + [False] * 6


def test_utc_text_in_the_repeated_hour(spark):
    from urbanflow.functions.times import utc_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        row = spark.range(1).select(*[utc_text(F.timestamp_seconds(F.lit(s))).alias(str(s)) for s in (1792891800, 1792888200)]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert list(row) == ["2026-10-25 01:30:00", "2026-10-25 00:30:00"]


def test_a_chain_longer_than_any_fixed_number_of_rounds_is_one_component(spark):
    from urbanflow.operators.components import connected_components

    nodes = spark.range(300).withColumnRenamed("id", "node")
    edges = spark.range(299).selectExpr("id as a", "id + 1 as b")
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {0}
