"""Roads near lanes and stations against plain versions, on made-up lines."""

import math
import random

import pytest
from pyspark.sql import functions as F

from urbanflow.plans import road_links


def _point_piece(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    length2 = dx * dx + dy * dy
    t = 0 if not length2 else max(0, min(1, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length2))
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def _distance(a, b, c, d):
    side = lambda p, q, r: (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    if side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0:
        return 0.0
    return min(_point_piece(a, c, d), _point_piece(b, c, d), _point_piece(c, a, b), _point_piece(d, a, b))


def _lines(rng, count, steps):
    """Random walks in metres with short, long and empty steps."""
    lines = []
    for i in range(count):
        line = [(rng.uniform(0, 8000), rng.uniform(0, 8000))]
        for _ in range(rng.randrange(steps)):
            step = rng.choice([0, 20, 300, 2500])
            line.append((line[-1][0] + rng.uniform(-step, step), line[-1][1] + rng.uniform(-step, step)))
        lines.append((f"L{i}", [list(p) for p in line]))
    return lines


@pytest.mark.parametrize("radius", [50.0, 300.0])
def test_pieces_near_lines(spark, radius):
    rng = random.Random(int(radius))
    roads, lanes = _lines(rng, 25, 6), _lines(rng, 15, 8)
    table = lambda lines: road_links.line_pieces(spark.createDataFrame(lines, "id string, line array<array<double>>"), "id", "line")
    others = table(lanes).withColumnRenamed("id", "other_id")
    found = [(r["id"], r["piece"], r["other_id"]) for r in road_links.pieces_within(table(roads), others, radius).collect()]
    expected = {
        (road, i, lane) for road, line in roads for i, (a, b) in enumerate(zip(line, line[1:]))
        for lane, path in lanes for c, d in zip(path, path[1:]) if _distance(a, b, c, d) <= radius
    }
    assert set(found) == expected and len(found) == len(expected) > 0


def test_crossing_pieces_have_distance_zero(spark):
    cases = [((0, 0, 10, 10), (0, 10, 10, 0), 0.0), ((0, 0, 10, 0), (0, 3, 10, 3), 3.0), ((0, 0, 10, 0), (13, 4, 20, 4), 5.0),
             ((0, 0, 10, 0), (5, 0, 5, 9), 0.0), ((1, 1, 1, 1), (1, 1, 4, 1), 0.0), ((0, 0, 4, 0), (2, 0, 9, 0), 0.0)]
    rows = [tuple(map(float, a + b)) for a, b, _ in cases]
    found = spark.createDataFrame(rows, "a0 double, a1 double, a2 double, a3 double, b0 double, b1 double, b2 double, b3 double").select(
        road_links.piece_distance_m([F.col(f"a{i}") for i in range(4)], [F.col(f"b{i}") for i in range(4)]).alias("d")).collect()
    assert [r["d"] for r in found] == [d for *_, d in cases]


def test_hours_of_the_roads_near_each_lane(spark):
    # Made-up lengths and readings: lanes of two tiles share roads, and the hours lie months apart.
    rng = random.Random(3)
    near = [(f"L{i}", f"t{i % 2}", f"R{j}", rng.uniform(1, 90)) for i in range(6) for j in range(9) if rng.random() < 0.6]
    hourly = [(f"R{j}", f"2026-{month:02}-03 0{h}:00:00", 4, rng.randrange(5)) for j in range(8) for month in (1, 4) for h in range(3) if rng.random() < 0.5]
    expected = {}
    for lane, _, road, length in near:
        for _, hour, readings, congested in [r for r in hourly if r[0] == road]:
            n, total, jammed = expected.get((lane, hour), (0, 0, 0))
            expected[lane, hour] = n + 1, total + length, jammed + length * congested / readings
    found = road_links.lane_hours(
        spark.createDataFrame(near, "lane_id string, tile string, idtramo string, near_m double"),
        spark.createDataFrame(hourly, "idtramo string, hour string, readings bigint, congested bigint").withColumn("hour", F.col("hour").cast("timestamp")),
    ).withColumn("hour", F.col("hour").cast("string")).collect()
    assert {(r["lane_id"], r["hour"]): (r["roads"], r["road_m"], r["congested_m"]) for r in found} == {k: pytest.approx(v) for k, v in expected.items()}
    assert len(found) == len(expected)


def test_lanes_near_congested_roads(spark, data_dir):
    found = road_links.congestion_near_lanes(spark, f"{data_dir}/sf0.1").collect()
    assert found and len({(r["lane_id"], r["hour"]) for r in found}) == len(found)
    assert all(0 <= r["share"] <= 1 and r["roads"] >= 1 and r["congested_m"] <= r["road_m"] * (1 + 1e-9) for r in found)


# Made-up tables: a station, two roads (one of them near it) and their states over four hours.
def _city(monkeypatch, spark, taken):
    stations = spark.createDataFrame([(1, 39.5, -0.4), (2, 10.0, 10.0)], "uid bigint, latitude double, longitude double")
    roads = spark.createDataFrame([("a", ([[-0.4, 39.5005], [-0.4, 39.5]],)), ("b", ([[-0.5, 39.5]],))],
                                  "idtramo string, location struct<coordinates: array<array<double>>>")
    readings = [("a", f"2026-03-16 0{h}:{m}:00", 2 if m < 10 * h else 0) for h in range(4) for m in (5, 15, 25, 35)]
    readings += [("b", "2026-03-16 01:00:00", 2)]
    flows = [(1, f"2026-03-16 0{h}:00:00", n) for h, n in enumerate(taken) if n is not None]
    instant = lambda df, c: df.withColumn(c, F.col(c).cast("timestamp"))
    tables = {
        "stations_with_position": stations, "traffic_latest_state": roads,
        "segment_readings": instant(spark.createDataFrame(readings, "idtramo string, instant string, estado bigint"), "instant"),
        "station_bike_flows": instant(spark.createDataFrame(flows, "uid bigint, hour string, taken bigint"), "hour"),
    }
    for name, table in tables.items():
        monkeypatch.setattr(road_links, name, lambda *_, table=table: table)
    return road_links.station_congestion_link(spark, "").collect()


@pytest.mark.parametrize("taken, expected", [
    ([1, 2, 3, 4], (1, 4, 0.375, 2.5, 1.0)), ([4, 3, 2, 1], (1, 4, 0.375, 2.5, -1.0)), ([5, 5, 5, None], (1, 3, 0.25, 5.0, None)),
    ([None, 3, None, None], (1, 1, 0.25, 3.0, None)), ([None, None, None, None], (1, 0, None, None, None)),
])
def test_congestion_link_of_a_station(monkeypatch, spark, taken, expected):
    if taken == [None] * 4:
        taken = [None] * 4 + [7]  # only an hour without readings
    (row,) = _city(monkeypatch, spark, taken)
    assert row["uid"] == 1 and tuple(row)[1:] == pytest.approx(expected)
