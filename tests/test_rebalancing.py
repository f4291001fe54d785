"""Plans for moving bikes against plain versions of their rules, on made-up stations."""

import datetime as dt
import math
import random

import pytest

from urbanflow.functions.geo import EARTH_RADIUS_M
from urbanflow.plans import rebalancing

START = dt.datetime(2026, 3, 16, 7, 0)


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def _greedy(stations):
    """Closest pair first, ties by giving and receiving station, until one kind is used up."""
    left = {uid: surplus for uid, _, _, surplus in stations}
    place = {uid: (lat, lon) for uid, lat, lon, _ in stations}
    pairs = sorted((round(_metres(place[a], place[b]), 6), a, b) for a in left for b in left if left[a] > 0 > left[b])
    moves = {}
    for _, a, b in pairs:
        bikes = min(left[a], -left[b])
        if bikes > 0:
            moves[a, b] = bikes
            left[a] -= bikes
            left[b] += bikes
    return moves


@pytest.mark.parametrize("most_pairs", [0, 10**6])
@pytest.mark.parametrize("seed", [1, 2])
def test_moves_are_the_greedy_plan(spark, seed, most_pairs):
    rng = random.Random(seed)
    # A coarse grid makes many equal distances; two far stations are only reached in the end.
    places = [(rng.randrange(8) * 0.01, rng.randrange(8) * 0.01) for _ in range(40)] + [(60.0, 100.0), (-70.0, -170.0)]
    stations = [(uid, lat, lon, rng.randrange(-6, 7)) for uid, (lat, lon) in enumerate(places)]
    table = spark.createDataFrame(stations, "uid bigint, latitude double, longitude double, surplus bigint").repartition(3)
    found = rebalancing.plan_moves(table, most_pairs=most_pairs).collect()
    expected = _greedy(stations)
    assert sum(r["bikes"] for r in found) == sum(expected.values())
    # On the grid, distances that should be equal can differ in their last digits, so only their sum is fixed there.
    place = {uid: (lat, lon) for uid, lat, lon, _ in stations}
    assert sum(r["bikes"] * r["distance_m"] for r in found) == pytest.approx(
        sum(n * _metres(place[a], place[b]) for (a, b), n in expected.items()), rel=0.05)


def test_moves_with_ties_and_capacities(spark):
    # Stations 1 and 2 share a spot, as do 3 and 4: every distance is the same.
    rows = [(1, 0.0, 0.0, 5), (2, 0.0, 0.0, 2), (3, 0.0, 0.01, -3), (4, 0.0, 0.01, -3), (5, 0.0, 0.02, -9), (6, 0.0, 0.5, 0)]
    table = spark.createDataFrame(rows, "uid bigint, latitude double, longitude double, surplus bigint")
    found = {(r["from_uid"], r["to_uid"]): r["bikes"] for r in rebalancing.plan_moves(table).collect()}
    assert found == {(1, 3): 3, (1, 4): 2, (2, 4): 1, (2, 5): 1}


def test_moves_on_random_places_match_pair_by_pair(spark):
    rng = random.Random(5)
    stations = [(uid, rng.uniform(39.4, 39.5), rng.uniform(-0.4, -0.3), rng.choice([-4, -1, 2, 7])) for uid in range(60)]
    table = spark.createDataFrame(stations, "uid bigint, latitude double, longitude double, surplus bigint")
    for most_pairs in (0, 10**6):
        found = {(r["from_uid"], r["to_uid"]): r["bikes"] for r in rebalancing.plan_moves(table, most_pairs=most_pairs).collect()}
        assert found == _greedy(stations)


def test_no_moves_without_both_kinds(spark):
    schema = "uid bigint, latitude double, longitude double, surplus bigint"
    assert rebalancing.plan_moves(spark.createDataFrame([(1, 0.0, 0.0, 5)], schema)).count() == 0
    assert rebalancing.plan_moves(spark.createDataFrame([], schema)).count() == 0


def test_missing_bikes_of_made_up_stations(spark):
    def seen(uid, minutes, bikes, status="OPEN"):
        return uid, START + dt.timedelta(minutes=minutes), status, bikes

    rows = [
        seen(1, 0, 6), seen(1, 30, 2), seen(1, 45, 0), seen(1, 55, 0), seen(1, 65, 3),  # empty from 7:45 to 8:05
        seen(2, 0, 4), seen(2, 20, None), seen(2, 40, 1), seen(2, 50, 0, "CLOSED"), seen(2, 58, 0),  # no usable pair
        seen(1, 24 * 60, 5), seen(1, 24 * 60 + 30, 4), seen(3, 0, 9), seen(3, 59, 1),
    ]
    observations = spark.createDataFrame(rows, "uid bigint, instant timestamp, status string, free_bikes bigint")
    areas = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "uid bigint, area int")
    found = {(r["area"], r["hour_of_day"]): r for r in rebalancing.missing_bikes(observations, areas).collect()}
    first = found[0, 7]
    assert (first["stations"], first["days"], first["taken"]) == ([1, 2], 2, 7)
    # The pair that ends a day later is stocked: 22 hours and 55 minutes from the last observation of the first day.
    assert first["stocked_hours"] == pytest.approx(0.75 + 0.5 + 22 + 55 / 60) and first["empty_hours"] == pytest.approx(1 / 6)
    assert first["shortfall"] == pytest.approx(7 / first["stocked_hours"] / 6 / 2)
    assert found[0, 8]["shortfall"] is None and found[0, 8]["empty_hours"] == pytest.approx(1 / 6)
    assert found[1, 7]["taken"] == 8 and len(found) == 3


def test_sums_do_not_depend_on_the_areas(spark, data_dir):
    from pyspark.sql import functions as F

    from urbanflow.plans.common import station_observations

    observations = station_observations(spark, f"{data_dir}/sf0.01").checkpoint()
    uids = observations.select("uid").distinct()
    sums = [F.sum(c) for c in ("taken", "stocked_hours", "empty_hours")]
    totals = [rebalancing.missing_bikes(observations, uids.withColumn("area", (F.col("uid") % k).cast("int"))).agg(*sums).first() for k in (1, 3)]
    assert totals[0] == pytest.approx(totals[1])
