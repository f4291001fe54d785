import math

import pytest
from pyspark.sql import functions as F

from urbanflow.functions.utm import forward_reference, utm_line_to_lonlat, utm_to_latlon

# Check points for UTM zone 30 north (easting, northing, latitude, longitude): round degrees were
# chosen, and their metres computed with the textbook power series, not with the library's.
CHECK_POINTS = [
    (625676.3316, 4567594.86, 41.25, -1.5),
    (624819.422, 4568690.6358, 41.26, -1.51),
    (626047.1731, 4570377.5957, 41.275, -1.495),
    (565398.8296, 4261559.8932, 38.5, -2.25),
    (355350.8562, 4665136.9335, 42.125, -4.75),
    (457320.055, 4427876.9246, 40.0, -3.5),
    (459039.2165, 4430087.3614, 40.02, -3.48),
    (500000.0, 0.0, 0.0, -3.0),
    (500000.0, 4400000.0, 39.74990752, -3.0),
]


def test_check_points(spark):
    df = spark.createDataFrame(CHECK_POINTS, "e double, n double, lat double, lon double")
    lat, lon = utm_to_latlon(F.col("e"), F.col("n"))
    for r in df.select("lat", "lon", lat.alias("la"), lon.alias("lo")).collect():
        assert r.la == pytest.approx(r.lat, abs=1e-8)
        assert r.lo == pytest.approx(r.lon, abs=1e-8)


def test_central_meridian_is_exact(spark):
    df = spark.createDataFrame([(500000.0, float(n)) for n in range(0, 9_000_000, 750_000)], "e double, n double")
    lat, lon = utm_to_latlon(F.col("e"), F.col("n"))
    assert {r.lo for r in df.select(lon.alias("lo")).collect()} == {-3.0}


@pytest.mark.parametrize("zone,northern", [(30, True), (31, True), (18, False), (55, False)])
def test_round_trip_with_forward_projection(spark, zone, northern):
    lon0 = 6 * zone - 183
    pts = []
    for lat in ([5.0, 25.0, 39.5, 60.0, 79.0] if northern else [-5.0, -33.9, -60.0]):
        for dlon in (-2.9, -1.0, 0.0, 1.7, 2.9):
            e, n = forward_reference(lat, lon0 + dlon, zone)
            pts.append((e, n, lat, lon0 + dlon))
    df = spark.createDataFrame(pts, "e double, n double, lat double, lon double")
    lat, lon = utm_to_latlon(F.col("e"), F.col("n"), zone, northern)
    for r in df.select("lat", "lon", lat.alias("la"), lon.alias("lo")).collect():
        assert math.isclose(r.la, r.lat, abs_tol=1e-8)
        assert math.isclose(r.lo, r.lon, abs_tol=1e-8)


def test_line_matches_points_and_keeps_order(spark):
    line = [[e, n] for e, n, _, _ in CHECK_POINTS[:7]]
    df = spark.createDataFrame([(line,)], "line array<array<double>>")
    out = df.select(utm_line_to_lonlat(F.col("line")).alias("ll")).first().ll
    assert len(out) == 7
    for (lon, lat), (_, _, elat, elon) in zip(out, CHECK_POINTS[:7]):
        assert lat == pytest.approx(elat, abs=1e-8)
        assert lon == pytest.approx(elon, abs=1e-8)
