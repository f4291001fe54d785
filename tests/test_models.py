"""Forecasts against simple guesses on held-out rows, and their coverage of the time to come."""

import os

import pytest
from pyspark.sql import functions as F

from urbanflow.plans import models


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("forecast", [models.station_availability_forecast, models.intensity_forecast])
def test_forecast_beats_the_last_value(spark, src, forecast):
    rows = forecast(spark, src).collect()
    known = [r for r in rows if r.actual is not None]
    error = sum((r.actual - r.predicted) ** 2 for r in known)
    assert known and error < sum((r.actual - r.last_value) ** 2 for r in known)
    # The hour after the last observed one is predicted as well.
    assert max(r.target_hour for r in rows) > max(r.target_hour for r in known)


@pytest.mark.parametrize("forecast,outcome,when", [(models.station_empty_risk, "ran_out", "target_hour"),
                                                   (models.congestion_forecast, "next_congested", "instant")])
def test_risk_beats_the_base_rate(spark, src, forecast, outcome, when):
    rows = forecast(spark, src).select(F.col(outcome).alias("y"), "score", F.col(when).alias("t")).collect()
    known = [r for r in rows if r.y is not None]
    rate = sum(r.y for r in known) / len(known)
    assert sum((r.y - r.score) ** 2 for r in known) < sum((r.y - rate) ** 2 for r in known)
    assert max(r.t for r in rows) > max(r.t for r in known)


def test_each_station_belongs_to_its_nearest_centre(spark, src):
    rows = models.station_clusters(spark, src, k=2).collect()
    centres = {(r.center_latitude, r.center_longitude) for r in rows}
    assert len(centres) == 2
    for r in rows:
        # Degrees of longitude are shorter than those of latitude, by 0.77 at this latitude.
        gap = lambda c: (r.latitude - c[0]) ** 2 + (0.77 * (r.longitude - c[1])) ** 2
        assert min(centres, key=gap) == (r.center_latitude, r.center_longitude)


@pytest.mark.parametrize("forecast, table, key", [
    (models.intensity_forecast, "intensity_hourly", "punto_medida"),
    (models.station_availability_forecast, "station_availability_hourly", "uid"),
    (models.station_empty_risk, "hourly_availability", "uid"),
])
def test_training_works_out_the_hours_once(monkeypatch, spark, forecast, table, key):
    worked_out = spark.sparkContext.accumulator(0)

    def counted(value):
        worked_out.add(1)
        return value

    # Made-up hourly values of four places over three days.
    rows = [(str(p), f"2026-03-{16 + h // 24} {h % 24:02}:00:00", float((h * (p + 3)) % 7)) for p in range(4) for h in range(72)]
    value = F.udf(counted, "double").asNondeterministic()("value")
    hours = spark.createDataFrame(rows, f"{key} string, hour string, value double").select(
        key, F.col("hour").cast("timestamp").alias("hour"), value.alias("value"))
    hours = hours.select(key, "hour", *[F.col("value").alias(c) for c in ("total", "avg_free_bikes", "min_free_bikes", "avg_empty_slots")])
    monkeypatch.setattr(models, table, lambda *_: hours)
    monkeypatch.setattr(models, "station_observations", lambda *_: spark.createDataFrame([], "status string"))
    assert forecast(spark, "").count() > 0
    assert worked_out.value == len(rows)
