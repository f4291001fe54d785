"""Map views that combine feeds: proximity of stations, racks, sensors and lanes; grid; layer; dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.times import utc_hour
from urbanflow.operators.latest import latest_by
from urbanflow.operators.spatial import nearest_on_sphere, nearest_segment_planar, within_on_sphere
from urbanflow.plans.common import reading_dedup_full, segment_readings, sensor_readings, station_observations
from urbanflow.plans.intensity import hourly_totals, sensor_catalog
from urbanflow.plans.racks_lanes import lane_catalog_full, rack_catalog
from urbanflow.plans.stations import station_latest_state


def stations_with_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_latest_state(spark, source_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def racks_near_stations(spark: SparkSession, source_dir: str, radius_m: float = 300.0) -> DataFrame:
    """Per station: racks within ``radius_m``, their capacity, and the nearest rack at any distance."""
    stations = stations_with_position(spark, source_dir).select("uid", "latitude", "longitude")
    racks = rack_catalog(spark, source_dir).where(F.col("latitude").isNotNull()).select("id", "plazas", "latitude", "longitude")
    near = within_on_sphere(stations, racks, "uid", radius_m).groupBy(F.col("_qk").alias("uid")).agg(
        F.count(F.lit(1)).alias("racks"), F.sum("plazas").alias("plazas")
    )
    nearest = nearest_on_sphere(stations, racks, "uid", "id")
    return nearest.join(near, "uid", "left").select(
        "uid", F.coalesce("racks", F.lit(0)).cast("bigint").alias("racks"),
        F.coalesce("plazas", F.lit(0.0)).alias("plazas"),
        F.col("id").alias("nearest_rack"), F.col("distance_m").alias("nearest_m"),
    )


def nearest_station_per_rack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rack: the nearest station and its great-circle distance."""
    racks = rack_catalog(spark, source_dir).select("id", "latitude", "longitude")
    stations = stations_with_position(spark, source_dir).select("uid", "latitude", "longitude")
    with_pos = racks.where(F.col("latitude").isNotNull())
    found = nearest_on_sphere(with_pos, stations, "id", "uid")
    return racks.select("id").join(found, "id", "left").select("id", "uid", "distance_m")


def lane_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    lanes = lane_catalog_full(spark, source_dir).where(F.col("vertices") >= 2)
    seg = lanes.select("lane_id", F.posexplode(F.slice("utm_line", 1, F.size("utm_line") - 1)).alias("i", "a"), "utm_line")
    return seg.select(
        "lane_id",
        F.get(F.col("a"), 0).alias("ax"), F.get(F.col("a"), 1).alias("ay"),
        F.get(F.get(F.col("utm_line"), F.col("i") + 1), 0).alias("bx"),
        F.get(F.get(F.col("utm_line"), F.col("i") + 1), 1).alias("by"),
    )


def sensors_near_lanes(spark: SparkSession, source_dir: str, on_lane_m: float = 25.0) -> DataFrame:
    """Per measuring point: the nearest lane by planar distance to its segments, and whether it sits on it."""
    sensors = sensor_catalog(spark, source_dir).select("punto_medida", "ycoord", "xcoord")
    with_pos = sensors.where(F.col("ycoord").isNotNull() & F.col("xcoord").isNotNull())
    found = nearest_segment_planar(with_pos, lane_pieces(spark, source_dir), "punto_medida", "lane_id",
                                   ("ycoord", "xcoord"), start_m=on_lane_m)
    return sensors.select("punto_medida").join(found, "punto_medida", "left").select(
        "punto_medida", "lane_id", "distance_m",
        F.coalesce(F.col("distance_m") <= F.lit(on_lane_m), F.lit(False)).alias("on_lane"),
    )


def station_lane_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station: the lane owning the nearest lane vertex and its great-circle distance."""
    stations = stations_with_position(spark, source_dir).select("uid", "latitude", "longitude")
    pts = lane_catalog_full(spark, source_dir).select("lane_id", F.explode("coordinates").alias("p")).select(
        "lane_id", F.get(F.col("p"), 1).alias("latitude"), F.get(F.col("p"), 0).alias("longitude")
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    found = nearest_on_sphere(stations, pts, "uid", "lane_id")
    return found.select("uid", F.col("lane_id").alias("nearest_lane"), "distance_m")


def _cell(lat: str = "latitude", lon: str = "longitude", size: float = 0.005) -> list:
    return [F.floor(F.col(lat) / F.lit(size)).cast("int").alias("cell_lat"),
            F.floor(F.col(lon) / F.lit(size)).cast("int").alias("cell_lon")]


def grid_activity(spark: SparkSession, source_dir: str, cell_deg: float = 0.005) -> DataFrame:
    """Stations, racks, capacity, sensors and counted intensity per square map cell."""
    zero = F.lit(0).cast("bigint")
    st = stations_with_position(spark, source_dir).select(
        *_cell(size=cell_deg), F.lit(1).cast("bigint").alias("stations"), zero.alias("racks"),
        F.lit(0.0).alias("rack_plazas"), zero.alias("sensors"), F.lit(0.0).alias("intensity_total"))
    rk = rack_catalog(spark, source_dir).where(F.col("latitude").isNotNull()).select(
        *_cell(size=cell_deg), zero.alias("stations"), F.lit(1).cast("bigint").alias("racks"),
        F.coalesce("plazas", F.lit(0.0)).alias("rack_plazas"), zero.alias("sensors"), F.lit(0.0).alias("intensity_total"))
    totals = hourly_totals(sensor_readings(spark, source_dir)).groupBy("punto_medida").agg(F.sum("total").alias("t"))
    sn = sensor_catalog(spark, source_dir).where(F.col("latitude").isNotNull()).join(totals, "punto_medida", "left").select(
        *_cell(size=cell_deg), zero.alias("stations"), zero.alias("racks"), F.lit(0.0).alias("rack_plazas"),
        F.lit(1).cast("bigint").alias("sensors"), F.coalesce("t", F.lit(0.0)).alias("intensity_total"))
    u = st.unionByName(rk).unionByName(sn)
    return u.groupBy("cell_lat", "cell_lon").agg(
        F.sum("stations").alias("stations"), F.sum("racks").alias("racks"), F.sum("rack_plazas").alias("rack_plazas"),
        F.sum("sensors").alias("sensors"), F.sum("intensity_total").alias("intensity_total"),
    )


def map_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One point layer with the latest position and headline value of every station, rack and sensor."""
    st = station_latest_state(spark, source_dir).select(
        F.lit("stations").alias("feed"), F.col("uid").cast("string").alias("entity"), "latitude", "longitude",
        F.col("free_bikes").cast("double").alias("value"), "observed_at")
    rk = rack_catalog(spark, source_dir).select(
        F.lit("parking").alias("feed"), F.col("id").alias("entity"), "latitude", "longitude",
        F.col("plazas").alias("value"), F.col("last_seen").alias("observed_at"))
    cat = sensor_catalog(spark, source_dir)
    r = reading_dedup_full(spark, source_dir).where(F.col("punto_medida").isNotNull())
    last_val = r.join(cat.select("punto_medida", "last_reading"), "punto_medida").where(
        F.col("event_time") == F.col("last_reading")
    ).groupBy("punto_medida").agg(latest_by([], ["modified"], ["intensidad"]).alias("_l"))
    sn = cat.join(last_val, "punto_medida", "left").select(
        F.lit("intensity").alias("feed"), F.col("punto_medida").alias("entity"), "latitude", "longitude",
        F.col("_l.intensidad").alias("value"), F.col("last_reading").alias("observed_at"))
    u = reduce(lambda a, b: a.unionByName(b), [st, rk, sn])
    return u.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _hourly_dashboard_sql() -> str:
    from urbanflow.plans.intensity import SENSOR_READINGS_SQL_CTE
    from urbanflow.plans.stations import STATION_OBSERVATIONS_SQL_CTE
    from urbanflow.plans.traffic import SEGMENT_READINGS_SQL_CTE

    return f"""
WITH st AS (
  SELECT * FROM (WITH {STATION_OBSERVATIONS_SQL_CTE}
    SELECT timezone('UTC', date_trunc('hour', instant_utc)) AS hour, count(*) AS station_observations,
           avg(free_bikes) AS avg_free_bikes
    FROM observations GROUP BY 1)
), it AS (
  SELECT * FROM (WITH {SENSOR_READINGS_SQL_CTE}
    SELECT timezone('UTC', date_trunc('hour', event_utc)) AS hour, sum(intensidad) AS intensity_total
    FROM sensor_readings GROUP BY 1)
), tr AS (
  SELECT * FROM (WITH {SEGMENT_READINGS_SQL_CTE}
    SELECT timezone('UTC', date_trunc('hour', instant_utc)) AS hour, count(*) AS traffic_readings,
           count(*) FILTER (WHERE estado = 2) AS congested_readings
    FROM readings GROUP BY 1)
)
SELECT hour, coalesce(station_observations, 0) AS station_observations, avg_free_bikes, intensity_total,
       coalesce(traffic_readings, 0) AS traffic_readings, coalesce(congested_readings, 0) AS congested_readings
FROM st FULL JOIN it USING (hour) FULL JOIN tr USING (hour)
"""


# Reference answer of the hourly dashboard, from the three feeds' reference decoders.
HOURLY_DASHBOARD_SQL = _hourly_dashboard_sql()


def hourly_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per UTC hour joining station availability, counted intensity and congestion."""
    st = station_observations(spark, source_dir).groupBy(utc_hour(F.col("instant")).alias("hour")).agg(
        F.count(F.lit(1)).alias("station_observations"), F.avg("free_bikes").alias("avg_free_bikes"))
    it = hourly_totals(sensor_readings(spark, source_dir)).groupBy("hour").agg(F.sum("total").alias("intensity_total"))
    tr = segment_readings(spark, source_dir).groupBy(utc_hour(F.col("instant")).alias("hour")).agg(
        F.count(F.lit(1)).alias("traffic_readings"), F.count_if(F.col("estado") == 2).alias("congested_readings"))
    j = st.join(it, "hour", "full").join(tr, "hour", "full")
    return j.select(
        "hour", F.coalesce("station_observations", F.lit(0)).cast("bigint").alias("station_observations"),
        "avg_free_bikes", "intensity_total",
        F.coalesce("traffic_readings", F.lit(0)).cast("bigint").alias("traffic_readings"),
        F.coalesce("congested_readings", F.lit(0)).cast("bigint").alias("congested_readings"),
    )
