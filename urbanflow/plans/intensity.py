"""Loop-detector analytics: deduplicated readings, hourly and daily totals, profiles, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.functions import json_fields as J
from urbanflow.functions.times import iso_instant, utc_date, utc_hour, utc_hour_of_day, whole_minutes_between
from urbanflow.operators.latest import latest_by
from urbanflow.operators.sequences import with_neighbours, with_runs
from urbanflow.plans.common import reading_dedup_full, sensor_readings, valid_messages
from urbanflow.sources.messages import read_messages

READING_COLUMNS = ["punto_medida", "modified", "event_time", "intensidad", "ycoord", "xcoord", "latitude",
                   "longitude", "copies", "first_publish"]


# Reference SQL: valid intensity messages decoded from the raw JSON, deduplicated into
# readings (largest msg_id wins) and restricted to the readings the analytics use.
SENSOR_READINGS_SQL_CTE = r"""
msgs AS (
  SELECT msg_id, any_value(publish_time) AS publish_time, any_value(value) AS value FROM intensity_msgs GROUP BY msg_id
), fields AS (
  SELECT msg_id, publish_time,
         json_extract_string(value, '$.punto_medida') AS punto_medida,
         json_extract_string(value, '$.modified') AS modified,
         json_type(value, '$.intensidad') AS t_i, json_extract_string(value, '$.intensidad') AS s_i,
         json_type(value, '$.ycoord') AS t_y, json_extract_string(value, '$.ycoord') AS s_y,
         json_type(value, '$.xcoord') AS t_x, json_extract_string(value, '$.xcoord') AS s_x,
         json_type(value, '$.punto_medida') IS NOT NULL AND json_type(value, '$.modified') IS NOT NULL
           AND json_type(value, '$.angulo') IS NOT NULL AND json_type(value, '$.uri') IS NOT NULL AS keys_ok
  FROM msgs
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), typed AS (
  SELECT msg_id, publish_time, punto_medida, modified, keys_ok,
         CASE WHEN t_i IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_i AS DOUBLE)
              WHEN t_i = 'VARCHAR' AND regexp_full_match(s_i, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(s_i AS DOUBLE) END AS intensidad,
         CASE WHEN t_y IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_y AS DOUBLE)
              WHEN t_y = 'VARCHAR' AND regexp_full_match(s_y, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(s_y AS DOUBLE) END AS ycoord,
         CASE WHEN t_x IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_x AS DOUBLE)
              WHEN t_x = 'VARCHAR' AND regexp_full_match(s_x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(s_x AS DOUBLE) END AS xcoord
  FROM fields
), valid AS (
  SELECT * FROM typed
  WHERE keys_ok AND intensidad IS NOT NULL AND ycoord >= 100000 AND ycoord < 1000000
        AND xcoord >= 0 AND xcoord <= 10000000
), readings AS (
  SELECT punto_medida, modified, arg_max_null(intensidad, msg_id) AS intensidad,
         CASE WHEN regexp_full_match(modified,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', CAST(modified AS TIMESTAMPTZ)) END AS event_utc
  FROM valid GROUP BY punto_medida, modified
), sensor_readings AS (
  SELECT * FROM readings WHERE intensidad >= 0 AND event_utc IS NOT NULL AND punto_medida IS NOT NULL
)
"""

# Reference answer of the daily totals.
DAILY_TOTALS_SQL = "WITH " + SENSOR_READINGS_SQL_CTE + """
SELECT CAST(event_utc AS DATE) AS day, count(DISTINCT punto_medida) AS sensors, count(*) AS readings,
       sum(intensidad) AS total
FROM sensor_readings GROUP BY 1
"""

# Reference answer of the hour-of-day profile.
HOUR_PROFILE_SQL = "WITH " + SENSOR_READINGS_SQL_CTE + """
SELECT punto_medida, CAST(hour(event_utc) AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(intensidad) AS avg_intensity, count(DISTINCT CAST(event_utc AS DATE)) AS days
FROM sensor_readings GROUP BY 1, 2
"""


# Reference answer of the hourly per-sensor totals.
HOURLY_SQL = "WITH " + SENSOR_READINGS_SQL_CTE + """
SELECT punto_medida, timezone('UTC', date_trunc('hour', event_utc)) AS hour, count(*) AS readings,
       sum(intensidad) AS total, avg(intensidad) AS avg_intensity, max(intensidad) AS max_intensity
FROM sensor_readings GROUP BY 1, 2
"""


# Reference answer of the sensor gaps, with plain windows over each sensor.
GAPS_SQL = "WITH " + SENSOR_READINGS_SQL_CTE + """
, ordered AS (
  SELECT punto_medida, event_utc,
         lag(event_utc) OVER (PARTITION BY punto_medida ORDER BY event_utc, modified) AS prev
  FROM readings WHERE event_utc IS NOT NULL AND punto_medida IS NOT NULL
)
SELECT punto_medida, timezone('UTC', prev) AS gap_start, timezone('UTC', event_utc) AS gap_end,
       (epoch_us(event_utc) - epoch_us(prev)) // 60000000 AS gap_minutes
FROM ordered WHERE prev IS NOT NULL AND epoch_us(event_utc) - epoch_us(prev) > 3600000000
"""


# Reference answer of the stuck-sensor runs, with plain windows over each sensor.
STUCK_SQL = "WITH " + SENSOR_READINGS_SQL_CTE + """
, marked AS (
  SELECT punto_medida, modified, event_utc, intensidad = 0 AS zero,
         CASE WHEN row_number() OVER w = 1 OR lag(intensidad = 0) OVER w <> (intensidad = 0) THEN 1 ELSE 0 END AS is_start
  FROM sensor_readings WINDOW w AS (PARTITION BY punto_medida ORDER BY event_utc, modified)
), runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY punto_medida ORDER BY event_utc, modified
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM marked
)
SELECT punto_medida, timezone('UTC', min(event_utc)) AS start, timezone('UTC', max(event_utc)) AS last_seen,
       count(*) AS readings
FROM runs WHERE zero GROUP BY punto_medida, run HAVING count(*) >= 12
"""

# Reference answer of the anomalous readings.
ANOMALIES_SQL = "WITH " + SENSOR_READINGS_SQL_CTE + """
, stats AS (
  SELECT punto_medida, avg(intensidad) AS sensor_mean, stddev_pop(intensidad) AS sensor_std
  FROM sensor_readings GROUP BY punto_medida HAVING count(*) >= 10 AND stddev_pop(intensidad) > 0
)
SELECT r.punto_medida, r.modified, timezone('UTC', r.event_utc) AS event_time, r.intensidad, s.sensor_mean, s.sensor_std
FROM sensor_readings r JOIN stats s USING (punto_medida)
WHERE r.intensidad > s.sensor_mean + 3 * s.sensor_std
"""


def reading_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One reading per sensor and source time; republished copies collapse into one."""
    return reading_dedup_full(spark, source_dir).select(*READING_COLUMNS)


def hourly_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy("punto_medida", utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("intensidad").alias("total"),
        F.avg("intensidad").alias("avg_intensity"),
        F.max("intensidad").alias("max_intensity"),
    )


def intensity_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly count, total, mean and peak intensity per measuring point."""
    return hourly_totals(sensor_readings(spark, source_dir))


def intensity_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-wide daily totals with the number of sensors and readings contributing."""
    r = sensor_readings(spark, source_dir)
    return r.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count_distinct("punto_medida").alias("sensors"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("intensidad").alias("total"),
    )


def intensity_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean intensity per measuring point and hour of day, with the days it draws on."""
    r = sensor_readings(spark, source_dir)
    return r.groupBy("punto_medida", utc_hour_of_day(F.col("event_time")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("intensidad").alias("avg_intensity"),
        F.count_distinct(utc_date(F.col("event_time"))).alias("days"),
    )


def intensity_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles per measuring point from a mergeable sketch."""
    r = sensor_readings(spark, source_dir)
    q = F.percentile_approx("intensidad", [0.5, 0.9, 0.99], accuracy)
    out = r.groupBy("punto_medida").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select(
        "punto_medida", "readings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def sensors_per_day_approx(spark: SparkSession, source_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct sensors per day from an HLL sketch, with exact message counts."""
    m = valid_messages(spark, source_dir, "intensity")
    m = m.withColumn("day", utc_date(iso_instant(F.col("timestamp")))).where(F.col("day").isNotNull())
    return m.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("punto_medida", lg_config_k)).alias("approx_sensors"),
        F.count(F.lit(1)).alias("messages"),
    )


# Reference answer of the busiest-sensor ranking, in SQL over the raw intensity messages.
BUSIEST_SENSORS_SQL = """
WITH pm AS (
  SELECT json_extract_string(value, '$.punto_medida') AS punto_medida
  FROM intensity_msgs
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.punto_medida') = 'VARCHAR'
), counts AS (
  SELECT punto_medida, count(*) AS messages FROM pm GROUP BY punto_medida
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, punto_medida) AS INTEGER) AS rank,
       punto_medida, messages,
       messages / (SELECT count(*) FROM intensity_msgs) AS share
FROM counts
ORDER BY rank
LIMIT 20
"""


def busiest_sensors(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """Top measuring points by raw message volume, redeliveries and invalid messages included."""
    raw = read_messages(spark, source_dir, "intensity")
    total = raw.agg(F.count(F.lit(1))).scalar()
    v = raw.select(F.explode(F.array(J.parse(F.col("value")))).alias("v"))
    pm = v.where(J.json_type(F.col("v"), "$.punto_medida") == "STRING").select(
        J.text(F.col("v"), "$.punto_medida").alias("punto_medida")
    )
    counts = pm.groupBy("punto_medida").agg(F.count(F.lit(1)).alias("messages"))
    top_rows = counts.orderBy(F.desc("messages"), F.asc("punto_medida")).limit(top)
    w = Window.orderBy(F.desc("messages"), F.asc("punto_medida"))
    return top_rows.select(
        F.row_number().over(w).cast("int").alias("rank"), "punto_medida", "messages",
        (F.col("messages") / total).alias("share"),
    )


def intensity_anomalies(spark: SparkSession, source_dir: str, min_readings: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Readings above their sensor's mean plus ``sigmas`` population standard deviations."""
    r = sensor_readings(spark, source_dir)
    stats = r.groupBy("punto_medida").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("intensidad").alias("sensor_mean"),
        F.stddev_pop("intensidad").alias("sensor_std"),
    ).where((F.col("_n") >= min_readings) & (F.col("sensor_std") > 0))
    j = r.join(stats, "punto_medida")
    return j.where(F.col("intensidad") > F.col("sensor_mean") + F.lit(sigmas) * F.col("sensor_std")).select(
        "punto_medida", "modified", "event_time", "intensidad", "sensor_mean", "sensor_std"
    )


def stuck_sensors(spark: SparkSession, source_dir: str, min_run: int = 12) -> DataFrame:
    """Runs of at least ``min_run`` consecutive zero readings per measuring point."""
    r = sensor_readings(spark, source_dir).withColumn("is_zero", F.col("intensidad") == 0)
    runs = with_runs(r, ["punto_medida"], ["event_time", "modified"], ["is_zero"])
    agg = runs.where("is_zero").groupBy("punto_medida", "run_start").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
    )
    return agg.where(F.col("readings") >= min_run).select("punto_medida", "start", "last_seen", "readings")


def sensor_gaps(spark: SparkSession, source_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Silences longer than ``gap_minutes`` between consecutive readings of a measuring point."""
    r = reading_dedup_full(spark, source_dir).where(
        F.col("event_time").isNotNull() & F.col("punto_medida").isNotNull()
    )
    nb = with_neighbours(r, ["punto_medida"], ["event_time", "modified"], [])
    prev = F.col("prev.event_time")
    gaps = nb.where(prev.isNotNull() & (F.unix_micros("event_time") - F.unix_micros(prev) > gap_minutes * 60_000_000))
    return gaps.select(
        "punto_medida", prev.alias("gap_start"), F.col("event_time").alias("gap_end"),
        whole_minutes_between(F.col("event_time"), prev).alias("gap_minutes"),
    )


def intensity_reading_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of readings: each kept with probability ``fraction``.

    The decision depends only on the seed and the reading's (punto_medida, modified),
    so reruns give the same rows and a larger fraction keeps a superset.
    """
    r = reading_dedup_full(spark, source_dir)
    h = F.xxhash64(F.lit(seed), F.coalesce("punto_medida", F.lit("")), F.coalesce("modified", F.lit("")))
    u = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return r.where(u < F.lit(fraction)).select(
        "punto_medida", "modified", "event_time", "intensidad", "latitude", "longitude"
    )


SENSOR_VALUES = ["angulo", "ycoord", "xcoord", "latitude", "longitude"]


def sensor_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every measuring point with its latest position and angle and its reading span."""
    r = reading_dedup_full(spark, source_dir).where(F.col("punto_medida").isNotNull())
    out = r.groupBy("punto_medida").agg(
        latest_by([], ["event_time", "modified"], SENSOR_VALUES).alias("_l"),
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_reading"),
        F.max("event_time").alias("last_reading"),
    )
    return out.select(
        "punto_medida", *[F.col("_l")[c].alias(c) for c in SENSOR_VALUES], "readings", "first_reading", "last_reading"
    )
