"""Bike-share station analytics: current state, hourly availability, flows, episodes, intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.functions import json_fields as J
from urbanflow.functions.times import utc_bucket, utc_date, utc_hour, utc_hour_of_day
from urbanflow.operators.latest import latest_by
from urbanflow.operators.sequences import with_neighbours, with_runs
from urbanflow.plans.common import station_messages, station_observations

# Reference SQL: station observations decoded from the raw JSON (validity, types, one
# per msg_id, ISO-8601 instant, largest msg_id per uid and instant).
STATION_OBSERVATIONS_SQL_CTE = r"""
msgs AS (
  SELECT msg_id, any_value(publish_time) AS publish_time, any_value(value) AS value FROM station_msgs GROUP BY msg_id
), fields AS (
  SELECT msg_id, publish_time, value,
         json_type(value, '$.empty_slots') AS t_es, json_type(value, '$.free_bikes') AS t_fb,
         json_type(value, '$.extra.uid') AS t_uid, json_type(value, '$.latitude') AS t_lat,
         json_type(value, '$.longitude') AS t_lon, json_type(value, '$.extra.banking') AS t_bk,
         json_type(value, '$.extra.bonus') AS t_bo,
         json_type(value, '$.id') IS NOT NULL AND json_type(value, '$.name') IS NOT NULL
           AND json_type(value, '$.timestamp') IS NOT NULL AND json_type(value, '$.extra.address') IS NOT NULL
           AND json_type(value, '$.extra.status') IS NOT NULL AS keys_ok
  FROM msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), valid AS (
  SELECT msg_id, publish_time,
         json_extract_string(value, '$.id') AS id, json_extract_string(value, '$.name') AS name,
         json_extract_string(value, '$.extra.address') AS address,
         CAST(json_extract_string(value, '$.latitude') AS DOUBLE) AS latitude,
         CAST(json_extract_string(value, '$.longitude') AS DOUBLE) AS longitude,
         CAST(json_extract_string(value, '$.extra.uid') AS BIGINT) AS uid,
         CAST(json_extract_string(value, '$.free_bikes') AS BIGINT) AS free_bikes,
         CAST(json_extract_string(value, '$.empty_slots') AS BIGINT) AS empty_slots,
         json_extract_string(value, '$.extra.status') AS status,
         json_extract_string(value, '$.timestamp') AS ts_text,
         json_type(value, '$.extra.slots') AS t_slots,
         TRY_CAST(json_extract_string(value, '$.extra.slots') AS BIGINT) AS slots
  FROM fields
  WHERE keys_ok AND t_es IN ('BIGINT', 'UBIGINT', 'NULL') AND t_fb IN ('BIGINT', 'UBIGINT', 'NULL')
        AND t_uid IN ('BIGINT', 'UBIGINT', 'NULL')
        AND (t_es = 'NULL' OR TRY_CAST(json_extract_string(value, '$.empty_slots') AS BIGINT) IS NOT NULL)
        AND (t_fb = 'NULL' OR TRY_CAST(json_extract_string(value, '$.free_bikes') AS BIGINT) IS NOT NULL)
        AND (t_uid = 'NULL' OR TRY_CAST(json_extract_string(value, '$.extra.uid') AS BIGINT) IS NOT NULL)
        AND t_lat IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') AND t_lon IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        AND t_bk IN ('BOOLEAN', 'NULL') AND t_bo IN ('BOOLEAN', 'NULL')
), timed AS (
  SELECT *, timezone('UTC', CAST(ts_text AS TIMESTAMPTZ)) AS instant_utc FROM valid
  WHERE uid IS NOT NULL AND regexp_full_match(ts_text,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
), observations AS (
  SELECT uid, instant_utc, arg_max_null(free_bikes, msg_id) AS free_bikes, arg_max_null(empty_slots, msg_id) AS empty_slots,
         arg_max_null(status, msg_id) AS status
  FROM timed GROUP BY uid, instant_utc
)
"""

# Reference answer of the hour-of-day occupancy profile.
OCCUPANCY_PROFILE_SQL = "WITH " + STATION_OBSERVATIONS_SQL_CTE + """
SELECT uid, CAST(hour(instant_utc) AS INTEGER) AS hour_of_day, count(*) AS observations,
       avg(free_bikes / (free_bikes + empty_slots)) AS avg_occupancy,
       count(DISTINCT CAST(instant_utc AS DATE)) AS days
FROM observations
WHERE status = 'OPEN' AND free_bikes IS NOT NULL AND empty_slots IS NOT NULL AND free_bikes + empty_slots > 0
GROUP BY 1, 2
"""


# Reference answer of the hourly availability per station.
AVAILABILITY_HOURLY_SQL = "WITH " + STATION_OBSERVATIONS_SQL_CTE + """
SELECT uid, timezone('UTC', date_trunc('hour', instant_utc)) AS hour, count(*) AS observations,
       avg(free_bikes) AS avg_free_bikes, min(free_bikes) AS min_free_bikes, max(free_bikes) AS max_free_bikes,
       avg(empty_slots) AS avg_empty_slots
FROM observations GROUP BY 1, 2
"""


# Reference answer of the bike flows, with plain windows over each station.
BIKE_FLOWS_SQL = "WITH " + STATION_OBSERVATIONS_SQL_CTE + """
, pairs AS (
  SELECT uid, instant_utc,
         free_bikes - lag(free_bikes) OVER (PARTITION BY uid ORDER BY instant_utc) AS d
  FROM observations WHERE free_bikes IS NOT NULL
)
SELECT uid, timezone('UTC', date_trunc('hour', instant_utc)) AS hour, count(*) AS pairs,
       CAST(sum(CASE WHEN d < 0 THEN -d ELSE 0 END) AS BIGINT) AS taken,
       CAST(sum(CASE WHEN d > 0 THEN d ELSE 0 END) AS BIGINT) AS returned
FROM pairs WHERE d IS NOT NULL GROUP BY 1, 2
"""

# Reference answer of the status intervals, with plain windows over each station.
STATUS_INTERVALS_SQL = "WITH " + STATION_OBSERVATIONS_SQL_CTE + """
, marked AS (
  SELECT uid, instant_utc, status,
         CASE WHEN row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS is_start,
         lead(instant_utc) OVER w AS nxt
  FROM observations WINDOW w AS (PARTITION BY uid ORDER BY instant_utc)
), runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY uid ORDER BY instant_utc) AS run FROM marked
)
SELECT uid, any_value(status) AS status, timezone('UTC', min(instant_utc)) AS start,
       timezone('UTC', arg_max_null(nxt, instant_utc)) AS "end", count(*) AS observations
FROM runs GROUP BY uid, run
"""


# Reference answer of the empty and full episodes of open stations.
EMPTY_FULL_SQL = "WITH " + STATION_OBSERVATIONS_SQL_CTE + """
, open_obs AS (SELECT * FROM observations WHERE status = 'OPEN'),
flags AS (
  SELECT uid, instant_utc, 'empty' AS kind, coalesce(free_bikes = 0, false) AS hit FROM open_obs
  UNION ALL
  SELECT uid, instant_utc, 'full' AS kind, coalesce(empty_slots = 0, false) AS hit FROM open_obs
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(hit) OVER w <> hit THEN 1 ELSE 0 END AS is_start,
         lead(instant_utc) OVER w AS nxt
  FROM flags WINDOW w AS (PARTITION BY uid, kind ORDER BY instant_utc)
), runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY uid, kind ORDER BY instant_utc) AS run FROM marked
)
SELECT uid, kind, timezone('UTC', min(instant_utc)) AS start, timezone('UTC', max(instant_utc)) AS last_seen,
       timezone('UTC', arg_max_null(nxt, instant_utc)) AS "end", count(*) AS observations
FROM runs WHERE hit GROUP BY uid, kind, run
"""

# Reference answer of the ten-minute network timeline.
NETWORK_TIMELINE_SQL = "WITH " + STATION_OBSERVATIONS_SQL_CTE + """
, latest AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, instant_utc) AS b, uid,
         arg_max_null(free_bikes, instant_utc) AS fb, arg_max_null(empty_slots, instant_utc) AS es,
         arg_max_null(status, instant_utc) AS st
  FROM observations GROUP BY 1, 2
)
SELECT timezone('UTC', b) AS bucket, count(*) AS stations, CAST(coalesce(sum(fb), 0) AS BIGINT) AS free_bikes,
       CAST(coalesce(sum(es), 0) AS BIGINT) AS empty_slots, count(*) FILTER (WHERE st = 'OPEN') AS open_stations
FROM latest GROUP BY b
"""

# Reference answer of the daily top ten by bike movements.
TOP_BUSY_SQL = "WITH " + STATION_OBSERVATIONS_SQL_CTE + """
, pairs AS (
  SELECT uid, instant_utc, free_bikes - lag(free_bikes) OVER (PARTITION BY uid ORDER BY instant_utc) AS d
  FROM observations WHERE free_bikes IS NOT NULL
), daily AS (
  SELECT CAST(instant_utc AS DATE) AS day, uid, CAST(sum(abs(d)) AS BIGINT) AS movements
  FROM pairs WHERE d IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY movements DESC, uid) AS INTEGER) AS rank, uid, movements
  FROM daily
)
SELECT * FROM ranked WHERE rank <= 10
"""


# Reference answer of the dock-gap report.
DOCK_GAPS_SQL = "WITH " + STATION_OBSERVATIONS_SQL_CTE + """
, g AS (
  SELECT uid, slots - free_bikes - empty_slots AS gap,
         CASE WHEN regexp_full_match(ts_text,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS inst
  FROM valid
  WHERE t_slots IN ('BIGINT', 'UBIGINT') AND slots IS NOT NULL AND free_bikes IS NOT NULL
        AND empty_slots IS NOT NULL AND status = 'OPEN' AND uid IS NOT NULL
)
SELECT uid, count(*) AS messages, count(*) FILTER (WHERE gap > 0) AS short_messages, max(gap) AS max_gap,
       max(inst) FILTER (WHERE gap > 0) AS last_short
FROM g GROUP BY uid
"""


# Reference answer of the current state per station.
LATEST_STATE_SQL = "WITH " + STATION_OBSERVATIONS_SQL_CTE + r"""
, stamped AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS inst
  FROM valid WHERE uid IS NOT NULL
)
SELECT uid,
       arg_max_null(id, (inst, msg_id)) AS id, arg_max_null(name, (inst, msg_id)) AS name,
       arg_max_null(address, (inst, msg_id)) AS address, arg_max_null(status, (inst, msg_id)) AS status,
       arg_max_null(free_bikes, (inst, msg_id)) AS free_bikes, arg_max_null(empty_slots, (inst, msg_id)) AS empty_slots,
       arg_max_null(latitude, (inst, msg_id)) AS latitude, arg_max_null(longitude, (inst, msg_id)) AS longitude,
       arg_max_null(inst, (inst, msg_id)) AS observed_at, count(*) AS updates
FROM stamped GROUP BY uid
"""


LATEST_VALUES = ["id", "name", "address", "status", "free_bikes", "empty_slots", "latitude", "longitude"]
LATEST_COLUMNS = ["uid", *LATEST_VALUES, "observed_at", "updates"]


def station_state_rows(msgs: DataFrame) -> DataFrame:
    """State rows of single messages: the input of the keyed current-state merge."""
    return msgs.where(F.col("uid").isNotNull()).select(
        "uid",
        F.struct(F.col("instant").alias("observed_at"), F.col("msg_id"), *[F.col(c) for c in LATEST_VALUES]).alias("latest"),
        F.lit(1).cast("bigint").alias("updates"),
    )


def merge_station_state(rows: DataFrame) -> DataFrame:
    """Combine state rows per uid: the newest observation wins (ties: largest msg_id)."""
    return rows.groupBy("uid").agg(
        F.max_by("latest", F.struct(F.col("latest.observed_at"), F.col("latest.msg_id"))).alias("latest"),
        F.sum("updates").alias("updates"),
    )


def station_state_view(state: DataFrame) -> DataFrame:
    return state.select("uid", *[F.col("latest")[c].alias(c) for c in LATEST_VALUES],
                        F.col("latest.observed_at").alias("observed_at"), "updates")


def station_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every station from its newest observation; late messages never win."""
    return station_state_view(merge_station_state(station_state_rows(station_messages(spark, source_dir))))


def hourly_availability(observations: DataFrame) -> DataFrame:
    return observations.groupBy("uid", utc_hour(F.col("instant")).alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("free_bikes").alias("avg_free_bikes"),
        F.min("free_bikes").alias("min_free_bikes"),
        F.max("free_bikes").alias("max_free_bikes"),
        F.avg("empty_slots").alias("avg_empty_slots"),
    )


def station_availability_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations and mean/min/max free bikes and mean empty docks per station and hour."""
    return hourly_availability(station_observations(spark, source_dir))


def station_bike_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes taken and returned per station and hour, from changes between consecutive observations."""
    o = station_observations(spark, source_dir).where(F.col("free_bikes").isNotNull())
    nb = with_neighbours(o, ["uid"], ["instant"], ["free_bikes"])
    pairs = nb.where(F.col("prev").isNotNull()).withColumn("delta", F.col("free_bikes") - F.col("prev.free_bikes"))
    return pairs.groupBy("uid", utc_hour(F.col("instant")).alias("hour")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(F.lit(0))).cast("bigint").alias("taken"),
        F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(F.lit(0))).cast("bigint").alias("returned"),
    )


def station_empty_full_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods when an open station had no bike to rent ('empty') or no dock free ('full')."""
    o = station_observations(spark, source_dir).where(F.col("status") == "OPEN")
    # Both kinds are labelled in one pass, as two sequences of the same station.
    counts = F.create_map(F.lit("empty"), F.col("free_bikes"), F.lit("full"), F.col("empty_slots"))
    kinds = o.select("uid", "instant", F.explode(counts).alias("kind", "_left"))
    kinds = kinds.select("uid", "instant", "kind", F.coalesce(F.col("_left") == 0, F.lit(False)).alias("_flag"))
    return with_runs(kinds, ["uid", "kind"], ["instant"], ["_flag"]).where("_flag").groupBy("uid", "kind", "run_start").agg(
        F.min("instant").alias("start"), F.max("instant").alias("last_seen"),
        F.max_by(F.col("next.instant"), F.col("instant")).alias("end"),
        F.count(F.lit(1)).alias("observations"),
    ).drop("run_start")


def station_status_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intervals of constant status per station (null equals null)."""
    o = station_observations(spark, source_dir)
    runs = with_runs(o, ["uid"], ["instant"], ["status"])
    return runs.groupBy("uid", "run_start").agg(
        F.first("status").alias("status"),
        F.min("instant").alias("start"),
        F.max_by(F.col("next.instant"), F.col("instant")).alias("end"),
        F.count(F.lit(1)).alias("observations"),
    ).select("uid", "status", "start", "end", "observations")


def network_availability_timeline(spark: SparkSession, source_dir: str, bucket_minutes: int = 10) -> DataFrame:
    """Network-wide availability per bucket, from each station's latest observation in the bucket."""
    o = station_observations(spark, source_dir).withColumn("bucket", utc_bucket(F.col("instant"), bucket_minutes * 60))
    last = o.groupBy("bucket", "uid").agg(latest_by([], ["instant"], ["free_bikes", "empty_slots", "status"]).alias("_l"))
    return last.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("_l.free_bikes"), F.lit(0)).cast("bigint").alias("free_bikes"),
        F.coalesce(F.sum("_l.empty_slots"), F.lit(0)).cast("bigint").alias("empty_slots"),
        F.count_if(F.col("_l.status") == "OPEN").alias("open_stations"),
    )


def station_occupancy_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean share of docks holding a bike per open station and hour of day."""
    o = station_observations(spark, source_dir).where(
        (F.col("status") == "OPEN") & F.col("free_bikes").isNotNull() & F.col("empty_slots").isNotNull()
        & ((F.col("free_bikes") + F.col("empty_slots")) > 0)
    )
    occ = F.col("free_bikes") / (F.col("free_bikes") + F.col("empty_slots"))
    return o.groupBy("uid", utc_hour_of_day(F.col("instant")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(occ).alias("avg_occupancy"),
        F.count_distinct(utc_date(F.col("instant"))).alias("days"),
    )


def top_busy_stations(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The stations with most bike movements (taken plus returned) on each day."""
    flows = station_bike_flows(spark, source_dir)
    daily = flows.groupBy(utc_date(F.col("hour")).alias("day"), "uid").agg(
        F.sum(F.col("taken") + F.col("returned")).cast("bigint").alias("movements")
    )
    w = Window.partitionBy("day").orderBy(F.desc("movements"), F.asc("uid"))
    return daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "day", "rank", "uid", "movements"
    )


def station_dock_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations whose bikes plus free docks fall short of their dock count."""
    slots_ok = J.json_type(F.col("v"), "$.extra.slots") == "BIGINT"
    m = station_messages(spark, source_dir, slots=F.when(slots_ok, J.field(F.col("v"), "$.extra.slots", "bigint")))
    m = m.where(
        F.col("slots").isNotNull() & F.col("free_bikes").isNotNull() & F.col("empty_slots").isNotNull()
        & (F.col("status") == "OPEN") & F.col("uid").isNotNull()
    ).withColumn("gap", F.col("slots") - F.col("free_bikes") - F.col("empty_slots"))
    return m.groupBy("uid").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("gap") > 0).alias("short_messages"),
        F.max("gap").alias("max_gap"),
        F.max(F.when(F.col("gap") > 0, F.col("instant"))).alias("last_short"),
    )
