"""Road congestion analytics: state shares, changes, episodes, lengths, timelines, staleness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.functions.geo import polyline_length_m
from urbanflow.functions.times import utc_bucket, utc_hour, whole_minutes_between
from urbanflow.operators.latest import latest_by
from urbanflow.operators.sequences import with_neighbours, with_runs
from urbanflow.plans.common import segment_readings, traffic_messages

# Reference SQL: segment readings decoded from the raw JSON (validity incl. the
# coordinate text, state coercion, one per msg_id, largest msg_id per segment and instant).
SEGMENT_READINGS_SQL_CTE = r"""
msgs AS (
  SELECT msg_id, any_value(publish_time) AS publish_time, any_value(value) AS value FROM traffic_msgs GROUP BY msg_id
), fields AS (
  SELECT msg_id, publish_time,
         json_extract_string(value, '$.idtramo') AS idtramo,
         json_extract_string(value, '$.denominacion') AS denominacion,
         json_extract_string(value, '$.modified') AS modified,
         json_type(value, '$.estado') AS t_e, json_extract_string(value, '$.estado') AS s_e,
         json_type(value, '$.coordinates') AS t_c, json_extract_string(value, '$.coordinates') AS c,
         json_type(value, '$.idtramo') IS NOT NULL AND json_type(value, '$.denominacion') IS NOT NULL
           AND json_type(value, '$.modified') IS NOT NULL AND json_type(value, '$.uri') IS NOT NULL AS keys_ok
  FROM msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), coded AS (
  SELECT *,
         CASE WHEN t_e IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_e AS BIGINT)
              WHEN t_e = 'VARCHAR' AND regexp_full_match(s_e, '[0-9]+') THEN TRY_CAST(s_e AS BIGINT)
              WHEN t_e = 'VARCHAR' THEN 0
              WHEN t_e = 'NULL' THEN NULL
              ELSE 0 END AS estado
  FROM fields
), valid AS (
  SELECT msg_id, publish_time, idtramo, denominacion, modified, estado, c FROM coded
  WHERE keys_ok AND estado IS NOT NULL AND t_c = 'VARCHAR' AND json_valid(c) AND json_type(c) = 'ARRAY'
        AND json_array_length(c) > 0
        AND list_bool_and(list_transform(json_extract(c, '$[*]'), lambda v:
              json_type(v) = 'ARRAY' AND json_array_length(v) >= 2
              AND list_bool_and(list_transform(json_extract(v, '$[*]'),
                                               lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')))
              AND json_type(v, '$[0]') <> 'NULL' AND json_type(v, '$[1]') <> 'NULL'
              AND CAST(json_extract_string(v, '$[0]') AS DOUBLE) >= 100000
              AND CAST(json_extract_string(v, '$[0]') AS DOUBLE) < 1000000
              AND CAST(json_extract_string(v, '$[1]') AS DOUBLE) >= 0
              AND CAST(json_extract_string(v, '$[1]') AS DOUBLE) <= 10000000))
), timed AS (
  SELECT *, timezone('UTC', CAST(modified AS TIMESTAMPTZ)) AS instant_utc FROM valid
  WHERE idtramo IS NOT NULL AND regexp_full_match(modified,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
), readings AS (
  SELECT idtramo, instant_utc, arg_max_null(estado, msg_id) AS estado, arg_max_null(denominacion, msg_id) AS denominacion,
         arg_max_null(c, msg_id) AS c, max(msg_id) AS msg_id
  FROM timed GROUP BY idtramo, instant_utc
)
"""

# Reference answer of the per-segment state shares.
STATE_SHARE_SQL = "WITH " + SEGMENT_READINGS_SQL_CTE + """
SELECT idtramo, count(*) AS readings,
       avg(CASE WHEN estado = 0 THEN 1.0 ELSE 0.0 END) AS share_free,
       avg(CASE WHEN estado = 1 THEN 1.0 ELSE 0.0 END) AS share_dense,
       avg(CASE WHEN estado = 2 THEN 1.0 ELSE 0.0 END) AS share_congested,
       avg(CASE WHEN estado = 3 THEN 1.0 ELSE 0.0 END) AS share_closed,
       avg(CASE WHEN estado NOT IN (0, 1, 2, 3) THEN 1.0 ELSE 0.0 END) AS share_other
FROM readings GROUP BY idtramo
"""

# Reference answer of the most-congested ranking.
TOP_CONGESTED_SQL = "WITH " + SEGMENT_READINGS_SQL_CTE + """
, per AS (
  SELECT idtramo, count(*) FILTER (WHERE estado = 2) AS congested_readings,
         arg_max_null(denominacion, (instant_utc, msg_id)) AS denominacion
  FROM readings GROUP BY idtramo
)
SELECT CAST(row_number() OVER (ORDER BY congested_readings DESC, idtramo) AS INTEGER) AS rank,
       idtramo, denominacion, congested_readings
FROM per ORDER BY rank LIMIT 10
"""


# Reference answer of the hourly state counts.
HOURLY_STATES_SQL = "WITH " + SEGMENT_READINGS_SQL_CTE + """
SELECT timezone('UTC', date_trunc('hour', instant_utc)) AS hour, estado, count(*) AS readings,
       count(DISTINCT idtramo) AS segments
FROM readings GROUP BY 1, 2
"""


# Reference answer of the state changes, with plain windows over each segment.
STATE_CHANGES_SQL = "WITH " + SEGMENT_READINGS_SQL_CTE + """
, marked AS (
  SELECT idtramo, instant_utc, estado, lag(estado) OVER w AS prev, row_number() OVER w AS rn
  FROM readings WINDOW w AS (PARTITION BY idtramo ORDER BY instant_utc)
)
SELECT idtramo, timezone('UTC', instant_utc) AS changed_at, prev AS from_state, estado AS to_state
FROM marked WHERE rn > 1 AND prev IS DISTINCT FROM estado
"""

# Reference answer of the congestion episodes, with plain windows over each segment.
EPISODES_SQL = "WITH " + SEGMENT_READINGS_SQL_CTE + """
, marked AS (
  SELECT idtramo, instant_utc, estado = 2 AS hit,
         CASE WHEN row_number() OVER w = 1 OR lag(estado = 2) OVER w <> (estado = 2) THEN 1 ELSE 0 END AS is_start,
         lead(instant_utc) OVER w AS nxt
  FROM readings WINDOW w AS (PARTITION BY idtramo ORDER BY instant_utc)
), runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY idtramo ORDER BY instant_utc) AS run FROM marked
), episodes AS (
  SELECT idtramo, min(instant_utc) AS s, max(instant_utc) AS l, arg_max_null(nxt, instant_utc) AS e, count(*) AS n
  FROM runs WHERE hit GROUP BY idtramo, run
)
SELECT idtramo, timezone('UTC', s) AS start, timezone('UTC', l) AS last_seen, timezone('UTC', e) AS "end",
       n AS readings, CASE WHEN e IS NULL THEN NULL ELSE (epoch_us(e) - epoch_us(s)) // 60000000 END AS minutes
FROM episodes
"""


# Reference answer of the silent segments.
STALE_SQL = "WITH " + SEGMENT_READINGS_SQL_CTE + """
, last AS (SELECT idtramo, max(instant_utc) AS l FROM readings GROUP BY idtramo),
latest AS (SELECT max(instant_utc) AS f FROM readings)
SELECT idtramo, timezone('UTC', l) AS last_seen, (epoch_us(f) - epoch_us(l)) // 60000000 AS silent_minutes
FROM last, latest WHERE epoch_us(f) - epoch_us(l) > 7200000000
"""


# Planar length of a reading's coordinate text, in SQL (first two ordinates of each vertex).
_SQL_LINE_LENGTH = """coalesce(list_sum(list_transform(range(1, len(CAST(c::JSON AS DOUBLE[][]))),
    lambda i: sqrt(pow(CAST(c::JSON AS DOUBLE[][])[i + 1][1] - CAST(c::JSON AS DOUBLE[][])[i][1], 2)
                 + pow(CAST(c::JSON AS DOUBLE[][])[i + 1][2] - CAST(c::JSON AS DOUBLE[][])[i][2], 2)))), 0.0)"""

# Reference answer of the segment lengths from each segment's newest reading.
SEGMENT_LENGTHS_SQL = "WITH " + SEGMENT_READINGS_SQL_CTE + f"""
, newest AS (SELECT idtramo, arg_max_null(c, (instant_utc, msg_id)) AS c FROM readings GROUP BY idtramo)
SELECT idtramo, CAST(len(CAST(c::JSON AS DOUBLE[][])) AS INTEGER) AS vertices, {_SQL_LINE_LENGTH} AS length_m
FROM newest
"""

# Reference answer of the fifteen-minute congested-length timeline.
CONGESTED_LENGTH_SQL = "WITH " + SEGMENT_READINGS_SQL_CTE + f"""
, latest AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, instant_utc) AS b, idtramo,
         arg_max_null(estado, instant_utc) AS estado, arg_max_null(c, instant_utc) AS c
  FROM readings GROUP BY 1, 2
)
SELECT timezone('UTC', b) AS bucket, count(*) AS segments,
       count(*) FILTER (WHERE estado IN (2, 3)) AS congested_segments,
       coalesce(sum(CASE WHEN estado IN (2, 3) THEN {_SQL_LINE_LENGTH} END), 0.0) AS congested_length_m
FROM latest GROUP BY b
"""


# Congestion codes of the traffic feed.
FREE, DENSE, CONGESTED, CLOSED = 0, 1, 2, 3


def _share(code: int | None) -> F.Column:
    e = F.col("estado")
    hit = (~e.isin(FREE, DENSE, CONGESTED, CLOSED)) if code is None else (e == code)
    return F.avg(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))


def traffic_state_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each segment's readings in each congestion state."""
    r = segment_readings(spark, source_dir)
    return r.groupBy("idtramo").agg(
        F.count(F.lit(1)).alias("readings"),
        _share(FREE).alias("share_free"), _share(DENSE).alias("share_dense"),
        _share(CONGESTED).alias("share_congested"), _share(CLOSED).alias("share_closed"),
        _share(None).alias("share_other"),
    )


def traffic_state_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of congestion state of a segment, in time order."""
    nb = with_neighbours(segment_readings(spark, source_dir), ["idtramo"], ["instant"], ["estado"])
    ch = nb.where(F.col("prev").isNotNull() & ~F.col("prev.estado").eqNullSafe(F.col("estado")))
    return ch.select("idtramo", F.col("instant").alias("changed_at"), F.col("prev.estado").alias("from_state"),
                     F.col("estado").alias("to_state"))


def congestion_episodes(spark: SparkSession, source_dir: str, code: int = CONGESTED) -> DataFrame:
    """Maximal runs of congested readings per segment, with start, last reading, end and duration."""
    r = segment_readings(spark, source_dir).withColumn("_hit", F.col("estado") == code)
    runs = with_runs(r, ["idtramo"], ["instant"], ["_hit"])
    ep = runs.where("_hit").groupBy("idtramo", "run_start").agg(
        F.min("instant").alias("start"), F.max("instant").alias("last_seen"),
        F.max_by(F.col("next.instant"), F.col("instant")).alias("end"),
        F.count(F.lit(1)).alias("readings"),
    )
    return ep.select("idtramo", "start", "last_seen", "end", "readings",
                     F.when(F.col("end").isNotNull(), whole_minutes_between(F.col("end"), F.col("start"))).alias("minutes"))


def traffic_hourly_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings and segments per UTC hour and congestion code."""
    r = segment_readings(spark, source_dir)
    return r.groupBy(utc_hour(F.col("instant")).alias("hour"), "estado").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("idtramo").alias("segments")
    )


def segment_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vertex count and planar length of each segment's newest geometry."""
    r = segment_readings(spark, source_dir)
    last = r.groupBy("idtramo").agg(latest_by([], ["instant", "msg_id"], ["utm_line"]).alias("_l"))
    return last.select("idtramo", F.size("_l.utm_line").cast("int").alias("vertices"),
                       polyline_length_m(F.col("_l.utm_line")).alias("length_m"))


def congested_length_timeline(spark: SparkSession, source_dir: str, bucket_minutes: int = 15) -> DataFrame:
    """Per bucket: segments reporting, and how many and how many metres are congested or closed."""
    r = segment_readings(spark, source_dir).withColumn("bucket", utc_bucket(F.col("instant"), bucket_minutes * 60))
    last = r.groupBy("bucket", "idtramo").agg(latest_by([], ["instant"], ["estado", "utm_line"]).alias("_l"))
    hit = F.col("_l.estado").isin(CONGESTED, CLOSED)
    return last.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(hit).alias("congested_segments"),
        F.coalesce(F.sum(F.when(hit, polyline_length_m(F.col("_l.utm_line")))), F.lit(0.0)).alias("congested_length_m"),
    )


def top_congested_segments(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The segments most often reported congested over the whole period."""
    r = segment_readings(spark, source_dir)
    per = r.groupBy("idtramo").agg(
        F.count_if(F.col("estado") == CONGESTED).alias("congested_readings"),
        latest_by([], ["instant", "msg_id"], ["denominacion"]).alias("_l"),
    )
    ranked = per.orderBy(F.desc("congested_readings"), F.asc("idtramo")).limit(top)
    w = F.row_number().over(Window.orderBy(F.desc("congested_readings"), F.asc("idtramo")))
    return ranked.select(w.cast("int").alias("rank"), "idtramo", F.col("_l.denominacion").alias("denominacion"),
                         "congested_readings")


def stale_segments(spark: SparkSession, source_dir: str, silent_hours: float = 2.0) -> DataFrame:
    """Segments whose last reading is more than ``silent_hours`` before the feed's latest reading."""
    r = segment_readings(spark, source_dir)
    feed_latest = r.agg(F.max("instant")).scalar()
    last = r.groupBy("idtramo").agg(F.max("instant").alias("last_seen"))
    silent = F.unix_micros(feed_latest) - F.unix_micros(F.col("last_seen"))
    return last.where(silent > F.lit(int(silent_hours * 3_600_000_000))).select(
        "idtramo", "last_seen", whole_minutes_between(feed_latest, F.col("last_seen")).alias("silent_minutes")
    )


LATEST_TRAFFIC_COLUMNS = ["idtramo", "denominacion", "estado", "observed_at", "vertices", "location", "updates"]


def traffic_state_rows(msgs: DataFrame) -> DataFrame:
    return msgs.where(F.col("idtramo").isNotNull()).select(
        "idtramo",
        F.struct(F.col("instant").alias("observed_at"), "msg_id", "denominacion", "estado",
                 F.size("utm_line").cast("int").alias("vertices"), "location").alias("latest"),
        F.lit(1).cast("bigint").alias("updates"),
    )


def merge_traffic_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("idtramo").agg(
        F.max_by("latest", F.struct(F.col("latest.observed_at"), F.col("latest.msg_id"))).alias("latest"),
        F.sum("updates").alias("updates"),
    )


def traffic_state_view(state: DataFrame) -> DataFrame:
    return state.select("idtramo", *[F.col("latest")[c].alias(c) for c in
                                     ("denominacion", "estado", "observed_at", "vertices", "location")], "updates")


def traffic_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current congestion state per segment from its newest reading."""
    return traffic_state_view(merge_traffic_state(traffic_state_rows(traffic_messages(spark, source_dir))))
