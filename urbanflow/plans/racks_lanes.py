"""Bike-rack and bike-lane catalogues, their histories and summaries, and lane networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.geo import polyline_length_m
from urbanflow.operators.components import connected_components
from urbanflow.operators.sequences import with_runs
from urbanflow.operators.spatial import touching_links
from urbanflow.plans.common import lane_messages, rack_messages

# Reference SQL: valid rack messages decoded from the raw JSON (numeric capacity,
# strict numeric positions in UTM range, one per msg_id).
RACK_MESSAGES_SQL_CTE = r"""
msgs AS (
  SELECT msg_id, any_value(publish_time) AS publish_time, any_value(value) AS value FROM parking_msgs GROUP BY msg_id
), fields AS (
  SELECT msg_id, publish_time,
         json_extract_string(value, '$.properties.id') AS id,
         json_extract_string(value, '$.properties.tipo') AS tipo,
         json_type(value, '$.properties.plazas') AS t_p, json_extract_string(value, '$.properties.plazas') AS s_p,
         json_extract(value, '$.geometry.coordinates') AS coords,
         json_type(value, '$.type') IS NOT NULL AND json_type(value, '$.properties.id') IS NOT NULL
           AND json_type(value, '$.properties.tipo') IS NOT NULL AND json_type(value, '$.geometry.type') IS NOT NULL
           AS keys_ok
  FROM msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), typed AS (
  SELECT *,
         CASE WHEN t_p IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(s_p AS DOUBLE)
              WHEN t_p = 'VARCHAR' AND regexp_full_match(trim(s_p),
                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(s_p) AS DOUBLE) END AS plazas,
         json_type(coords) = 'ARRAY' AND json_array_length(coords) >= 2
           AND list_bool_and(list_transform(json_extract(coords, '$[*]'),
                                            lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) AS coords_ok,
         CAST(json_extract_string(coords, '$[0]') AS DOUBLE) AS easting,
         CAST(json_extract_string(coords, '$[1]') AS DOUBLE) AS northing
  FROM fields WHERE coords IS NOT NULL
), valid AS (
  SELECT msg_id, publish_time, id, tipo, plazas FROM typed
  WHERE keys_ok AND plazas IS NOT NULL AND coords_ok
        AND easting >= 100000 AND easting < 1000000 AND northing >= 0 AND northing <= 10000000
)
"""

# Reference answer of capacity per rack kind, from the newest message of each rack.
CAPACITY_BY_KIND_SQL = "WITH " + RACK_MESSAGES_SQL_CTE + r"""
, catalog AS (
  SELECT id, arg_max_null(plazas, (publish_time, msg_id)) AS plazas, arg_max_null(tipo, (publish_time, msg_id)) AS tipo
  FROM valid WHERE id IS NOT NULL GROUP BY id
), kinds AS (
  SELECT NULLIF(upper(regexp_replace(tipo, '^\s+|\s+$', '', 'g')), '') AS kind, plazas FROM catalog
)
SELECT kind, count(*) AS racks, sum(plazas) AS plazas, avg(plazas) AS avg_plazas FROM kinds GROUP BY kind
"""

# Reference answer of the rack versions, with plain windows over each rack.
RACK_HISTORY_SQL = "WITH " + RACK_MESSAGES_SQL_CTE + """
, marked AS (
  SELECT id, publish_time, msg_id, plazas, tipo,
         CASE WHEN row_number() OVER w = 1 OR lag(plazas) OVER w IS DISTINCT FROM plazas
                   OR lag(tipo) OVER w IS DISTINCT FROM tipo THEN 1 ELSE 0 END AS is_start
  FROM valid WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY publish_time, msg_id)
), runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY id ORDER BY publish_time, msg_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM marked
), versions AS (
  SELECT id, run, min(publish_time) AS valid_from, arg_min(plazas, (publish_time, msg_id)) AS plazas,
         arg_min_null(tipo, (publish_time, msg_id)) AS tipo
  FROM runs GROUP BY id, run
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY run) AS valid_to, plazas, tipo,
       lead(valid_from) OVER (PARTITION BY id ORDER BY run) IS NULL AS is_current
FROM versions
"""

# Reference SQL: valid lane messages decoded from the raw JSON (state coercion,
# LineString of numeric vertices, one per msg_id) with their planar length.
LANE_MESSAGES_SQL_CTE = r"""
msgs AS (
  SELECT msg_id, any_value(publish_time) AS publish_time, any_value(value) AS value FROM lane_msgs GROUP BY msg_id
), fields AS (
  SELECT msg_id, publish_time,
         CASE WHEN json_type(value, '$.properties.id') = 'VARCHAR'
              THEN json_extract_string(value, '$.properties.id') END AS lane_id,
         json_type(value, '$.properties.estado') AS t_e, json_extract_string(value, '$.properties.estado') AS s_e,
         json_extract_string(value, '$.geometry.type') AS geotype,
         json_extract(value, '$.geometry.coordinates') AS coords
  FROM msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), coded AS (
  SELECT *,
         CASE WHEN t_e IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_e AS BIGINT)
              WHEN t_e = 'VARCHAR' AND regexp_full_match(s_e, '[0-9]+') THEN TRY_CAST(s_e AS BIGINT)
              WHEN t_e = 'VARCHAR' THEN 0
              WHEN t_e = 'NULL' THEN NULL
              ELSE 0 END AS estado
  FROM fields WHERE t_e IS NOT NULL
), valid AS (
  SELECT msg_id, publish_time, lane_id, estado, CAST(coords AS DOUBLE[][]) AS line FROM coded
  WHERE estado IS NOT NULL AND geotype = 'LineString' AND json_type(coords) = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(coords, '$[*]'), lambda v:
              json_type(v) = 'ARRAY' AND json_array_length(v) >= 2
              AND list_bool_and(list_transform(json_extract(v, '$[*]'),
                                               lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))))), true)
), measured AS (
  SELECT *, coalesce(list_sum(list_transform(range(1, len(line)),
              lambda i: sqrt(pow(line[i + 1][1] - line[i][1], 2) + pow(line[i + 1][2] - line[i][2], 2)))), 0.0)
              AS length_m
  FROM valid
  WHERE coalesce(list_bool_and(list_transform(line, lambda v: v[1] >= 100000 AND v[1] < 1000000 AND v[2] BETWEEN 0 AND 10000000)), true)
)
"""

# Reference answer of lane kilometres per state code.
LANE_LENGTH_BY_STATE_SQL = "WITH " + LANE_MESSAGES_SQL_CTE + """
, catalog AS (
  SELECT lane_id, arg_max_null(estado, (publish_time, msg_id)) AS estado,
         arg_max_null(length_m, (publish_time, msg_id)) AS length_m
  FROM measured WHERE lane_id IS NOT NULL GROUP BY lane_id
)
SELECT estado, count(*) AS lanes, sum(length_m) / 1000.0 AS total_km,
       arg_min(lane_id, (-length_m, lane_id)) AS longest_lane
FROM catalog GROUP BY estado
"""

# Reference answer of the lane state periods, with plain windows over each lane.
LANE_STATE_HISTORY_SQL = "WITH " + LANE_MESSAGES_SQL_CTE + """
, marked AS (
  SELECT lane_id, publish_time, msg_id, estado,
         CASE WHEN row_number() OVER w = 1 OR lag(estado) OVER w <> estado THEN 1 ELSE 0 END AS is_start
  FROM valid WHERE lane_id IS NOT NULL WINDOW w AS (PARTITION BY lane_id ORDER BY publish_time, msg_id)
), runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY lane_id ORDER BY publish_time, msg_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM marked
), periods AS (
  SELECT lane_id, run, any_value(estado) AS estado, min(publish_time) AS valid_from, count(*) AS messages
  FROM runs GROUP BY lane_id, run
)
SELECT lane_id, estado, valid_from, lead(valid_from) OVER (PARTITION BY lane_id ORDER BY run) AS valid_to, messages
FROM periods
"""


RACK_VALUES = ["plazas", "tipo", "easting", "northing", "latitude", "longitude"]
RACK_COLUMNS = ["id", *RACK_VALUES, "first_seen", "last_seen", "messages"]


def rack_state_rows(msgs: DataFrame) -> DataFrame:
    """Catalogue rows of single rack messages, the input of the keyed merge."""
    return msgs.where(F.col("id").isNotNull()).select(
        "id",
        F.struct("publish_time", "msg_id", *RACK_VALUES).alias("latest"),
        F.col("publish_time").alias("first_seen"), F.col("publish_time").alias("last_seen"),
        F.lit(1).cast("bigint").alias("messages"),
    )


def merge_rack_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(
        F.max_by("latest", F.struct(F.col("latest.publish_time"), F.col("latest.msg_id"))).alias("latest"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("messages").alias("messages"),
    )


def rack_state_view(state: DataFrame) -> DataFrame:
    return state.select("id", *[F.col("latest")[c].alias(c) for c in RACK_VALUES], "first_seen", "last_seen", "messages")


def rack_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue of racks with current capacity, kind and position; racks that stop appearing stay."""
    return rack_state_view(merge_rack_state(rack_state_rows(rack_messages(spark, source_dir))))


def rack_versions(m: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Versions of racks from their messages (``id, publish_time, msg_id, plazas, tipo``)."""
    runs = with_runs(m, ["id"], ["publish_time", "msg_id"], ["plazas", "tipo"], bucket_seconds=bucket_days * 86400)
    v = runs.groupBy("id", "run_start").agg(
        F.min_by(F.struct("plazas", "tipo"), F.struct("publish_time", "msg_id")).alias("_v"),
        F.min("publish_time").alias("valid_from"),
        F.max_by(F.col("next.publish_time"), F.struct("publish_time", "msg_id")).alias("valid_to"),
    )
    return v.select("id", "valid_from", "valid_to", F.col("_v.plazas").alias("plazas"), F.col("_v.tipo").alias("tipo"),
                    F.col("valid_to").isNull().alias("is_current"))


def rack_history(spark: SparkSession, source_dir: str, bucket_days: int = 7) -> DataFrame:
    """Versions of each rack: maximal runs of messages with unchanged capacity and kind."""
    m = rack_messages(spark, source_dir).where(F.col("id").isNotNull())
    return rack_versions(m.select("id", "publish_time", "msg_id", "plazas", "tipo"), bucket_days)


def rack_capacity_by_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity and rack count per rack kind (kind trimmed and upper-cased; empty is null)."""
    c = rack_catalog(spark, source_dir)
    k = F.upper(F.regexp_replace(F.col("tipo"), r"^\s+|\s+$", ""))
    c = c.withColumn("kind", F.when(k != "", k))
    return c.groupBy("kind").agg(
        F.count(F.lit(1)).alias("racks"), F.sum("plazas").alias("plazas"), F.avg("plazas").alias("avg_plazas")
    )


LANE_VALUES = ["estado", "vertices", "length_m", "coordinates", "utm_line"]
LANE_COLUMNS = ["lane_id", "estado", "vertices", "length_m", "coordinates", "first_seen", "last_seen", "messages"]


def lane_state_rows(msgs: DataFrame) -> DataFrame:
    m = msgs.withColumn("vertices", F.size("utm_line").cast("int")).withColumn("length_m", polyline_length_m(F.col("utm_line")))
    return m.select(
        "lane_id",
        F.struct("publish_time", "msg_id", *LANE_VALUES).alias("latest"),
        F.col("publish_time").alias("first_seen"), F.col("publish_time").alias("last_seen"),
        F.lit(1).cast("bigint").alias("messages"),
    )


def merge_lane_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lane_id").agg(
        F.max_by("latest", F.struct(F.col("latest.publish_time"), F.col("latest.msg_id"))).alias("latest"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("messages").alias("messages"),
    )


def lane_state_view(state: DataFrame, keep_utm: bool = False) -> DataFrame:
    cols = LANE_VALUES if keep_utm else [c for c in LANE_VALUES if c != "utm_line"]
    return state.select("lane_id", *[F.col("latest")[c].alias(c) for c in cols], "first_seen", "last_seen", "messages")


def lane_catalog_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lane catalogue with the UTM vertices of each lane's latest message kept."""
    return lane_state_view(merge_lane_state(lane_state_rows(lane_messages(spark, source_dir))), keep_utm=True)


def lane_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue of lanes with current state, length and reprojected geometry."""
    return lane_catalog_full(spark, source_dir).select(*LANE_COLUMNS)


def lane_state_history(spark: SparkSession, source_dir: str, bucket_days: int = 7) -> DataFrame:
    """Periods of unchanged state per lane."""
    m = lane_messages(spark, source_dir)
    runs = with_runs(m, ["lane_id"], ["publish_time", "msg_id"], ["estado"], bucket_seconds=bucket_days * 86400)
    p = runs.groupBy("lane_id", "run_start").agg(
        F.first("estado").alias("estado"),
        F.min("publish_time").alias("valid_from"),
        F.max_by(F.col("next.publish_time"), F.struct("publish_time", "msg_id")).alias("valid_to"),
        F.count(F.lit(1)).alias("messages"),
    )
    return p.select("lane_id", "estado", "valid_from", "valid_to", "messages")


def lane_length_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kilometres of lane per state code and the longest lane of each."""
    c = lane_catalog(spark, source_dir)
    return c.groupBy("estado").agg(
        F.count(F.lit(1)).alias("lanes"),
        (F.sum("length_m") / 1000.0).alias("total_km"),
        F.min_by("lane_id", F.struct((-F.col("length_m")).alias("l"), F.col("lane_id"))).alias("longest_lane"),
    )


def lane_components(spark: SparkSession, source_dir: str, touch_m: float = 5.0) -> DataFrame:
    """Connected lane networks: lanes touch when an endpoint of one is within ``touch_m`` of one of the other."""
    lanes = lane_catalog_full(spark, source_dir).where(F.col("vertices") >= 2).select("lane_id", "length_m", "utm_line")
    ends = lanes.select(
        "lane_id",
        F.explode(F.array(F.get(F.col("utm_line"), 0), F.get(F.col("utm_line"), F.size("utm_line") - 1))).alias("p"),
    ).select("lane_id", F.get(F.col("p"), 0).alias("x"), F.get(F.col("p"), 1).alias("y"))
    edges = touching_links(ends, "lane_id", "x", "y", touch_m)
    comp = connected_components(lanes.select(F.col("lane_id").alias("node")), edges)
    j = lanes.join(comp.withColumnRenamed("node", "lane_id"), "lane_id")
    sizes = j.groupBy("component").agg(
        F.count(F.lit(1)).alias("component_lanes"), (F.sum("length_m") / 1000.0).alias("component_km")
    )
    return j.select("lane_id", "component").join(sizes, "component").select(
        "lane_id", "component", "component_lanes", "component_km"
    )
