"""Views that join roads, lanes, sensors and stations by distance and follow them hour by hour."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.geo import planar_m
from urbanflow.functions.times import utc_hour
from urbanflow.operators.latest import latest_by
from urbanflow.operators.spatial import within_on_sphere
from urbanflow.plans.common import segment_readings
from urbanflow.plans.intensity import intensity_hourly
from urbanflow.plans.maps import lane_pieces, sensors_near_lanes, stations_with_position
from urbanflow.plans.stations import station_bike_flows
from urbanflow.plans.traffic import CONGESTED, traffic_latest_state
from urbanflow.session import work_dir


def line_pieces(lines: DataFrame, key: str, line: str) -> DataFrame:
    """The straight pieces ``ax, ay, bx, by`` between consecutive vertices of each line, numbered by ``piece``."""
    ends = F.arrays_zip(F.slice(line, 1, F.size(line) - 1).alias("a"), F.slice(line, 2, F.size(line) - 1).alias("b"))
    pieces = lines.where(F.size(line) >= 2).select(key, F.posexplode(ends).alias("piece", "_e"))
    at = lambda end, axis: F.get(F.col(f"_e.{end}"), axis)
    return pieces.select(key, "piece", at("a", 0).alias("ax"), at("a", 1).alias("ay"), at("b", 0).alias("bx"), at("b", 1).alias("by"))


def _point_piece_m(px, py, ax, ay, bx, by):
    """Planar distance from points to straight pieces AB, as arrays."""
    dx, dy = bx - ax, by - ay
    length2 = dx * dx + dy * dy
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / np.where(length2 > 0, length2, 1), 0, 1)
    return np.sqrt((px - ax - t * dx) ** 2 + (py - ay - t * dy) ** 2)


def _side(ax, ay, bx, by, px, py):
    """On which side of the lines AB the points lie, as arrays."""
    return np.sign((bx - ax) * (py - ay) - (by - ay) * (px - ax))


def _piece_distances(ax: pd.Series, ay: pd.Series, bx: pd.Series, by: pd.Series,
                     cx: pd.Series, cy: pd.Series, dx: pd.Series, dy: pd.Series) -> pd.Series:
    a, b, c, d = (ax, ay), (bx, by), (cx, cy), (dx, dy)
    cross = (_side(*a, *b, *c) * _side(*a, *b, *d) < 0) & (_side(*c, *d, *a) * _side(*c, *d, *b) < 0)
    apart = np.minimum(np.minimum(_point_piece_m(*a, *c, *d), _point_piece_m(*b, *c, *d)),
                       np.minimum(_point_piece_m(*c, *a, *b), _point_piece_m(*d, *a, *b)))
    return pd.Series(np.where(cross, 0.0, apart))


def piece_distance_m(one: list[Column], other: list[Column]) -> Column:
    """Least planar distance between two straight pieces, each given as ``ax, ay, bx, by``; 0 if they cross."""
    return F.pandas_udf(_piece_distances, "double")(*one, *other)


def _cells_along(pieces: DataFrame, step_m: float, cell_m: float) -> DataFrame:
    """Pieces with the grid cells ``_x``, ``_y`` of points at most ``step_m`` apart along them."""
    count = F.greatest(F.lit(1), F.ceil(planar_m(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")) / step_m)).cast("int")
    points = pieces.withColumn("_n", count).withColumn("_i", F.explode(F.sequence(F.lit(0), "_n")))
    cell = lambda a, b: F.floor((F.col(a) + F.col("_i") / F.col("_n") * (F.col(b) - F.col(a))) / cell_m)
    return points.select(*pieces.columns, cell("ax", "bx").alias("_x"), cell("ay", "by").alias("_y")).distinct()


def pieces_within(pieces: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """The ``pieces`` (with ``piece``) that lie within ``radius_m`` of a piece of ``others``, once for each of its ``other_id``.

    Points a radius apart along both stand for them: if two pieces come within the radius, two such points
    are at most twice as far apart, so they lie in the same or in neighbouring cells of that size.
    """
    ends = ["ax", "ay", "bx", "by"]
    own = _cells_along(pieces, radius_m, 2 * radius_m)
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in itertools.product((-1, 0, 1), repeat=2)])
    far = _cells_along(others, radius_m, 2 * radius_m).withColumn("_o", F.explode(around)).select(
        "other_id", *[F.col(c).alias(f"o{c}") for c in ends], (F.col("_x") + F.col("_o.i")).alias("_x"), (F.col("_y") + F.col("_o.j")).alias("_y"))
    near = piece_distance_m([F.col(c) for c in ends], [F.col(f"o{c}") for c in ends]) <= radius_m
    # Pieces whose surrounding boxes are farther apart need no exact distance.
    apart = lambda a, b: F.greatest(F.least(f"o{a}", f"o{b}") - F.greatest(a, b), F.least(a, b) - F.greatest(f"o{a}", f"o{b}"))
    close = (apart("ax", "bx") <= radius_m) & (apart("ay", "by") <= radius_m)
    # The work lies in the pairs, not in the few bytes of the pieces, so the number of tasks is set here.
    tasks = 4 * pieces.sparkSession.sparkContext.defaultParallelism
    pairs = own.repartition(tasks, "_x", "_y").join(far.distinct().repartition(tasks, "_x", "_y"), ["_x", "_y"])
    return pairs.where(close & near).select(*pieces.columns, "other_id").distinct()


def _hourly_congestion(readings: DataFrame) -> DataFrame:
    """Readings per road and hour, and how many of them are congested."""
    return readings.groupBy("idtramo", utc_hour(F.col("instant")).alias("hour")).agg(
        F.count("*").alias("readings"), F.count_if(F.col("estado") == CONGESTED).alias("congested"))


def _sums_over_roads(near: pd.DataFrame, hours: pd.DataFrame) -> pd.DataFrame:
    """Per lane and hour, the roads near the lane that have readings, their length and its congested part.

    ``near`` has the length of each road near each lane, ``hours`` the congested share of each road's readings.
    """
    road, roads = pd.factorize(hours["idtramo"])
    hour, all_hours = pd.factorize(hours["hour"])
    lane, lanes = pd.factorize(near["lane_id"])
    seen, congested, length = np.zeros((len(roads), len(all_hours))), np.zeros((len(roads), len(all_hours))), np.zeros((len(lanes), len(roads)))
    seen[road, hour], congested[road, hour] = 1, hours["share"]
    at = pd.Index(roads).get_indexer(near["idtramo"])
    length[lane[at >= 0], at[at >= 0]] = near["near_m"][at >= 0]
    counts = np.rint((length > 0).astype(float) @ seen).astype(np.int64)
    i, j = np.nonzero(counts)
    return pd.DataFrame({"lane_id": lanes[i], "hour": all_hours[j], "roads": counts[i, j],
                         "road_m": (length @ seen)[i, j], "congested_m": (length @ congested)[i, j]})


def lane_hours(near: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per lane and hour, the ``roads`` near it with readings, their ``road_m`` and the ``congested_m`` of it.

    ``near`` has ``lane_id``, ``tile``, ``idtramo`` and ``near_m``.  Lanes of a tile share most of their roads, so each road's
    hours go to a tile once, not to each of its lanes, and 30 days at a time.
    """
    hour = F.unix_micros("hour")
    hours = hourly.select("idtramo", hour.alias("hour"), F.floor(hour / F.lit(30 * 86_400_000_000)).alias("span"),
                          (F.col("congested") / F.col("readings")).alias("share"))
    by_tile = near.select("tile", "idtramo").distinct().join(hours, "idtramo")
    lanes = near.join(hours.select("span").distinct(), how="cross")
    # Both sides come from the same tables, so their columns need names of their own.
    renamed = lambda df: df.select(*[F.col(c).alias(c) for c in df.columns]).groupBy("tile", "span")
    sums = renamed(lanes).cogroup(renamed(by_tile)).applyInPandas(
        _sums_over_roads, "lane_id string, hour bigint, roads bigint, road_m double, congested_m double")
    return sums.withColumn("hour", F.timestamp_micros("hour"))


def congestion_near_lanes(spark: SparkSession, source_dir: str, radius_m: float = 300.0) -> DataFrame:
    """Per bike lane and hour, how much of the road length near it is congested."""
    work_dir(spark)
    readings = segment_readings(spark, source_dir)
    newest = readings.groupBy("idtramo").agg(latest_by([], ["instant", "msg_id"], ["utm_line"])["utm_line"].alias("utm_line"))
    lanes = lane_pieces(spark, source_dir).withColumnRenamed("lane_id", "other_id").checkpoint()
    pieces = line_pieces(newest, "idtramo", "utm_line").checkpoint()
    length = planar_m(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    roads = pieces_within(pieces, lanes, radius_m).groupBy("other_id", "idtramo").agg(F.sum(length).alias("near_m")).where("near_m > 0")
    tiles = lanes.groupBy("other_id").agg(F.min(F.format_string("%d %d", *[F.floor(F.col(c) / (2 * radius_m)) for c in ("ax", "ay")])).alias("tile"))
    near = roads.join(tiles, "other_id").withColumnRenamed("other_id", "lane_id").checkpoint()
    hourly = lane_hours(near, _hourly_congestion(readings).checkpoint())
    return hourly.withColumn("share", F.least(F.lit(1.0), F.col("congested_m") / F.col("road_m")))


def sensor_lane_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bike lane and hour, what the loop detectors on it counted."""
    on_lane = sensors_near_lanes(spark, source_dir).where("on_lane").select("punto_medida", "lane_id")
    counted = intensity_hourly(spark, source_dir).join(on_lane, "punto_medida")
    return counted.groupBy("lane_id", "hour").agg(
        F.count("*").alias("sensors"), F.sum("readings").alias("readings"), F.sum("total").alias("total")
    ).withColumn("per_sensor", F.col("total") / F.col("sensors"))


def station_congestion_link(spark: SparkSession, source_dir: str, radius_m: float = 300.0) -> DataFrame:
    """Per station, how the bikes taken in an hour go with congestion on the roads around it."""
    vertices = traffic_latest_state(spark, source_dir).select("idtramo", F.explode("location.coordinates").alias("p")).select(
        "idtramo", F.get("p", 1).alias("latitude"), F.get("p", 0).alias("longitude"))
    near = within_on_sphere(stations_with_position(spark, source_dir), vertices, "uid", radius_m).select(
        F.col("_qk").alias("uid"), "idtramo").distinct().checkpoint()
    congestion = near.join(_hourly_congestion(segment_readings(spark, source_dir)), "idtramo").groupBy("uid", "hour").agg(
        (F.sum("congested") / F.sum("readings")).alias("congestion"))
    hours = congestion.join(station_bike_flows(spark, source_dir).select("uid", "hour", "taken"), ["uid", "hour"])
    varies = (F.min("congestion") < F.max("congestion")) & (F.min("taken") < F.max("taken"))
    # The built-in correlation fails where one side never changes.
    correlation = F.try_divide(F.covar_pop("congestion", "taken"), F.stddev_pop("congestion") * F.stddev_pop("taken"))
    linked = hours.groupBy("uid").agg(
        F.count("*").alias("hours"), F.avg("congestion").alias("avg_congestion"), F.avg("taken").alias("avg_taken"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
    return near.groupBy("uid").agg(F.count("*").alias("segments")).join(linked, "uid", "left").select(
        "uid", "segments", F.coalesce("hours", F.lit(0)).alias("hours"), "avg_congestion", "avg_taken", "correlation")
