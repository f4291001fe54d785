"""Plans for moving bikes between stations: what to move now, and where bikes are usually missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.functions.geo import EARTH_RADIUS_M
from urbanflow.functions.times import utc_date, utc_hour_of_day
from urbanflow.operators.sequences import with_neighbours
from urbanflow.operators.spatial import within_on_sphere
from urbanflow.plans.common import station_observations
from urbanflow.plans.models import station_clusters
from urbanflow.plans.stations import station_latest_state
from urbanflow.session import work_dir

_MOVES = "from_uid bigint, to_uid bigint, bikes bigint, distance_m double"


def _match(pairs: DataFrame) -> DataFrame:
    """Moves of the greedy plan over the given pairs (``from_uid``, ``to_uid``, ``distance_m``, ``spare``, ``needed``).

    A pair that is the closest one for both of its stations is taken whatever happens elsewhere.
    Each round takes all such pairs at once, so the rounds are few and no task sees all stations.
    """
    spark = pairs.sparkSession
    order = F.struct("distance_m", "from_uid", "to_uid")
    giver, receiver = Window.partitionBy("from_uid"), Window.partitionBy("to_uid")
    moves = []
    while True:
        chosen = pairs.withColumn("_first", F.min(order).over(giver) == order)
        chosen = chosen.withColumn("bikes", F.when(F.col("_first") & (F.min(order).over(receiver) == order), F.least("spare", "needed")))
        chosen = chosen.withColumn("_got", F.coalesce(F.sum("bikes").over(receiver), F.lit(0)))
        chosen = chosen.withColumn("_gave", F.coalesce(F.sum("bikes").over(giver), F.lit(0))).checkpoint()
        taken = chosen.where("bikes is not null").select("from_uid", "to_uid", "bikes", "distance_m")
        if taken.isEmpty():
            return reduce(DataFrame.unionByName, moves, spark.createDataFrame([], _MOVES))
        moves.append(taken)
        pairs = chosen.select("from_uid", "to_uid", "distance_m", (F.col("spare") - F.col("_gave")).alias("spare"),
                              (F.col("needed") - F.col("_got")).alias("needed")).where("spare > 0 and needed > 0")


def plan_moves(stations: DataFrame, start_m: float = 500.0, growth: float = 4.0, most_pairs: int = 1_000_000) -> DataFrame:
    """Bikes to move between ``stations`` (``uid``, ``latitude``, ``longitude``, ``surplus``) until none is spare or none is missing.

    The closest pair of a station with a surplus and one with a deficit comes first, ties by the giving, then the
    receiving ``uid``; it moves as many bikes as both allow.  Pairs are matched within a radius first, and stations
    left over within a wider one.  Once at most ``most_pairs`` pairs are left, no radius is needed.
    """
    work_dir(stations.sparkSession)
    left = stations.where("surplus <> 0").select("uid", "latitude", "longitude", F.col("surplus").cast("bigint").alias("surplus")).checkpoint()
    moves, radius, widest = [], start_m, 4 * EARTH_RADIUS_M
    while True:
        givers, receivers = left.agg(F.count_if(F.col("surplus") > 0), F.count_if(F.col("surplus") < 0)).first()
        if not givers or not receivers or radius > widest * growth:
            return reduce(DataFrame.unionByName, moves, stations.sparkSession.createDataFrame([], _MOVES))
        if givers * receivers <= most_pairs:
            radius = widest
        missing = left.where("surplus < 0").select(F.col("uid").alias("to_uid"), "latitude", "longitude", (-F.col("surplus")).alias("needed"))
        near = within_on_sphere(left.where("surplus > 0"), missing, "uid", radius)
        spare = left.select(F.col("uid").alias("from_uid"), F.col("surplus").alias("spare"))
        pairs = near.select(F.col("_qk").alias("from_uid"), "to_uid", "distance_m", "needed").join(spare, "from_uid")
        moves.append(_match(pairs))
        moved = moves[-1].select(F.explode(F.array(
            F.struct(F.col("from_uid").alias("uid"), (-F.col("bikes")).alias("change")), F.struct(F.col("to_uid").alias("uid"), F.col("bikes").alias("change"))
        )).alias("m")).groupBy("m.uid").agg(F.sum("m.change").alias("change"))
        left = left.join(moved, "uid", "left").select(
            "uid", "latitude", "longitude", (F.col("surplus") + F.coalesce("change", F.lit(0))).alias("surplus")
        ).where("surplus <> 0").checkpoint()
        radius *= growth


def rebalancing_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which bikes to move now, so that open stations get back to half full over short distances."""
    usable = "status = 'OPEN' and latitude is not null and longitude is not null and free_bikes >= 0 and empty_slots >= 0"
    stations = station_latest_state(spark, source_dir).where(usable)
    target = F.floor((F.col("free_bikes") + F.col("empty_slots")) / 2)
    return plan_moves(stations.select("uid", "latitude", "longitude", (F.col("free_bikes") - target).alias("surplus")))


def missing_bikes(observations: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area and hour of day, the bikes that riders would have taken but did not find.

    Nobody can take a bike from an empty station, so its demand is unseen.  It is taken to be what the area's
    stocked stations lose per hour at that time of day.  ``areas`` has ``uid`` and ``area``.
    """
    nb = with_neighbours(observations, ["uid"], ["instant"], ["status", "free_bikes"])
    both = (F.col("status") == "OPEN") & (F.col("prev.status") == "OPEN") & F.col("free_bikes").isNotNull()
    before, hours = F.col("prev.free_bikes"), (F.unix_micros("instant") - F.unix_micros("prev.instant")) / 3_600_000_000
    pairs = nb.where(both & before.isNotNull()).select(
        "uid", utc_hour_of_day(F.col("instant")).cast("int").alias("hour_of_day"), utc_date(F.col("instant")).alias("date"),
        F.when(before != 0, F.greatest(before - F.col("free_bikes"), F.lit(0))).otherwise(0).alias("taken"),
        F.when(before != 0, hours).otherwise(0.0).alias("stocked_hours"), F.when(before == 0, hours).otherwise(0.0).alias("empty_hours"),
    )
    sums = ["taken", "stocked_hours", "empty_hours"]
    daily = pairs.join(areas, "uid").groupBy("area", "hour_of_day", "date").agg(*[F.sum(c).alias(c) for c in sums])
    hourly = daily.groupBy("area", "hour_of_day").agg(F.count("*").alias("days"), *[F.sum(c).alias(c) for c in sums])
    members = areas.groupBy("area").agg(F.sort_array(F.collect_list("uid")).alias("stations"))
    rate = F.when(F.col("stocked_hours") > 0, F.col("taken") / F.col("stocked_hours"))
    return hourly.join(members, "area").select(
        "area", "hour_of_day", "stations", "days", F.col("taken").cast("bigint").alias("taken"), "stocked_hours", "empty_hours",
        (rate * F.col("empty_hours") / F.col("days")).alias("shortfall"),
    )


def station_rebalancing_needs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected shortfall of bikes per area of stations and hour of day, for planning routes."""
    areas = station_clusters(spark, source_dir).select("uid", F.col("cluster").alias("area"))
    return missing_bikes(station_observations(spark, source_dir), areas.checkpoint())
