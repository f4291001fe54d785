"""Learned models over the feeds, trained and scored with Spark ML.

Each model is trained on the earlier part of the period and scored on the rest (a
time-based hold-out), so predictions can be checked against what really happened.  The
newest rows, whose outcome is not known yet, are scored too: they are the forecast, and
their outcome column is null.  Features are built with joins and windows on the derived tables; the
training itself is distributed Spark ML.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.geo import haversine_m
from urbanflow.functions.times import utc_hour_of_day
from urbanflow.operators.sequences import with_neighbours
from urbanflow.plans.common import segment_readings, station_observations
from urbanflow.plans.intensity import intensity_hourly
from urbanflow.plans.stations import hourly_availability, station_availability_hourly, station_latest_state
from urbanflow.session import work_dir

# Metres in a degree of latitude on a sphere of the Earth's mean radius.
_DEGREE_M = math.radians(6_371_008.8)


def _hours(n: int) -> F.Column:
    return F.make_dt_interval(hours=F.lit(n))


def _time_split(df: DataFrame, col: str, train_share: float) -> F.Column:
    """Cut-off instant: rows before it train the model, rows from it on are held out."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    lo = F.unix_micros(bounds.select("lo").scalar())
    hi = F.unix_micros(bounds.select("hi").scalar())
    return F.timestamp_micros((lo + (hi - lo) * F.lit(train_share)).cast("bigint"))


def station_clusters(spark: SparkSession, source_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means areas of stations by position, with each station's distance to its area centre.

    Positions are clustered in metres east and north of the mean station, so that a
    station's area is the one whose centre is nearest on the ground.
    """
    work_dir(spark)
    st = station_latest_state(spark, source_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    st = st.select("uid", "latitude", "longitude").checkpoint()
    n, lat0, lon0 = st.agg(F.count(F.lit(1)), F.avg("latitude"), F.avg("longitude")).first()
    if n == 0:
        return st.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("center_latitude", "double"), ("center_longitude", "double"), ("distance_m", "double"))])
    east_m = _DEGREE_M * math.cos(math.radians(lat0))
    metres = st.withColumns({"_north": (F.col("latitude") - lat0) * _DEGREE_M, "_east": (F.col("longitude") - lon0) * east_m})
    vec = VectorAssembler(inputCols=["_north", "_east"], outputCol="features").transform(metres)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    centres = spark.createDataFrame(
        [(i, lat0 + float(c[0]) / _DEGREE_M, lon0 + float(c[1]) / east_m) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_latitude double, center_longitude double",
    )
    out = model.transform(vec).join(F.broadcast(centres), "cluster")
    return out.select(
        "uid", "latitude", "longitude", F.col("cluster").cast("int").alias("cluster"), "center_latitude",
        "center_longitude",
        haversine_m(F.col("latitude"), F.col("longitude"), F.col("center_latitude"), F.col("center_longitude")).alias("distance_m"),
    )


def _kept(df: DataFrame) -> DataFrame:
    """The table, worked out once and kept in the checkpoint folder.

    Training passes over its rows many times, and each pass would otherwise decode the messages again.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def _hourly_lags(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add the value one hour before, one day before, and, where known, the label one hour after (equi-joins on key and hour)."""
    base = _kept(df.select(key, "hour", F.col(value).alias("y0")))
    prev = base.select(key, (F.col("hour") + _hours(1)).alias("hour"), F.col("y0").alias("y_lag1"))
    day = base.select(key, (F.col("hour") + _hours(24)).alias("hour"), F.col("y0").alias("y_lag24"))
    nxt = base.select(key, (F.col("hour") - _hours(1)).alias("hour"), F.col("y0").alias("label"))
    return (base.join(prev, [key, "hour"], "left").join(day, [key, "hour"], "left").join(nxt, [key, "hour"], "left")
            .withColumn("hour_of_day", utc_hour_of_day(F.col("hour")))
            .withColumn("y_lag1", F.coalesce("y_lag1", "y0")).withColumn("y_lag24", F.coalesce("y_lag24", "y0")))


def _forecast(df: DataFrame, key: str, train_share: float, regressor) -> DataFrame:
    """Predict how far the next hour departs from the present one, and add that to the present value."""
    df = _kept(df)
    cut = _time_split(df, "hour", train_share)
    angle = F.col("hour_of_day") * F.lit(math.tau / 24)
    df = df.withColumns({
        "is_train": F.col("hour") < cut, "change": F.col("label") - F.col("y0"),
        "hour_sin": F.sin(angle), "hour_cos": F.cos(angle),
    })
    feats = VectorAssembler(inputCols=["y0", "y_lag1", "y_lag24", "hour_sin", "hour_cos"], outputCol="features")
    model = Pipeline(stages=[feats, regressor.setLabelCol("change")]).fit(df.where("is_train and label is not null"))
    scored = model.transform(df.where(~F.col("is_train")))
    return scored.select(key, (F.col("hour") + _hours(1)).alias("target_hour"), F.col("label").alias("actual"),
                         (F.col("y0") + F.col("prediction")).alias("predicted"), F.col("y0").alias("last_value"))


def station_availability_forecast(spark: SparkSession, source_dir: str, train_share: float = 0.75) -> DataFrame:
    """Predicted mean free bikes per station for the next hour, scored on the held-out period."""
    h = station_availability_hourly(spark, source_dir).where(F.col("avg_free_bikes").isNotNull())
    return _forecast(_hourly_lags(h, "uid", "avg_free_bikes"), "uid", train_share, LinearRegression(regParam=0.1))


def intensity_forecast(spark: SparkSession, source_dir: str, train_share: float = 0.75, seed: int = 7) -> DataFrame:
    """Predicted next-hour total count per measuring point, scored on the held-out period."""
    h = intensity_hourly(spark, source_dir)
    return _forecast(_hourly_lags(h, "punto_medida", "total"), "punto_medida", train_share,
                     GBTRegressor(maxIter=30, maxDepth=4, seed=seed))


def _classifier(df: DataFrame, inputs: list[str], train_share: float, time_col: str) -> DataFrame:
    df = _kept(df)
    cut = _time_split(df, time_col, train_share)
    df = df.withColumn("is_train", F.col(time_col) < cut)
    enc = OneHotEncoder(inputCols=["hour_of_day"], outputCols=["hour_vec"], handleInvalid="keep")
    feats = VectorAssembler(inputCols=inputs + ["hour_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[enc, feats, lr]).fit(df.where("is_train and label is not null"))
    return model.transform(df.where(~F.col("is_train"))).withColumn("score", vector_to_array("probability")[1])


def station_empty_risk(spark: SparkSession, source_dir: str, train_share: float = 0.75) -> DataFrame:
    """Score for an open station running out of bikes in the next hour, scored on the held-out period."""
    h = hourly_availability(station_observations(spark, source_dir).where(F.col("status") == "OPEN"))
    h = h.where(F.col("min_free_bikes").isNotNull())
    base = _kept(h.select("uid", "hour", "avg_free_bikes", "min_free_bikes", "avg_empty_slots"))
    nxt = base.select("uid", (F.col("hour") - _hours(1)).alias("hour"),
                   (F.col("min_free_bikes") == 0).cast("double").alias("label"))
    df = base.join(nxt, ["uid", "hour"], "left").withColumn("hour_of_day", utc_hour_of_day(F.col("hour")))
    df = df.withColumn("avg_empty_slots", F.coalesce("avg_empty_slots", F.lit(0.0)))
    scored = _classifier(df, ["avg_free_bikes", "min_free_bikes", "avg_empty_slots"], train_share, "hour")
    return scored.select("uid", (F.col("hour") + _hours(1)).alias("target_hour"), "score",
                         F.col("label").cast("boolean").alias("ran_out"))


def congestion_forecast(spark: SparkSession, source_dir: str, train_share: float = 0.75) -> DataFrame:
    """Probability that a segment's next reading is congested, from its current and previous states."""
    r = segment_readings(spark, source_dir)
    nb = with_neighbours(r, ["idtramo"], ["instant"], ["estado"])
    df = nb.select(
        "idtramo", "instant",
        (F.col("estado") == 2).cast("double").alias("now_congested"),
        F.coalesce((F.col("prev.estado") == 2).cast("double"), F.lit(0.0)).alias("prev_congested"),
        (F.col("estado") == 1).cast("double").alias("now_dense"),
        utc_hour_of_day(F.col("instant")).alias("hour_of_day"),
        (F.col("next.estado") == 2).cast("double").alias("label"),
    )
    scored = _classifier(df, ["now_congested", "prev_congested", "now_dense"], train_share, "instant")
    return scored.select("idtramo", "instant", "score", F.col("label").cast("boolean").alias("next_congested"))
