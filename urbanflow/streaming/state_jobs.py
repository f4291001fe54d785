"""Stateful streams: message dedup, keyed current-state tables, hourly sensor totals, event-time windows.

Keyed tables (station state, segment state, rack and lane catalogues) are merged
from each micro-batch with the same row and merge functions the batch views use, so
after any prefix of the stream the table equals the batch answer over that prefix.
Redeliveries are dropped by streaming deduplication on ``msg_id`` before the merge;
that state lives in the checkpoint, so a restart never counts a message twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.functions.times import iso_instant, utc_date, utc_hour
from urbanflow.operators import feeds as FD
from urbanflow.plans import racks_lanes as RL
from urbanflow.plans import stations as ST
from urbanflow.plans import traffic as TR
from urbanflow.plans.intensity import hourly_totals
from urbanflow.session import job_dir
from urbanflow.sources.messages import FEEDS, spread, stream_messages
from urbanflow.streaming.storage import BucketedTable, by_key, read_parquet_or_empty, source_tag


def _await(q) -> None:
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _name(*parts: str) -> str:
    return "_".join(parts).replace("-", "_").replace(".", "_")


# ---------------------------------------------------------------- dedup

def message_dedup_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the five message tables, keep each (feed, msg_id) once, and return the deduplicated table."""
    base = root or job_dir(spark, "streams", source_tag(source_dir), "message_dedup")
    streams = [stream_messages(spark, source_dir, f).select(F.lit(f).alias("feed"), "*") for f in FEEDS]
    union = reduce(lambda a, b: a.unionByName(b), streams)
    q = (
        union.dropDuplicates(["feed", "msg_id"])
        .writeStream.queryName(_name("message_dedup", source_tag(source_dir)))
        .format("parquet").option("path", f"{base}/table").option("checkpointLocation", f"{base}/_checkpoint")
        .outputMode("append").trigger(availableNow=True).start()
    )
    _await(q)
    schema = "feed string, msg_id bigint, publish_time timestamp, value string"
    return read_parquet_or_empty(spark, f"{base}/table", T._parse_datatype_string(schema))


# ---------------------------------------------------------------- keyed tables

def run_keyed_table(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    name: str,
    key: str,
    prepare: Callable[[DataFrame], DataFrame],
    rows: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    view: Callable[[DataFrame], DataFrame],
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge each micro-batch of a feed into a table by ``key`` and return its current view."""
    base = root or job_dir(spark, "streams", source_tag(source_dir), name)
    table = BucketedTable(spark, f"{base}/table", by_key(key))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = merge(rows(prepare(FD.valid(FD.decode(feed, spread(batch))))))
        table.update(new, lambda stored, own: own if stored is None else merge(stored.unionByName(own)), batch_id)

    q = (
        stream_messages(spark, source_dir, feed, max_files_per_trigger)
        .dropDuplicates(["msg_id"])
        .writeStream.queryName(_name(name, source_tag(source_dir)))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(sink).trigger(availableNow=True).start()
    )
    _await(q)
    current = table.read()
    if current is None:
        empty = spark.createDataFrame([], "msg_id bigint, publish_time timestamp, value string")
        current = merge(rows(prepare(FD.valid(FD.decode(feed, empty)))))
    return view(current)


def _with_instant(col: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumn("instant", iso_instant(F.col(col)))


def _rack_prepare(df: DataFrame) -> DataFrame:
    return df.select("msg_id", "publish_time", "id", "plazas", "tipo",
                     F.get(F.col("coordinates"), 0).alias("easting"), F.get(F.col("coordinates"), 1).alias("northing"),
                     "latitude", "longitude")


def _lane_prepare(df: DataFrame) -> DataFrame:
    return df.where(F.col("lane_id").isNotNull()).select(
        "msg_id", "publish_time", "lane_id", "estado", "utm_line", F.col("geometry.coordinates").alias("coordinates"))


def station_latest_state(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Keyed current state per station, upserted from the stream."""
    return run_keyed_table(spark, source_dir, "stations", "station_latest_state", "uid", _with_instant("timestamp"),
                           ST.station_state_rows, ST.merge_station_state, ST.station_state_view, **options)


def traffic_latest_state(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Keyed current congestion state per road segment, upserted from the stream."""
    return run_keyed_table(spark, source_dir, "traffic", "traffic_latest_state", "idtramo", _with_instant("modified"),
                           TR.traffic_state_rows, TR.merge_traffic_state, TR.traffic_state_view, **options)


def rack_catalog(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rack catalogue upserted from repeated feed polls."""
    return run_keyed_table(spark, source_dir, "parking", "rack_catalog", "id", _rack_prepare,
                           RL.rack_state_rows, RL.merge_rack_state, RL.rack_state_view, **options)


def lane_catalog(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Lane catalogue upserted from repeated feed polls."""
    return run_keyed_table(spark, source_dir, "lanes", "lane_catalog", "lane_id", _lane_prepare,
                           RL.lane_state_rows, RL.merge_lane_state,
                           lambda s: RL.lane_state_view(s).select(*RL.LANE_COLUMNS), **options)


def rack_history_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Rack version history merged per micro-batch.

    Each batch's rack messages are added to a log by bucket.  Versions are built again for the
    buckets that the batch touched, from their whole log, as a late message can split or
    close a version anywhere in its rack's history.
    """
    base = root or job_dir(spark, "streams", source_tag(source_dir), "rack_history")
    bucket, log = by_key("id"), f"{base}/log"
    history = BucketedTable(spark, f"{base}/history", bucket)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = _rack_prepare(FD.valid(FD.decode("parking", spread(batch)))).where(F.col("id").isNotNull()).select(
            "id", "publish_time", "msg_id", "plazas", "tipo")

        def rebuilt(_: DataFrame | None, own: DataFrame) -> DataFrame:
            own.withColumn("log_bucket", bucket).write.mode("overwrite").partitionBy("log_bucket").parquet(f"{log}/batch_id={batch_id}")
            touched = [r["log_bucket"] for r in own.select(bucket.alias("log_bucket")).distinct().collect()]
            schema = own.schema.add("log_bucket", "string").add("batch_id", "long")
            logged = spark.read.schema(schema).parquet(log).where(F.col("log_bucket").isin(touched) & (F.col("batch_id") <= batch_id))
            return RL.rack_versions(logged.select(*own.columns))

        history.update(new, rebuilt, batch_id)

    q = (
        stream_messages(spark, source_dir, "parking", max_files_per_trigger).dropDuplicates(["msg_id"])
        .writeStream.queryName(_name("rack_history", source_tag(source_dir)))
        .option("checkpointLocation", f"{base}/_checkpoint").foreachBatch(sink).trigger(availableNow=True).start()
    )
    _await(q)
    current = history.read()
    if current is None:
        return spark.createDataFrame([], "id string, valid_from timestamp, valid_to timestamp, plazas double, "
                                         "tipo string, is_current boolean")
    return current


# ---------------------------------------------------------------- hourly sensor totals

HOURLY_SCHEMA = "punto_medida string, hour timestamp, readings bigint, total double, avg_intensity double, max_intensity double"


def intensity_hourly_stream(
    spark: SparkSession, source_dir: str, root: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly per-sensor totals kept up to date while readings stream in.

    Each batch adds its readings to a table laid out by day, and only the hours it
    touched are computed again, from all their readings.  However late a reading comes,
    it counts; of its copies the one with the largest ``msg_id`` does, so a batch that is
    run again changes nothing.
    """
    base = root or job_dir(spark, "streams", source_tag(source_dir), "intensity_hourly")
    readings = f"{base}/readings"
    table = BucketedTable(spark, f"{base}/table", utc_date(F.col("hour")).cast("string"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = (
            FD.valid(FD.decode("intensity", spread(batch)))
            .withColumn("event_time", iso_instant(F.col("timestamp")))
            .where(F.col("event_time").isNotNull() & F.col("punto_medida").isNotNull())
            .select("punto_medida", F.col("timestamp").alias("modified"), "event_time", "msg_id", "intensidad",
                    utc_hour(F.col("event_time")).alias("hour"), utc_date(F.col("event_time")).alias("day"))
            .persist()
        )
        try:
            new.repartition("day", F.pmod(F.xxhash64("punto_medida"), F.lit(16))).write.mode("append").partitionBy("day").parquet(readings)
            days = [r["day"] for r in new.select("day").distinct().collect()]
            touched = new.select("punto_medida", "hour").distinct()

            def recounted(stored: DataFrame | None, hours: DataFrame) -> DataFrame:
                readings_of_days = spark.read.schema(new.schema).parquet(readings).where(F.col("day").isin(days))
                latest = readings_of_days.join(hours, ["punto_medida", "hour"], "left_semi").groupBy(
                    "punto_medida", "modified", "event_time"
                ).agg(F.max_by("intensidad", "msg_id").alias("intensidad"))
                totals = hourly_totals(latest.where(F.col("intensidad") >= 0))
                return totals if stored is None else stored.join(hours, ["punto_medida", "hour"], "left_anti").unionByName(totals)

            table.update(touched, recounted, batch_id)
        finally:
            new.unpersist()

    q = (
        stream_messages(spark, source_dir, "intensity", max_files_per_trigger)
        .writeStream.queryName(_name("intensity_hourly", source_tag(source_dir)))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(sink).trigger(availableNow=True).start()
    )
    _await(q)
    current = table.read()
    return spark.createDataFrame([], HOURLY_SCHEMA) if current is None else current


# ---------------------------------------------------------------- event-time windows

def _run_window_stream(spark: SparkSession, name: str, source_dir: str, df: DataFrame, root: str | None) -> DataFrame:
    base = root or job_dir(spark, "streams", source_tag(source_dir), name)
    q = (
        df.writeStream.queryName(_name(name, source_tag(source_dir))).format("parquet")
        .option("path", f"{base}/table").option("checkpointLocation", f"{base}/_checkpoint")
        .outputMode("append").trigger(availableNow=True).start()
    )
    _await(q)
    return read_parquet_or_empty(spark, f"{base}/table", df.schema)


def intensity_stream_windows(
    spark: SparkSession, source_dir: str, window: str = "30 minutes", slide: str = "5 minutes",
    lateness: str = "1 hour", root: str | None = None,
) -> DataFrame:
    """Per-sensor sums of intensity in sliding event-time windows; readings later than the watermark are dropped.

    A window is written once the watermark passes its end (append mode), so its
    values are final.
    """
    r = (
        FD.valid(FD.decode("intensity", stream_messages(spark, source_dir, "intensity")))
        .withColumn("event_time", iso_instant(F.col("timestamp")))
        .where(F.col("event_time").isNotNull() & (F.col("intensidad") >= 0))
        .withWatermark("event_time", lateness)
        .dropDuplicates(["punto_medida", "timestamp", "event_time"])
    )
    agg = r.groupBy(F.window("event_time", window, slide).alias("w"), "punto_medida").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("intensidad").alias("total")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "punto_medida",
             "readings", "total")
    return _run_window_stream(spark, "intensity_windows", source_dir, agg, root)


def traffic_state_windows(
    spark: SparkSession, source_dir: str, window: str = "15 minutes", lateness: str = "30 minutes",
    root: str | None = None,
) -> DataFrame:
    """Readings per congestion state in tumbling event-time windows; too-late readings are dropped."""
    r = (
        FD.valid(FD.decode("traffic", stream_messages(spark, source_dir, "traffic")))
        .withColumn("event_time", iso_instant(F.col("modified")))
        .where(F.col("event_time").isNotNull() & F.col("idtramo").isNotNull())
        .withWatermark("event_time", lateness)
        .dropDuplicates(["idtramo", "event_time"])
    )
    agg = r.groupBy(F.window("event_time", window).alias("w"), "estado").agg(
        F.count(F.lit(1)).alias("readings")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "estado", "readings")
    return _run_window_stream(spark, "traffic_windows", source_dir, agg, root)
