"""Query-level properties on the odd tables (nulls, repeated rows, repeated keys) and SQL cross-checks."""

import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import messages
from urbanflow.plans import ingest, intensity, maps, racks_lanes, stations, traffic


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _unique(df, keys):
    return df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


def test_counts_reconcile(spark, odd):
    counts = {r.feed: r for r in ingest.feed_counts(spark, odd).collect()}
    rej = {r.feed: r.n for r in ingest.rejected_messages(spark, odd).groupBy("feed").agg(F.sum("deliveries").alias("n")).collect()}
    for feed, r in counts.items():
        assert r.documents + r.rejected == r.messages
        assert rej.get(feed, 0) == r.rejected


def test_keys_are_unique(spark, odd):
    cases = [
        (intensity.reading_dedup, ["punto_medida", "modified"]), (intensity.sensor_catalog, ["punto_medida"]),
        (stations.station_latest_state, ["uid"]), (traffic.traffic_latest_state, ["idtramo"]),
        (racks_lanes.rack_catalog, ["id"]), (racks_lanes.lane_catalog, ["lane_id"]),
        (stations.station_status_intervals, ["uid", "start"]), (traffic.congestion_episodes, ["idtramo", "start"]),
        (racks_lanes.rack_history, ["id", "valid_from"]), (ingest.rejected_messages, ["feed", "msg_id"]),
        (ingest.snapshot_split, ["snapshot_id", "position"]), (ingest.state_codes, ["raw", "code"]),
    ]
    for fn, keys in cases:
        assert _unique(fn(spark, odd), keys), fn.__name__


def test_traffic_shares_sum_to_one(spark, odd):
    for r in traffic.traffic_state_share(spark, odd).collect():
        total = r.share_free + r.share_dense + r.share_congested + r.share_closed + r.share_other
        assert total == pytest.approx(1.0)


def test_quantile_ranks(spark, odd):
    q = {r.punto_medida: r for r in intensity.intensity_quantiles(spark, odd).collect()}
    values = {}
    for r in intensity.reading_dedup(spark, odd).where("intensidad >= 0 and event_time is not null").collect():
        values.setdefault(r.punto_medida, []).append(r.intensidad)
    for pm, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[pm].readings == n
        for p, val in ((0.5, q[pm].p50), (0.9, q[pm].p90), (0.99, q[pm].p99)):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == val]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_sample_is_stable_and_nested(spark, odd):
    a = {(r.punto_medida, r.modified) for r in intensity.intensity_reading_sample(spark, odd, 0.05, 9).collect()}
    b = {(r.punto_medida, r.modified) for r in intensity.intensity_reading_sample(spark, odd, 0.05, 9).collect()}
    c = {(r.punto_medida, r.modified) for r in intensity.intensity_reading_sample(spark, odd, 0.2, 9).collect()}
    n = intensity.reading_dedup(spark, odd).count()
    assert a == b and a <= c
    assert abs(len(a) - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1


def test_approx_sensors_close_to_exact(spark, odd):
    approx = {r.day: r.approx_sensors for r in intensity.sensors_per_day_approx(spark, odd).collect()}
    from urbanflow.functions.times import iso_instant, utc_date
    from urbanflow.plans.common import valid_messages
    exact = {r.day: r.n for r in valid_messages(spark, odd, "intensity")
             .withColumn("day", utc_date(iso_instant(F.col("timestamp")))).where("day is not null")
             .groupBy("day").agg(F.count_distinct("punto_medida").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(1, 0.05 * n)


def test_bike_flow_identity(spark, odd):
    flows = stations.station_bike_flows(spark, odd).groupBy("uid").agg(
        (F.sum("taken") - F.sum("returned")).alias("net"))
    from urbanflow.plans.common import station_observations
    obs = station_observations(spark, odd).where("free_bikes is not null").groupBy("uid").agg(
        (F.min_by("free_bikes", "instant") - F.max_by("free_bikes", "instant")).alias("net"))
    nets = {r.uid: r.net for r in flows.collect()}
    # A station seen once has no pair of observations and no flow.
    assert {r.uid: r.net for r in obs.collect()} == {r.uid: nets.get(r.uid, 0) for r in obs.collect()}


def test_top_busy_ranks(spark, odd):
    rows = stations.top_busy_stations(spark, odd).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.day, []).append(r)
    for rs in by_day.values():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 10
        assert all((a.movements, -a.uid) >= (b.movements, -b.uid) for a, b in zip(rs, rs[1:]))


def test_histories_alternate(spark, odd):
    for r in racks_lanes.lane_state_history(spark, odd).collect():
        assert r.messages >= 1
    rows = sorted(stations.station_status_intervals(spark, odd).collect(), key=lambda r: (r.uid, r.start))
    for a, b in zip(rows, rows[1:]):
        if a.uid == b.uid:
            assert a.status != b.status and a.end == b.start


def test_map_views_cover_entities(spark, odd):
    st = stations.station_latest_state(spark, odd).where("latitude is not null and longitude is not null").count()
    assert maps.racks_near_stations(spark, odd).count() == st
    assert maps.nearest_station_per_rack(spark, odd).count() == racks_lanes.rack_catalog(spark, odd).count()
    grid = maps.grid_activity(spark, odd).agg(F.sum("stations")).first()[0]
    assert grid == st


REFERENCE_SQL = {
    "message_dedup": (ingest.message_dedup, ingest.MESSAGE_DEDUP_SQL),
    "busiest_sensors": (intensity.busiest_sensors, intensity.BUSIEST_SENSORS_SQL),
    "state_codes": (ingest.state_codes, ingest.STATE_CODES_SQL),
    "intensity_daily_totals": (intensity.intensity_daily_totals, intensity.DAILY_TOTALS_SQL),
    "intensity_hour_profile": (intensity.intensity_hour_profile, intensity.HOUR_PROFILE_SQL),
    "station_occupancy_profile": (stations.station_occupancy_profile, stations.OCCUPANCY_PROFILE_SQL),
    "rack_capacity_by_kind": (racks_lanes.rack_capacity_by_kind, racks_lanes.CAPACITY_BY_KIND_SQL),
    "traffic_state_share": (traffic.traffic_state_share, traffic.STATE_SHARE_SQL),
    "top_congested_segments": (traffic.top_congested_segments, traffic.TOP_CONGESTED_SQL),
    "intensity_hourly": (intensity.intensity_hourly, intensity.HOURLY_SQL),
    "traffic_hourly_states": (traffic.traffic_hourly_states, traffic.HOURLY_STATES_SQL),
    "station_availability_hourly": (stations.station_availability_hourly, stations.AVAILABILITY_HOURLY_SQL),
    "station_bike_flows": (stations.station_bike_flows, stations.BIKE_FLOWS_SQL),
    "station_status_intervals": (stations.station_status_intervals, stations.STATUS_INTERVALS_SQL),
    "traffic_state_changes": (traffic.traffic_state_changes, traffic.STATE_CHANGES_SQL),
    "congestion_episodes": (traffic.congestion_episodes, traffic.EPISODES_SQL),
    "sensor_gaps": (intensity.sensor_gaps, intensity.GAPS_SQL),
    "stuck_sensors": (intensity.stuck_sensors, intensity.STUCK_SQL),
    "intensity_anomalies": (intensity.intensity_anomalies, intensity.ANOMALIES_SQL),
    "station_empty_full_episodes": (stations.station_empty_full_episodes, stations.EMPTY_FULL_SQL),
    "network_availability_timeline": (stations.network_availability_timeline, stations.NETWORK_TIMELINE_SQL),
    "top_busy_stations": (stations.top_busy_stations, stations.TOP_BUSY_SQL),
    "stale_segments": (traffic.stale_segments, traffic.STALE_SQL),
    "station_dock_gaps": (stations.station_dock_gaps, stations.DOCK_GAPS_SQL),
    "hourly_dashboard": (maps.hourly_dashboard, maps.HOURLY_DASHBOARD_SQL),
    "lane_length_by_state": (racks_lanes.lane_length_by_state, racks_lanes.LANE_LENGTH_BY_STATE_SQL),
    "lane_state_history": (racks_lanes.lane_state_history, racks_lanes.LANE_STATE_HISTORY_SQL),
    "source_times": (ingest.source_times, ingest.SOURCE_TIMES_SQL),
    "late_messages": (ingest.late_messages, ingest.LATE_MESSAGES_SQL),
    "station_latest_state": (stations.station_latest_state, stations.LATEST_STATE_SQL),
    "rack_history": (racks_lanes.rack_history, racks_lanes.RACK_HISTORY_SQL),
    "segment_lengths": (traffic.segment_lengths, traffic.SEGMENT_LENGTHS_SQL),
    "congested_length_timeline": (traffic.congested_length_timeline, traffic.CONGESTED_LENGTH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, name, folder):
    src = os.path.join(data_dir, folder)
    fn, sql = REFERENCE_SQL[name]
    con = duckdb.connect()
    for f in glob.glob(f"{src}/*_msgs.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    got_rows = [tuple(r[c] for c in cols) for r in fn(spark, src).collect()]

    def norm(rows):
        out = []
        for r in rows:
            out.append(tuple(round(x, 9) if isinstance(x, float) else (x.timestamp() if hasattr(x, "timestamp") else x)
                             for x in r))
        return sorted(out, key=str)
    assert norm(got_rows) == norm(expected)


def test_state_shares_shuffle_counts_only(spark, odd):
    plan = traffic.traffic_state_share(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 2
    # No line is reprojected for a count of states.
    assert "cosh" not in plan.lower() and "SortAggregate" not in plan


def test_number_and_text_states_have_codes_of_their_own(spark, scratch):
    # Made-up messages: the same state once as a number, once as text.
    for table, wrap in (("traffic_msgs", '{"estado": %s}'), ("lane_msgs", '{"properties": {"estado": %s}}')):
        texts = [wrap % state for state in ("-1", '"-1"', '"-1"', "1.50", '"07"', "null")]
        messages(spark, texts).write.parquet(f"{scratch}/{table}.parquet")
    found = {(r["raw"], r["code"], r["messages"]) for r in ingest.state_codes(spark, scratch).collect()}
    assert found == {("-1", -1, 2), ("-1", 0, 4), ("1.50", 0, 2), ("07", 7, 2)}
