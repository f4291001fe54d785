"""Sequence queries against a brute-force walk over the same base rows (odd tables)."""

import os

import pytest

from urbanflow.plans import intensity, stations, traffic
from urbanflow.plans.common import reading_dedup_full, segment_readings, station_observations


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _groups(rows, key, order):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    return {k: sorted(v, key=lambda r: tuple(r[c] for c in order)) for k, v in out.items()}


def test_congestion_episodes(spark, odd):
    rows = segment_readings(spark, odd).select("idtramo", "instant", "estado").collect()
    expected = set()
    for k, rs in _groups(rows, "idtramo", ["instant"]).items():
        i = 0
        while i < len(rs):
            if rs[i].estado == 2:
                j = i
                while j + 1 < len(rs) and rs[j + 1].estado == 2:
                    j += 1
                end = rs[j + 1].instant if j + 1 < len(rs) else None
                expected.add((k, rs[i].instant, rs[j].instant, end, j - i + 1))
                i = j + 1
            else:
                i += 1
    got = {(r.idtramo, r.start, r.last_seen, r.end, r.readings) for r in traffic.congestion_episodes(spark, odd).collect()}
    assert got == expected


def test_bike_flows(spark, odd):
    rows = station_observations(spark, odd).where("free_bikes is not null").select("uid", "instant", "free_bikes").collect()
    expected = {}
    for k, rs in _groups(rows, "uid", ["instant"]).items():
        for a, b in zip(rs, rs[1:]):
            hour = b.instant.replace(minute=0, second=0, microsecond=0)
            d = b.free_bikes - a.free_bikes
            p, t, rt = expected.get((k, hour), (0, 0, 0))
            expected[(k, hour)] = (p + 1, t + (-d if d < 0 else 0), rt + (d if d > 0 else 0))
    got = {(r.uid, r.hour): (r.pairs, r.taken, r.returned) for r in stations.station_bike_flows(spark, odd).collect()}
    assert got == expected


def test_status_intervals(spark, odd):
    rows = station_observations(spark, odd).select("uid", "instant", "status").collect()
    expected = set()
    for k, rs in _groups(rows, "uid", ["instant"]).items():
        starts = [i for i in range(len(rs)) if i == 0 or rs[i].status != rs[i - 1].status]
        for n, s in enumerate(starts):
            e = starts[n + 1] if n + 1 < len(starts) else None
            expected.add((k, rs[s].status, rs[s].instant, rs[e].instant if e is not None else None,
                          (e if e is not None else len(rs)) - s))
    got = {(r.uid, r.status, r.start, r.end, r.observations) for r in stations.station_status_intervals(spark, odd).collect()}
    assert got == expected


def test_sensor_gaps(spark, odd):
    rows = reading_dedup_full(spark, odd).where("event_time is not null").select("punto_medida", "event_time", "modified").collect()
    expected = set()
    for k, rs in _groups(rows, "punto_medida", ["event_time", "modified"]).items():
        for a, b in zip(rs, rs[1:]):
            secs = (b.event_time - a.event_time).total_seconds()
            if secs > 3600:
                expected.add((k, a.event_time, b.event_time, int(secs // 60)))
    got = {(r.punto_medida, r.gap_start, r.gap_end, r.gap_minutes) for r in intensity.sensor_gaps(spark, odd).collect()}
    assert got == expected
