"""Feed document jobs: golden documents and edge cases.

Every payload below is made up for the tests.  Positions are round degrees of latitude and
longitude, given in UTM metres.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import messages
from urbanflow.operators import feeds as FD

STATION = {"id": "st-7", "name": "7_RIO", "timestamp": "2025-05-06T07:08:09.101000Z", "free_bikes": 5,
           "empty_slots": 15, "latitude": 40.4168172530127, "longitude": -3.703812904418731,
           "extra": {"uid": 7, "status": "OPEN", "address": "Calle del Río", "banking": True, "bonus": False,
                     "slots": 20, "last_update": 1746515289000}}
TRAFFIC = {"idtramo": "12", "denominacion": "TRAMO 12", "modified": "2025-05-06T09:10:11.121+02:00", "estado": "2",
           "coordinates": "[[625676.3316,4567594.86],[624819.422,4568690.6358],[626047.1731,4570377.5957]]",
           "uri": "urn:traffic:12"}
PARKING = {"type": "Feature", "properties": {"id": "31", "plazas": "8", "tipo": "A"},
           "geometry": {"type": "Point", "coordinates": [565398.8296, 4261559.8932]}}
INTENSITY = {"punto_medida": "44", "modified": "2025-05-06T09:15:00+02:00", "intensidad": "320", "angulo": "90",
             "ycoord": "355350.8562", "xcoord": "4665136.9335", "uri": "urn:sensor:44"}
LANE = {"type": "Feature", "properties": {"estado": "1"},
        "geometry": {"type": "LineString", "coordinates": [[457320.055, 4427876.9246], [459039.2165, 4430087.3614]]}}


def _run(spark, feed, payloads, **opts):
    texts = [p if isinstance(p, str) else json.dumps(p, ensure_ascii=False) for p in payloads]
    return FD.decode(feed, messages(spark, texts), **opts).orderBy("msg_id").collect()


def _with(base, path, value):
    doc = json.loads(json.dumps(base))
    node = doc
    keys = path.split(".")
    for k in keys[:-1]:
        node = node[k]
    if value is KeyError:
        del node[keys[-1]]
    else:
        node[keys[-1]] = value
    return doc


def test_station_golden(spark):
    r = _run(spark, "stations", [STATION])[0]
    assert r.reason is None
    doc = {c: r[c] for c in FD.STATION_COLUMNS}
    assert doc == {"empty_slots": 15, "free_bikes": 5, "id": "st-7", "name": "7_RIO",
                   "timestamp": "2025-05-06T07:08:09.101000Z", "latitude": 40.4168172530127,
                   "longitude": -3.703812904418731, "address": "Calle del Río", "banking": True, "bonus": False,
                   "status": "OPEN", "uid": 7, "location": "40.4168172530127,-3.703812904418731"}


def test_station_edge_cases(spark):
    cases = [
        _with(STATION, "extra.address", None),        # null copied field passes
        _with(STATION, "extra.address", KeyError),    # missing key rejects
        _with(_with(STATION, "latitude", None), "longitude", None),
        _with(STATION, "free_bikes", "5"),            # quoted integer rejects
        _with(STATION, "name", 17),                   # non-string in a string field becomes its text
        "", '{"id": "st-7", "name": "x', "[1, 2]",
        {**STATION, "unknown": {"deep": 1}},
        _with(STATION, "name", "  Plaça  de  l'Ajuntament "),
    ]
    rows = _run(spark, "stations", cases)
    assert rows[0].reason is None and rows[0].address is None
    assert rows[1].reason is not None
    assert rows[2].reason is None and rows[2].location is None
    assert rows[3].reason is not None
    assert rows[4].reason is None and rows[4].name == "17"
    assert all(r.reason is not None for r in rows[5:8])
    assert rows[8].reason is None
    assert rows[9].name == "  Plaça  de  l'Ajuntament "


def test_location_parses_back(spark):
    rows = _run(spark, "stations", [_with(_with(STATION, "latitude", 0.0005), "longitude", -1e-5)])
    lat, lon = rows[0].location.split(",")
    assert "E" not in rows[0].location
    assert float(lat) == 0.0005 and float(lon) == -1e-5


def test_traffic_golden(spark):
    r = _run(spark, "traffic", [TRAFFIC])[0]
    assert r.reason is None and r.estado == 2 and r.location.type == "linestring"
    expected = [(-1.5, 41.25), (-1.51, 41.26), (-1.495, 41.275)]
    got = [(round(lon, 6), round(lat, 6)) for lon, lat in r.location.coordinates]
    assert got == expected
    assert (r.idtramo, r.denominacion, r.modified, r.uri) == ("12", "TRAMO 12", TRAFFIC["modified"], "urn:traffic:12")


@pytest.mark.parametrize("raw,code", [("3", 3), ("007", 7), ("", 0), ("-1", 0), ("+2", 0), ("1.5", 0), (" 2", 0),
                                      ("2\n", 0), ("abc", 0), ("n/d", 0), (2, 2), ("٣", 0)])
def test_traffic_state_codes(spark, raw, code):
    r = _run(spark, "traffic", [_with(TRAFFIC, "estado", raw)])[0]
    assert r.reason is None and r.estado == code


def test_traffic_rejections(spark):
    cases = [_with(TRAFFIC, "estado", None), _with(TRAFFIC, "coordinates", "[]"),
             _with(TRAFFIC, "coordinates", "[625676.3316,4567594.86]"), _with(TRAFFIC, "uri", KeyError),
             _with(TRAFFIC, "coordinates", "[[412345.5,4567594.86],[99999.0,4567594.86]]"),
             _with(TRAFFIC, "coordinates", "[[625676.3316]]"), _with(TRAFFIC, "estado", "99999999999999999999")]
    assert all(r.reason is not None for r in _run(spark, "traffic", cases))


def test_traffic_spaces_and_extra_ordinates(spark):
    text = "[[625676.3316, 4567594.86, 12.5] , [624819.422 ,4568690.6358]]"
    r = _run(spark, "traffic", [_with(TRAFFIC, "coordinates", text)])[0]
    assert r.reason is None and len(r.location.coordinates) == 2


def test_parking_golden_and_plazas(spark):
    cases = [PARKING] + [_with(PARKING, "properties.plazas", p) for p in (" 10 ", "1e3", 10, "8e0")]
    rows = _run(spark, "parking", cases)
    assert [r.plazas for r in rows] == [8.0, 10.0, 1000.0, 10.0, 8.0]
    r = rows[0]
    assert (r.type, r.tipo, r.id, r.geotype, r.coordinates) == ("Feature", "A", "31", "Point", [565398.8296, 4261559.8932])
    lat, lon = (float(x) for x in r.location.split(","))
    assert lat == pytest.approx(38.5, abs=1e-8) and lon == pytest.approx(-2.25, abs=1e-8)


def test_parking_rejections_and_third_ordinate(spark):
    bad = [_with(PARKING, "properties.plazas", p) for p in ("", "1,5", "1d", None)]
    bad += [_with(PARKING, "geometry.coordinates", ["565398.8296", "4261559.8932"]), _with(PARKING, "geometry", KeyError)]
    assert all(r.reason is not None for r in _run(spark, "parking", bad))
    three = _run(spark, "parking", [_with(PARKING, "geometry.coordinates", [565398.8296, 4261559.8932, 7.0])])[0]
    assert three.reason is None and three.coordinates == [565398.8296, 4261559.8932, 7.0]
    lower = _run(spark, "parking", [_with(PARKING, "properties.tipo", " a")])[0]
    assert lower.tipo == " a"


def test_intensity_golden_and_swapped_axes(spark):
    rows = _run(spark, "intensity", [INTENSITY, {**INTENSITY, "ycoord": INTENSITY["xcoord"], "xcoord": INTENSITY["ycoord"]},
                                     {**INTENSITY, "intensidad": "n/a"}, {**INTENSITY, "intensidad": "-1"},
                                     {k: v for k, v in INTENSITY.items() if k != "xcoord"}])
    r = rows[0]
    assert r.reason is None and r.timestamp == INTENSITY["modified"] and r.intensidad == 320.0
    assert (r.ycoord, r.xcoord, r.angulo, r.punto_medida) == (355350.8562, 4665136.9335, "90", "44")
    lat, lon = (float(x) for x in r.location.split(","))
    assert lat == pytest.approx(42.125, abs=1e-8) and lon == pytest.approx(-4.75, abs=1e-8)
    assert rows[1].reason is not None and rows[2].reason is not None and rows[4].reason is not None
    assert rows[3].reason is None and rows[3].intensidad == -1.0


def test_lane_golden_with_fixed_clock(spark):
    clock = dt.datetime(2025, 5, 6, 11, 0, 0, tzinfo=dt.timezone.utc)
    r = _run(spark, "lanes", [LANE], clock=clock)[0]
    assert r.reason is None and r.timestamp == "2025-05-06 11:00:00" and r.estado == 1
    assert r.type == "LineString" and r.geometry.type == "LineString" and r.coordinates.type == "linestring"
    got = [[round(x, 6) for x in p] for p in r.geometry.coordinates]
    assert got == [[-3.5, 40.0], [-3.48, 40.02]]
    assert r.geometry.coordinates == r.coordinates.coordinates


def test_lane_edge_cases(spark):
    cases = [_with(LANE, "geometry.coordinates", []), _with(LANE, "geometry.coordinates", [[457320.055]]),
             _with(LANE, "geometry.type", "Point"), _with(LANE, "geometry.type", "MultiLineString"),
             _with(LANE, "geometry.coordinates", [[457320.055, 4427876.9246, 3.0], [459039.2165, 4430087.3614]]),
             _with(LANE, "properties.estado", None), _with(LANE, "properties.estado", ""),
             {k: v for k, v in LANE.items() if k != "type"}]
    rows = _run(spark, "lanes", cases)
    assert rows[0].reason is None and rows[0].geometry.coordinates == []
    assert rows[1].reason is not None and rows[2].reason is not None and rows[3].reason is not None
    assert rows[4].reason is None and all(len(p) == 2 for p in rows[4].geometry.coordinates)
    assert rows[5].reason is not None
    assert rows[6].reason is None and rows[6].estado == 0
    assert rows[7].reason is None


def test_repeats_give_repeated_documents(spark):
    rows = _run(spark, "parking", [PARKING, PARKING])
    assert len(rows) == 2 and all(r.reason is None for r in rows)


@pytest.mark.parametrize("feed,payload", [("stations", STATION), ("traffic", TRAFFIC), ("parking", PARKING),
                                          ("intensity", INTENSITY), ("lanes", LANE)])
def test_one_parse_per_message_in_plan(spark, feed, payload):
    df = FD.decode(feed, messages(spark, [json.dumps(payload)]))
    docs = FD.documents(feed, df)
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert docs.count() == 1


@pytest.mark.parametrize("coordinates", [[[5.0, 4427876.9]], [[457320.0, -1.0]], [[457320.0, 4427876.9], [1e6, 4427876.9]]])
def test_lane_outside_the_projection_is_rejected(spark, coordinates):
    assert _run(spark, "lanes", [_with(LANE, "geometry.coordinates", coordinates)])[0].reason == "coordinates out of UTM range"


@pytest.mark.parametrize("tail", [' junk', ',"~end"] junk', ',1] junk', ']', '{}'])
def test_text_after_a_message_or_line_is_rejected(spark, tail):
    assert _run(spark, "intensity", [json.dumps(INTENSITY) + tail])[0].reason == "not a JSON object"
    line = _with(TRAFFIC, "coordinates", TRAFFIC["coordinates"] + tail)
    assert _run(spark, "traffic", [line])[0].reason == "coordinates not an array of vertices"


def test_second_line_in_coordinate_text_is_rejected(spark):
    for tail in (",[]] junk", ",[[0]]] junk"):
        assert _run(spark, "traffic", [_with(TRAFFIC, "coordinates", TRAFFIC["coordinates"] + tail)])[0].reason is not None


@pytest.mark.parametrize("feed, payload, field, column", [
    ("stations", STATION, "name", "name"), ("traffic", TRAFFIC, "uri", "uri"), ("parking", PARKING, "properties.tipo", "tipo"),
    ("intensity", INTENSITY, "angulo", "angulo"),
])
def test_numbers_in_text_fields_keep_their_digits(spark, feed, payload, field, column):
    text = json.dumps(_with(payload, field, "@"))
    written = ["1.50", "12.0", "-0.10", "1e3", "7", "1.0"]
    rows = _run(spark, feed, [text.replace('"@"', n) for n in written] + [_with(payload, field, {"b": 1, "a": "x"})])
    assert [r[column] for r in rows] == [*written, '{"b":1,"a":"x"}']


def test_number_beside_a_string_that_looks_like_numbers(spark):
    row = _run(spark, "intensity", [json.dumps(dict(INTENSITY, uri="a, 5, b", angulo="@")).replace('"@"', "2.5")])[0]
    assert (row.angulo, row.uri, row.reason) == ("2.5", "a, 5, b", None)
