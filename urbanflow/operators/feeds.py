"""Feed document jobs: decode, validate and reshape each message into one document.

Every decoder takes a DataFrame of messages (``msg_id``, ``publish_time``, ``value``;
batch or streaming) and returns it with the parsed VARIANT ``v``, the document
columns and ``reason``: null for a valid message, otherwise the first failed check.
``documents`` and ``rejected`` split that result.  Nothing here shuffles: each
message is decoded on its own, in one narrow stage of JVM expressions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.functions import json_fields as J
from urbanflow.functions.codes import number_from_text, state_code
from urbanflow.functions.geo import line_shape, point_text
from urbanflow.functions.times import clock_column, utc_text
from urbanflow.functions.utm import in_utm_range, utm_line_to_lonlat

STATION_COLUMNS = [
    "empty_slots", "free_bikes", "id", "name", "timestamp", "latitude", "longitude",
    "address", "banking", "bonus", "status", "uid", "location",
]
TRAFFIC_COLUMNS = ["idtramo", "denominacion", "modified", "estado", "location", "uri"]
PARKING_COLUMNS = ["type", "plazas", "tipo", "id", "geotype", "coordinates", "location"]
INTENSITY_COLUMNS = ["timestamp", "intensidad", "punto_medida", "angulo", "ycoord", "xcoord", "uri", "location"]
LANE_COLUMNS = ["timestamp", "estado", "geometry", "type", "coordinates"]


def parsed(messages: DataFrame) -> DataFrame:
    """Messages with their parsed VARIANT ``v``; of a repeated key the last value counts."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # explode(array(...)) pins the parse in a Generate node: filters on decoded
    # fields cannot be pushed below it, so each message is parsed exactly once.
    return messages.select("*", F.explode(F.array(J.parse(F.col("value")))).alias("v"))


def _pin(df: DataFrame, **fields: Column) -> DataFrame:
    """Evaluate ``fields`` once per row into a struct column ``_p``.

    Checks and outputs then read ``_p``; without this, an expression referenced
    from several CASE branches (such as a parsed coordinate array) is re-evaluated
    in each of them.
    """
    return df.select("*", F.explode(F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))).alias("_p"))


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first check that is false or null; null when all pass."""
    out = None
    for cond, reason in checks:
        failed = ~F.coalesce(cond, F.lit(False))
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def _located(df: DataFrame, easting: str, northing: str, zone: int, northern: bool) -> DataFrame:
    """Evaluate the reprojected position, ``[lon, lat]``, once per row into a column ``_at``.

    The projection of a line's vertices is far smaller as code than its formula written out for
    single columns, which names each intermediate value many times.
    """
    vertex = F.array(F.array(F.col(easting), F.col(northing)))
    return df.select("*", F.explode(utm_line_to_lonlat(vertex, zone, northern)).alias("_at"))


def _require_keys(v: Column, paths: list[str]) -> list[tuple[Column, str]]:
    return [(J.present(v, p), f"missing key {p[2:]}") for p in paths]


def decode_stations(messages: DataFrame) -> DataFrame:
    """Bike-share station availability: flat document with a ``"lat,lon"`` location."""
    df = parsed(messages)
    v = F.col("v")
    keys = ["$.empty_slots", "$.free_bikes", "$.id", "$.name", "$.timestamp", "$.latitude", "$.longitude",
            "$.extra", "$.extra.address", "$.extra.banking", "$.extra.bonus", "$.extra.status", "$.extra.uid"]
    checks = [(v.isNotNull(), "not a JSON object")] + _require_keys(v, keys) + [
        (J.integer_ok(v, "$.empty_slots"), "empty_slots not an integer"),
        (J.integer_ok(v, "$.free_bikes"), "free_bikes not an integer"),
        (J.integer_ok(v, "$.extra.uid"), "extra.uid not an integer"),
        (J.number_ok(v, "$.latitude"), "latitude not a number"),
        (J.number_ok(v, "$.longitude"), "longitude not a number"),
        (J.boolean_ok(v, "$.extra.banking"), "extra.banking not a boolean"),
        (J.boolean_ok(v, "$.extra.bonus"), "extra.bonus not a boolean"),
    ]
    lat = J.field(v, "$.latitude", "double")
    lon = J.field(v, "$.longitude", "double")
    return df.select(
        "*",
        J.field(v, "$.empty_slots", "bigint").alias("empty_slots"),
        J.field(v, "$.free_bikes", "bigint").alias("free_bikes"),
        J.json_text(v, "value", "$.id").alias("id"),
        J.json_text(v, "value", "$.name").alias("name"),
        J.json_text(v, "value", "$.timestamp").alias("timestamp"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        J.json_text(v, "value", "$.extra.address").alias("address"),
        J.field(v, "$.extra.banking", "boolean").alias("banking"),
        J.field(v, "$.extra.bonus", "boolean").alias("bonus"),
        J.json_text(v, "value", "$.extra.status").alias("status"),
        J.field(v, "$.extra.uid", "bigint").alias("uid"),
        point_text(lat, lon).alias("location"),
        _first_failure(checks).alias("reason"),
    )


def _vertices(text: Column) -> Column:
    """Vertices of a text that is one JSON array of arrays of numbers; null for any other text.

    A mark is put after the text, so that anything following the first value shows.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f",[[{J.END_MARK}]]]")), "array<array<array<double>>>")
    whole = lambda a: (F.size(a) == 2) & (F.get(F.get(F.get(a, 1), 0), 0) == float(J.END_MARK))
    return F.get(F.transform(F.array(parsed), lambda a: F.when(whole(a), F.get(a, 0))), 0)


def decode_traffic(messages: DataFrame, zone: int = 30, northern: bool = True) -> DataFrame:
    """Road-segment congestion: coordinate text parsed and reprojected into a line location."""
    df = parsed(messages)
    v = F.col("v")
    keys = ["$.idtramo", "$.denominacion", "$.modified", "$.estado", "$.coordinates", "$.uri"]
    df = _pin(
        df,
        line=_vertices(J.text(v, "$.coordinates")),
        estado_type=J.json_type(v, "$.estado"),
        estado_text=J.text(v, "$.estado"),
    )
    line = F.col("_p.line")
    estado_type = F.col("_p.estado_type")
    estado = state_code(F.col("_p.estado_text"), estado_type)
    checks = [(v.isNotNull(), "not a JSON object")] + _require_keys(v, keys) + [
        (estado_type != "VOID", "estado is null"),
        (estado.isNotNull(), "estado out of range"),
        (J.json_type(v, "$.coordinates") == "STRING", "coordinates not text"),
        (line.isNotNull(), "coordinates not an array of vertices"),
        (F.size(line) > 0, "coordinates empty"),
        (F.forall(line, lambda p: (F.size(p) >= 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()),
         "vertex with fewer than two numbers"),
        (F.forall(line, lambda p: in_utm_range(F.get(p, 0), F.get(p, 1))), "coordinates out of UTM range"),
    ]
    return df.select(
        "*",
        J.json_text(v, "value", "$.idtramo").alias("idtramo"),
        J.json_text(v, "value", "$.denominacion").alias("denominacion"),
        J.json_text(v, "value", "$.modified").alias("modified"),
        estado.alias("estado"),
        line_shape(utm_line_to_lonlat(line, zone, northern)).alias("location"),
        J.json_text(v, "value", "$.uri").alias("uri"),
        line.alias("utm_line"),
        _first_failure(checks).alias("reason"),
    ).drop("_p")


def decode_parking(messages: DataFrame, zone: int = 30, northern: bool = True) -> DataFrame:
    """Public bike racks: flat GeoJSON point with numeric capacity and a ``"lat,lon"`` location."""
    df = parsed(messages)
    v = F.col("v")
    keys = ["$.type", "$.properties.id", "$.properties.plazas", "$.properties.tipo", "$.geometry.type",
            "$.geometry.coordinates"]
    plazas_type = J.json_type(v, "$.properties.plazas")
    coords_ok, coords = J.numbers_array(v, "$.geometry.coordinates", min_len=2)
    df = _pin(
        df,
        plazas=F.when(J.is_number_type(plazas_type), J.field(v, "$.properties.plazas", "double")).when(
            plazas_type == "STRING", number_from_text(J.text(v, "$.properties.plazas"), trim=True)
        ),
        coords_ok=coords_ok,
        coords=coords,
        easting=F.get(coords, 0),
        northing=F.get(coords, 1),
    )
    df = _located(df, "_p.easting", "_p.northing", zone, northern)
    plazas, coords_ok, coords = F.col("_p.plazas"), F.col("_p.coords_ok"), F.col("_p.coords")
    easting, northing = F.col("_p.easting"), F.col("_p.northing")
    lon, lat = F.get(F.col("_at"), 0), F.get(F.col("_at"), 1)
    checks = [(v.isNotNull(), "not a JSON object")] + _require_keys(v, keys) + [
        (plazas.isNotNull(), "plazas not a number"),
        (coords_ok, "coordinates not an array of two or more numbers"),
        (in_utm_range(easting, northing), "coordinates out of UTM range"),
    ]
    return df.select(
        "*",
        J.json_text(v, "value", "$.type").alias("type"),
        plazas.alias("plazas"),
        J.json_text(v, "value", "$.properties.tipo").alias("tipo"),
        J.json_text(v, "value", "$.properties.id").alias("id"),
        J.text(v, "$.geometry.type").alias("geotype"),
        coords.alias("coordinates"),
        point_text(lat, lon).alias("location"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        _first_failure(checks).alias("reason"),
    ).drop("_p", "_at")


def _number_field(v: Column, path: str) -> Column:
    t = J.json_type(v, path)
    return F.when(J.is_number_type(t), J.field(v, path, "double")).when(
        t == "STRING", number_from_text(J.text(v, path))
    )


def decode_intensity(messages: DataFrame, zone: int = 30, northern: bool = True) -> DataFrame:
    """Loop-detector readings: typed point document; ``ycoord`` is the easting, ``xcoord`` the northing."""
    df = parsed(messages)
    v = F.col("v")
    keys = ["$.modified", "$.intensidad", "$.punto_medida", "$.angulo", "$.ycoord", "$.xcoord", "$.uri"]
    df = _pin(
        df,
        intensidad=_number_field(v, "$.intensidad"),
        ycoord=_number_field(v, "$.ycoord"),
        xcoord=_number_field(v, "$.xcoord"),
    )
    df = _located(df, "_p.ycoord", "_p.xcoord", zone, northern)
    intensidad, ycoord, xcoord = F.col("_p.intensidad"), F.col("_p.ycoord"), F.col("_p.xcoord")
    lon, lat = F.get(F.col("_at"), 0), F.get(F.col("_at"), 1)
    checks = [(v.isNotNull(), "not a JSON object")] + _require_keys(v, keys) + [
        (intensidad.isNotNull(), "intensidad not a number"),
        (ycoord.isNotNull(), "ycoord not a number"),
        (xcoord.isNotNull(), "xcoord not a number"),
        (in_utm_range(ycoord, xcoord), "ycoord/xcoord out of UTM range"),
    ]
    return df.select(
        "*",
        J.json_text(v, "value", "$.modified").alias("timestamp"),
        intensidad.alias("intensidad"),
        J.json_text(v, "value", "$.punto_medida").alias("punto_medida"),
        J.json_text(v, "value", "$.angulo").alias("angulo"),
        ycoord.alias("ycoord"),
        xcoord.alias("xcoord"),
        J.json_text(v, "value", "$.uri").alias("uri"),
        point_text(lat, lon).alias("location"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        _first_failure(checks).alias("reason"),
    ).drop("_p", "_at")


def decode_lanes(
    messages: DataFrame, clock: Column | _dt.datetime | None = None, zone: int = 30, northern: bool = True
) -> DataFrame:
    """Bike-lane lines: reprojected geometry carried twice, coerced state and processing time."""
    df = parsed(messages)
    v = F.col("v")
    line_ok, line = J.vertex_array(v, "$.geometry.coordinates")
    estado_type = J.json_type(v, "$.properties.estado")
    df = _pin(
        df,
        estado_type=estado_type,
        estado=state_code(J.text(v, "$.properties.estado"), estado_type),
        geotype=J.text(v, "$.geometry.type"),
        line_ok=line_ok,
        line=line,
        lane_id=F.when(J.json_type(v, "$.properties.id") == "STRING", J.text(v, "$.properties.id")),
    )
    df = df.select("*", F.explode(F.array(utm_line_to_lonlat(F.col("_p.line"), zone, northern))).alias("_lonlat"))
    p = F.col("_p")
    checks = [(v.isNotNull(), "not a JSON object")] + _require_keys(
        v, ["$.properties.estado", "$.geometry.type", "$.geometry.coordinates"]
    ) + [
        (p["estado_type"] != "VOID", "properties.estado is null"),
        (p["estado"].isNotNull(), "properties.estado out of range"),
        (p["geotype"] == "LineString", "geometry is not a LineString"),
        (p["line_ok"], "coordinates not an array of vertices of two or more numbers"),
        (F.forall(p["line"], lambda q: in_utm_range(F.get(q, 0), F.get(q, 1))), "coordinates out of UTM range"),
    ]
    lonlat = F.col("_lonlat")
    return df.select(
        "*",
        utc_text(clock_column(clock)).alias("timestamp"),
        p["estado"].alias("estado"),
        F.struct(p["geotype"].alias("type"), lonlat.alias("coordinates")).alias("geometry"),
        p["geotype"].alias("type"),
        line_shape(lonlat).alias("coordinates"),
        p["lane_id"].alias("lane_id"),
        p["line"].alias("utm_line"),
        _first_failure(checks).alias("reason"),
    ).drop("_p", "_lonlat")


@dataclass(frozen=True)
class Feed:
    name: str
    decode: Callable[..., DataFrame]
    columns: list[str]


FEED_JOBS = {
    "stations": Feed("stations", decode_stations, STATION_COLUMNS),
    "traffic": Feed("traffic", decode_traffic, TRAFFIC_COLUMNS),
    "parking": Feed("parking", decode_parking, PARKING_COLUMNS),
    "intensity": Feed("intensity", decode_intensity, INTENSITY_COLUMNS),
    "lanes": Feed("lanes", decode_lanes, LANE_COLUMNS),
}


def decode(feed: str, messages: DataFrame, strict: bool = False, **options) -> DataFrame:
    """Decode a feed's messages; with ``strict`` the query fails on the first invalid message."""
    out = FEED_JOBS[feed].decode(messages, **options)
    if strict:
        fail = F.raise_error(F.concat(F.lit(f"invalid {feed} message "), F.col("msg_id").cast("string"),
                                      F.lit(": "), F.col("reason")))
        out = out.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(fail.cast("boolean")))
    return out


def documents(feed: str, decoded: DataFrame) -> DataFrame:
    """Valid messages shaped as the feed's documents (schema order of the index)."""
    return decoded.where(F.col("reason").isNull()).select(*FEED_JOBS[feed].columns)


def valid(decoded: DataFrame) -> DataFrame:
    """Valid messages with every decoded column kept, for the analytics."""
    return decoded.where(F.col("reason").isNull())


def rejected(feed: str, decoded: DataFrame) -> DataFrame:
    """Dead-letter rows: raw message and the reason it failed."""
    return decoded.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "msg_id", "publish_time", "value", "reason"
    )
