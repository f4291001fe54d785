"""Geometry expressions: point text, line shapes, distances and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG) used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8


def _without_exponent(s: Column) -> Column:
    """A number's text with the exponent, if there is one, worked into its digits."""
    # Exponent notation has one digit before the point: take the digits and move the point.
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(s.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(s, "E", 1), "[-.]", ""), "(?<=.)0+$", "")
    padded = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    tail = F.substr(padded, exponent + 2)
    large = F.concat(sign, F.substr(padded, F.lit(1), exponent + 1), F.lit("."), F.when(tail == "", "0").otherwise(tail))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(F.instr(s, "E") == 0, s).when(exponent < 0, small).otherwise(large)


def decimal_text(x: Column) -> Column:
    """Shortest text that parses back to the same double, never in exponent notation."""
    # Inside a lambda, the text is made once, however often the expression names it.
    return F.get(F.transform(F.array(x.cast("string")), _without_exponent), 0)


def point_text(lat: Column, lon: Column) -> Column:
    """``"lat,lon"`` with no space; null when either part is null."""
    return F.concat(decimal_text(lat), F.lit(","), decimal_text(lon))


def line_shape(vertices: Column, type_: str = "linestring") -> Column:
    """``{type, coordinates}`` shape for a map line."""
    return F.struct(F.lit(type_).alias("type"), vertices.alias("coordinates"))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def planar_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.hypot(x2 - x1, y2 - y1)


def point_segment_m(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Least planar distance from point P to the straight segment AB."""
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - ax) * dx + (py - ay) * dy) / len2))).otherwise(
        F.lit(0.0)
    )
    return F.hypot(px - (ax + t * dx), py - (ay + t * dy))


def polyline_length_m(vertices: Column) -> Column:
    """Sum of planar distances between consecutive vertices (first two ordinates); 0 below two."""
    n = F.size(vertices)
    steps = F.zip_with(
        F.slice(vertices, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(vertices, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.hypot(F.get(b, 0) - F.get(a, 0), F.get(b, 1) - F.get(a, 1)),
    )
    return F.when(n >= 2, F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + d)).otherwise(F.lit(0.0))


def first_two(vertices: Column) -> Column:
    """Each vertex cut to its first two ordinates."""
    return F.transform(vertices, lambda p: F.array(F.get(p, 0), F.get(p, 1)))
