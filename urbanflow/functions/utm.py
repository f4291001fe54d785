"""Inverse transverse Mercator (UTM to latitude/longitude) as native Spark expressions.

Uses the Krueger series to fourth order in the third flattening n, as given by
C. F. F. Karney, "Transverse Mercator with an accuracy of a few nanometers",
J. Geodesy 85 (2011).  Coefficients are computed once on the driver from the
ellipsoid and folded into the plan as literals; every point is then a handful of
sin/cos/sinh/cosh/asin/atan2 calls inside whole-stage codegen.  No UDF is involved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM conventions.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

# Valid UTM input ranges used by the feed validators (metres).
EASTING_MIN, EASTING_MAX = 100000.0, 1000000.0  # [min, max)
NORTHING_MIN, NORTHING_MAX = 0.0, 10000000.0  # [min, max]


def _series(a: float = WGS84_A, f: float = WGS84_F) -> tuple[float, list[float], list[float]]:
    n = f / (2 - f)
    rect = a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    beta = [
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
        4397 * n**4 / 161280,
    ]
    delta = [
        2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
        7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
        56 * n**3 / 15 - 136 * n**4 / 35,
        4279 * n**4 / 630,
    ]
    return rect, beta, delta


RECTIFYING_RADIUS, BETA, DELTA = _series()


def _normalised(easting: Column, northing: Column, northern: bool) -> tuple[Column, Column]:
    scale = UTM_K0 * RECTIFYING_RADIUS
    n0 = 0.0 if northern else UTM_FALSE_NORTHING_SOUTH
    return (northing - F.lit(n0)) / F.lit(scale), (easting - F.lit(UTM_FALSE_EASTING)) / F.lit(scale)


def _unwind(xi: Column, eta: Column) -> tuple[Column, Column]:
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(BETA, start=1):
        k = 2.0 * j
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(k) * xi) * F.cosh(F.lit(k) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(k) * xi) * F.sinh(F.lit(k) * eta)
    return xi_p, eta_p


def _angles(xi_p: Column, eta_p: Column, zone: int) -> tuple[Column, Column]:
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(DELTA, start=1):
        lat = lat + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    lon0 = 6.0 * zone - 183.0
    lon = F.lit(lon0) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return F.degrees(lat), lon


def utm_to_latlon(easting: Column, northing: Column, zone: int = 30, northern: bool = True) -> tuple[Column, Column]:
    """(latitude, longitude) in degrees for UTM easting/northing columns in metres."""
    xi, eta = _normalised(easting, northing, northern)
    xi_p, eta_p = _unwind(xi, eta)
    return _angles(xi_p, eta_p, zone)


def utm_line_to_lonlat(vertices: Column, zone: int = 30, northern: bool = True) -> Column:
    """Reproject every vertex of an ``array<array<double>>`` line to ``[lon, lat]``, order kept.

    Three chained ``transform`` passes keep each lambda small; one big lambda makes
    Spark re-evaluate shared subexpressions per vertex.
    """
    stage1 = F.transform(
        vertices,
        lambda p: F.struct(*[c.alias(n) for c, n in zip(_normalised(F.get(p, 0), F.get(p, 1), northern), ("xi", "eta"))]),
    )
    stage2 = F.transform(
        stage1,
        lambda q: F.struct(*[c.alias(n) for c, n in zip(_unwind(q["xi"], q["eta"]), ("xi", "eta"))]),
    )
    return F.transform(
        stage2,
        lambda r: (lambda lat_lon: F.array(lat_lon[1], lat_lon[0]))(_angles(r["xi"], r["eta"], zone)),
    )


def in_utm_range(easting: Column, northing: Column) -> Column:
    return (
        (easting >= F.lit(EASTING_MIN))
        & (easting < F.lit(EASTING_MAX))
        & (northing >= F.lit(NORTHING_MIN))
        & (northing <= F.lit(NORTHING_MAX))
    )


def forward_reference(lat_deg: float, lon_deg: float, zone: int = 30) -> tuple[float, float]:
    """Forward UTM projection in plain Python, for round-trip tests of the inverse."""
    n = WGS84_F / (2 - WGS84_F)
    rect = RECTIFYING_RADIUS
    alpha = [
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
        61 * n**3 / 240 - 103 * n**4 / 140,
        49561 * n**4 / 161280,
    ]
    phi = math.radians(lat_deg)
    lam = math.radians(lon_deg - (6.0 * zone - 183.0))
    c = 2 * math.sqrt(n) / (1 + n)
    t = math.sinh(math.atanh(math.sin(phi)) - c * math.atanh(c * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(lam))
    eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    xi = xi_p + sum(al * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p) for j, al in enumerate(alpha, 1))
    eta = eta_p + sum(al * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p) for j, al in enumerate(alpha, 1))
    easting = UTM_FALSE_EASTING + UTM_K0 * rect * eta
    northing = UTM_K0 * rect * xi + (0.0 if lat_deg >= 0 else UTM_FALSE_NORTHING_SOUTH)
    return easting, northing
