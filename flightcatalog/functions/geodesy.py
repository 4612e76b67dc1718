"""Transverse Mercator projection on the GRS80 ellipsoid (MGA2020 zones).

Krüger's series to fourth order in the third flattening ``n`` (Karney, 2011,
"Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85),
with scale 0.9996 on the central meridian ``6 * zone - 183`` degrees, false
easting 500 000 m and false northing 10 000 000 m, and no datum shift.

The formulas are written once against a small math namespace so that they run
as Spark column expressions (``SPARK``) inside higher-order functions, and as
numpy array code (``NUMPY``) for checks.
"""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

A = 6378137.0
FLATTENING = 1 / 298.257222101
K0 = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING = 10000000.0

_n = FLATTENING / (2 - FLATTENING)
ECC = math.sqrt(FLATTENING * (2 - FLATTENING))
K = K0 * A / (1 + _n) * (1 + _n**2 / 4 + _n**4 / 64)

# Series coefficients, j = 1..4: alpha (forward), beta (inverse) and delta
# (conformal to geodetic latitude).
ALPHA = (
    _n / 2 - 2 * _n**2 / 3 + 5 * _n**3 / 16 + 41 * _n**4 / 180,
    13 * _n**2 / 48 - 3 * _n**3 / 5 + 557 * _n**4 / 1440,
    61 * _n**3 / 240 - 103 * _n**4 / 140,
    49561 * _n**4 / 161280,
)
BETA = (
    _n / 2 - 2 * _n**2 / 3 + 37 * _n**3 / 96 - _n**4 / 360,
    _n**2 / 48 + _n**3 / 15 - 437 * _n**4 / 1440,
    17 * _n**3 / 480 - 37 * _n**4 / 840,
    4397 * _n**4 / 161280,
)
DELTA = (
    2 * _n - 2 * _n**2 / 3 - 2 * _n**3 + 116 * _n**4 / 45,
    7 * _n**2 / 3 - 8 * _n**3 / 5 - 227 * _n**4 / 45,
    56 * _n**3 / 15 - 136 * _n**4 / 35,
    4279 * _n**4 / 630,
)

DEG = math.pi / 180.0

SPARK = SimpleNamespace(
    sin=F.sin, cos=F.cos, sinh=F.sinh, cosh=F.cosh, atanh=F.atanh,
    atan2=F.atan2, asin=F.asin, sqrt=F.sqrt,
)
NUMPY = SimpleNamespace(
    sin=np.sin, cos=np.cos, sinh=np.sinh, cosh=np.cosh, atanh=np.arctanh,
    atan2=np.arctan2, asin=np.arcsin, sqrt=np.sqrt,
)


def central_meridian(zone):
    return zone * 6.0 - 183.0


def forward_angles(lon, lat, zone, m=SPARK):
    """Gauss-Schreiber coordinates (xi', eta') of a point, in radians."""
    phi = lat * DEG
    dlam = (lon - central_meridian(zone)) * DEG
    s = m.sin(phi)
    t = m.sinh(m.atanh(s) - ECC * m.atanh(ECC * s))
    xi = m.atan2(t, m.cos(dlam))
    eta = m.atanh(m.sin(dlam) / m.sqrt(1.0 + t * t))
    return xi, eta


def forward_metres(xi, eta, m=SPARK):
    """Easting and northing from Gauss-Schreiber coordinates."""
    e_sum = eta
    n_sum = xi
    for j, a in enumerate(ALPHA, start=1):
        e_sum = e_sum + a * m.cos(2 * j * xi) * m.sinh(2 * j * eta)
        n_sum = n_sum + a * m.sin(2 * j * xi) * m.cosh(2 * j * eta)
    return FALSE_EASTING + K * e_sum, FALSE_NORTHING + K * n_sum


def inverse_angles(easting, northing, m=SPARK):
    """Gauss-Schreiber coordinates (xi', eta') of a projected point."""
    xi = (northing - FALSE_NORTHING) / K
    eta = (easting - FALSE_EASTING) / K
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(BETA, start=1):
        xi_p = xi_p - b * m.sin(2 * j * xi) * m.cosh(2 * j * eta)
        eta_p = eta_p - b * m.cos(2 * j * xi) * m.sinh(2 * j * eta)
    return xi_p, eta_p


def inverse_degrees(xi_p, eta_p, zone, m=SPARK):
    """Longitude and latitude in degrees from Gauss-Schreiber coordinates."""
    chi = m.asin(m.sin(xi_p) / m.cosh(eta_p))
    phi = chi
    for j, d in enumerate(DELTA, start=1):
        phi = phi + d * m.sin(2 * j * chi)
    lam = m.atan2(m.sinh(eta_p), m.cos(xi_p))
    return central_meridian(zone) + lam / DEG, phi / DEG


def project(lon, lat, zone, m=NUMPY):
    """Degrees to (easting, northing) in one step, for array code."""
    xi, eta = forward_angles(lon, lat, zone, m)
    return forward_metres(xi, eta, m)


def unproject(easting, northing, zone, m=NUMPY):
    """(easting, northing) to degrees in one step, for array code."""
    xi_p, eta_p = inverse_angles(easting, northing, m)
    return inverse_degrees(xi_p, eta_p, zone, m)
