"""Project WGS 84-based coordinates to Web Mercator (EPSG:3857), and back to degrees.

Conformal projections are defined in terms of isometric latitude, so it is used internally.
"""

from __future__ import annotations

import numpy as np

from plotscout.functions.crs import EARTH_RADIUS, Crs

# Krueger's series for the inverse transverse Mercator projection, as coefficients of n to n^6
# (Karney, "Transverse Mercator with an accuracy of a few nanometers", 2011).
KRUEGER_SERIES = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512, 96199 / 604800),
    (0, 1 / 48, 1 / 15, -437 / 1440, 46 / 105, -1118711 / 3870720),
    (0, 0, 17 / 480, -37 / 840, -209 / 4480, 5569 / 90720),
    (0, 0, 0, 4397 / 161280, -11 / 504, -830251 / 7257600),
    (0, 0, 0, 0, 4583 / 161280, -108847 / 3991680),
    (0, 0, 0, 0, 0, 20648693 / 638668800),
)
# Each fixed-point iteration gains over two digits, so this is enough for double precision.
NUM_ITERATIONS = 7

ArrayPair = tuple[np.ndarray, np.ndarray]


def _eccentricity(crs: Crs) -> float:
    return np.sqrt(2 * crs.inverse_flattening - 1) / crs.inverse_flattening


def _isometric_latitude(latitude: np.ndarray, crs: Crs) -> np.ndarray:
    e = _eccentricity(crs)
    return np.arcsinh(np.tan(latitude)) - e * np.arctanh(e * np.sin(latitude))


def _geodetic_latitude(isometric: np.ndarray, crs: Crs) -> np.ndarray:
    e, spherical = _eccentricity(crs), isometric
    for _ in range(NUM_ITERATIONS):
        spherical = isometric + e * np.arctanh(e * np.tanh(spherical))
    return np.arctan(np.sinh(spherical))


def _from_transverse_mercator(
    easting: np.ndarray, northing: np.ndarray, crs: Crs
) -> ArrayPair:
    n = 1 / (2 * crs.inverse_flattening - 1)
    radius = (
        crs.scale_factor
        * crs.semi_major
        / (1 + n)
        * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    )
    terms = list(
        zip(range(2, 14, 2), (np.array(KRUEGER_SERIES) * n ** np.arange(1, 7)).sum(1))
    )
    conformal = xi_0 = np.arctan(
        np.sinh(_isometric_latitude(np.radians(crs.lat_0), crs))
    )
    for _ in range(NUM_ITERATIONS):
        xi_0 = conformal + sum(beta * np.sin(k * xi_0) for k, beta in terms)

    xi = northing / radius + xi_0
    eta = easting / radius
    xi_p = xi - sum(beta * np.sin(k * xi) * np.cosh(k * eta) for k, beta in terms)
    sinh_eta_p = np.sinh(
        eta - sum(beta * np.cos(k * xi) * np.sinh(k * eta) for k, beta in terms)
    )
    return np.arctan2(sinh_eta_p, np.cos(xi_p)), np.arcsinh(
        np.sin(xi_p) / np.hypot(sinh_eta_p, np.cos(xi_p))
    )


def to_web_mercator(x: np.ndarray, y: np.ndarray, crs: Crs) -> ArrayPair:
    """Project points to Web Mercator from a CRS supported by `wgs84_crs`."""
    if crs.method == "plane":
        return x, y
    if crs.method == "geographic":
        longitude, latitude = np.radians(x), np.radians(y)
    else:
        easting, northing = crs.unit_metres * np.array(
            [x - crs.false_easting, y - crs.false_northing]
        )
        longitude, isometric = _from_transverse_mercator(easting, northing, crs)
        longitude = longitude + np.radians(crs.lon_0)
        longitude -= 2 * np.pi * np.rint(longitude / (2 * np.pi))
        latitude = _geodetic_latitude(isometric, crs)
    return EARTH_RADIUS * longitude, EARTH_RADIUS * np.arcsinh(np.tan(latitude))


def to_wgs84(x: np.ndarray, y: np.ndarray) -> ArrayPair:
    """Convert Web Mercator coordinates to WGS 84 longitude and latitude."""
    return np.degrees(x / EARTH_RADIUS), np.degrees(
        np.arctan(np.sinh(y / EARTH_RADIUS))
    )
