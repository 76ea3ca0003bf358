"""Coordinate reference systems (CRS).

Analyses support the WGS 84 family natively. Other systems are defined in a registry table with
columns for `srid`, the `name` used in .prj files, and the fields of `Crs`.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

WEB_MERCATOR_SRID = 3857
WGS84_SRID = 4326
UNKNOWN_SRID = 0
EARTH_RADIUS = 6378137.0
WEB_MERCATOR_MAX_COORD = 20_037_509.0
REGISTRY_TABLE = "coordinate_systems"


class Crs(NamedTuple):
    """A CRS defined by the parameters in EPSG Guidance Note 7-2. Angles are in degrees.

    `method` is one of `reprojection.METHODS`. Coordinates, the false origin and the bounds
    (`xmin` to `ymax`) are in units of `unit_metres`. The datum shift to WGS 84 is a position
    vector transformation in metres, arc-seconds and parts per million.
    """

    method: str
    semi_major: float = EARTH_RADIUS
    inverse_flattening: float = 298.257223563
    lat_0: float = 0.0
    lon_0: float = 0.0
    lat_1: float = 0.0
    lat_2: float = 0.0
    scale_factor: float = 1.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    unit_metres: float = 1.0
    dx: float = 0.0
    dy: float = 0.0
    dz: float = 0.0
    rx: float = 0.0
    ry: float = 0.0
    rz: float = 0.0
    ppm: float = 0.0
    xmin: float = -math.inf
    ymin: float = -math.inf
    xmax: float = math.inf
    ymax: float = math.inf

    def reaching(self, half_width: float, half_height: float) -> Crs:
        """Return a copy with bounds of the given half-extents, centred on the false origin."""
        x, y = self.false_easting, self.false_northing
        return self._replace(
            xmin=x - half_width,
            xmax=x + half_width,
            ymin=y - half_height,
            ymax=y + half_height,
        )


WGS84 = Crs("geographic").reaching(180.0, 85.0)


def wgs84_crs(srid: int) -> Crs | None:
    """Return the CRS for a Web Mercator, geographic WGS 84 or WGS 84 UTM SRID, otherwise None."""
    if srid == WEB_MERCATOR_SRID:
        return Crs("plane").reaching(WEB_MERCATOR_MAX_COORD, WEB_MERCATOR_MAX_COORD)
    if srid == WGS84_SRID:
        return WGS84
    srid_prefix, zone = divmod(srid, 100)
    if srid_prefix not in (326, 327) or not 1 <= zone <= 60:
        return None
    return Crs(
        "transverse_mercator",
        lon_0=6.0 * zone - 183.0,
        scale_factor=0.9996,
        false_easting=500_000.0,
        false_northing=10_000_000.0 if srid_prefix == 327 else 0.0,
    ).reaching(500_000.0, 9_400_000.0)


def infer_standard_srid(prj: str | None) -> int | None:
    """Infer a WGS 84 family SRID from the first quoted name in a .prj file.

    Return None if the name is not recognised. Default to Web Mercator if there is no file.
    """
    if prj is None:
        return WEB_MERCATOR_SRID
    name = "".join(re.findall(r'"([^"]*)"', prj)[:1])
    if utm_match := re.fullmatch(
        r"WGS_1984_UTM_Zone_(0?[1-9]|[1-5][0-9]|60)([NS])", name
    ):
        return (32600 if utm_match[2] == "N" else 32700) + int(utm_match[1])
    srid_by_name = {
        "WGS_1984_Web_Mercator_Auxiliary_Sphere": WEB_MERCATOR_SRID,
        "GCS_WGS_1984": WGS84_SRID,
    }
    return srid_by_name.get(name)
