"""Spark expressions that reproject coordinates from a supported CRS to Web Mercator (EPSG:3857).

Constants that depend only on the CRS are precomputed once per registry row. Vertices then pass
through a chain of `transform` steps, in which `v` is the vertex and `_s` is its CRS struct.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from plotscout.functions.crs import (
    WGS84_SRID,
    EARTH_RADIUS,
    WEB_MERCATOR_SRID,
    WGS84,
    Crs,
    wgs84_crs,
)
from plotscout.functions.kernels.projection import KRUEGER_SERIES, NUM_ITERATIONS
from plotscout.functions.sql import length, number
from plotscout.runtime import materialize

MERCATOR = "mercator"
TRANSVERSE = "transverse_mercator"
CONIC = "lambert_conic"
ALBERS = "albers"
AZIMUTHAL = "lambert_azimuthal"
STEREOGRAPHIC = "oblique_stereographic"
METHODS = (
    "plane",
    "geographic",
    MERCATOR,
    TRANSVERSE,
    CONIC,
    ALBERS,
    AZIMUTHAL,
    STEREOGRAPHIC,
)

_DATUM_FIELDS = (
    "semi_major",
    "inverse_flattening",
    "dx",
    "dy",
    "dz",
    "rx",
    "ry",
    "rz",
    "ppm",
)


def prepare_crs_table(registry: DataFrame, standard: bool = True) -> DataFrame:
    """Materialize the CRS lookup table with its constants, adding the WGS 84 family if `standard`."""
    needs_shift = " OR ".join(
        f"{name} != {number(getattr(WGS84, name))}" for name in _DATUM_FIELDS
    )
    crs_df = _get_supported_crs(registry, standard).selectExpr(
        "*", f"{needs_shift} AS shifted"
    )
    return materialize(with_crs_struct(crs_df, "_s").selectExpr("srid AS _code", "_s"))


def with_crs_struct(rows: DataFrame, column: str) -> DataFrame:
    """Add a struct of the `Crs` fields, `shifted` and the derived projection constants."""
    constants_df = _with_projection_constants(rows)
    struct_fields = [
        *Crs._fields,
        "shifted",
        *constants_df.columns[len(rows.columns) :],
    ]
    return constants_df.select(*rows.columns, struct(*struct_fields).alias(column))


def uses_any_crs(rows: DataFrame, crs_df: DataFrame) -> bool:
    """Return whether any `geometry` has an SRID in `crs_df`, the output of `prepare_crs_table`."""
    srids_df = rows.selectExpr("geometry.srid AS _code").distinct()
    return srids_df.join(crs_df, "_code", "left_semi").count() > 0


def with_projected_coords(rows: DataFrame, crs_column: str) -> DataFrame:
    """Reproject each `geometry` to Web Mercator using `crs_column`, added by `with_crs_struct`.

    That column is dropped. Geometries are not validated, so all rings and vertices are preserved.
    """
    rows = rows.withColumnRenamed(crs_column, "_s").withColumn(
        "_coords", col("geometry.coords")
    )
    for step in [
        *_inverse_projection_steps(),
        *_to_wgs84(),
        _web_mercator_sql(),
        "named_struct('x', v.x, 'y', v.y)",
    ]:
        rings = f"transform(polygon, ring -> transform(ring, v -> {step}))"
        rows = rows.withColumn(
            "_coords", expr(f"transform(_coords, polygon -> {rings})")
        )
    projected = expr(
        f"struct(geometry.kind, {WEB_MERCATOR_SRID} AS srid, _coords AS coords)"
    )
    return rows.withColumn("geometry", projected).drop("_s", "_coords")


def with_projected_vertices(
    rows: DataFrame, crs_df: DataFrame, column: str
) -> DataFrame:
    """Add a flat array with the Web Mercator `x` and `y` of every vertex in `geometry`.

    Coordinates are null for a vertex outside its CRS bounds. The array is null if the SRID is
    already Web Mercator or is missing from `crs_df`, the output of `prepare_crs_table`.
    """
    rows = rows.join(crs_df, rows["geometry.srid"] == crs_df["_code"], "left")
    vertices = "coalesce(flatten(flatten(geometry.coords)), array())"
    rows = rows.selectExpr("*", f"if(_code IS NULL, NULL, {vertices}) AS {column}")
    for step in [*_inverse_projection_steps(), *_to_wgs84(), _web_mercator_sql()]:
        projected = f"transform({column}, v -> {step}) AS {column}"
        rows = rows.selectExpr(f"* EXCEPT ({column})", projected)
    return rows.drop("_code", "_s")


def _get_supported_crs(registry: DataFrame, standard: bool) -> DataFrame:
    """Return registry entries with a supported method, plus the WGS 84 family if `standard`."""
    numeric_cols = (f"double({name}) AS {name}" for name in Crs._fields[1:])
    supported_df = registry.where(f"method IN {METHODS}").selectExpr(
        "srid", "method", *numeric_cols
    )
    if not standard:
        return supported_df
    crs_by_srid = {srid: wgs84_crs(srid) for srid in (WGS84_SRID, *range(32601, 32761))}
    table = pa.Table.from_pylist(
        [{"srid": srid, **crs._asdict()} for srid, crs in crs_by_srid.items() if crs]
    )
    builtin_df = registry.sparkSession.createDataFrame(table).coalesce(1)
    return supported_df.unionByName(
        builtin_df.join(registry.select("srid"), "srid", "left_anti")
    )


def _with_projection_constants(crs_df: DataFrame) -> DataFrame:
    """Add projection constants, including the scales and `y_offset` that normalize coordinates."""
    ellipsoid = {
        "e": "try_divide(sqrt(2 * inverse_flattening - 1), inverse_flattening)",
        "n": "try_divide(1D, 2 * inverse_flattening - 1)",
    } | {f"phi_{i}": f"radians(lat_{i})" for i in range(3)}
    parallels = {"to_pole": _authalic_q("1D", "e")}
    for i in range(3):
        parallels[f"psi_{i}"] = (
            f"{_asinh(f'tan(phi_{i})')} - e * atanh(e * sin(phi_{i}))"
        )
        parallels[f"width_{i}"] = f"cos(phi_{i}) / sqrt(1 - pow(e * sin(phi_{i}), 2))"
        parallels[f"area_{i}"] = _authalic_q(f"sin(phi_{i})", "e")
    for k, coeffs in enumerate(KRUEGER_SERIES, 1):
        terms = (
            f"{number(c)} * pow(n, {power}D)" for power, c in enumerate(coeffs, 1) if c
        )
        parallels[f"beta_{2 * k}"] = " + ".join(terms)
    cone_constants = {
        CONIC: "coalesce(try_divide(ln(width_1 / width_2), psi_2 - psi_1), sin(phi_1))",
        ALBERS: "coalesce(try_divide(width_1 * width_1 - width_2 * width_2, area_2 - area_1), "
        "sin(phi_1))",
        STEREOGRAPHIC: "sqrt(1 + e * e * pow(cos(phi_0), 4) / (1 - e * e))",
    }
    origin_sines = {AZIMUTHAL: "area_0 / to_pole", STEREOGRAPHIC: "sin(phi_0) / cone"}
    radii = {
        MERCATOR: "scale_factor",
        TRANSVERSE: "scale_factor / (1 + n) * (1 + n * n / 4 + pow(n, 4) / 64 + pow(n, 6) / 256)",
        CONIC: "scale_factor * width_1 * exp(cone * psi_1) / cone",
        ALBERS: "1 / cone",
        AZIMUTHAL: "sqrt(2 * to_pole)",
        STEREOGRAPHIC: "2 * scale_factor * sqrt(1 - e * e) / (1 - pow(e * sin(phi_0), 2))",
    }
    projection = {
        "centre": _case_by_method("method", origin_sines, "0D"),
        "unit": f"try_divide(unit_metres, semi_major * {_case_by_method('method', radii, '1D')})",
        "apex": "width_1 * width_1 + cone * area_1",
    }
    axis_scale = (
        "coalesce(try_divide(width_0, sqrt(to_pole / 2 * (1 - centre * centre))), 1D)"
    )
    conformal_lat = "atan(sinh(psi_0))"
    y_scales = {CONIC: "-unit", ALBERS: "-unit", AZIMUTHAL: f"unit * {axis_scale}"}
    y_offsets = {
        TRANSVERSE: _fixed_point_sql(
            conformal_lat,
            f"{conformal_lat} + {_krueger_series_sql('beta_{k} * sin({k}D * t)')}",
        ),
        CONIC: "exp(-cone * psi_0)",
        ALBERS: "sqrt(apex - cone * area_0)",
    }
    normalization = {
        "x_scale": _case_by_method(
            "method", {AZIMUTHAL: f"unit / {axis_scale}"}, "unit"
        ),
        "y_scale": _case_by_method("method", y_scales, "unit"),
        "y_offset": _case_by_method("method", y_offsets, "0D"),
    }
    cone = {"cone": f"nullif({_case_by_method('method', cone_constants, '1D')}, 0D)"}
    for constants in (ellipsoid, parallels, cone, projection, normalization):
        crs_df = crs_df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in constants.items())
        )
    return crs_df


def _inverse_projection_steps() -> list[str]:
    """Build SQL steps from source coordinates to longitude and latitude (radians, source datum)."""
    in_bounds = (
        "v.x >= _s.xmin AND v.x <= _s.xmax AND v.y >= _s.ymin AND v.y <= _s.ymax"
    )
    easting = "(v.x - _s.false_easting) * _s.unit_metres"
    northing = "(v.y - _s.false_northing) * _s.unit_metres"
    direct_cases = {
        "plane": _vertex_sql(
            f"{easting} + {number(EARTH_RADIUS)} * radians(_s.lon_0)", northing
        ),
        "geographic": _vertex_sql(
            f"radians({easting} + _s.lon_0)", f"radians({northing})"
        ),
    }
    normalized = _vertex_sql(
        "(v.x - _s.false_easting) * _s.x_scale",
        "(v.y - _s.false_northing) * _s.y_scale + _s.y_offset",
    )

    radius_sq = "(v.x * v.x + v.y * v.y)"
    azimuthal_scale = f"2D * sqrt(1D - {radius_sq})"
    stereo_scale = f"2D / (1D + {radius_sq})"
    sphere_cases = {
        TRANSVERSE: _vertex_sql(
            f"sinh(v.x - {_krueger_series_sql('_s.beta_{k} * cos({k}D * v.y) * sinh({k}D * v.x)')})",
            f"v.y - {_krueger_series_sql('_s.beta_{k} * sin({k}D * v.y) * cosh({k}D * v.x)')}",
        ),
        AZIMUTHAL: _vertex_sql(
            f"v.x * {azimuthal_scale}",
            f"v.y * {azimuthal_scale}",
            f"1D - 2D * {radius_sq}",
        ),
        STEREOGRAPHIC: _vertex_sql(
            f"v.x * {stereo_scale}", f"v.y * {stereo_scale}", f"{stereo_scale} - 1D"
        ),
    }

    # Compute longitude from the central meridian and isometric latitude (authalic q if equal-area).
    cos_origin = "sqrt(1D - _s.centre * _s.centre)"
    conic_lon = "atan2(v.x, v.y) / _s.cone"
    sphere_lon = f"atan2(v.x, v.z * {cos_origin} - v.y * _s.centre)"
    sin_lat = f"(v.z * _s.centre + v.y * {cos_origin})"
    angle_cases = {
        TRANSVERSE: _vertex_sql(
            "atan2(v.x, cos(v.y))", _asinh(f"sin(v.y) / {length('v.x', 'cos(v.y)')}")
        ),
        CONIC: _vertex_sql(conic_lon, f"-ln({radius_sq}) / (2D * _s.cone)"),
        ALBERS: _vertex_sql(conic_lon, f"(_s.apex - {radius_sq}) / _s.cone"),
        AZIMUTHAL: _vertex_sql(sphere_lon, f"{sin_lat} * _s.to_pole"),
        STEREOGRAPHIC: _vertex_sql(
            f"{sphere_lon} / _s.cone",
            f"_s.psi_0 + (atanh({sin_lat}) - atanh(_s.centre)) / _s.cone",
        ),
    }

    unwrapped_lon = "(v.x + radians(_s.lon_0))"
    longitude = f"{unwrapped_lon} - 2D * pi() * rint({unwrapped_lon} / (2D * pi()))"
    inverse_slope = "pow(1D - _s.e * _s.e * t * t, 2D) / (2D - 2D * _s.e * _s.e)"
    sin_lat_from_q = _fixed_point_sql(
        "v.y / 2D", f"t + (v.y - {_authalic_q('t', '_s.e')}) * {inverse_slope}"
    )
    spherical_psi = _fixed_point_sql("v.y", "v.y + _s.e * atanh(_s.e * tanh(t))")
    is_equal_area = f"_s.method IN {(ALBERS, AZIMUTHAL)}"
    latitude = (
        f"if({is_equal_area}, asin({sin_lat_from_q}), atan(sinh({spherical_psi})))"
    )
    return [
        f"if({in_bounds}, {_case_by_method('_s.method', direct_cases, normalized)}, NULL)",
        _case_by_method("_s.method", sphere_cases, "v"),
        _case_by_method("_s.method", angle_cases, "v"),
        _case_by_method(
            "_s.method",
            dict.fromkeys(direct_cases, "v"),
            _vertex_sql(longitude, latitude),
        ),
    ]


def _to_wgs84() -> list[str]:
    """Build SQL steps that apply the Helmert transformation to WGS 84 in geocentric coordinates."""
    normal_radius = (
        "_s.semi_major / sqrt(1D - pow(_s.e * sin(v.y), 2D)) * (1D + _s.ppm / 1e6)"
    )
    geocentric = _vertex_sql(
        f"{normal_radius} * cos(v.y) * cos(v.x)",
        f"{normal_radius} * cos(v.y) * sin(v.x)",
        f"{normal_radius} * (1D - _s.e * _s.e) * sin(v.y)",
    )
    shifted = _vertex_sql(
        "v.x + radians(_s.ry * v.z - _s.rz * v.y) / 3600D + _s.dx",
        "v.y + radians(_s.rz * v.x - _s.rx * v.z) / 3600D + _s.dy",
        "v.z + radians(_s.rx * v.y - _s.ry * v.x) / 3600D + _s.dz",
    )
    e2 = number((2 * WGS84.inverse_flattening - 1) / WGS84.inverse_flattening**2)
    z_correction = f"{e2} * {number(WGS84.semi_major)} * sin(t) / sqrt(1D - {e2} * pow(sin(t), 2D))"
    xy_radius = length("v.x", "v.y")
    latitude = _fixed_point_sql(
        f"atan2(v.z, (1D - {e2}) * {xy_radius})",
        f"atan2(v.z + {z_correction}, {xy_radius})",
    )
    steps = (geocentric, shifted, _vertex_sql("atan2(v.y, v.x)", latitude))
    return [f"if(_s.shifted, {step}, v)" for step in steps]


def _web_mercator_sql() -> str:
    x, y = (
        f"{number(EARTH_RADIUS)} * {angle}" for angle in ("v.x", _asinh("tan(v.y)"))
    )
    return _case_by_method("_s.method", {"plane": "v"}, _vertex_sql(x, y))


def _vertex_sql(x: str, y: str, z: str = "0D") -> str:
    return f"named_struct('x', {x}, 'y', {y}, 'z', {z})"


def _case_by_method(method: str, cases: dict[str, str], otherwise: str) -> str:
    branches = " ".join(f"WHEN '{name}' THEN {value}" for name, value in cases.items())
    return f"CASE {method} {branches} ELSE {otherwise} END"


def _fixed_point_sql(start: str, step: str) -> str:
    """Build SQL for the fixed-point iteration of `step`, an expression in `t`."""
    return f"aggregate(array_repeat(0, {NUM_ITERATIONS}), {start}, (t, i) -> {step})"


def _krueger_series_sql(term: str) -> str:
    """Build SQL that sums `term` over the even multiples `k` in the Krueger series."""
    return (
        f"({' + '.join(term.format(k=2 * k + 2) for k in range(len(KRUEGER_SERIES)))})"
    )


def _authalic_q(sin_lat: str, e: str) -> str:
    """Build SQL for authalic q: the area from the equator to a parallel, in units of pi * a^2."""
    quotient = f"try_divide({sin_lat}, 1D - pow({e} * {sin_lat}, 2D))"
    return f"(1D - {e} * {e}) * ({quotient} + atanh({e} * {sin_lat}) / {e})"


def _asinh(value: str) -> str:
    """Build SQL for `asinh` via the absolute value, as its logarithm loses precision below zero."""
    return f"(signum({value}) * asinh(abs({value})))"
