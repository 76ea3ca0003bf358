"""Parse coordinate reference systems (CRS) from .prj file contents using Spark expressions.

The input is ESRI well-known text (WKT). The ellipsoid, projection, parameters and units define
the CRS; its name, element order, case and whitespace are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    create_map,
    degrees,
    expr,
    lit,
    lower,
    radians,
    regexp_extract,
    regexp_replace,
    sin,
    sqrt,
    try_divide,
    try_element_at,
    upper,
    when,
)

from plotscout.functions import reprojection
from plotscout.functions.crs import WGS84
from plotscout.functions.sql import BOX

PLANE_PROJECTION = "Mercator_Auxiliary_Sphere"
NO_PROJECTION = "geographic"
# Supported WKT projection names, mapped to their reprojection methods.
PROJECTIONS = {
    "Transverse_Mercator": reprojection.TRANSVERSE,
    "Mercator": reprojection.MERCATOR,
    "Lambert_Conformal_Conic": reprojection.CONIC,
    "Albers": reprojection.ALBERS,
    "Lambert_Azimuthal_Equal_Area": reprojection.AZIMUTHAL,
    "Double_Stereographic": reprojection.STEREOGRAPHIC,
    PLANE_PROJECTION: "plane",
}

# Default CRS for datasets without a .prj file.
_WEB_MERCATOR_PRJ = (
    f'PROJCS["",GEOGCS["",SPHEROID["",{WGS84.semi_major},{WGS84.inverse_flattening}]],'
    f'PROJECTION["{PLANE_PROJECTION}"]]'
)
_DATUM_SHIFT_FIELDS = ("dx", "dy", "dz", "rx", "ry", "rz", "ppm")
# WKT gives a sphere an inverse flattening of 0. This substitute is accurate to nanometres.
_SPHERE_INVERSE_FLATTENING = 1e15
_OPEN = r"\s*\[\s*"
_NAME = '"([^"]*)"'
_VALUE = r"\s*,([^,\]]*)"


def parse_crs_definitions(
    prj_df: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct `prj` that defines a valid CRS with a supported projection.

    A null `prj` defaults to Web Mercator. A .prj file does not specify a datum shift, so it is
    looked up in `registry` by GEOGCS name. Without a match, longitudes and latitudes are treated
    as WGS 84, which is accurate to about a metre for SIRGAS, ETRS89 and other modern datums.

    Returns:
        Columns `prj`, `projection` and `system`, the struct that `with_projected_coords` takes.
    """
    wkt = coalesce("prj", lit(_WEB_MERCATOR_PRJ))
    geogcs_pattern = rf"(?i)\bGEOGCS\s*{_nested_brackets_pattern(4)}"
    sections_df = (
        prj_df.select("prj")
        .distinct()
        .select(
            "prj",
            upper(regexp_extract(wkt, r"^\W*(\w+)\s*\[", 1)).alias("root"),
            regexp_extract(wkt, geogcs_pattern, 0).alias("datum"),
            regexp_replace(wkt, geogcs_pattern, "").alias("grid"),
        )
    )
    crs_df = _with_crs_parameters(
        sections_df.withColumns(_extract_names() | _extract_ellipsoid_and_units())
    ).where(_is_valid_crs())
    if registry is None:
        crs_df = crs_df.withColumns(
            dict.fromkeys(_DATUM_SHIFT_FIELDS, lit(None).cast("double"))
        )
    else:
        shifts_df = registry.select(
            "name", *(col(name).cast("double") for name in _DATUM_SHIFT_FIELDS)
        )
        crs_df = crs_df.join(shifts_df, "name", "left")
    bounds = {name: lit(float("-inf" if "min" in name else "inf")) for name in BOX}
    crs_df = crs_df.withColumns(
        bounds | {"shifted": expr("dx IS NOT NULL AND method != 'plane'")}
    )
    return reprojection.with_crs_struct(crs_df, "system").select(
        "prj", "projection", "system"
    )


def _nested_brackets_pattern(depth: int) -> str:
    """Build a regex matching balanced brackets and their contents, up to `depth` levels."""
    inner = f"|{_nested_brackets_pattern(depth - 1)}" if depth > 1 else ""
    return rf'\[(?:"[^"]*+"|[^\[\]"]++{inner})*+\]'


def _extract_number(
    column: str, prefix: str, default: Column | float | None, place: int = 1
) -> Column:
    """Extract the number after the `prefix` regex; `default` if absent, null if malformed."""
    pattern = rf"(?i)\b{prefix}{_VALUE * place}"
    value = regexp_extract(column, pattern, 1 + place).try_cast("double")
    return when(col(column).rlike(pattern), value).otherwise(default)


def _extract_parameter(name_pattern: str, default: Column | float) -> Column:
    return _extract_number("grid", f'PARAMETER{_OPEN}"({name_pattern})"', default)


def _extract_names() -> dict[str, Column]:
    def lookup_projection(mapping: dict[str, str]) -> Column:
        key = lower(regexp_extract("grid", rf"(?i)\bPROJECTION{_OPEN}{_NAME}", 1))
        lookup = create_map(
            *(lit(text) for k, v in mapping.items() for text in (k.lower(), v))
        )
        result = when(col("root") == "PROJCS", try_element_at(lookup, key))
        return result.when(col("root") == "GEOGCS", NO_PROJECTION)

    return {
        "name": regexp_extract("datum", _NAME, 1),
        "projection": lookup_projection({name: name for name in PROJECTIONS}),
        "method": lookup_projection(PROJECTIONS),
    }


def _extract_ellipsoid_and_units() -> dict[str, Column]:
    spheroid, unit = (f"{keyword}{_OPEN}{_NAME}" for keyword in ("SPHEROID", "UNIT"))
    inv_flattening = _extract_number("datum", spheroid, None, place=2)
    return {
        "semi_major": _extract_number("datum", spheroid, None),
        "inverse_flattening": when(
            inv_flattening == 0, _SPHERE_INVERSE_FLATTENING
        ).otherwise(inv_flattening),
        # Files approximate the radians per degree or grad; round to avoid shifting coordinates.
        "unit_degrees": F.round(
            degrees(_extract_number("datum", unit, radians(lit(1.0)))), 7
        ),
        "unit_length": _extract_number("grid", unit, 1.0),
        "prime_meridian": _extract_number("datum", f"PRIMEM{_OPEN}{_NAME}", 0.0),
    }


def _with_crs_parameters(crs_df: DataFrame) -> DataFrame:
    """Add the remaining `Crs` fields. `lat_1` defaults to `lat_0`, and `lat_2` to `lat_1`."""
    unit_degrees = col("unit_degrees")
    method = col("method")
    latitudes = {
        "lat_0": _extract_parameter("Latitude_Of_Origin|Latitude_Of_Center", 0.0),
        "lat_1": _extract_parameter("Standard_Parallel_1", col("lat_0")),
        "lat_2": _extract_parameter("Standard_Parallel_2", col("lat_1")),
    }
    for name, value in latitudes.items():
        crs_df = crs_df.withColumn(name, value)
    # The Mercator scale factor may be specified through the latitude of true scale.
    parallel = radians(_extract_parameter("Standard_Parallel_1", 0.0) * unit_degrees)
    eccentricity_sq = expr(
        "try_divide(2 * inverse_flattening - 1, pow(inverse_flattening, 2))"
    )
    mercator_scale = try_divide(
        cos(parallel), sqrt(1 - eccentricity_sq * sin(parallel) ** 2)
    )
    default_scale = when(method == reprojection.MERCATOR, mercator_scale).otherwise(1.0)
    meridian = _extract_parameter(
        "Central_Meridian|Longitude_Of_Center|Longitude_Of_Origin", 0.0
    )
    return crs_df.withColumns(
        {name: col(name) * unit_degrees for name in latitudes}
        | {
            "lon_0": meridian * unit_degrees + col("prime_meridian"),
            "scale_factor": _extract_parameter("Scale_Factor", default_scale),
            "false_easting": _extract_parameter("False_Easting", 0.0),
            "false_northing": _extract_parameter("False_Northing", 0.0),
            "unit_metres": when(method == NO_PROJECTION, unit_degrees).otherwise(
                col("unit_length")
            ),
        }
    )


def _is_valid_crs() -> Column:
    conic_methods = (reprojection.CONIC, reprojection.ALBERS)
    param_sum = "semi_major + inverse_flattening + scale_factor + unit_metres + lat_0 + lat_1 + lat_2"
    return expr(
        f"method IS NOT NULL AND abs({param_sum} + lon_0 + false_easting + false_northing) < 1e300 "
        "AND least(semi_major, inverse_flattening - 1, scale_factor, unit_metres) > 0 "
        "AND greatest(abs(lat_0), abs(lat_1), abs(lat_2)) <= 90 "
        f"AND NOT (method IN {conic_methods} AND lat_1 = -lat_2)"
    )
