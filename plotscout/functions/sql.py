"""Shared SQL expression builders. The expressions compile to plain JVM arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline

BOX = ("xmin", "ymin", "xmax", "ymax")
# r_in and r_out are the radii of a polygon's inscribed and enclosing circles, both centred on its
# bounding box. If the centre is outside the polygon, -r_in is its distance to the polygon.
BOUNDS = (*BOX, "r_in", "r_out")
SHAPE_COLUMNS = (*BOUNDS, "shape")
CENTRE_X = "((xmin + xmax) / 2)"
CENTRE_Y = "((ymin + ymax) / 2)"


def number(value: float | str) -> str:
    """Format a number as a SQL double literal. SQL expressions are returned unchanged."""
    return value if isinstance(value, str) else f"{float(value)!r}D"


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return f"`{name.replace('`', '``')}`"


def rounded_sort_key(value: str) -> str:
    """Build a sort key so that distances, ratios and scores equal to four decimal places tie."""
    return f"rint(({value}) * 10000D)"


def length(dx: str, dy: str) -> str:
    """Build SQL for the Euclidean length of a vector. Several times faster than `hypot`."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def vertex_count(coords: str) -> str:
    """Build SQL that counts the vertices in nested coordinates, including ring-closing ones."""
    return f"array_size(flatten(flatten({coords})))"


def coords_box(coords: str) -> list[str]:
    """Build SQL for the four bounding box columns of nested coordinates, in their source CRS."""
    return [
        f"array_{name[1:]}(flatten(flatten({coords})).{name[0]}) AS {name}"
        for name in BOX
    ]


def utc_date(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp, independent of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def wkt(coords: str) -> str:
    """Build SQL that formats nested coordinates as MULTIPOLYGON well-known text (WKT)."""
    expr = "concat(format_number(v.x, '0.#########'), ' ', format_number(v.y, '0.#########'))"
    for items, item in (("ring", "v"), ("polygon", "ring"), (coords, "polygon")):
        expr = (
            f"concat('(', array_join(transform({items}, {item} -> {expr}), ', '), ')')"
        )
    return f"concat('MULTIPOLYGON ', coalesce({expr}, 'EMPTY'))"


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that filter pushdown cannot re-evaluate it."""
    return inline(array(struct))


def evaluate_once(name: str, value: Column) -> Column:
    """Wrap an expensive column so that downstream filters and expressions do not re-evaluate it."""
    return explode(array(value)).alias(name)
