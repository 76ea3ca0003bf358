"""Spark column functions for geometry.

Tables store a geometry as a struct of kind, srid and nested coordinates. `to_web_mercator` converts
it to the bounds and packed EPSG:3857 shape that the other functions use. All functions are
vectorized over Arrow batches. For a null shape, predicates return false and measures return null.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from plotscout.functions.crs import WEB_MERCATOR_SRID
from plotscout.functions.edges import EDGE_STRIDE
from plotscout.functions.kernels.buffers import (
    buffer_points,
    buffer_polygons,
    buffer_touches,
    point_buffer_touches,
)
from plotscout.functions.kernels.intake import read_geometry, parse_rings
from plotscout.functions.kernels.overlay import (
    make_valid_even_odd,
    coverage_union,
    union,
)
from plotscout.functions.kernels.projection import to_wgs84
from plotscout.functions.kernels.relate import (
    area,
    bounds,
    common_area,
    edge_directions,
    distance,
    point_distance,
    count_self_crossings,
    within,
)
from plotscout.functions.kernels.shapes import (
    Rings,
    concat_rings,
    make_rings,
    to_nested_coords,
    offsets,
    pack,
    unpack,
)
from plotscout.functions.kernels.thinning import (
    clip,
    clip_to_window,
    simplify,
    trim_to_window,
)
from plotscout.functions.sql import BOUNDS

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
SHAPE = BinaryType()
_VERTEX = StructType().add("x", DOUBLE).add("y", DOUBLE)
COORDS = ArrayType(ArrayType(ArrayType(_VERTEX)))
GEOMETRY_TYPE = f"struct<kind:string,srid:int,coords:{COORDS.simpleString()}>"
_BOUNDS = StructType([StructField(name, DOUBLE) for name in BOUNDS])
_EDGES = ArrayType(DOUBLE, containsNull=False)


def _to_float_array(values: pa.Array) -> np.ndarray:
    return values.cast(pa.float64()).to_numpy(zero_copy_only=False)


def _to_measure_array(values: np.ndarray, shapes: pa.Array) -> pa.Array:
    is_null = shapes.is_null().to_numpy(zero_copy_only=False)
    return pa.array(values, pa.float64(), mask=is_null | ~np.isfinite(values))


def _bounds(rings: Rings) -> list[pa.Array]:
    return [pa.array(values, from_pandas=True) for values in bounds(rings)]


def _edge_lists(rings: Rings) -> pa.Array:
    edges = rings.edges()
    flat_values = np.column_stack(
        [edges.x1, edges.y1, *edge_directions(edges), edges.y2]
    ).ravel()
    edge_counts = np.bincount(edges.row, minlength=rings.size)
    return pa.ListArray.from_arrays(offsets(EDGE_STRIDE * edge_counts), flat_values)


@cache
def _make_projection_udf(points: bool, form: str):
    data_type, encode = {"shape": (SHAPE, pack), "edges": (_EDGES, _edge_lists)}[form]

    @arrow_udf(
        StructType([StructField("fault", StringType()), *_BOUNDS]).add(form, data_type)
    )
    def project_geometry(*columns: pa.Array) -> pa.Array:
        error_codes, rings = read_geometry(columns[0], points, *columns[1:])
        fields = [error_codes, *_bounds(rings), encode(rings)]
        return pa.StructArray.from_arrays(fields, ["fault", *BOUNDS, form])

    return project_geometry


def to_web_mercator(
    geometry: Column | str,
    points: bool,
    projected_col: str | None = None,
    form: str = "shape",
) -> Column:
    """Project a stored geometry to EPSG:3857 as a struct of `fault`, the `BOUNDS` and `shape`.

    `points` selects whether a Point or a (Multi)Polygon is required. A null SRID means EPSG:3857.
    For an invalid geometry, `fault` holds the error code and the other fields are null.
    `projected_col` names the column from `with_projected_vertices`, used for SRIDs outside the
    WGS 84 family. If `form` is "edges", the last field is an edge array instead of a packed shape.
    """
    return _make_projection_udf(points, form)(
        geometry, *([projected_col] if projected_col else [])
    )


@arrow_udf(COORDS)
def shape_coords(shape: pa.Array) -> pa.Array:
    """Unpack a shape into nested arrays of polygons, rings and vertices."""
    return to_nested_coords(unpack(shape))


@arrow_udf(COORDS)
def shape_degrees(shape: pa.Array) -> pa.Array:
    """Return coordinates in WGS 84 degrees, with shells counterclockwise and holes clockwise."""
    rings = unpack(shape).inside_left()
    longitude, latitude = to_wgs84(rings.x, rings.y)
    return to_nested_coords(rings._replace(x=longitude, y=latitude))


def to_geometry(shape: Column | str, points: bool = False) -> Column:
    """Convert a packed shape to a Point or MultiPolygon geometry struct in EPSG:3857."""
    return struct(
        lit("Point" if points else "MultiPolygon").alias("kind"),
        lit(WEB_MERCATOR_SRID).alias("srid"),
        shape_coords(shape).alias("coords"),
    )


def _apply_to_non_null(
    kernel: Callable[..., np.ndarray], fill_value: float, *columns: pa.Array
) -> np.ndarray:
    """Unpack shapes and apply a kernel to rows with no nulls. Other rows get `fill_value`."""
    valid_mask = reduce(pc.and_, (column.is_valid() for column in columns))
    filtered_columns = (column.filter(valid_mask) for column in columns)
    values = kernel(
        *(
            _to_float_array(c) if pa.types.is_primitive(c.type) else unpack(c)
            for c in filtered_columns
        )
    )
    result = np.full(len(valid_mask), fill_value, values.dtype)
    result[valid_mask.to_numpy(zero_copy_only=False)] = values
    return result


@arrow_udf(BOOLEAN)
def shapes_within(a: pa.Array, b: pa.Array, radius: pa.Array) -> pa.Array:
    """Return whether two shapes are at most `radius` apart. A radius of 0 tests intersection."""
    return pa.array(_apply_to_non_null(within, False, a, b, radius))


@arrow_udf(DOUBLE)
def shape_distance(a: pa.Array, b: pa.Array, limit: pa.Array) -> pa.Array:
    """Return the minimum distance between shapes: 0 if they intersect, null if above `limit`."""
    distances = _apply_to_non_null(distance, np.nan, a, b, limit)
    return pa.array(distances, mask=~(distances <= _to_float_array(limit)))


@arrow_udf(DOUBLE)
def distance_to_point(shape: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    """Return the minimum distance from a shape to (x, y), or 0 if the shape covers the point."""
    return pa.array(
        _apply_to_non_null(point_distance, np.nan, shape, x, y), from_pandas=True
    )


@arrow_udf(BOOLEAN)
def touches_buffer(shape: pa.Array, around: pa.Array, radius: pa.Array) -> pa.Array:
    """Return whether `shape` intersects the polygonal buffer of `around`."""
    return pa.array(_apply_to_non_null(buffer_touches, False, around, radius, shape))


@arrow_udf(BOOLEAN)
def touches_point_buffer(
    shape: pa.Array, x: pa.Array, y: pa.Array, radius: pa.Array
) -> pa.Array:
    """Return whether a shape intersects the 32-gon buffer around (x, y)."""
    return pa.array(
        _apply_to_non_null(point_buffer_touches, False, x, y, radius, shape)
    )


@arrow_udf(SHAPE)
def shape_buffer(shape: pa.Array, radius: pa.Array) -> pa.Array:
    """Return a shape's buffer as valid polygons. The shape must not self-intersect."""
    return pack(buffer_polygons(unpack(shape), _to_float_array(radius)))


@arrow_udf(SHAPE)
def point_buffer(x: pa.Array, y: pa.Array, radius: pa.Array) -> pa.Array:
    """Return the 32-gon buffer around (x, y)."""
    x = _to_float_array(x)
    y = _to_float_array(y)
    radius = _to_float_array(radius)
    return pack(buffer_points(x, y, radius, np.isfinite(x + y + radius)))


@arrow_udf(DOUBLE)
def shape_area(shape: pa.Array) -> pa.Array:
    """Return a shape's area, excluding holes. The shape must not self-intersect."""
    return _to_measure_array(area(unpack(shape)), shape)


@arrow_udf(DOUBLE)
def shape_perimeter(shape: pa.Array) -> pa.Array:
    """Return the total length of a shape's rings."""
    edges = unpack(shape).edges()
    return _to_measure_array(
        np.bincount(edges.row, edge_directions(edges)[2], minlength=len(shape)), shape
    )


@arrow_udf(_VERTEX)
def mean_vertex(shape: pa.Array) -> pa.Array:
    """Return the mean of a shape's vertices, including closing and duplicate vertices."""
    rings = unpack(shape)
    vertex_row = np.repeat(rings.row, rings.lengths())
    vertex_counts = np.maximum(np.bincount(vertex_row, minlength=rings.size), 1)
    means = (
        np.bincount(vertex_row, axis, rings.size) / vertex_counts
        for axis in (rings.x, rings.y)
    )
    return pa.StructArray.from_arrays(
        [_to_measure_array(mean, shape) for mean in means], _VERTEX.names
    )


@arrow_udf(_BOUNDS)
def shape_bounds(shape: pa.Array) -> pa.Array:
    """Return a shape's bounding box as a struct of the `BOUNDS` fields."""
    return pa.StructArray.from_arrays(_bounds(unpack(shape)), BOUNDS)


@arrow_udf(DOUBLE)
def shared_area(a: pa.Array, b: pa.Array) -> pa.Array:
    """Return the intersection area of two shapes. Neither may self-intersect."""
    return pa.array(_apply_to_non_null(common_area, np.nan, a, b), from_pandas=True)


@arrow_udf(LongType())
def count_crossings(coords: pa.Array) -> pa.Array:
    """Count the edge pairs in stored coordinates that cross at a point interior to both edges."""
    with np.errstate(all="ignore"):
        return pa.array(count_self_crossings(parse_rings(coords)[0]))


@arrow_udf(BOOLEAN)
def is_crossed(shape: pa.Array) -> pa.Array:
    """Return whether a shape self-intersects, i.e. two edges cross at a point interior to both."""
    return pa.array(count_self_crossings(unpack(shape)) > 0)


@arrow_udf(SHAPE)
def valid_polygons(shape: pa.Array) -> pa.Array:
    """Return a shape's interior (even-odd rule) as valid polygons, or null if it is empty."""
    return pack(make_valid_even_odd(unpack(shape)))


@arrow_udf(SHAPE)
def uncrossed(shape: pa.Array) -> pa.Array:
    """Repair self-intersecting shapes as in `valid_polygons`, leaving other shapes unchanged."""
    rings = unpack(shape)
    self_intersects = count_self_crossings(rings) > 0
    return pack(
        concat_rings(
            [
                rings.of_rows(~self_intersects),
                make_valid_even_odd(rings.of_rows(self_intersects)),
            ]
        )
    )


@arrow_udf(SHAPE)
def stitched(shapes: pa.Array) -> pa.Array:
    """Merge an array of non-overlapping shapes into one, dissolving shared boundaries."""
    return pack(
        coverage_union(unpack(pc.binary_join(shapes.cast(pa.list_(pa.binary())), b"")))
    )


@arrow_udf(SHAPE)
def clipped(
    shape: pa.Array, side: pa.Array, column: pa.Array, row: pa.Array
) -> pa.Array:
    """Clip a shape to a grid cell (null if empty). Edges may overlap along the cell boundary."""
    rings = unpack(shape)
    side = _to_float_array(side)
    column = _to_float_array(column)
    row = _to_float_array(row)
    shape_idx = np.repeat(rings.row, rings.lengths())
    normalized_rings = rings._replace(
        x=rings.x / side[shape_idx] - column[shape_idx],
        y=rings.y / side[shape_idx] - row[shape_idx],
    )
    clipped_rings = clip(normalized_rings, 0, 1)
    shape_idx = np.repeat(clipped_rings.row, clipped_rings.lengths())
    return pack(
        clipped_rings._replace(
            x=(clipped_rings.x + column[shape_idx]) * side[shape_idx],
            y=(clipped_rings.y + row[shape_idx]) * side[shape_idx],
        )
    )


@arrow_udf(SHAPE)
def clipped_to_box(*shape_and_box: pa.Array) -> pa.Array:
    """Clip a shape to a bounding box (null if empty). Edges may overlap along the box boundary."""
    shape, *box = shape_and_box
    return pack(clip_to_window(unpack(shape), list(map(_to_float_array, box))))


@arrow_udf(SHAPE)
def box_shape(*box: pa.Array) -> pa.Array:
    """Build a rectangle from xmin, ymin, xmax and ymax."""
    xmin, ymin, xmax, ymax = map(_to_float_array, box)
    x = np.column_stack([xmin, xmax, xmax, xmin, xmin]).ravel()
    y = np.column_stack([ymin, ymin, ymax, ymax, ymin]).ravel()
    return pack(
        make_rings(x, y, np.full(len(xmin), 5), np.arange(len(xmin)), len(xmin))
    )


@arrow_udf(ArrayType(SHAPE))
def union_polygons(shapes: pa.Array) -> pa.Array:
    """Union an array of shapes and return the result as an array of individual polygons."""
    shape_counts = pc.list_value_length(shapes).fill_null(0).to_numpy().astype(np.int64)
    merged = union(unpack(shapes.flatten()), shape_counts)
    polygons = merged._replace(
        row=np.cumsum(merged.shell) - 1, size=int(merged.shell.sum())
    )
    polygon_counts = np.bincount(merged.row[merged.shell], minlength=len(shapes))
    return pa.ListArray.from_arrays(offsets(polygon_counts), pack(polygons))


@arrow_udf(SHAPE)
def simplified(shape: pa.Array, tolerance: pa.Array) -> pa.Array:
    """Simplify a shape by dropping vertices within `tolerance` of the edges that replace them."""
    return pack(simplify(unpack(shape), _to_float_array(tolerance)))


@arrow_udf(SHAPE)
def trimmed(shape: pa.Array, x: pa.Array, y: pa.Array, half: pa.Array) -> pa.Array:
    """Reduce a shape's vertex count without changing it inside a square window around (x, y).

    `half` is the window's half-width. Return null if the shape does not intersect the window.
    """
    x = _to_float_array(x)
    y = _to_float_array(y)
    half = _to_float_array(half)
    return pack(trim_to_window(unpack(shape), (x - half, y - half, x + half, y + half)))
