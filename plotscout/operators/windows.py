"""Clip projected layers to rectangular windows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from plotscout.functions.crs import WEB_MERCATOR_SRID
from plotscout.functions.geometry import (
    box_shape,
    clipped_to_box,
    is_crossed,
    shape_area,
    to_geometry,
    valid_polygons,
)
from plotscout.functions.kernels.relate import ROUNDING_TOLERANCE
from plotscout.functions.sql import BOX, evaluate_once, length, number, quoted
from plotscout.operators.frames import stack, summarize
from plotscout.operators.layer import Layer, usable, with_z_order
from plotscout.operators.spatial import spatial_join
from plotscout.runtime import run_concurrently
from plotscout.sources.layers import holds_points
from plotscout.sources.projected import filter_by_bounding_boxes

# Nearby windows are grouped into at most this many bounding boxes for Parquet predicate pushdown.
_MAX_PUSHDOWN_BOXES = 32
_IS_CONTAINED = " AND ".join(
    f"{n} {'>=' if 'min' in n else '<='} other_{n}" for n in BOX
)


def clip_to_windows(
    tables: Mapping[str, DataFrame], windows: DataFrame, key: str
) -> DataFrame:
    """Return one row per intersecting window and feature, including boundary contact.

    Reads only the row groups near the windows, without reprojecting or copying data. Attributes
    are carried through the join, so features outside all windows need no shuffle to look them up.

    Args:
        tables: Projected tables by layer name.
        windows: The `key` column and a bounding box in projected coordinates. Windows with null,
            infinite or inverted bounds match no features.

    Returns:
        `key`, `layer`, `gid`, `is_whole`, and the `area` and `geometry` of the clipped feature.
        The geometry is null if a polygon shares only a line or point with the window, and the area
        is null for a self-intersecting shape. A struct named after the layer holds the attributes.
    """
    window_layer = _build_window_layer(windows, key)
    boxes = _compute_covering_boxes(window_layer)
    filtered = {
        name: filter_by_bounding_boxes(table, boxes) for name, table in tables.items()
    }

    def clip_layers(points: bool) -> DataFrame:
        selected = {
            name: table
            for name, table in filtered.items()
            if holds_points(name) == points
        }
        features = stack(
            usable(
                table,
                f"{name!r} AS layer",
                "gid",
                _attributes_struct_sql(table, name),
                points=points,
            )
            for name, table in selected.items()
        ).where("gid IS NOT NULL")
        geometry_layer = Layer.of(features.drop(*selected), copy=False)
        pairs = spatial_join(replace(geometry_layer, rows=features), window_layer)
        pairs = pairs.selectExpr(
            "*", f"other_{key} AS {key}", f"{_IS_CONTAINED} AS is_whole"
        )
        clipped = (
            _with_point_geometry(pairs) if points else _with_clipped_geometry(pairs)
        )
        return clipped.select(
            key, "layer", "gid", "is_whole", "area", "geometry", *selected
        )

    kinds = sorted(set(map(holds_points, tables)))
    clipped = stack(
        run_concurrently(
            windows.sparkSession, *(partial(clip_layers, kind) for kind in kinds)
        )
    )
    return clipped.select(*clipped.drop(*tables).columns, *tables)


def _attributes_struct_sql(table: DataFrame, name: str) -> str:
    return f"struct({', '.join(map(quoted, table.drop('geometry').columns))}) AS {quoted(name)}"


def _build_window_layer(windows: DataFrame, key: str) -> Layer:
    width = "xmax - xmin"
    height = "ymax - ymin"
    tolerance = number(ROUNDING_TOLERANCE)
    boxes = windows.selectExpr(key, *(f"double({name}) AS {name}" for name in BOX))
    valid = boxes.where(
        f"{width} >= 0 AND {height} >= 0 AND {width} + {height} < double('inf')"
    )
    radii = {
        "r_in": expr(f"least({width}, {height}) / 2 - {tolerance}"),
        "r_out": expr(f"{length(width, height)} / 2 + {tolerance}"),
    }
    return Layer.of(valid.withColumns(radii | {"shape": box_shape(*BOX)}))


def _compute_covering_boxes(windows: Layer) -> list[tuple]:
    """Return bounding boxes that cover all windows, one per Z-order range partition."""
    num_boxes = max(min(windows.count, _MAX_PUSHDOWN_BOXES), 1)
    partitioned = with_z_order(windows.rows.select(*BOX)).repartitionByRange(
        num_boxes, "curve"
    )
    partitioned = partitioned.selectExpr(
        "*", f"spark_partition_id() % {num_boxes} AS stretch"
    )
    extents = (f"{name[1:]}({name})" for name in BOX)
    return summarize(partitioned, ["stretch"], *extents).drop("stretch").collect()


def _with_point_geometry(pairs: DataFrame) -> DataFrame:
    coords = "array(array(array((xmin AS x, ymin AS y))))"
    geometry = f"('Point' AS kind, {WEB_MERCATOR_SRID} AS srid, {coords} AS coords)"
    return pairs.selectExpr("*", "0D AS area", f"{geometry} AS geometry")


def _with_clipped_geometry(pairs: DataFrame) -> DataFrame:
    """Add `area` and `geometry`, clipping only shapes that extend beyond their window."""
    window_bounds = (f"other_{name}" for name in BOX)
    clipped = clipped_to_box(expr("if(is_whole, NULL, shape)"), *window_bounds)
    area = coalesce(shape_area(expr("if(is_whole, shape, part)")), lit(0.0))
    part = when(col("is_whole"), col("shape")).otherwise(valid_polygons("part"))
    return (
        pairs.select("*", evaluate_once("part", clipped))
        .withColumns(
            {"area": when(~is_crossed("shape"), area), "geometry": to_geometry(part)}
        )
        .withColumn("geometry", expr("if(geometry.coords IS NULL, NULL, geometry)"))
    )
