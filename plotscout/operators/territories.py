"""Compute each point's territory: its Voronoi cell, clipped to a buffer around the point.

Each territory starts as the buffer, clipped against a few neighbours on a Z-order curve. A convex
territory is final once no other point is closer to any of its vertices. Each vertex is checked
for such points, using a search radius that starts at the local point spacing and expands, and
only the point that clips the most is fetched. Neighbour lists do not grow with the input size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructType

from plotscout.functions.geometry import point_buffer
from plotscout.functions.kernels.shapes import make_rings, offsets, pack, unpack
from plotscout.functions.sql import expand_struct, length, number
from plotscout.operators.frames import stack, summarize
from plotscout.operators.grid import grid_join
from plotscout.operators.layer import Layer, with_z_order
from plotscout.runtime import materialize, materialize_with

_Z_ORDER_NEIGHBOURS = 16
# Expand the search slowly while it still finds closer points, as clipping shrinks the search area.
_SLOWLY, _QUICKLY = 2, 12
# A vertex must lie more than this far beyond a bisector, which is well above rounding error.
_SLIVER_TOLERANCE = 1e-7
_VERTICES_TYPE = ArrayType(StructType().add("x", DoubleType()).add("y", DoubleType()))


def territories(points: Layer, radius: float) -> DataFrame:
    """Add each point's `territory` as a packed shape. Points must be distinct and have a `gid`."""
    points, columns, completed_dfs = points.materialized(), points.rows.columns, []
    buffer = point_buffer("xmin", "ymin", lit(radius))
    rows = _with_z_order_neighbours(points.rows, radius).withColumn("territory", buffer)
    max_vertex_dist = f"array_max(transform(corners, c -> {length('c.x', 'c.y')}))"
    growth_factor = f"if(others IS NULL, {_QUICKLY}, {_SLOWLY})"
    while True:
        clipped = rows.select(
            *columns,
            "search",
            "is_done",
            expand_struct(_clip_territories("territory", "xmin", "ymin", "others")),
        )
        clipped, metrics = materialize_with(clipped, pending="count_if(NOT is_done)")
        completed_dfs.append(clipped.where("is_done").select(*columns, "territory"))
        if not metrics["pending"]:
            return stack(completed_dfs)
        pending = clipped.where("NOT is_done")
        deepest_clip_expr = "min(struct(share, dx AS x, dy AS y)) AS first"
        by_vertex = summarize(
            intruders(pending, points), ["gid", "corner"], deepest_clip_expr
        )
        neighbours_expr = "sort_array(collect_set(struct(first.x, first.y))) AS others"
        rows = pending.join(
            summarize(by_vertex, ["gid"], neighbours_expr), "gid", "left"
        ).selectExpr(
            *columns,
            "territory",
            "others",
            f"least(search * {growth_factor}, {number(3 * radius)}) AS search",
            f"others IS NULL AND search >= 2.000001D * {max_vertex_dist} AS is_done",
        )


def intruders(pending: DataFrame, points: Layer) -> DataFrame:
    """For each `gid` and `corner`, find points within `search` closer to that vertex than its site.

    `dx` and `dy` are the point's offset from the site. `share` is the fraction of the distance
    from the site to the vertex that remains after clipping.
    """
    bbox_exprs = (
        f"{axis}min + {clamp}(c.{axis} {sign} span, {sign}search) AS {axis}{bound}"
        for bound, clamp, sign in (("min", "greatest", "-"), ("max", "least", "+"))
        for axis in "xy"
    )
    search_boxes = (
        pending.selectExpr("*", "posexplode(corners) AS (corner, c)")
        .selectExpr("*", f"{length('c.x', 'c.y')} + {_SLIVER_TOLERANCE} AS span")
        .selectExpr(
            "gid",
            "corner",
            "xmin AS x",
            "ymin AS y",
            "c.x AS cx",
            "c.y AS cy",
            *bbox_exprs,
        )
        .selectExpr("*", "xmax - xmin + ymax - ymin AS r_out")
    )
    dx, dy = "(other_xmin - x)", "(other_ymin - y)"
    dot_product = f"({dx} * cx + {dy} * cy)"
    half_dist_sq = f"({dx} * {dx} + {dy} * {dy}) / 2"
    clips_vertex = (
        f"{dot_product} - {half_dist_sq} > {_SLIVER_TOLERANCE} * {length(dx, dy)}"
    )
    return grid_join(
        Layer.of(search_boxes), points.select(), where=clips_vertex
    ).selectExpr(
        "gid",
        "corner",
        f"{dx} AS dx",
        f"{dy} AS dy",
        f"{half_dist_sq} / {dot_product} AS share",
    )


def _with_z_order_neighbours(points: DataFrame, radius: float) -> DataFrame:
    """Add Z-order neighbour offsets as `others` and an initial `search` based on their spacing."""
    frame = f"ROWS BETWEEN {_Z_ORDER_NEIGHBOURS} PRECEDING AND {_Z_ORDER_NEIGHBOURS} FOLLOWING"
    window = f"OVER (PARTITION BY stretch ORDER BY curve, xmin, ymin {frame})"
    neighbour_offsets = (
        "transform(spots, s -> (s.xmin - xmin AS x, s.ymin - ymin AS y))"
    )
    spacing = f"get(sort_array(transform(others, o -> {length('o.x', 'o.y')})), 2)"
    return (
        with_z_order(points)
        .repartitionByRange("curve", "xmin", "ymin")
        .selectExpr("*", "spark_partition_id() AS stretch")
        .transform(materialize)
        .selectExpr("*", f"collect_list(struct(xmin, ymin)) {window} AS spots")
        .selectExpr(
            "*", f"filter({neighbour_offsets}, o -> o.x != 0 OR o.y != 0) AS others"
        )
        .selectExpr(
            *points.columns,
            "others",
            f"least({_SLOWLY} * {spacing} + {_SLIVER_TOLERANCE}, {number(3 * radius)}) AS search",
            "false AS is_done",
        )
    )


def _clip_ring_by_bisectors(ring: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Clip a convex ring to the region at least as close to the origin as to any of `others`."""
    others = others[np.argsort(np.hypot(*others.T), kind="stable")]
    while True:
        half_plane_values = (
            others @ ring.T - (others * others).sum(axis=1, keepdims=True) / 2
        )
        clip_indices = np.flatnonzero((half_plane_values > 0).any(axis=1))
        if not len(clip_indices):
            return ring
        start = half_plane_values[clip_indices[0], :-1]
        end = half_plane_values[clip_indices[0], 1:]
        crosses = start * end < 0
        fraction = start / np.where(crosses, start - end, 1)
        candidates = np.stack(
            [ring[:-1], ring[:-1] + fraction[:, None] * np.diff(ring, axis=0)], axis=1
        )
        vertices = candidates[np.column_stack([start <= 0, crosses])]
        # Deduplicate vertices: clipping through a vertex leaves two that differ only by rounding.
        deltas = np.abs(vertices - np.roll(vertices, 1, axis=0)).max(axis=1)
        vertices = vertices[deltas > 1e-11 * np.abs(vertices).max()]
        ring = np.vstack([vertices, vertices[:1]])
        others = others[clip_indices[1:]]


@arrow_udf(StructType().add("territory", BinaryType()).add("corners", _VERTICES_TYPE))
def _clip_territories(
    territory: pa.Array, x: pa.Array, y: pa.Array, others: pa.Array
) -> pa.Array:
    """Clip each territory against neighbour offsets, returning its shape and vertex offsets."""
    unpacked = unpack(territory)
    sites = np.column_stack([x, y])
    rings = np.split(np.column_stack([unpacked.x, unpacked.y]), unpacked.starts[1:-1])
    list_offsets = offsets(others.value_lengths().fill_null(0).to_numpy())
    neighbours_by_site = np.split(
        np.column_stack(others.flatten().flatten()), list_offsets[1:-1]
    )
    clipped = [
        _clip_ring_by_bisectors(ring - site, neighbours)
        for ring, site, neighbours in zip(rings, sites, neighbours_by_site)
    ]
    lengths = np.array([len(ring) for ring in clipped])
    vertices = np.concatenate(clipped) + np.repeat(sites, lengths, axis=0)
    shapes = pack(
        make_rings(*vertices.T, lengths, np.arange(len(clipped)), len(clipped))
    )
    distinct_vertices = pa.StructArray.from_arrays(
        np.concatenate([ring[1:] for ring in clipped]).T, "xy"
    )
    vertex_lists = pa.ListArray.from_arrays(offsets(lengths - 1), distinct_vertices)
    return pa.StructArray.from_arrays([shapes, vertex_lists], ["territory", "corners"])
