"""Exact point-to-polygon tests, built as Spark SQL expressions over the polygon's edges.

Edges are stored in a flat array of doubles, in `Edge` field order. The arithmetic matches the
NumPy kernels, so results for axis-aligned edges are exact here too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from plotscout.functions.kernels.buffers import INNER_RADIUS_RATIO, buffer_points
from plotscout.functions.sql import length, number


class Edge(NamedTuple):
    """SQL expressions for an edge's start point, unit vector, length and end y coordinate."""

    x: str
    y: str
    ux: str
    uy: str
    length: str
    y2: str

    @classmethod
    def at(cls, edges: str, first: int | str) -> Edge:
        """Return the edge at array offset `first`. All fields are null if it is out of bounds."""
        indices = (
            first + n if isinstance(first, int) else f"{first} + {n}"
            for n in range(EDGE_STRIDE)
        )
        return cls(*(f"get({edges}, {index})" for index in indices))

    def across(self, x: str, y: str) -> str:
        """Build SQL for a point's signed distance from the edge's line, positive on the right."""
        return f"({x} - {self.x}) * {self.uy} - ({y} - {self.y}) * {self.ux}"

    def squared_gap(self, x: str, y: str) -> str:
        projection = f"({x} - {self.x}) * {self.ux} + ({y} - {self.y}) * {self.uy}"
        overshoot = f"greatest(-({projection}), {projection} - {self.length}, 0D)"
        return f"pow({self.across(x, y)}, 2D) + pow({overshoot}, 2D)"

    def meets_ray(self, x: str, y: str) -> str:
        """Build a SQL predicate for whether a ray cast east from a point crosses the edge."""
        ends_above = f"({self.y2} > {y})"
        return f"({self.y} > {y}) != {ends_above} AND ({self.across(x, y)} < 0) = {ends_above}"


EDGE_STRIDE = len(Edge._fields)
# Spark interprets higher-order function lambdas, so unroll a polygon's first edges for codegen.
_COMPILED_EDGES = 8


def build_edges(coords: str) -> str:
    """Build SQL for the edge array of nested EPSG:3857 coordinates. Zero-length edges point east."""
    edge_length = length("b.x - a.x", "b.y - a.y")
    ux, uy = (
        f"coalesce(try_divide(b.{axis} - a.{axis}, {edge_length}), {axis == 'x':d}D)"
        for axis in "xy"
    )
    edge_fields = ", ".join(Edge("a.x", "a.y", ux, uy, edge_length, "b.y"))
    starts, ends = (f"slice(ring, {first}, size(ring) - 1)" for first in (1, 2))
    ring_edges = f"flatten(zip_with({starts}, {ends}, (a, b) -> array({edge_fields})))"
    return f"flatten(transform(flatten({coords}), ring -> {ring_edges}))"


def point_distance(polygon_prefix: str, point_prefix: str) -> str:
    """Build SQL for point-to-polygon distance, which is 0 inside the polygon (even-odd rule).

    Both arguments are column name prefixes. Each side needs bounding box columns, and the polygon
    also needs `edges`. A null point yields null. Use that to skip rows instead of wrapping this
    expression in a conditional, which prevents Spark's common subexpression elimination.
    """
    edges = f"{polygon_prefix}edges"
    x = f"{point_prefix}xmin"
    y = f"{point_prefix}ymin"
    edge = Edge.at(edges, "at")
    unrolled_size = EDGE_STRIDE * _COMPILED_EDGES
    in_bbox = " AND ".join(
        f"{polygon_prefix}{axis}min <= {point_prefix}{axis}min AND {point_prefix}{axis}min <= {polygon_prefix}{axis}max"
        for axis in "xy"
    )
    crossings = f"size(filter({_edge_offsets(edges)}, at -> {edge.meets_ray(x, y)}))"
    remaining_min = f"array_min(transform({_edge_offsets(edges, unrolled_size)}, at -> {edge.squared_gap(x, y)}))"
    squared_distances = [
        *(
            Edge.at(edges, offset).squared_gap(x, y)
            for offset in range(0, unrolled_size, EDGE_STRIDE)
        ),
        f"if({x} IS NOT NULL AND size({edges}) > {unrolled_size}, {remaining_min}, NULL)",
        f"if({in_bbox} AND {x} IS NOT NULL AND {crossings} % 2 = 1, 0D, NULL)",
    ]
    return f"sqrt(least({', '.join(squared_distances)}))"


def touches_point_buffer(
    polygon_prefix: str, point_prefix: str, radius: str, distance: str | None = None
) -> str:
    """Build a SQL predicate for whether a polygon intersects a point's 32-gon buffer.

    `distance` is the precomputed point-to-polygon distance, if available. A distance check resolves
    nearly all rows. The rest use a separating axis test: an edge intersects the 32-gon unless the
    line through that edge, or through one of the 32 sides, separates them.
    """
    unit_buffer_edges = buffer_points(
        np.zeros(1), np.zeros(1), np.ones(1), np.ones(1, bool)
    ).edges()
    sides = ", ".join(
        "({} AS x1, {} AS y1, {} AS x2, {} AS y2)".format(*map(number, endpoints))
        for endpoints in zip(*unit_buffer_edges[:4])
    )
    edges = f"{polygon_prefix}edges"
    edge = Edge.at(edges, "at")
    x = f"({edge.x} - {point_prefix}xmin)"
    y = f"({edge.y} - {point_prefix}ymin)"
    endpoints = [
        (x, y),
        (f"({x} + {edge.ux} * {edge.length})", f"({edge.y2} - {point_prefix}ymin)"),
    ]
    in_half_plane = " OR ".join(
        f"(s.x2 - s.x1) * ({py} - {radius} * s.y{n}) >= (s.y2 - s.y1) * ({px} - {radius} * s.x{n})"
        for px, py in endpoints
        for n in (
            1,
            2,
        )  # Measure from both vertices so the test is exact for a point on either
    )
    line_within_extent = f"abs({x} * {edge.uy} - {y} * {edge.ux}) <= {radius} * (s.x1 * {edge.uy} - s.y1 * {edge.ux})"
    edge_intersects = f"exists(sides, s -> {line_within_extent}) AND forall(sides, s -> {in_half_plane})"
    exact_test = f"exists(array(array({sides})), sides -> exists({_edge_offsets(edges)}, at -> {edge_intersects}))"
    predicate = f"gap <= {number(INNER_RADIUS_RATIO)} * {radius} OR if(gap <= {radius}, {exact_test}, false)"
    return f"exists(array({distance or point_distance(polygon_prefix, point_prefix)}), gap -> {predicate})"


def _edge_offsets(edges: str, first: int = 0) -> str:
    """Build SQL for the array offset of each edge, starting at offset `first`."""
    return f"sequence({first}, size({edges}) - {EDGE_STRIDE}, {EDGE_STRIDE})"
