"""Exact row-wise spatial predicates and measurements between two batches of shapes.

No tolerance is applied. The arithmetic is arranged so that shared vertices and axis-parallel
edges give exact results. A shape's interior is defined by the even-odd rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from plotscout.functions.kernels.shapes import (
    Edges,
    Rings,
    iter_range_pairs,
    run_starts,
    iter_same_row_pairs,
)

ROUNDING_TOLERANCE = 1e-6


def _crosses_ray(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a mask of the edges crossed by a ray cast east from the corresponding point."""
    ends_above = edges.y2 > y
    return ((edges.y1 > y) != ends_above) & ((edges.cross(x, y) > 0) == ends_above)


def contains(
    edges: Edges, x: np.ndarray, y: np.ndarray, row: np.ndarray, size: int
) -> np.ndarray:
    """Test whether each point lies inside its row's shape; undefined on the boundary."""
    crossings = np.zeros(len(x), np.int64)
    for point, edge in iter_same_row_pairs(row, edges.row, size):
        np.add.at(
            crossings, point[_crosses_ray(edges.take(edge), x[point], y[point])], 1
        )
    return crossings % 2 == 1


def edge_directions(edges: Edges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's unit vector and length; zero-length edges point east."""
    dx, dy = edges.x2 - edges.x1, edges.y2 - edges.y1
    length = np.sqrt(dx * dx + dy * dy)
    degenerate = length == 0
    return (dx + degenerate) / (length + degenerate), dy / (length + degenerate), length


def squared_gap(
    x: np.ndarray, y: np.ndarray, ux: np.ndarray, uy: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return the squared distance from points to edges that start at the origin."""
    along, across = x * ux + y * uy, x * uy - y * ux
    overshoot = along - np.minimum(np.maximum(along, 0), length)
    return across * across + overshoot * overshoot


def signed_distance(rings: Rings, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the distance from each row's point to its shape's boundary, negative if outside."""
    edges = rings.edges()
    x, y = x[edges.row], y[edges.row]
    dist_sq = np.full(rings.size, np.inf)
    np.minimum.at(
        dist_sq,
        edges.row,
        squared_gap(x - edges.x1, y - edges.y1, *edge_directions(edges)),
    )
    crossings = np.bincount(edges.row[_crosses_ray(edges, x, y)], minlength=rings.size)
    return np.where(crossings % 2 == 1, 1, -1) * np.sqrt(dist_sq)


def point_distance(rings: Rings, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the distance from each row's point to its shape, or 0 if inside."""
    return np.abs(np.minimum(signed_distance(rings, x, y), 0))


def bounds(rings: Rings) -> list[np.ndarray]:
    """Return each shape's bounding box, then its inner and outer radii from the box's centre."""
    xmin, ymin, xmax, ymax = box = rings.boxes()
    x = np.nan_to_num((xmin + xmax) / 2)
    y = np.nan_to_num((ymin + ymax) / 2)
    row = np.repeat(rings.row, rings.lengths())
    max_dist_sq = np.zeros(rings.size)
    np.maximum.at(max_dist_sq, row, (rings.x - x[row]) ** 2 + (rings.y - y[row]) ** 2)
    radii = (
        signed_distance(rings, x, y) - ROUNDING_TOLERANCE,
        np.sqrt(max_dist_sq) + ROUNDING_TOLERANCE,
    )
    return [*box, *np.where(np.isnan(xmin), np.nan, radii)]


def _boxes_intersect(a, b) -> np.ndarray:
    return (a[0] <= b[2]) & (b[0] <= a[2]) & (a[1] <= b[3]) & (b[1] <= a[3])


def _straddle_test(a: Edges, b: Edges) -> np.ndarray:
    """Return a negative value where the two edges straddle each other, and 0 where they touch."""
    return np.maximum(
        a.cross(b.x1, b.y1) * a.cross(b.x2, b.y2),
        b.cross(a.x1, a.y1) * b.cross(a.x2, a.y2),
    )


def intersects(a: Rings, b: Rings) -> np.ndarray:
    """Test whether the two shapes in each row share any point."""
    found = np.zeros(a.size, bool)
    a_edges, b_edges = a.edges(), b.edges()
    for inner, outer in ((a, b_edges), (b, a_edges)):
        pending = np.flatnonzero(~found[inner.row])
        vertex = inner.starts[pending]
        row = inner.row[pending]
        found[row[contains(outer, inner.x[vertex], inner.y[vertex], row, a.size)]] = (
            True
        )

    a_edges = a_edges.take(~found[a_edges.row])
    b_edges = b_edges.take(~found[b_edges.row])
    a_edges = a_edges.take(a_edges.near(b.boxes()))
    b_edges = b_edges.take(b_edges.near(a.boxes()))
    for i, j in iter_same_row_pairs(a_edges.row, b_edges.row, a.size):
        a_edge, b_edge = a_edges.take(i), b_edges.take(j)
        hits = (_straddle_test(a_edge, b_edge) <= 0) & _boxes_intersect(
            a_edge.boxes(), b_edge.boxes()
        )
        found[a_edge.row[hits]] = True
    return found


def distance(a: Rings, b: Rings, limit: np.ndarray | float = np.inf) -> np.ndarray:
    """Return the minimum distance between each row's shapes; may overestimate above `limit`."""
    a_boxes, b_boxes = a.boxes(), b.boxes()
    a_edges, b_edges = a.edges(), b.edges()
    a_edges = a_edges.take(a_edges.near(b_boxes, limit))
    b_edges = b_edges.take(b_edges.near(a_boxes, limit))
    dist_sq = np.full(a.size, np.inf)
    for points, edges in ((a_edges, b_edges), (b_edges, a_edges)):
        ux, uy, length = edge_directions(edges)
        for i, j in iter_same_row_pairs(points.row, edges.row, a.size):
            x = points.x1[i] - edges.x1[j]
            y = points.y1[i] - edges.y1[j]
            np.minimum.at(
                dist_sq, points.row[i], squared_gap(x, y, ux[j], uy[j], length[j])
            )
    may_overlap = _boxes_intersect(a_boxes, b_boxes) & (dist_sq > 0)
    dist_sq[intersects(a.of_rows(may_overlap), b.of_rows(may_overlap))] = 0
    return np.sqrt(dist_sq)


def distance_bounds(a: Rings, b: Rings) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on the distance between each row's shapes in linear time.

    Along the axis between their centres, each shape has an extreme vertex facing the other.
    The separation of those vertices along the axis is the lower bound, and their Euclidean
    distance is the upper bound. No row may be empty.
    """
    row_starts = [rings.starts[:-1][run_starts(rings.row)] for rings in (a, b)]
    counts = [
        np.diff(first, append=len(rings.x)) for rings, first in zip((a, b), row_starts)
    ]
    centres = [
        np.add.reduceat(values, first) / count
        for rings, first, count in zip((a, b), row_starts, counts)
        for values in (rings.x, rings.y)
    ]
    ux, uy, _ = edge_directions(Edges(*centres, None, None))
    extremes = []
    for rings, first, count, sign in zip((a, b), row_starts, counts, (1, -1)):
        along = rings.x * np.repeat(sign * ux, count) + rings.y * np.repeat(
            sign * uy, count
        )
        maxima = np.flatnonzero(
            along == np.repeat(np.maximum.reduceat(along, first), count)
        )
        extremes.append(maxima[np.searchsorted(maxima, first)])
    dx = b.x[extremes[1]] - a.x[extremes[0]]
    dy = b.y[extremes[1]] - a.y[extremes[0]]
    return (
        dx * ux + dy * uy - ROUNDING_TOLERANCE,
        np.sqrt(dx * dx + dy * dy) + ROUNDING_TOLERANCE,
    )


def within(a: Rings, b: Rings, radius: np.ndarray) -> np.ndarray:
    """Test whether the two shapes in each row are at most `radius` apart."""
    return distance(a, b, radius) <= radius if radius.any() else intersects(a, b)


def area(rings: Rings) -> np.ndarray:
    """Return the area of each shape, excluding holes."""
    return np.bincount(
        rings.row, rings.signed_areas() * rings.side, minlength=rings.size
    )


def _filter_edges_by_x_range(rings: Rings, other: Rings) -> Edges:
    """Return the edges of each shape that overlap the other shape's x range."""
    edges, (xmin, _, xmax, _) = rings.edges(), other.boxes()
    low = np.minimum(edges.x1, edges.x2)
    high = np.maximum(edges.x1, edges.x2)
    return edges.take((low < xmax[edges.row]) & (high > xmin[edges.row]))


def common_area(a: Rings, b: Rings) -> np.ndarray:
    """Return the intersection area of each row's shapes; neither may cross itself.

    A shape is the signed sum of the regions below its edges, so the intersection area is a
    signed sum of the areas between pairs of edges. No intersection geometry is built, and
    shared boundaries need no special handling.
    """
    a_edges = _filter_edges_by_x_range(a, b)
    b_edges = _filter_edges_by_x_range(b, a)
    (a_low, _, a_high, _), (b_low, _, b_high, _) = a_edges.boxes(), b_edges.boxes()
    total = np.zeros(a.size)
    for i, j in iter_same_row_pairs(a_edges.row, b_edges.row, a.size):
        low, high = np.maximum(a_low[i], b_low[j]), np.minimum(a_high[i], b_high[j])
        overlapping = np.flatnonzero(low < high)
        low, high = low[overlapping], high[overlapping]
        a_edge, b_edge = a_edges.take(i[overlapping]), b_edges.take(j[overlapping])
        a_dx = a_edge.x2 - a_edge.x1
        b_dx = b_edge.x2 - b_edge.x1
        a_slope, b_slope = (a_edge.y2 - a_edge.y1) / a_dx, (
            b_edge.y2 - b_edge.y1
        ) / b_dx
        dy_low, dy_high = (
            a_edge.y1
            - b_edge.y1
            + a_slope * (x - a_edge.x1)
            - b_slope * (x - b_edge.x1)
            for x in (low, high)
        )
        heights = np.abs(dy_low) + np.abs(dy_high)
        heights += 2 * np.minimum(dy_low * dy_high, 0) / (heights + (heights == 0))
        sign = a_edge.side * b_edge.side * np.sign(a_dx) * np.sign(b_dx)
        np.add.at(total, a_edge.row, sign * (low - high) * heights / 4)
    return np.maximum(total, 0)


def sweep_keys(edges: Edges, *positions: np.ndarray) -> list[np.ndarray]:
    """Build sweep-line sort keys that order positions on the edges by row, then by x."""
    low, _, high, _ = edges.boxes()
    is_first = run_starts(edges.row)
    first = np.flatnonzero(is_first)
    group = np.cumsum(is_first) - 1
    xmin = np.minimum.reduceat(low, first)
    xmax = np.maximum.reduceat(high, first)
    width = np.where(xmax > xmin, xmax - xmin, 1.0)
    return [2 * group + (x - xmin[group]) / width[group] for x in positions]


def find_candidate_edge_pairs(edges: Edges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unique index pairs of edges in the same shape whose bounding boxes intersect."""
    xmin, ymin, xmax, ymax = edges.boxes()
    west_key, east_key = sweep_keys(edges, xmin, xmax)
    order = np.argsort(west_key, kind="stable")
    stop = np.searchsorted(west_key[order], east_key[order], side="right")
    ymin, ymax = ymin[order], ymax[order]
    for i, j in iter_range_pairs(np.arange(len(order)) + 1, stop):
        overlapping = np.flatnonzero((ymin[i] <= ymax[j]) & (ymin[j] <= ymax[i]))
        yield order[i[overlapping]], order[j[overlapping]]


def count_self_crossings(rings: Rings) -> np.ndarray:
    """Count the edge pairs in each shape that cross at a single point interior to both."""
    edges = rings.edges()
    counts = np.zeros(rings.size, np.int64)
    for i, j in find_candidate_edge_pairs(edges):
        np.add.at(
            counts, edges.row[i[_straddle_test(edges.take(i), edges.take(j)) < 0]], 1
        )
    return counts
