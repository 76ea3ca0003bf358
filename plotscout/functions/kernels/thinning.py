"""Reduce vertex counts by trimming, clipping or simplifying shapes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from plotscout.functions.kernels.relate import contains, edge_directions, squared_gap
from plotscout.functions.kernels.shapes import (
    Edges,
    Rings,
    expand_runs,
    offsets,
    run_starts,
)


def _ring_endpoint_mask(rings: Rings) -> np.ndarray:
    mask = np.zeros(len(rings.x), bool)
    mask[rings.starts[:-1]] = mask[rings.starts[1:] - 1] = True
    return mask


def trim_to_window(rings: Rings, window: Sequence[np.ndarray]) -> Rings:
    """Drop redundant vertices outside each row's window, preserving the geometry inside it.

    A run of vertices beyond one side of the window can be reduced to its endpoints without
    affecting the window's contents. Shapes that do not intersect their window are dropped.
    """
    for index, bound in enumerate(window):
        values = rings.y if index % 2 else rings.x
        bound = np.repeat(bound[rings.row], rings.lengths())
        outside = values < bound if index < 2 else values > bound
        redundant = outside & np.roll(outside, 1) & np.roll(outside, -1)
        rings = rings.keep_vertices(~redundant | _ring_endpoint_mask(rings))
    edges = rings.edges()
    in_window = contains(edges, window[0], window[1], np.arange(rings.size), rings.size)
    in_window[edges.row[edges.near(window)]] = True
    return rings.of_rows(in_window)


def clip(rings: Rings, low: float, high: float) -> Rings:
    """Clip rings to a square."""
    return clip_to_window(rings, (low, low, high, high))


def clip_to_window(rings: Rings, window: Sequence[np.ndarray | float]) -> Rings:
    """Clip rings to their row's window, one side at a time (Sutherland and Hodgman, 1974)."""
    for axis, bounds, sign in zip("xyxy", window, (1, 1, -1, -1)):
        edges = rings.one_per_row().edges()
        bound = bounds[rings.row[edges.row]] if np.ndim(bounds) else bounds
        start, end = (sign * (getattr(edges, f"{axis}{n}") - bound) for n in (1, 2))
        crosses = (start >= 0) != (end >= 0)
        fraction = start / np.where(crosses, start - end, 1)
        emitted = np.column_stack((start >= 0, crosses))
        x = np.column_stack((edges.x1, edges.x1 + fraction * (edges.x2 - edges.x1)))[
            emitted
        ]
        y = np.column_stack((edges.y1, edges.y1 + fraction * (edges.y2 - edges.y1)))[
            emitted
        ]
        counts = np.bincount(edges.row, emitted.sum(axis=1), len(rings.row)).astype(
            np.int64
        )
        non_empty = np.flatnonzero(counts)
        starts = offsets(counts[non_empty])
        x, y = (np.insert(values, starts[1:], values[starts[:-1]]) for values in (x, y))
        rings = rings.take(non_empty)._replace(
            x=x, y=y, starts=offsets(counts[non_empty] + 1)
        )
    return rings


def simplify(rings: Rings, tolerance: np.ndarray) -> Rings:
    """Remove vertices as long as every original vertex stays within `tolerance` of the result.

    Rings keep their first vertex and at least four vertices. Each pass drops every other
    vertex in a run of removable vertices, so that removals are independent of each other.
    """
    ring, _ = expand_runs(rings.lengths())
    is_endpoint = _ring_endpoint_mask(rings)
    keep_mask = np.ones(len(ring), bool)
    while True:
        remaining = np.flatnonzero(keep_mask)
        candidates = np.flatnonzero(~is_endpoint[remaining])
        before = remaining[candidates - 1]
        vertex = remaining[candidates]
        after = remaining[candidates + 1]
        start = (rings.x[before], rings.y[before])
        end = (rings.x[after], rings.y[after])
        ux, uy, length = edge_directions(
            Edges(*start, *end, ring[vertex], rings.side[ring[vertex]])
        )
        segment, position = expand_runs(after - before - 1)
        skipped = before[segment] + 1 + position
        x = rings.x[skipped] - start[0][segment]
        y = rings.y[skipped] - start[1][segment]
        error_sq = np.zeros(len(vertex))
        np.maximum.at(
            error_sq,
            segment,
            squared_gap(x, y, ux[segment], uy[segment], length[segment]),
        )

        candidates = candidates[np.sqrt(error_sq) <= tolerance[rings.row[ring[vertex]]]]
        run_first = np.maximum.accumulate(
            candidates * run_starts(candidates - np.arange(len(candidates)))
        )
        vertex = remaining[candidates[(candidates - run_first) % 2 == 0]]
        max_removals = np.diff(offsets(keep_mask)[rings.starts]) - 4
        _, rank = expand_runs(np.bincount(ring[vertex]))
        vertex = vertex[rank < max_removals[ring[vertex]]]
        if not len(vertex):
            return rings.keep_vertices(keep_mask)
        keep_mask[vertex] = False
