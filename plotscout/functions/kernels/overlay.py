"""Build valid polygons from overlapping or self-intersecting rings.

Edges are split at their intersections on a grid of 1e-7 units (iterated snap rounding: Halperin
and Packer, Computational Geometry 23, 2002). Winding numbers then identify the edges that
separate the interior from the exterior, and those are linked into rings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from plotscout.functions.kernels.relate import (
    contains,
    find_candidate_edge_pairs,
    sweep_keys,
)
from plotscout.functions.kernels.shapes import (
    Edges,
    Rings,
    concat_rings,
    expand_runs,
    make_rings,
    iter_range_pairs,
    run_starts,
    iter_same_row_pairs,
    with_ring_roles,
)

GRID_STEPS_PER_UNIT = 1e7
SHAPES_PER_MERGE = 4


def _merge_coincident_edges(edges: Edges) -> Edges:
    """Orient edges eastward (northward if vertical) and merge duplicates, summing `side`."""
    flip = (edges.x1 > edges.x2) | ((edges.x1 == edges.x2) & (edges.y1 > edges.y2))
    start = np.array(edges[0:2])
    end = np.array(edges[2:4])
    start, end = np.where(flip, end, start), np.where(flip, start, end)
    edges = Edges(*start, *end, edges.row, np.where(flip, -edges.side, edges.side))
    edges = edges.take(np.lexsort((edges.y2, edges.x2, edges.y1, edges.x1, edges.row)))
    first = np.flatnonzero(run_starts(*edges[:5]))
    edges = edges.take(first)._replace(side=np.add.reduceat(edges.side, first))
    return edges.take(
        (edges.side != 0) & ((edges.x1 != edges.x2) | (edges.y1 != edges.y2))
    )


def _is_between_endpoints(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a mask of the points in their edge's bounding box, excluding its endpoints."""
    in_box = ((x - edges.x1) * (x - edges.x2) <= 0) & (
        (y - edges.y1) * (y - edges.y2) <= 0
    )
    return (
        in_box
        & ((x != edges.x1) | (y != edges.y1))
        & ((x != edges.x2) | (y != edges.y2))
    )


def _find_split_points(edges: Edges) -> list[np.ndarray]:
    """Return the edge index, x and y of grid points where edges cross or snap to a vertex."""
    splits = [(edges.row[:0], edges.x1[:0], edges.y1[:0])]
    for i, j in find_candidate_edge_pairs(edges):
        a, b = edges.take(i), edges.take(j)
        crossing = np.ones(len(i), bool)
        for index, edge, other in ((i, a, b), (j, b, a)):
            snap_threshold = (edge.x2 - edge.x1 + np.abs(edge.y2 - edge.y1)) / 2
            start = edge.cross(other.x1, other.y1)
            end = edge.cross(other.x2, other.y2)
            crossing &= start * end < 0
            for x, y, offset in (
                (other.x1, other.y1, start),
                (other.x2, other.y2, end),
            ):
                snapped = (np.abs(offset) < snap_threshold) & _is_between_endpoints(
                    edge, x, y
                )
                splits.append((index[snapped], x[snapped], y[snapped]))
                crossing &= ~snapped

        a, b = a.take(crossing), b.take(crossing)
        start = b.cross(a.x1, a.y1)
        end = b.cross(a.x2, a.y2)
        xmin, ymin, xmax, ymax = b.boxes()
        x = np.clip(a.x1 + np.rint((a.x2 - a.x1) * (start / (start - end))), xmin, xmax)
        y = np.clip(a.y1 + np.rint((a.y2 - a.y1) * (start / (start - end))), ymin, ymax)
        for index, edge in ((i[crossing], a), (j[crossing], b)):
            interior = _is_between_endpoints(edge, x, y)
            splits.append((index[interior], x[interior], y[interior]))
    return [np.concatenate(column) for column in zip(*splits)]


def _node_edges(edges: Edges) -> Edges:
    """Split edges until they meet only at endpoints. Terminates as splits only shorten edges."""
    while True:
        edges = _merge_coincident_edges(edges)
        index, x, y = _find_split_points(edges)
        if not len(index):
            return edges
        all_indices = np.arange(len(edges.row))
        index = np.concatenate((all_indices, index, all_indices))
        x = np.concatenate((edges.x1, x, edges.x2))
        y = np.concatenate((edges.y1, y, edges.y2))
        order = np.lexsort((x - edges.x1[index] + np.abs(y - edges.y1[index]), index))
        index, x, y = index[order], x[order], y[order]
        segments = Edges(
            x[:-1], y[:-1], x[1:], y[1:], edges.row[index[1:]], edges.side[index[1:]]
        )
        edges = segments.take(index[1:] == index[:-1])


def _winding_on_right(edges: Edges) -> np.ndarray:
    """Compute the winding number right of each edge by casting a ray south from its midpoint."""
    x = (edges.x1 + edges.x2) / 2
    y = (edges.y1 + edges.y2) / 2
    west_key, mid_key, east_key = sweep_keys(edges, edges.x1, x, edges.x2)
    order = np.argsort(mid_key, kind="stable")
    first = np.searchsorted(mid_key[order], west_key, side="left")
    stop = np.searchsorted(mid_key[order], east_key, side="right")
    winding = np.zeros(len(x), np.int64)
    for i, position in iter_range_pairs(first, stop):
        edge, j = edges.take(i), order[position]
        below = (
            (edge.x1 <= x[j])
            & (x[j] < edge.x2)
            & (edge.cross(x[j], y[j]) > 0)
            & (i != j)
        )
        np.add.at(winding, j[below], edge.side[below])
    return winding


def _find_next_edges(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return each boundary edge's successor around the same face and its start node index."""
    dx, dy = edges.x2 - edges.x1, edges.y2 - edges.y1
    out_angle = np.arctan2(dy, dx)
    in_angle = np.arctan2(-dy, -dx)
    outgoing = np.lexsort((out_angle, edges.y1, edges.x1, edges.row))
    incoming = np.lexsort((in_angle, edges.y2, edges.x2, edges.row))
    first = np.flatnonzero(
        run_starts(edges.row[outgoing], edges.x1[outgoing], edges.y1[outgoing])
    )
    degree = np.diff(np.append(first, len(outgoing)))
    node, position = expand_runs(degree)
    shift = (in_angle[incoming[first]] < out_angle[outgoing[first]])[node]
    successor = np.empty_like(outgoing)
    start_node = np.empty_like(outgoing)
    successor[incoming] = outgoing[first[node] + (position - shift) % degree[node]]
    start_node[outgoing] = node
    return successor, start_node


def _build_rings(edges: Edges, size: int) -> Rings:
    """Link boundary edges into rings, closing one whenever the traversal revisits a vertex."""
    successor, node = (values.tolist() for values in _find_next_edges(edges))
    visited = [False] * len(node)
    ring_edges, lengths = [], []
    for edge in range(len(node)):
        if visited[edge]:
            continue
        path, depth = [], {}
        while not visited[edge]:
            visited[edge] = True
            depth[node[edge]] = len(path)
            path.append(edge)
            edge = successor[edge]
            if node[edge] in depth:
                cycle_start = depth[node[edge]]
                path, cycle = path[:cycle_start], path[cycle_start:]
                for cycle_edge in cycle:
                    del depth[node[cycle_edge]]
                ring_edges += cycle + cycle[:1]
                lengths.append(len(cycle) + 1)
    ring_edges = np.array(ring_edges, np.int64)
    lengths = np.array(lengths, np.int64)
    row = edges.row[ring_edges[np.cumsum(lengths) - 1]]
    return make_rings(edges.x1[ring_edges], edges.y1[ring_edges], lengths, row, size)


def assign_holes_to_shells(rings: Rings, is_shell: np.ndarray) -> Rings:
    """Order each hole after its smallest enclosing shell; orphan holes become shells."""
    shells = np.flatnonzero(is_shell)
    holes = np.flatnonzero(~is_shell)
    exploded = rings.one_per_row()
    edges = exploded.edges()
    boxes = exploded.boxes()
    areas = np.abs(rings.signed_areas())
    first = rings.starts[:-1]
    second = np.minimum(rings.starts[:-1] + 1, rings.starts[1:] - 1)
    x = (rings.x[first] + rings.x[second]) / 2
    y = (rings.y[first] + rings.y[second]) / 2
    parent = np.arange(len(is_shell))
    for i, j in iter_same_row_pairs(rings.row[holes], rings.row[shells], rings.size):
        hole, shell = holes[i], shells[j]
        margins = boxes[:, hole] - boxes[:, shell]
        in_box = (margins[:2] >= 0).all(axis=0) & (margins[2:] <= 0).all(axis=0)
        hole, shell = hole[in_box], shell[in_box]
        inside = contains(edges, x[hole], y[hole], shell, exploded.size)
        hole, shell = hole[inside], shell[inside]
        order = np.lexsort((areas[shell], hole))
        smallest = order[run_starts(hole[order])]
        parent[hole[smallest]] = shell[smallest]
    is_shell = parent == np.arange(len(parent))
    return with_ring_roles(rings, is_shell).take(np.lexsort((~is_shell, parent)))


def _snap_to_grid(rings: Rings) -> Edges:
    x = np.rint(rings.x * GRID_STEPS_PER_UNIT)
    y = np.rint(rings.y * GRID_STEPS_PER_UNIT)
    return _node_edges(rings._replace(x=x, y=y).edges())


def _polygonize(edges: Edges, left: np.ndarray, right: np.ndarray, size: int) -> Rings:
    """Build polygons from the snapped edges that have the interior on exactly one side."""
    start = np.array(edges[0:2])
    end = np.array(edges[2:4])
    oriented = Edges(
        *np.where(left, start, end), *np.where(left, end, start), *edges[4:]
    )
    rings = _build_rings(oriented.take(left != right), size)
    polygons = assign_holes_to_shells(rings, rings.signed_areas() > 0)
    return polygons._replace(
        x=polygons.x / GRID_STEPS_PER_UNIT, y=polygons.y / GRID_STEPS_PER_UNIT
    )


def _polygonize_by_winding(
    rings: Rings, fill_rule: Callable[[np.ndarray], np.ndarray]
) -> Rings:
    """Build valid polygons covering the points whose winding number satisfies `fill_rule`."""
    edges = _snap_to_grid(rings)
    winding = _winding_on_right(edges)
    return _polygonize(
        edges, fill_rule(winding + edges.side), fill_rule(winding), rings.size
    )


def coverage_union(rings: Rings) -> Rings:
    """Union non-overlapping polygons. Shared edges run in opposite directions and cancel out."""
    edges = _snap_to_grid(rings)
    return _polygonize(edges, edges.side > 0, edges.side < 0, rings.size)


def make_valid_even_odd(rings: Rings) -> Rings:
    """Build valid polygons covering each shape's interior under the even-odd rule."""
    return _polygonize_by_winding(rings, lambda winding: winding % 2 == 1)


def union(parts: Rings, counts: np.ndarray) -> Rings:
    """Union `counts[row]` consecutive shapes into each output row.

    Neighbouring shapes are merged in small groups (cascaded union), so interior edges are
    removed before they accumulate.
    """
    size = len(counts)
    results = []
    while not results or counts.any():
        output_row, position = expand_runs(counts)
        is_group_start = position % SHAPES_PER_MERGE == 0
        group = np.cumsum(is_group_start) - 1
        output_row = output_row[is_group_start]
        grouped = parts._replace(row=group[parts.row], size=len(output_row))
        merged = _polygonize_by_winding(grouped, lambda winding: winding > 0)
        is_complete = counts[output_row] <= SHAPES_PER_MERGE
        completed = merged.of_rows(is_complete)
        parts = merged.of_rows(~is_complete)
        results.append(completed._replace(row=output_row[completed.row], size=size))
        parts = parts._replace(row=(np.cumsum(~is_complete) - 1)[parts.row])
        counts = np.bincount(output_row[~is_complete], minlength=size)
    return concat_rings(results)
