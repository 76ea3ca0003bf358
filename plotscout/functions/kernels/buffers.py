"""Polygonal buffers.

A point buffer is a regular 32-gon. A polygon buffer is the union of the shape, an offset strip
along each edge, and a triangle fan (round join) between the strips at each convex vertex.
A self-intersecting shape has no consistent exterior side, so its effective buffer distance lies
between `INNER_RADIUS_RATIO` times the radius and the full radius.
"""

from __future__ import annotations

import numpy as np

from plotscout.functions.kernels.overlay import union
from plotscout.functions.kernels.relate import (
    edge_directions,
    distance,
    distance_bounds,
    point_distance,
    intersects,
)
from plotscout.functions.kernels.shapes import (
    Edges,
    Rings,
    concat_rings,
    expand_runs,
    make_rings,
    offsets,
    run_starts,
    iter_same_row_pairs,
)

CHORDS_PER_TURN = 32
CHORD_ANGLE = 2 * np.pi / CHORDS_PER_TURN
# No chord spans more than 1.5 * CHORD_ANGLE, so a buffer always covers this fraction of its radius.
INNER_RADIUS_RATIO = 0.989
OFFSET_EDGES_PER_CHUNK = 64


def buffer_points(
    x: np.ndarray, y: np.ndarray, radius: np.ndarray, mask: np.ndarray
) -> Rings:
    """Buffer the points selected by `mask`. Each buffer has vertices exactly on both its axes."""
    angle = np.arange(CHORDS_PER_TURN + 1) % CHORDS_PER_TURN * CHORD_ANGLE
    row_idx = np.flatnonzero(mask)
    x = x[row_idx, None] + radius[row_idx, None] * np.cos(angle).round(15)
    y = y[row_idx, None] + radius[row_idx, None] * np.sin(angle).round(15)
    return make_rings(
        x.ravel(), y.ravel(), np.full(len(row_idx), len(angle)), row_idx, len(mask)
    )


def _drop_repeated_vertices(rings: Rings) -> Rings:
    """Drop consecutive duplicate vertices and any rings that collapse to a single point."""
    ring_idx, _ = expand_runs(rings.lengths())
    rings = rings.keep_vertices(run_starts(ring_idx, rings.x, rings.y))
    return rings.take(np.flatnonzero(rings.lengths() > 1))


def _build_offset_curves(
    rings: Rings, radius: np.ndarray
) -> tuple[Rings, Rings, np.ndarray]:
    """Build one closed offset curve per ring from the outer edges of its strips and fans.

    Return the curves, the source vertex of each curve vertex, and a mask of convex rows.
    At a concave vertex, the curve passes through the source vertex itself.
    """
    rings = _drop_repeated_vertices(rings.inside_left())
    edges = rings.edges()
    n_edges = rings.lengths() - 1
    ring_idx, position = expand_runs(n_edges)
    prev_idx = (
        np.arange(len(ring_idx)) - 1 + np.where(position == 0, n_edges[ring_idx], 0)
    )
    ux, uy, _ = edge_directions(edges)
    turn_angle = np.arctan2(
        ux[prev_idx] * uy - uy[prev_idx] * ux, ux[prev_idx] * ux + uy[prev_idx] * uy
    )
    turn_angle[turn_angle == -np.pi] = np.pi
    n_chords = np.where(
        turn_angle < 0, 2, np.maximum(np.floor(turn_angle / CHORD_ANGLE + 0.5), 1)
    ).astype(int)

    vertex_idx, step = expand_runs(n_chords + 1)
    ring_starts = offsets(n_chords + 1)[offsets(n_edges)]
    vertex_idx = np.insert(vertex_idx, ring_starts[1:], vertex_idx[ring_starts[:-1]])
    step = np.insert(step, ring_starts[1:], 0)
    angle = (turn_angle / n_chords)[vertex_idx] * step
    cos = np.cos(angle)
    sin = np.sin(angle)
    is_last = step == n_chords[vertex_idx]
    prev_ux = ux[prev_idx][vertex_idx]
    prev_uy = uy[prev_idx][vertex_idx]
    tangent_x = np.where(is_last, ux[vertex_idx], prev_ux * cos - prev_uy * sin)
    tangent_y = np.where(is_last, uy[vertex_idx], prev_ux * sin + prev_uy * cos)
    offset_distance = np.where(
        (turn_angle[vertex_idx] < 0) & (step == 1), 0.0, radius[edges.row[vertex_idx]]
    )

    lengths = np.diff(ring_starts) + 1
    source_curves = make_rings(
        edges.x1[vertex_idx], edges.y1[vertex_idx], lengths, rings.row, rings.size
    )
    offset_curves = source_curves._replace(
        x=source_curves.x + offset_distance * tangent_y,
        y=source_curves.y - offset_distance * tangent_x,
    )
    total_turn = np.bincount(
        edges.row, np.where(turn_angle < 0, np.inf, turn_angle), minlength=rings.size
    )
    return offset_curves, source_curves, total_turn < 3 * np.pi


def _split_offset_curves(offset_curves: Rings, source_curves: Rings) -> Rings:
    """Split offset curves into chunks, closing each with its source vertices in reverse order."""
    n_edges = offset_curves.lengths() - 1
    ring_idx, chunk_in_ring = expand_runs(-(-n_edges // OFFSET_EDGES_PER_CHUNK))
    chunk_starts = (
        offset_curves.starts[ring_idx] + chunk_in_ring * OFFSET_EDGES_PER_CHUNK
    )
    n_vertices = (
        np.minimum(
            n_edges[ring_idx] - chunk_in_ring * OFFSET_EDGES_PER_CHUNK,
            OFFSET_EDGES_PER_CHUNK,
        )
        + 1
    )
    chunk_idx, position = expand_runs(2 * n_vertices + 1)
    position %= 2 * n_vertices[chunk_idx]
    on_offset_curve = position < n_vertices[chunk_idx]
    vertex_idx = chunk_starts[chunk_idx] + np.where(
        on_offset_curve, position, 2 * n_vertices[chunk_idx] - 1 - position
    )
    x = np.where(
        on_offset_curve, offset_curves.x[vertex_idx], source_curves.x[vertex_idx]
    )
    y = np.where(
        on_offset_curve, offset_curves.y[vertex_idx], source_curves.y[vertex_idx]
    )
    return _drop_repeated_vertices(
        make_rings(
            x, y, 2 * n_vertices + 1, offset_curves.row[ring_idx], offset_curves.size
        )
    )


def buffer_polygons(rings: Rings, radius: np.ndarray) -> Rings:
    """Return each shape's buffer as valid polygons. Shapes must not self-intersect."""
    offset_curves, source_curves, is_convex = _build_offset_curves(rings, radius)
    parts = concat_rings(
        [
            rings.of_rows(~is_convex),
            _split_offset_curves(
                offset_curves.of_rows(~is_convex), source_curves.of_rows(~is_convex)
            ),
        ]
    )
    part_counts = np.bincount(parts.row[parts.shell], minlength=rings.size)
    merged = union(parts._replace(row=np.cumsum(parts.shell) - 1), part_counts)
    xmin, ymin, xmax, ymax = rings.boxes()
    point_buffers = buffer_points(xmin, ymin, radius, (xmin == xmax) & (ymin == ymax))
    return concat_rings(
        [
            _drop_repeated_vertices(offset_curves.of_rows(is_convex)),
            merged,
            point_buffers,
        ]
    )


def point_buffer_touches(
    x: np.ndarray, y: np.ndarray, radius: np.ndarray, other: Rings
) -> np.ndarray:
    """Return whether each row's point buffer intersects its shape in `other`."""
    distances = point_distance(other, x, y)
    hits = distances <= INNER_RADIUS_RATIO * radius
    is_candidate = ~hits & (distances <= radius)
    return hits | intersects(
        buffer_points(x, y, radius, is_candidate), other.of_rows(is_candidate)
    )


def buffer_touches(rings: Rings, radius: np.ndarray, other: Rings) -> np.ndarray:
    """Return whether the buffer of `rings` intersects `other` in each row. Neither may be empty.

    Distance checks resolve nearly all rows. Between the inner and full radius, where the chord
    approximation matters, each strip and fan triangle is checked against the other shape's edges
    with a separating axis test.
    """
    lower_bound, upper_bound = distance_bounds(rings, other)
    hits = upper_bound <= INNER_RADIUS_RATIO * radius
    is_candidate = ~hits & (lower_bound <= radius)
    rings = rings.of_rows(is_candidate)
    other = other.of_rows(is_candidate)
    distances = distance(rings, other, radius)
    hits |= distances <= INNER_RADIUS_RATIO * radius
    is_candidate = ~hits & (distances <= radius)
    other = other.of_rows(is_candidate)
    offset_curves, source_curves, _ = _build_offset_curves(
        rings.of_rows(is_candidate), radius
    )
    offset_curves = offset_curves.edges()
    source_curves = source_curves.edges()
    other_edges = other.edges()
    edge_mask = offset_curves.near(other.boxes(), (1 - INNER_RADIUS_RATIO) * radius) & (
        offset_curves.cross(source_curves.x1, source_curves.y1) > 0
    )
    offset_curves = offset_curves.take(edge_mask)
    source_curves = source_curves.take(edge_mask)
    for i, j in iter_same_row_pairs(offset_curves.row, other_edges.row, rings.size):
        outer, inner, edge = (
            offset_curves.take(i),
            source_curves.take(i),
            other_edges.take(j),
        )
        corners = [inner[0:2], outer[0:2], outer[2:4], inner[2:4]]
        orientations = np.array([edge.cross(*corner) for corner in corners])
        is_separated = (orientations > 0).all(axis=0) | (orientations < 0).all(axis=0)
        for start, end in zip(corners, corners[1:] + corners[:1]):
            side = Edges(*start, *end, *outer[4:])
            is_separated |= (side.cross(edge.x1, edge.y1) < 0) & (
                side.cross(edge.x2, edge.y2) < 0
            )
        hits[outer.row[~is_separated]] = True
    return hits
