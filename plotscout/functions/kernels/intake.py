"""Parse and validate a batch of stored geometries, and project the valid ones to Web Mercator."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plotscout.functions.crs import WEB_MERCATOR_MAX_COORD, WEB_MERCATOR_SRID, wgs84_crs
from plotscout.functions.kernels.projection import to_web_mercator
from plotscout.functions.kernels.shapes import (
    Rings,
    expand_runs,
    make_rings,
    with_ring_roles,
)

# Validation error codes in priority order. Only the first that applies is reported.
GEOMETRY_ERRORS = ("missing", "wrong_kind", "unknown_srid", "malformed", "out_of_range")


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def parse_rings(coords: pa.Array) -> tuple[Rings, np.ndarray]:
    """Parse nested coordinates into rings, skipping rows with null, empty or non-finite elements.

    Return the rings and a boolean mask of the skipped rows.
    """
    polygons = coords.flatten()
    ring_lists = polygons.flatten()
    vertices = ring_lists.flatten()
    x, y = (
        pc.struct_field(vertices, axis).to_numpy(zero_copy_only=False) for axis in "xy"
    )
    polygon_row, _ = expand_runs(_list_lengths(coords))
    polygon_idx, position = expand_runs(_list_lengths(polygons))
    ring_row = polygon_row[polygon_idx]
    lengths = _list_lengths(ring_lists)

    malformed = np.zeros(len(coords), bool)
    malformed[polygon_row[_list_lengths(polygons) == 0]] = True
    malformed[ring_row[lengths == 0]] = True
    malformed[np.repeat(ring_row, lengths)[~(np.isfinite(x) & np.isfinite(y))]] = True
    rings = make_rings(x, y, lengths, ring_row, len(coords))._replace(
        shell=position == 0
    )
    return rings.of_rows(~malformed), malformed


def _is_malformed(rings: Rings, points: bool) -> np.ndarray:
    if points:
        return np.bincount(rings.row, rings.lengths(), minlength=rings.size) > 1
    first = rings.starts[:-1]
    last = rings.starts[1:] - 1
    unclosed = (rings.x[first] != rings.x[last]) | (rings.y[first] != rings.y[last])
    return (
        np.bincount(rings.row[unclosed | (rings.lengths() < 4)], minlength=rings.size)
        > 0
    )


def read_geometry(
    geometry: pa.Array, points: bool, projected_vertices: pa.Array | None = None
) -> tuple[pa.Array, Rings]:
    """Return each row's error code (null if valid) and the valid shapes in Web Mercator.

    `projected_vertices` holds the vertices of already projected rows and is null for other rows.
    """
    kind, srid, coords = (
        pc.struct_field(geometry, name) for name in ("kind", "srid", "coords")
    )
    allowed_kinds = pa.array(
        ["Point"] if points else ["Polygon", "MultiPolygon"], kind.type
    )
    wrong_kind = ~pc.is_in(kind, allowed_kinds).to_numpy(zero_copy_only=False)
    srid = srid.fill_null(WEB_MERCATOR_SRID).to_numpy()
    rings, malformed = parse_rings(coords)
    has_rings = ~malformed
    malformed |= _is_malformed(rings, points)

    unknown_srid, out_of_range = np.zeros((2, len(srid)), bool)
    vertex_row = np.repeat(rings.row, rings.lengths())
    needs_projection = np.ones(len(srid), bool)
    if projected_vertices is not None:
        needs_projection = projected_vertices.is_null().to_numpy(zero_copy_only=False)
        vertex_idx = np.flatnonzero(~needs_projection[vertex_row])
        flat_vertices = projected_vertices.filter(has_rings).flatten()
        x, y = (
            pc.struct_field(flat_vertices, axis).to_numpy(zero_copy_only=False)
            for axis in "xy"
        )
        rings.x[vertex_idx], rings.y[vertex_idx] = x, y
        out_of_range[
            vertex_row[
                vertex_idx[~(np.isfinite(x) & (np.abs(y) <= WEB_MERCATOR_MAX_COORD))]
            ]
        ] = True
    for source_srid in np.unique(srid[needs_projection]):
        crs = wgs84_crs(int(source_srid))
        srid_mask = needs_projection & (srid == source_srid)
        if crs is None:
            unknown_srid |= srid_mask
            continue
        vertex_idx = np.flatnonzero(srid_mask[vertex_row])
        x, y = rings.x[vertex_idx], rings.y[vertex_idx]
        in_bounds = (
            (crs.xmin <= x) & (x <= crs.xmax) & (crs.ymin <= y) & (y <= crs.ymax)
        )
        with np.errstate(all="ignore"):
            x, y = to_web_mercator(x, y, crs)
        rings.x[vertex_idx], rings.y[vertex_idx] = x, y
        out_of_range[
            vertex_row[vertex_idx[~(in_bounds & (np.abs(y) <= WEB_MERCATOR_MAX_COORD))]]
        ] = True

    error_masks = np.array(
        [_list_lengths(coords) == 0, wrong_kind, unknown_srid, malformed, out_of_range]
    )
    is_valid = ~error_masks.any(axis=0)
    rings = rings.of_rows(is_valid)
    error_codes = pa.array(GEOMETRY_ERRORS).take(
        pa.array(error_masks.argmax(axis=0), mask=is_valid)
    )
    return error_codes, with_ring_roles(rings, rings.shell)
