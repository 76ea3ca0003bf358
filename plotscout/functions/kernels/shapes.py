"""Packed shapes: the binary encoding used for polygons in joins.

A packed shape is a sequence of projected (x, y) doubles. Each ring is preceded by a marker
(NaN, role), where role is 1 for a shell or 2 for a hole, negated if the shape's interior lies
to the right of the ring. An Arrow batch of shapes can therefore be read as one flat NumPy array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

VERTEX_BYTES = 16
PAIRS_PER_CHUNK = 1 << 15


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - offsets(counts)[run]


def as_binary(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Wrap an array's bytes in an Arrow binary array, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal keys."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def iter_range_pairs(
    first: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j) with first[i] <= j < stop[i], in chunks to limit memory use."""
    counts = stop - first
    starts = offsets(counts)
    chunk_starts = np.searchsorted(starts, np.arange(0, starts[-1], PAIRS_PER_CHUNK))
    bounds = np.unique(np.append(chunk_starts, len(counts)))
    for low, high in zip(bounds, bounds[1:]):
        run, position = expand_runs(counts[low:high])
        yield run + low, first[low:high][run] + position


def iter_same_row_pairs(
    left: np.ndarray, right: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs (i, j) with left[i] == right[j]; `right` must be sorted ascending."""
    starts = offsets(np.bincount(right, minlength=size))
    return iter_range_pairs(starts[left], starts[left + 1])


class Edges(NamedTuple):
    """Line segments of a batch. `side` is +1 if the interior is on an edge's left, else -1."""

    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray
    row: np.ndarray
    side: np.ndarray

    def take(self, index: np.ndarray) -> Edges:
        index = np.flatnonzero(index) if index.dtype == bool else index
        return Edges(*(values[index] for values in self))

    def cross(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the cross product: positive left of the edge, exactly 0 at its endpoints."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)

    def boxes(self) -> tuple[np.ndarray, ...]:
        return (
            np.minimum(self.x1, self.x2),
            np.minimum(self.y1, self.y2),
            np.maximum(self.x1, self.x2),
            np.maximum(self.y1, self.y2),
        )

    def near(
        self, boxes: Sequence[np.ndarray], margin: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return a mask of the edges whose bounding box is within `margin` of their row's box."""
        xmin, ymin, xmax, ymax = self.boxes()
        dx = np.maximum(
            np.maximum(xmin - boxes[2][self.row], boxes[0][self.row] - xmax), 0
        )
        dy = np.maximum(
            np.maximum(ymin - boxes[3][self.row], boxes[1][self.row] - ymax), 0
        )
        max_distance = margin[self.row] if np.ndim(margin) else margin
        return np.sqrt(dx * dx + dy * dy) <= max_distance


class Rings(NamedTuple):
    """The closed rings of a batch of `size` shapes, ordered by row, shells before their holes."""

    x: np.ndarray
    y: np.ndarray
    starts: np.ndarray
    row: np.ndarray
    shell: np.ndarray
    side: np.ndarray
    size: int

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def take(self, rings: np.ndarray) -> Rings:
        """Select rings by index in the given order, preserving their row numbers."""
        lengths = self.lengths()[rings]
        run, position = expand_runs(lengths)
        vertex = self.starts[rings][run] + position
        ring_attrs = self.row[rings], self.shell[rings], self.side[rings]
        return Rings(
            self.x[vertex], self.y[vertex], offsets(lengths), *ring_attrs, self.size
        )

    def of_rows(self, mask: np.ndarray) -> Rings:
        return self.take(np.flatnonzero(mask[self.row]))

    def keep_vertices(self, mask: np.ndarray) -> Rings:
        return self._replace(
            x=self.x[mask], y=self.y[mask], starts=offsets(mask)[self.starts]
        )

    def one_per_row(self) -> Rings:
        """Explode the batch so that each ring is a separate shape."""
        return self._replace(row=np.arange(len(self.row)), size=len(self.row))

    def edges(self) -> Edges:
        ring = np.repeat(np.arange(len(self.row)), self.lengths() - 1)
        start = np.arange(len(ring)) + ring
        end = start + 1
        return Edges(
            self.x[start],
            self.y[start],
            self.x[end],
            self.y[end],
            self.row[ring],
            self.side[ring],
        )

    def boxes(self) -> np.ndarray:
        """Return xmin, ymin, xmax and ymax per row; NaN for rows without rings."""
        first = np.flatnonzero(run_starts(self.row))
        boxes = np.full((4, self.size), np.nan)
        reducers = (np.minimum, np.minimum, np.maximum, np.maximum)
        for bound, reducer, values in zip(boxes, reducers, (self.x, self.y) * 2):
            bound[self.row[first]] = reducer.reduceat(values, self.starts[first])
        return boxes

    def signed_areas(self) -> np.ndarray:
        """Return the signed area of each ring, positive if counterclockwise."""
        edges = self.one_per_row().edges()
        origin = self.starts[edges.row]
        cross_products = edges.cross(self.x[origin], self.y[origin])
        return np.bincount(edges.row, cross_products, minlength=len(self.row)) / 2

    def inside_left(self) -> Rings:
        """Orient shells counterclockwise and holes clockwise."""
        ring, position = expand_runs(self.lengths())
        forward = self.starts[ring] + position
        backward = self.starts[ring + 1] - 1 - position
        vertex = np.where(self.side[ring] > 0, forward, backward)
        return self._replace(
            x=self.x[vertex], y=self.y[vertex], side=np.ones_like(self.side)
        )


def make_rings(
    x: np.ndarray, y: np.ndarray, lengths: np.ndarray, row: np.ndarray, size: int
) -> Rings:
    """Build rings from flat vertex arrays, assuming all are counterclockwise shells."""
    ones = np.ones(len(row), np.int64)
    return Rings(x, y, offsets(lengths), row, ones.astype(bool), ones, size)


def with_ring_roles(rings: Rings, is_shell: np.ndarray) -> Rings:
    """Mark rings as shells or holes and derive the interior side from their orientation."""
    return rings._replace(
        shell=is_shell, side=np.where((rings.signed_areas() >= 0) == is_shell, 1, -1)
    )


def concat_rings(batches: Sequence[Rings]) -> Rings:
    """Concatenate batches that share the same rows and sort the rings by row."""
    x, y, row, shell, side = (
        np.concatenate([getattr(batch, name) for batch in batches])
        for name in ("x", "y", "row", "shell", "side")
    )
    starts = offsets(np.concatenate([batch.lengths() for batch in batches]))
    combined = Rings(x, y, starts, row, shell, side, batches[0].size)
    return combined.take(np.argsort(row, kind="stable"))


def pack(rings: Rings) -> pa.Array:
    """Encode rings as one packed shape per row; null for rows without rings."""
    roles = np.where(rings.shell, 1.0, 2.0) * rings.side
    data = np.column_stack(
        (
            np.insert(rings.x, rings.starts[:-1], np.nan),
            np.insert(rings.y, rings.starts[:-1], roles),
        )
    )
    counts = np.bincount(rings.row, rings.lengths() + 1, minlength=rings.size).astype(
        np.int64
    )
    validity = np.packbits(counts > 0, bitorder="little")
    buffers = [
        pa.py_buffer(part) for part in (validity, offsets(counts) * VERTEX_BYTES, data)
    ]
    return pa.Array.from_buffers(pa.large_binary(), rings.size, buffers).cast(
        pa.binary()
    )


def unpack(shapes: pa.Array) -> Rings:
    """Decode a batch of packed shapes into rings."""
    shapes = shapes.fill_null(b"").cast(pa.large_binary())
    _, byte_offsets, data = shapes.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(shapes) + 1, shapes.offset * 8
    )
    values = np.frombuffer(
        data or b"",
        np.float64,
        (byte_offsets[-1] - byte_offsets[0]) // 8,
        byte_offsets[0],
    )
    x, y = values[0::2], values[1::2]
    is_marker = np.isnan(x)
    markers = np.flatnonzero(is_marker)
    vertices = np.flatnonzero(~is_marker)
    first_rings = np.searchsorted(
        markers, (byte_offsets - byte_offsets[0]) // VERTEX_BYTES
    )
    return Rings(
        x[vertices],
        y[vertices],
        starts=np.append(markers, len(x)) - np.arange(len(markers) + 1),
        row=np.repeat(np.arange(len(shapes)), np.diff(first_rings)),
        shell=np.abs(y[markers]) == 1,
        side=np.sign(y[markers]).astype(np.int64),
        size=len(shapes),
    )


def to_nested_coords(rings: Rings) -> pa.Array:
    """Convert to nested Arrow lists (polygons > rings > vertices); null for rows without rings."""
    vertices = pa.StructArray.from_arrays(
        [pa.array(rings.x), pa.array(rings.y)], ["x", "y"]
    )
    ring_coords = pa.ListArray.from_arrays(rings.starts, vertices)
    shells = np.flatnonzero(rings.shell)
    polygons = pa.ListArray.from_arrays(np.append(shells, len(rings.row)), ring_coords)
    counts = np.bincount(rings.row[shells], minlength=rings.size)
    return pa.ListArray.from_arrays(
        offsets(counts), polygons, mask=pa.array(counts == 0)
    )
