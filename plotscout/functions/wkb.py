"""2D little-endian well-known binary (WKB) encoding for tables read by external tools."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from plotscout.functions.kernels.shapes import VERTEX_BYTES, as_binary, offsets, unpack
from plotscout.functions.sql import BOX

# WKB header for each geometry type: the byte order flag followed by the type code.
_POINT, _POLYGON, _MULTI_POLYGON = (struct.pack("<BI", 1, code) for code in (1, 3, 6))
_HEAD_BYTES, _COUNT_BYTES = len(_POINT), 4


def _encode_with_count(
    header: bytes, bounds: np.ndarray, payloads: pa.Array
) -> pa.Array:
    counts = as_binary(
        np.diff(bounds).astype("<u4"), _COUNT_BYTES * np.arange(len(bounds))
    )
    return pc.binary_join_element_wise(header, counts, payloads, b"")


def _encode_collection(header: bytes, bounds: np.ndarray, parts: pa.Array) -> pa.Array:
    groups = pa.ListArray.from_arrays(
        bounds, parts, mask=pa.array(np.diff(bounds) == 0)
    )
    return _encode_with_count(header, bounds, pc.binary_join(groups, b""))


@arrow_udf(BinaryType())
def multi_polygon_wkb(shape: pa.Array) -> pa.Array:
    """Encode a packed shape as a WKB MultiPolygon, leaving its vertices unchanged."""
    rings = unpack(shape)
    vertices = np.column_stack([rings.x, rings.y]).astype("<f8")
    encoded_rings = _encode_with_count(
        b"", rings.starts, as_binary(vertices, VERTEX_BYTES * rings.starts)
    )
    shells = np.flatnonzero(rings.shell)
    polygons = _encode_collection(
        _POLYGON, np.append(shells, len(encoded_rings)), encoded_rings
    )
    polygon_counts = np.bincount(rings.row[shells], minlength=len(shape))
    return _encode_collection(_MULTI_POLYGON, offsets(polygon_counts), polygons)


@arrow_udf(BinaryType())
def point_wkb(shape: pa.Array) -> pa.Array:
    """Encode a single-vertex packed shape as a WKB Point."""
    vertex = pc.binary_slice(shape.cast(pa.binary()), VERTEX_BYTES, 2 * VERTEX_BYTES)
    return pc.binary_join_element_wise(_POINT, vertex, b"")


def _extract_vertex_bytes(data: bytes) -> bytes:
    if data.startswith(_POINT):
        return data[_HEAD_BYTES:]
    rings, offset = [], _HEAD_BYTES + _COUNT_BYTES
    while offset < len(data):
        (n_rings,) = struct.unpack_from("<I", data, offset + _HEAD_BYTES)
        offset += _HEAD_BYTES + _COUNT_BYTES
        for _ in range(n_rings):
            start = offset + _COUNT_BYTES
            offset = start + VERTEX_BYTES * struct.unpack_from("<I", data, offset)[0]
            rings.append(data[start:offset])
    return b"".join(rings)


@arrow_udf(StructType([StructField(name, DoubleType()) for name in BOX]))
def wkb_box(geometry: pa.Array) -> pa.Array:
    """Compute the bounding box of a WKB Point or MultiPolygon encoded by this module."""
    nan_vertex = struct.pack("<2d", np.nan, np.nan)
    parts = [
        _extract_vertex_bytes(data) if data else nan_vertex
        for data in geometry.to_pylist()
    ]
    vertices = np.frombuffer(b"".join(parts), "<f8").reshape(-1, 2)
    starts = offsets([len(part) // VERTEX_BYTES for part in parts])[:-1]
    bbox = np.hstack(
        [ufunc.reduceat(vertices, starts) for ufunc in (np.minimum, np.maximum)]
    )
    return pa.StructArray.from_arrays(
        [pa.array(bound, from_pandas=True) for bound in bbox.T], BOX
    )
