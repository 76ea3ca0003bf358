"""Decode a range of records from an ESRI shapefile set."""

from __future__ import annotations

import codecs
import datetime
import re
import struct
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plotscout.functions.kernels.overlay import assign_holes_to_shells
from plotscout.functions.kernels.shapes import (
    VERTEX_BYTES,
    Rings,
    expand_runs,
    make_rings,
    to_nested_coords,
    offsets,
    pack,
)

# Constants of the shapefile and dBASE formats.
FILE_CODE = 9994
HEADER_BYTES = 100
INDEX_ENTRY_BYTES = 8
RECORD_HEADER_BYTES = 8
POINT_AT = 4
RING_COUNT_AT = 36
VERTEX_COUNT_AT = 40
RING_STARTS_AT = 44
NULL_SHAPE, POINT, POLYGON = 0, 1, 5
POINT_TYPES, POLYGON_TYPES = (POINT, 11, 21), (POLYGON, 15, 25)  # 2D, Z and M variants
DBF_BLOCK_BYTES = 32
DBF_FIELDS_END = 0x0D
DELETED = ord("*")
LIVE = ord(" ")
DEFAULT_ENCODING = "ISO-8859-1"
LOGICAL_VALUES = {"T": "true", "Y": "true", "F": "false", "N": "false", "?": None}
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)

# All types that `Field.sql_type` can return.
FIELD_TYPES = ("string", "bigint", "decimal(38,0)", "double", "boolean", "date")
# Exceptions raised when decoding corrupt data. File system errors are excluded.
DECODING_ERRORS = (ValueError, LookupError, struct.error)


def parse_cpg_encoding(cpg: str | None) -> str | None:
    """Return the codec named in a cpg file, accepting common aliases, or None if unrecognized."""
    name = re.sub(r"[\s_-]", "", (DEFAULT_ENCODING if cpg is None else cpg).lower())
    if name in ("utf8", "65001"):
        return "utf-8"
    if not (
        match := re.fullmatch(r"(?:iso)?8859(\d+)|(?:ansi|windows|oem|cp)?(\d+)", name)
    ):
        return None
    try:
        return codecs.lookup(
            f"iso8859-{match[1]}" if match[1] else f"cp{match[2]}"
        ).name
    except LookupError:
        return None


def get_widest_type(types: Collection[str]) -> str:
    """Return a common SQL type for the given field types, falling back to string."""
    numeric_types = ["bigint", "decimal(38,0)", "double"]
    distinct_types = set(types)
    if distinct_types <= set(numeric_types):
        return max(distinct_types, key=numeric_types.index)
    return distinct_types.pop() if len(distinct_types) == 1 else "string"


def reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Append underscores until the lowercased name is not in `used_names`, then add it there."""
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name


class Field(NamedTuple):
    """A dBASE field descriptor, including its byte offset within a record."""

    name: str
    kind: str
    start: int
    width: int
    decimals: int

    @property
    def sql_type(self) -> str:
        if self.kind in ("N", "F"):
            return (
                "double"
                if self.decimals
                else "bigint" if self.width < 19 else "decimal(38,0)"
            )
        return {"L": "boolean", "D": "date"}.get(self.kind, "string")

    def cells(self, records: np.ndarray) -> list[bytes]:
        """Extract this field's raw bytes from each record."""
        cells = np.ascontiguousarray(records[:, self.start : self.start + self.width])
        return (
            cells.view(f"S{self.width}").ravel().tolist()
            if self.width
            else [b""] * len(cells)
        )

    def values(self, records: np.ndarray, encoding: str) -> list[str | None]:
        """Decode this field from each record, parsing each distinct value only once."""
        raw_values = self.cells(records)
        parsed = {raw: self.parse(raw.decode(encoding)) for raw in set(raw_values)}
        return [parsed[raw] for raw in raw_values]

    def parse(self, text: str) -> str | None:
        """Normalize a value to a string Spark can cast to the field's type, or None if blank."""
        text = text.strip(" ")
        if not text or self.kind not in "NFLD":
            return text or None
        if self.kind == "L":
            return LOGICAL_VALUES[text.upper()]
        if self.kind == "D":
            return (
                datetime.date.fromisoformat(text).isoformat()
                if text.strip("0")
                else None
            )
        if not text.strip("*"):
            return None
        if not NUMBER.fullmatch(text):
            raise ValueError(f"field {self.name} holds {text!r}")
        return text


def _read_bytes(
    file: pa.NativeFile, offset: int, n_bytes: int, extension: str
) -> bytes:
    if offset < 0 or n_bytes < 0 or offset + n_bytes > file.size():
        raise ValueError(f"{extension} is cut short")
    return file.read_at(n_bytes, offset)


def _read_numbers(block: bytes, byte_offsets: np.ndarray, dtype: str) -> np.ndarray:
    """Read `dtype` values at the given byte offsets, which may be unaligned."""
    count = max(len(block) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, block, strides=1)[byte_offsets]


def _is_in(values: np.ndarray, candidates: Sequence[int]) -> np.ndarray:
    """Like `np.isin` for a few candidates, without the setup cost that dominates on small files."""
    return np.equal.outer(candidates, values).any(axis=0)


def _require_valid_records(is_valid: np.ndarray, first: int, message: str) -> None:
    if not is_valid.all():
        raise ValueError(f"record {first + is_valid.argmin()} {message}")


def _read_main_header(file: pa.NativeFile, extension: str) -> bytes:
    header = _read_bytes(file, 0, HEADER_BYTES, extension)
    file_code, n_words = struct.unpack_from(">i20xI", header)
    if file_code != FILE_CODE or 2 * n_words != file.size():
        raise ValueError(f"{extension} has a wrong file code or length")
    return header


class _RingLayout(NamedTuple):
    """Byte offsets of each record's vertices, plus the record index and length of each ring."""

    block: bytes
    is_polygon: np.ndarray
    vertices_at: np.ndarray
    n_vertices: np.ndarray
    row: np.ndarray
    lengths: np.ndarray


class ShapeRecords(NamedTuple):
    """Raw shape records, with each record's start and stop offsets and its file's shape type.

    Record numbers in error messages start at `first`.
    """

    block: bytes
    starts: np.ndarray
    stops: np.ndarray
    file_type: np.ndarray
    first: int = 0

    @classmethod
    def joined(cls, batches: Sequence[ShapeRecords]) -> ShapeRecords:
        """Concatenate record ranges, possibly from different files, to decode as one batch."""
        block_offsets = offsets([len(batch.block) for batch in batches])
        return cls(
            b"".join(batch.block for batch in batches),
            np.concatenate(
                [batch.starts + offset for batch, offset in zip(batches, block_offsets)]
            ),
            np.concatenate(
                [batch.stops + offset for batch, offset in zip(batches, block_offsets)]
            ),
            np.concatenate([batch.file_type for batch in batches]),
            batches[0].first,
        )

    def ring_layout(self) -> _RingLayout:
        """Locate each record's rings, raising an error if a record is corrupt."""
        block, starts, stops, file_type, first = self
        shape_type = _read_numbers(block, starts, "<i4")
        is_point = _is_in(shape_type, POINT_TYPES)
        is_polygon = _is_in(shape_type, POLYGON_TYPES)
        is_other = (shape_type == NULL_SHAPE) | (shape_type == file_type)
        _require_valid_records(
            is_point | is_polygon | is_other, first, "has an unknown shape type"
        )

        n_rings = is_point.astype(np.int64)
        n_vertices = is_point.astype(np.int64)
        n_rings[is_polygon] = _read_numbers(
            block, starts[is_polygon] + RING_COUNT_AT, "<u4"
        )
        n_vertices[is_polygon] = _read_numbers(
            block, starts[is_polygon] + VERTEX_COUNT_AT, "<u4"
        )
        vertex_offsets = starts + np.where(
            is_polygon, RING_STARTS_AT + 4 * n_rings, POINT_AT
        )
        _require_valid_records(
            vertex_offsets + VERTEX_BYTES * n_vertices <= stops, first, "is cut short"
        )
        _require_valid_records(
            (n_rings > 0) == (n_vertices > 0), first, "has inconsistent rings"
        )

        row, ring_index = expand_runs(n_rings)
        is_polygon_ring = is_polygon[row]
        ring_start = np.zeros(len(row), np.int64)
        byte_offsets = starts[row] + RING_STARTS_AT + 4 * ring_index
        ring_start[is_polygon_ring] = _read_numbers(
            block, byte_offsets[is_polygon_ring], "<u4"
        )
        lengths = np.diff(
            offsets(n_vertices)[row] + ring_start, append=n_vertices.sum()
        )
        invalid_rows = row[(lengths < 1) | ((ring_index == 0) != (ring_start == 0))]
        _require_valid_records(
            np.bincount(invalid_rows) == 0, first, "has inconsistent rings"
        )
        return _RingLayout(block, is_polygon, vertex_offsets, n_vertices, row, lengths)

    def rings(self) -> tuple[Rings, np.ndarray]:
        """Return the decoded rings and a mask of polygon records. Points are one-vertex rings."""
        block, is_polygon, vertex_offsets, n_vertices, row, lengths = self.ring_layout()
        record_index, vertex_index = expand_runs(n_vertices)
        byte_offsets = vertex_offsets[record_index] + VERTEX_BYTES * vertex_index
        x = _read_numbers(block, byte_offsets, "<f8")
        y = _read_numbers(block, byte_offsets + 8, "<f8")
        return make_rings(x, y, lengths, row, len(is_polygon)), is_polygon

    def shapes(self, packed: bool = False) -> dict[str, pa.Array]:
        """Decode each shape's `kind`, `coords`, `n_shells`, `n_holes` and optional packed `rings`.

        All values are null for a null shape.
        """
        rings, is_polygon = self.rings()
        with np.errstate(all="ignore"):
            without_negative_zeros = rings._replace(x=rings.x + 0.0, y=rings.y + 0.0)
            clockwise = rings.signed_areas() < 0
            coords = to_nested_coords(
                rings if clockwise.all() else assign_holes_to_shells(rings, clockwise)
            )
        n_rings = np.bincount(rings.row, minlength=rings.size)
        n_shells = np.bincount(rings.row[clockwise], minlength=rings.size)
        kind = pa.array(is_polygon.astype(np.int8) + (n_shells > 1), mask=n_rings == 0)
        return {
            "kind": pa.array(["Point", "Polygon", "MultiPolygon"]).take(kind),
            "coords": coords,
            "n_shells": pa.array(n_shells, pa.int32(), mask=n_rings == 0),
            "n_holes": pa.array(
                (n_rings - n_shells) * is_polygon, pa.int32(), mask=n_rings == 0
            ),
            "rings": (
                pack(without_negative_zeros)
                if packed
                else pa.nulls(rings.size, pa.binary())
            ),
        }


class Shapefile:
    """Reader for a set's shp, shx and dbf files. Corrupt data raises one of `DECODING_ERRORS`."""

    def __init__(
        self, shp: pa.NativeFile, shx: pa.NativeFile, dbf: pa.NativeFile, encoding: str
    ) -> None:
        self.shp, self.shx, self.dbf = shp, shx, dbf
        self.encoding = encoding
        (self.shape_type,) = struct.unpack_from("<i", _read_main_header(shp, "shp"), 32)
        _read_main_header(shx, "shx")
        self.n_shapes = (shx.size() - HEADER_BYTES) // INDEX_ENTRY_BYTES

        layout = struct.unpack_from(
            "<4xIHH", _read_bytes(dbf, 0, DBF_BLOCK_BYTES, "dbf")
        )
        self.n_rows, self.rows_start, self.row_bytes = layout
        if dbf.size() < self.rows_start + self.n_rows * self.row_bytes:
            raise ValueError("dbf is cut short")
        header = _read_bytes(dbf, 0, self.rows_start, "dbf")
        fields = {}
        field_offset = 1
        for descriptor_offset in range(
            DBF_BLOCK_BYTES, self.rows_start, DBF_BLOCK_BYTES
        ):
            if header[descriptor_offset] == DBF_FIELDS_END:
                break
            name, kind, width, decimals = struct.unpack_from(
                "<11sc4xBB", header, descriptor_offset
            )
            name = name.split(b"\0")[0].decode(self.encoding)
            fields.setdefault(
                name, Field(name, kind.decode("ascii"), field_offset, width, decimals)
            )
            field_offset += width
        if field_offset > self.row_bytes or self.rows_start < DBF_BLOCK_BYTES:
            raise ValueError("dbf fields do not fit its records")
        self.fields = list(fields.values())
        self.record_bytes = (shp.size() + dbf.size()) // max(
            self.n_shapes, self.n_rows, 1
        ) + 1

    def ranges(
        self, first: int, stop: int, target_bytes: int
    ) -> Iterator[tuple[int, int]]:
        """Split a record range into chunks of about `target_bytes` and at least one record."""
        step = target_bytes // self.record_bytes + 1
        return ((start, min(start + step, stop)) for start in range(first, stop, step))

    def check(self, first: int, stop: int) -> int:
        """Validate a record range and return the number of non-deleted records.

        Fails on the same input as a full decode, without decoding vertices or building rows.
        """
        self.shape_records(first, stop).ring_layout()
        live_indices, records = self.live_rows(first, stop)
        for field in self.fields:
            for raw in dict.fromkeys(field.cells(records)):
                field.parse(raw.decode(self.encoding))
        return len(live_indices)

    def live_rows(self, first: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the range-relative indices and raw bytes of the non-deleted records."""
        count = max(min(stop, self.n_rows) - first, 0)
        offset = self.rows_start + min(first, self.n_rows) * self.row_bytes
        block = _read_bytes(self.dbf, offset, count * self.row_bytes, "dbf")
        records = np.frombuffer(block, np.uint8).reshape(count, self.row_bytes)
        is_live = records[:, 0] == LIVE
        _require_valid_records(
            is_live | (records[:, 0] == DELETED), first, "is neither live nor deleted"
        )
        return np.flatnonzero(is_live), records[is_live]

    def attributes(self, first: int, stop: int) -> tuple[np.ndarray, pa.Array]:
        """Return the range-relative indices and field-to-value maps of the non-deleted records."""
        live_indices, records = self.live_rows(first, stop)
        values = np.empty((len(live_indices), len(self.fields)), object)
        for column, field in enumerate(self.fields):
            values[:, column] = field.values(records, self.encoding)
        names = pa.array(
            [field.name for field in self.fields] * len(live_indices), pa.string()
        )
        map_offsets = np.arange(len(live_indices) + 1) * len(self.fields)
        return live_indices, pa.MapArray.from_arrays(
            map_offsets, names, pa.array(values.ravel(), pa.string())
        )

    def shape_records(self, first: int, stop: int) -> ShapeRecords:
        """Read the raw bytes of the shapes in the range, with their start and stop offsets."""
        count = max(min(stop, self.n_shapes) - first, 0)
        offset = HEADER_BYTES + min(first, self.n_shapes) * INDEX_ENTRY_BYTES
        index = np.frombuffer(
            _read_bytes(self.shx, offset, count * INDEX_ENTRY_BYTES, "shx"), ">u4"
        )
        record_offsets, lengths = 2 * index.astype(np.int64).reshape(-1, 2).T
        _require_valid_records(
            record_offsets >= HEADER_BYTES, first, "lies in the shp header"
        )
        starts = record_offsets + RECORD_HEADER_BYTES
        block_start, block_stop = (
            (int(starts.min()), int((starts + lengths).max())) if count else (0, 0)
        )
        block = _read_bytes(self.shp, block_start, block_stop - block_start, "shp")
        file_type = np.full(count, self.shape_type)
        return ShapeRecords(
            block,
            starts - block_start,
            starts + lengths - block_start,
            file_type,
            first,
        )

    def rings(self, first: int, stop: int) -> tuple[Rings, np.ndarray]:
        """Decode the rings in a record range. See `ShapeRecords.rings`."""
        return self.shape_records(first, stop).rings()

    def shapes(
        self, first: int, stop: int, packed: bool = False
    ) -> dict[str, pa.Array]:
        """Decode the shapes in a record range. See `ShapeRecords.shapes`."""
        return self.shape_records(first, stop).shapes(packed)
