"""Writer for version 2 of the Mapbox Vector Tile (MVT) format."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import BinaryType

from plotscout.functions.crs import EARTH_RADIUS
from plotscout.functions.kernels.shapes import (
    Rings,
    as_binary,
    expand_runs,
    offsets,
    run_starts,
    unpack,
)
from plotscout.functions.kernels.thinning import clip
from plotscout.functions.sql import evaluate_once, number
from plotscout.operators.frames import attach, stack, summarize
from plotscout.operators.ordering import with_running_aggregates
from plotscout.runtime import materialize, materialize_with
from plotscout.sources.files import FileSystemCache

HALF_WORLD = math.pi * EARTH_RADIUS
TILE_KEY = ["zoom", "tile_x", "tile_y"]
# Tile extent and clipping buffer, in tile units. The buffer prevents visible seams between tiles.
EXTENT, OVERLAP = 4096, 64
FEATURES_PER_TASK = 1_000_000

# MVT constants: geometry command IDs, the polygon geometry type, and protobuf field numbers.
_MOVE_TO = 1
_LINE_TO = 2
_CLOSE_PATH = 7
_POLYGON = 3
_TILE_LAYER, _VALUE_DOUBLE = 3, 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_ID = 1
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4


def tile_column_sql(x: str, zoom: str) -> str:
    """Return SQL for the tile column of a Web Mercator x coordinate."""
    return f"floor(({x} + {number(HALF_WORLD)}) / {number(2 * HALF_WORLD)} * shiftleft(1L, {zoom}))"


def tile_row_sql(y: str, zoom: str) -> str:
    """Return SQL for the tile row of a Web Mercator y coordinate, numbered from the north."""
    return tile_column_sql(f"-{y}", zoom)


def _to_tile_coordinates(
    rings: Rings, zoom: np.ndarray, column: np.ndarray, row: np.ndarray
) -> Rings:
    """Clip shapes to their tiles, quantize to integer coordinates and drop degenerate rings."""
    rings = rings._replace(
        side=-rings.side
    ).inside_left()  # Reverse winding for the y-axis flip
    shape_idx = np.repeat(rings.row, rings.lengths())
    tiles_per_unit = (2.0**zoom / (2 * HALF_WORLD))[shape_idx]
    x = ((rings.x + HALF_WORLD) * tiles_per_unit - column[shape_idx]) * EXTENT
    y = ((HALF_WORLD - rings.y) * tiles_per_unit - row[shape_idx]) * EXTENT
    polygon_rows = rings.row[rings.shell]
    polygon_idx = np.cumsum(rings.shell) - 1
    rings = clip(rings._replace(x=x, y=y, row=polygon_idx), -OVERLAP, EXTENT + OVERLAP)
    rings = rings._replace(x=np.rint(rings.x), y=np.rint(rings.y))
    rings = rings.keep_vertices(
        run_starts(expand_runs(rings.lengths())[0], rings.x, rings.y)
    )
    is_valid = rings.signed_areas() * np.where(rings.shell, 1, -1) > 0
    rings = rings.take(
        np.flatnonzero(is_valid & np.isin(rings.row, rings.row[is_valid & rings.shell]))
    )
    return rings._replace(row=polygon_rows[rings.row])


def _encode_geometry_commands(rings: Rings) -> tuple[np.ndarray, np.ndarray]:
    """Return the MVT geometry command integers and the start offset of each ring.

    Each ring is a MoveTo to its first vertex, a LineTo through the rest, and a ClosePath. Each
    vertex is a zigzag-encoded delta from the previous vertex in the same shape.
    """
    vertex_counts = rings.lengths() - 1
    ring_idx, vertex_idx = expand_runs(vertex_counts)
    ring_offsets = offsets(2 * vertex_counts + 3)
    commands = np.empty(ring_offsets[-1], np.int64)
    commands[ring_offsets[:-1]] = _MOVE_TO + 8
    commands[ring_offsets[:-1] + 3] = _LINE_TO + 8 * (vertex_counts - 1)
    commands[ring_offsets[1:] - 1] = _CLOSE_PATH + 8
    vertex_offsets = ring_offsets[ring_idx] + 1 + 2 * vertex_idx + (vertex_idx > 0)
    for axis, coords in enumerate((rings.x, rings.y)):
        coords = coords[rings.starts[ring_idx] + vertex_idx].astype(np.int64)
        deltas = np.where(
            run_starts(rings.row[ring_idx]), coords, coords - np.roll(coords, 1)
        )
        commands[vertex_offsets + axis] = (deltas << 1) ^ (deltas >> 63)
    return commands, ring_offsets


@arrow_udf(BinaryType())
def tile_geometry(
    shape: pa.Array, zoom: pa.Array, column: pa.Array, row: pa.Array
) -> pa.Array:
    """Clip a shape to a tile and return its varint-encoded geometry commands, or null if empty."""
    rings = _to_tile_coordinates(
        unpack(shape), zoom.to_numpy(), column.to_numpy(), row.to_numpy()
    )
    commands, ring_offsets = _encode_geometry_commands(rings)
    shape_offsets = offsets(np.bincount(rings.row, minlength=len(shape)))
    is_empty = pa.array(np.diff(shape_offsets) == 0)
    shape_commands = pa.ListArray.from_arrays(
        ring_offsets[shape_offsets], _encode_varints(commands), mask=is_empty
    )
    return pc.binary_join(shape_commands, b"")


def _encode_varints(values: np.ndarray | pa.Array) -> pa.Array:
    values = np.asarray(values).astype(np.uint64)
    byte_counts = 1 + sum(values >= 128**power for power in range(1, 10))
    value_idx, byte_idx = expand_runs(byte_counts)
    encoded = (values[value_idx] >> (7 * byte_idx).astype(np.uint64)).astype(
        np.uint8
    ) & 0x7F
    encoded[byte_idx < byte_counts[value_idx] - 1] |= 0x80
    return as_binary(encoded, offsets(byte_counts))


def _concat_bytes(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_integer_field(field_number: int, values: np.ndarray | pa.Array) -> pa.Array:
    return _concat_bytes(bytes([8 * field_number]), _encode_varints(values))


def _encode_bytes_field(field_number: int, *parts: pa.Array | bytes) -> pa.Array:
    payload = _concat_bytes(*parts)
    return _concat_bytes(
        bytes([8 * field_number + 2]),
        _encode_varints(pc.binary_length(payload)),
        payload,
    )


@arrow_udf(BinaryType())
def _encode_feature(
    gid: pa.Array, value_index: pa.Array, commands: pa.Array
) -> pa.Array:
    """Encode a polygon feature with ID `gid` and one property indexing the layer's value table."""
    return _encode_bytes_field(
        _LAYER_FEATURE,
        _encode_integer_field(_FEATURE_ID, gid),
        _encode_bytes_field(_FEATURE_TAGS, b"\0", _encode_varints(value_index)),
        _encode_integer_field(_FEATURE_TYPE, np.full(len(gid), _POLYGON)),
        _encode_bytes_field(_FEATURE_GEOMETRY, commands),
    )


@arrow_udf(BinaryType())
def _encode_value(score: pa.Array) -> pa.Array:
    doubles = as_binary(score.to_numpy().astype("<f8"), 8 * np.arange(len(score) + 1))
    return _encode_bytes_field(_LAYER_VALUE, bytes([8 * _VALUE_DOUBLE + 1]), doubles)


@arrow_udf(BinaryType())
def _encode_tile_header(layer: pa.Array, rest_bytes: pa.Array) -> pa.Array:
    """Encode the header of a single-layer tile whose values and features total `rest_bytes`."""
    fields = _concat_bytes(
        _encode_integer_field(_LAYER_VERSION, np.full(len(layer), 2)),
        _encode_bytes_field(_LAYER_NAME, layer.cast(pa.binary())),
        _encode_bytes_field(_LAYER_KEY, pa.repeat(b"score", len(layer))),
        _encode_integer_field(_LAYER_EXTENT, np.full(len(layer), EXTENT)),
    )
    layer_size = pc.add(pc.binary_length(fields), rest_bytes)
    return _concat_bytes(
        bytes([8 * _TILE_LAYER + 2]), _encode_varints(layer_size), fields
    )


def _clip_to_tiles(shapes_df: DataFrame, zooms: range) -> DataFrame:
    """Return one row per shape and tile it is visible in, with the clipped geometry `commands`."""
    x_range_sql = f"sequence({tile_column_sql('xmin', 'zoom')}, {tile_column_sql('xmax', 'zoom')})"
    y_range_sql = (
        f"sequence({tile_row_sql('ymax', 'zoom')}, {tile_row_sql('ymin', 'zoom')})"
    )
    return (
        shapes_df.selectExpr(
            "*", f"explode(array({', '.join(map(str, zooms))})) AS zoom"
        )
        .selectExpr(
            "*",
            f"explode({x_range_sql}) AS tile_x",
            f"explode({y_range_sql}) AS tile_y",
        )
        .select(
            *TILE_KEY,
            "gid",
            "score",
            evaluate_once("commands", tile_geometry("shape", *TILE_KEY)),
        )
        .where("commands IS NOT NULL")
    )


def _encode_tile_chunks(clipped_df: DataFrame) -> DataFrame:
    """Encode each tile's values and features as `data` chunks, with sort keys for file order."""
    scores_df = clipped_df.select(*TILE_KEY, "score").distinct()
    values_df = with_running_aggregates(
        scores_df, ["score"], TILE_KEY, before={"index": ("sum", "1")}
    ).fillna(0, "index")
    features_df = attach(clipped_df, values_df, [*TILE_KEY, "score"]).withColumn(
        "data", _encode_feature("gid", "index", "commands")
    )
    values_df = values_df.withColumn("data", _encode_value("score"))
    return values_df.selectExpr(
        *TILE_KEY, "1 AS section", "index AS place", "data"
    ).union(features_df.selectExpr(*TILE_KEY, "2", "gid", "data"))


def write_vector_tiles(
    shapes_df: DataFrame,
    output_dir: str,
    zooms: range,
    layer: str,
    previous_df: DataFrame | None = None,
) -> DataFrame:
    """Write shapes to `output_dir/zoom/x/y.mvt` and return a manifest of the tiles.

    Shapes must have a `gid` and `score` and must not self-intersect. Features are encoded in
    parallel and only their bytes stream through the task that writes a tile, so there is no limit
    on features per tile. Tiles in the `previous_df` manifest that no longer have features are
    overwritten with empty files, which are valid tiles.
    """
    chunks_df, metrics = materialize_with(
        _encode_tile_chunks(materialize(_clip_to_tiles(shapes_df, zooms))), n="count(*)"
    )
    tiles_df = summarize(
        chunks_df,
        TILE_KEY,
        "count_if(section = 2) n_features",
        "sum(length(data)) rest",
    )
    tiles_df = materialize(
        tiles_df.withColumn("data", _encode_tile_header(lit(layer), "rest"))
    )
    chunk_dfs = [chunks_df, tiles_df.selectExpr(*TILE_KEY, "0 AS section", "data")]
    chunk_dfs += (
        [previous_df.selectExpr(*TILE_KEY, "0 AS section", "X'' AS data")]
        if previous_df
        else []
    )

    def write_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = FileSystemCache()
        chunks = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        for tile_path, tile_chunks in groupby(chunks, itemgetter(0)):
            files.write(f"{output_dir}/{tile_path}", map(itemgetter(1), tile_chunks))
            yield pa.record_batch({"file": [tile_path]})

    n_partitions = max(
        shapes_df.sparkSession.sparkContext.defaultParallelism,
        metrics["n"] // FEATURES_PER_TASK,
    )
    sorted_df = (
        stack(chunk_dfs)
        .repartition(n_partitions, *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "section", "place")
    )
    tile_path_sql = f"concat_ws('/', {', '.join(TILE_KEY)}) || '.mvt' AS file"
    sorted_df.selectExpr(tile_path_sql, "data").mapInArrow(
        write_tiles, "file string"
    ).count()
    return tiles_df.selectExpr(
        *TILE_KEY, tile_path_sql, "n_features", "rest + length(data) AS n_bytes"
    )
