"""Near-duplicate detection with SimHash and a range join on segment-popcount embeddings.

Each fingerprint is split into segments, and its *embedding* is the popcount of each segment.
Flipping one bit changes one count by one, so the Manhattan distance between embeddings is a lower
bound on the Hamming distance between fingerprints. Each count is unary-encoded within its
segment's bits, so the Manhattan distance is the popcount of an XOR.

The range join assigns segments to blocks round-robin. Embeddings within distance d differ in at
most d blocks, so they share a cell in at least one of the grids that omit d blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from plotscout.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    parent_indices,
    ranges,
)
from plotscout.llm.documents import (
    deal,
    select_docs_with_id,
    filter_kept_documents,
    materialize_with_row_ids,
)
from plotscout.llm.text import slice_batches, split
from plotscout.operators.components import find_component_leaders, merge_roots
from plotscout.operators.frames import summarize
from plotscout.operators.skew import (
    salted_lookup_join,
    find_hot_keys_from_counts,
    salted,
)
from plotscout.runtime import scratch_table

_SEED = 42
_ROWS_PER_TASK = 200_000
# Real fingerprints cluster more than random ones, so even a small corpus needs this many blocks.
_MIN_BLOCKS = 3
# Approximate cost, in comparisons, of shuffling a fingerprint to one additional grid.
_REPLICATION_COST = 100
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_bits: int = 2,
    grid_blocks: int | None = None,
    tile_rows: int = 1000,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Two documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`. Text is lowercased (ASCII only). A fingerprint bit is set if it is set in more
    than half of the XXH64 shingle hashes, so ties yield 0. A text shorter than `shingle_words`
    forms a single shingle. A text that is null or has no words gets fingerprint 0 and is matched
    like any other.

    Rows with a null ID are dropped. Rows with duplicate IDs each produce a result based on their
    own text. Other columns are ignored, and empty input produces empty output.

    Args:
        segment_bits: Segment width in bits. Narrower segments give a tighter lower bound.
        grid_blocks: Number of blocks per grid. Higher values produce more grids with sparser cells.
            The default scales with the distinct fingerprint count; see `choose_grid_blocks`.
        tile_rows: Cells with more distinct fingerprints than this are tiled across several tasks.
            These three parameters affect performance only, not the result.

    Returns:
        Columns `doc_id`, `fingerprint` (long) and `component_id`, the smallest ID in the component.
    """
    if shingle_words < 1 or not 0 < segment_bits <= 32 or 64 % segment_bits:
        raise ValueError(
            "A shingle needs a word, and segments must divide 64 bits evenly"
        )
    fingerprints_df = materialize_with_row_ids(
        select_docs_with_id(docs).mapInArrow(
            partial(_compute_fingerprints, shingle_words=shingle_words),
            "doc_id long, fingerprint long",
        )
    )
    distinct_df = scratch_table(
        summarize(fingerprints_df, ["fingerprint"], "min(doc_id) AS first_id")
    )
    grid_blocks = grid_blocks or choose_grid_blocks(
        distinct_df.count(), max_distance, segment_bits
    )
    edges_df = find_spanning_edges(
        distinct_df, max_distance, segment_bits, grid_blocks, tile_rows
    )
    leaders_df = find_component_leaders(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    connected_df = scratch_table(distinct_df.join(leaders_df, "fingerprint"))
    component_ids_df = summarize(
        connected_df, ["leader"], "min(first_id) AS component_id"
    )
    assigned_df = salted_lookup_join(
        connected_df.drop("first_id"), component_ids_df, ["leader"], by="fingerprint"
    )
    components_df = distinct_df.join(assigned_df, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(component_id, first_id) AS component_id"
    )
    return salted_lookup_join(
        fingerprints_df, components_df, ["fingerprint"], by="serial"
    ).drop("serial")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the lowest-ID document per component, with all columns; see `filter_kept_documents`."""
    components_df = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_kept_documents(
        docs, components_df.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split(batch["text"], lower=True)
        normalized, text_offsets = flatten_bytes(words.joined())
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        text_idx, shingle_starts = parent_indices(shingle_counts), ranges(
            words.bounds[:-1], shingle_counts
        )
        shingle_ends = np.minimum(
            shingle_starts + shingle_words, words.bounds[text_idx + 1]
        )
        word_offsets = sizes_to_offsets(words.ends - words.starts + 1)
        shift = (text_offsets - word_offsets[words.bounds])[text_idx]
        spans = zip(
            (word_offsets[shingle_starts] + shift).tolist(),
            (word_offsets[shingle_ends] + shift - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], _SEED) for start, end in spans],
            "<u8",
        )

        bit_counts = [
            np.bincount(text_idx * 256 + byte, minlength=len(batch) * 256).reshape(
                -1, 256
            )
            @ _BYTE_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view("<i8")}
        )


def choose_grid_blocks(
    num_fingerprints: int, max_distance: int, segment_bits: int
) -> int:
    """Return the number of blocks per grid that minimizes replication and comparison cost."""
    num_segments = 64 // segment_bits
    match_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(num_blocks: int) -> float:
        expected_cell_size = num_fingerprints * match_prob ** (
            num_segments * num_blocks / (num_blocks + max_distance)
        )
        return comb(num_blocks + max_distance, num_blocks) * (
            _REPLICATION_COST + expected_cell_size
        )

    return min(
        range(_MIN_BLOCKS, max(num_segments - max_distance, _MIN_BLOCKS) + 1),
        key=estimate_cost,
    )


def find_spanning_edges(
    distinct_df: DataFrame,
    max_distance: int,
    segment_bits: int,
    grid_blocks: int,
    tile_rows: int,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all distinct fingerprints within `max_distance`.

    Each task emits a spanning forest of its matches, so output stays linear for dense clusters.
    """
    segment_masks = [
        ((1 << segment_bits) - 1) << shift for shift in range(0, 64, segment_bits)
    ]
    num_blocks = max_distance + grid_blocks
    block_masks = [sum(segment_masks[block::num_blocks]) for block in range(num_blocks)]
    grids = np.array(
        list({*map(sum, combinations(block_masks, grid_blocks))}), np.uint64
    )
    cells_df = scratch_table(
        distinct_df.select("fingerprint").mapInArrow(
            partial(_assign_cells, segment_bits=segment_bits, grids=grids),
            "cell long, fingerprint long",
        )
    )
    cell_sizes_df = (
        cells_df.groupBy("cell")
        .count()
        .selectExpr("*", f"ceil(count / {tile_rows:d}) AS slices")
    )
    oversized_df = scratch_table(cell_sizes_df.where("slices > 1"))
    (num_slice_copies,) = oversized_df.selectExpr(
        "coalesce(sum(slices * slices), 0)"
    ).first()
    hot_keys = find_hot_keys_from_counts(oversized_df, ["cell"])
    # Split oversized cells into slices and assign each pair of slices to a tile.
    tiles_df = (
        salted(cells_df, hot_keys, ["cell"], is_left=True)
        .join(
            salted(oversized_df, hot_keys, ["cell"], is_left=False),
            ["cell", "salt"],
            "left",
        )
        .selectExpr(
            "cell",
            "fingerprint",
            "pmod(xxhash64(fingerprint), coalesce(slices, 1)) AS own",
            "explode(sequence(0, coalesce(slices, 1) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )
    num_tasks = (cells_df.count() + num_slice_copies * tile_rows) // _ROWS_PER_TASK + 1
    return scratch_table(
        deal(tiles_df, "tile", num_tasks).applyInArrow(
            lambda table: _find_tile_edges(table, max_distance, segment_bits),
            "a long, b long",
        )
    )


def embed_fingerprints(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Encode the popcount of each fingerprint segment in unary."""
    embeddings = np.zeros_like(fingerprints)
    one = np.uint64(1)
    for shift in range(0, 64, segment_bits):
        popcount = np.bitwise_count(fingerprints >> shift & (1 << segment_bits) - 1)
        embeddings |= (one << popcount) - one << shift
    return embeddings


def _assign_cells(
    batches: Iterator[pa.RecordBatch], segment_bits: int, grids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        embeddings = embed_fingerprints(
            batch["fingerprint"].to_numpy().view(np.uint64), segment_bits
        )
        for grid_mask, grid_hash in zip(grids, mix64(grids)):
            cell_ids = mix64(embeddings & grid_mask) + grid_hash
            yield pa.record_batch(
                {"cell": cell_ids.view(np.int64), "fingerprint": batch[0]}
            )


def _find_tile_edges(table: pa.Table, max_distance: int, segment_bits: int) -> pa.Table:
    table = table.sort_by("tile")
    tile_ids = table["tile"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    embeddings = embed_fingerprints(fingerprints, segment_bits)
    nodes, node_idx = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")

    # Compare each row with the row `offset` positions ahead, up to the end of its tile.
    left, offset = np.arange(len(table)), 1
    while len(left := left[left + offset < tile_ends[left]]):
        matches = left[
            np.bitwise_count(embeddings[left] ^ embeddings[left + offset])
            <= max_distance
        ]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
            <= max_distance
        ]
        roots = merge_roots(roots, node_idx[matches], node_idx[matches + offset])
        offset += 1
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})
