"""Vectorized tokenization and hashing over the UTF-8 bytes of text batches."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plotscout.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    mix64,
    ranges,
    release_memory,
)

WHITESPACE = " \t\n\x0b\x0c\r"
# Bytes of text a task processes at a time. Temporary arrays use about 20x this much memory.
SLICE_BYTES = 1 << 20

# Byte class lookup tables. A token is a run of bytes of the same class; class 0 is a delimiter.
WORD_BYTE_TABLE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
WORD_NO_PUNCT_BYTE_TABLE = bytes(
    chr(byte) not in WHITESPACE + string.punctuation for byte in range(256)
)
WORD_AND_PUNCT_BYTE_TABLE = bytes(
    word + no_punct for word, no_punct in zip(WORD_BYTE_TABLE, WORD_NO_PUNCT_BYTE_TABLE)
)
# Matches ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC_BYTE_TABLE = bytes(
    byte > 127 or chr(byte).isalnum() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_row_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield evenly sized slices of whole rows, each up to roughly `slice_bytes` bytes."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // slice_bytes) + 1)
    yield from (
        slice(*bounds)
        for bounds in pairwise(np.unique(np.searchsorted(offsets, split_points)))
    )
    if offsets[-1] > slice_bytes:
        release_memory()


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column; see `iter_row_slices`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"], slice_bytes)
    )


class Words(NamedTuple):
    """Words in a batch of texts, as byte ranges of `data`. `bounds` holds per-text word offsets."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(to_list_array(self.strings(), self.bounds), b" ")

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each n-gram of `size` words and the n-gram count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return ranges(self.bounds[:-1], counts), counts

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)


def split(
    texts: pa.Array | pa.ChunkedArray,
    byte_table: bytes = WORD_BYTE_TABLE,
    lower: bool = False,
) -> Words:
    """Split texts into tokens. `lower` lowercases ASCII letters only."""
    data, text_offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.translate(byte_table), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_idx = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_idx]
    bounds = np.searchsorted(starts, text_offsets)
    return Words(
        data.lower() if lower else data, starts, boundaries[token_idx + 1], bounds
    )


def hash_ranges(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each range, reading eight bytes at a time."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_idx = np.flatnonzero(sizes > 8)
    tail_chunk_counts = (sizes[long_idx] - 1) // 8
    range_idx = np.repeat(long_idx, tail_chunk_counts)
    offsets = 8 * ranges(1, tail_chunk_counts)
    tail_chunks = (
        chunks[starts[range_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[range_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, range_idx, mix64(tail_chunks + offsets.view(np.uint64) * _GOLDEN_RATIO)
    )
    return hashes + sizes.astype(np.uint64) * _GOLDEN_RATIO


class PhraseHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word n-gram in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        inverse = np.uint64(pow(int(_GOLDEN_RATIO), -1, 1 << 64))
        powers = np.cumprod(np.full(len(word_hashes), _GOLDEN_RATIO))
        self._inverse_powers = np.cumprod(np.full(len(word_hashes), inverse))
        self._sums = np.cumulative_sum(word_hashes * powers, include_initial=True)

    def __call__(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + sizes] - self._sums[starts]
        return mix64(sums * self._inverse_powers[starts]).view(np.int64)
