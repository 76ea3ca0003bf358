"""CRC-32 checksums of word n-grams, combined from the checksums of the distinct words.

A CRC is linear: the CRC of `a + b` is the CRC of `a`, shifted by `len(b)` zero bytes, XORed with
the CRC of `b`. Each shift takes four table lookups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE_CRC = zlib.crc32(b" ")


def ngram_checksums(words: pa.Array, longest: int) -> Iterator[np.ndarray]:
    """Yield the CRC-32 checksums of all space-joined n-grams, for each n from 1 to `longest`."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_pylist()
    word_ids = encoded.indices.to_numpy()
    word_crcs = np.fromiter(map(zlib.crc32, vocabulary), np.uint32, len(vocabulary))
    prefixed_crcs = np.array(
        [zlib.crc32(word, _SPACE_CRC) for word in vocabulary], np.uint32
    )[word_ids]
    lengths, length_idx = np.unique_inverse(
        pc.binary_length(encoded.dictionary).to_numpy() + 1
    )
    tables = _build_crc_shift_tables(lengths).ravel()
    table_offsets = (length_idx << 10)[word_ids]

    yield (checksums := word_crcs[word_ids])
    for size in range(1, longest):
        previous = checksums[:-1]
        checksums = prefixed_crcs[size:].copy()
        for byte in range(4):
            checksums ^= tables[
                table_offsets[size:] + (previous >> 8 * byte & 255 | byte << 8)
            ]
        yield checksums


def _build_crc_shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build CRC shift lookup tables, indexed by zero-byte length, byte position and byte value."""
    bits = np.zeros((len(lengths), 32), np.uint32)
    for row, zeros in zip(bits, map(bytes, lengths.tolist())):
        row[:] = [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
        row ^= zlib.crc32(zeros)
    tables = np.zeros((len(lengths), 4, 1), np.uint32)
    for bit in range(8):
        tables = np.concatenate([tables, tables ^ bits[:, bit::8, None]], axis=2)
    return tables
