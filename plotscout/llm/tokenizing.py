"""Fast, exact encoding with a `tokenizers` model, caching the token IDs of repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from plotscout.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
)

_WORDS_PER_INPUT = 256
_INPUTS_PER_CALL = 64
# The cache has no eviction, since the first words seen include all the frequent ones.
_CACHE_BYTES = 16 << 20
# UTF-8 lead bytes of all non-ASCII whitespace and of the metaspace marker.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_MARKER_LAST_BYTE = "▁".encode()[-1]


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file. `directory` defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def set_thread_count(num_threads: int) -> None:
    """Set the `tokenizers` thread pool size. A pool cannot be resized once it has started."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)


def cut_before_spaces(texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Split each text before every isolated space, a boundary word-based tokenizers never cross.

    Concatenating the parts restores the text. Spaces adjacent to possible whitespace are skipped.
    """
    data, text_offsets = flatten_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    space_idx = np.flatnonzero(byte_values[:-1] == 0x20)
    before = byte_values[space_idx - 1]
    after = byte_values[space_idx + 1]
    is_isolated = (
        (before > 0x20)
        & (before != _MARKER_LAST_BYTE)
        & (after > 0x20)
        & ~is_boundary[space_idx + 1]
    )
    is_boundary[space_idx[is_isolated & ~np.isin(after, _WHITESPACE_LEAD_BYTES)]] = True
    offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, offsets).view(pa.string()),
        np.searchsorted(offsets, text_offsets),
    )


def uncut(texts: pa.Array) -> pa.ListArray:
    """Wrap each text in a single-element list."""
    return to_list_array(texts, np.arange(len(texts) + 1))


class WordEncoder(NamedTuple):
    """A tokenizer with a cache of the `words` and token `ids` from earlier batches."""

    tokenizer: Tokenizer
    memory: dict[str, pa.Array]

    @classmethod
    def shared(
        cls, spark: SparkSession, tokenizer: Tokenizer
    ) -> Callable[[], WordEncoder]:
        """Return a factory for the worker-local encoder, whose cache persists across tasks."""
        broadcast = spark.sparkContext.broadcast((tokenizer, {}))
        return lambda: cls(*broadcast.value)

    def encode(self, parts: pa.ListArray) -> pa.ListArray:
        """Return each row's concatenated token IDs, as if every part were encoded separately."""
        dict_array = parts.flatten().dictionary_encode()
        ids = self._recall(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        cached_words = self.memory.get("words", words[:0])
        # Build the hash table from the batch, since it is smaller than the cache.
        batch_positions = pc.index_in(cached_words, words)
        hit_idx = batch_positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        new_ids = _encode_words(self.tokenizer, new_words)
        cached_ids = self.memory.get("ids", new_ids[:0])
        ids = pa.concat_arrays([cached_ids.filter(batch_positions.is_valid()), new_ids])
        if (
            sum(
                array.nbytes for array in (cached_words, cached_ids, new_words, new_ids)
            )
            <= _CACHE_BYTES
        ):
            self.memory["words"] = pa.concat_arrays([cached_words, new_words])
            self.memory["ids"] = pa.concat_arrays([cached_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids = [np.empty(0, np.int32)]
    token_counts = [np.empty(0, np.int64)]
    batch_size = _WORDS_PER_INPUT * _INPUTS_PER_CALL
    for start in range(0, len(words), batch_size):
        inputs = list(
            batched(words[start : start + batch_size].to_pylist(), _WORDS_PER_INPUT)
        )
        encodings = tokenizer.encode_batch(
            inputs, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
        )
        token_counts += [
            np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(input_words)
            )
            for encoding, input_words in zip(encodings, inputs)
        ]
    return to_list_array(
        np.concatenate(ids), sizes_to_offsets(np.concatenate(token_counts))
    )
