"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds an FM-index per shard. Benchmark phrases are
located by backward search, and overlapping occurrences are merged into spans. The benchmark is
broadcast in blocks of bounded size to avoid shuffling the documents.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. They
are compared exactly, not by hash. Documents are never split, and indexing one takes roughly 20
times its size, so no document should exceed 1/30 of task memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    expr,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from plotscout.functions.sql import expand_struct, quoted
from plotscout.llm.arrays import sizes_to_offsets, to_list_array, parent_indices, ranges
from plotscout.llm.fm_index import FmIndex, ProbedPhrases
from plotscout.llm.text import ALPHANUMERIC_BYTE_TABLE, Words, iter_row_slices, split
from plotscout.operators.frames import stack, summarize
from plotscout.runtime import materialize_with, scratch_table

_SPAN_TYPE = (
    "struct<first_word: long, stop_word: long, first_byte: long, stop_byte: long>"
)
_MATCHES_SCHEMA = (
    f"n_words long, n_hit long, items array<string>, spans array<{_SPAN_TYPE}>"
)
_PAIRS_PER_CHUNK = 1 << 21


class IndexConfig(NamedTuple):
    """Approximate shard and benchmark block sizes, and the suffix array sampling interval.

    None of these settings affects the result.
    """

    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20
    sample_every: int = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    column: str = "contamination",
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Set `column` to the overlap between each `text` and the benchmark (`item_id`, `text`).

    An item's phrases are its n-grams of `window` words; a shorter item is a single phrase. A word
    matches if it lies within any occurrence of a phrase, including overlapping and repeated ones.

    Null or empty text has no words in either input, and an empty benchmark matches nothing.
    Benchmark rows with the same id form one item; rows with a null id match but are not listed.
    All rows and other columns of `docs` are preserved, so empty input produces empty output.

    Returns:
        The documents with a struct of `n_words`, `n_hit`, `items` (sorted string ids of matched
        items) and `spans` (matched ranges as end-exclusive word and UTF-8 byte offsets).
    """
    if window < 1:
        raise ValueError("A window needs a word")
    items_df, n_blocks = _partition_benchmark(benchmark, window, config.block_bytes)

    def broadcast_block(block: int) -> Broadcast:
        block_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        return docs.sparkSession.sparkContext.broadcast(
            _PhraseBlock.of(block_df.toArrow(), window)
        )

    if n_blocks == 1:
        return docs.withColumn(column, _find_matches(broadcast_block(0), config))

    # Each additional block takes a separate pass that stores only its matches, keyed by text hash.
    digest = sha2(col("text").cast("string"), 256)
    match_dfs = []
    for phrases_bc in map(broadcast_block, range(1, n_blocks)):
        matches_df = docs.select(
            digest.alias("digest"), expand_struct(_find_matches(phrases_bc, config))
        )
        match_dfs.append(scratch_table(matches_df.where("n_hit > 0").distinct()))
        phrases_bc.destroy()
    agg_exprs = (
        f"flatten(collect_list({name})) AS {name}" for name in ("items", "spans")
    )
    df = docs.select(struct("*").alias("row"), digest.alias("digest"), "text")
    df = df.withColumn("own", _find_matches(broadcast_block(0), config)).drop("text")
    df = df.join(summarize(stack(match_dfs), ["digest"], *agg_exprs), "digest", "left")
    updated_row = col("row").withField(quoted(column), _merge_block_matches())
    return df.select(updated_row.alias("row")).select("row.*")


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Remove the spans found by `find_contamination` from each `text`, preserving everything else.

    Spans are detected on the input only; the remaining text is not rescanned. Null text stays null.
    """
    df = docs.select(struct("*").alias("row"), "text")
    matches_df = find_contamination(df, benchmark, window, "found", config)
    text_bytes = col("text").cast("string").cast("binary")
    starts = array_prepend("found.spans.stop_byte", lit(0).cast("long"))
    stops = array_append("found.spans.first_byte", length(text_bytes).cast("long"))
    clean_segments = zip_with(
        starts, stops, lambda a, b: substr(text_bytes, a + 1, b - a).cast("string")
    )
    clean_text = when(text_bytes.isNotNull(), array_join(clean_segments, ""))
    return matches_df.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _partition_benchmark(
    benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return deduplicated item chunks, each much smaller than a block, and the number of blocks."""
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    chunk_fn = partial(
        _chunk_items, window=window, stride=max(block_bytes // 256, window)
    )
    chunks_df = items_df.mapInArrow(chunk_fn, "item_id string, text binary").distinct()
    size_expr = (
        "coalesce(sum(length(text) + coalesce(octet_length(item_id), 0) + 8), 0)"
    )
    chunks_df, metrics = materialize_with(chunks_df, size=size_expr)
    return chunks_df, metrics["size"] // block_bytes + 1


def _chunk_items(
    batches: Iterator[pa.RecordBatch], window: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Split each item's words into overlapping chunks of up to `stride` phrases."""
    for batch in batches:
        for items in (batch[row_slice] for row_slice in iter_row_slices(batch["text"])):
            words = split(items["text"], ALPHANUMERIC_BYTE_TABLE, lower=True)
            chunk_counts = -(-_phrase_counts(words, window) // stride)
            item_idx = parent_indices(chunk_counts)
            starts = words.bounds[item_idx] + stride * ranges(0, chunk_counts)
            sizes = np.minimum(stride + window - 1, words.bounds[item_idx + 1] - starts)
            chunks = to_list_array(
                words.strings().take(ranges(starts, sizes)), sizes_to_offsets(sizes)
            )
            yield pa.record_batch(
                {
                    "item_id": items["item_id"].take(item_idx),
                    "text": pc.binary_join(chunks, b" "),
                }
            )


def _phrase_counts(words: Words, window: int) -> np.ndarray:
    return np.maximum(words.counts - window + 1, words.counts > 0)


class _PhraseBlock(NamedTuple):
    """A benchmark block: `words` as `vocabulary` indices, its phrases, and each phrase's item."""

    vocabulary: pa.Array
    words: np.ndarray
    runs: ProbedPhrases
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _PhraseBlock:
        words = split(block["text"], ALPHANUMERIC_BYTE_TABLE)
        encoded = words.strings().dictionary_encode()
        counts = _phrase_counts(words, window)
        sizes = np.minimum(words.counts, window).repeat(counts)
        phrases = ProbedPhrases.of(ranges(words.bounds[:-1], counts), sizes)
        item_ids = block["item_id"].unique().drop_null().sort()
        item_idx = (
            pc.index_in(block["item_id"], item_ids)
            .fill_null(-1)
            .to_numpy()
            .repeat(counts)
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), phrases, item_idx, item_ids
        )


def _find_matches(phrases_bc: Broadcast, config: IndexConfig) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = (
            texts[row_slice] for row_slice in iter_row_slices(texts, config.shard_bytes)
        )
        return pa.concat_arrays(
            [_search(s, phrases_bc.value, config.sample_every) for s in shards]
        )

    return search_shards(col("text").cast("string"))


def _search(texts: pa.Array, phrases: _PhraseBlock, sample_every: int) -> pa.Array:
    """Search one shard for benchmark phrases and return a match struct per document."""
    words = split(texts, ALPHANUMERIC_BYTE_TABLE, lower=True)
    n_docs = len(texts)
    encoded = words.strings().dictionary_encode()
    # End each document with a unique sentinel below all word ids so matches cannot span documents.
    symbols = np.insert(
        encoded.indices.to_numpy() + n_docs, words.bounds[1:], np.arange(n_docs)
    )
    index = FmIndex(symbols, sample_every)

    shard_word_ids = (
        pc.index_in(phrases.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    )
    query_symbols = np.where(
        shard_word_ids < 0, -1, shard_word_ids.astype(np.int64) + n_docs
    )[phrases.words]
    phrase_idx, low, high = phrases.runs.search(index, query_symbols)

    # Identical phrases share a suffix array range, so deduplicate to locate each range only once.
    matches = np.array([low, high, phrases.runs.sizes[phrase_idx]])
    (low, high, sizes), phrase_match_idx = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(ranges(low, high - low))
    match_idx = parent_indices(high - low)
    doc_idx = np.searchsorted(words.bounds[1:] + np.arange(n_docs), positions)

    item_doc_idx, item_idx = _items_by_text(
        doc_idx, match_idx, phrase_match_idx, phrases.items[phrase_idx]
    )
    span_doc_idx, starts, stops = _merge_spans(
        doc_idx, positions, positions + sizes[match_idx]
    )
    starts = starts - span_doc_idx
    stops = stops - span_doc_idx
    word_offsets = words.bounds[span_doc_idx]
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        span_doc_idx
    ]
    spans = pa.StructArray.from_arrays(
        [
            starts - word_offsets,
            stops - word_offsets,
            words.starts[starts] - byte_offsets,
            words.ends[stops - 1] - byte_offsets,
        ],
        ["first_word", "stop_word", "first_byte", "stop_byte"],
    )
    count_by_doc = partial(np.bincount, minlength=n_docs)
    fields = {
        "n_words": words.counts,
        "n_hit": count_by_doc(span_doc_idx, stops - starts).astype(np.int64),
        "items": to_list_array(
            phrases.item_ids.take(item_idx),
            sizes_to_offsets(count_by_doc(item_doc_idx)),
        ),
        "spans": to_list_array(spans, sizes_to_offsets(count_by_doc(span_doc_idx))),
    }
    return pa.StructArray.from_arrays(fields.values(), fields)


def _merge_spans(
    doc_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans and return their document indices, starts and stops."""
    order = np.argsort(starts)
    doc_idx = doc_idx[order]
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_stops[:-1]
    return (
        doc_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_stops[is_boundary[1:]],
    )


def _items_by_text(
    doc_idx: np.ndarray,
    match_idx: np.ndarray,
    item_match_idx: np.ndarray,
    item_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document, item) index pairs that share a match."""
    doc_keys = np.unique(doc_idx << 32 | match_idx)
    item_keys = np.unique((item_match_idx << 32 | item_idx)[item_idx >= 0])
    doc_idx, match_idx = np.divmod(doc_keys, 1 << 32)
    starts, stops = (
        np.searchsorted(item_keys, bound << 32) for bound in (match_idx, match_idx + 1)
    )
    pairs = np.zeros(0, np.int64)
    for chunk in np.array_split(
        np.arange(len(doc_idx)), (stops - starts).sum() // _PAIRS_PER_CHUNK + 1
    ):
        counts = stops[chunk] - starts[chunk]
        chunk_pairs = doc_idx[chunk].repeat(counts) << 32 | item_keys[
            ranges(starts[chunk], counts)
        ] % (1 << 32)
        pairs = np.union1d(pairs, chunk_pairs)
    return np.divmod(pairs, 1 << 32)


def _merge_block_matches() -> Column:
    """Merge the first block's matches (`own`) with the `items` and `spans` of the other blocks.

    With starts and stops sorted separately, a span ends wherever a stop precedes the next start.
    """
    spans = "concat(own.spans, spans)"
    starts, stops = (
        f"sort_array(transform({spans}, s -> (s.{prefix}_word AS word, s.{prefix}_byte AS byte)))"
        for prefix in ("first", "stop")
    )
    merged_starts = "filter(e.firsts, (f, i) -> i = 0 OR f.word > e.stops[i - 1].word)"
    merged_stops = (
        "filter(e.stops, (s, i) -> coalesce(s.word < get(e.firsts, i + 1).word, true))"
    )
    span = f"cast((f.word, s.word, f.byte, s.byte) AS {_SPAN_TYPE})"
    endpoints = f"array(({starts} AS firsts, {stops} AS stops))"
    merged_spans = f"transform({endpoints}, e -> zip_with({merged_starts}, {merged_stops}, (f, s) -> {span}))"
    result_struct = """struct(
        own.n_words AS n_words,
        aggregate(runs, 0L, (n, run) -> n + run.stop_word - run.first_word) AS n_hit,
        sort_array(array_union(own.items, items)) AS items,
        runs AS spans
    )"""
    return expr(
        f"if(spans IS NULL, own, transform({merged_spans}, runs -> {result_struct})[0])"
    )
