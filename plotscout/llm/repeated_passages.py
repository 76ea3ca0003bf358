"""Removes passages that appear in an earlier document, using Aho-Corasick automata.

The repeated passages of a corpus do not fit in a single automaton, and streaming every document
through every shard would be quadratic. Instead, each window of words gets an *anchor* (minimizer),
the minimum hash of its shorter phrases, which determines the only shard that can contain it.
Adjacent windows usually share an anchor; such a run of windows is a *segment*.

1. Split all documents into segments, and drop those whose anchor appears in no other document.
2. Deduplicate the remaining segments so that copies cause no skew, and shard them by anchor.
3. In each shard, compile the repeated passages into an automaton and scan the segments with it.
4. Join the matches back to every occurrence of their segment, and remove them from the texts.

Joins on anchors are salted, since one passage may appear in any fraction of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod

from plotscout.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    parent_indices,
    ranges,
    run_offsets,
)
from plotscout.llm.documents import select_docs_with_id
from plotscout.llm.text import PhraseHasher, Words, slice_batches, split
from plotscout.operators.frames import summarize
from plotscout.operators.skew import find_hot_keys_from_counts, salted
from plotscout.runtime import scratch_table

# `version` distinguishes rows that share an id but have different texts.
_DOCUMENT_KEYS = ["doc_id", "version"]
_SEGMENT_KEYS = ["anchor", "digest"]
_SEGMENTS_SCHEMA = (
    "doc_id long, version int, start int, size int, anchor long, digest long"
)
_SEGMENT_TEXTS_SCHEMA = (
    "anchor long, digest long, first_doc long, last_doc long, text binary"
)
_MATCHES_SCHEMA = "anchor long, digest long, offset int, length int, origin long"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long"

# Skewed anchors are detected on 1 in 64 digests. They affect partitioning, never the result.
_SKEW_SAMPLING_FACTOR = 64
_MAX_SKEWED_ANCHORS = 1_000_000


class _WindowSizes(NamedTuple):
    window: int
    phrase: int


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_stretches: int = 1500
) -> DataFrame:
    """Removes every run of `window` words that also appears in a document with a smaller id.

    Words are compared exactly, and windows are matched against the original input. Repeats within
    one document are kept, as are texts shorter than a window. Null text is treated as empty. Rows
    with a null id are dropped. Rows that share an id each produce an output row and are not
    deduplicated against each other. Other columns are ignored.

    Args:
        shard_stretches: Approximate number of distinct segments per shard and automaton.

    Returns:
        `doc_id`, `n_words`, `n_removed`, and `text` without the removed words and their
        trailing whitespace.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    sizes = _WindowSizes(window, phrase=max(window // 3, 1))
    texts = select_docs_with_id(docs).withColumn("version", F.hash("text"))
    segments = _build_segments(texts, sizes, shard_stretches)
    shared_anchors = _find_shared_anchors(segments)
    with_salt = partial(
        salted,
        hot=find_hot_keys_from_counts(shared_anchors, ["anchor"]),
        keys=["anchor"],
    )
    occurrences = scratch_table(
        with_salt(segments, is_left=True).join(
            with_salt(shared_anchors, is_left=False), ["anchor", "salt"], "left_semi"
        )
    )
    distinct_segments = scratch_table(
        summarize(
            occurrences,
            _SEGMENT_KEYS,
            "min(struct(doc_id, version, start, size)) AS first",
            "max(doc_id) AS last_doc",
        ).select(*_SEGMENT_KEYS, "first.*", "last_doc")
    )
    num_shards = distinct_segments.count() // shard_stretches + 1
    spans_to_extract = summarize(
        distinct_segments,
        _DOCUMENT_KEYS,
        "collect_list(struct(start, size, anchor, digest, last_doc)) AS spans",
    )
    matches = (
        texts.join(spans_to_extract, _DOCUMENT_KEYS)
        .dropDuplicates(_DOCUMENT_KEYS)
        .mapInArrow(_extract_segment_texts, _SEGMENT_TEXTS_SCHEMA)
        .groupBy(pmod("anchor", lit(num_shards)))
        .applyInArrow(lambda shard: _locate_passages(shard, window), _MATCHES_SCHEMA)
    )
    matched_occurrences = occurrences.join(
        with_salt(matches, is_left=False), [*_SEGMENT_KEYS, "salt"]
    )
    spans_to_remove = summarize(
        matched_occurrences.where("origin < doc_id"),
        _DOCUMENT_KEYS,
        "collect_set(struct(start + offset AS start, length AS size)) AS spans",
    )
    return texts.join(spans_to_remove, _DOCUMENT_KEYS, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _build_segments(
    texts: DataFrame, sizes: _WindowSizes, max_variants: int
) -> DataFrame:
    """Returns one row per segment occurrence.

    An anchor is skewed if it appears in more than `max_variants` distinct segments, as happens with
    boilerplate. Its windows then use their own hashes as anchors, spreading them over all shards.
    """

    def segment_texts(crowded: np.ndarray) -> DataFrame:
        anchors_broadcast = texts.sparkSession.sparkContext.broadcast(np.sort(crowded))
        return texts.mapInArrow(
            partial(_extract_segments, sizes=sizes, crowded=anchors_broadcast),
            _SEGMENTS_SCHEMA,
        )

    sampling_factor = min(_SKEW_SAMPLING_FACTOR, max_variants)
    sampled = segment_texts(np.empty(0, np.int64)).where(
        col("digest") % sampling_factor == 0
    )
    skewed_anchors = (
        summarize(
            sampled,
            ["anchor"],
            f"count(DISTINCT digest) * {sampling_factor} AS variants",
        )
        .where(col("variants") > max_variants)
        .orderBy(desc("variants"), "anchor")
        .limit(_MAX_SKEWED_ANCHORS)
    )
    return scratch_table(segment_texts(skewed_anchors.toArrow()["anchor"].to_numpy()))


def _find_shared_anchors(segments: DataFrame) -> DataFrame:
    """Returns each `anchor` that appears in multiple documents, with its segment `count`."""
    anchors = summarize(
        segments,
        ["anchor"],
        "count(*) AS count",
        "min(doc_id) < max(doc_id) AS is_shared",
    )
    return scratch_table(anchors.where("is_shared").drop("is_shared"))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(
    batches: Iterator[pa.RecordBatch], sizes: _WindowSizes, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    phrases_per_window = sizes.window - sizes.phrase + 1
    for batch in slice_batches(batches):
        words = split(batch["text"])
        hasher = PhraseHasher(words.hashes())
        windows, counts = words.windows(sizes.window)
        row_indices = parent_indices(counts)
        phrase_hashes = hasher(
            np.arange(len(words.starts) - sizes.phrase + 1), sizes.phrase
        )
        anchors = _sliding_minimum(phrase_hashes, phrases_per_window)[windows]

        run_bounds = np.union1d(run_offsets(anchors), run_offsets(row_indices))
        run_anchors = anchors[run_bounds[:-1]]
        run_sizes = np.diff(run_bounds)
        search_skewed = partial(np.searchsorted, crowded.value, run_anchors)
        is_skewed = np.repeat(search_skewed("left") < search_skewed("right"), run_sizes)
        anchors[is_skewed] = hasher(windows[is_skewed], sizes.window)
        # Periodic text can keep the same anchor indefinitely, so also cap the length of each run.
        first_windows = np.flatnonzero(
            is_skewed | (ranges(0, run_sizes) % phrases_per_window == 0)
        )
        segment_sizes = np.diff(first_windows, append=len(windows)) + sizes.window - 1
        yield pa.record_batch(
            {
                name: batch[name].take(row_indices[first_windows])
                for name in _DOCUMENT_KEYS
            }
            | {
                "start": (
                    windows[first_windows] - words.bounds[row_indices[first_windows]]
                ).astype(np.int32),
                "size": segment_sizes.astype(np.int32),
                "anchor": anchors[first_windows],
                "digest": hasher(windows[first_windows], segment_sizes),
            }
        )


def _span_word_ranges(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Returns the row index and the half-open word range of each of the batch's `spans`."""
    row_indices = parent_indices(batch["spans"].value_lengths().fill_null(0).to_numpy())
    spans = batch["spans"].flatten()
    starts = words.bounds[row_indices] + spans.field("start").to_numpy()
    return row_indices, starts, starts + spans.field("size").to_numpy()


def _extract_segment_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, spans = split(batch["text"]), batch["spans"].flatten()
        row_indices, starts, stops = _span_word_ranges(batch, words)
        byte_ranges = zip(words.starts[starts].tolist(), words.ends[stops - 1].tolist())
        yield pa.record_batch(
            {
                "anchor": spans.field("anchor"),
                "digest": spans.field("digest"),
                "first_doc": batch["doc_id"].take(row_indices),
                "last_doc": spans.field("last_doc"),
                "text": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.binary()
                ),
            }
        )


def _reduce_by_group(
    reduce: np.ufunc, groups: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Returns the minimum or maximum of each value's group. Group ids are zero-based."""
    result = np.empty(groups.max(initial=0) + 1, values.dtype)
    result[groups] = values
    reduce.at(result, groups, values)
    return result[groups]


def _find_repeated_passages(
    shard: pa.Table, words: Words, window: int
) -> list[tuple[int, int]]:
    """Returns the word range of one occurrence of each passage found in multiple documents.

    A passage is a maximal run of windows that always occur together, so every occurrence of
    a window lies within a complete occurrence of its passage.
    """
    windows, counts = words.windows(window)
    row_indices = parent_indices(counts)
    _, window_ids = np.unique(
        PhraseHasher(words.hashes())(windows, window), return_inverse=True
    )
    group_min = partial(_reduce_by_group, np.minimum, window_ids)
    group_max = partial(_reduce_by_group, np.maximum, window_ids)
    is_repeated = group_min(shard["first_doc"].to_numpy()[row_indices]) < group_max(
        shard["last_doc"].to_numpy()[row_indices]
    )
    prev_ids = np.where(
        np.diff(row_indices, prepend=-1) == 0, np.roll(window_ids, 1), -1
    )
    next_ids = np.where(
        np.diff(row_indices, append=-1) == 0, np.roll(window_ids, -1), -1
    )
    prev_varies = group_min(prev_ids) != group_max(prev_ids)
    next_varies = group_min(next_ids) != group_max(next_ids)
    first_windows = np.flatnonzero(
        (prev_ids < 0) | prev_varies | np.roll(next_varies, 1)
    )
    stops = (
        windows[first_windows]
        + np.diff(first_windows, append=len(windows))
        + window
        - 1
    )
    _, selected = np.unique(window_ids[first_windows], return_index=True)
    selected = selected[is_repeated[first_windows[selected]]]
    return list(
        zip(windows[first_windows[selected]].tolist(), stops[selected].tolist())
    )


def _locate_passages(shard: pa.Table, window: int) -> pa.Table:
    """Returns the passage matches in a shard's segments, with the earliest document as `origin`."""
    words = split(shard["text"])
    passages = _find_repeated_passages(shard, words, window)
    symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
    sequence = tuple(symbols.tolist())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_id, (start, stop) in enumerate(passages):
        automaton.add_word(sequence[start:stop], passage_id)
    automaton.make_automaton()

    # Terminate each segment with the sentinel 0 so that matches cannot cross segment boundaries.
    stream = tuple(np.insert(symbols, words.bounds[1:], 0).tolist())
    stream_bounds = words.bounds + np.arange(len(words.bounds))
    matches = list(automaton.iter(stream)) if passages else []
    match_ends, passage_ids = np.array(matches, np.int64).reshape(-1, 2).T
    row_indices = np.searchsorted(stream_bounds, match_ends, "right") - 1
    length = np.array([stop - start for start, stop in passages], np.int32)[passage_ids]
    origin = _reduce_by_group(
        np.minimum, passage_ids, shard["first_doc"].to_numpy()[row_indices]
    )
    offset = (match_ends + 1 - length - stream_bounds[row_indices]).astype(np.int32)
    return pa.table(
        {name: shard[name].take(row_indices) for name in _SEGMENT_KEYS}
        | {"offset": offset, "length": length, "origin": origin}
    ).filter(origin < shard["last_doc"].to_numpy()[row_indices])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split(batch["text"])
        _, starts, stops = _span_word_ranges(batch, words)
        bincount = partial(np.bincount, minlength=len(words.starts) + 1)
        removed_words = np.flatnonzero(np.cumsum(bincount(starts) - bincount(stops)))
        row_indices = parent_indices(words.counts)[removed_words]

        data, text_bounds = flatten_bytes(batch["text"])
        byte_ends = np.minimum(
            np.append(words.starts, len(data))[removed_words + 1],
            text_bounds[row_indices + 1],
        )
        removed_offsets = ranges(
            words.starts[removed_words], byte_ends - words.starts[removed_words]
        )
        remaining_bytes = np.delete(np.frombuffer(data, np.uint8), removed_offsets)
        texts = to_binary_array(
            remaining_bytes, text_bounds - np.searchsorted(removed_offsets, text_bounds)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": texts.view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.bincount(row_indices, minlength=len(batch)),
            }
        )
