"""Samples the documents most similar to a target corpus, using importance resampling.

A document's weight is its log-likelihood ratio under two bag-of-hashed-n-grams models, one for the
target and one for the corpus (Xie et al., "Data selection for language models via importance
resampling", 2023). With Gumbel noise added, the top k are a weighted sample without replacement.

Corpora contain many duplicate lines, so texts are split on newlines, and each distinct line is
featurized once and weighted by its count. The few n-grams that cross a line break are added per
document. Words are defined by `ALPHANUMERIC_BYTE_TABLE`, with A to Z lowercased. Each text is
tokenized in full, which takes about twenty times its size in task memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, posexplode

from plotscout.functions.sql import quoted
from plotscout.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    parent_indices,
)
from plotscout.llm.checksums import ngram_checksums
from plotscout.llm.documents import (
    broadcast_if_small,
    select_docs_with_id,
    materialize_with_row_ids,
)
from plotscout.llm.text import (
    ALPHANUMERIC_BYTE_TABLE,
    Words,
    iter_row_slices,
    slice_batches,
    split,
)
from plotscout.operators.frames import stack, summarize
from plotscout.operators.ordering import with_running_aggregates
from plotscout.operators.skew import find_hot_keys_from_counts, salted
from plotscout.runtime import with_shuffle_cleanup, scratch_table

# Weights and noise are fixed-point integers (thousandths), so their sums are order-independent.
LOG_RATIO_SCALE = 1000
# One count per bucket is collected and one log ratio per bucket is broadcast: 32 MB at most.
MAX_BUCKETS = 1 << 22


class NgramHasher(NamedTuple):
    """Hashes all n-grams of up to `longest` words into `buckets` buckets using CRC-32."""

    longest: int = 3
    buckets: int = 10_000

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")

    def pack(self, words: Words, mask: np.ndarray) -> pa.Array:
        """Packs each text's bucket ids as bytes. `mask` selects n-grams by start word and size."""
        buckets = np.zeros(mask.shape, self.dtype)
        for column, checksums in zip(
            buckets.T, ngram_checksums(words.strings(), self.longest)
        ):
            column[: len(checksums)] = checksums % self.buckets
        bounds = sizes_to_offsets(mask.sum(axis=1))[words.bounds]
        return to_binary_array(buckets[mask], bounds * self.dtype.itemsize)

    def unpack(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(features)
        return np.frombuffer(data, self.dtype), bounds // self.dtype.itemsize


class SegmentedCorpus(NamedTuple):
    """A corpus split into lines and materialized as two tables.

    `lines` has each distinct line's `digest`, its `count` and its `features`. `outlines` has each
    document's `serial`, `doc_id` and `n_words`, its lines' `digests`, and the `features` that cross
    its line breaks. Features are packed bucket ids.
    """

    lines: DataFrame
    outlines: DataFrame
    hashing: NgramHasher

    @classmethod
    def of(
        cls, docs: DataFrame, hashing: NgramHasher = NgramHasher()
    ) -> SegmentedCorpus:
        """Builds both tables. Lines are pre-aggregated map-side, so frequent ones cause no skew."""
        if hashing.longest < 1 or not 0 < hashing.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need a word, and from 1 to {MAX_BUCKETS} buckets"
            )
        texts = select_docs_with_id(docs)
        all_lines = texts.select(explode(F.split("text", "\n")).alias("text"))
        line_counts = all_lines.groupBy("text").count()
        with with_shuffle_cleanup(docs.sparkSession):
            schema = "digest binary, count long, features binary"
            lines = scratch_table(
                line_counts.mapInArrow(partial(_featurize_lines, hashing), schema)
            )
        schema = "doc_id long, n_words long, digests array<binary>, features binary"
        outlines = materialize_with_row_ids(
            texts.mapInArrow(partial(_build_outlines, hashing), schema)
        )
        return cls(lines, outlines, hashing)

    def bucket_counts(self) -> np.ndarray:
        """Returns the feature count of each bucket over the whole corpus."""
        cross_line_features = self.outlines.selectExpr("features", "1L AS count")
        all_features = self.lines.select("features", "count").union(cross_line_features)
        partial_counts = all_features.mapInArrow(
            partial(_count_buckets, self.hashing), "bucket long, n long"
        )
        totals = summarize(partial_counts, ["bucket"], "sum(n) AS n").toArrow()
        counts = np.zeros(self.hashing.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts

    def weigh(self, log_ratios: np.ndarray) -> DataFrame:
        """Returns each document's `serial`, `doc_id`, `n_words`, `n_features` and `weight`."""
        hashing = self.hashing
        ratios_broadcast = self.lines.sparkSession.sparkContext.broadcast(log_ratios)

        @arrow_udf("long")
        def sum_log_ratios(features: pa.Array) -> pa.Array:
            chunks = (
                hashing.unpack(features[row_slice])
                for row_slice in iter_row_slices(features)
            )
            sums = [
                np.diff(sizes_to_offsets(ratios_broadcast.value[buckets])[bounds])
                for buckets, bounds in chunks
            ]
            return pa.array(np.concatenate(sums))

        num_features = expr(f"length(features) DIV {hashing.dtype.itemsize}")
        metric_cols = num_features.alias("n_features"), sum_log_ratios(
            "features"
        ).alias("weight")
        occurrences = self.outlines.select(
            "serial", posexplode("digests").alias("place", "digest")
        )
        hot_keys = find_hot_keys_from_counts(self.lines, ["digest"])
        line_weights = salted(
            self.lines.select("digest", *metric_cols),
            hot_keys,
            ["digest"],
            is_left=False,
        )
        weighted_occurrences = salted(
            occurrences, hot_keys, ["digest"], is_left=True
        ).join(line_weights, ["digest", "salt"])
        return summarize(
            stack(
                [
                    weighted_occurrences,
                    self.outlines.select("serial", "doc_id", "n_words", *metric_cols),
                ]
            ),
            ["serial"],
            *(f"max({name}) AS {name}" for name in ("doc_id", "n_words")),
            *(f"sum({name}) AS {name}" for name in ("n_features", "weight")),
        )


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Returns each bucket's log ratio of target to corpus probability, with add-one smoothing.

    The log ratios are multiplied by `LOG_RATIO_SCALE` and floored.
    """
    numerator = (target_counts + 1.0) * float(corpus_counts.sum() + len(corpus_counts))
    denominator = (corpus_counts + 1.0) * float(
        target_counts.sum() + len(target_counts)
    )
    return np.floor(LOG_RATIO_SCALE * np.log(numerator / denominator)).astype(np.int64)


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    least_words: int = 20,
    seed: int = 42,
    hashing: NgramHasher = NgramHasher(),
) -> DataFrame:
    """Scores every document against the target's `text` and samples the fraction `share`.

    The sample size is `share` of the documents with at least `least_words` words, rounded down.
    The noise is derived from the SHA-256 of `seed` and `doc_id`, so the sample is reproducible.
    Ties go to the smaller id.

    A null or empty text has no features and a weight of 0. Rows with a null id are dropped.
    Duplicate rows are counted in both tables, and each corpus row produces an output row. An empty
    target has a uniform distribution, and an empty corpus returns no rows. Other columns are
    ignored.

    Returns:
        `doc_id`, `n_features`, `weight`, `score` and `rank` for every row. `rank` starts at 1 for
        the sampled documents and is null for the others.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"Cannot draw a share of {share}")
    corpus = SegmentedCorpus.of(docs, hashing)
    target_corpus = SegmentedCorpus.of(
        target.selectExpr("0 AS doc_id", "text"), hashing
    )
    weighted = corpus.weigh(
        bucket_log_ratios(corpus.bucket_counts(), target_corpus.bucket_counts())
    )
    uniform = f"(bigint(conv(left(sha2('{seed:d}:' || doc_id, 256), 8), 16, 10)) + 0.5D) / {2**32}D"
    score = expr(f"weight + floor(-{LOG_RATIO_SCALE}D * ln(-ln({uniform})))")
    scored = scratch_table(weighted.withColumn("score", score))

    is_eligible = col("n_words") >= least_words
    sample_size = int(Fraction(str(share)) * scored.where(is_eligible).count())
    sort_keys = ["-score", "doc_id", "serial"]
    aggregates = {"better": ("sum", "1")}
    ranked = with_running_aggregates(
        scored.where(is_eligible), sort_keys, before=aggregates
    ).fillna(0, "better")
    return stack([ranked, scored.where(~is_eligible)]).selectExpr(
        "doc_id",
        "n_features",
        "weight",
        "score",
        f"if(better < {sample_size}, better + 1, NULL) AS rank",
    )


def sample_documents(docs: DataFrame, target: DataFrame, **options: Any) -> DataFrame:
    """Returns the documents that `importance_resample` selects with `options`, with all columns.

    Rows that share an id are all kept if any of them is sampled. An empty corpus returns no rows.
    """
    sampled = importance_resample(docs, target, **options).where("rank IS NOT NULL")
    ids = scratch_table(sampled.select("doc_id"))
    sampled_docs = docs.join(
        broadcast_if_small(ids, ids.count()), "doc_id", "left_semi"
    )
    return sampled_docs.select(*map(quoted, docs.columns))


def _ngram_end_groups(group_ids: np.ndarray, longest: int) -> np.ndarray:
    """Returns the group of each n-gram's last word, by start word and size; -1 if out of bounds."""
    padded = np.append(group_ids, np.full(longest, -1))
    return np.lib.stride_tricks.sliding_window_view(padded, longest)[: len(group_ids)]


def _hash_lines(lines: pa.Array) -> pa.Array:
    """Returns the SHA-256 digest of each line, truncated to 128 bits."""
    line_bytes = lines.cast(pa.binary()).to_pylist()
    return pa.array(
        [hashlib.sha256(line).digest()[:16] for line in line_bytes], pa.binary()
    )


def _featurize_lines(
    hashing: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split(batch["text"], ALPHANUMERIC_BYTE_TABLE, lower=True)
        line_ids = parent_indices(words.counts)
        features = hashing.pack(
            words, _ngram_end_groups(line_ids, hashing.longest) == line_ids[:, None]
        )
        yield pa.record_batch(
            {
                "digest": _hash_lines(batch["text"]),
                "count": batch["count"],
                "features": features,
            }
        )


def _build_outlines(
    hashing: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split(batch["text"], ALPHANUMERIC_BYTE_TABLE, lower=True)
        lines = pc.split_pattern(batch["text"], "\n")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "digests": to_list_array(_hash_lines(lines.flatten()), lines.offsets),
                "features": _cross_line_features(words, hashing),
            }
        )


def _cross_line_features(words: Words, hashing: NgramHasher) -> pa.Array:
    """Packs each text's n-grams that cross a line break. Only words near a break are hashed."""
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    context_size = hashing.longest - 1
    num_words = len(words.starts)
    line_starts = np.unique(np.searchsorted(words.starts, newline_offsets))
    word_indices = np.unique(line_starts[:, None] + range(-context_size, context_size))
    word_indices = word_indices[
        (word_indices >= 0) & (word_indices < num_words)
    ].astype(np.int64)
    text_ids = np.searchsorted(words.bounds, word_indices, "right")
    line_ids = np.searchsorted(newline_offsets, words.starts[word_indices])
    is_ngram = _ngram_end_groups(word_indices, hashing.longest) == word_indices[
        :, None
    ] + range(hashing.longest)
    is_ngram &= _ngram_end_groups(text_ids, hashing.longest) == text_ids[:, None]
    boundary_words = Words(
        words.data,
        words.starts[word_indices],
        words.ends[word_indices],
        word_indices.searchsorted(words.bounds),
    )
    return hashing.pack(
        boundary_words,
        is_ngram & (_ngram_end_groups(line_ids, hashing.longest) != line_ids[:, None]),
    )


def _count_buckets(
    hashing: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(hashing.buckets, np.int64)
    for batch in batches:
        for rows in (
            batch[row_slice] for row_slice in iter_row_slices(batch["features"])
        ):
            buckets, bounds = hashing.unpack(rows["features"])
            np.add.at(counts, buckets, rows["count"].to_numpy().repeat(np.diff(bounds)))
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})
