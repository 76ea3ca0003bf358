"""A Katz backoff language model whose tables, including the vocabulary, stay partitioned.

    P(w | h) = d(c) c / Z(h)      if the n-gram h w was seen c > 0 times
             = a(h) P(w | h')     otherwise, where h' is h without its first word

d is the Good-Turing discount, and the backoff weight a(h) redistributes exactly the leftover mass
to unseen words. Z(h) is the count of h, plus one if discounting would leave no mass over. The
leftover unigram mass is the probability of an unknown word. (Katz, "Estimation of probabilities
from sparse data for the language model component of a speech recognizer", 1987.)

Words are lowercased (ASCII only) and identified by a 64-bit hash. A single boundary token ends
each text and serves as the history of its first word. Word ids are assigned by descending count,
so a word's count can be derived from its id and one short list: N tokens have fewer than
sqrt(2 N) distinct counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from plotscout.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    mix64,
    ranges,
    run_offsets,
)
from plotscout.llm.documents import select_id_and_text
from plotscout.llm.sharded import (
    ENTRIES_SCHEMA,
    Lookup,
    Route,
    Rows,
    map_blocks,
    pack,
    sum_by_key,
    unpack_keys,
    unpack_values,
)
from plotscout.llm.text import slice_batches, split
from plotscout.operators.frames import summarize
from plotscout.runtime import (
    new_temp_path,
    with_shuffle_cleanup,
    scratch_table,
    session_setting,
    temporary_folder,
)

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Pseudocount for additive smoothing of the unigram baseline.
BASELINE_PRIOR = 0.1

_BLOCK_BYTES = 6 << 20
_TOKENS_PER_PARTITION = 1 << 20
# Number of most frequent words looked up by direct indexing instead of binary search.
_LISTED_WORDS = 1 << 18
_BOUNDARY_HASH = 0
_TEXT_BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, size long, tokens array<binary>"
)
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, baseline double, log10_probability double"
# Multi-megabyte rows need small row groups and do not benefit from dictionary encoding.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_store = partial(scratch_table, **_LARGE_ROW_WRITE_OPTIONS)


def good_turing_discounts(counts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Return the Katz discount for each count from 0 to `MAX_DISCOUNTED_COUNT` + 1.

    `frequencies` holds the number of n-grams with each of `counts`. A count is not discounted if
    the frequencies are too irregular to give an estimate between 0 and 1.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    is_rare = counts <= cutoff
    mass = np.bincount(counts[is_rare], (counts * frequencies)[is_rare], cutoff + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = mass[cutoff] / mass[1]
        estimates = (mass[2:] / mass[1:-1] - correction) / (1 - correction)
    return np.r_[1.0, np.where((estimates > 0) & (estimates < 1), estimates, 1.0), 1.0]


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts.astype(np.int64), mode="clip")


class ModelSummary(NamedTuple):
    """Compact model metadata that is serialized with every task."""

    counts: (
        np.ndarray
    )  # 0 for the unknown word, then the distinct word counts, descending
    first_ids: np.ndarray  # the first id with each count, then the total number of ids
    discounts: tuple[
        np.ndarray, ...
    ]  # one array per n-gram order, starting with unigrams
    shards: int

    @property
    def tokens(self) -> int:
        return int(self.counts @ np.diff(self.first_ids))

    def by_word(self, values: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Look up each word id's entry in `values`, an array aligned with `counts`."""
        lookup_table = np.repeat(
            values, np.diff(np.minimum(self.first_ids, _LISTED_WORDS))
        )
        result = lookup_table.take(ids, mode="clip")
        rare = np.flatnonzero(ids >= _LISTED_WORDS)
        result[rare] = values[np.searchsorted(self.first_ids, ids[rare], "right") - 1]
        return result

    def route_grams(self, ngrams: np.ndarray) -> np.ndarray:
        """Shard n-grams by history, salting frequent histories by last word to reduce skew."""
        salt_buckets = 1 + self.counts // (self.tokens // (16 * self.shards) + 1)
        salt = (mix64(ngrams[-1]) >> 1).view(np.int64) % self.by_word(
            salt_buckets, ngrams[-2]
        )
        return (_hash_to_shard(ngrams[:-1], self.shards) + salt) % self.shards

    def probability(
        self, words: np.ndarray, found: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        """Compute P(word | history) from the count and history's (Z, a) at each order above 1."""
        if not found:
            discounted = _apply_discounts(self.counts, self.discounts[0])
            leftover = (self.counts - discounted) @ np.diff(self.first_ids)
            pseudocount = float(leftover <= 0)
            return self.by_word(
                np.r_[leftover + pseudocount, discounted[1:]]
                / (self.tokens + pseudocount),
                words,
            )
        (counts,), (total, weight) = found[-2:]
        backoff_probs = np.where(total > 0, weight, 1) * self.probability(
            words, found[:-2]
        )
        discounted_counts = _apply_discounts(counts, self.discounts[len(found) // 2])
        return np.divide(discounted_counts, total, out=backoff_probs, where=counts > 0)


@dataclass(frozen=True)
class KatzModel:
    """A model stored in a folder: a `words` id table, plus `grams` and `histories` per order."""

    spark: SparkSession
    folder: str
    summary: ModelSummary

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        folder: str | None = None,
        shard_tokens: int = 1 << 20,
    ) -> KatzModel:
        """Fit a model on all n-grams in `text`, including duplicate rows, without pruning.

        With no rows, every word is unknown and has probability 1.

        Args:
            folder: A new folder to write the model to. Defaults to a scratch folder.
            shard_tokens: The number of training tokens per table shard.
        """
        if order < 1:
            raise ValueError("The order of a model is 1 at least")
        spark = docs.sparkSession
        folder = folder or new_temp_path(spark, "katz")
        with with_shuffle_cleanup(spark), temporary_folder(
            spark
        ) as scratch_dir, ExitStack() as stack:
            with temporary_folder(spark) as staging_dir:
                hashed_df, num_tokens = _build_hashed_blocks(
                    docs, f"{staging_dir}/blocks"
                )
                stack.enter_context(_scale_shuffle_partitions(spark, num_tokens))
                shards = num_tokens // shard_tokens + 1
                unigram_summary = _build_vocabulary(
                    hashed_df, num_tokens, shards, staging_dir, f"{folder}/words"
                )
                model = cls(spark, folder, unigram_summary)
                blocks_df = model._with_ids(hashed_df, num_tokens, scratch_dir)
            for _ in range(1, order):
                model = model._with_next_order(blocks_df)
        summary = pa.table(
            [[np.array(field).tolist()] for field in model.summary],
            ModelSummary._fields,
        )
        spark.createDataFrame(summary).write.parquet(f"{folder}/summary")
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        counts, first_ids, discounts, shards = spark.read.parquet(
            f"{folder}/summary"
        ).first()
        summary = ModelSummary(
            np.array(counts), np.array(first_ids), tuple(np.array(discounts)), shards
        )
        return cls(spark, folder, summary)

    @property
    def order(self) -> int:
        return len(self.summary.discounts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full `text` of every row, regardless of its id. Other columns are ignored.

        A null or empty text is scored as a single boundary token. All scores are finite.

        Returns:
            `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `log10_probability` and
            `baseline` (the log10 probability under unigram counts smoothed by `BASELINE_PRIOR`).
        """
        spark = self.spark
        with with_shuffle_cleanup(spark), temporary_folder(
            spark
        ) as scratch_dir, ExitStack() as stack:
            with temporary_folder(spark) as staging_dir:
                hashed_df, num_tokens = _build_hashed_blocks(docs, staging_dir)
                stack.enter_context(
                    _scale_shuffle_partitions(
                        spark, max(num_tokens, self.summary.tokens)
                    )
                )
                blocks_df = self._with_ids(hashed_df, num_tokens, scratch_dir)
            lookups = self._lookups(
                partial(_extract_ngrams, order=self.order), num_tokens
            )
            scores_df = map_blocks(
                blocks_df, partial(_score_block, self.summary), _SCORES_SCHEMA, lookups
            )
            return scratch_table(scores_df)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(ENTRIES_SCHEMA).parquet(f"{self.folder}/{name}")

    def _by_hash(self, num_entries: int) -> Route:
        return _hash_route(self.spark, self.summary.shards, num_entries)

    def _by_history(self, num_entries: int) -> Route:
        return Route.sized(
            self.spark, self.summary.route_grams, self.summary.shards, num_entries
        )

    def _with_ids(
        self, hashed_df: DataFrame, num_entries: int, folder: str
    ) -> DataFrame:
        """Encode each block's tokens as word ids, using 0 for unknown words."""

        def encode_block(block: pa.Table, ids: np.ndarray) -> pa.Table:
            tokens = ids[0].astype(np.int64)[unpack_keys(block["tokens"])]
            metadata = block.select(["block", "doc_ids", "lengths", "size"])
            return metadata.append_column("tokens", pack(tokens))

        route = self._by_hash(num_entries)
        id_lookup = Lookup(
            self._table("words"), 1, route, lambda row: unpack_keys(row["words"])
        )
        return _store(
            map_blocks(
                hashed_df,
                encode_block,
                f"block long, {_TEXT_BLOCK_SCHEMA}",
                [id_lookup],
            ),
            folder,
        )

    def _lookups(
        self, get_ngrams: Callable[[Rows], np.ndarray], num_entries: int
    ) -> list[Lookup]:
        """Build the lookups `ModelSummary.probability` needs to score each n-gram's last word."""

        def slice_ngrams(block: Rows, words: slice) -> np.ndarray:
            return get_ngrams(block)[words]

        lookups = []
        for n in range(2, self.order + 1):
            ngram_key, history_key = (
                partial(slice_ngrams, words=slice(-n, end)) for end in (None, -1)
            )
            lookups += [
                Lookup(
                    self._table(f"grams{n}"),
                    1,
                    self._by_history(num_entries),
                    ngram_key,
                ),
                Lookup(
                    self._table(f"histories{n}"),
                    2,
                    self._by_hash(num_entries),
                    history_key,
                ),
            ]
        return lookups

    def _with_next_order(self, blocks_df: DataFrame) -> KatzModel:
        n, lower_order = self.order + 1, self.summary

        def emit_ngram_counts(block: Rows) -> tuple[np.ndarray, np.ndarray]:
            ngrams = _extract_ngrams(block, n)
            return ngrams, np.ones((1, ngrams.shape[1]))

        ngrams_df = sum_by_key(
            blocks_df, emit_ngram_counts, self._by_history(lower_order.tokens)
        )
        ngrams_df = _store(ngrams_df, f"{self.folder}/grams{n}")
        discounts = good_turing_discounts(
            *_count_of_counts(_shard_histograms(ngrams_df))
        )

        def emit_history_stats(
            shard: Rows, *found: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            keys, (counts,) = unpack_keys(shard["keys"]), unpack_values(shard["values"])
            leftover = counts - _apply_discounts(counts, discounts)
            return keys[:-1], np.array(
                [counts, leftover, lower_order.probability(keys[-1], found)]
            )

        lookups = self._lookups(
            lambda shard: unpack_keys(shard["keys"]), lower_order.tokens
        )
        shards_df = ngrams_df.withColumnRenamed("shard", "block")
        histories_df = sum_by_key(
            shards_df,
            emit_history_stats,
            self._by_hash(lower_order.tokens),
            lookups,
            _normalise,
        )
        _store(histories_df, f"{self.folder}/histories{n}")
        return replace(
            self,
            summary=lower_order._replace(discounts=(*lower_order.discounts, discounts)),
        )


def _hash_to_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    hashes = np.zeros(keys.shape[1], np.uint64)
    for field in keys:
        hashes = mix64(hashes + field.view(np.uint64))
    return (hashes % shards).view(np.int64)


def _hash_route(spark: SparkSession, shards: int, num_entries: int) -> Route:
    return Route.sized(
        spark, partial(_hash_to_shard, shards=shards), shards, num_entries
    )


def _scale_shuffle_partitions(
    spark: SparkSession, num_tokens: int
) -> AbstractContextManager[None]:
    """Scale up shuffle partitions with the corpus to keep task size bounded."""
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        int(spark.conf.get(conf_key)), num_tokens // _TOKENS_PER_PARTITION
    )
    return session_setting(spark, conf_key, str(num_partitions))


def _normalise(sums: np.ndarray) -> np.ndarray:
    """Compute Z and a from a history's count, leftover count and lower-order mass of seen words."""
    total, leftover, lower_mass = sums
    pseudocount = leftover <= 0
    return np.array(
        [
            total + pseudocount,
            (leftover + pseudocount) / (total + pseudocount) / (1 - lower_mass),
        ]
    )


def _build_hashed_blocks(docs: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Tokenize texts into blocks, and return the blocks and the total token count.

    Blocks are dictionary-encoded: `words` holds the distinct word hashes and `tokens` indexes them.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BLOCK_BYTES):
            words = split(batch["text"], lower=True)
            hashes = np.insert(
                words.hashes().view(np.int64), words.bounds[1:], _BOUNDARY_HASH
            )
            encoded = pa.array(hashes).dictionary_encode()
            list_offsets = np.array([0, len(batch)])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(batch["doc_id"], list_offsets),
                    "lengths": to_list_array(words.counts + 1, list_offsets),
                    "size": [len(hashes)],
                    "tokens": pack(encoded.indices.to_numpy().astype(np.int64)[None]),
                    "words": pack(encoded.dictionary.to_numpy()[None]),
                }
            )

    blocks_df = select_id_and_text(docs).mapInArrow(
        tokenize, f"{_TEXT_BLOCK_SCHEMA}, words array<binary>"
    )
    blocks_df = _store(
        blocks_df.withColumn("block", monotonically_increasing_id()), folder
    )
    return blocks_df, blocks_df.select(F.sum("size")).first()[0] or 0


def _shard_histograms(counts_df: DataFrame) -> DataFrame:
    """Compute the `frequency` of each `count` within each shard of a count table."""

    def compute_histogram(shard: Rows) -> pa.Table:
        counts, frequencies = np.unique_counts(
            unpack_values(shard["values"]).astype(np.int64)
        )
        shard_ids = pa.repeat(shard["shard"][0], len(counts))
        return pa.table({"shard": shard_ids, "count": counts, "frequency": frequencies})

    return map_blocks(
        counts_df.drop("keys"),
        compute_histogram,
        "shard long, count long, frequency long",
    )


def _count_of_counts(histograms_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    totals = summarize(
        histograms_df, ["count"], "sum(frequency) AS frequency"
    ).toArrow()
    totals = totals.sort_by([("count", "descending")])
    return totals["count"].to_numpy(), totals["frequency"].to_numpy()


def _build_vocabulary(
    hashed_df: DataFrame, num_tokens: int, shards: int, scratch_dir: str, folder: str
) -> ModelSummary:
    """Write each word's id to `folder` and return the unigram model summary."""

    def count_words(block: Rows) -> tuple[np.ndarray, np.ndarray]:
        return (
            unpack_keys(block["words"]),
            np.bincount(unpack_keys(block["tokens"])[0])[None],
        )

    counts_df = sum_by_key(
        hashed_df, count_words, _hash_route(hashed_df.sparkSession, shards, num_tokens)
    )
    counts_df = _store(counts_df, f"{scratch_dir}/counts")
    histograms_df = _shard_histograms(counts_df)
    counts, frequencies = _count_of_counts(histograms_df)
    first_ids = 1 + sizes_to_offsets(frequencies)

    def assign_word_ids(shard: pa.Table, offsets: pa.Table) -> pa.Table:
        (word_counts,) = unpack_values(shard["values"])
        order = np.argsort(word_counts, kind="stable")
        ids = np.empty_like(word_counts)
        offsets = offsets.sort_by("count")
        base_ids = first_ids[np.searchsorted(-counts, -offsets["count"].to_numpy())]
        ids[order] = ranges(
            base_ids + offsets["words"].to_numpy(),
            np.diff(run_offsets(word_counts[order])),
        )
        return shard.drop_columns("values").append_column("values", pack(ids[None]))

    shard_offsets_df = histograms_df.selectExpr(
        "shard",
        "count",
        "sum(frequency) OVER (PARTITION BY count ORDER BY shard) - frequency AS words",
    )
    cogrouped = counts_df.groupBy("shard").cogroup(shard_offsets_df.groupBy("shard"))
    _store(cogrouped.applyInArrow(assign_word_ids, ENTRIES_SCHEMA), folder)
    discounts = good_turing_discounts(counts, frequencies)
    return ModelSummary(np.r_[0, counts], np.r_[0, first_ids], (discounts,), shards)


def _text_lengths(block: Rows) -> np.ndarray:
    return pc.list_flatten(block["lengths"]).to_numpy()


def _extract_ngrams(block: Rows, order: int) -> np.ndarray:
    """Return the n-gram ending at each token of a block."""
    (tokens,), positions = unpack_keys(block["tokens"]), ranges(0, _text_lengths(block))
    boundary = tokens[-1]
    return np.array(
        [
            np.where(positions < lag, boundary, np.roll(tokens, lag))
            for lag in range(order)
        ][::-1]
    )


def _score_block(summary: ModelSummary, block: Rows, *found: np.ndarray) -> pa.Table:
    (tokens,), lengths = unpack_keys(block["tokens"]), _text_lengths(block)
    sum_per_doc = partial(np.add.reduceat, indices=sizes_to_offsets(lengths)[:-1])
    smoothed_total = summary.tokens + BASELINE_PRIOR * summary.first_ids[-1]
    baseline_log_probs = np.log10((summary.counts + BASELINE_PRIOR) / smoothed_total)
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": lengths,
            "n_known": sum_per_doc(tokens > 0, dtype=np.int64),
            "baseline": sum_per_doc(summary.by_word(baseline_log_probs, tokens)),
            "log10_probability": sum_per_doc(
                np.log10(summary.probability(tokens, found))
            ),
        }
    )
