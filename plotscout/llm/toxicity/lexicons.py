"""Learn lexicons from labeled documents to cover languages and slang the built-in lists miss.

A term's *occurrences* (the `uses` column) count the distinct words matching it in each text.
Duplicate texts are counted once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    log,
    monotonically_increasing_id,
    when,
)

from plotscout.llm.text import slice_batches
from plotscout.llm.toxicity.voters import TERM_LENGTHS, Terms
from plotscout.operators.frames import summarize
from plotscout.operators.ordering import top_k
from plotscout.runtime import materialize, scratch_table, temporary_folder

# Thresholds for candidate terms: the minimum fraction of occurrences in toxic texts, and the
# minimum log-likelihood ratio against the base rate.
LEAST_TOXIC_SHARE, LEAST_EVIDENCE = 0.6, 12.0
# Occurrences needed to cover a toxic text. Also the minimum marginal gain for selecting a term.
COVERAGE_OCCURRENCES = 4

_NUM_BAGS = 4
_COUNT_BATCH_BYTES = 4 << 20
# Number of terms a task considers per pass. The rest are reevaluated in the next pass.
_SHORTLIST_SIZE = 128


def learn_lexicons(sample_df: DataFrame) -> dict[str, np.ndarray]:
    """Learn lexicons, as arrays of term hashes, from a bounded sample of `text` and `label`.

    Builds one lexicon per term length, plus several over all lengths from resampled documents.
    Each is a small set of terms that covers the toxic texts, which excludes rare words that merely
    co-occur with abusive ones. All qualifying terms are considered.
    """
    with temporary_folder(sample_df.sparkSession) as temp_dir:
        texts_df = _deduplicate_texts(sample_df, f"{temp_dir}/texts")
        candidates_df = scratch_table(
            _find_candidate_terms(texts_df), f"{temp_dir}/terms"
        )
        if candidates_df.isEmpty():
            return {}
        toxic_df = texts_df.where("is_toxic").selectExpr(
            "text", "xxhash64(text) AS key"
        )
        occurrences_df = toxic_df.mapInArrow(
            _count_terms_per_text, "key long, term long, uses long"
        )
        occurrences_df = scratch_table(
            occurrences_df.join(candidates_df, "term"), f"{temp_dir}/uses"
        )
        filters = {
            f"learned_length_{length}": f"length = {length}" for length in TERM_LENGTHS
        }
        filters["learned_any_length"] = "true"
        filters |= {
            f"learned_bag_{bag}": f"pmod(key, {_NUM_BAGS}) != {bag}"
            for bag in range(_NUM_BAGS)
        }
        return {
            name: np.array(terms, np.int64)
            for name, terms in greedy_set_cover(occurrences_df, filters).items()
        }


def _deduplicate_texts(sample_df: DataFrame, staging_dir: str) -> DataFrame:
    """Deduplicate on `text`, deriving `is_toxic` from the mean label. Only digests are shuffled."""
    staged_df = scratch_table(
        sample_df.withColumn("serial", monotonically_increasing_id()), staging_dir
    )
    digests_df = staged_df.selectExpr("sha2(text, 256) AS digest", "serial", "label")
    deduped_df = summarize(
        digests_df, ["digest"], "min(serial) AS serial", "avg(label) >= 0.5 AS is_toxic"
    )
    labels_df = broadcast(materialize(deduped_df.drop("digest")))
    return staged_df.join(labels_df, "serial").select("text", "is_toxic")


def _find_candidate_terms(texts_df: DataFrame) -> DataFrame:
    """Return the `term`, `length` and `clean` occurrence count of terms that indicate toxicity."""
    (base_rate,) = texts_df.selectExpr(
        "(count_if(is_toxic) + 1D) / (count(*) + 2)"
    ).first()
    counts_df = texts_df.mapInArrow(
        _count_term_occurrences, "term long, length int, toxic int, clean int"
    )
    totals_df = summarize(
        counts_df, ["term", "length"], "sum(toxic) AS toxic", "sum(clean) AS clean"
    )
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    clean_log_ratio = when(
        clean > 0, clean * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0.0)
    log_ratio = toxic * log(toxic_rate / base_rate) + clean_log_ratio
    meets_thresholds = (toxic_rate >= max(LEAST_TOXIC_SHARE, base_rate)) & (
        log_ratio >= LEAST_EVIDENCE
    )
    # A term's gain in `greedy_set_cover` is at most its toxic count minus its clean count.
    can_reach_min_gain = toxic - clean >= COVERAGE_OCCURRENCES
    return totals_df.where(meets_thresholds & can_reach_min_gain).select(
        "term", "length", "clean"
    )


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _COUNT_BATCH_BYTES):
        terms = Terms.of(batch["text"])
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[terms.texts]
        count_words = partial(np.bincount, minlength=terms.hashes.shape[1])
        word_counts = {
            "toxic": count_words(terms.words[is_toxic]),
            "clean": count_words(terms.words[~is_toxic]),
        }
        for hashes, length in zip(terms.hashes, TERM_LENGTHS):
            unique_terms, term_idx = np.unique_inverse(hashes)
            yield pa.record_batch(
                {
                    "term": unique_terms,
                    "length": np.full(len(unique_terms), length, np.int32),
                }
                | {
                    name: np.bincount(term_idx, counts).astype(np.int32)
                    for name, counts in word_counts.items()
                }
            )


def _count_terms_per_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = Terms.of(batch["text"])
        for hashes in terms.hashes:
            unique_terms, term_idx = np.unique_inverse(hashes)
            pairs, counts = np.unique_counts(terms.texts << 32 | term_idx[terms.words])
            keys = batch["key"].take(pairs >> 32)
            yield pa.record_batch(
                {"key": keys, "term": unique_terms[pairs & 0xFFFFFFFF], "uses": counts}
            )


def greedy_set_cover(
    occurrences_df: DataFrame,
    filters: Mapping[str, str],
    shortlist: int = _SHORTLIST_SIZE,
) -> dict[str, list[int]]:
    """Greedily select terms by marginal coverage of toxic texts minus occurrences in clean texts.

    Each pass aggregates all gains in Spark, then a task selects from the top-ranked terms. Gains
    never increase, so the task can continue until its best term falls below the shortlist cutoff.
    The result matches selecting one term at a time, with ties broken by the smaller hash. Only the
    selected terms are collected to the driver.

    Args:
        occurrences_df: The count (`uses`) of each `term` per toxic text `key`, and its `clean` count.
        filters: Maps each lexicon name to a SQL predicate that selects its training rows.
    """
    selected, pending, text_keys = (
        {name: [] for name in filters},
        list(filters),
        ["lexicon", "key"],
    )
    while pending:
        lexicon_exprs = ", ".join(
            f"if({filters[name]}, {name!r}, NULL)" for name in pending
        )
        exploded_df = occurrences_df.selectExpr(
            "*", f"explode(array({lexicon_exprs})) AS lexicon"
        ).dropna(subset="lexicon")
        selected_keys = [
            f"{name} {term}" for name in pending for term in selected[name]
        ]
        is_selected = concat_ws(" ", "lexicon", "term").isin(selected_keys)
        coverage_df = summarize(
            exploded_df.where(is_selected), text_keys, "sum(uses) AS explained"
        )
        remaining_df = (
            exploded_df.where(~is_selected)
            .join(coverage_df, text_keys, "left")
            .fillna(0, "explained")
        )
        remaining_df = remaining_df.selectExpr(
            "*", f"{COVERAGE_OCCURRENCES} - explained AS open"
        ).where("open > 0")
        gains_df = summarize(
            remaining_df,
            ["lexicon", "term"],
            "sum(least(uses, open)) - max(clean) AS gain",
        )
        gains_df = gains_df.where(f"gain >= {COVERAGE_OCCURRENCES}")
        top_terms_df = top_k(gains_df, shortlist, ["-gain", "term"], by=["lexicon"])
        results = (
            remaining_df.join(broadcast(top_terms_df), ["lexicon", "term"])
            .groupBy("lexicon")
            .applyInArrow(
                lambda table: _select_terms(table, shortlist),
                "lexicon string, terms array<long>, more boolean",
            )
            .collect()
        )
        for lexicon, terms, _ in results:
            selected[lexicon] += terms
        pending = [row.lexicon for row in results if row.more]
    return selected


def _select_terms(table: pa.Table, shortlist: int) -> pa.Table:
    """Select terms from one lexicon's shortlist and flag whether another pass is needed."""
    columns = ("key", "term", "uses", "clean", "open", "gain", "place")
    keys, hashes, counts, clean_counts, remaining, initial_gains, ranks = (
        table[name].to_numpy() for name in columns
    )
    terms, first_term_rows, term_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    _, first_text_rows, text_idx = np.unique(
        keys, return_index=True, return_inverse=True
    )
    uncovered = remaining[first_text_rows]
    selected = []
    last_idx = ranks.argmax()
    may_have_more = bool(ranks[last_idx] == shortlist)
    cutoff = (
        (-initial_gains[last_idx], hashes[last_idx])
        if may_have_more
        else (-COVERAGE_OCCURRENCES, terms[-1])
    )
    while True:
        coverage = np.minimum(counts, uncovered[text_idx])
        gains = np.bincount(term_idx, coverage) - clean_counts[first_term_rows]
        gains[selected] = 0
        if (-gains.max(), terms[best_idx := gains.argmax()]) > cutoff:
            return pa.table(
                {
                    "lexicon": table["lexicon"][:1],
                    "terms": [terms[selected]],
                    "more": [may_have_more],
                }
            )
        selected.append(best_idx)
        uncovered[text_idx[term_idx == best_idx]] -= coverage[term_idx == best_idx]
