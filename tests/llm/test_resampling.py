"""Tests for importance resampling against a reference that hashes every feature. All texts are synthetic."""

import hashlib
import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plotscout.llm.checksums import ngram_checksums
from plotscout.llm.resampling import (
    NgramHasher,
    SegmentedCorpus,
    sample_documents,
    importance_resample,
)
from tests.checks import assert_same_rows
from tests.llm.corpus import (
    split_alphanumeric_words,
    documents,
    make_edge_case_rows,
    generate_text,
)

FOOTER = "All rights\nreserved, by\r\nNobody"
TARGET_TEXTS = [
    generate_text(1, 200, vocabulary=40),
    "a\nb\n\nc d",
    None,
    "",
    "a\nb\n\nc d",
]
ROWS = [
    *(
        (
            n,
            f"{generate_text(n, 12 + n % 9, 40 + n)}\n{generate_text(n % 3, 4)}\n{FOOTER}",
        )
        for n in range(120)
    ),
    *((200 + n, generate_text(7, 30, vocabulary=40)) for n in range(40)),
    (300, "a\nb\n\n?!\nc\nd e\n" * 9),
    (301, "\n\nonly\n"),
    (-302, "same line\n" * 70),
    *make_edge_case_rows(),
]


def reference_hash_buckets(text, hasher):
    words = split_alphanumeric_words(text)
    sizes = range(1, hasher.longest + 1)
    ngrams = (
        words[start : start + n] for n in sizes for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % hasher.buckets for ngram in ngrams]


def reference_resample(rows, target_texts, percent, hasher=NgramHasher()):
    rows = [
        (doc_id, text, reference_hash_buckets(text, hasher))
        for doc_id, text in rows
        if doc_id is not None
    ]
    source_counts = Counter(bucket for *_, buckets in rows for bucket in buckets)
    target_counts = Counter(
        bucket
        for text in target_texts
        for bucket in reference_hash_buckets(text, hasher)
    )
    source_total, target_total = (
        counts.total() + hasher.buckets for counts in (source_counts, target_counts)
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    result, eligible = [], []
    for doc_id, text, buckets in rows:
        weight = sum(map(log_ratios.get, buckets))
        uniform = (
            int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        result.append([doc_id, len(buckets), weight, score, None])
        eligible += result[-1:] * (len(split_alphanumeric_words(text)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return result


@settings(deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=300), max_size=12))
def test_ngram_checksums_match_crc32_of_joined_words(words):
    for size, actual in enumerate(ngram_checksums(pa.array(words, pa.binary()), 4), 1):
        ngrams = (words[start : start + size] for start in range(len(words) - size + 1))
        assert actual.tolist() == [zlib.crc32(b" ".join(ngram)) for ngram in ngrams]


def test_resampling_matches_reference(either_spark):
    docs_df = documents(either_spark, ROWS)
    target_df = documents(either_spark, [(None, t) for t in TARGET_TEXTS])
    result_df = importance_resample(docs_df, target_df, share=0.29)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_same_rows(result_df.collect(), reference_resample(ROWS, TARGET_TEXTS, 29))


def test_sampling_preserves_text_and_schema(spark):
    docs_df = documents(spark, ROWS)
    target_df = documents(spark, list(enumerate(TARGET_TEXTS)))
    expected_ids = {
        doc_id
        for doc_id, *_, rank in reference_resample(ROWS, TARGET_TEXTS, 29)
        if rank
    }
    sampled_df = sample_documents(docs_df, target_df, share=0.29)
    assert expected_ids and sampled_df.dtypes == docs_df.dtypes
    assert_same_rows(
        sampled_df.collect(),
        [row for row in docs_df.collect() if row.doc_id in expected_ids],
    )


@pytest.mark.parametrize("hashing", [NgramHasher(1, 7), NgramHasher(5, 100_000)])
def test_line_deduplication_preserves_bucket_counts(spark, hashing):
    rows = [row for row in ROWS if row[0] is not None]
    corpus = SegmentedCorpus.of(documents(spark, rows), hashing)
    line_counts = Counter(line for _, text in rows for line in (text or "").split("\n"))
    assert sorted(row["count"] for row in corpus.lines.collect()) == sorted(
        line_counts.values()
    )
    expected = Counter(
        bucket for _, text in rows for bucket in reference_hash_buckets(text, hashing)
    )
    assert +Counter(dict(enumerate(corpus.bucket_counts()))) == expected


def test_breaks_ties_by_lowest_id_with_empty_target(spark):
    rows = [(n, generate_text(1, 20)) for n in range(400)]
    expected = reference_resample(rows, [], 100)
    assert len({score for *_, score, _ in expected}) < len(rows)
    result_df = importance_resample(
        documents(spark, rows), documents(spark, []), share=1
    )
    assert_same_rows(result_df.collect(), expected)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        importance_resample(documents(spark, []), documents(spark, ROWS[:2])).collect()
        == []
    )


def test_counts_20_mb_document_without_truncation(spark):
    text = ("averyveryverylongword " * 1000 + "\n") * 1000 + "last"
    counts = SegmentedCorpus.of(documents(spark, [(1, text)])).bucket_counts()
    assert counts.sum() == 3 * 10**6 and counts[zlib.crc32(b"last") % 10_000] == 1
