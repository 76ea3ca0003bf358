"""Tests for repeated passage removal against a reference that indexes every word window."""

import random

import pytest

from plotscout.llm import repeated_passages
from plotscout.llm.documents import select_docs_with_id
from plotscout.llm.repeated_passages import remove_repeated_passages
from tests.checks import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
    split_words,
)


def reference_repeated_passages(rows, window):
    def get_windows(words):
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    tokenized_docs = sorted(
        (doc_id, split_words(text)) for doc_id, text in drop_null_ids(rows)
    )
    first_doc_ids = {
        passage: doc_id
        for doc_id, words in tokenized_docs[::-1]
        for passage in get_windows(words)
    }
    for doc_id, words in tokenized_docs:
        starts = [
            n
            for n, passage in enumerate(get_windows(words))
            if first_doc_ids[passage] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, [w for n, w in enumerate(words) if n not in removed], len(
            words
        ), len(removed)


def assert_matches_reference(spark, rows, window, **options):
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in result
    ]
    assert_same_rows(actual, reference_repeated_passages(rows, window))


def test_injected_duplicates_and_edge_cases_match_reference(spark):
    passage = generate_text(1, 120).split()
    rows = [
        (5, " ".join(passage)),
        (-3, f"{generate_text(2, 10)} {' '.join(passage[:49])} other"),
        (6, f"before {'\n'.join(passage[30:80])} after"),
        (7, " ".join([*passage[:60], "edit", *passage[61:]])),
        (8, " ".join(passage).upper()),
        (9, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
        (2**62, "la " * 55 + generate_text(9000, 30_000)),
    ]
    assert_matches_reference(spark, rows + make_edge_case_rows(), 50)


@pytest.mark.parametrize(("window", "shard_stretches"), [(1, 1500), (7, 1500), (9, 8)])
def test_handles_overlapping_passages_from_two_word_vocabulary(
    spark, window, shard_stretches
):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(60)]
    assert_matches_reference(spark, rows, window, shard_stretches=shard_stretches)


def test_shared_boilerplate_does_not_skew_anchor_keys(spark):
    texts = [
        f"{generate_text(n, 45, 10**6)} {generate_text(0, 40)} {generate_text(-n, 45, 10**7)}"
        for n in range(1, 400)
    ]
    docs_df = select_docs_with_id(
        documents(spark, list(enumerate(texts * 2)))
    ).selectExpr("*", "0 AS version")
    segments_df = repeated_passages._build_segments(
        docs_df, repeated_passages._WindowSizes(50, 16), 16
    )
    variant_counts_df = (
        segments_df.select("anchor", "digest").distinct().groupBy("anchor").count()
    )
    assert variant_counts_df.selectExpr("max(count)").first()[0] < 150


def test_detects_frequent_passage_across_all_salts(large_spark):
    rows = [
        (n, f"{generate_text(n, 20)} {generate_text(-1, 70) * (n % 3 == 0)} end{n}")
        for n in range(2, 300)
    ]
    assert_matches_reference(large_spark, rows, 50)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\ny a  b\tc\nz\n")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert sorted(result_df.collect()) == [(1, "a b c", 3, 0), (2, " x\n\ny z\n", 6, 3)]


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 50)
