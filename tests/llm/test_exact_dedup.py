"""Tests for exact deduplication."""

from plotscout.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.checks import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
    split_words,
)
from tests.plain_model import group_by

START = generate_text(1, 40)
ROWS = [
    (1, "a b c"),
    (2, "a  b\nc"),  # Longest text in its duplicate group
    (3, "abc"),
    (4, "a\tb  c"),  # Ties on length but has a higher ID
    (5, "abd"),  # Same normalized length, different content
    (6, f"{START} x"),  # Same length and prefix as the next row
    (7, f"{START} y"),
    (8, "a bc"),
    *((n, "a third of all rows") for n in range(100, 112)),
    *make_edge_case_rows(),
]


def test_duplicate_groups_match_reference(either_spark):
    expected = []
    for group in group_by(
        drop_null_ids(ROWS), lambda row: "".join(split_words(row[1]))
    ).values():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0]))
        expected += [
            (row[0], group[0][0], len(group), i == 0) for i, row in enumerate(group)
        ]
    assert_same_rows(
        find_exact_duplicates(documents(either_spark, ROWS)).collect(), expected
    )


def test_removes_duplicates_and_preserves_schema(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    texts = ["".join(split_words(row.text)) for row in deduped_df.collect()]
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(texts) == sorted({"".join(split_words(text)) for _, text in ROWS})


def test_keeps_one_row_from_large_duplicate_group(large_spark):
    docs_df = documents(
        large_spark, [(7, "again")] * 500 + [(7, "again "), (8, "other")]
    )
    counts_df = (
        find_exact_duplicates(docs_df)
        .groupBy("doc_id", "keep_id", "group_size", "kept")
        .count()
    )
    expected = [(7, 7, 501, True, 1), (7, 7, 501, False, 500), (8, 8, 1, True, 1)]
    assert_same_rows(counts_df.collect(), expected)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
