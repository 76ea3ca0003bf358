"""Tests for benchmark decontamination against a brute-force scan. All text is synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plotscout.llm.decontamination import (
    IndexConfig,
    find_contamination,
    remove_contamination,
)
from plotscout.llm.fm_index import FmIndex, ProbedPhrases, WaveletTree, suffix_array
from tests.checks import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    split_alphanumeric_words,
    documents,
    make_edge_case_rows,
    generate_text,
)

LONG_TEXT = generate_text(1, 300)
BENCHMARK_ITEMS = [
    (10, LONG_TEXT),
    (9, " ".join(LONG_TEXT.split()[40:55])),
    (2, "What is ÉCOLE_2, exactly?"),
    (3, "la la la"),
    (4, generate_text(2, 12)),
    (4, generate_text(2, 12)),
    (4, generate_text(3, 10)),
    (None, "nobody's item"),
    (5, "école \xa0 日本語"),
    (6, None),
    (7, " ?! "),
    (8, "appears nowhere"),
]
ROWS = [
    (
        1,
        f"{generate_text(4, 30)}. {LONG_TEXT.upper()}!\n{generate_text(5, 9)} {generate_text(3, 10)}",
    ),
    (2, ",\n".join(LONG_TEXT.split()[42:52])),
    (3, " ".join(LONG_TEXT.split()[42:51])),
    (4, " ".join(LONG_TEXT.split()[51:60])),
    (
        5,
        "what is ÉCOLE 2 exactly; WHAT is école 2 exactly? Nobody's item, la la la la.",
    ),
    (6, f"¿{generate_text(2, 12)} {generate_text(3, 10)} and {generate_text(2, 12)}"),
    *((100 + n, f"w{n} {generate_text(2, 11)}") for n in range(60)),
    *make_edge_case_rows(),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_contamination(text, items, window):
    words = split_alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_alphanumeric_words(item_text)
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    stops = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        starts,
        stops,
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 3, 77, 256]), max_size=140), st.integers(1, 9)
)
def test_fm_index_matches_brute_force_scan(text, sample_every):
    symbols = np.array([*text, 0])
    assert suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda i: text[i:]
    )
    decoded, ranks = WaveletTree(symbols).access(np.arange(len(text)))
    assert decoded.tolist() == text
    assert ranks.tolist() == [text[:i].count(symbol) for i, symbol in enumerate(text)]

    index = FmIndex(symbols, sample_every)
    query = np.array(text[::-1][:20], np.int64)
    stops = np.arange(len(query)) + 1
    sizes = np.minimum(stops, stops % 5 + 1)
    for stop, size, *suffix_range in zip(
        stops, sizes, *index.search(query, stops, sizes)
    ):
        phrase = query[stop - size : stop].tolist()
        expected = [i for i in range(len(text)) if text[i : i + size] == phrase]
        assert sorted(index.locate(np.arange(*suffix_range))) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 2), max_size=80),
    st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2, 2, 3]), st.integers(0, 3)), max_size=50
    ),
    st.integers(1, 11),
)
def test_probe_filter_has_no_false_negatives(text, query_specs, window):
    query = [symbol if symbol in text else -1 for symbol, _ in query_specs]
    sizes = [
        min(window + extra // 3, len(query) - i)
        for i, (_, extra) in enumerate(query_specs)
    ]
    phrases = ProbedPhrases.of(np.arange(len(query)), np.array(sizes, np.int64))
    matches, low, high = phrases.search(
        FmIndex(np.array([*text, 0])), np.array(query, np.int64)
    )
    counts = {
        start: sum(
            text[i : i + size] == query[start : start + size] for i in range(len(text))
        )
        for start, size in enumerate(sizes)
    }
    assert dict(zip(matches, high - low)) == {
        start: n for start, n in counts.items() if n
    }


def test_probes_reduce_searches_for_unmatched_windows():
    class CountingIndex(FmIndex):
        searches = 0

        def search(self, symbols, stops, sizes):
            self.searches += len(stops)
            return super().search(symbols, stops, sizes)

    text, query = np.random.default_rng(2).integers(1, 50, (2, 6009))
    query[1000:1012] = text[70:82]
    index = CountingIndex(np.append(text, 0))
    matches, *_ = ProbedPhrases.of(np.arange(6000), np.full(6000, 10)).search(
        index, query
    )
    assert matches.tolist() == [1000, 1001, 1002] and index.searches < 6000 / 5


@pytest.mark.parametrize(
    ("window", "layout"),
    [
        (10, IndexConfig()),
        (10, IndexConfig(shard_bytes=300, block_bytes=1200, sample_every=3)),
        (2, IndexConfig()),
    ],
    ids=["one block", "many blocks and shards", "short windows"],
)
def test_find_contamination_matches_reference(spark, window, layout):
    docs_df = documents(spark, ROWS)
    result_df = find_contamination(docs_df, benchmark(spark), window, "spans", layout)
    assert result_df.columns == docs_df.columns
    fields = ("n_words", "n_hit", "items", "spans.first_word", "spans.stop_word")
    expected = [
        (doc_id, *reference_contamination(text, BENCHMARK_ITEMS, window))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        result_df.select("doc_id", *(f"spans.{field}" for field in fields)).collect(),
        expected,
    )


def test_removes_only_contaminated_words(spark):
    docs_df = documents(spark, ROWS)
    cleaned_df = remove_contamination(docs_df, benchmark(spark))
    assert cleaned_df.dtypes == docs_df.dtypes and "Exchange" not in get_physical_plan(
        cleaned_df
    )
    texts = [row.text for row in cleaned_df.collect()]
    assert texts[4] == "; WHAT is école 2 exactly? ."
    for (_, before), after in zip(ROWS, texts, strict=True):
        *_, starts, stops = reference_contamination(before, BENCHMARK_ITEMS, 10)
        words = split_alphanumeric_words(before)
        expected = [
            w for a, b in zip([0, *stops], [*starts, len(words)]) for w in words[a:b]
        ]
        assert split_alphanumeric_words(after) == expected and (
            after == before or starts
        )


def test_handles_empty_input(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    for rows, n_words in ((ROWS[1:2], 10), ([(1, None)], 0)):
        (row,) = find_contamination(
            documents(spark, rows), benchmark(spark, [])
        ).collect()
        assert row.contamination == (n_words, 0, [], [])


def test_finds_contamination_at_end_of_20mb_document(spark):
    filler = " ".join(
        map("word{:016d}".format, np.random.default_rng(1).integers(0, 9999, 10**6))
    )
    docs_df = documents(spark, [(1, f"{filler} {generate_text(3, 10)}")])
    (row,) = (
        find_contamination(docs_df, benchmark(spark))
        .select("contamination.*")
        .collect()
    )
    assert row[:3] == (10**6 + 10, 10, ["4"]) and row.spans[0].first_byte > 20_000_000
