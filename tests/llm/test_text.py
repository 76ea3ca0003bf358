"""Tests for vectorized text splitting, hashing and key packing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plotscout.llm import sharded
from plotscout.llm.text import PhraseHasher, iter_row_slices, split
from tests.llm.corpus import lower_ascii, split_words

TEXTS = st.lists(st.none() | st.text(" \t\n\x0b\x1c \x00aBÉ.", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_matches_regex_reference(texts):
    joined = split(pa.array(["skipped", *texts], pa.string())[1:], lower=True).joined()
    assert joined.to_pylist() == [
        " ".join(split_words(lower_ascii(t))).encode() for t in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", min_size=1, max_size=26), min_size=2, max_size=30))
def test_hashes_match_iff_phrases_match(words):
    words = words + words[:3]
    hasher = PhraseHasher(split(pa.array([" ".join(words)])).hashes())
    bigrams = list(zip(words, words[1:]))
    hashes = hasher(np.arange(len(words) - 1), 2)
    assert len(set(bigrams)) == len(set(hashes)) == len(set(zip(bigrams, hashes)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_slices_cover_each_row_exactly_once(texts, size):
    column = pa.array(texts, pa.string())
    assert [
        text for row_slice in iter_row_slices(column, size) for text in texts[row_slice]
    ] == texts


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))),
    st.data(),
)
def test_pack_unpack_round_trip(entries, data):
    keys = np.array(entries, np.int64).reshape(-1, 2).T
    bounds = np.array([0, data.draw(st.integers(0, len(entries))), len(entries)])
    assert np.array_equal(sharded.unpack_keys(sharded.pack(keys, bounds)), keys)
    assert np.array_equal(
        sharded.unpack_values(sharded.pack(keys / 7, bounds)), keys / 7
    )


def test_deduplicates_and_sorts_composite_keys_wider_than_64_bits():
    keys = np.random.default_rng(0).choice([0, 1, 2**40, 2**40 + 1], (3, 500))
    unique_keys, inverse_indices = sharded.distinct(keys)
    assert np.array_equal(unique_keys, np.unique(keys, axis=1))
    assert np.array_equal(unique_keys[:, inverse_indices], keys)
