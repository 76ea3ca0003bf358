"""Tests for sequence packing: each token placed exactly once, no gaps, and balanced cost."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plotscout.llm.packing import (
    assemble_sequences,
    attention_cost,
    balance,
    pack_documents,
)
from plotscout.llm.tokenizing import WordEncoder, cut_before_spaces, get_tokenizer_path
from tests.checks import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
)
from tests.plain_model import group_by

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = WordEncoder(TOKENIZER, {})
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "'s",
    "é",
    "7",
    "!",
    "<|endoftext|>",
]


def assert_contiguous(starts_and_lengths):
    starts, lengths = zip(*sorted(starts_and_lengths))
    assert (
        list(starts) == list(accumulate(lengths[:-1], initial=0)) and min(lengths) > 0
    )
    return sum(lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids = ENCODER.encode(cut_before_spaces(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [TOKENIZER.encode(text).ids for text in texts]


@given(st.lists(st.integers(1, 70), min_size=1), st.integers(1, 32))
def test_packs_each_token_once_into_fewest_sequences(lengths, capacity):
    chunks = list(balance(lengths, capacity, attention_cost))
    chunks_by_doc = group_by(chunks, lambda chunk: chunk.document)
    for doc_index, length in enumerate(lengths):
        assert (
            assert_contiguous((c.start, c.length) for c in chunks_by_doc[doc_index])
            == length
        )
    sequences = group_by(chunks, lambda chunk: chunk.sequence).values()
    assert all(
        assert_contiguous((c.offset, c.length) for c in seq) <= capacity
        for seq in sequences
    )
    assert len(sequences) == -(-sum(lengths) // capacity)


@given(st.lists(st.integers(1, 31), min_size=1))
def test_placement_matches_naive_greedy_reference(lengths):
    sequences = [[] for _ in range(-(-sum(lengths) // 32))]
    expected = []
    for doc_index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[doc_index]
        if candidates := [
            i for i, seq in enumerate(sequences) if sum(seq) + length <= 32
        ]:
            best = min(
                candidates, key=lambda i: sum(size + size**2 for size in sequences[i])
            )
            expected.append((doc_index, 0, length, best, sum(sequences[best])))
            sequences[best].append(length)
    assert (
        list(balance(lengths, 32, lambda size: size + size**2))[: len(expected)]
        == expected
    )


def test_assigns_documents_by_lowest_cost_not_free_capacity():
    assignments = {
        c.document: c.sequence for c in balance([8, 5, 4, 1], 10, lambda n: n * n)
    }
    assert assignments == {0: 0, 1: 1, 2: 1, 3: 1}


def test_balancing_has_lower_max_cost_than_concatenation():
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(5.5, 0.9)) + 1, 1500) for _ in range(3000)]
    sequences = group_by(
        balance(lengths, 2048, attention_cost), lambda chunk: chunk.sequence
    )
    balanced_costs = [
        sum(attention_cost(c.length) for c in seq) for seq in sequences.values()
    ]
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 2048))
    concat_costs = np.bincount(
        boundaries[:-1] // 2048, attention_cost(np.diff(boundaries))
    )[:-1]
    assert max(balanced_costs) < max(concat_costs)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sequences_contain_token_ids_of_every_document(spark, name):
    path = get_tokenizer_path(name)
    rows = [(n, generate_text(n, n * 3)) for n in range(80)] + list(
        dict(make_edge_case_rows()).items()
    )
    chunks_df = pack_documents(
        documents(spark, rows), path, 1, capacity=256, group_bytes=50_000
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df).collect()
    }
    chunks_by_doc = group_by(
        chunks_df.orderBy("start").collect(), lambda chunk: chunk.doc_id
    )
    ids_by_sequence = {
        seq_id: np.frombuffer(row.ids, "<u4") for seq_id, row in sequences.items()
    }
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in drop_null_ids(rows):
        doc_chunks = chunks_by_doc.pop(doc_id)
        ids = [
            ids_by_sequence[c.sequence_id][c.offset : c.offset + c.length]
            for c in doc_chunks
        ]
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.concatenate(ids).tolist() == expected
        assert {chunk.doc_tokens for chunk in doc_chunks} == {len(expected)}
    assert (
        not chunks_by_doc and max(sum(row.lengths) for row in sequences.values()) == 256
    )


def test_packing_duplicates_is_independent_of_order_and_partitioning(spark):
    rows = [(n % 10, generate_text(n % 15, 9)) for n in range(40)]
    first, second = (
        pack_documents(
            documents(spark, input_rows, n_partitions), TOKENIZER_PATH, 1, capacity=64
        ).collect()
        for input_rows, n_partitions in ((rows, 1), (rows[::-1], 4))
    )
    assert sum(chunk.start == 0 for chunk in first) == len(rows)
    assert_same_rows(first, second)


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH, 1).collect() == []
