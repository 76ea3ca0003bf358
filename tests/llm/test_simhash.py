"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from plotscout.llm.simhash import (
    embed_fingerprints,
    choose_grid_blocks,
    find_near_duplicates,
    find_spanning_edges,
)
from tests.checks import assert_same_rows
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
    split_words,
)


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_similar_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def test_fingerprints_and_components_match_reference(spark):
    words, rows = generate_text(1, 900).split(), []
    for n in range(40):
        words[n * 20] = "Edit"
        rows.append((100 - n, " ".join(words)))
    rows += [(1, "a tie of two"), (2, "A  TIE of\ntwo"), *make_edge_case_rows()]
    doc_fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in drop_null_ids(rows)
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_similar_pairs(fingerprints, 3)
    )
    expected = [
        (
            n,
            fp,
            min(m for m, other_fp in doc_fingerprints if other_fp in components[fp]),
        )
        for n, fp in doc_fingerprints
    ]

    result = find_near_duplicates(documents(spark, rows)).collect()
    assert max(map(len, components.values())) > 5
    assert_same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in result], expected
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits", "grid_blocks", "tile_rows"),
    [(3, 2, 3, 40), (5, 8, 1, 1000)],
)
def test_spanning_edges_are_sparse_and_connect_all_similar_pairs(
    spark, distance, segment_bits, grid_blocks, tile_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(100)] + [2**64 - 1] * 100
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(distance + 2)))
        for centre in centres * 4
    }
    signed_fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed_fingerprints})
    )
    result = find_spanning_edges(
        fingerprints_df, distance, segment_bits, grid_blocks, tile_rows
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in result]
    assert len(edges) < len(fingerprints)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_similar_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 16, 32])
def test_embedded_hamming_distance_equals_manhattan_distance_of_segment_counts(bits):
    a, b = np.random.default_rng(bits).integers(0, 2**64, (2, 500), np.uint64)
    manhattan = sum(
        abs(np.bitwise_count(a & mask).astype(int) - np.bitwise_count(b & mask))
        for mask in (2**bits - 1 << shift for shift in range(0, 64, bits))
    )
    assert np.array_equal(
        np.bitwise_count(embed_fingerprints(a, bits) ^ embed_fingerprints(b, bits)),
        manhattan,
    )
    assert (manhattan <= np.bitwise_count(a ^ b)).all()


def test_grid_scales_to_bound_expected_cell_size():
    for count in (10**3, 10**7, 10**9, 10**10, 10**11):
        num_blocks = choose_grid_blocks(count, max_distance=3, segment_bits=2)
        assert count * (3 / 8) ** (32 * num_blocks / (num_blocks + 3)) < 100


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
