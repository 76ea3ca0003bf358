"""Tests for vantage-point tree search against brute-force k-nearest neighbours."""

import math

import numpy as np
import pyarrow as pa
import pytest

from plotscout.llm import vp_search
from plotscout.llm.vp_search import IndexLayout, VectorIndex, find_nearest_neighbours
from tests.checks import assert_same_rows
from tests.llm.corpus import add_conflicting_columns

SMALL_LAYOUT = IndexLayout(shard_rows=250, block_rows=20, leaf_rows=4)


def vectors(spark, rows):
    ids, embeddings = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(embeddings, pa.list_(pa.float32()))]
    return add_conflicting_columns(
        spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    )


def brute_force_knn(rows, k):
    valid_rows = [
        (n, v)
        for n, v in rows
        if n is not None
        and v
        and any(v)
        and all(x is not None and math.isfinite(x) for x in v)
    ]
    for query_id, query in dict(row for row in valid_rows if row[0] % 20 == 0).items():
        candidates = [
            (n, v) for n, v in valid_rows if n != query_id and len(v) == len(query)
        ]
        scored_candidates = {(-np.dot(query, v), n) for n, v in candidates}
        for rank, (neg_score, vec_id) in enumerate(sorted(scored_candidates)[:k], 1):
            yield query_id, rank, vec_id, float(-neg_score)


def test_factor_one_is_exact_with_ties_varying_norms_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.integers(-9, 10, (600, 3)) * rng.choice([1, 2, 8], (600, 1))
    edge_cases = [
        None,
        [],
        [0, 0, 0],
        [1, None, 2],
        [math.nan, 1, 1],
        [math.inf, 1, 1],
        [1, 2],
        [3, 4],
    ]
    rows = [*enumerate([*random_vectors.tolist(), *[[70, 70, 1]] * 300], -100)]
    rows += [
        *zip(range(1000, 2000, 20), edge_cases),
        (None, [99, 99, 99]),
        *rows[595:605] * 9,
    ]
    vectors_df = vectors(spark, rows)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 7, layout=SMALL_LAYOUT
    )
    assert_same_rows(result_df.collect(), brute_force_knn(rows, 7), tolerance=0)


def test_larger_pruning_factor_reduces_recall(spark):
    vectors_df = vectors(
        spark, [*enumerate(np.random.default_rng(1).normal(size=(900, 16)).tolist())]
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    index = VectorIndex.build(vectors_df, 5, IndexLayout(leaf_rows=8))
    recall = index.measure_recall(queries_df, [1.0, 3.0, 12.0])
    assert recall[1.0] == 1 and recall[1.0] >= recall[3.0] > recall[12.0]
    assert 1 < index.tune_factor(queries_df) < 12


def test_builds_each_tree_once_and_prunes_distant_shards(spark, monkeypatch):
    def build_tree_spy(rows, *args):
        indexed_rows.add(len(rows))
        return build_tree(rows, *args)

    def search_tree_spy(tree, queries, k):
        candidate_pairs.add(len(queries) * len(tree.ids))
        return search_tree(tree, queries, k)

    build_tree = vp_search._plant
    search_tree = vp_search._answer
    indexed_rows, candidate_pairs = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    monkeypatch.setattr(vp_search, "_plant", build_tree_spy)
    monkeypatch.setattr(vp_search, "_answer", search_tree_spy)
    rng = np.random.default_rng(2)
    centres = np.linalg.qr(rng.normal(size=(16, 16))).Q[rng.integers(0, 16, 3000)]
    rows = [
        *enumerate(
            (centres + rng.normal(size=centres.shape) / 50).astype(np.float32).tolist()
        )
    ]
    vectors_df = vectors(spark, rows)
    layout = IndexLayout(shard_rows=200, block_rows=3, task_queries=8)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 5, layout=layout
    ).collect()
    assert_same_rows(result, brute_force_knn(rows, 5), tolerance=1e-12)
    assert indexed_rows.value == 3000 and candidate_pairs.value < 150 * 3000 / 5


def test_handles_empty_input(spark):
    empty_df = vectors(spark, [])
    index = VectorIndex.build(empty_df, 3)
    assert index.nearest(empty_df, index.tune_factor(empty_df)).collect() == []


def test_rejects_factor_below_one(spark):
    with pytest.raises(ValueError, match="factor"):
        find_nearest_neighbours(vectors(spark, []), vectors(spark, []), 3, factor=0.5)
