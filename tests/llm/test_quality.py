"""Tests for the FTRL optimizer and the quality classifier."""

import math

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from plotscout.llm.documents import sample_labelled_documents
from plotscout.llm.ftrl import NAMED_FEATURE_OFFSET, FtrlConfig, SparseMatrix, train
from plotscout.llm.quality import fit_quality_model
from tests.llm.corpus import documents, labels, make_edge_case_rows, generate_text


def test_ftrl_updates_match_published_algorithm():
    config = FtrlConfig(alpha=0.3, beta=1, l1=0.2, l2=0.1)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def reference_weight(i):
        if abs(z[i]) <= 0.2:
            return 0.0
        return -(z[i] - math.copysign(0.2, z[i])) / ((1 + math.sqrt(n[i])) / 0.3 + 0.1)

    for label in rng.integers(0, 2, 200):
        columns, values = rng.choice(6, 3, replace=False), rng.normal(size=3)
        config.update(state, columns, values, label)
        probability = 1 / (
            1 + math.exp(-sum(reference_weight(i) * x for i, x in zip(columns, values)))
        )
        for i, gradient in zip(columns, (probability - label) * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.3 * reference_weight(i)
            n[i] += gradient**2
    assert config.weights(*state) == pytest.approx(
        [reference_weight(i) for i in range(6)]
    )


@pytest.mark.parametrize("count", [12, 4500])
def test_training_matches_reference_across_dataset_sizes(spark, count):
    def count_digits(texts):
        return np.array(
            [[text.count(digit) for digit in "0123456789"] for text in texts]
        )

    def featurize(texts):
        return SparseMatrix.named(count_digits(texts.to_pylist()))

    config = FtrlConfig(rounds=2, passes=3, models=4)
    texts = sorted(map(str, range(count)))
    partitions = [
        [t for t in texts if xxh64_intdigest(t.encode(), 42) % 4 == n] for n in range(4)
    ]
    state = np.zeros((2, 11))
    for seed in range(2):
        states = []
        for partition in filter(None, partitions):
            states.append(state.copy())
            rng, features = (
                np.random.default_rng(seed),
                np.c_[count_digits(partition), np.ones(len(partition))],
            )
            for n in np.concatenate(
                [rng.permutation(len(partition)) for _ in range(3)]
            ):
                config.update(
                    states[-1], np.arange(11), features[n], "1" in partition[n]
                )
        state = np.mean(states, axis=0)

    train_df = spark.range(count).selectExpr(
        "string(id) AS text", "int(text LIKE '%1%') AS label"
    )
    weights = train(train_df, featurize, config).weights
    assert [*weights[NAMED_FEATURE_OFFSET:][:10], weights[-1]] == pytest.approx(
        config.weights(*state), abs=1e-4
    )


def make_word_order_texts(n):
    """Return a text whose quality label depends only on the order of two words."""
    return f"{generate_text(n, 12)} {'dog bites' if n % 2 else 'bites dog'} {generate_text(-n, 12)}"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [(n, make_word_order_texts(n)) for n in range(300)] + make_edge_case_rows(),
    )
    edge_case_labels = [
        (None, 1),
        (9000, 0),
        (9001, None),
        (9020, 0),
        (9020, 1),
        (123_456, 1),
    ]
    return fit_quality_model(
        docs_df, labels(spark, [(n, n % 2) for n in range(300)] + edge_case_labels)
    )


def test_model_learns_word_order(model):
    scores = model.probabilities(
        pa.array([make_word_order_texts(n) for n in range(1000, 1100)])
    )
    assert np.mean((scores > 0.5) == np.arange(100) % 2) > 0.95


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    scored_df = model.score(docs_df)
    rows = scored_df.collect()
    score_by_text = {row.text: row.score for row in rows}
    assert scored_df.columns == docs_df.columns and len(rows) == len(
        make_edge_case_rows()
    )
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and score_by_text[None] == score_by_text[""]
    )


def test_sample_respects_limit_and_ignores_unmatched_labels(spark):
    docs_df = documents(spark, [(n, "text") for n in range(30)])
    assert (
        sample_labelled_documents(
            docs_df, labels(spark, [(n, 1) for n in range(900)]), 20
        ).count()
        == 20
    )


def test_handles_empty_input(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert model.probabilities(pa.array(["any text", None])).tolist() == [0.5, 0.5]
    assert model.score(documents(spark, [])).collect() == []
