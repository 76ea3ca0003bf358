"""Tests for the Katz backoff model against a textbook reference implementation."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest

from plotscout.llm.katz import KatzModel, ModelSummary
from plotscout.llm.sharded import FAN_OUT, RELAY_ENTRIES
from tests.checks import assert_same_rows
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.plain_model import group_by

END = " "
TRAINING_ROWS = [(n, generate_text(n, n % 40, 900)) for n in range(200)] + [
    (200, "only ever this " * 9)
]
EDGE_CASE_TRAINING_ROWS = [(None, None), (None, "No Id"), TRAINING_ROWS[7]]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        ngrams = (ngram for text in texts for ngram in self.grams(text))
        self.counts = Counter(ngram[i:] for ngram in ngrams for i in range(order))
        self.frequency = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.after = group_by(self.counts, lambda ngram: ngram[:-1])

    def grams(self, text):
        tokens = [END] * (self.order - 1) + split_words(lower_ascii(text)) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def kept(self, ngram):
        r = self.counts[ngram]
        n = [self.frequency[len(ngram), count] for count in range(7)]
        if r > 5:
            return r
        discount = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return r * discount if 0 < discount < 1 else r

    @cache
    def total(self, history):
        seen = self.after[history]
        return sum(map(self.counts.get, seen)) + all(
            self.kept(g) == self.counts[g] for g in seen
        )

    @cache
    def weight(self, history):
        seen = self.after[history]
        lower_order_mass = (
            sum(self.probability(ngram[1:]) for ngram in seen) if history else 0
        )
        return (1 - sum(map(self.probability, seen))) / (1 - lower_order_mass)

    def probability(self, ngram):
        if ngram in self.counts:
            return self.kept(ngram) / self.total(ngram[:-1])
        return self.weight(ngram[:-1]) * self.probability(ngram[1:]) if ngram else 1

    def score(self, text):
        ngrams = self.grams(text)
        unigrams = self.after[()]
        total = sum(map(self.counts.get, unigrams)) + 0.1 * (len(unigrams) + 1)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            sum(
                math.log10((self.counts[ngram[-1:]] + 0.1) / total) for ngram in ngrams
            ),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


@pytest.fixture(scope="module", params=[1, 2, 3])
def model(request, spark):
    training_df = documents(spark, TRAINING_ROWS + EDGE_CASE_TRAINING_ROWS)
    fitted = KatzModel.fit(training_df, request.param, shard_tokens=900)
    return KatzModel.load(spark, fitted.folder)


def test_scores_match_reference(spark, model):
    reference = ReferenceKatzModel(
        [text for _, text in TRAINING_ROWS + EDGE_CASE_TRAINING_ROWS], model.order
    )
    rows = [*TRAINING_ROWS[::9], (300, "ONLY ever that"), *make_edge_case_rows()]
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert all(0 < discounts[1] < 1 for discounts in model.summary.discounts[1:])
    assert_same_rows(model.score(documents(spark, rows)).collect(), expected, 1e-6)


def test_scores_match_reference_when_shards_exceed_fan_out(spark):
    session = spark.newSession()
    session.conf.set(FAN_OUT.name, 3)
    session.conf.set(RELAY_ENTRIES.name, 700)
    sharded_model = KatzModel.fit(documents(session, TRAINING_ROWS), shard_tokens=900)
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], 2)
    rows = [*TRAINING_ROWS, (300, generate_text(300, 900))]
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert sharded_model.summary.shards > 3
    assert_same_rows(
        sharded_model.score(documents(session, rows)).collect(), expected, 1e-6
    )


@pytest.mark.parametrize(
    "history", [(), ("w1",), (END, END), ("only", "ever"), ("new", "w2")]
)
def test_reference_probabilities_sum_to_one(history):
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3)
    words = [*reference.after[()], ("unknown",)]
    assert sum(
        reference.probability(history + word) for word in words
    ) == pytest.approx(1, abs=1e-12)


def test_looks_up_counts_for_frequent_and_rare_words():
    counts = np.array([0, 9, 2, 1])
    n_words = np.array([1, 5, 400_000, 600_000])
    summary = ModelSummary(counts, np.r_[0, n_words.cumsum()], (), 1)
    assert (
        summary.by_word(counts, np.arange(n_words.sum())) == np.repeat(counts, n_words)
    ).all()


def test_handles_empty_input(spark):
    model = KatzModel.fit(documents(spark, []))
    assert model.score(documents(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0, 0)
    ]
    assert model.score(documents(spark, [])).collect() == []
