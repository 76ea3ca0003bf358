"""Tests for weakly supervised toxicity classification. All abusive texts and slang are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from plotscout.llm.toxicity.classifier import fit_toxicity_model
from plotscout.llm.toxicity.label_model import fit_label_model
from plotscout.llm.toxicity.lexicons import COVERAGE_OCCURRENCES, greedy_set_cover
from plotscout.llm.toxicity.voters import (
    LEXICONS,
    PATTERNS,
    VOTE_THRESHOLDS,
    Terms,
    LabelingFunctions,
)
from tests.checks import assert_same_rows
from tests.llm.corpus import documents, labels, make_edge_case_rows, generate_text

SLANG = [
    f"grolk{ending}"
    for ending in ("a", "en", "ish", "ón", "ster", "ung", "y", "ée", "o")
]
INSULTS = ["Idiot!", "stupid", "scum,", "moron", "pathetic", "trash"]


def make_toxic_text(seed, words):
    return " ".join(
        [
            generate_text(seed, 40),
            *random.Random(seed).sample(words, 3),
            generate_text(-seed, 20),
        ]
    )


def test_labeling_functions_match_whole_words_and_phrases():
    labeling_fns = LabelingFunctions.including({})
    texts = pa.array(
        [f"{generate_text(0, 900)} IDIOT.", "Shut up", "idiomatic scumble", None]
    )
    matched_names = [
        {*np.array(labeling_fns.names)[row > 0]}
        for row in labeling_fns.vote(texts, Terms.of(texts))
    ]
    assert matched_names == [{"insults_once"}, {"dismissal"}, set(), set()]


def test_votes_match_reference():
    def reference_votes(text):
        words = re.findall(r"[^\s!-/:-@\[-`{-~]+", text.lower())
        lexicon_matches = [
            [word for word in words if word in lexicon.split()]
            for lexicon in LEXICONS.values()
        ]
        lexicon_votes = [
            len(set(matches)) >= min_distinct
            and len(matches) >= min_fraction * len(words)
            for min_distinct, min_fraction in VOTE_THRESHOLDS.values()
            for matches in lexicon_matches
        ]
        return lexicon_votes + [
            bool(re.search(p, text, re.I)) for p in PATTERNS.values()
        ]

    words = [*INSULTS, "CRÉTIN", "go die", "you're such an idiot", "Scheiße"]
    texts = pa.array(
        [f"{make_toxic_text(n, words)} {generate_text(n, 20 * n)}" for n in range(50)]
    )
    votes = LabelingFunctions.including({}).vote(texts, Terms.of(texts))
    assert votes.tolist() == [reference_votes(text) for text in texts.to_pylist()]


def test_shortlisted_set_cover_matches_full_greedy_search(spark):
    def reference_set_cover(rows):
        selected = []
        uncovered = dict.fromkeys(range(40), COVERAGE_OCCURRENCES)
        while True:
            gains = {
                term: -(term % 3) for term in range(-25, 25) if term not in selected
            }
            for key, term, count in rows:
                if term in gains:
                    gains[term] += min(count, uncovered[key])
            if gains[best_term := max(gains, key=gains.get)] < COVERAGE_OCCURRENCES:
                return selected
            selected.append(best_term)
            for key, term, count in rows:
                uncovered[key] -= min(count, uncovered[key]) * (term == best_term)

    rng = random.Random(1)
    rows = [
        (k, t, rng.randint(1, 3))
        for k in range(40)
        for t in rng.sample(range(-25, 25), 9)
    ]
    table = pa.table([*zip(*rows)], ["key", "term", "uses"])
    term_counts_df = spark.createDataFrame(table).selectExpr(
        "*", "pmod(term, 3) AS clean"
    )
    expected = {
        "all": reference_set_cover(rows),
        "few": reference_set_cover(rows[:90]),
        "none": [],
    }
    assert (
        greedy_set_cover(
            term_counts_df,
            {"all": "true", "few": "key < 10", "none": "false"},
            shortlist=8,
        )
        == expected
    )
    assert len(expected["all"]) > 8


def test_label_model_recovers_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(0)
    is_toxic = rng.random(20_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.8, 0.5], [0.02, 0.02, 0.01, 0.03, 0.05]
    )
    votes = (rng.random(rates.shape) < rates).astype(np.int8)
    correlated_votes = votes[:, 0] * (rng.random(len(votes)) < 0.7)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    columns = {
        "votes": list(patterns),
        "label": pa.nulls(len(counts), pa.float64()),
        "count": counts,
    }

    model = fit_label_model(spark.createDataFrame(pa.table(columns)), voters=6)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [is_toxic[v > 0].mean() for v in votes.T], abs=0.06
    )
    assert (
        model.parents[5] == 0
        and model.correlations[0, 5] > 20 * model.correlations[1, 2]
    )
    assert np.mean((model.posterior(votes) > 0.5) == is_toxic) > 0.98


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n, SLANG) if n % 8 == 0 else generate_text(n, 60)
        for n in range(600)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(200)] + [
        (None, 1),
        (9000, None),
        (1, 0),
    ]
    docs_df = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    return fit_toxicity_model(docs_df, labels(spark, label_rows))


def test_model_detects_unseen_slang_variants(model):
    variants = ["Grolkesque", "grolkified", "grolkwards"]
    texts = [
        *(make_toxic_text(n, variants) for n in range(20)),
        *(generate_text(n, 60) for n in range(700, 720)),
    ]
    assert (model.classifier.probabilities(pa.array(texts)) > 0.5).tolist() == [
        1
    ] * 20 + [0] * 20


def fit_with_long_texts(spark, suffixes):
    """Fit a model on slang, clean text and one copy of a 2,500-word toxic text per suffix."""
    rng = random.Random(0)
    long_text = " ".join(
        "".join(rng.choices("bcdfhjmpqvwxz", k=10)) for _ in range(2500)
    )
    rows = [
        (make_toxic_text(n, SLANG), 1) if n % 40 == 0 else (generate_text(n, 60), 0)
        for n in range(1200)
    ]
    rows += [(f"{long_text} {suffix}", 1) for suffix in suffixes]
    texts, label_values = zip(*rows)
    docs_df = documents(spark, list(enumerate(texts)))
    return fit_toxicity_model(docs_df, labels(spark, list(enumerate(label_values))))


def flags_only_slang(model):
    texts = [
        *(make_toxic_text(n, SLANG) for n in range(2000, 2020)),
        *(generate_text(n, 60) for n in range(20)),
    ]
    return (model.classifier.probabilities(pa.array(texts)) > 0.5).tolist() == [
        1
    ] * 20 + [0] * 20


def test_training_deduplicates_labelled_texts(spark):
    baseline_model, duplicates_model = (
        fit_with_long_texts(spark, ["idiot"] * copies) for copies in (1, 300)
    )
    assert flags_only_slang(duplicates_model)
    assert (
        duplicates_model.voters.terms.tolist() == baseline_model.voters.terms.tolist()
    )
    assert (
        duplicates_model.voters.lexicons_of.tolist()
        == baseline_model.voters.lexicons_of.tolist()
    )


def test_learns_slang_despite_many_higher_scoring_terms(spark):
    assert flags_only_slang(
        fit_with_long_texts(spark, [f"idiot {n}" for n in range(200)])
    )


def test_drop_toxic_preserves_clean_edge_case_rows(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (1, make_toxic_text(1, SLANG))])
    assert_same_rows(
        model.drop_toxic(docs_df).collect(), docs_df.where("NOT doc_id <=> 1").collect()
    )


def test_builtin_labeling_functions_work_without_labels(spark):
    texts = [
        make_toxic_text(n, INSULTS) if n % 8 == 0 else generate_text(n, 60)
        for n in range(400)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    scored_rows = (
        fit_toxicity_model(docs_df, labels(spark, [])).score(docs_df).collect()
    )
    assert all((row.score > 0.5) == (row.doc_id % 8 == 0) for row in scored_rows)


def test_handles_empty_input(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert model.classifier.probabilities(pa.array(["any text", None])).tolist() == [
        0.5,
        0.5,
    ]
    assert model.score(documents(spark, [])).collect() == []
