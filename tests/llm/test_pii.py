"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
import time
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plotscout.llm.arrays import sigmoid
from plotscout.llm.pii.boosting import fit_platt_scaling, fit_trees
from plotscout.llm.pii.candidates import (
    PREFILTER_PATTERN,
    KINDS,
    find_high_confidence_spans,
    passes_luhn,
    generate_candidates,
)
from plotscout.llm.pii.detector import default_detector, fit_detector
from plotscout.llm.pii.examples import FORMATS, example, generate_synthetic_examples
from plotscout.llm.pii.features import (
    CUES,
    NON_PII_CUES,
    PASSWORD_CUES,
    extract_features,
    is_well_formed,
)
from tests.checks import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows

REDACTIONS = {
    "write to ana.p+x@mail.example.org.": "write to [EMAIL].",
    "or jo [at] example [dot] com, thanks": "or [EMAIL], thanks",
    "🙂 from 203.0.113.7 and 2001:db8::8a2e:370": "🙂 from [IP] and [IP]",
    "pay with 4111 1111 1111 1111 today": "pay with [CARD] today",
    "call (415) 555-0132 or +44 20 7946 0958": "call [PHONE] or [PHONE]",
    "both +1 (202) 555-0143 4111111111111111 run together": "both [PHONE] [CARD] run together",
    "SSN 219-09-9999, IBAN DE89370400440532013000": "SSN [SSN], IBAN [IBAN]",
    'token = "9f86d081884c7d659a2feaa0c55ad015"': 'token = "[SECRET]"',
    "tel. 612 345 678 or mobile 98765 43210": "tel. [PHONE] or mobile [PHONE]",
    "password: correcthorsebattery": "password: [SECRET]",
    "email jo at example.com": "email [EMAIL]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "on 2021-03-14 at 12:30:45, from 1998-2004",
    "ISBN 978-3-161-48410-0 costs 1.250.000 in all",
    "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b of 300.999.1.20",
]
PATTERN_FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1.",
    "255.",
    "256",
    "٣",
    "a@b.c",
    "4" + "1" * 15,
]


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def luhn_checksum(value):
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19 and not luhn_checksum(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_span_features(text, span):
    """Compute the expected feature vector for a single span."""

    def get_boundary_features(context):
        first, second = context[:1], context[1:2]
        continues_token = (
            not first.isspace() and first not in "=\"'" and second.isalnum()
        )
        return first.isalnum(), continues_token, context[:4].lstrip(" ()")[:1].isdigit()

    kind, start, end = span
    before = text[:start][-32:]
    value = text[start:end]
    after = text[end:]
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    sizes = [len(group) for group in groups] or [0]
    context_words = set(re.findall("[a-zß-öø-ɏ]+", before.lower())[-3:])
    format_checks = dict(
        card=passes_luhn(digits), phone=sizes[-3:] == [3, 3, 4], ssn=sizes == [3, 2, 4]
    )
    date_pattern = (
        r"(?a)(19|20)\d\d[./-][01]\d[./-][0-3]\d|\b\d\d[./-]\d\d[./-](19|20)\d\d\b"
    )
    return [
        *(kind == k for k in KINDS),
        *(len(value), len(digits), len(set(value))),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isupper, str.islower)
        ),
        *map(value.count, " .-/:@[+"),
        *(
            value.count("(") - value.count(")"),
            "(+".find(value[0]),
            int(digits[:1] or -1),
        ),
        *(
            len(groups),
            sizes[0],
            sizes[len(sizes) // 2],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        format_checks[kind] if kind in format_checks else is_well_formed(kind, value),
        bool(re.search(date_pattern, value)),
        bool(re.fullmatch(r"(?a)((1[5-9]|20)\d\d\D{0,3})+", value)),
        *get_boundary_features(before[::-1]),
        *get_boundary_features(after),
        before.rstrip("\"' ").endswith(("=", ":")),
        *(
            bool(context_words & set(cues.split()))
            for cues in (CUES[kind], NON_PII_CUES, PASSWORD_CUES)
        ),
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from(PATTERN_FRAGMENTS), min_size=4, max_size=30).map("".join)
)
def test_high_confidence_spans_match_reference(text):
    assert find_high_confidence_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "a.", "+1(", "a-", "f:", "a at ", "key="]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_high_confidence_spans(unit * 100_000), generate_candidates(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_boosted_trees_learn_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] < 0.6), 0.8, 0.1)
    labels = rng.random(8000) < true_probs
    margins = fit_trees(features[:4000], labels[:4000], trees=8, depth=2).margins(
        features[4000:]
    )
    predicted_probs = sigmoid(
        np.polyval(fit_platt_scaling(margins, labels[4000:]), margins)
    )
    assert np.abs(predicted_probs - true_probs[4000:]).mean() < 0.04


def test_precision_and_recall_on_held_out_examples(detector):
    texts, gold_spans = zip(*(example(Random(f"held out {n}")) for n in range(1500)))
    expected = {(row, *span) for row, spans in enumerate(gold_spans) for span in spans}
    detections = [
        (row, span) for row, spans in enumerate(detector.find(texts)) for span in spans
    ]
    model_spans = {(row, *span[:3]) for row, span in detections if not span.certain}
    assert len(expected & {(row, *span[:3]) for row, span in detections}) > 0.9 * len(
        expected
    )
    assert len(expected & model_spans) > 0.97 * len(model_spans)


@settings(deadline=None, max_examples=200)
@given(st.randoms(use_true_random=True), st.integers(1, 9))
def test_batch_features_match_per_span_reference(rng, n_examples):
    texts = [example(rng)[0] for _ in range(n_examples)]
    texts += [
        "".join(rng.choices([*PATTERN_FRAGMENTS, *FRAGMENTS, "🙂", "\0"], k=25))
        for _ in texts[1:]
    ]
    for batch in (texts, ["jo at example.com"]):
        if candidates := [
            (text, span) for text in batch for span in generate_candidates(text)
        ]:
            assert extract_features(candidates).tolist() == [
                reference_span_features(*candidate) for candidate in candidates
            ]


def test_detector_generalizes_to_held_out_formats(spark):
    train_formats = dict(FORMATS)
    held_out_formats = {}
    for kind, formats in FORMATS.items():
        if len(variants := formats.split("|")) > 2:
            held_out_formats[kind] = "|".join(variants[2::3])
            train_formats[kind] = "|".join(
                fmt for fmt in variants if fmt not in variants[2::3]
            )
    texts, gold_spans = zip(
        *(example(Random(n), held_out_formats, free_form=0) for n in range(1500))
    )
    predicted_spans = fit_detector(
        generate_synthetic_examples(spark, 5000, formats=train_formats)
    ).find(texts)
    is_covered = [
        any(
            detection.start <= span.start and span.end <= detection.end
            for detection in detections
        )
        for expected, detections in zip(gold_spans, predicted_spans)
        for span in expected
    ]
    assert np.mean(is_covered) > 0.85


def test_redacts_only_pii(spark, detector):
    edge_case_rows = [
        (doc_id, text and re.sub("[0-9]", "o", text))
        for doc_id, text in make_edge_case_rows()
    ]
    non_pii_rows = [*enumerate(NON_PII_TEXTS, 100), *edge_case_rows]
    docs_df, expected_df = (
        documents(spark, [*enumerate(texts), *non_pii_rows])
        for texts in zip(*REDACTIONS.items())
    )
    assert_same_rows(detector.redact(docs_df).collect(), expected_df.collect())


def test_spans_use_code_point_offsets_in_long_documents(spark, detector):
    rows = [(1, "é🙂 " * 400_000 + "10.0.0.1 a@b.co"), (None, None)]
    actual = (
        detector.annotate(documents(spark, rows))
        .orderBy("doc_id")
        .select("spans")
        .collect()
    )
    expected_spans = [
        ("email", 1_200_009, 1_200_015, True),
        ("ip", 1_200_000, 1_200_008, True),
    ]
    assert actual == [([],), (expected_spans,)]


def test_handles_empty_input(spark, detector):
    assert detector.redact(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="Too few"):
        fit_detector(generate_synthetic_examples(spark, 0))


# Fragments of every format the candidate generators recognize, excluding ASCII digits and "@".
FRAGMENTS = [
    " at ",
    "[AT]",
    " (dot) ",
    " dot ",
    ".",
    ":",
    "::",
    "=",
    " ",
    "'",
    "-",
    "\n",
    "é",
    "٣",
]
FRAGMENTS += [
    "beef",
    "f",
    "jo",
    "PassWord",
    "ſecret",
    "\N{KELVIN SIGN}ey",
    "pwd",
    "correcthorse",
]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 2**32))
def test_prefilter_does_not_change_detections(detector, seed):
    rng = Random(seed)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(500)]
    texts.append("host dead:beef:cafe:babe:face:feed:abba:acdc ok")
    prefilter_mask = pc.match_substring_regex(
        pa.array(texts), PREFILTER_PATTERN
    ).to_pylist()
    assert not any(
        generate_candidates(text)
        for text, matched in zip(texts, prefilter_mask)
        if not matched
    )
    detections = [spans for _, spans in detector._scan(pa.array(texts))]
    assert detections == detector.find(texts) and detections[-1][0].kind == "ip"


def test_model_spans_match_greedy_reference_selection(detector):
    for text in [*REDACTIONS, *NON_PII_TEXTS, " ".join(REDACTIONS)]:
        high_confidence_positions = {
            pos for span in find_high_confidence_spans(text) for pos in range(*span[1:])
        }
        probs = {
            s: detector.chances(np.array([reference_span_features(text, s)]))[0]
            for s in generate_candidates(text)
        }
        expected, covered_positions = set(), set()
        for span in sorted(probs, key=lambda s: (-probs[s], s.start - s.end, s.start)):
            positions = set(range(span.start, span.end))
            if (
                probs[span] >= detector.thresholds[span.kind]
                and positions - high_confidence_positions
            ):
                if not positions & covered_positions:
                    expected.add(span)
                    covered_positions |= positions
        assert {
            detection[:3]
            for detection in detector.find([text])[0]
            if not detection.certain
        } == expected
