"""Detects and redacts personally identifiable information (PII)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from plotscout.llm.arrays import sigmoid
from plotscout.llm.pii.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    fit_trees,
    find_threshold_for_precision,
)
from plotscout.llm.pii.candidates import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    find_high_confidence_spans,
    generate_candidates,
)
from plotscout.llm.pii.examples import generate_synthetic_examples
from plotscout.llm.pii.features import extract_features
from plotscout.llm.text import iter_row_slices

_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "certain": pa.bool_(),
        }
    )
)
_SPANS_PER_BATCH = 20_000


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool


class Detector(NamedTuple):
    """A boosted-tree PII detector with Platt scaling and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def annotate(self, docs: DataFrame, column: str = "spans") -> DataFrame:
        """Set `column` to the PII spans detected in each `text`, without a shuffle.

        Each span has a `kind`, `start` and `end` code point offsets, and a `certain` flag for
        high-confidence pattern matches. Spans are sorted in `KINDS` order, then by start. Null or
        empty text yields no spans. All rows and other columns are preserved.
        """

        @arrow_udf(_FINDINGS_TYPE)
        def detect_pii(texts: pa.Array) -> pa.Array:
            return pa.array(
                [findings for _, findings in self._scan(texts)], _FINDINGS_ARROW_TYPE
            )

        return docs.withColumn(column, detect_pii(col("text").cast("string")))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with a placeholder such as "[EMAIL]", merging overlaps.

        Null text stays null. All rows and other columns are preserved.
        """

        @arrow_udf("string")
        def redact_pii(texts: pa.Array) -> pa.Array:
            return pa.array(
                (_mask_text(*result) for result in self._scan(texts)), pa.string()
            )

        return docs.withColumn("text", redact_pii(col("text").cast("string")))

    def chances(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.calibration, self.trees.margins(features)))

    def find(self, texts: Sequence[str]) -> list[list[Finding]]:
        accepted = [[] for _ in texts]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in generate_candidates(text)
        )
        for batch in batched(candidates, _SPANS_PER_BATCH):
            probs = self.chances(
                extract_features([(texts[row], span) for row, span in batch])
            )
            for (row, span), prob in zip(batch, probs):
                if prob >= self.thresholds[span.kind]:
                    accepted[row].append((prob, span))
        return list(map(_resolve_overlaps, texts, accepted))

    def _scan(self, texts: pa.Array) -> Iterator[tuple[str | None, list[Finding]]]:
        for row_slice in iter_row_slices(texts):
            prefilter_mask = pc.match_substring_regex(
                texts[row_slice], PREFILTER_PATTERN
            ).fill_null(False)
            findings = iter(
                self.find(texts[row_slice].filter(prefilter_mask).to_pylist())
            )
            for text, was_scanned in zip(
                texts[row_slice].to_pylist(), prefilter_mask.to_pylist()
            ):
                yield text, next(findings) if was_scanned else []


def fit_detector(
    annotated_docs: DataFrame, precision: float = 0.98, sample_spans: int = 50_000
) -> Detector:
    """Train a detector on rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

    Null `spans` means no PII. A candidate is positive if it exactly matches a ground-truth span.
    At most `sample_spans` candidates are sampled by hash. Candidates from a quarter of the texts
    are held out to calibrate probabilities and tune each kind's threshold to reach `precision`.
    Raises ValueError if either split has no candidates, for example when the input is empty.
    """
    schema = "key long, place long, kind string, features array<double>, label boolean"
    keyed_docs = annotated_docs.selectExpr(
        "coalesce(text, '') AS text", "spans", "xxhash64(text) AS key"
    )
    candidates = keyed_docs.mapInArrow(_label_candidates, schema)
    sample = candidates.orderBy(xxhash64("key", "place")).limit(sample_spans).toArrow()
    is_held_out = sample["key"].to_numpy() % 4 == 0
    if is_held_out.all() or not is_held_out.any():
        raise ValueError("Too few annotated texts to train and calibrate a detector")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    labels, kinds = sample["label"].to_numpy(), sample["kind"].to_numpy()

    trees = fit_trees(features[~is_held_out], labels[~is_held_out])
    features, labels, kinds = (
        features[is_held_out],
        labels[is_held_out],
        kinds[is_held_out],
    )
    detector = Detector(trees, fit_platt_scaling(trees.margins(features), labels), {})
    probs = detector.chances(features)
    thresholds = {
        kind: find_threshold_for_precision(
            probs[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return detector._replace(thresholds=thresholds)


def default_detector(spark: SparkSession, n_examples: int = 5000) -> Detector:
    """Train a detector on synthetic examples. The result is deterministic."""
    return fit_detector(generate_synthetic_examples(spark, n_examples))


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for text, spans, key in zip(*(column.to_pylist() for column in batch.columns)):
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            }
            for index, span in enumerate(generate_candidates(text)):
                yield key, index, span.kind, (text, span), span in true_spans

    for rows in batched(
        chain.from_iterable(map(label_batch, batches)), _SPANS_PER_BATCH
    ):
        columns = dict(zip(["key", "place", "kind", "features", "label"], zip(*rows)))
        yield pa.record_batch(
            columns | {"features": extract_features(columns["features"]).tolist()}
        )


def _resolve_overlaps(text: str, accepted: list[tuple[float, Span]]) -> list[Finding]:
    """Combine high-confidence spans with accepted candidates, selected greedily by probability.

    A candidate is skipped if it overlaps one already selected or is fully covered by
    high-confidence spans. Ties go to the longer span, then the earlier one.
    """
    findings = [Finding(*span, True) for span in find_high_confidence_spans(text)]
    high_confidence_mask, selected_mask = np.zeros((2, len(text)), bool)
    for finding in findings:
        high_confidence_mask[finding.start : finding.end] = True
    ranked = sorted(
        (-prob, span.start - span.end, span.start, span) for prob, span in accepted
    )
    for *_, (kind, start, end) in ranked:
        if (
            not selected_mask[start:end].any()
            and not high_confidence_mask[start:end].all()
        ):
            selected_mask[start:end] = True
            findings.append(Finding(kind, start, end, False))
    return sorted(
        findings, key=lambda finding: (KINDS.index(finding.kind), finding[1:])
    )


def _mask_text(text: str | None, findings: list[Finding]) -> str | None:
    if not findings:
        return text
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        findings, key=lambda finding: (finding.start, -finding.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
