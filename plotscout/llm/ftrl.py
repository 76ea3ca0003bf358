"""Logistic regression on hashed features, trained with FTRL-proximal updates.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
Each task trains on its own partition of the examples, and states are averaged after each round
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, xxhash64

from plotscout.llm.arrays import to_list_array, sigmoid
from plotscout.llm.text import iter_row_slices, slice_batches
from plotscout.runtime import materialize

HASH_BITS = 18
# Feature layout: hashed features, then a few named features, then the intercept.
NAMED_FEATURE_OFFSET = 1 << HASH_BITS
_DIMENSIONS = NAMED_FEATURE_OFFSET + 128
_INTERCEPT_INDEX = _DIMENSIONS - 1


class SparseMatrix(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with unique (row, column) pairs."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, rows: np.ndarray, hashes: np.ndarray) -> SparseMatrix:
        """Build a matrix of counts per row and hash bucket."""
        cells, counts = np.unique_counts(
            rows << HASH_BITS | hashes.view(np.int64) & NAMED_FEATURE_OFFSET - 1
        )
        return cls(
            cells >> HASH_BITS,
            cells & NAMED_FEATURE_OFFSET - 1,
            counts.astype(np.float64),
        )

    @classmethod
    def named(cls, matrix: np.ndarray) -> SparseMatrix:
        """Convert a narrow dense matrix, offsetting its columns past the hashed features."""
        rows, columns = np.nonzero(matrix)
        return cls(
            rows,
            NAMED_FEATURE_OFFSET + columns,
            matrix[rows, columns].astype(np.float64),
        )

    def unit_rows(self) -> SparseMatrix:
        """Take the square root of each count and L2-normalize each row."""
        totals = np.bincount(self.rows, self.values)
        return self._replace(values=np.sqrt(self.values / totals[self.rows]))

    def beside(self, other: SparseMatrix) -> SparseMatrix:
        return SparseMatrix(*map(np.concatenate, zip(self, other)))


Featurizer = Callable[[pa.Array], SparseMatrix]


class FtrlConfig(NamedTuple):
    """The learning rate (`alpha`, `beta`), regularization (`l1`, `l2`) and training schedule.

    Examples are hash-partitioned by text into `models` partitions, each held in memory by one task.
    In each of the `rounds`, one model per partition trains for `passes` epochs, and the models are
    then averaged. None of these settings depend on the sample size.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    rounds: int = 4
    passes: int = 4
    models: int = 8

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update `state` (z and n) in place from one example. The label may be a probability."""
        z, n = state[0, columns], state[1, columns]
        weights = self.weights(z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient * gradient
        state[0, columns] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, columns] = new_n


class LinearModel(NamedTuple):
    featurize: Featurizer
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = np.full(len(texts), self.weights[_INTERCEPT_INDEX])
        for row_slice in iter_row_slices(texts):
            rows, columns, values = self.featurize(texts[row_slice])
            products = self.weights[columns] * values
            margins[row_slice] += np.bincount(
                rows, products, row_slice.stop - row_slice.start
            )
        return sigmoid(margins)

    def probability(self, spark: SparkSession, text_column: str) -> Column:
        """Return the probability of label 1 for `text_column`, treating null as empty text."""
        featurize = self.featurize
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def sparse_dot(texts: pa.Array) -> pa.Array:
            return pa.array(
                LinearModel(featurize, broadcast_weights.value).probabilities(texts)
            )

        return sparse_dot(col(text_column).cast("string"))

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Set `column` to the `probability` of each `text`, keeping all rows and other columns."""
        return docs.withColumn(column, self.probability(docs.sparkSession, "text"))


def train(
    examples: DataFrame, featurize: Featurizer, settings: FtrlConfig
) -> LinearModel:
    """Fit a model to a bounded sample of `text` and `label`. With no rows, all scores are 0.5.

    The result does not depend on how the examples are ordered or partitioned.
    """
    spark = examples.sparkSession
    # Deduplicate by text so that repeated texts neither dominate training nor skew a partition.
    deduped_df = examples.groupBy("text").agg(avg("label").alias("label"))
    partition_id = pmod(xxhash64("text"), lit(settings.models)).cast("int")
    partitioned_df = materialize(
        deduped_df.repartitionById(settings.models, partition_id).sortWithinPartitions(
            "text"
        )
    )

    state = np.zeros((2, _DIMENSIONS))
    for seed in range(settings.rounds):
        broadcast_state = spark.sparkContext.broadcast(state)
        train_fn = partial(_train_partition, featurize, settings, broadcast_state, seed)
        updates = partitioned_df.mapInArrow(
            train_fn, "columns array<int>, change array<float>"
        ).toArrow()
        broadcast_state.destroy()
        for columns, flat_delta in zip(*updates.columns):
            delta = flat_delta.values.to_numpy().reshape(2, -1)
            state[:, columns.values.to_numpy()] += delta / len(updates)
    return LinearModel(featurize, settings.weights(*state))


def _train_partition(
    featurize: Featurizer,
    settings: FtrlConfig,
    start: Broadcast,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in slice_batches(batches):
        size = len(batch)
        intercepts = SparseMatrix(
            np.arange(size), np.full(size, _INTERCEPT_INDEX), np.ones(size)
        )
        rows, columns, values = featurize(batch["text"]).beside(intercepts)
        order = np.argsort(rows, kind="stable")
        bounds = np.searchsorted(rows[order], np.arange(size + 1))
        examples += [
            (columns[order[begin:end]], values[order[begin:end]], label)
            for (begin, end), label in zip(pairwise(bounds), batch["label"].to_pylist())
        ]
    if not examples:
        return
    state = start.value.copy()
    rng = np.random.default_rng(seed)
    for _ in range(settings.passes):
        for index in rng.permutation(len(examples)):
            settings.update(state, *examples[index])
    changed = np.flatnonzero((state != start.value).any(axis=0)).astype(np.int32)
    delta = (state - start.value)[:, changed].astype(np.float32).ravel()
    yield pa.record_batch(
        {
            "columns": to_list_array(changed, [0, len(changed)]),
            "change": to_list_array(delta, [0, len(delta)]),
        }
    )
