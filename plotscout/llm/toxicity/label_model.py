"""Generative model of labeling function (LF) votes on clean and toxic texts.

Given the latent label, each LF depends on at most one other. The dependencies form the tree that
maximizes conditional mutual information (tree-augmented naive Bayes; Friedman, Geiger and
Goldszmidt, "Bayesian network classifiers", 1997), so correlated LFs do not count as independent
evidence. The tree and probabilities are fitted by expectation-maximization, with known labels
held fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plotscout.llm.arrays import to_list_array, sigmoid
from plotscout.runtime import scratch_table

# EM has converged once every accuracy changes by less than the tolerance.
_MOST_ITERATIONS, _TOLERANCE = 40, 0.002
# Each task returns one table whose size depends only on the number of LFs.
_TASK_PATTERNS, _MOST_TASKS = 200_000, 500
# Pseudocounts by label (clean, toxic) and vote (abstain, fire). They prevent zero probabilities
# and encode the prior that an LF never observed to fire is unlikely to fire on clean text.
_PRIOR_VOTES = np.array([[1.0, 0.01], [0.5, 0.5]])


class LabelModel(NamedTuple):
    prior: float  # fraction of texts that are toxic
    parents: np.ndarray  # index of each LF's parent, or -1 for the root
    chances: (
        np.ndarray
    )  # conditional P(vote), indexed by [LF, label, parent vote, vote]
    accuracies: np.ndarray  # P(toxic | LF fires)
    correlations: np.ndarray  # pairwise mutual information between LFs, given the label

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(toxic) for each row of binary votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        total_log_ratio = log_ratios[
            np.arange(len(self.parents)), parent_votes, votes
        ].sum(axis=1)
        return sigmoid(total_log_ratio + np.log(self.prior / (1 - self.prior)))


def fit_label_model(patterns_df: DataFrame, voters: int) -> LabelModel:
    """Fit the model to distinct rows of `votes` (array), `label` (nullable) and `count`."""
    patterns_df = scratch_table(patterns_df)
    patterns_df = patterns_df.coalesce(
        min(patterns_df.count() // _TASK_PATTERNS + 1, _MOST_TASKS)
    )
    model = None
    for _ in range(_MOST_ITERATIONS):
        counts_df = patterns_df.mapInArrow(
            partial(_expectation_step, model, voters), "weights array<double>"
        )
        partial_counts = pc.list_flatten(counts_df.toArrow()["weights"]).to_numpy()
        prev_model = model
        model = _maximization_step(
            partial_counts.reshape(-1, 2, voters, 2, voters, 2).sum(axis=0)
        )
        if (
            prev_model
            and np.abs(model.accuracies - prev_model.accuracies).max() < _TOLERANCE
        ):
            break
    return model


def _expectation_step(
    model: LabelModel | None, voters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield flattened expected text counts at [label, i, a, j, b]: LF i votes a and j votes b."""
    joint_counts = np.zeros((2, 2 * voters, 2 * voters))
    for batch in batches:
        votes = batch["votes"].flatten().to_numpy().reshape(-1, voters)
        labels = batch["label"].to_numpy(zero_copy_only=False)
        posteriors = (
            model.posterior(votes)
            if model
            else np.where(votes.sum(axis=1) > 1, 0.9, 0.01)
        )
        toxic_probs = np.where(np.isnan(labels), posteriors, labels)
        weights = batch["count"].to_numpy() * np.array([1 - toxic_probs, toxic_probs])
        one_hot_votes = np.stack([1.0 - votes, votes], axis=2).reshape(-1, 2 * voters)
        joint_counts += one_hot_votes.T * weights[:, None] @ one_hot_votes
    yield pa.record_batch(
        {"weights": to_list_array(joint_counts.ravel(), [0, joint_counts.size])}
    )


def _maximization_step(joint_counts: np.ndarray) -> LabelModel:
    marginals = joint_counts[..., 0, :].sum(axis=-1)
    class_counts = marginals[:, 0].sum(axis=-1) + 1
    expected = (
        marginals[:, :, :, None, None]
        * (marginals / class_counts[:, None, None])[:, None, None]
    )
    lift = np.divide(
        joint_counts,
        expected,
        out=np.ones_like(joint_counts),
        where=joint_counts * expected > 0,
    )
    mutual_info = (joint_counts * np.log(lift)).sum(axis=(0, 2, 4)) / class_counts.sum()
    parents = _build_max_spanning_tree(mutual_info)

    conditional_counts = np.array(
        [
            (
                joint_counts[:, parent, :, lf_idx]
                if parent >= 0
                else marginals[:, [lf_idx, lf_idx]]
            )
            for lf_idx, parent in enumerate(parents)
        ]
    )
    conditional_counts += _PRIOR_VOTES[:, None]
    positive_counts = marginals[:, :, 1] + _PRIOR_VOTES[:, 1:]
    return LabelModel(
        prior=class_counts[1] / class_counts.sum(),
        parents=parents,
        chances=conditional_counts / conditional_counts.sum(axis=3, keepdims=True),
        accuracies=positive_counts[1] / positive_counts.sum(axis=0),
        correlations=mutual_info,
    )


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, using Prim's algorithm."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
