"""A per-shard vantage-point tree with batched search.

The inner product is not a metric. Adding a coordinate that gives all vectors the same norm reduces
maximum inner product search to Euclidean nearest-neighbour search (Bachrach et al.,
"Speeding up the Xbox recommender system using a Euclidean transformation", 2014). A subtree is
pruned if the triangle inequality puts it beyond the current k-th best distance divided by
`factor`. Factor 1 is exact; a larger factor prunes more and may miss neighbours.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from plotscout.llm.arrays import ranges, run_offsets

# Tolerances exceeding the rounding error of squared and plain distances between unit vectors.
_SQUARED_SLACK, SLACK = 1e-12, 1e-6


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norms of non-zero vectors, rescaling to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def lift_to_unit_sphere(vectors: np.ndarray, longest: np.ndarray | float) -> np.ndarray:
    """Divide vectors by `longest` and append the coordinate that gives them unit norm."""
    extra_coord = np.sqrt(np.maximum(1 - (lengths(vectors) / longest) ** 2, 0))
    return np.column_stack([vectors / np.reshape(longest, (-1, 1)), extra_coord])


def distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class VantagePointTree(NamedTuple):
    """An array-backed tree with vectors in leaf order. Node n splits evenly into 2n and 2n + 1.

    Each internal node has a lifted vantage point. `shells` holds the minimum and maximum distance
    from each node's vectors to its parent's vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, k: int, leaf_rows: int
    ) -> VantagePointTree:
        # Only the first k ids of duplicate vectors can match; keep one more for the query's own id.
        _, group_ids = np.unique(vectors, axis=0, return_inverse=True)
        _, order = np.unique(
            np.column_stack([group_ids, ids]), axis=0, return_index=True
        )
        order = order[_mark_first_n_per_group(group_ids[order], k + 1)]
        points = lift_to_unit_sphere(vectors, lengths(vectors).max())
        rng = np.random.default_rng(0)
        n_leaves = 1 << ((len(order) - 1) // max(leaf_rows, 2)).bit_length()
        vantages = np.zeros((n_leaves, points.shape[1]))
        shells = np.zeros((2 * n_leaves, 2))
        node_rows = [None, order]
        for node in range(1, n_leaves):
            # Choose the candidate vantage point with the highest distance variance.
            candidates = points[rng.choice(rows := node_rows[node], 8)]
            distances = distance(candidates @ points[rows].T)
            best = distances.var(axis=1).argmax()
            vantages[node] = candidates[best]
            for half in np.array_split(np.argsort(distances[best], kind="stable"), 2):
                shells[len(node_rows)] = distances[best, half[[0, -1]]]
                node_rows.append(rows[half])
        order = np.concatenate(node_rows[n_leaves:])
        return cls(ids[order], vectors[order], vantages, shells)

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> VantagePointTree:
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factors: np.ndarray,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, vector ids and scores of the top k matches meeting `min_scores`."""
        max_norm = lengths(self.vectors).max()
        query_norms = lengths(queries)
        points = lift_to_unit_sphere(self.vectors, max_norm)
        unit_queries = lift_to_unit_sphere(queries, query_norms)
        # Column 0 holds each query's k-th best cosine.
        top_cosines = np.repeat(
            (min_scores / query_norms / max_norm)[:, None], k, axis=1
        )
        candidates = []

        def scan_leaf(rows: np.ndarray, active_idx: np.ndarray) -> None:
            cosines = unit_queries[active_idx] @ points[rows].T
            is_not_self = query_ids[active_idx, None] != self.ids[rows]
            merged = np.hstack(
                [top_cosines[active_idx], np.where(is_not_self, cosines, -np.inf)]
            )
            top_cosines[active_idx] = np.partition(merged, len(rows), axis=1)[
                :, len(rows) :
            ]
            query_idx, row_idx = np.nonzero(
                is_not_self & (cosines >= top_cosines[active_idx, :1] - _SQUARED_SLACK)
            )
            candidates.append(
                (active_idx[query_idx], rows[row_idx], cosines[query_idx, row_idx])
            )

        def visit(
            node: int, rows: np.ndarray, active_idx: np.ndarray, is_home: np.ndarray
        ) -> None:
            if not len(active_idx):
                return
            if node >= len(self.vantages):
                return scan_leaf(rows, active_idx[is_home == first_pass])
            distances = distance(unit_queries[active_idx] @ self.vantages[node])
            is_outer = distances > self.shells[2 * node, 1]
            for side, child_rows in enumerate(np.array_split(rows, 2)):
                min_dist, max_dist = self.shells[2 * node + side]
                is_home_child = is_home & (is_outer == side)
                scaled_bound = (
                    np.maximum(min_dist - distances, distances - max_dist) - SLACK
                ) * factors[active_idx]
                should_visit = (
                    is_home_child
                    if first_pass
                    else scaled_bound <= distance(top_cosines[active_idx, 0])
                )
                visit(
                    2 * node + side,
                    child_rows,
                    active_idx[should_visit],
                    is_home_child[should_visit],
                )

        # The first pass scans only each query's home leaf, to start with a tight bound.
        for first_pass in (True, False):
            visit(
                1,
                np.arange(len(points)),
                np.arange(len(unit_queries)),
                np.ones(len(unit_queries), bool),
            )
        query_idx, row_idx, cosine = map(np.concatenate, zip(*candidates))
        meets_threshold = cosine >= top_cosines[query_idx, 0] - _SQUARED_SLACK
        return self._rank(
            queries, query_idx[meets_threshold], row_idx[meets_threshold], k
        )

    def _rank(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rerank candidates using the original vectors, so that identical vectors tie exactly."""
        chunks = np.array_split(np.arange(len(row_idx)), len(row_idx) // 10_000 + 1)
        scores = np.concatenate(
            [
                (queries[query_idx[chunk]] * self.vectors[row_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        order = np.lexsort((self.ids[row_idx], -scores, query_idx))
        top_idx = order[_mark_first_n_per_group(query_idx[order], k)]
        return query_idx[top_idx], self.ids[row_idx[top_idx]], scores[top_idx]


def _mark_first_n_per_group(groups: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the first `count` rows in each run of equal group ids."""
    return ranges(0, np.diff(run_offsets(groups))) < count
