"""Two-dimensional k-means that needs few passes over the data.

A histogram of the points is clustered first, with several restarts. Its centroids are close
enough to the final ones that Lloyd's algorithm on the full data usually converges immediately.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from plotscout.functions.sql import number
from plotscout.operators.frames import summarize

# Clustering has converged once a centroid update would reassign at most this fraction of rows.
CONVERGENCE_THRESHOLD = 0.005
_RESTARTS = 8
_MOST_STEPS = 100
_BINS_PER_UNIT = 24

Centroids = Sequence[Sequence[float]]


def _cluster_bins(
    bins: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, Centroids]:
    """Run weighted k-means++ once and return the cost and centroids."""
    rng = np.random.default_rng(seed)

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((bins[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, 2)), weights
    while len(centroids) < k:
        centroids = np.vstack(
            [centroids, rng.choice(bins, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_sq_distances(centroids).min(axis=1)
    for _ in range(_MOST_STEPS):
        member_weights = (
            np.eye(k)[compute_sq_distances(centroids).argmin(axis=1)].T * weights
        )
        new_centroids = (
            member_weights
            @ bins
            / np.maximum(member_weights.sum(axis=1, keepdims=True), 1)
        )
        if (new_centroids == centroids).all():
            break
        centroids = new_centroids
    return weights @ compute_sq_distances(centroids).min(axis=1), centroids.tolist()


def _init_centroids(points: DataFrame, k: int) -> Centroids:
    """Compute the initial centroids by clustering a histogram of the points.

    Bins widen away from 0, so even a trillion standardized points occupy under a million bins.
    """
    bin_keys = [f"rint({_BINS_PER_UNIT} * asinh({axis}))" for axis in "uv"]
    histogram = summarize(
        points, bin_keys, "avg(u) AS u", "avg(v) AS v", "count(*) AS n"
    )
    bin_stats = np.array(sorted(histogram.select("u", "v", "n").collect())).reshape(
        -1, 3
    )
    bins, weights = bin_stats[:, :2], bin_stats[:, 2]
    if len(bins) <= k:
        return bins.tolist()
    return min(_cluster_bins(bins, weights, k, seed) for seed in range(_RESTARTS))[1]


def _assign_clusters(
    points: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the nearest centroid's index (`output_col`) and squared distance (`<output_col>_gap`)."""
    sq_distances = ", ".join(
        f"pow(u - {number(u)}, 2) + pow(v - {number(v)}, 2)" for u, v in centroids
    )
    return points.selectExpr("*", f"array({sq_distances}) AS gaps").selectExpr(
        "* EXCEPT (gaps)",
        f"int(array_position(gaps, array_min(gaps)) - 1) AS {output_col}",
        f"array_min(gaps) AS {output_col}_gap",
    )


def _run_iteration(
    points: DataFrame, prev_centroids: Centroids, centroids: Centroids
) -> list[Row]:
    """Assign points to `centroids` in one pass and return statistics for each non-empty cluster.

    `moved` counts the rows that `prev_centroids` assigned to a different cluster.
    """
    clusters = summarize(
        _assign_clusters(
            _assign_clusters(points, prev_centroids, "was"), centroids, "index"
        ),
        ["index"],
        "avg(u) AS u",
        "avg(v) AS v",
        "count(*) AS n",
        "min(gid) AS first_gid",
        "count_if(index != was) AS moved",
        "if(min(u) < max(u) OR min(v) < max(v), max(struct(index_gap, u, v)), NULL) AS outlier",
    )
    return sorted(clusters.collect())


def k_means(points: DataFrame, k: int) -> DataFrame:
    """Add a `segment` label to materialized rows with `gid` and standardized coordinates `u`, `v`.

    There are k non-empty clusters, or one per distinct point if there are fewer than k. They are
    numbered from 1 in order of their lowest gid.
    """
    centroids = _init_centroids(points, k)
    if not centroids:
        return points.selectExpr("*", "1 AS segment")
    clusters = _run_iteration(points, centroids, centroids)
    while True:
        new_centroids = [(cluster.u, cluster.v) for cluster in clusters]
        outliers = [cluster.outlier for cluster in clusters if cluster.outlier]
        if len(new_centroids) < k and outliers:
            new_centroids.append(max(outliers)[1:])
        new_clusters = _run_iteration(points, centroids, new_centroids)
        reassigned_fraction = sum(c.moved for c in new_clusters) / sum(
            c.n for c in clusters
        )
        if (
            len(clusters) == len(centroids) == len(new_centroids)
            and reassigned_fraction <= CONVERGENCE_THRESHOLD
        ):
            break
        centroids, clusters = new_centroids, new_clusters

    first_gids = sorted(cluster.first_gid for cluster in clusters)
    labels = ", ".join(
        str(first_gids.index(cluster.first_gid) + 1) for cluster in clusters
    )
    segment_expr = f"array({labels})[index] AS segment"
    return _assign_clusters(points, centroids, "index").selectExpr(
        *points.columns, segment_expr
    )
