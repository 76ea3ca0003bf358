"""Nearest-neighbour search by inner product, with one vantage-point tree per shard.

Top-level vantage points partition the vectors into cells, assigning each vector to its nearest
point. Large cells are split into several shards, and each shard's tree is built once and
materialized. A query searches its home cell first. Its k-th score there becomes a lower bound, and
the triangle inequality prunes the cells that cannot reach it. `factor` makes pruning more
aggressive, as it does within a tree; see `vp_tree`. Factor 1 is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    explode,
    isnull,
    lit,
    xxhash64,
)

from plotscout.llm.arrays import sizes_to_offsets, to_list_array, run_offsets
from plotscout.llm.vp_tree import (
    SLACK,
    VantagePointTree,
    distance,
    lengths,
    lift_to_unit_sphere,
)
from plotscout.operators.frames import stack, summarize
from plotscout.operators.ordering import top_k
from plotscout.operators.skew import materialize_lookup
from plotscout.runtime import materialize, materialize_with

PRUNING_FACTORS = (1.5, 2.0, 3.0, 4.0, 6.0, 8.0, 12.0)
# A factor of 0 disables pruning, so every vector is compared.
BRUTE_FORCE = 0.0
# Maximum matrix entries (16 MB) collected to the driver to select the top-level vantage points.
MAX_ROUTER_ENTRIES = 1 << 21

# Cell sizes are uneven, so use twice as many cells as full shards would require.
_CELLS_PER_SHARD = 2
_SAMPLES_PER_POINT = 8
_DISTANCE_BATCH_SIZE = 1 << 21
_RESULT_SCHEMA = "factor double, query_id long, vec_id long, score double"


class IndexLayout(NamedTuple):
    """Target sizes: vectors per shard and per leaf, and queries per block and per task."""

    shard_rows: int = 16_384
    block_rows: int = 4096
    leaf_rows: int = 64
    task_queries: int = 200_000


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = 1.0,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, excluding those with its own id.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Rows are dropped if the
    id or the vector is null, or the vector is zero or has a null or non-finite component. Only
    vectors of the same dimension are compared. Ties go to the smaller id. Rows that share an id
    are deduplicated, keeping the best score. A query with fewer than `k` candidates returns all
    of them, so an empty input produces no rows.

    Returns:
        `query_id`, 1-based `rank`, `vec_id`, and the double-precision inner product as `score`.
    """
    return VectorIndex.build(vectors, k, layout).nearest(queries, factor)


class VectorIndex(NamedTuple):
    """Materialized `trees` by `cell` and `shard`, shard counts per cell, and the `_CellRouter`."""

    trees: DataFrame
    cells: DataFrame
    top: Broadcast
    k: int
    layout: IndexLayout

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, layout: IndexLayout = IndexLayout()
    ) -> VectorIndex:
        """Index all valid vectors for `k`-nearest-neighbour search.

        Only the top-level vantage points come from a hash-based sample; see `MAX_ROUTER_ENTRIES`.
        """
        valid_df = _filter_valid_vectors(vectors)
        norm_sql = "aggregate(embedding, 0D, (size, x) -> hypot(size, x))"
        count, max_norm, max_width = valid_df.selectExpr(
            "count(*)", f"max({norm_sql})", "max(width)"
        ).first()
        target_cells = count // layout.shard_rows * _CELLS_PER_SHARD + 1
        sample_size = min(
            target_cells * _SAMPLES_PER_POINT, MAX_ROUTER_ENTRIES // (max_width or 1)
        )
        sample = (
            valid_df.orderBy(xxhash64("vec_id"), "embedding")
            .limit(sample_size)
            .toArrow()
        )
        points = {
            width: _sample_vantage_points(
                lift_to_unit_sphere(_to_matrix(group), max_norm)
            )
            for width, group in _group_by_width(sample)
        }
        router = valid_df.sparkSession.sparkContext.broadcast(
            _CellRouter(max_norm or 1.0, points)
        )

        assigned_df = _with_cells(valid_df, router, _CellRouter.own_cell)
        assigned_df = materialize(
            assigned_df.selectExpr("vec_id", "embedding", "cells[0] AS cell")
        )
        shards_sql = f"ceil(count(*) / {layout.shard_rows:d}) AS shards"
        cells_df, n_cells = materialize_lookup(
            summarize(assigned_df, ["cell"], shards_sql)
        )
        sharded_df = assigned_df.join(cells_df, "cell").selectExpr(
            "*", "pmod(xxhash64(vec_id), shards) AS shard"
        )
        trees_df = (
            sharded_df.repartition(
                n_cells + count // layout.shard_rows + 1, "cell", "shard"
            )
            .groupBy("cell", "shard")
            .applyInArrow(
                lambda group: _plant(group, k, layout),
                "cell long, shard long, tree binary",
            )
        )
        return cls(materialize(trees_df), cells_df, router, k, layout)

    def nearest(self, queries: DataFrame, factor: float = 1.0) -> DataFrame:
        """Return each query's nearest neighbours; see `find_nearest_neighbours`."""
        if factor != BRUTE_FORCE and not factor >= 1:
            raise ValueError("The factor must be 1 or more")
        results_df = self._search(_filter_valid_vectors(queries), [factor])
        return results_df.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )

    def measure_recall(
        self,
        queries: DataFrame,
        factors: Sequence[float] = PRUNING_FACTORS,
        sample_queries: int = 200,
    ) -> dict[float, float]:
        """Measure each factor's recall against a brute-force search of all vectors.

        Uses at most `sample_queries` queries, sampled by hash. Recall is 1 if no neighbours exist.
        """
        sample_df = (
            _filter_valid_vectors(queries)
            .orderBy(F.hash("vec_id"))
            .limit(sample_queries)
        )
        results_df = self._search(sample_df, [BRUTE_FORCE, *factors])
        pair_factors_df = summarize(
            results_df, ["query_id", "vec_id"], "collect_list(factor) AS factors"
        )
        hits_df = pair_factors_df.where(array_contains("factors", BRUTE_FORCE)).select(
            explode("factors")
        )
        counts = dict(hits_df.groupBy("col").count().collect())
        return {
            f: counts.get(f, 0) / counts[BRUTE_FORCE] if counts else 1.0
            for f in factors
        }

    def tune_factor(self, queries: DataFrame, recall: float = 0.97) -> float:
        """Return the largest of `PRUNING_FACTORS` that meets the `recall` target, or else 1."""
        recall_by_factor = self.measure_recall(queries)
        return max(
            (
                factor
                for factor, measured in recall_by_factor.items()
                if measured >= recall
            ),
            default=1.0,
        )

    def _search(self, queries: DataFrame, factors: Sequence[float]) -> DataFrame:
        join_keys = ["factor", "query_id"]
        queries_df = queries.withColumnRenamed("vec_id", "query_id")
        queries_df = queries_df.withColumn(
            "factor", explode(lit([*map(float, factors)]))
        )
        home_results_df = self._ask(
            queries_df.withColumn("floor", lit(-np.inf)), _CellRouter.home_cell
        )
        if all(len(points) == 1 for points in self.top.value.points.values()):
            return self._best(home_results_df)  # No other cells to search
        home_results_df = materialize(self._best(home_results_df))
        min_scores_df = home_results_df.where(f"place = {self.k:d}").selectExpr(
            *join_keys, "score AS floor"
        )
        bounded_df = queries_df.join(min_scores_df, join_keys, "left").fillna(
            -np.inf, "floor"
        )
        return self._best(
            stack(
                [
                    home_results_df.drop("place"),
                    self._ask(bounded_df, _CellRouter.further_cells),
                ]
            )
        )

    def _ask(self, queries: DataFrame, route_fn: _RouteFn) -> DataFrame:
        """Search the trees in each query's cells, replicating hot trees across salted `lanes`."""
        routed_df = materialize(_with_cells(queries, self.top, route_fn))
        routed_df = routed_df.selectExpr(
            "* EXCEPT (cells, width)", "explode(cells) AS cell"
        )
        salt_count_sql = f"ceil(count(*) / {self.layout.task_queries:d}) AS lanes"
        cell_load_df = summarize(routed_df, ["cell"], salt_count_sql).join(
            self.cells, "cell"
        )
        cell_load_df, metrics = materialize_with(
            cell_load_df, tasks="coalesce(sum(lanes * shards), 1)"
        )
        cell_load_df = broadcast(
            cell_load_df
        )  # At most one row per top-level vantage point or width
        replicated_trees_df = self.trees.join(cell_load_df, "cell").selectExpr(
            "*", "explode(sequence(0, lanes - 1)) AS lane"
        )
        salted_queries_df = routed_df.join(cell_load_df, "cell").selectExpr(
            "*",
            "pmod(xxhash64(query_id), lanes) AS lane",
            "explode(sequence(0, shards - 1)) AS shard",
        )
        combined_df = stack([replicated_trees_df, salted_queries_df]).selectExpr(
            "* EXCEPT (cell, shard, lane, shards, lanes)",
            "xxhash64(cell, shard, lane) AS task",
        )
        partitioned_df = combined_df.repartition(metrics["tasks"], "task")
        sorted_df = partitioned_df.sortWithinPartitions("task", isnull("tree"))
        return sorted_df.mapInArrow(
            partial(_search_trees, self.k, self.layout.block_rows), _RESULT_SCHEMA
        )

    def _best(self, found: DataFrame) -> DataFrame:
        # Filtering on rank lets Spark trim each query's candidates per task, before the shuffle.
        rank_sql = "dense_rank() OVER (PARTITION BY factor, query_id ORDER BY -score, vec_id) AS rank"
        ranked_df = found.selectExpr("*", rank_sql).where(f"rank <= {self.k:d}")
        deduplicated_df = summarize(
            ranked_df, ["factor", "query_id", "vec_id"], "max(score) AS score"
        )
        return top_k(
            deduplicated_df, self.k, ["-score", "vec_id"], by=["factor", "query_id"]
        )


class _CellRouter(NamedTuple):
    """The maximum vector norm and the lifted top-level vantage points for each width.

    Routing methods take vectors of one width and return a mask of their target cells.
    """

    longest: float
    points: Mapping[int, np.ndarray]

    def of_width(self, width: int) -> np.ndarray:
        return self.points.get(width, np.zeros((1, width + 1)))

    def own_cell(self, rows: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
        return _mark_nearest_point(
            lift_to_unit_sphere(_to_matrix(rows), self.longest), points
        )

    def home_cell(self, rows: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
        return _mark_nearest_point(
            lift_to_unit_sphere(queries := _to_matrix(rows), lengths(queries)), points
        )

    def further_cells(self, rows: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
        """Return a mask of the non-home cells that cannot be pruned.

        A cell is at least as far away as the bisector of its vantage point and the home cell's.
        """
        queries = _to_matrix(rows)
        is_home = self.home_cell(rows, points)
        norms = lengths(queries)
        cosines = lift_to_unit_sphere(queries, norms) @ points.T
        vantage_distances = distance(points[is_home.argmax(axis=1)] @ points.T) + SLACK
        lower_bound = (cosines[is_home][:, None] - cosines) / vantage_distances - SLACK
        search_radius = distance(rows["floor"].to_numpy() / norms / self.longest)
        return ~is_home & (
            lower_bound * rows["factor"].to_numpy()[:, None] <= search_radius[:, None]
        )


_RouteFn = Callable[[_CellRouter, pa.RecordBatch, np.ndarray], np.ndarray]


def _sample_vantage_points(sample: np.ndarray) -> np.ndarray:
    """Sample vantage points, favouring those far from the ones already chosen, as in k-means++."""
    rng = np.random.default_rng(0)
    chosen = []
    weights = np.full(len(sample), 2.0)
    while len(chosen) * _SAMPLES_PER_POINT < len(sample) and weights.any():
        chosen.append(rng.choice(len(sample), p=weights / weights.sum()))
        weights = np.clip(1 - SLACK - sample @ sample[chosen[-1]], 0, weights)
    return sample[chosen]


def _mark_nearest_point(unit_vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return a one-hot mask of each row's nearest point, independent of batching.

    Matrix product rounding varies between batches, so it is only used to shortlist candidates.
    """
    cosines = unit_vectors @ points.T
    row_idx, point_idx = np.nonzero(
        cosines >= cosines.max(axis=1, keepdims=True) - SLACK
    )
    cosines[:] = -np.inf
    cosines[row_idx, point_idx] = (unit_vectors[row_idx] * points[point_idx]).sum(
        axis=1
    )
    return cosines.argmax(axis=1)[:, None] == np.arange(len(points))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS width"
    )
    return df.where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat = pc.list_flatten(rows["embedding"]).to_numpy()
    return flat.astype(np.float64).reshape(len(rows), -1)


def _group_by_width(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    for width in rows["width"].unique().to_pylist():
        yield width, rows.filter(pc.equal(rows["width"], width))


def _with_cells(rows: DataFrame, top: Broadcast, route_fn: _RouteFn) -> DataFrame:
    """Add the `cells` that `route_fn` selects for each row. A cell id's high bits hold its width."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, group in (
            part for batch in batches for part in _group_by_width(batch)
        ):
            points = top.value.of_width(width)
            chunk_size = _DISTANCE_BATCH_SIZE // len(points)
            for chunk in (
                group[start : start + chunk_size]
                for start in range(0, len(group), chunk_size)
            ):
                cell_mask = route_fn(top.value, chunk, points)
                cells = to_list_array(
                    width << 32 | np.nonzero(cell_mask)[1],
                    sizes_to_offsets(cell_mask.sum(axis=1)),
                )
                yield chunk.append_column("cells", cells)

    return rows.mapInArrow(
        add_cells, rows.selectExpr("*", "array(bigint(NULL)) AS cells").schema
    )


def _plant(rows: pa.Table, k: int, layout: IndexLayout) -> pa.Table:
    tree = VantagePointTree.build(
        rows["vec_id"].to_numpy(), _to_matrix(rows), k, layout.leaf_rows
    )
    return (
        rows[:1]
        .select(["cell", "shard"])
        .append_column("tree", pa.array([tree.to_bytes()]))
    )


def _search_trees(
    k: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one query block at a time. Within each `task`, the tree row precedes its queries."""
    for batch in batches:
        for task_start, task_end in pairwise(run_offsets(batch["task"].to_numpy())):
            if tree_bytes := batch["tree"][task_start].as_py():
                tree = VantagePointTree.from_bytes(tree_bytes)
                task_start = task_start + 1
            for start in range(task_start, task_end, block_rows):
                yield _answer(tree, batch[start : min(start + block_rows, task_end)], k)


def _answer(tree: VantagePointTree, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ids, factors, min_scores = (
        queries[name].to_numpy() for name in ("query_id", "factor", "floor")
    )
    query_idx, vec_ids, scores = tree.search(
        ids, _to_matrix(queries), k, factors, min_scores
    )
    return pa.record_batch(
        {
            "factor": factors[query_idx],
            "query_id": ids[query_idx],
            "vec_id": vec_ids,
            "score": scores,
        }
    )
