"""Grid join: find pairs of features whose bounds are within a radius, via an equi-join on cells.

Each left feature is assigned to the cell containing its centre. Each right feature is replicated
to every cell that could contain a matching left feature. The larger side is therefore never
replicated because of the radius, and every pair is found exactly once.

Features too large for the cells are assigned to coarser grid levels, and each pair is joined at
the coarser of its two levels. A feature of any size therefore covers a bounded number of cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from plotscout.functions.geometry import trimmed
from plotscout.functions.sql import (
    BOUNDS,
    CENTRE_X,
    CENTRE_Y,
    evaluate_once,
    length,
    number,
)
from plotscout.operators.crowding import find_skewed_cells, divided
from plotscout.operators.frames import stack
from plotscout.operators.layer import SIZE_CLASS, Layer
from plotscout.operators.skew import find_hot_keys, salted
from plotscout.runtime import materialize
from plotscout.settings import BROADCAST_BYTES, COPY_TASK_BYTES, HOT_KEY_PAIRS

# Distance between the centres of a pair's bounding boxes.
CENTRE_DISTANCE = length("centre_x - other_centre_x", "centre_y - other_centre_y")
# For `prune`: distance from a point to the square that bounds a cell's left features.
CELL_DISTANCE = length(
    *(f"greatest(abs({axis}min - mid_{axis}) - half, 0D)" for axis in "xy")
)

# Base-2 exponents: each level's cells are 8 times wider than the previous level's, a left feature
# is at most a quarter of a cell wide, and a right feature's maximum span is 16 to 128 cells.
_LEVEL_STEP = 3
_LEFT_SPAN = -2
_RIGHT_SPANS = range(4, 8)
_ROUNDING_TOLERANCE = 0.01
_KEY_BYTES = 32
# Up to this many tasks' worth of comparisons across the join is cheaper than subdividing cells.
_TASK_BUDGET = 8
_CLIP_THRESHOLD_BYTES = 1024
_LEVEL_COLUMNS = "_level, _cell, _overhang, _has_partners"


def boxes_within_sql(radius: float) -> str:
    """Return a SQL predicate that a pair's bounding boxes are within `radius` on both axes."""
    gaps = [
        "xmin - other_xmax",
        "other_xmin - xmax",
        "ymin - other_ymax",
        "other_ymin - ymax",
    ]
    return " AND ".join(f"{gap} <= {number(radius)}" for gap in gaps)


def circle_distance_sql(
    radius_col: str, left: Layer, right: Layer, centre_distance: str = CENTRE_DISTANCE
) -> str:
    """Return SQL for the distance between a pair's `r_in` or `r_out` circles.

    The outer circles give a lower bound on the exact distance, the inner circles an upper bound.
    """
    radii = [] if left.points else [radius_col]
    radii += [] if right.points else [f"other_{radius_col}"]
    return f"({' - '.join([centre_distance, *radii])})"


def _cell_key(column: str, row: str) -> str:
    """Return SQL that packs the level, column and row into a long (5, 29 and 29 bits)."""
    return f"shiftleft(shiftleft(bigint(_level), 29) + {column}, 29) + {row} AS cell"


@dataclass(frozen=True)
class _Grid:
    """Cell sizes and levels for joining two layers, derived from their feature size statistics.

    The finest cells are 2^`finest` wide, and a right feature spans at most 2^`right_span` cells.
    """

    left: Layer
    right: Layer
    radius: float
    finest: int
    right_span: int

    @classmethod
    def fitted(
        cls, left: Layer, right: Layer, radius: float, cell_size: float | None
    ) -> _Grid:
        """Choose the grid that minimizes replication.

        A wider right span means that the left layer is replicated to fewer coarse levels.
        """
        cell_size = cell_size or 1.5 * radius + 2 * (
            left.typical_size + right.typical_size
        )
        finest = max(0, math.floor(math.log2(cell_size)))
        candidates = (cls(left, right, radius, finest, span) for span in _RIGHT_SPANS)
        return min(
            candidates,
            key=lambda grid: grid.cover_bytes + grid.homes_each * left.n_bytes,
        )

    def cell(self, level: int) -> float:
        return 2.0 ** (self.finest + _LEVEL_STEP * level)

    def level(self, size: int, span: int) -> int:
        return max(0, math.ceil((size - span - self.finest) / _LEVEL_STEP))

    def overhang(self, level: int) -> float:
        """Return the maximum distance that a left feature can extend beyond its cell."""
        sizes = [
            size
            for size in self.left.bytes_by_size
            if self.level(size, _LEFT_SPAN) <= level
        ]
        return 2.0 ** max(sizes, default=0) / 2 + _ROUNDING_TOLERANCE

    @property
    def left_levels(self) -> set[int]:
        return {self.level(size, _LEFT_SPAN) for size in self.left.bytes_by_size} or {0}

    @property
    def right_levels(self) -> set[int]:
        return {
            self.level(size, self.right_span) for size in self.right.bytes_by_size
        } or {0}

    @property
    def homes_each(self) -> int:
        """Maximum number of cells that a left feature is assigned to."""
        return len(self.right_levels | {0})

    @property
    def cover_bytes(self) -> float:
        """Upper bound on the size of the right layer after replication to its cells."""
        total_bytes = 0.0
        for size, n_bytes in self.right.bytes_by_size.items():
            base_level = self.level(size, self.right_span)
            for level in {
                base_level,
                *(max(base_level, level) for level in self.left_levels),
            }:
                width = 2.0**size + 2 * (self.radius + self.overhang(level))
                total_bytes += n_bytes * (math.ceil(width / self.cell(level)) + 1) ** 2
        num_columns = len(self.right.rows.columns) + _KEY_BYTES // 8
        return total_bytes * max(num_columns / self.right.width, 1)

    @property
    def worth_trimming(self) -> bool:
        """Whether a right shape may be both complex and wider than a cell padded by the radius."""
        max_width = 2.0 ** max(self.right.bytes_by_size, default=0)
        has_complex_shapes = self.right.largest_shape > _CLIP_THRESHOLD_BYTES
        return has_complex_shapes and max_width > self.cell(0) + 2 * self.radius

    def crowded(
        self, left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame | None:
        """Return the skewed cells to subdivide, or None.

        Skipped when the radius spans much of a cell, since most pairs then match anyway.
        """
        pair_budget = _TASK_BUDGET * HOT_KEY_PAIRS.get(left_df.sparkSession)
        right_threshold = pair_budget // max(self.left.count, 1)
        if self.right.count <= right_threshold or 8 * self.radius >= self.cell(0):
            return None
        return find_skewed_cells(left_df, right_df, keys, right_threshold)

    def _at_levels(
        self, rows: DataFrame, span: int, other_levels: set[int]
    ) -> DataFrame:
        """Emit each feature at its own level and at every coarser level the other layer uses."""
        levels_sql = ", ".join(
            f"({level}, {number(self.cell(level))}, {number(self.overhang(level))}, "
            f"{level in other_levels})"
            for level in sorted(self.left_levels | self.right_levels)
        )
        # Bounds are never null. Marking them non-nullable keeps the join's generated code small
        # enough to compile.
        bounds = [name for name in BOUNDS if name in rows.columns]
        return rows.selectExpr(
            f"* EXCEPT ({', '.join(bounds)})",
            *(f"coalesce({name}, 0D) AS {name}" for name in bounds),
            f"coalesce({CENTRE_X}, 0D) AS centre_x",
            f"coalesce({CENTRE_Y}, 0D) AS centre_y",
            f"greatest(ceil(({SIZE_CLASS} - {span + self.finest}) / {_LEVEL_STEP}), 0) AS _own",
            f"inline(array({levels_sql})) AS ({_LEVEL_COLUMNS})",
        ).where("_level = _own OR (_level > _own AND _has_partners)")

    def homes(self, rows: DataFrame) -> DataFrame:
        """Key each left feature by the cell containing its centre."""
        return self._at_levels(rows, _LEFT_SPAN, self.right_levels).selectExpr(
            f"* EXCEPT (_own, {_LEVEL_COLUMNS})",
            _cell_key("floor(centre_x / _cell)", "floor(centre_y / _cell)"),
            "_level <=> _own AS at_own_level",
        )

    def _dealt_right(self) -> DataFrame:
        """Repartition the right layer for its replicated size; Spark would use the input size.

        Range partitioning keeps neighbours together, so that a task can pre-aggregate by cell.
        """
        rows = self.right.rows
        num_partitions = math.ceil(
            self.cover_bytes / COPY_TASK_BYTES.get(rows.sparkSession)
        )
        num_partitions = min(num_partitions, self.right.count)
        x_bucket = expr(f"floor(xmin / {number(self.cell(1) + 2 * self.radius)})")
        return (
            rows.repartitionByRange(num_partitions, x_bucket, "ymin", "xmin")
            if num_partitions > 1
            else rows
        )

    def covers(self) -> DataFrame:
        """Replicate each right feature to every cell that could contain a matching left feature.

        A cell's left features lie within the square defined by `mid_x`, `mid_y` and `half`.
        """
        margin = f"({number(self.radius)} + _overhang)"
        x_indices = f"sequence(floor((xmin - {margin}) / _cell), floor((xmax + {margin}) / _cell))"
        y_indices = f"sequence(floor((ymin - {margin}) / _cell), floor((ymax + {margin}) / _cell))"
        return (
            self._at_levels(self._dealt_right(), self.right_span, self.left_levels)
            .selectExpr(
                "*", f"explode({x_indices}) AS _x", f"explode({y_indices}) AS _y"
            )
            .selectExpr(
                f"* EXCEPT (_own, {_LEVEL_COLUMNS}, _x, _y)",
                _cell_key("_x", "_y"),
                "_level <=> _own AS at_own_level",
                "(_x + 0.5D) * _cell AS mid_x",
                "(_y + 0.5D) * _cell AS mid_y",
                "_cell / 2 + _overhang AS half",
            )
        )


def _clip_to_cells(right_df: DataFrame, radius: float) -> DataFrame:
    """Clip each replicated shape to its cell's search window, dropping shapes outside it."""
    half_width = expr(f"half + {number(radius)}")
    clipped_df = right_df.select(
        "*", evaluate_once("_local", trimmed("shape", "mid_x", "mid_y", half_width))
    )
    filtered_df = clipped_df.where("_local IS NOT NULL OR shape IS NULL")
    return filtered_df.selectExpr("* EXCEPT (shape, _local)", "_local AS shape")


def grid_join(
    left: Layer,
    right: Layer,
    radius: float = 0.0,
    *,
    on: Sequence[str] = (),
    outer: bool = False,
    limit: str | None = None,
    where: str = "true",
    cell_size: float | None = None,
    prune: Callable[[DataFrame], DataFrame] | None = None,
    weight: str = "1",
) -> DataFrame:
    """Join features whose bounds are within `radius`, prefixing right columns with `other_`.

    The right layer is broadcast if it is small enough; otherwise both layers are shuffled by
    cell, and hot keys are salted. In both cases, skewed cells with many small features are
    subdivided first. `other_shape` may be clipped: it is only guaranteed to match the original
    within `radius` of the left feature.

    Args:
        on: Additional equi-join keys.
        outer: Keep every left feature, with null right columns where there is no match.
            A matched feature may also have such null rows, so aggregate the result.
        limit: SQL expression for a per-pair radius, which must not exceed `radius`.
        where: Additional SQL join condition.
        cell_size: Overrides the cell size, which affects only performance.
        prune: Removes right features from cells where the caller does not need them.
            It may add numeric columns for use in `limit`.
        weight: SQL expression for the number of features a right row represents, used for salting.
    """
    if not 0 <= radius < math.inf:
        raise ValueError(f"radius must be finite and not negative, got {radius}")
    broadcast_threshold = BROADCAST_BYTES.get(left.rows.sparkSession)
    grid = _Grid.fitted(left, right, radius, cell_size)
    if grid.cover_bytes > broadcast_threshold:
        grid = _Grid.fitted(
            left.materialized(), right.materialized(), radius, cell_size
        )

    def prune_and_clip(right_df: DataFrame) -> DataFrame:
        right_df = prune(right_df) if prune else right_df
        return _clip_to_cells(right_df, radius) if grid.worth_trimming else right_df

    keys = ["cell", *on]
    conditions = [
        boxes_within_sql(radius),
        f"{circle_distance_sql('r_out', left, right)} <= {limit or number(radius)}",
        "(at_own_level OR other_at_own_level)",
        where,
    ]

    def join_on_cells(
        left_df: DataFrame, right_df: DataFrame, hot_keys: DataFrame | None
    ) -> DataFrame:
        """Use a salted sort-merge join if `hot_keys` is given, otherwise a broadcast join."""
        key_conditions = [
            f"{key} = other_{key}" for key in ([*keys, "salt"] if hot_keys else keys)
        ]
        if hot_keys:
            left_df, right_df = salted(left_df, hot_keys, keys, True), salted(
                right_df, hot_keys, keys, False
            )
        right_df = right_df.toDF(*(f"other_{name}" for name in right_df.columns))
        right_df = right_df.hint("merge" if hot_keys else "broadcast")
        condition = expr(" AND ".join(key_conditions + conditions))
        pairs = left_df.join(right_df, condition, "left" if outer else "inner")
        temp_cols = ("cell", "salt", "at_own_level", "mid_x", "mid_y", "half")
        return pairs.drop(*temp_cols, *(f"other_{name}" for name in temp_cols))

    needs_shuffle = grid.cover_bytes > broadcast_threshold
    left_df, right_df = (
        grid.homes(grid.left.rows if needs_shuffle else grid.left.spread()),
        grid.covers(),
    )
    if (
        needs_shuffle
        and grid.left.count * grid.homes_each * _KEY_BYTES <= broadcast_threshold
    ):
        # The left side is small, so broadcast its keys to pre-filter the large right side.
        right_df = right_df.join(
            broadcast(left_df.select(keys).distinct()), keys, "left_semi"
        )
    if needs_shuffle and prune:
        # Detect hot keys after pruning, since only the remaining rows contribute to skew.
        right_df = materialize(prune_and_clip(right_df))
        return join_on_cells(
            left_df, right_df, find_hot_keys(left_df, right_df, keys, weight)
        )
    skewed_results = []
    if not prune and (skewed_cells := grid.crowded(left_df, right_df, keys)):
        skewed_left, skewed_right = (
            side.join(skewed_cells, keys, "left_semi") for side in (left_df, right_df)
        )
        sides = divided(skewed_left, prune_and_clip(skewed_right), keys, radius)
        skewed_results.append(
            join_on_cells(*sides, find_hot_keys(*sides, keys, weight))
        )
        left_df, right_df = (
            side.join(skewed_cells, keys, "left_anti") for side in (left_df, right_df)
        )
    hot_keys = find_hot_keys(left_df, right_df, keys, weight) if needs_shuffle else None
    return stack(
        [join_on_cells(left_df, prune_and_clip(right_df), hot_keys), *skewed_results]
    )
