"""Subdivide skewed grid join cells, so that comparisons scale with the number of matches.

Cells are sized for a layer's typical feature. When a cell has many smaller features on both sides,
its left features are split into subcells by centre, and each right feature is replicated only to
the subcells whose bounding box is within the join radius. Subcells that are still skewed are split
again. Each left feature belongs to one subcell, so every pair is still found exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plotscout.functions.sql import BOX, number
from plotscout.operators.frames import stack, summarize
from plotscout.operators.skew import materialize_lookup
from plotscout.runtime import run_concurrently, materialize
from plotscout.settings import CELL_ROWS

_MOST_SLICES, _THINNEST_SLICE = 16, 0.001


def find_skewed_cells(
    homes: DataFrame, covers: DataFrame, keys: Sequence[str], right_threshold: int
) -> DataFrame | None:
    """Return the keys with over `CELL_ROWS` features on both sides, or None if there are none.

    Cells with at most `right_threshold` right features are not worth splitting and are excluded.
    """
    cells = None
    max_rows = CELL_ROWS.get(homes.sparkSession)
    for side, threshold in (
        (covers, max(max_rows, right_threshold)),
        (homes, max_rows),
    ):
        df = side.join(cells, list(keys), "left_semi") if cells else side
        cells, count = materialize_lookup(
            df.groupBy(*keys).count().where(f"count > {threshold}").drop("count")
        )
        if not count:
            return None
    return cells


def divided(
    homes: DataFrame, covers: DataFrame, keys: Sequence[str], radius: float
) -> tuple[DataFrame, DataFrame]:
    """Split skewed cells and return both join sides, with `cell` set to each row's subcell."""
    spark = homes.sparkSession
    keys = list(keys)
    radius_sql = number(radius)
    axis_conditions = (
        f"{a}min - _{a}max <= {radius_sql} AND _{a}min - {a}max <= {radius_sql}"
        for a in "xy"
    )
    within_radius = " AND ".join(axis_conditions)
    results = []
    while True:
        homes, covers = run_concurrently(
            spark, *(partial(materialize, df) for df in (homes, covers))
        )
        assigned = homes.join(
            _compute_cell_splits(homes, covers, keys, radius), keys
        ).selectExpr("*", _part())
        extent_aggs = (f"{name[1:]}({name}) AS _{name}" for name in BOX)
        needs_split = (
            f"count(*) > {CELL_ROWS.get(spark)} AND max(_nx * _ny) > 1 AS _again"
        )
        subcells, _ = materialize_lookup(
            summarize(assigned, [*keys, "_part"], *extent_aggs, needs_split)
        )
        sides = [
            (assigned.join(subcells, [*keys, "_part"]), homes.columns),
            (covers.join(subcells, keys).where(within_radius), covers.columns),
        ]
        completed, (homes, covers) = (
            [
                df.where(condition).withColumn("cell", col("_part")).select(cols)
                for df, cols in sides
            ]
            for condition in ("NOT _again", "_again")
        )
        results.append(completed)
        if subcells.where("_again").isEmpty():
            return tuple(map(stack, zip(*results)))


def _compute_cell_splits(
    homes: DataFrame, covers: DataFrame, keys: list[str], radius: float
) -> DataFrame:
    """Compute the minimum and range of the left centres, and the slice count, per cell and axis.

    A slice is at least as wide as a typical pair can span. Heavily overlapping shapes, where most
    comparisons match anyway, are therefore not split, and long strips are only split lengthwise.
    """

    def build_median_size_aggs(side: str) -> list[str]:
        return [
            f"percentile_approx({a}max - {a}min, 0.5, 100) AS {side}_{a}" for a in "xy"
        ]

    range_aggs = [f"min(centre_{a}) AS _{a}0" for a in "xy"]
    range_aggs += [f"max(centre_{a}) - min(centre_{a}) AS _d{a}" for a in "xy"]
    left_stats = summarize(
        homes, keys, "count(*) AS n_left", *range_aggs, *build_median_size_aggs("left")
    )
    right_stats = summarize(
        covers, keys, "count(*) AS n_right", *build_median_size_aggs("right")
    )
    slice_counts = (
        f"if(n_right > {CELL_ROWS.get(homes.sparkSession)}, greatest(least(floor(_d{a} / "
        f"(left_{a} + right_{a} + {number(2 * radius + _THINNEST_SLICE)})), {_MOST_SLICES}), 1), 1)"
        f" AS _n{a}"
        for a in "xy"
    )
    splits = left_stats.join(right_stats, keys, "left").selectExpr(
        *keys, "_x0", "_y0", "_dx", "_dy", *slice_counts
    )
    return materialize_lookup(splits)[0]


def _part() -> str:
    """Return SQL for a left feature's subcell ID.

    Features wider than a slice get separate subcells, to avoid inflating every subcell's bounds.
    """
    slice_indices = [
        f"least(floor(try_divide(centre_{a} - _{a}0, _d{a}) * _n{a}), _n{a} - 1)"
        for a in "xy"
    ]
    is_wide = " OR ".join(
        f"_n{a} > 1 AND ({a}max - {a}min) * _n{a} > _d{a}" for a in "xy"
    )
    return f"xxhash64(cell, {', '.join(slice_indices)}, {is_wide}) AS _part"
