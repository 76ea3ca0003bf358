"""Dissolve shapes by key, without unioning a large region in a single operation.

Shapes are unioned in batches of bounded size. A grid cell that fits in one batch is complete; the
shapes in the remaining cells are clipped to smaller cells and unioned again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from plotscout.functions.geometry import clipped, shape_bounds, union_polygons
from plotscout.functions.sql import (
    CENTRE_X,
    CENTRE_Y,
    evaluate_once,
    expand_struct,
    number,
)
from plotscout.operators.frames import attach, filter_by_keys, stack, summarize
from plotscout.operators.layer import Layer
from plotscout.operators.ordering import with_running_aggregates
from plotscout.settings import DISSOLVE_BYTES

CELL = ["side", "cell_x", "cell_y"]
# Stop subdividing at this size, since edges that meet at a point can never be separated.
_MIN_CELL_SIZE = 2.0**-6
# Sort keys that preserve spatial locality: progressively finer grid cells, then the shape's hash.
_SPATIAL_ORDER = [
    *(
        f"floor({axis} / {1 << bits})"
        for bits in (21, 18, 15, 12, 9)
        for axis in (CENTRE_X, CENTRE_Y)
    ),
    "xxhash64(shape)",
]


def runs(layer: Layer, keys: Sequence[str]) -> DataFrame:
    """Batch each key's distinct `shapes` into bounded, spatially sorted arrays indexed by `run`."""
    batch_bytes = DISSOLVE_BYTES.get(layer.rows.sparkSession)
    rows = layer.merge_copies(by=keys).rows
    if layer.n_bytes <= batch_bytes:
        rows = rows.selectExpr("*", "0L AS run")
    else:
        rows = with_running_aggregates(
            rows, _SPATIAL_ORDER, keys, before={"used": ("sum", "length(shape)")}
        )
        rows = rows.selectExpr("*", f"coalesce(used, 0) DIV {batch_bytes} AS run")
    sorted_shapes = (
        f"sort_array(collect_list(struct({', '.join(_SPATIAL_ORDER)}, shape)))"
    )
    return summarize(rows, [*keys, "run"], f"{sorted_shapes}.shape AS shapes")


def dissolve(layer: Layer, keys: Sequence[str] = (), side: int | None = None) -> Layer:
    """Union each key's shapes, which must not self-intersect, into non-overlapping polygons.

    A large region is returned as several polygons that meet along grid lines; `stitched` merges
    them. If `side` is given as a power of two, no polygon crosses a grid with that cell size.
    """
    cell_keys, results = [*keys, *CELL], []
    if side:
        pending = _clip_to_cells(layer.rows.withColumn("side", lit(float(side))), keys)
    else:
        global_cell = ["double('inf') AS side", "0L AS cell_x", "0L AS cell_y"]
        pending = layer.with_rows(layer.rows.selectExpr("*", *global_cell))
    while True:
        polygons = explode(union_polygons("shapes")).alias("shape")
        merged = _to_layer_with_bounds(
            runs(pending, cell_keys).select(*cell_keys, "run", polygons)
        )
        if pending.n_bytes <= DISSOLVE_BYTES.get(layer.rows.sparkSession):
            return (
                Layer.of(stack([merged.rows, *results])) if results else merged
            ).select(*keys)
        extent = "greatest(max(xmax) - min(xmin), max(ymax) - min(ymin))"
        next_side = (
            f"least(pow(2, floor(log2({extent} / sqrt(max(run) + 1)))), side / 2)"
        )
        oversized_cells = summarize(
            merged.rows.where(f"side > {number(_MIN_CELL_SIZE)}"),
            cell_keys,
            f"if(min(run) < max(run), greatest({next_side}, {number(_MIN_CELL_SIZE)}), NULL) AS finer",
        ).where("finer IS NOT NULL")
        results.append(
            filter_by_keys(merged.rows, oversized_cells.select(cell_keys), "left_anti")
        )
        pending = _clip_to_cells(
            attach(merged.rows, oversized_cells, cell_keys).withColumn(
                "side", col("finer")
            ),
            keys,
        )


def _to_layer_with_bounds(rows: DataFrame) -> Layer:
    return Layer.of(rows.select("*", expand_struct(shape_bounds("shape"))))


def _clip_to_cells(rows: DataFrame, keys: Sequence[str]) -> Layer:
    """Clip each shape to the grid cells it overlaps, using its `side` column as the cell size."""
    for axis in "xy":
        indices = f"sequence(floor({axis}min / side), floor({axis}max / side))"
        rows = rows.withColumn(f"cell_{axis}", explode(expr(indices)))
    clipped_df = rows.select(
        *keys, *CELL, evaluate_once("shape", clipped("shape", *CELL))
    )
    return _to_layer_with_bounds(clipped_df.where("shape IS NOT NULL"))
