"""Thin ranked points to a minimum spacing, matching the result of a sequential greedy selection.

Tiles are processed in parallel, each with a wide margin that overlaps its neighbours. A point
whose outcome may depend on data unavailable to its tile is deferred to the next pass. Between
passes, all points within the spacing of a selected point are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plotscout.functions.sql import number
from plotscout.operators.frames import stack
from plotscout.operators.layer import Layer
from plotscout.operators.ordering import top_k
from plotscout.operators.spatial import spatial_join, within
from plotscout.runtime import materialize_with

# Any two points in a grid square conflict, and conflicting points are at most two squares apart.
SQUARES_PER_SPACING, CONFLICT_SQUARES = 1.5, 2
TILE_SQUARES, MARGIN_SQUARES = 48, 12
# Number of top-ranked points processed per square in each pass; the rest are deferred.
POINTS_PER_SQUARE = 512
_SORT_KEYS = ["rank", "gid"]


def _assign_tiles(
    points: DataFrame, spacing: float, span: int, margin: int, per_square: int
) -> DataFrame:
    """Replicate each square's top points to every tile covering them, with tile-local indices."""
    square_size = number(spacing / SQUARES_PER_SPACING)
    gridded = points.selectExpr(
        "*", f"floor(xmin / {square_size}) AS i", f"floor(ymin / {square_size}) AS j"
    )

    def tile_indices_sql(index: str) -> str:
        first, last = (f"floor(({index} {sign} {margin}) / {span})" for sign in "-+")
        return f"explode(sequence({first}, {last}))"

    top_points = top_k(gridded, per_square, _SORT_KEYS, by=["i", "j"])
    return top_points.selectExpr(
        "*", f"{tile_indices_sql('i')} AS tile_x", f"{tile_indices_sql('j')} AS tile_y"
    ).selectExpr(
        "* EXCEPT (i, j, place)",
        f"i - tile_x * {span} + {margin} AS column",
        f"j - tile_y * {span} + {margin} AS row",
        f"place = {per_square} AS hides_more",
    )


def _select_tile_points(
    tile: pa.Table, spacing: float, span: int, margin: int
) -> pa.Table:
    """Return the tile's points that are selected or require another pass, excluding its margin."""
    tile = tile.sort_by([("rank", "ascending"), ("gid", "ascending")])
    x, y, column, row = (
        tile[name].to_numpy() for name in ("xmin", "ymin", "column", "row")
    )
    at_square_limit = tile["hides_more"].to_numpy()
    x_order = np.argsort(x)
    sorted_x = x[x_order]

    radius = CONFLICT_SQUARES
    uncertain_squares = np.ones((span + 2 * margin,) * 2, bool)
    uncertain_squares[radius:-radius, radius:-radius] = False
    selected, suppressed = np.zeros((2, len(x)), bool)
    for point, (i, j) in enumerate(zip(column.tolist(), row.tolist())):
        if not suppressed[point] and not uncertain_squares[i, j]:
            selected[point] = True
            low, high = np.searchsorted(
                sorted_x, x[point] + np.array([-1.01, 1.01]) * spacing
            )
            neighbours = x_order[low:high]
            dx = x[neighbours] - x[point]
            dy = y[neighbours] - y[point]
            suppressed[neighbours] |= np.sqrt(dx * dx + dy * dy) <= spacing
        elif not suppressed[point] or at_square_limit[point]:
            uncertain_squares[
                max(i - radius, 0) : i + radius + 1, max(j - radius, 0) : j + radius + 1
            ] = True

    in_core = (np.minimum(column, row) >= margin) & (
        np.maximum(column, row) < margin + span
    )
    results = tile.drop_columns(["tile_x", "tile_y", "column", "row", "hides_more"])
    results = results.append_column("kept", pa.array(selected))
    return results.filter(in_core & (selected | ~suppressed | at_square_limit))


def enforce_min_spacing(
    points: Layer,
    spacing: float,
    span: int = TILE_SQUARES,
    margin: int = MARGIN_SQUARES,
    per_square: int = POINTS_PER_SQUARE,
) -> DataFrame:
    """Select points in `rank` and `gid` order, skipping any within `spacing` of a selected point.

    The other arguments control tile size; they affect speed and memory but not the result.
    """
    if spacing <= 0 or margin < CONFLICT_SQUARES:
        raise ValueError(
            f"spacing must be positive and margin at least {CONFLICT_SQUARES}"
        )
    pending = Layer.of(
        top_k(points.rows, 1, _SORT_KEYS, by=["xmin", "ymin"]).drop("place")
    )
    columns = pending.rows.columns
    schema = pending.rows.selectExpr("*", "true AS kept").schema

    def process_tile(tile: pa.Table) -> pa.Table:
        return _select_tile_points(tile, spacing, span, margin)

    selected_dfs = []
    while True:
        tiles = _assign_tiles(pending.rows, spacing, span, margin, per_square)
        results, metrics = materialize_with(
            tiles.groupBy("tile_x", "tile_y").applyInArrow(
                process_tile, schema.toNullable()
            ),
            undecided="count_if(NOT kept)",
        )
        selected_dfs.append(results.where("kept").drop("kept"))
        if not metrics["undecided"]:
            return stack(selected_dfs)
        selected = pending.with_rows(selected_dfs[-1])
        remaining = spatial_join(pending, selected, within(spacing), "left_anti")
        pending = Layer.of(remaining.select(columns))
