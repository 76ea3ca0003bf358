"""Find the k nearest competitors (points of another brand), optionally within a maximum distance.

A grid pyramid counts points by brand at increasing square sizes. Each search is bounded by the
smallest enclosing square with enough competitors, so dense and sparse regions cost about the same.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plotscout.functions.sql import length, rounded_sort_key
from plotscout.operators.frames import attach, filter_by_keys, summarize
from plotscout.operators.layer import Layer
from plotscout.operators.ordering import top_k
from plotscout.operators.skew import skew_join
from plotscout.runtime import materialize

# Square side lengths. Measured from _GRID_ORIGIN, the largest covers the whole coordinate range.
_SQUARE_SIZES = [4**power for power in range(14)]
_GRID_ORIGIN = -(2.0**25)
_SQUARE_KEYS = ["side", "square_x", "square_y"]
_LOCATION_BRAND_KEYS = ["x", "y", "brand"]
# The search radius slightly exceeds a square's diagonal, so it covers at most 4 by 4 squares.
_SEARCH_RADIUS_FACTOR = 1.42
_NULL_BRAND_SENTINEL = "''"


def _square_index_sql(coordinate: str) -> str:
    return f"floor(({coordinate} - {_GRID_ORIGIN}D) / side)"


def _assign_pyramid_squares(points: DataFrame, sides: Sequence[int]) -> DataFrame:
    levels = points.selectExpr(
        "*", f"explode(array({', '.join(map(str, sides))})) AS side"
    )
    return levels.selectExpr(
        "*",
        f"{_square_index_sql('x')} AS square_x",
        f"{_square_index_sql('y')} AS square_y",
    )


def _find_candidate_squares(
    query_points: DataFrame,
    brand_counts: DataFrame,
    sides: Sequence[int],
    n_neighbours: int,
    max_rows: int,
) -> DataFrame:
    """Return squares guaranteed to hold the nearest `n_neighbours` competitors per query point."""
    squares = summarize(
        brand_counts,
        _SQUARE_KEYS,
        "sum(n) AS total",
        "max(struct(n, rival_brand)) AS top",
    )
    min_competitors = f"""CASE brand
        WHEN {_NULL_BRAND_SENTINEL} THEN total
        WHEN top.rival_brand THEN total - top.n
        ELSE greatest(top.n, total - top.n)
    END"""
    enclosing = skew_join(
        _assign_pyramid_squares(query_points, sides), squares, _SQUARE_KEYS, max_rows
    )
    eligible = enclosing.where(
        f"{min_competitors} >= {n_neighbours} OR side = {sides[-1]}"
    )

    def explode_indices_sql(axis: str) -> str:
        first, last = (
            _square_index_sql(f"{axis} {sign} {_SEARCH_RADIUS_FACTOR}D * side")
            for sign in "-+"
        )
        return f"explode(sequence({first}, {last})) AS square_{axis}"

    min_sides = summarize(eligible, _LOCATION_BRAND_KEYS, "min(side) AS side")
    return min_sides.selectExpr("*", explode_indices_sql("x"), explode_indices_sql("y"))


def find_nearest_competitors(
    points: Layer, k: int, reach: float = math.inf
) -> DataFrame:
    """Return `place`, `rival_gid` and `dist` of the k nearest competitors for each point's `gid`.

    Points compete unless they share a `brand`; a point with a null brand competes with all others.
    Ties are broken by lowest gid. `reach` is the maximum search distance.
    """
    shops = points.rows.selectExpr(
        "gid",
        "xmin AS x",
        "ymin AS y",
        f"coalesce(brand, {_NULL_BRAND_SENTINEL}) AS brand",
    )
    n_neighbours = k + 1  # An unbranded point also matches itself
    sides = [
        side
        for side in _SQUARE_SIZES
        if side == 1 or _SEARCH_RADIUS_FACTOR * side / 4 < reach
    ]

    # Among co-located points, only the lowest few gids of two brands can appear in the result.
    targets = top_k(shops, n_neighbours, ["gid"], by=_LOCATION_BRAND_KEYS).drop("place")
    targets = top_k(targets, 2 * n_neighbours, ["gid"], by=["x", "y"]).drop("place")
    indexed = _assign_pyramid_squares(materialize(targets), sides).selectExpr(
        *_SQUARE_KEYS,
        "brand AS rival_brand",
        "gid AS rival_gid",
        "x AS rival_x",
        "y AS rival_y",
    )
    brand_counts = materialize(
        summarize(indexed, [*_SQUARE_KEYS, "rival_brand"], "count(*) AS n")
    )

    # Join at the brand level first to avoid generating pairs of same-brand shops.
    query_points = shops.select(_LOCATION_BRAND_KEYS).distinct()
    squares = _find_candidate_squares(
        query_points, brand_counts, sides, n_neighbours, points.count
    )
    searches = materialize(
        skew_join(squares, brand_counts, _SQUARE_KEYS, points.count).where(
            f"brand = {_NULL_BRAND_SENTINEL} OR brand != rival_brand"
        )
    )
    join_keys = [*_SQUARE_KEYS, "rival_brand"]
    candidates = filter_by_keys(indexed, searches.select(join_keys).distinct())
    pairs = (
        skew_join(searches, candidates, join_keys, points.count)
        .selectExpr(
            *_LOCATION_BRAND_KEYS,
            "rival_gid",
            f"{length('x - rival_x', 'y - rival_y')} AS dist",
        )
        .where(col("dist") <= reach)
    )
    order = [rounded_sort_key("dist"), "rival_gid"]
    nearest = top_k(pairs, n_neighbours, order, by=_LOCATION_BRAND_KEYS).drop("place")
    ranked = top_k(
        attach(shops, nearest, _LOCATION_BRAND_KEYS).where("gid != rival_gid"),
        k,
        order,
        by=["gid"],
    )
    return ranked.select("gid", "place", "rival_gid", "dist")
