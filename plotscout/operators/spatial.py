"""Spatial joins that refine grid join candidates with exact geometry tests.

Bounding circles resolve most pairs in the JVM. Only the shapes of unresolved pairs are sent
to Python, and none are sent when points are joined to a layer with `edges`. For every join here,
pass the larger layer on the left. Right columns are prefixed with `other_`, and extra options
are forwarded to `grid_join`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from plotscout.functions import edges
from plotscout.functions.geometry import (
    distance_to_point,
    shape_distance,
    shapes_within,
    shared_area,
    touches_buffer,
    touches_point_buffer,
)
from plotscout.functions.kernels.buffers import INNER_RADIUS_RATIO
from plotscout.functions.sql import evaluate_once, length, number
from plotscout.operators.frames import attach, aggregate_by_key, summarize
from plotscout.operators.grid import (
    CELL_DISTANCE,
    CENTRE_DISTANCE,
    boxes_within_sql,
    circle_distance_sql,
    grid_join,
)
from plotscout.operators.layer import Layer

_CELLS_PER_RADIUS = 8
_PAIR_ONLY_COLUMNS = (
    "other_shape other_edges centre_x centre_y other_centre_x other_centre_y".split()
)


class SpatialPredicate(NamedTuple):
    """A predicate on pairs of features; see `TOUCHES`, `within` and `in_buffer`.

    Pairs within `sure_share` times the radius match without an exact test.
    """

    radius: float
    radius_sql: str
    buffered: bool = False
    sure_share: float = 1.0


def within(radius: float, radius_sql: str | None = None) -> SpatialPredicate:
    """Match on exact distance within `radius`, or a per-row `radius_sql` that never exceeds it."""
    return SpatialPredicate(radius, f"({radius_sql or number(radius)})")


def in_buffer(radius: float, radius_sql: str | None = None) -> SpatialPredicate:
    """Test intersection with the polygonal buffer of the pair's point, or else its left feature."""
    return within(radius, radius_sql)._replace(
        buffered=True, sure_share=INNER_RADIUS_RATIO
    )


def approx_within(near: float, far: float) -> SpatialPredicate:
    """Match all pairs within `near` and none beyond `far`, so few need an exact test."""
    return within(near)._replace(sure_share=far / near if near else 1.0)


TOUCHES = within(0)


def _get_operands(left: Layer, right: Layer) -> list[str]:
    """Return the input columns for an exact test on a pair."""
    if left.points and right.points:
        raise ValueError("This test needs polygons on at least one side")
    if left.points:
        return ["other_shape", "xmin", "ymin"]
    return (
        ["shape", "other_xmin", "other_ymin"]
        if right.points
        else ["other_shape", "shape"]
    )


def _get_edge_operands(left: Layer, right: Layer) -> tuple[str, str] | None:
    """Return the polygon and point column prefixes, or None if neither layer stores edges."""
    if "edges" not in left.geometry + right.geometry:
        return None
    if not left.points and not right.points:
        raise ValueError("A layer of edges can be joined only with points")
    return ("other_", "") if left.points else ("", "other_")


def _null_unless(condition: str, columns: Sequence[str]) -> list[Column]:
    return [expr(f"if({condition}, {name}, NULL)") for name in columns]


def _bounds_test_sql(predicate: SpatialPredicate, left: Layer, right: Layer) -> str:
    """Build SQL that evaluates the predicate from a pair's bounds, or is null if inconclusive."""
    max_dist, min_dist = (
        circle_distance_sql(circle, left, right, "_gap") for circle in ("r_in", "r_out")
    )
    boxes_intersect = "true" if predicate.radius else boxes_within_sql(0)
    return f"""CASE
        WHEN {max_dist} <= {number(predicate.sure_share)} * {predicate.radius_sql} THEN true
        WHEN {min_dist} <= {predicate.radius_sql} AND {boxes_intersect} THEN NULL
        ELSE false
    END"""


def needs_exact_test(predicate: SpatialPredicate, left: Layer, right: Layer) -> str:
    """Build SQL that is true when a pair's bounding circles cannot resolve the predicate."""
    max_dist, min_dist = (
        circle_distance_sql(circle, left, right) for circle in ("r_in", "r_out")
    )
    match_threshold = f"{number(predicate.sure_share)} * {predicate.radius_sql}"
    return f"({max_dist} > {match_threshold} AND {min_dist} <= {predicate.radius_sql})"


def _exact_test(
    predicate: SpatialPredicate, operands: Sequence[str], radius: Column
) -> Column:
    if len(operands) == 2:
        return (touches_buffer if predicate.buffered else shapes_within)(
            *operands, radius
        )
    if predicate.buffered:
        return touches_point_buffer(*operands, radius)
    return distance_to_point(*operands) <= radius


def with_tests(
    pairs: DataFrame, left: Layer, right: Layer, **tests: SpatialPredicate
) -> DataFrame:
    """Add a boolean result column for each predicate to a grid join of two layers."""
    distance_df = pairs.selectExpr("*", f"{CENTRE_DISTANCE} AS _gap")
    return _with_exact_tests(
        _with_bounds_tests(distance_df, left, right, tests), left, right, tests
    )


def tested_apart(
    pairs: DataFrame, left: Layer, right: Layer, **tests: SpatialPredicate
) -> DataFrame:
    """Like `with_tests`, but optimized for radius joins, where bounds resolve most pairs.

    The join runs twice, so resolved pairs stay in the JVM and only unresolved pairs go to Python.
    """
    # A task-dependent column blocks filter pushdown. Pushed into the join condition, the filter
    # would repeat the distance expression until the generated code is too large to compile.
    # Referencing the geometry columns makes both runs read the same columns and reuse shuffles.
    geometry_columns = (
        name
        for name in pairs.columns
        if name.removeprefix("other_") in ("shape", "edges")
    )
    pushdown_barrier = " + ".join(
        ["spark_partition_id()", *(f"int({name} IS NULL)" for name in geometry_columns)]
    )
    distance_df = pairs.selectExpr(
        "*", f"{CENTRE_DISTANCE} + 0 * ({pushdown_barrier}) AS _gap"
    )
    pairs = _with_bounds_tests(distance_df, left, right, tests)
    is_unresolved = expr(" OR ".join(f"{name} IS NULL" for name in tests))
    return _with_exact_tests(pairs.where(is_unresolved), left, right, tests).union(
        pairs.where(~is_unresolved)
    )


def _with_bounds_tests(
    distance_df: DataFrame,
    left: Layer,
    right: Layer,
    tests: Mapping[str, SpatialPredicate],
) -> DataFrame:
    return distance_df.selectExpr(
        "* EXCEPT (_gap)",
        *(
            f"{_bounds_test_sql(predicate, left, right)} AS {name}"
            for name, predicate in tests.items()
        ),
    )


def _with_exact_tests(
    pairs: DataFrame, left: Layer, right: Layer, tests: Mapping[str, SpatialPredicate]
) -> DataFrame:
    """Run exact tests to fill in the results that the bounds checks left unresolved."""
    if (
        left.points
        and right.points
        and not any(predicate.buffered for predicate in tests.values())
    ):
        return pairs
    is_unresolved = " OR ".join(f"{name} IS NULL" for name in tests)
    if prefixes := _get_edge_operands(left, right):
        return _with_edge_tests(pairs, *prefixes, is_unresolved, tests)

    # Copy shapes out of the join only for unresolved pairs.
    operands = [f"_{name}" for name in _get_operands(left, right)]
    pairs = pairs.selectExpr(
        "*", *(f"if({is_unresolved}, {name[1:]}, NULL) AS {name}" for name in operands)
    )
    has_operands = " AND ".join(f"{name} IS NOT NULL" for name in operands)
    results = {}
    for name, predicate in tests.items():
        radius = expr(
            f"if({name} IS NULL AND {has_operands}, {predicate.radius_sql}, NULL)"
        )
        results[name] = coalesce(name, _exact_test(predicate, operands, radius))
    return pairs.withColumns(results).drop(*operands)


def _with_edge_tests(
    pairs: DataFrame,
    polygon_prefix: str,
    point_prefix: str,
    is_unresolved: str,
    tests: Mapping[str, SpatialPredicate],
) -> DataFrame:
    """Evaluate all predicates on polygon edges, computing each unresolved pair's distance once."""

    def exact_test_sql(predicate: SpatialPredicate) -> str:
        if predicate.buffered:
            return edges.touches_point_buffer(
                polygon_prefix, point_prefix, predicate.radius_sql, "_apart"
            )
        return f"_apart <= {predicate.radius_sql}"

    masked_coords = {
        f"_{name}": when(expr(is_unresolved), col(point_prefix + name))
        for name in ("xmin", "ymin")
    }
    distance = expr(edges.point_distance(polygon_prefix, "_"))
    distance_df = _with_distance(pairs.withColumns(masked_coords), "_apart", distance)
    results = {
        name: coalesce(name, expr(exact_test_sql(predicate)))
        for name, predicate in tests.items()
    }
    return distance_df.withColumns(results).drop("_apart", *masked_coords)


def _with_distance(pairs: DataFrame, name: str, distance: Column) -> DataFrame:
    """Add the distance in its own projection, to enable codegen and avoid later geometry copies."""
    distance_df = pairs.withColumn("_dist", distance)
    return distance_df.select("*", evaluate_once(name, col("_dist"))).drop("_dist")


def filter_passing_pairs(evaluated_pairs: DataFrame, name: str) -> DataFrame:
    """Filter pairs on a `with_tests` column. A plain filter would evaluate the predicate twice."""
    return (
        evaluated_pairs.select("*", evaluate_once("_keep", expr(name)))
        .where("_keep")
        .drop("_keep", name)
    )


def pair_distance(left: Layer, right: Layer, radius: float) -> Column:
    """Return each grid join pair's distance if within `radius`, else a larger value or null."""
    if left.points and right.points:
        return expr(CENTRE_DISTANCE)
    if prefixes := _get_edge_operands(left, right):
        return expr(edges.point_distance(*prefixes))
    operands = _null_unless("other_xmin IS NOT NULL", _get_operands(left, right))
    if left.points or right.points:
        return distance_to_point(*operands)
    return shape_distance(*operands, expr(number(radius)))


def spatial_join(
    left: Layer,
    right: Layer,
    predicate: SpatialPredicate = TOUCHES,
    how: str = "inner",
    *,
    key: Sequence[str] = ("gid",),
    **options: Any,
) -> DataFrame:
    """Join two layers on an exact spatial predicate.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        key: Non-null columns that identify a left feature; unused by inner joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unknown join type {how!r}")
    left = left if how == "inner" else left.materialized()
    pairs = grid_join(
        left, right, predicate.radius, limit=predicate.radius_sql, **options
    )
    evaluate = tested_apart if predicate.radius and left.stored else with_tests
    matched = filter_passing_pairs(
        evaluate(pairs, left, right, passes=predicate), "passes"
    ).drop(*_PAIR_ONLY_COLUMNS)
    if how == "inner":
        return matched
    matched = matched.drop(*(name for name in left.rows.columns if name not in key))
    matched = matched if how == "left" else matched.select(*key).distinct()
    return left.rows.join(matched, list(key), how)


def distance_join(
    left: Layer, right: Layer, radius: float, **options: Any
) -> DataFrame:
    """Return the pairs that are at most `radius` apart, with their distance as `dist`."""
    pairs = grid_join(left, right, radius, **options)
    distance_df = _with_distance(pairs, "dist", pair_distance(left, right, radius))
    return distance_df.where(f"dist <= {number(radius)}").drop(*_PAIR_ONLY_COLUMNS)


def overlap_join(left: Layer, right: Layer, **options: Any) -> DataFrame:
    """Return pairs of shapes that may overlap, with their intersection area as `common`.

    Shapes must not self-intersect, and the left layer must have an `area` column.
    """
    is_contained = f"{CENTRE_DISTANCE} + r_out <= other_r_in"
    exact_area = shared_area(
        *_null_unless(f"NOT {is_contained}", ["shape", "other_shape"])
    )
    overlap_area = coalesce(expr(f"if({is_contained}, area, NULL)"), exact_area)
    pairs = grid_join(left, right, **options).select(
        "*", evaluate_once("common", overlap_area)
    )
    return pairs.drop(*_PAIR_ONLY_COLUMNS)


def sum_nearby(
    left: Layer,
    right: Layer,
    sums: Mapping[str, tuple[str, SpatialPredicate]],
    *,
    keep: Sequence[str] = (),
    key: Sequence[str] = ("gid",),
    outer: bool = True,
    **options: Any,
) -> DataFrame:
    """For each left feature, sum values over the right features that match a predicate.

    Pairs are aggregated map-side, so they are never shuffled.

    Args:
        sums: Maps each output column to the SQL expression to sum and the predicate to match.
            Nulls are ignored, and the sum is null if nothing matches.
        keep: Left columns to include in the output.
        key: Columns that identify a left feature.
        outer: Whether features with nothing nearby must also be included.
    """
    flag_columns = {
        predicate: f"passes_{name}" for name, (_, predicate) in sums.items()
    }
    tests = {name: predicate for predicate, name in flag_columns.items()}
    limit = (
        f"greatest(0D, {', '.join(predicate.radius_sql for predicate in flag_columns)})"
    )
    radius = max(predicate.radius for predicate in flag_columns)
    left = replace(left.materialized(), dealt=left.dealt)
    pairs = grid_join(left, right, radius, outer=outer, limit=limit, **options)
    evaluated_pairs = tested_apart(pairs, left, right, **tests)
    aggregates = (
        f"sum(if({flag_columns[predicate]}, {value}, NULL)) AS {name}"
        for name, (value, predicate) in sums.items()
    )
    if "shape" not in keep:
        return aggregate_by_key(evaluated_pairs, key, keep, *aggregates)
    features = left.rows.select(*key, *(name for name in keep if name not in key))
    return attach(features, summarize(evaluated_pairs, key, *aggregates), key)


def count_within(left: Layer, points: Layer, radii: Mapping[str, float]) -> DataFrame:
    """Count the points within each radius of each left `gid`, with one column per radius.

    Points that are inside or outside each radius for an entire cell are pre-aggregated into one
    representative row. Only points near a radius boundary are paired individually with every
    left feature.
    """

    def preaggregate_points(cell_points: DataFrame) -> DataFrame:
        max_dist = length("abs(xmin - mid_x) + half", "abs(ymin - mid_y) + half")
        possible_matches, certain_matches = (
            " + ".join(
                f"int({distance} <= {number(radius)})" for radius in radii.values()
            )
            for distance in (CELL_DISTANCE, max_dist)
        )
        boundary_keys = (
            f"if({possible_matches} = {certain_matches}, NULL, {name}) AS _{name}"
            for name in ("xmin", "ymin")
        )
        other_columns = [
            name for name in cell_points.columns if name not in ("cell", "copies")
        ]
        aggregated = summarize(
            cell_points.where(f"{CELL_DISTANCE} <= {number(max(radii.values()))}"),
            ["cell", f"{certain_matches} AS _radii", *boundary_keys],
            *(f"first({name}) AS {name}" for name in other_columns),
            "sum(copies) AS copies",
        )
        return aggregated.select(cell_points.columns)

    sums = {name: ("other_copies", within(radius)) for name, radius in radii.items()}
    cell_size = max(max(radii.values()) / _CELLS_PER_RADIUS, 4 * left.typical_size)
    counts = sum_nearby(
        left,
        points.merge_copies(),
        sums,
        cell_size=cell_size,
        prune=preaggregate_points,
    )
    return counts.fillna(0)
