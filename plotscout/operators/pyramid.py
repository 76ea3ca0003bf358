"""Compute sums within a radius in a single join, using a pyramid of pre-aggregated squares.

Right features are grouped into grid squares, which are rolled up into progressively larger ones.
Each square stores its members' sums and, like a feature, two bounding circles: every member is at
most -r_in from its centre, and none extends beyond r_out. The bounds check for a pair therefore
also applies to a whole square. Only squares on the boundary of a left feature's search area are
expanded, so the cost scales with the perimeter rather than the area.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from plotscout.functions.sql import BOUNDS, BOX, CENTRE_X, CENTRE_Y, length, number
from plotscout.operators.frames import attach, aggregate_by_key, stack, summarize
from plotscout.operators.grid import circle_distance_sql, grid_join
from plotscout.operators.layer import SIZE_CLASS, Layer, row_bytes
from plotscout.operators.spatial import (
    SpatialPredicate,
    needs_exact_test,
    tested_apart,
    with_tests,
)
from plotscout.runtime import run_concurrently, materialize
from plotscout.settings import PYRAMID_ROW_BYTES

# Top-level squares are about as wide as the radius, and each lower level halves the width.
_MAX_LEVELS = 6
# Shallower pyramids expand nearly every square, and bounds checks then resolve most pairs.
_DEEP_PYRAMID_LEVELS = 3


def sum_with_pyramid(
    left: Layer,
    right: Layer,
    sums: Mapping[str, tuple[str, SpatialPredicate]],
    *,
    keep: Sequence[str] = (),
    key: Sequence[str] = ("gid",),
    outer: bool = True,
    on: Sequence[str] = (),
    fewest_levels: int = 1,
    cases: str | None = None,
) -> DataFrame:
    """Compute sums like `sum_nearby`, where each sum is over a numeric column of a polygon layer.

    If the pyramid would have fewer than `fewest_levels` levels, the features are joined directly.
    With `cases` (see `Pyramid.rim_pairs`), `key` must uniquely identify a case, and `keep` must
    not include `shape`.
    """
    flag_cols = {predicate: f"passes_{name}" for name, (_, predicate) in sums.items()}
    value_cols = sorted({col for col, _ in sums.values()})
    radius = max(p.radius for p in flag_cols)
    build_pyramid = partial(Pyramid.of, right, value_cols, radius, on, fewest_levels)
    materialized_left, pyramid = run_concurrently(
        left.rows.sparkSession, left.materialized, build_pyramid
    )
    left = replace(materialized_left, dealt=left.dealt)
    pairs = pyramid.rim_pairs(left, [*flag_cols], cases)
    evaluate_predicates = (
        tested_apart if len(pyramid.sides) < _DEEP_PYRAMID_LEVELS else with_tests
    )
    flagged = evaluate_predicates(
        pairs, left, right, **{name: p for p, name in flag_cols.items()}
    )
    kept_cols = [
        *key,
        *(name for name in keep if name not in key and "shape" not in keep),
    ]
    values = (
        f"if({flag_cols[p]}, other_{col}, NULL) AS {name}"
        for name, (col, p) in sums.items()
    )
    queries = _explode_cases(left.rows, cases) if cases else left.rows
    terms = stack(
        [flagged.selectExpr(*kept_cols, *values), *[queries.select(kept_cols)] * outer]
    )
    totals = aggregate_by_key(
        terms, key, kept_cols, *(f"sum({name}) AS {name}" for name in sums)
    )
    if "shape" not in keep:
        return totals
    return attach(
        left.rows.select(*key, *(name for name in keep if name not in key)), totals, key
    )


class Pyramid(NamedTuple):
    """A layer's top-level squares (`top`) and each level's square size (`sides`, finest first).

    There are no levels if the features are nearly as wide as the radius; `top` is then the layer.
    """

    top: Layer
    sides: Sequence[float]
    values: Sequence[str]
    on: Sequence[str]

    @classmethod
    def of(
        cls,
        layer: Layer,
        values: Sequence[str],
        radius: float,
        on: Sequence[str] = (),
        fewest_levels: int = 1,
    ) -> Pyramid:
        """Build a pyramid that sums `values`, grouped by `on`, for searches within `radius`."""
        max_power = round(math.log2(max(radius, 1)))
        sides = (
            2.0**power for power in range(max_power - _MAX_LEVELS + 1, max_power + 1)
        )
        sides = [side for side in sides if side > layer.typical_size]
        top = layer.select(*on, *values, "1L AS n_features")
        if len(sides) < max(fewest_levels, 1):
            return cls(top, [], values, on)
        return cls(
            _build_top_squares(top, [*values, "n_features"], on, sides),
            sides,
            values,
            on,
        )

    def rim_pairs(
        self,
        left: Layer,
        predicates: Sequence[SpatialPredicate],
        cases: str | None = None,
    ) -> DataFrame:
        """Grid-join `left` to the pyramid, expanding only squares that bounds cannot resolve.

        A square whose bounds resolve all predicates stays a single row, with its members' summed
        values and a null `other_shape`.

        `cases` names a left column holding an array of structs, one per search around the same
        geometry. The geometry is joined once using its own columns, which must describe its widest
        search. Each pair is then exploded by case, with the case's fields replacing those columns.
        """
        top, sides, values, on = self
        radius = max(predicate.radius for predicate in predicates)
        limit = f"greatest(0D, {', '.join(predicate.radius_sql for predicate in predicates)})"
        # Full squares are costly to replicate but cheap to test, so deep pyramids use larger cells.
        cell_size = (
            sides[-1] * (2 if len(sides) < _DEEP_PYRAMID_LEVELS else 4)
            if sides
            else None
        )
        pairs = grid_join(
            left,
            top,
            radius,
            on=on,
            limit=limit,
            cell_size=cell_size,
            weight="n_features",
        )
        if cases:
            pairs = _explode_cases(pairs, cases).where(
                f"{circle_distance_sql('r_out', left, top)} <= {limit}"
            )
        on_boundary = " OR ".join(needs_exact_test(p, left, top) for p in predicates)
        explode_sql = f"explode_outer(if({on_boundary}, other_members, NULL)) AS _m"
        for level in reversed(range(len(sides))):
            fields = [
                *BOUNDS,
                "centre_x",
                "centre_y",
                *values,
                *["shape"] * (level == 0),
            ]
            pairs = pairs.selectExpr(
                "* EXCEPT (other_members)", explode_sql
            ).selectExpr(
                f"* EXCEPT (_m, {', '.join(f'other_{name}' for name in fields)})",
                *(
                    f"if(_m IS NULL, other_{name}, _m.{name}) AS other_{name}"
                    for name in fields
                ),
                *["_m.members AS other_members"] * (level > 0),
            )
            pairs = pairs.where(f"{circle_distance_sql('r_out', left, top)} <= {limit}")
        return pairs


def _explode_cases(df: DataFrame, cases: str) -> DataFrame:
    fields = df.schema[cases].dataType.elementType.names
    return df.drop(*fields).selectExpr(f"* EXCEPT ({cases})", f"inline({cases})")


def _build_top_squares(
    layer: Layer, values: Sequence[str], on: Sequence[str], sides: list[float]
) -> Layer:
    """Return the top-level squares with nested `members`, plus features too wide for a square."""
    max_size_class = round(math.log2(sides[-1]))
    centres = f"{CENTRE_X} AS centre_x", f"{CENTRE_Y} AS centre_y"
    square_indices = (f"floor(centre_{axis} / {number(sides[-1])})" for axis in "xy")
    nodes = layer.rows.where(f"{SIZE_CLASS} <= {max_size_class}").selectExpr(
        "*", *centres
    )
    nodes = nodes.selectExpr("*", f"xxhash64({', '.join(square_indices)}) AS tree")
    max_row_bytes = PYRAMID_ROW_BYTES.get(nodes.sparkSession)
    if (
        layer.n_bytes > max_row_bytes
    ):  # Salt dense squares to split their features across rows
        salt_count = (
            f"ceil(sum({row_bytes(layer.rows.schema)}) / {max_row_bytes}) AS shares"
        )
        nodes = attach(
            nodes, summarize(nodes, [*on, "tree"], salt_count), [*on, "tree"]
        ).selectExpr(
            "* EXCEPT (tree, shares)",
            "xxhash64(tree, pmod(xxhash64(shape), shares)) AS tree",
        )
    nodes = nodes.repartition(*on, "tree")
    payload_col = "shape"
    for side in sides:
        nodes = _roll_up_level(nodes, payload_col, values, [*on, "tree"], side)
        payload_col = "members"

    # Members can extend past their square, making it one size class larger.
    # Each level adds at most one row per feature.
    bytes_by_size = {
        size: n for size, n in layer.bytes_by_size.items() if size > max_size_class
    }
    top_dfs = [nodes.drop("tree", "centre_x", "centre_y")]
    top_dfs.append(
        layer.rows.where(
            f"{SIZE_CLASS} > {max_size_class}" if bytes_by_size else "false"
        )
    )
    largest_shape = layer.largest_shape if bytes_by_size else 0
    nested_bytes = (layer.n_bytes - sum(bytes_by_size.values())) * (len(sides) + 1)
    bytes_by_size[max_size_class + 1] = (
        bytes_by_size.get(max_size_class + 1, 0) + nested_bytes
    )
    return Layer(
        materialize(stack(top_dfs)),
        layer.count,
        bytes_by_size,
        largest_shape,
        layer.width,
    )


def _roll_up_level(
    nodes: DataFrame,
    payload_col: str,
    values: Sequence[str],
    keys: Sequence[str],
    side: float,
) -> DataFrame:
    """Aggregate nodes into the parent squares that contain their centres."""
    member_fields = ", ".join([*BOUNDS, "centre_x", "centre_y", *values, payload_col])
    squares = summarize(
        nodes,
        [
            *keys,
            *(f"floor(centre_{axis} / {number(side)}) AS _{axis}" for axis in "xy"),
        ],
        *(f"{name[1:]}({name}) AS {name}" for name in BOX),
        *(f"sum({name}) AS {name}" for name in values),
        f"collect_list(struct({member_fields})) AS members",
    ).selectExpr(
        "* EXCEPT (_x, _y)", f"{CENTRE_X} AS centre_x", f"{CENTRE_Y} AS centre_y"
    )
    offset = length("m.centre_x - centre_x", "m.centre_y - centre_y")
    return squares.selectExpr(
        "*",
        f"array_min(transform(members, m -> m.r_in - {offset})) AS r_in",
        f"array_max(transform(members, m -> m.r_out + {offset})) AS r_out",
    )
