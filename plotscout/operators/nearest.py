"""Nearest-neighbour search that avoids joining each feature to every point in range."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from plotscout.functions.sql import CENTRE_X, CENTRE_Y, length, number, rounded_sort_key
from plotscout.operators.frames import summarize
from plotscout.operators.grid import CELL_DISTANCE, grid_join
from plotscout.operators.layer import Layer
from plotscout.operators.ordering import top_k
from plotscout.operators.spatial import pair_distance

_CELLS_PER_RADIUS = 4
# Distances within this tolerance may tie after rounding, so neither point prunes the other.
_TIE_MARGIN = 0.001


def _prune_candidates(
    covers: DataFrame, on: Sequence[str], leaders: Sequence[str], reach: str
) -> DataFrame:
    """Keep only the points that can be nearest or second nearest to some part of each cell.

    `leaders` names the one or two points closest to the cell centre. A point is pruned if its
    bisectors with them miss the cell (the filtering test of Kanungo et al., IEEE TPAMI 24, 2002).
    """

    def may_be_closer_sql(leader: str) -> str:
        bound = f"2 * half * (abs(xmin - {leader}_xmin) + abs(ymin - {leader}_ymin))"
        tolerance = f"{number(2 * _TIE_MARGIN)} * (gap + 2 * half)"
        return f"gap * gap - {leader}_gap * {leader}_gap <= {bound} + {tolerance}"

    keys = ["cell", *on]
    order = ["gap", "xmin", "ymin"]
    covers = covers.where(f"{CELL_DISTANCE} <= {reach}")
    covers = covers.selectExpr("*", f"{length('xmin - mid_x', 'ymin - mid_y')} AS gap")
    candidates, rank_col = (
        (top_k(covers, 2, order, by=keys), "place") if leaders[1:] else (covers, "gap")
    )
    # Numeric columns allow hash aggregation by cell. A struct would sort all the replicated rows.
    leader_aggs = (
        f"{fn}_by({name}, {rank_col}) AS {leader}_{name}"
        for fn, leader in zip(("min", "max"), leaders)
        for name in order
    )
    return covers.join(
        summarize(candidates, keys, *leader_aggs).hint("merge"), keys
    ).where(" OR ".join(map(may_be_closer_sql, leaders)))


def find_nearest_pairs(
    left: Layer,
    points: Layer,
    radius: float,
    on: Sequence[str] = (),
    second: bool = False,
    *,
    by: Sequence[str] = (),
    wanted: str = "true",
    reach: str | None = None,
) -> DataFrame:
    """Return candidate pairs that include each left feature's nearest points within `radius`.

    With `second`, the second nearest are included too. `dist` is the pair's distance, or null on
    rows with no point in range. Callers aggregate by left feature.

    Args:
        by: Columns to group the points by. Each group is searched independently.
        wanted: SQL predicate for whether the point's group is relevant to the left feature.
        reach: SQL expression for a group's search radius, if less than `radius`. A larger `dist`
            only indicates that the group has no point within that radius.
    """
    leaders = ["leader", "runner_up"] if second else ["leader"]
    distances = (
        length(f"{CENTRE_X} - other_{n}_xmin", f"{CENTRE_Y} - other_{n}_ymin")
        for n in leaders
    )
    upper_bound = f"greatest({', '.join(d if left.points else f'{d} - r_in' for d in distances)}, 0D)"
    pairs = grid_join(
        left,
        points,
        radius,
        on=on,
        outer=True,
        limit=f"least({upper_bound} + {number(_TIE_MARGIN)}, {number(radius)})",
        where=wanted,
        cell_size=max(radius / _CELLS_PER_RADIUS, 4 * left.typical_size),
        prune=partial(
            _prune_candidates,
            on=[*on, *by],
            leaders=leaders,
            reach=reach or number(radius),
        ),
    )
    return pairs.withColumn("dist", pair_distance(left, points, radius)).selectExpr(
        "* EXCEPT (dist)", f"if(dist <= {number(radius)}, dist, NULL) AS dist"
    )


def with_nearest_distance(
    left: Layer,
    points: Layer,
    radius: float,
    on: Sequence[str] = (),
    key: Sequence[str] = ("gid",),
) -> Layer:
    """Add `dist`, the distance to the nearest point, or null if there is none within `radius`.

    Together, the `key` and `on` columns must uniquely identify a left feature.
    """
    pairs = find_nearest_pairs(left, points.merge_copies(by=on), radius, on)
    return left.regroup(pairs, "min(dist) AS dist", key=[*key, *on])


def find_nearest_point(
    left: Layer, points: Layer, radius: float, key_cols: Sequence[str]
) -> DataFrame:
    """Return `key_cols`, which uniquely identify a left feature, with `nearest_gid` and `dist`.

    Both are null if no point is within `radius`. Ties are broken by lowest gid.
    """
    pairs = find_nearest_pairs(left, points.merge_copies("min(gid) AS gid"), radius)
    candidate = f"struct({rounded_sort_key('dist')} AS rank, other_gid, dist)"
    nearest = summarize(
        pairs, key_cols, f"min(if(dist IS NULL, NULL, {candidate})) AS best"
    )
    return nearest.selectExpr(
        *key_cols, "best.other_gid AS nearest_gid", "best.dist AS dist"
    )


def find_two_nearest(left: Layer, points: Layer, radius: float) -> DataFrame:
    """Return each left `gid` with `nearest_gid`, its `dist`, and the second-nearest `next_dist`.

    `points` must be deduplicated by location, with a `gid` and a `copies` count. If the nearest has
    multiple copies, the two distances are equal. Results beyond `radius` are null.
    """
    pairs = find_nearest_pairs(left, points, radius, second=True)
    pairs = pairs.select("gid", "other_gid", "other_copies", "dist")
    return summarize(
        top_k(pairs, 2, ["dist NULLS LAST", "other_gid"], by=["gid"]),
        ["gid"],
        "min(other_gid) FILTER (WHERE place = 1 AND dist IS NOT NULL) AS nearest_gid",
        "min(dist) AS dist",
        "min(dist) FILTER (WHERE place = 2 OR other_copies > 1) AS next_dist",
    )
