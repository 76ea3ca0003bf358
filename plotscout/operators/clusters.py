"""Grid-based DBSCAN clustering that avoids pairwise distances in dense regions.

Grid squares are small enough that all points in one are neighbours. If a square has enough points,
they are all core points, and clusters are formed by linking squares (Gan and Tao, SIGMOD 2015).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plotscout.functions.sql import BOX, length, number
from plotscout.operators.components import connected_components
from plotscout.operators.frames import attach, stack, summarize
from plotscout.operators.layer import Layer
from plotscout.operators.nearest import find_nearest_pairs, find_nearest_point
from plotscout.operators.spatial import spatial_join, within
from plotscout.runtime import run_concurrently, materialize

_SQUARES_PER_RADIUS = 1.5
_SQUARE_KEYS = ["square_x", "square_y"]
# Offsets to squares that can hold neighbours, including (0, 0). Each pair is covered only once.
_NEIGHBOUR_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) >= (0, 0)
]
# A square's westernmost, southernmost, easternmost and northernmost points.
_EXTREME_POINTS_SQL = """array(
    min_by(struct(xmin AS x, ymin AS y), xmin), min_by(struct(xmin AS x, ymin AS y), ymin),
    max_by(struct(xmin AS x, ymin AS y), xmin), max_by(struct(xmin AS x, ymin AS y), ymin)
)"""


def _classify_positions(points: Layer, radius: float, min_points: int) -> Layer:
    """Return the distinct positions, each with its lowest gid, grid square and `core` flag."""
    square_size = number(radius / _SQUARES_PER_RADIUS)
    positions = points.merge_copies("min(gid) AS gid")
    df = positions.rows.selectExpr(
        "*",
        f"floor(xmin / {square_size}) AS square_x",
        f"floor(ymin / {square_size}) AS square_y",
    )
    df = attach(
        df, summarize(df, _SQUARE_KEYS, "sum(copies) AS in_square"), _SQUARE_KEYS
    )
    sparse = positions.with_rows(df.where(f"in_square < {min_points:d}"))
    neighbours_df = spatial_join(sparse, positions, within(radius))
    df = df.join(
        summarize(neighbours_df, ["gid"], "sum(other_copies) AS n"), "gid", "left"
    )
    return Layer.of(
        df.selectExpr("*", f"coalesce(n, in_square) >= {min_points:d} AS core")
    )


def _find_square_edges(cores: Layer, squares_df: DataFrame, radius: float) -> DataFrame:
    """Return edges (`a`, `b`) between squares with core points within `radius` of each other."""
    radius_sql = number(radius)
    shifted_df = squares_df.selectExpr(
        "*", f"inline(array({', '.join(map(str, _NEIGHBOUR_OFFSETS))})) AS (dx, dy)"
    )
    shifted_df = shifted_df.selectExpr(
        "square_x + dx AS square_x",
        "square_y + dy AS square_y",
        "a AS b",
        "tips AS b_tips",
    )
    within_radius_sql = f"{length('p.x - q.x', 'p.y - q.y')} <= {radius_sql}"
    pairs_df = squares_df.join(shifted_df, _SQUARE_KEYS).selectExpr(
        "a",
        "b",
        "b_tips",
        f"exists(tips, p -> exists(b_tips, q -> {within_radius_sql})) AS tips_meet",
    )

    # If the extreme points do not link two squares, core points near the other's bounding box may.
    members_df = cores.rows.join(squares_df, _SQUARE_KEYS)
    box_distance_sql = length(
        "greatest(b_tips[0].x - xmin, xmin - b_tips[2].x, 0D)",
        "greatest(b_tips[1].y - ymin, ymin - b_tips[3].y, 0D)",
    )
    candidates_df = (
        pairs_df.where("NOT tips_meet")
        .join(members_df, "a")
        .where(f"{box_distance_sql} <= {radius_sql}")
    )
    targets = cores.with_rows(members_df.selectExpr("a AS b", *BOX))
    nearest_df = find_nearest_pairs(
        Layer.of(candidates_df.select("a", "b", *BOX)), targets, radius, on=["b"]
    )
    edge_dfs = [pairs_df.where("tips_meet"), nearest_df.where("dist IS NOT NULL")]
    return stack(df.select("a", "b") for df in edge_dfs).distinct()


def _cluster_core_points(cores: Layer, radius: float) -> DataFrame:
    """Return each core position's gid as `nearest_gid`, with its `cluster_id`."""
    squares_df = materialize(
        summarize(
            cores.rows, _SQUARE_KEYS, "min(gid) AS a", f"{_EXTREME_POINTS_SQL} AS tips"
        )
    )
    clusters_df = connected_components(_find_square_edges(cores, squares_df, radius))
    labelled_df = squares_df.join(
        clusters_df.selectExpr("node AS a", "component AS cluster_id"), "a"
    )
    return cores.rows.join(labelled_df, _SQUARE_KEYS).selectExpr(
        "gid AS nearest_gid", "cluster_id"
    )


def dbscan(points: Layer, radius: float, min_points: int) -> DataFrame:
    """Cluster points with DBSCAN and return each point's `gid`, `role` and `cluster_id`.

    A point is "core" if at least `min_points`, itself included, lie within `radius`. Core points
    within `radius` of each other share a cluster, identified by its lowest core gid. Other points
    are "border" and join the nearest core point in range, or "isolated" if there is none.
    """
    positions = _classify_positions(points, radius, min_points)
    cores = positions.where("core")
    non_cores = positions.where("NOT core")
    position_keys = ["xmin", "ymin"]
    clusters_df, nearest_core_df = run_concurrently(
        points.rows.sparkSession,
        lambda: _cluster_core_points(cores, radius),
        lambda: materialize(
            find_nearest_point(non_cores, cores, radius, [*position_keys, "core"])
        ),
    )
    assignments_df = stack(
        [
            cores.rows.selectExpr(*position_keys, "core", "gid AS nearest_gid"),
            nearest_core_df,
        ]
    )
    role_sql = "if(core, 'core', if(cluster_id IS NULL, 'isolated', 'border')) AS role"
    labelled_df = points.rows.join(
        assignments_df.join(clusters_df, "nearest_gid", "left"), position_keys
    )
    return labelled_df.selectExpr("gid", role_sql, "cluster_id")
