"""Group touching shapes without enumerating every pair in a group of overlapping shapes."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from plotscout.functions.sql import BOX, CENTRE_X, CENTRE_Y, length
from plotscout.operators.components import connected_components
from plotscout.operators.frames import attach, stack, summarize
from plotscout.operators.grid import grid_join
from plotscout.operators.layer import Layer
from plotscout.operators.ordering import top_k
from plotscout.operators.skew import materialize_lookup
from plotscout.operators.spatial import spatial_join
from plotscout.runtime import materialize
from plotscout.settings import CELL_ROWS


def find_overlap_edges(shapes: Layer) -> DataFrame:
    """Return edges connecting each shape to the lowest gid sharing its geometry or a grid point.

    Each shape samples about a dozen points within its inner circle, on a grid scaled to its size.
    """
    points_df = shapes.rows.where("r_in > 0.01").selectExpr(
        "gid",
        "r_in",
        f"{CENTRE_X} AS x",
        f"{CENTRE_Y} AS y",
        "pow(2, floor(log2(r_in))) AS step",
    )
    for axis in "xy":
        indices_sql = (
            f"sequence(floor(({axis} - r_in) / step), floor(({axis} + r_in) / step))"
        )
        points_df = points_df.selectExpr("*", f"explode({indices_sql}) AS at_{axis}")
    points_df = points_df.where(
        f"{length('at_x * step - x', 'at_y * step - y')} < 0.999 * r_in"
    )
    keys_df = stack(
        [
            points_df.selectExpr("gid", "at_x * step AS x", "at_y * step AS y"),
            shapes.rows.selectExpr("gid", "sha2(shape, 256) AS outline"),
        ]
    )
    join_keys = ["x", "y", "outline"]
    shared_keys_df = summarize(
        keys_df, join_keys, "min(gid) AS a", "max(gid) AS last"
    ).where("a < last")
    matches_df = attach(keys_df, shared_keys_df, join_keys).where("a < gid")
    # Overlapping shapes mostly match the same lowest gids; linking those leaves one edge per shape.
    adjacency_df = summarize(
        matches_df, ["gid"], "min(a) AS a", "collect_set(a) || array(gid) AS others"
    )
    return (
        adjacency_df.selectExpr("a", "explode(others) AS b").where("a < b").distinct()
    )


def find_touching_groups(shapes: Layer) -> DataFrame:
    """Return each `gid` of a materialized layer, with the lowest gid connected to it as `group`.

    Overlap groups (`pile`) are found first. Only shapes in different overlap groups are tested
    for contact, and each touching pair of groups produces one edge.
    """
    grouped = Layer.of(
        _with_component_labels(shapes.rows, "gid", find_overlap_edges(shapes), "pile")
    )
    distinct_shapes = grouped.merge_copies(by=["pile"]).select("pile").materialized()
    extent_exprs = (f"{name[1:]}({name}) AS {name}" for name in BOX)
    groups_df = summarize(
        distinct_shapes.rows, ["pile"], "count(*) AS size", *extent_exprs
    )
    large_groups_df, n_large_groups = materialize_lookup(
        groups_df.where(f"size > {CELL_ROWS.get(groups_df.sparkSession)}")
    )
    if not n_large_groups:
        edges_df = _find_contact_edges(
            distinct_shapes, distinct_shapes, where="pile < other_pile"
        )
    else:
        small_group_shapes, large_group_shapes = (
            distinct_shapes.with_rows(
                distinct_shapes.rows.join(large_groups_df, "pile", how)
            )
            for how in ("left_anti", "left_semi")
        )
        small_group_edges_df = _find_contact_edges(
            small_group_shapes, small_group_shapes, where="pile < other_pile"
        )
        edges_df = stack(
            [
                small_group_edges_df,
                _find_contact_edges(small_group_shapes, large_group_shapes),
                _find_large_group_edges(large_group_shapes, large_groups_df),
            ]
        )
    return _with_component_labels(grouped.rows, "pile", edges_df, "group").select(
        "gid", "group"
    )


def _find_contact_edges(left: Layer, right: Layer, **options: Any) -> DataFrame:
    contacts_df = spatial_join(left, right, **options)
    endpoint_exprs = "least(pile, other_pile) AS a", "greatest(pile, other_pile) AS b"
    return contacts_df.selectExpr(*endpoint_exprs).distinct()


def _find_large_group_edges(members: Layer, extents: DataFrame) -> DataFrame:
    """Find edges between large overlap groups.

    The group pair is the join key, so members of the same group are never compared. Only members
    that intersect the other group's bounding box are candidates. One candidate is probed first;
    if it establishes the edge, the rest are skipped.
    """
    outer_radius_sql = f"{length('xmax - xmin', 'ymax - ymin')} / 2 + 0.001D"
    boxes = Layer.of(extents.selectExpr("pile", *BOX, f"{outer_radius_sql} AS r_out"))
    candidates = grid_join(members, boxes, where="pile != other_pile").selectExpr(
        *members.rows.columns,
        "least(pile, other_pile) AS a",
        "greatest(pile, other_pile) AS b",
    )
    candidates = Layer.of(candidates)
    join_keys = ["a", "b"]
    a_members = candidates.where("pile = a")
    b_members = candidates.where("pile = b")
    probes_df = top_k(a_members.rows, 1, ["-r_out", *BOX, "shape"], by=join_keys).drop(
        "place"
    )
    probe_edges_df = materialize(
        _find_contact_edges(b_members, a_members.with_rows(probes_df), on=join_keys)
    )
    unmatched = a_members.with_rows(
        a_members.rows.join(probe_edges_df, join_keys, "left_anti")
    )
    return probe_edges_df.union(_find_contact_edges(b_members, unmatched, on=join_keys))


def _with_component_labels(
    rows: DataFrame, node: str, edges: DataFrame, name: str
) -> DataFrame:
    components_df = connected_components(materialize(edges)).withColumnRenamed(
        "node", node
    )
    return rows.join(components_df, node, "left").selectExpr(
        "* EXCEPT (component)", f"coalesce(component, {node}) AS `{name}`"
    )
