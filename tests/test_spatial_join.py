"""Tests that compare spatial joins with brute-force results and check their physical plans."""

import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from plotscout.operators import spatial
from plotscout.operators.layer import Layer, usable
from plotscout.operators.nearest import find_nearest_point
from plotscout.operators.regions import RegionalLayer
from plotscout.operators.skew import find_hot_keys, salted
from plotscout.operators.spatial import (
    TOUCHES,
    count_within,
    in_buffer,
    spatial_join,
    sum_nearby,
    within,
)
from plotscout.settings import HOT_KEY_PAIRS
from plotscout.sources.layers import read_selection, read_table
from tests import plain_geometry as plain
from tests import tables
from tests.checks import assert_same_rows, get_physical_plan
from tests.plain_model import Features


def make_layer(spark, geometries, **columns):
    """Return the features as both a Spark-backed Layer and in-memory reference rows."""
    is_point_layer = geometries[0]["kind"] == "Point"
    table = pa.table(
        {
            "gid": range(len(geometries)),
            **columns,
            "geometry": pa.array(geometries, tables.GEOMETRY),
        }
    )
    rows = [
        SimpleNamespace(**row, shape=plain.Shape.read(row["geometry"], is_point_layer))
        for row in table.to_pylist()
    ]
    return Layer.of(
        usable(spark.createDataFrame(table), "gid", *columns, points=is_point_layer)
    ), Features(rows)


def generate_mixed_size_shapes(seed, count):
    """Generate shapes near the origin with radii of 8 m to 9,000 km; about a third are identical."""
    rng = random.Random(seed)
    radii = [*rng.choices([8, 40, 150], k=count), 900, 7e3, 2e5, 9e6]
    circles = [
        (rng.uniform(-1500, 1500) + r * 0.8, rng.uniform(-1500, 1500), r) for r in radii
    ]
    shapes = [
        tables.geometry(tables.generate_polygons(rng, *circle)) for circle in circles
    ]
    annulus = [
        tables.generate_ring(rng, 0, 0, 2400, 120, 0.1),
        tables.generate_ring(rng, 0, 0, 1200, 80, 0.1),
    ]
    return [*shapes, tables.geometry([annulus]), *shapes[:1] * (count // 2)]


def generate_scattered_points(seed, count):
    rng = random.Random(seed)
    coords = [
        (rng.randint(-40, 40) * 50, rng.randint(-40, 40) * 50) for _ in range(count)
    ]
    return [tables.point(*xy) for xy in coords + coords[:1] * (count // 2)]


@pytest.fixture(scope="module")
def layers(either_spark):
    return {
        "lots": make_layer(either_spark, generate_mixed_size_shapes(1, 120)),
        "areas": make_layer(either_spark, generate_mixed_size_shapes(2, 80)),
        "points": make_layer(either_spark, generate_scattered_points(3, 60)),
    }


@pytest.mark.parametrize(
    ("names", "predicate", "cell_size", "passes"),
    [
        ("lots areas", TOUCHES, None, lambda a, b: plain.distance(a, b) == 0),
        ("lots areas", TOUCHES, 16, lambda a, b: plain.distance(a, b) == 0),
        ("lots areas", within(300), 1e6, lambda a, b: plain.distance(a, b) <= 300),
        ("lots areas", in_buffer(500), None, lambda a, b: plain.in_buffer(b, a, 500)),
        ("lots points", within(200), None, lambda a, b: plain.distance(a, b) <= 200),
        ("points areas", in_buffer(500), None, lambda a, b: plain.in_buffer(b, a, 500)),
        ("points points", within(250), None, lambda a, b: plain.distance(a, b) <= 250),
    ],
)
def test_returns_each_matching_pair_once(layers, names, predicate, cell_size, passes):
    (left, left_rows), (right, right_rows) = (layers[name] for name in names.split())
    pairs_df = spatial_join(left, right, predicate, cell_size=cell_size).select(
        "gid", "other_gid"
    )
    expected = [
        (a.gid, b.gid)
        for a in left_rows
        for b in right_rows
        if passes(a.shape, b.shape)
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_outer_semi_and_anti_joins(layers):
    (lots, lot_rows), (points, point_rows) = layers["lots"], layers["points"]
    matches = {
        lot.gid: [p.gid for p in point_rows.within(lot.shape, 200)] for lot in lot_rows
    }
    expected = {
        "left": [
            (gid, point_gid)
            for gid, point_gids in matches.items()
            for point_gid in point_gids or [None]
        ],
        "left_semi": [(gid,) for gid in matches if matches[gid]],
        "left_anti": [(gid,) for gid in matches if not matches[gid]],
    }
    for how, rows in expected.items():
        joined_df = spatial_join(lots, points, within(200), how)
        assert_same_rows(
            joined_df.select(joined_df.colRegex("`.*gid`")).collect(), rows
        )


def test_sum_nearby_matches_pairwise_sums(layers):
    (lots, lot_rows), (areas, area_rows) = layers["lots"], layers["areas"]
    aggregations = {"touched": ("1", TOUCHES), "reached": ("other_gid", in_buffer(500))}
    expected = [
        (
            lot.gid,
            len(area_rows.within(lot.shape)),
            sum(a.gid for a in area_rows.in_buffer_of(lot.shape, 500)),
        )
        for lot in lot_rows
    ]
    assert_same_rows(
        sum_nearby(lots, areas, aggregations).fillna(0).collect(), expected
    )


@pytest.mark.parametrize("radius", [150, 5000])
def test_nearest_point_breaks_ties_by_gid(either_spark, layers, radius):
    points, point_rows = layers["points"]
    for left, rows in (
        layers["lots"],
        make_layer(either_spark, generate_scattered_points(4, 300)),
    ):
        nearest = [(row.gid, *point_rows.nearest(row.shape, radius)) for row in rows]
        expected = [
            (gid, point and point.gid, point and dist) for gid, dist, point in nearest
        ]
        assert_same_rows(
            find_nearest_point(left, points, radius, ["gid"]).collect(), expected
        )


def test_hot_key_is_salted_on_both_join_sides(large_spark):
    skewed_df = large_spark.range(200).selectExpr("id", "7 AS cell")
    hot_keys = find_hot_keys(skewed_df, skewed_df, ["cell"])
    left_df, right_df = (
        salted(skewed_df, hot_keys, ["cell"], is_left) for is_left in (True, False)
    )
    salt_counts = (
        left_df.join(right_df, ["cell", "salt"]).groupBy("salt").count().collect()
    )
    assert sum(row["count"] for row in salt_counts) == 200 * 200
    assert max(row["count"] for row in salt_counts) < 200 * 200 / 25


def test_salting_limits_pairs_per_bucket_at_default_settings(spark):
    skewed_df = spark.range(50_000).selectExpr("id", "7 AS cell")
    hot_keys = find_hot_keys(skewed_df, skewed_df, ["cell"])
    left_counts, right_counts = (
        dict(
            salted(skewed_df, hot_keys, ["cell"], is_left)
            .groupBy("salt")
            .count()
            .collect()
        )
        for is_left in (True, False)
    )
    pair_counts = [left_counts[salt] * right_counts[salt] for salt in left_counts]
    assert (
        sum(pair_counts) == 50_000**2 and max(pair_counts) < 1.1 * HOT_KEY_PAIRS.default
    )


def test_only_unresolved_pairs_are_sent_to_python_udf(spark, monkeypatch):
    @arrow_udf("boolean")
    def fail_on_resolved_pairs(
        shape: pa.Array, other: pa.Array, radius: pa.Array
    ) -> pa.Array:
        if radius.null_count:
            raise ValueError("a settled pair was sent to Python")
        return radius.is_valid()

    monkeypatch.setattr(spatial, "shapes_within", fail_on_resolved_pairs)
    lots, _ = make_layer(spark, generate_mixed_size_shapes(1, 60))
    assert sum_nearby(lots, lots, {"near": ("1", within(500))}).collect()


def test_cell_aggregated_counts_match_brute_force_counts(either_spark):
    lots, lot_rows = make_layer(either_spark, generate_mixed_size_shapes(5, 30))
    points, point_rows = make_layer(either_spark, generate_scattered_points(6, 400))
    expected = [
        (
            lot.gid,
            *(len(point_rows.within(lot.shape, radius)) for radius in (900, 3000)),
        )
        for lot in lot_rows
    ]
    assert_same_rows(
        count_within(lots, points, {"near": 900, "far": 3000}).collect(), expected
    )


def test_batch_reads_only_nearby_regions(large_spark):
    towns = [tables.box(n * 40_000, 0, n * 40_000 + 90, 90) for n in range(-200, 200)]
    regional_layer = RegionalLayer.of(
        make_layer(large_spark, [tables.box(0, 0, 9e5, 9e5), *towns])[0]
    )
    nearby = regional_layer.near(
        make_layer(large_spark, [tables.point(30_000, 0)])[0], 10_000
    )
    assert {0, 202} <= {
        row.gid for row in nearby.rows.collect()
    } and nearby.count < len(towns) / 4
    assert (
        regional_layer.near(
            make_layer(large_spark, [tables.box(0, 0, 9e6, 1)])[0], 0
        ).count
        == 401
    )


def test_selection_uses_equi_joins_and_broadcasts_only_small_tables(
    either_spark, spark, town
):
    plan = get_physical_plan(read_selection(either_spark, town).result())
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "BatchEvalPython" not in plan and "SinglePartition, ENSURE" not in plan
    assert ("SortMergeJoin [cell#" in plan and "salt" in plan) == (
        either_spark is not spark
    )


def test_layer_read_prunes_columns_and_pushes_down_filters(spark, town):
    plan = get_physical_plan(
        usable(read_table(spark, town, "parcels"), "gid").where("gid > 3")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "GreaterThan(gid,3)" in plan and "address" not in plan
