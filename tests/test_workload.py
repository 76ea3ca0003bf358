"""Tests for materialization, shuffle volume and per-task load of large jobs, using small tables."""

import pytest
from pyspark.sql.functions import spark_partition_id

from plotscout.operators import layer, spatial
from plotscout.operators.grid import grid_join
from plotscout.operators.nearest import with_nearest_distance
from plotscout.operators.pyramid import sum_with_pyramid
from plotscout.operators.skew import skew_join
from plotscout.operators.spatial import count_within, within
from plotscout.plans import scores, sheets
from plotscout.settings import COPY_TASK_BYTES
from tests import tables
from tests.checks import assert_same_rows, get_physical_plan
from tests.test_crowding import make_session
from tests.test_spatial_join import make_layer


@pytest.fixture
def copied(monkeypatch):
    """Return a function that lists the layer DataFrames materialized by a given session."""

    def spy_materialize_with(df, **aggregations):
        materialized_df, metrics = original_materialize_with(df, **aggregations)
        materialized_dfs.append(materialized_df)
        return materialized_df, metrics

    materialized_dfs = []
    original_materialize_with = layer.materialize_with
    monkeypatch.setattr(layer, "materialize_with", spy_materialize_with)
    return lambda session: [df for df in materialized_dfs if df.sparkSession is session]


def write_street_tables(output_dir, num_parcels=50, **extra_tables):
    """Write a row of parcels in one zone and block, with a service 1000 units from the first."""
    base_row = {"town_id": 1, "geometry": tables.box(0, 0, 20 * num_parcels, 10)}
    parcels = [
        base_row | {"geometry": tables.box(20 * n, 0, 20 * n + 10, 10)}
        for n in range(num_parcels)
    ]
    shop = base_row | {
        "gid": 0,
        "service_type": "shop",
        "geometry": tables.point(-1000, 0),
    }
    return tables.write_tables(
        output_dir,
        parcels=tables.add_row_numbers(parcels),
        zones=[base_row | {"gid": 0, "zona": "Z", "uperm": "Vivienda y\ncomercio"}],
        blocks=[base_row | {"gid": 0, "total_pers": 7}],
        services=[shop],
        other_services=[shop],
        **extra_tables,
    )


def test_geometry_is_materialized_once_across_profiles(spark, tmp_path, copied):
    distance_caps = {"comercio": 500, "Y\nC": 1200, "io": 1500, "v": 9000, "": 1100}
    profiles = [
        {"service_type": "shop", "keyword": keyword}
        | dict(zip(tables.PROFILE_SETTINGS, (100, 1010, cap, cap / 10, 1, 1)))
        for keyword, cap in distance_caps.items()
    ]
    session = spark.newSession()
    source = write_street_tables(
        tmp_path, siting_profiles=tables.add_row_numbers(profiles, "profile_id")
    )
    expected = [
        (profile_id, gid, 1, dist := min(1000 + 20 * gid, cap), 7, dist + 7)
        for profile_id, cap in enumerate(distance_caps.values())
        for gid in range(1, 50)
    ]
    assert_same_rows(scores.site_scores_by_profile(session, source).collect(), expected)
    assert max(df.count() for df in copied(session)) == 50


def make_lot_and_shop_layers(spark):
    lot, _ = make_layer(spark, [tables.box(-10, -10, 0, 10)])
    return lot, make_layer(spark, [tables.point(100 * n, 0) for n in range(1, 201)])[0]


def test_small_layer_replication_is_distributed_across_tasks(spark):
    def record_partition_sizes(cells_df):
        partition_sizes.extend(
            n for _, n in cells_df.groupBy(spark_partition_id()).count().collect()
        )
        return cells_df

    partition_sizes, (lot, shops) = [], make_lot_and_shop_layers(
        make_session(spark, {COPY_TASK_BYTES: 1 << 20})
    )
    assert (
        grid_join(
            lot, shops.merge_copies(), 5000, cell_size=512, prune=record_partition_sizes
        ).count()
        == 50
    )
    assert max(partition_sizes) < sum(partition_sizes) / 5

    counts_df = count_within(lot, shops, {"near": 500, "far": 5000})
    assert "SortAggregate" not in get_physical_plan(
        counts_df
    ) and counts_df.collect() == [(0, 5, 50)]


def test_map_sheets_are_built_without_materializing_layers(spark, tmp_path, copied):
    session = spark.newSession()
    sheet_features_df = sheets.site_map_sheets(
        session, write_street_tables(tmp_path)
    ).select("site_gid", "layer", "gid")
    expected = [(49, "parcels", gid) for gid in range(24, 50)]
    assert_same_rows(
        sheet_features_df.collect(), [*expected, (49, "zones", 0), (49, "blocks", 0)]
    )
    assert not [df for df in copied(session) if "layer" in df.columns]


def test_skew_join_splits_hot_key_with_map_and_variant_columns(large_spark):
    payload_exprs = (
        "struct(map('height', id) AS tags) AS parcels",
        "parse_json('1') AS note",
    )
    skewed_df = large_spark.range(100).selectExpr("0L AS key", "id", *payload_exprs)
    assert (
        skew_join(skewed_df, large_spark.range(1).toDF("key"), ["key"], 100).count()
        == 100
    )


def test_only_catchment_boundary_blocks_are_evaluated_in_python(spark, monkeypatch):
    def spy_exact_tests(pairs_df, *args):
        if pairs_df.sparkSession is session:
            pair_counts.append(pairs_df.count())
        return original_exact_tests(pairs_df, *args)

    session = spark.newSession()
    pair_counts = []
    original_exact_tests = spatial._with_exact_tests
    monkeypatch.setattr(spatial, "_with_exact_tests", spy_exact_tests)
    offsets = range(-900, 900, 150)
    shapes = [tables.box(x, y, x + 140, y + 140) for x in offsets for y in offsets]
    blocks, block_rows = make_layer(session, shapes, one=[1] * len(shapes))
    lot, (lot_row,) = make_layer(session, [tables.box(0, 0, 10, 10)])
    totals_df = sum_with_pyramid(
        lot, blocks, {"n": ("one", within(500))}, fewest_levels=2
    )
    expected_count = len(block_rows.within(lot_row.shape, 500))
    assert (
        totals_df.collect() == [(0, expected_count)]
        and sum(pair_counts) < expected_count / 3
    )


def test_nearest_point_per_cell_handles_ties_without_sort_aggregate(either_spark):
    homes, _ = make_layer(either_spark, [tables.point(64, 64), tables.point(94, 100)])
    equidistant_offsets = [
        (30, 40),
        (-40, 30),
        (40, -30),
        (-30, -40),
        (0, 50),
        (-50, 0),
    ]
    shops, _ = make_layer(
        either_spark, [tables.point(64 + x, 64 + y) for x, y in equidistant_offsets]
    )
    nearest_df = with_nearest_distance(homes, shops, 1001).rows.select("gid", "dist")
    assert "SortAggregate" not in get_physical_plan(nearest_df)
    assert_same_rows(nearest_df.collect(), [(0, 50), (1, 4)])
