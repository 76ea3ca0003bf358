"""Stress tests for the iterative and ordering operators."""

import math
import random
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, lit, spark_partition_id

from plotscout.functions.geometry import (
    shape_area,
    stitched,
    to_geometry,
    union_polygons,
)
from plotscout.operators import dissolve as dissolving
from plotscout.operators import medians
from plotscout.operators import contacts
from plotscout.operators.clusters import dbscan
from plotscout.operators.components import find_component_leaders, connected_components
from plotscout.operators.contacts import find_overlap_edges, find_touching_groups
from plotscout.operators.frames import attach
from plotscout.operators.k_means import k_means
from plotscout.operators.ordering import with_running_aggregates, top_k
from plotscout.operators.rivals import find_nearest_competitors
from plotscout.operators.skew import (
    salted_lookup_join,
    find_hot_keys_from_counts,
    salted,
)
from plotscout.operators.spacing import enforce_min_spacing
from plotscout.settings import DISSOLVE_BYTES, HOT_KEY_ROWS
from tests import plain_model, tables
from tests.checks import assert_same_rows, is_valid, collect_rows
from tests.plain_geometry import Shape
from tests.test_spatial_join import make_layer, get_physical_plan


def generate_clustered_points(seed, count, std_devs):
    """Generate point clusters of widely varying density; a third of the points coincide."""
    rng = random.Random(seed)
    coords = [
        (round(rng.gauss(0, s)), round(rng.gauss(s, s)))
        for s in rng.choices(std_devs, k=count)
    ]
    return [tables.point(*xy) for xy in coords + coords[:1] * (count // 2)]


def test_running_aggregates_span_partitions(large_spark):
    groups = {None: range(5), "large": range(300), "single": range(1)}
    rows = [(key, n, n * 7 % 31) for key, numbers in groups.items() for n in numbers]
    df = large_spark.createDataFrame(rows, "key string, n int, value int")
    totals_df = with_running_aggregates(
        df,
        ["n"],
        ["key"],
        before={"total": ("sum", "value")},
        after={"top": ("max", "value")},
    )
    expected = []
    for key, numbers in groups.items():
        values = [n * 7 % 31 for n in numbers]
        for n, total in zip(numbers, [None, *accumulate(values)]):
            expected.append(
                (key, n, values[n], total, max(values[n + 1 :], default=None))
            )
    assert_same_rows(totals_df.collect(), expected)


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(1000).selectExpr("id", "id % 2 AS key"), 2, ["-id"], by=["key"]
    )
    assert "Partial" in get_physical_plan(top_df)
    assert sorted(top_df.collect()) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]


def test_joining_back_an_aggregate_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 9 = 0, id, NULL) AS key"
    )
    joined_df = attach(df, df.groupBy("key").count(), ["key"])
    assert max(row["count"] for row in joined_df.collect()) == 88_888
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salting_distributes_hot_key_without_aqe(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(0, 4000, 1, 2).selectExpr(
        "id", "if(id % 2 = 0, id % 3000, NULL) AS key"
    )
    lookup_df = df.groupBy("key").count().where("count > 1")
    joined_df = salted_lookup_join(df, lookup_df, ["key"], by="id", how=how)
    rows = joined_df.select("*", spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in rows], attach(df, lookup_df, ["key"], how).collect()
    )
    assert np.bincount([row[-1] for row in rows if row.key is None]).max() < 1000


def test_salting_from_key_counts_bounds_bucket_size(large_spark):
    df = large_spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    counts_df = df.groupBy("key").count()
    hot_keys = find_hot_keys_from_counts(counts_df, ["key"])
    left = salted(df, hot_keys, ["key"], True)
    right = salted(counts_df, hot_keys, ["key"], False)
    joined = left.join(right, ["key", "salt"]).collect()
    assert sorted(row.id for row in joined) == list(range(900))
    bucket_sizes = np.bincount([row.salt >> 32 for row in joined if row.key == 0])
    assert bucket_sizes.max() < 2 * HOT_KEY_ROWS.get(large_spark)


def test_connected_components_of_path_and_star_graphs(large_spark):
    path = random.Random(5).sample(range(-1000, 1000), 2000)
    edges = [
        *zip(path, path[1:]),
        *((2**62, n) for n in range(5000, 6000)),
        (7000, 7000),
    ]
    components_df = connected_components(
        large_spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = [(n, -1000) for n in path] + [
        (n, 5000) for n in (*range(5000, 6000), 2**62)
    ]
    assert_same_rows(components_df.collect(), [*expected, (7000, 7000)])


def test_duplicate_edges_across_partitions_give_one_leader_per_node(large_spark):
    star = [(0, n) for n in range(1, 300)]
    cycle = [(1000 + n, 1000 + (n + 1) % 40) for n in range(40)]
    edges_df = large_spark.createDataFrame((star + cycle) * 3, "a bigint, b bigint")
    groups = plain_model.group_by(
        find_component_leaders(edges_df).collect(), lambda row: row.leader
    )
    members = {
        leader: sorted(row.node for row in rows) for leader, rows in groups.items()
    }
    assert sorted(members.values()) == [list(range(300)), list(range(1000, 1040))]
    assert all(leader in nodes for leader, nodes in members.items())
    assert find_component_leaders(edges_df.where("a < 0")).collect() == []


def test_large_dissolve_uses_bounded_batches_and_matches_single_union(
    spark, monkeypatch
):
    def runs_spy(layer, keys):
        df = original_runs(layer, keys)
        sizes_df = df.selectExpr(
            "aggregate(shapes, 0, (total, shape) -> total + length(shape))"
        )
        batch_bytes.extend(size for (size,) in sizes_df.collect())
        return df

    session = spark.newSession()
    batch_bytes = []
    original_runs = dissolving.runs
    session.conf.set(DISSOLVE_BYTES.name, 3000)
    monkeypatch.setattr(dissolving, "runs", runs_spy)
    rng = random.Random(1)
    coords = product(range(-7_960_000, -7_955_000, 400), range(0, 5000, 400))
    shapes = [
        tables.geometry([[tables.generate_ring(rng, x, y, 290, 14, 0.2)]])
        for x, y in coords
    ]
    layer, _ = make_layer(session, shapes * 2, code=["A"] * 2 * len(shapes))

    parts_df = dissolving.dissolve(layer, ["code"]).rows.agg(
        collect_list("shape").alias("shapes")
    )
    single_union_df = layer.rows.agg(
        union_polygons(collect_list("shape")).alias("shapes")
    )
    merged, expected = (
        collect_rows(
            df.select(shape_area(stitched("shapes")), to_geometry(stitched("shapes")))
        )[0]
        for df in (parts_df, single_union_df)
    )
    assert max(batch_bytes) < 2 * 3000 < layer.n_bytes / 10
    assert merged[0] == pytest.approx(expected[0]) and is_valid(
        spark, Shape.read(merged[1]).wkt
    )
    assert [*map(len, merged[1]["coords"])] == [*map(len, expected[1]["coords"])]


def test_overlap_edge_count_is_linear_for_stacked_polygons(spark):
    stack = [tables.box(n / 100, n % 7, n / 100 + 50, 60) for n in range(4000)]
    layer, _ = make_layer(
        spark, [*stack, tables.box(-9, 60, 0, 70), tables.box(200, 0, 210, 9)]
    )
    assert find_overlap_edges(layer).count() < 4 * len(stack)
    sizes_df = find_touching_groups(layer).groupBy("group").count()
    assert sorted(sizes_df.collect()) == [(0, 4001), (4001, 1)]


def test_large_overlap_groups_join_other_groups_without_self_joins(spark, monkeypatch):
    def make_group(x, y, step):
        return [
            tables.box(x + n * step, y, x + n * step + 50, y + 60) for n in range(300)
        ]

    def spatial_join_spy(left, right, on=(), **options):
        if left.rows.sparkSession is spark:
            keys = ["pile", *on]
            same_group_df = left.rows.select(keys).join(right.rows.select(keys), keys)
            self_pair_counts.append(same_group_df.count())
        return original_join(left, right, on=on, **options)

    self_pair_counts = []
    original_join = contacts.spatial_join
    monkeypatch.setattr(contacts, "spatial_join", spatial_join_spy)
    # The second group shares an edge with the first; the third touches the first
    # at a single corner of one polygon.
    boxes = (
        make_group(0, 0, 1 / 64)
        + make_group(0, 60, 1 / 64)
        + make_group(50 + 598 / 64, -60, -1 / 64)
    )
    layer, _ = make_layer(
        spark, [*boxes, *make_group(500, 0, 0.01), tables.box(490, 0, 500, 5)]
    )
    sizes_df = find_touching_groups(layer).groupBy("group").count()
    assert (
        sorted(sizes_df.collect()) == [(0, 900), (900, 301)]
        and sum(self_pair_counts) == 1
    )


@pytest.mark.parametrize("tiles", [{}, {"span": 6, "margin": 4, "per_square": 3}])
def test_min_spacing_matches_sequential_greedy_selection(spark, tiles):
    points = generate_clustered_points(6, 400, [100, 900]) + [
        tables.point(3000 + 500 * n, 0) for n in range(8)
    ]
    ranks = [random.Random(n).randint(0, 40) * (n < 600) for n in range(len(points))]
    layer, rows = make_layer(spark, points, rank=ranks)
    selected = []
    for row in sorted(rows, key=lambda row: (row.rank, row.gid)):
        if all(
            math.dist(row.shape.centre, other.shape.centre) > 500 for other in selected
        ):
            selected.append(row)
    assert_same_rows(
        enforce_min_spacing(layer, 500, **tiles).select("gid").collect(),
        [(row.gid,) for row in selected],
    )


@pytest.mark.parametrize(
    "brands", [["a"] * 30 + ["b", None], ["a", "b", "c", "d", None], ["a"]]
)
def test_nearest_competitors_at_any_distance(large_spark, brands):
    points = generate_clustered_points(7, 200, [2, 300, 2e6])
    layer, rows = make_layer(
        large_spark, points, brand=random.Random(8).choices(brands, k=len(points))
    )
    assert_same_rows(
        find_nearest_competitors(layer, 3).collect(),
        plain_model.nearest_rivals(rows, 3),
    )


def test_competitor_search_respects_max_distance(spark):
    points = generate_clustered_points(7, 200, [2, 3000, 2e6])
    layer, rows = make_layer(spark, points, brand=["a", "b", None] * 100)
    expected = [row for row in plain_model.nearest_rivals(rows, 2) if row[3] <= 900]
    assert_same_rows(find_nearest_competitors(layer, 2, reach=900).collect(), expected)


def test_dbscan(either_spark):
    # The last two groups are connected only through non-extreme points of their grid cells.
    group = [(60, 130), (130, 60), (0, 60), (60, 0), (125, 125)]
    coords = [(x + 40_000, y) for x, y in group] + [
        (40_390 - x, 390 - y) for x, y in group[4:]
    ]
    coords += [(40_397 - x, 397 - y) for x, y in group[:4]]
    layer, rows = make_layer(
        either_spark,
        generate_clustered_points(9, 500, [60, 1200, 1500])
        + [tables.point(*xy) for xy in coords],
    )
    assert_same_rows(
        dbscan(layer, 200, 4).collect(), plain_model.density_clusters(rows, 200, 4)
    )


def test_p_median_initialization_preserves_total_population(spark):
    points = generate_clustered_points(11, 3000, [300, 1500])
    demand, _ = make_layer(spark, points, town_id=[1] * len(points))
    cells_df = medians.aggregate_residents_by_cell(
        demand.select("town_id", "2 AS total_pers", "900D AS dist")
    )
    rows = cells_df.collect()
    assert sum(row.total_pers for row in rows) == 2 * len(points)
    assert len(rows) <= medians.START_CELLS**2


def test_p_median_recovers_from_poor_initialization(spark, monkeypatch):
    monkeypatch.setattr(medians, "START_CELLS", 1)
    points = generate_clustered_points(10, 100, [300, 1500])
    sites, site_rows = make_layer(spark, points, town_id=[1] * len(points))
    demand = sites.select("town_id", "gid + 1 AS total_pers", "5000D AS dist")
    (plan,) = medians.place_medians(sites, demand, 3, 5000).collect()

    centres = np.array([row.shape.centre for row in site_rows])
    costs = np.minimum(
        np.linalg.norm(centres[:, None] - centres, axis=2), 5000
    ) * np.arange(1, len(points) + 1)
    selected = {site.gid for site in plan.chosen}
    assert plan.cost == pytest.approx(costs[list(selected)].min(axis=0).sum())
    for removed in selected:
        assert (
            np.minimum(costs, costs[list(selected - {removed})].min(axis=0))
            .sum(axis=1)
            .min()
            >= 0.99 * plan.cost
        )


@pytest.mark.parametrize(
    ("values", "groups"),
    [
        ([], 0),
        ([3, 3], 1),
        ([0, 1e-9, 2e-9, 0], 3),
        ([n * 1e-6 for n in range(9)] + [5], 5),
    ],
)
def test_k_means_cluster_count_is_min_of_k_and_distinct_points(spark, values, groups):
    points_df = spark.createDataFrame(
        [(n, float(u)) for n, u in enumerate(values)], "gid bigint, u double"
    )
    rows = (
        k_means(points_df.withColumn("v", lit(0.0)).coalesce(1), 5)
        .orderBy("gid")
        .collect()
    )
    assert list(dict.fromkeys(row.segment for row in rows)) == list(
        range(1, groups + 1)
    )
    assert len({(row.u, row.segment) for row in rows}) == len(set(values))
