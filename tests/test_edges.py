"""Test native Spark point-to-polygon expressions against the geometry kernels."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from plotscout.functions import edges, geometry
from plotscout.operators.layer import Layer, usable
from plotscout.operators.nearest import find_nearest_point
from plotscout.operators.spatial import (
    TOUCHES,
    count_within,
    distance_join,
    in_buffer,
    spatial_join,
    within,
)
from plotscout.plans.proximity import parcel_service_pairs, services_in_reach
from plotscout.plans.steps import pair_within_distance
from tests import tables
from tests.checks import assert_same_rows, get_physical_plan
from tests.test_spatial_join import (
    make_layer,
    generate_mixed_size_shapes,
    generate_scattered_points,
)


def make_shapes_df(spark, shapes):
    columns = {"gid": range(len(shapes)), "geometry": pa.array(shapes, tables.GEOMETRY)}
    return spark.createDataFrame(pa.table(columns))


def test_expressions_match_kernels_at_buffer_boundary(spark):
    rng, shapes = random.Random(4), []
    for _ in range(1500):
        size = rng.choice([1, 30, 400, 2000])
        angle = rng.uniform(0, 2 * math.pi)
        offset = rng.choices(
            [499 + size * rng.uniform(0.6, 1), size * rng.random()], (5, 1)
        )[0]
        centre = offset * math.cos(angle), offset * math.sin(angle)
        shapes.append(tables.geometry(tables.generate_polygons(rng, *centre, size)))
    boundary_boxes = [
        (500, -9, 600, 9),
        (500, 0, 600, 9),
        (-9, -600, 0, -500),
        (300, 400, 350, 450),
    ]
    shapes_df = make_shapes_df(
        spark,
        [
            *shapes,
            *(tables.box(*box) for box in boundary_boxes),
            tables.box(0, 0, 1, 1),
        ],
    )
    df = usable(shapes_df, "gid").join(
        usable(shapes_df, "gid", form="edges").select("gid", "edges"), "gid"
    )
    df = df.withColumns({"p_xmin": lit(0.0), "p_ymin": lit(0.0)})
    actual = (
        df.withColumn("coords", geometry.shape_coords("shape"))
        .orderBy("gid")
        .select(
            geometry.distance_to_point("shape", "p_xmin", "p_ymin"),
            geometry.touches_point_buffer("shape", "p_xmin", "p_ymin", lit(500.0)),
            expr(edges.point_distance("", "p_")),
            expr(edges.touches_point_buffer("", "p_", "500D")),
            expr(f"edges = {edges.build_edges('coords')}"),
        )
        .collect()
    )
    assert all(row[:2] == row[2:4] and row[4] for row in actual)
    assert [row[3] for row in actual[-5:]] == [True, True, True, False, True]
    boundary_results = [row[3] for row in actual if 497.6 < row[2] <= 500]
    assert min(boundary_results.count(True), boundary_results.count(False)) > 50


def test_point_distance_checks_every_edge_for_any_ring_size(spark):
    def polar_to_xy(turns, radius):
        return radius * math.cos(turns * math.tau), radius * math.sin(turns * math.tau)

    edge_counts = range(3, 16)
    rings = [
        [polar_to_xy(n % count / count, 100) for n in range(count + 1)]
        for count in edge_counts
    ]
    shapes_df = make_shapes_df(spark, [tables.geometry([[ring]]) for ring in rings])
    query_points = [
        (
            gid,
            *polar_to_xy((n + 0.5) / count, 100 * math.cos(math.pi / count) + offset),
            max(offset, 0.0),
        )
        for gid, count in enumerate(edge_counts)
        for n in range(count)
        for offset in (-2.0, 3.0, 400.0)
    ]
    query_points.append((0, None, None, None))
    points_df = spark.createDataFrame(query_points, ["gid", "p_xmin", "p_ymin", "gap"])
    pairs_df = usable(shapes_df, "gid", form="edges").join(points_df, "gid")
    actual = pairs_df.select("gap", expr(edges.point_distance("", "p_"))).collect()
    assert len(actual) == len(query_points)
    assert all(distance == pytest.approx(expected) for expected, distance in actual)


def test_native_point_joins_avoid_python_udfs_and_match_kernels(either_spark):
    shapes_df = make_shapes_df(either_spark, generate_mixed_size_shapes(1, 120))
    shape_layer, edge_layer = (
        Layer.from_table(shapes_df, "gid", form=form) for form in ("shape", "edges")
    )
    points = make_layer(either_spark, generate_scattered_points(3, 60))[0]
    id_columns = ["gid", "other_gid"]
    for join in (
        lambda parcels: spatial_join(parcels, points, TOUCHES).select(id_columns),
        lambda parcels: spatial_join(points, parcels, in_buffer(500)).select(
            id_columns
        ),
        lambda parcels: distance_join(parcels, points, 200).select(*id_columns, "dist"),
        lambda parcels: find_nearest_point(parcels, points, 150, ["gid"]),
        lambda parcels: count_within(parcels, points, {"near": 50, "far": 400}),
    ):
        native_df = join(edge_layer)
        assert "Python" not in get_physical_plan(native_df)
        assert_same_rows(native_df.collect(), join(shape_layer).collect(), tolerance=0)
    with pytest.raises(ValueError, match="only with points"):
        spatial_join(edge_layer, shape_layer, within(1))


@pytest.mark.parametrize(
    "job", [parcel_service_pairs, services_in_reach, pair_within_distance]
)
def test_parcel_service_joins_run_in_jvm(spark, town, job):
    assert "Python" not in get_physical_plan(job(spark, town))
