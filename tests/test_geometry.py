"""Test geometry calculations on fixed cases and random shapes. The kernels run outside Spark."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plotscout.functions import crs, reprojection
from plotscout.functions.kernels import buffers, overlay, projection, relate, thinning
from plotscout.functions.kernels.intake import read_geometry
from plotscout.functions.kernels.shapes import to_nested_coords, pack, unpack
from tests import plain_geometry as plain
from tests import tables
from tests.checks import is_valid
from tests.plain_geometry import Shape, region_area

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

# Rings on a tiny grid, where edges often cross, overlap and meet at vertices.
corner = st.tuples(st.integers(0, 6), st.integers(0, 6))
arbitrary_polygons = st.lists(corner, min_size=3, max_size=9).map(
    lambda ring: Shape([[ring + ring[:1]]])
)
triangles = st.lists(corner, min_size=3, max_size=3).map(
    lambda ring: Shape([[ring + ring[:1]]])
)


def shapes_to_rings(*shapes):
    geometries = pa.array(
        [shape and tables.geometry(shape.polygons) for shape in shapes], tables.GEOMETRY
    )
    return unpack(pack(read_geometry(geometries, False)[1]))


def rings_to_shapes(rings):
    return [
        coords
        and Shape(
            [
                [[(v["x"], v["y"]) for v in ring] for ring in polygon]
                for polygon in coords
            ]
        )
        for coords in to_nested_coords(rings).to_pylist()
    ]


def moved(shape, scale=0.1, x_offset=-7_961_000.07, y_offset=-3_886_000.03):
    """Scale and translate a shape to real coordinates, where rounding breaks exact intersections."""
    return Shape(
        [
            [[(x * scale + x_offset, y * scale + y_offset) for x, y in r] for r in p]
            for p in shape.polygons
        ]
    )


@pytest.mark.parametrize(
    ("a", "b", "gap"),
    [
        ("(((0 0,4 0,0 3,0 0)))", "(((4 3,4 3,4 3,4 3)))", 2.4),
        ("(((0 0,4 0,0 4,0 0)))", "(((2 2,3 3,2 3,2 2)))", 0),
        (
            "(((0 0,10 0,10 10,0 10,0 0),(2 2,2 8,8 8,8 2,2 2)))",
            "(((4 4,6 4,5 6,4 4)))",
            2,
        ),
        ("(((0 0,6 0,6 2,2 2,2 6,0 6,0 0)))", "(((5 5,6 5,6 6,5 5)))", 3),
        ("(((0 0,10 0,0 10,0 0)))", "(((1 1,2 1,1 2,1 1)))", 0),
        ("(((0 2,6 2,6 4,0 4,0 2)))", "(((2 0,4 0,4 6,2 6,2 0)))", 0),
        ("(((0 0,2 0,2 2,0 0)))", "(((2 2,4 2,4 4,2 2)))", 0),
        ("(((0 0,2 0,0 2,0 0)),((8 0,10 0,10 2,8 0)))", "(((5 0,5 0,5 0,5 0)))", 3),
        (
            "(((20 20,21 20,20 21,20 20)),((1 1,2 1,1 2,1 1)))",
            "(((0 0,10 0,0 10,0 0)))",
            0,
        ),
        ("(((0 0,4 0,4 0,0 3,0 0)))", "(((7 -4,8 -4,8 -5,7 -4)))", 5),
    ],
)
def test_intersects_and_distance(a, b, gap):
    a, b = Shape.from_wkt(a), Shape.from_wkt(b)
    assert relate.distance(
        shapes_to_rings(a, b), shapes_to_rings(b, a)
    ) == pytest.approx([gap, gap])
    assert (
        relate.intersects(shapes_to_rings(a, b), shapes_to_rings(b, a)).tolist()
        == [gap == 0] * 2
    )


@hypothesis_settings
@given(arbitrary_polygons, corner)
def test_point_distance_matches_reference_and_is_zero_on_edges(shape, point):
    actual = relate.point_distance(shapes_to_rings(shape), *np.array([point], float).T)[
        0
    ]
    expected = plain.distance(shape, Shape.point(*point))
    assert actual == pytest.approx(expected) and (actual == 0) == (expected == 0)


@hypothesis_settings
@given(arbitrary_polygons, arbitrary_polygons, st.integers(0, 7))
def test_distance_between_self_intersecting_polygons(a, b, offset):
    b = moved(b, 1, offset, 0)
    expected = plain.distance(a, b)
    left = shapes_to_rings(a, None, a)
    right = shapes_to_rings(b, b, None)
    assert relate.distance(left, right) == pytest.approx([expected, math.inf, math.inf])
    assert relate.intersects(left, right).tolist() == [expected == 0, False, False]


@hypothesis_settings
@given(shape=arbitrary_polygons, large_coords=st.booleans())
def test_make_valid_preserves_interior_and_returns_valid_polygons(
    spark, shape, large_coords
):
    shape = moved(shape) if large_coords else shape
    (repaired,) = rings_to_shapes(overlay.make_valid_even_odd(shapes_to_rings(shape)))
    assert (
        region_area([shape, *filter(None, [repaired])], lambda inside: sum(inside) == 1)
        < 1e-5
    )
    assert repaired is None or is_valid(spark, repaired.wkt)


@hypothesis_settings
@given(parts=st.lists(triangles, min_size=1, max_size=20), large_coords=st.booleans())
def test_union_covers_inputs_and_returns_valid_polygons(spark, parts, large_coords):
    parts = [moved(part) if large_coords else part for part in parts]
    merged = overlay.union(
        shapes_to_rings(*parts, *parts[:1]), np.array([len(parts), 0, 1])
    )
    assert relate.area(merged) == pytest.approx(
        [region_area(parts, any), 0, parts[0].area], abs=1e-5
    )
    assert all(is_valid(spark, shape.wkt) for shape in rings_to_shapes(merged) if shape)


@hypothesis_settings
@given(arbitrary_polygons, arbitrary_polygons)
def test_intersection_area(a, b):
    areas = relate.common_area(
        *(
            overlay.make_valid_even_odd(shapes_to_rings(moved(shape, 10)))
            for shape in (a, b)
        )
    )
    assert areas[0] == pytest.approx(100 * region_area([a, b], all), abs=1e-4)


def test_point_buffer_is_polygon_with_vertices_on_axes():
    boxes = [
        (500, -10, 600, 10),
        (-10, -600, 10, -500),
        (497, 49, 600, 150),
        (500.000001, -10, 600, 10),
    ]
    targets = shapes_to_rings(
        *(Shape([[tables.rectangle(*bounds)]]) for bounds in boxes)
    )
    actual = buffers.point_buffer_touches(
        np.zeros(4), np.zeros(4), np.full(4, 500.0), targets
    )
    assert actual.tolist() == [True, True, False, False]


def test_polygon_buffer_reaches_full_radius_only_along_edges_and_at_arc_vertices():
    parcel = Shape([[tables.rectangle(-20, -30, 0, 0)]])
    locations = [(500, -10), (500, 0), (0, 500), (300, 400), (353.5, 353.5), (497, 49)]
    targets = shapes_to_rings(
        *(Shape([[tables.rectangle(x, y, x + 1, y + 1)]]) for x, y in locations)
    )
    actual = buffers.buffer_touches(
        shapes_to_rings(*[parcel] * 6), np.full(6, 500.0), targets
    )
    assert actual.tolist() == [True, True, True, False, True, False]


@pytest.mark.parametrize("radius", [3.0, 40.0, 500.0])
def test_buffers_of_random_shapes(spark, radius):
    rng = random.Random(radius)
    shapes = [Shape(tables.generate_polygons(rng, -7e6, 4e6, 60)) for _ in range(20)]
    shapes.append(Shape([[tables.generate_ring(rng, 0, 0, 300, 30)]]))
    shapes = [shape for shape in shapes if not shape.crossings]
    for shape, buffer in zip(
        shapes,
        rings_to_shapes(
            buffers.buffer_polygons(
                shapes_to_rings(*shapes), np.full(len(shapes), radius)
            )
        ),
    ):
        assert is_valid(spark, buffer.wkt)
        assert buffer.area == pytest.approx(
            region_area(plain.buffer_pieces(shape, radius), any)
        )

        midpoints = (buffer.edges[:, :2] + buffer.edges[:, 2:]) / 2
        probes = [Shape([[tables.generate_ring(rng, 0, 0, 10, 3)]]) for _ in midpoints]
        probes = [
            moved(
                probe, radius / 2e4, *(midpoint + rng.uniform(-0.003, 0.003) * radius)
            )
            for probe, midpoint in zip(probes, midpoints)
        ]
        actual = buffers.buffer_touches(
            shapes_to_rings(*[shape] * len(probes)),
            np.full(len(probes), radius),
            shapes_to_rings(*probes),
        )
        assert actual.tolist() == [
            plain.distance(probe, buffer) == 0 for probe in probes
        ]


def test_buffers_of_degenerate_polygons():
    point = Shape([[[(5, 5)] * 4]])
    line = Shape([[[(0, 0), (30, 40), (30, 40), (0, 0)]]])
    disc_area = 16 * 100**2 * math.sin(math.pi / 16)
    buffered = buffers.buffer_polygons(
        shapes_to_rings(point, line, None), np.full(3, 100.0)
    )
    assert relate.area(buffered) == pytest.approx([disc_area, disc_area + 50 * 200, 0])


def test_trimming_preserves_geometry_inside_window():
    rng = random.Random(1)
    annulus = Shape(
        [
            [
                tables.generate_ring(rng, 0, 0, 1000, 200, 0.2),
                tables.generate_ring(rng, 0, 0, 500, 100, 0.2),
            ]
        ]
    )
    windows = [
        (x, y, x + 200, y + 200)
        for x in range(-1200, 1100, 230)
        for y in range(-1200, 1100, 460)
    ]
    trimmed_shapes = rings_to_shapes(
        thinning.trim_to_window(
            shapes_to_rings(*[annulus] * len(windows)), np.array(windows, float).T
        )
    )
    for window, trimmed in zip(windows, trimmed_shapes):
        shapes = [
            Shape([[tables.rectangle(*window)]]),
            annulus,
            *filter(None, [trimmed]),
        ]
        assert region_area(shapes, lambda inside: inside[0] and sum(inside) == 2) < 1e-6
        assert trimmed is None or len(trimmed.points) < 60


@pytest.mark.parametrize("srid", [4326, 32601, 32631, 32719, 32760])
def test_projection_error_is_below_one_micrometre(srid):
    rng = random.Random(srid)
    meridian = srid % 100 * 6 - 183
    lon_lats = [
        (meridian + rng.uniform(-3, 3), rng.uniform(-80, 80)) for _ in range(300)
    ]
    expected = np.array([plain.to_plane(*point, 4326) for point in lon_lats])
    source_coords = np.array([plain.from_plane(*point, srid) for point in expected])
    assert (
        np.abs(
            projection.to_web_mercator(*source_coords.T, crs.wgs84_crs(srid))
            - expected.T
        ).max()
        < 1e-6
    )


AIRY = (6377563.396, 299.3249646)
BESSEL = (6377397.155, 299.1528128)
CLARKE = (6378206.4, 294.978698214)
GRS_1980 = (6378137, 298.257222101)
BRITISH_GRID = crs.Crs(
    "transverse_mercator", *AIRY, 49, -2, 0, 0, 0.9996012717, 4e5, -1e5
)
TEXAS_CRS_PARAMS = 27 + 50 / 60, -99, 28 + 23 / 60, 30 + 17 / 60, 1, 2e6, 0, 1200 / 3937
DUTCH_CRS_PARAMS = (
    52.15616055555555,
    5.38763888888889,
    0,
    0,
    0.9999079,
    155_000,
    463_000,
)


def reproject_point(spark, source_crs, x, y):
    registry_df = spark.createDataFrame(
        pa.Table.from_pylist([{"srid": 1, **source_crs._asdict()}])
    )
    point_table = pa.table(
        {"geometry": pa.array([tables.point(x, y) | {"srid": 1}], tables.GEOMETRY)}
    )
    crs_table = reprojection.prepare_crs_table(registry_df)
    projected_df = reprojection.with_projected_vertices(
        spark.createDataFrame(point_table), crs_table, "plane"
    )
    return projected_df.collect()[0].plane[0][:2]


# Worked examples from the Ordnance Survey's coordinate guide, EPSG Guidance Note 7-2 and Snyder's
# "Map Projections: A Working Manual".
@pytest.mark.parametrize(
    ("system", "stored", "degrees", "tolerance"),
    [
        (BRITISH_GRID, (651409.903, 313177.270), (1.71792158, 52.65757031), 2e-8),
        (
            crs.Crs("lambert_conic", *CLARKE, *TEXAS_CRS_PARAMS),
            (2963503.91, 254759.80),
            (-96, 28.5),
            1e-7,
        ),
        (
            crs.Crs("oblique_stereographic", *BESSEL, *DUTCH_CRS_PARAMS),
            (196105.283, 557057.739),
            (6, 53),
            1e-7,
        ),
        (
            crs.Crs("albers", *CLARKE, 23, -96, 29.5, 45.5),
            (1885472.7, 1535925),
            (-75, 35),
            1e-6,
        ),
        (
            crs.Crs("albers", *CLARKE, -23, 0, -29.5, -45.5),
            (1885472.7, -1535925),
            (21, -35),
            1e-6,
        ),
        (
            crs.Crs("mercator", *BESSEL, 0, 110, 0, 0, 0.997, 3.9e6, 9e5),
            (5009726.58, 569150.82),
            (120, -3),
            1e-7,
        ),
        (
            crs.Crs(
                "lambert_azimuthal", *GRS_1980, 52, 10, 0, 0, 1, 4_321_000, 3_210_000
            ),
            (3962799.45, 2999718.85),
            (5, 50),
            1e-7,
        ),
    ],
)
def test_published_projection_examples(
    spark, monkeypatch, system, stored, degrees, tolerance
):
    monkeypatch.setattr(reprojection, "_to_wgs84", lambda: [])
    projected = reproject_point(spark, system, *stored)
    assert np.ravel(projection.to_wgs84(*projected)) == pytest.approx(
        degrees, abs=tolerance
    )


def test_published_datum_shift_example(spark):
    helmert_params = {
        "dx": 446.448,
        "dy": -125.157,
        "dz": 542.06,
        "rx": 0.15,
        "ry": 0.247,
        "rz": 0.842,
    }
    source_crs = BRITISH_GRID._replace(**helmert_params, ppm=-20.489)
    projected = reproject_point(spark, source_crs, 651409.903, 313177.270)
    assert np.ravel(projection.to_wgs84(*projected)) == pytest.approx(
        (1.716052, 52.657979), abs=2e-6
    )


@pytest.mark.parametrize("points", [False, True])
def test_read_geometry_reports_validation_errors(points):
    geometries = [
        *tables.make_faulty_geometries(-7e6, 4e6),
        tables.point(1, 2),
        tables.box(0, 0, 1, 1),
    ]
    errors, _ = read_geometry(
        pa.array([None, *geometries], tables.GEOMETRY)[1:], points
    )
    assert errors.to_pylist() == [
        plain.fault(geometry, points) for geometry in geometries
    ]
