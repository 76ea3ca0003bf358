"""Tests for the jobs that construct geometries or apportion values by area."""

import math
import random
from itertools import combinations, product

import numpy as np
import pytest

from plotscout.operators import territories
from plotscout.plans import areas
from plotscout.sources.namespace import Namespace
from tests import tables
from tests.checks import assert_same_rows, is_valid, collect_rows
from tests.plain_geometry import (
    Shape,
    buffer_pieces,
    edge_distances,
    region_area,
    ring_area,
)
from tests.plain_model import Features, group_by

# Vertices are accurate to 1e-6 units, which gives about this much area error on long boundaries.
AREA_TOLERANCE = 0.02


def drop_self_intersecting(rows):
    return Features(row for row in Features(rows) if not row.shape.crossings)


@pytest.mark.job(run=areas.buffer_layer)
def test_buffers_equal_the_union_of_their_pieces(result, world):
    features = {
        (name, row.gid): row.shape
        for name in ("services", "parcels")
        for row in drop_self_intersecting(world.table(name))
    }
    assert sorted(row[:2] for row in result) == sorted(features)
    for row in sorted(result)[:: len(result) // 60]:
        pieces = buffer_pieces(features[row.layer, row.gid], 500)
        extent = np.ptp(np.concatenate([piece.points for piece in pieces]), axis=0)
        assert row[2:] == pytest.approx(
            (region_area(pieces, any), *extent), abs=AREA_TOLERANCE
        )


@pytest.mark.job(run=areas.zone_overlaps)
def test_zone_overlaps(result, world):
    zones = drop_self_intersecting(world.table("zones"))
    overlaps = [
        (
            a.gid,
            b.gid,
            region_area([a.shape, b.shape], all),
            a.zona is not None and a.zona == b.zona,
        )
        for a in zones
        for b in zones.within(a.shape)
        if a.gid < b.gid
    ]
    assert_same_rows(result, [row for row in overlaps if row[2] >= 100], AREA_TOLERANCE)


@pytest.mark.job(run=areas.parcel_dominant_zone)
def test_dominant_zone(result, world):
    expected = []
    for parcel in world.layer("parcels"):
        zones = world.layer("zones").within(parcel.shape) if parcel.shape.area else []
        shares = [
            (
                z.gid,
                z.zona,
                region_area([parcel.shape, z.shape], all) / parcel.shape.area,
            )
            for z in zones
        ]
        shares = sorted(
            (s for s in shares if round(s[2], 4) >= 0.01),
            key=lambda s: (-round(s[2], 4), s[0]),
        )
        expected.append(
            (parcel.gid, len(shares), *(shares[0] if shares else [None] * 3))
        )
    assert_same_rows(result, expected, 1e-6)


@pytest.mark.job(run=areas.zone_population)
def test_zone_population(result, world):
    blocks = drop_self_intersecting(b for b in world.table("blocks") if b.total_pers)
    expected = []
    for zone in drop_self_intersecting(world.table("zones")):
        population = sum(
            block.total_pers
            * region_area([block.shape, zone.shape], all)
            / block.shape.area
            for block in blocks.within(zone.shape)
        )
        expected.append(
            (zone.gid, zone.shape.area, population if abs(population) >= 0.01 else 0)
        )
    assert_same_rows(result, expected, 1e-3)


@pytest.mark.job(run=areas.zone_free_area)
def test_zone_free_area(result, world):
    expected = []
    for zone in drop_self_intersecting(world.run.permitted):
        services = world.layer("services").buffering(zone.shape, 500)
        buffers = [buffer_pieces(service.shape, 500)[0] for service in services]
        free_area = region_area(
            [zone.shape, *buffers], lambda inside: inside[0] and not any(inside[1:])
        )
        expected.append(
            (
                zone.gid,
                zone.shape.area,
                len(services),
                free_area if free_area >= 100 else 0,
            )
        )
    assert_same_rows(result, expected, AREA_TOLERANCE)


@pytest.mark.job(run=areas.zone_dissolve)
def test_zone_dissolve(result, world):
    expected = []
    coded_zones = drop_self_intersecting(
        zone for zone in world.table("zones") if zone.zona is not None
    )
    for code, zones in group_by(coded_zones, lambda zone: zone.zona).items():
        shapes = [zone.shape for zone in zones]
        extent = np.ptp(np.concatenate([shape.points for shape in shapes]), axis=0)
        expected.append((code, len(zones), region_area(shapes, any), *extent))
    assert_same_rows(result, expected, AREA_TOLERANCE)


@pytest.mark.job(run=areas.area_weighted_catchment)
def test_area_weighted_catchment(result, world):
    blocks = drop_self_intersecting(
        block for block in world.table("blocks") if (block.total_pers or 0) > 0
    )
    sites = world.run.sites
    weighted_pop_by_gid = {row.gid: row.weighted_pop for row in result}
    assert_same_rows(
        [row[:2] for row in result], [(site.gid, site.pop) for site in sites]
    )
    for site in drop_self_intersecting(sites)[:: len(sites) // 12]:
        expected = 0.0
        for block in blocks.within(site.shape, 500):
            share = 1.0
            if edge_distances(site.shape.edges, block.shape.points).max() > 490:
                shapes = [block.shape, *buffer_pieces(site.shape, 500)]
                share = (
                    region_area(shapes, lambda i: i[0] and any(i[1:]))
                    / block.shape.area
                )
            expected += block.total_pers * share
        assert weighted_pop_by_gid[site.gid] == pytest.approx(expected, abs=1e-3)


def test_stored_geometries_are_valid_web_mercator_polygons(spark, tmp_path):
    frame_sides = [
        tables.box(*bounds)
        for bounds in [(0, 0, 3, 1), (0, 2, 3, 3), (0, 1, 1, 2), (2, 0, 3, 3)]
    ]
    concave_ring = [
        (0, 0),
        (3000, 0),
        (3000, 3000),
        (0, 3000),
        (0, 900),
        (50, 900),
        (50, 2950),
        (2950, 2950),
    ]
    concave_ring += [(2950, 50), (0, 50), (0, 0)]
    source = tables.write_tables(
        tmp_path / "in",
        zones=tables.add_row_numbers(
            [{"zona": "A", "geometry": shape} for shape in frame_sides]
        ),
        parcels=[{"gid": 0, "geometry": tables.geometry([[concave_ring]])}],
    )
    store = Namespace(spark, tmp_path / "out")
    assert areas.zone_dissolve(spark, source, store.path).collect() == [
        ("A", 4, 8, 3, 3)
    ]
    areas.buffer_layer(spark, source, store.path)
    for table in ("zones_by_code", "buffers"):
        (row,) = collect_rows(store.read(table))
        shape = Shape.read(row.geometry)
        assert row.geometry["srid"] == 3857 and [
            len(polygon) for polygon in shape.polygons
        ] == [2]
        assert is_valid(spark, shape.wkt)


def test_zone_dissolve_stores_multi_megabyte_geometry_in_one_row(spark, tmp_path):
    rng = random.Random(0)
    rings = [
        tables.generate_ring(rng, 100 * (n % 60), 100 * (n // 60), 40, 95)
        for n in range(3000)
    ]
    zones = [{"zona": "A", "geometry": tables.geometry([[ring]])} for ring in rings]
    store = Namespace(spark, tmp_path / "out")
    source = tables.write_tables(tmp_path / "in", zones=tables.add_row_numbers(zones))
    (row,) = areas.zone_dissolve(spark, source, store.path).collect()
    assert 16 * sum(map(len, rings)) > 4 << 20
    assert row.area == pytest.approx(sum(abs(ring_area(ring)) for ring in rings))
    assert store.read("zones_by_code").selectExpr(
        "size(geometry.coords)"
    ).collect() == [(3000,)]


@pytest.mark.job(run=areas.service_territories)
def test_territories_equal_buffers_clipped_by_all_bisectors(result, world):
    sites = group_by(world.layer("services"), lambda shop: shop.shape.centre)
    expected = []
    angles = (np.arange(32) + 0.5) * np.pi / 16
    mirror_points = (
        10_000 * np.cos(np.pi / 32) * np.column_stack([np.cos(angles), np.sin(angles)])
    )
    for site, shops in sites.items():
        neighbour_offsets = [
            np.subtract(other, site)
            for other in sites
            if 0 < math.dist(other, site) < 10_001
        ]
        normals = np.array([*mirror_points, *neighbour_offsets])
        limits = np.linalg.norm(normals, axis=1) / 2
        normals /= 2 * limits[:, None]
        pairs = np.array(list(combinations(range(len(normals)), 2)))
        pairs = pairs[np.abs(np.linalg.det(normals[pairs])) > 1e-9]
        vertices = np.linalg.solve(normals[pairs], limits[pairs, None])[..., 0]
        vertices = vertices[(vertices @ normals.T <= limits + 1e-7).all(axis=1)]
        ring = vertices[np.argsort(np.arctan2(*vertices.T))].tolist()
        ring.append(ring[0])
        metrics = (
            abs(ring_area(ring)),
            sum(map(math.dist, ring, ring[1:])),
            *np.ptp(ring, axis=0),
        )
        expected.append((min(shop.gid for shop in shops), len(shops), *metrics))
    assert_same_rows(result, expected, AREA_TOLERANCE)


def test_territories_on_regular_grid_are_valid_squares(spark, tmp_path):
    sites = product(range(-7_960_000, -7_959_950, 10), range(0, 50, 10))
    services = tables.add_row_numbers(
        [{"geometry": tables.point(*site)} for site in sites]
    )
    store = Namespace(spark, tmp_path / "out")
    areas.service_territories(
        spark, tables.write_tables(tmp_path, services=services), store.path
    )
    rows = collect_rows(store.read("territories"))
    assert sum(row.area == pytest.approx(100) for row in rows) == 9
    assert all(is_valid(spark, Shape.read(row.geometry).wkt) for row in rows)


def test_candidate_pairs_are_bounded_for_collinear_and_clustered_services(
    spark, tmp_path, monkeypatch
):
    def record_pair_count(pending, points):
        pairs_df = original_fn(pending, points)
        pair_counts.append(pairs_df.count() if pairs_df.sparkSession is spark else 0)
        return pairs_df

    pair_counts = []
    original_fn = territories.intruders
    monkeypatch.setattr(territories, "intruders", record_pair_count)
    cluster = np.random.default_rng(3).uniform(0, 12, (2000, 2))
    sites = np.vstack([cluster, [(50_000 + 4 * n, 3 * n) for n in range(1000)]])
    services = tables.add_row_numbers(
        [{"geometry": tables.point(*site)} for site in sites]
    )
    result_df = areas.service_territories(
        spark, tables.write_tables(tmp_path, services=services)
    )
    assert sum(pair_counts) < 20 * len(sites)

    angles = np.arange(33) % 32 * np.pi / 16
    buffer = 5000 * np.column_stack([np.cos(angles), np.sin(angles)])
    clipped_rings = (
        territories._clip_ring_by_bisectors(buffer, sites - site) for site in sites
    )
    expected = [
        (gid, ring_area(ring.tolist())) for gid, ring in enumerate(clipped_rings)
    ]
    assert_same_rows(result_df.select("gid", "area").collect(), expected, 1e-3)
