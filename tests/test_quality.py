"""Tests for profiling, auditing and repairing layers."""

import numpy as np
import pytest

from plotscout.plans import quality
from plotscout.sources.namespace import Namespace
from tests import tables
from tests.checks import assert_same_rows, is_valid, collect_rows
from tests.plain_geometry import Shape, region_area, vertices
from tests.plain_model import Features, group_by_town, group_by

POLYGON_LAYERS = ("parcels", "zones", "blocks")


@pytest.mark.job(run=quality.layer_profile)
def test_layer_profile(result, world):
    expected = []
    for layer, table in world.layers().items():
        for town, rows in group_by_town(table).items():
            features = Features(rows)
            srids = [row.geometry["srid"] for row in features]
            counts = (
                len(rows),
                len(features),
                srids.count(None),
                len({srid or 3857 for srid in srids}),
            )
            geometry_stats = [None] * 5
            if features:
                max_vertices = max(len(row.shape.points) for row in features)
                geometry_stats = (
                    max_vertices,
                    *features.boxes[:, :2].min(axis=0),
                    *features.boxes[:, 2:].max(axis=0),
                )
            expected.append((layer, town, *counts, *geometry_stats))
    assert_same_rows(result, expected, 1e-6)


@pytest.mark.job(run=quality.geometry_audit)
def test_geometry_audit(result, world):
    expected = []
    for layer in POLYGON_LAYERS:
        for row in world.layer(layer):
            raw_shape = Shape.read(row.geometry | {"srid": 3857})
            repeated_vertices = sum(
                a == b for ring in raw_shape.rings for a, b in zip(ring, ring[1:])
            )
            looks_like_lon_lat = row.geometry["srid"] is None and bool(
                (np.abs(raw_shape.points) <= (180, 90)).all()
            )
            if raw_shape.crossings or repeated_vertices or looks_like_lon_lat:
                expected.append(
                    (
                        layer,
                        row.gid,
                        raw_shape.crossings,
                        repeated_vertices,
                        looks_like_lon_lat,
                    )
                )
    assert_same_rows(result, expected)


@pytest.mark.job(run=quality.geometry_repair)
def test_repaired_geometries_are_valid_and_cover_the_same_region(result, world, spark):
    def close_ring(ring):
        return (
            ring + ring[:1] if ring and len(ring) >= 3 and ring[0] != ring[-1] else ring
        )

    invalid_shapes = {}
    for layer in POLYGON_LAYERS:
        for row in world.table(layer):
            coords = [
                [close_ring(r) for r in p or []]
                for p in (row.geometry or {}).get("coords") or []
            ]
            shape = row.shape or Shape.read((row.geometry or {}) | {"coords": coords})
            if shape and (not row.shape or shape.crossings):
                invalid_shapes[layer, row.gid, not row.shape, shape.crossings > 0] = (
                    shape
                )
    assert sorted(row[:4] for row in result) == sorted(invalid_shapes)
    for row in result:
        before = invalid_shapes[row[:4]]
        after = Shape.from_wkt(row.wkt)
        assert is_valid(spark, row.wkt)
        assert row.area == pytest.approx(before.area, abs=1e-3)
        assert (
            region_area([before, after], lambda inside: inside[0] != inside[1]) < 1e-3
        )


@pytest.mark.job(run=quality.duplicate_features)
def test_duplicate_features(result, world):
    def get_dedup_key(row):
        return row.geometry["srid"] or 3857, frozenset(vertices(row.geometry))

    expected = [
        (
            layer,
            row.gid,
            min(duplicate.gid for duplicate in duplicates),
            len(duplicates),
        )
        for layer in world.layers()
        for duplicates in group_by(world.layer(layer), get_dedup_key).values()
        for row in duplicates
        if len(duplicates) > 1
    ]
    assert_same_rows(result, expected)


def test_duplicate_detection_ignores_vertex_order_and_repeated_vertices(
    spark, tmp_path
):
    ring = tables.rectangle(0.0, 0.0, 4.0, 3.0)
    shapes = [
        tables.geometry([[ring]]),
        tables.geometry([[ring[::-1]]], None, "MultiPolygon"),
        tables.geometry([[[ring[2], ring[3], ring[3], (-0.0, 0.0), ring[1], ring[2]]]]),
        tables.geometry([[ring]]) | {"srid": 4326},
        tables.box(0, 0, 4, 3.000000001),
    ]
    source = tables.write_tables(
        tmp_path, zones=tables.add_row_numbers([{"geometry": s} for s in shapes])
    )
    assert sorted(quality.duplicate_features(spark, source).collect()) == [
        ("zones", n, 0, 3) for n in range(3)
    ]


def test_repair_stores_other_rows_unchanged(spark, tmp_path):
    bow_tie = tables.geometry([[[(0, 0), (4, 2), (4, 0), (0, 2)]]])
    shapes = [bow_tie, tables.box(0, 0, 9, 9, 4326), None, bow_tie | {"srid": 1}]
    parcels = tables.add_row_numbers(
        [{"geometry": shape, "roll": "1-1"} for shape in shapes]
    )
    store = Namespace(spark, tmp_path / "out")
    quality.geometry_repair(
        spark, tables.write_tables(tmp_path / "in", parcels=parcels), store.path
    )
    repaired, *unchanged = collect_rows(store.read("parcels").orderBy("gid"))
    assert [(row.geometry, row.roll) for row in unchanged] == [
        (shape, "1-1") for shape in shapes[1:]
    ]
    assert [len(ring) for ring in Shape.read(repaired.geometry).rings] == [4, 4]
    assert repaired.was_unclosed and repaired.was_crossed
