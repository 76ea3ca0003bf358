"""Tests for the map export and aggregation jobs."""

import json
import math
import struct
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product
from statistics import mean

import numpy as np
import pytest

from plotscout.plans import maps
from plotscout.sources import vector_tiles
from plotscout.sources.namespace import Namespace
from tests.checks import assert_same_rows
from tests.plain_geometry import (
    R,
    Shape,
    edge_distances,
    from_plane,
    region_area,
    ring_area,
)
from tests.plain_model import sort_by_score, group_by_town, group_by
from tests.tables import box, rectangle
from tests.test_spatial_join import make_layer

HALF_WORLD_WIDTH = math.pi * R


def test_geojson_reexport_contains_each_site_once(spark, source, town, world, tmp_path):
    maps.result_export_geojson(spark, town, str(tmp_path))
    result = maps.result_export_geojson(spark, source, str(tmp_path)).collect()
    expected = [
        (s.gid, s.score, len(s.shape.polygons), len(s.shape.points))
        + from_plane(*s.shape.box[:2], 4326)
        + from_plane(*s.shape.box[2:], 4326)
        for s in world.run.sites
    ]
    assert_same_rows(result, expected, 1e-7)

    files = tmp_path.rglob("part-*.json")
    lines = [
        (file.parent.name, json.loads(line))
        for file in files
        for line in file.read_text().splitlines()
    ]
    expected_partitions = [
        (f"town={'none' if s.town_id is None else s.town_id}", s.gid)
        for s in world.run.sites
    ]
    assert_same_rows(
        [(partition, feature["properties"]["gid"]) for partition, feature in lines],
        expected_partitions,
    )
    for _, feature in lines:
        assert (feature["type"], feature["geometry"]["type"]) == (
            "Feature",
            "MultiPolygon",
        )
        if not Shape(feature["geometry"]["coordinates"]).crossings:
            for shell, *holes in feature["geometry"]["coordinates"]:
                assert ring_area(shell) > 0 and all(
                    ring_area(hole) < 0 for hole in holes
                )


@pytest.mark.job(run=maps.score_map_tiles)
def test_score_map_tiles(result, world):
    def get_tile_key(site, zoom):
        x, y = site.shape.centre
        return zoom, *(
            math.floor(offset / (2 * HALF_WORLD_WIDTH) * 2**zoom)
            for offset in (x + HALF_WORLD_WIDTH, HALF_WORLD_WIDTH - y)
        )

    expected = []
    for key, pairs in group_by(
        product(world.run.sites, range(8, 17)), lambda pair: get_tile_key(*pair)
    ).items():
        sites = sort_by_score(site for site, _ in pairs)
        scores = [site.score for site in sites]
        expected.append((*key, len(sites), mean(scores), max(scores), sites[0].gid))
    assert_same_rows(result, expected)


def read_varint(stream, first_byte=None):
    byte = next(stream) if first_byte is None else first_byte
    return byte if byte < 128 else byte - 128 + 128 * read_varint(stream)


def message(data):
    """Decode a protobuf message into lists of values keyed by field number."""
    stream, fields = iter(data), group_by([], None)
    for tag in stream:
        size = 8 if tag & 7 == 1 else read_varint(stream)
        fields[tag >> 3].append(
            bytes(next(stream) for _ in range(size)) if tag & 7 else size
        )
    return fields


def decode_rings(data):
    stream, rings, x, y = iter(data), [], 0, 0
    for first_byte in stream:
        count, command = divmod(read_varint(stream, first_byte), 8)
        if command == 7:
            rings[-1].append(rings[-1][0])
            continue
        rings += [[]] * (command == 1)
        for _ in range(count):
            dx, dy = (
                (n >> 1) ^ -(n & 1) for n in (read_varint(stream), read_varint(stream))
            )
            x, y = x + dx, y + dy
            rings[-1].append((x, y))
    return rings


def test_vector_tiles_round_trip_sites(spark, source, town, world, tmp_path):
    maps.score_vector_tiles(spark, town, str(tmp_path))
    maps.score_vector_tiles(spark, source, str(tmp_path), min_zoom=14)
    manifest = Namespace(spark, tmp_path).read("vector_tiles").collect()
    sites = {site.gid: site for site in world.run.sites}
    decoded_areas = Counter()
    for row in manifest:
        data = (tmp_path / "tiles" / row.file).read_bytes()
        (layer,) = map(message, message(data)[3])
        assert (layer[15], layer[3], layer[5], len(layer[2])) == (
            [2],
            [b"score"],
            [4096],
            row.n_features,
        )
        for feature in map(message, layer[2]):
            site, rings = sites[feature[1][0]], decode_rings(feature[4][0])
            value = message(layer[4][read_varint(iter(feature[2][0][1:]))])
            assert struct.unpack("<d", value[3][0]) == pytest.approx((site.score,))
            assert (
                ring_area(rings[0]) > 0
                and np.abs(Shape([rings]).points - 2048).max() <= 2048 + 64
            )
            clipped_area = region_area(
                [Shape([rings]), Shape([[rectangle(0, 0, 4096, 4096)]])], all
            )
            decoded_areas[site.gid, row.zoom] += (
                clipped_area * (2 * HALF_WORLD_WIDTH / 2**row.zoom / 4096) ** 2
            )
    sizes = (file.stat().st_size for file in tmp_path.rglob("*.mvt"))
    assert sorted(filter(None, sizes)) == sorted(row.n_bytes for row in manifest)
    for site, zoom in product(sites.values(), (14, 15)):
        tolerance = (
            sum(math.dist(e[:2], e[2:]) for e in site.shape.edges)
            * HALF_WORLD_WIDTH
            / 2**zoom
            / 4096
        )
        assert decoded_areas[site.gid, zoom] == pytest.approx(
            site.shape.area, abs=tolerance
        )


def test_dense_tile_is_written_as_one_file_with_one_layer(spark, tmp_path):
    parcel_layer, _ = make_layer(spark, [box(100, 100, 200, 200)])
    replicated_df = parcel_layer.rows.drop("gid").selectExpr(
        "*", "explode(sequence(-1L, 59998L)) AS gid"
    )
    scored_df = replicated_df.selectExpr("*", "gid % 20000 / 2 AS score")
    vector_tiles.write_vector_tiles(scored_df, str(tmp_path), range(14, 15), "sites")
    (file,) = tmp_path.rglob("*.mvt")
    (layer,) = map(message, message(file.read_bytes())[3])
    values = [struct.unpack("<d", message(value)[3][0])[0] for value in layer[4]]
    scores = {
        f[1][0]: values[read_varint(iter(f[2][0][1:]))] for f in map(message, layer[2])
    }
    assert scores == {gid: gid % 20_000 / 2 for gid in range(59_999)} | {
        2**64 - 1: -0.5
    }


@pytest.mark.job(run=maps.score_classes)
def test_score_classes(result, world):
    expected = []
    for town, sites in group_by_town(world.run.sites).items():
        scores = sorted(round(site.score, 4) for site in sites)
        for site in sites:
            n_lower = bisect_left(scores, round(site.score, 4))
            expected.append(
                (site.gid, town, site.score, n_lower, 1 + 5 * n_lower // len(sites))
            )
    assert_same_rows(result, expected)


@pytest.mark.job(run=maps.approx_score_quantiles)
def test_approx_quantiles_are_within_rank_tolerance(result, world):
    groups = {
        ("town", town): sites for town, sites in group_by_town(world.run.sites).items()
    }
    groups["all", None] = world.run.sites
    percentiles = (10, 25, 50, 75, 90, 99)
    assert_same_rows(
        [r[:4] for r in result],
        [(*key, p, len(groups[key])) for key in groups for p in percentiles],
    )
    for row in result:
        scores = sorted(site.score for site in groups[row[:2]])
        min_rank = bisect_left(scores, row.score - 1e-6) + 1
        max_rank = bisect_right(scores, row.score + 1e-6)
        tolerance = 0.01 * row.n_sites + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= row.pct / 100 * row.n_sites
            <= max_rank + tolerance
        )


@pytest.mark.job(run=maps.simplify_zones)
def test_simplified_zones_are_within_tolerance_without_redundant_vertices(
    result, world
):
    def max_error(ring, start, end):
        return edge_distances(
            np.array([(*ring[start], *ring[end])]), np.array(ring[start : end + 1])
        ).max()

    zones = {zone.gid: zone.shape for zone in world.layer("zones")}
    assert sorted(row.gid for row in result) == sorted(zones)
    for row in result:
        before = zones[row.gid]
        after = Shape.from_wkt(row.wkt)
        assert (row.n_vertices, row.n_kept) == (len(before.points), len(after.points))
        assert list(map(len, before.polygons)) == list(map(len, after.polygons))
        for ring, simplified in zip(before.rings, after.rings):
            remaining = iter(range(len(ring)))
            indices = [
                next(n for n in remaining if math.dist(ring[n], v) < 1e-5)
                for v in simplified
            ]
            assert (
                len(indices) >= 4
                and indices[0] == 0
                and simplified[0] == simplified[-1]
            )
            assert all(max_error(ring, a, b) <= 5 for a, b in zip(indices, indices[1:]))
            assert len(indices) == 4 or all(
                max_error(ring, a, b) > 4.99 for a, b in zip(indices, indices[2:])
            )


@pytest.mark.job(run=maps.population_density_surface)
def test_density_surface(result, world):
    cells = Counter()
    for block in world.layer("blocks"):
        cell_ranges = (
            range(int(value // 250) - 4, int(value // 250) + 5)
            for value in block.shape.centre
        )
        for cell in product(*cell_ranges):
            distance = math.dist(
                block.shape.centre, [(index + 0.5) * 250 for index in cell]
            )
            if distance < 750 and (block.total_pers or 0) > 0:
                cells[cell] += (
                    block.total_pers
                    * 3e6
                    / (math.pi * 750**2)
                    * (1 - (distance / 750) ** 2) ** 2
                )
    assert_same_rows(
        result, [(*cell, density) for cell, density in cells.items() if density >= 1]
    )
