"""Tests for layer normalization and reprojection to Web Mercator."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import median

from plotscout.functions.crs import Crs
from plotscout.plans import normalize
from plotscout.sources.namespace import Namespace
from tests import tables
from tests.checks import assert_same_rows, collect_rows
from tests.plain_geometry import fault, to_plane, vertices
from tests.plain_model import group_by_town


def features(world):
    return [(layer, row) for layer, rows in world.layers().items() for row in rows]


def stored(row, field):
    return (row.geometry or {}).get(field)


def expected_normalized_row(layer, row):
    if not row.shape:
        return layer, row.gid, fault(row.geometry, layer == "services"), *[None] * 8
    kind = (
        ("Point", 0)
        if layer == "services"
        else ("MultiPolygon", len(row.shape.polygons))
    )
    perimeter = sum(math.dist(edge[:2], edge[2:]) for edge in row.shape.edges)
    return layer, row.gid, "ok", *kind, len(row.shape.points), *row.shape.box, perimeter


@pytest.mark.job(run=normalize.layers_normalize)
def test_layers_normalize(result, world):
    assert_same_rows(
        result, [expected_normalized_row(*feature) for feature in features(world)], 1e-6
    )


@pytest.mark.job(run=normalize.reproject_any_crs)
def test_reprojection_reports_every_row_in_web_mercator(result, world):
    def expected_row(layer, row):
        if not row.shape:
            return expected_normalized_row(layer, row)
        points = np.array(row.shape.points)
        srid = stored(row, "srid") or 3857
        return (
            layer,
            row.gid,
            "ok",
            srid,
            len(points),
            *row.shape.box,
            *points.mean(axis=0),
        )

    layer_rows = [row for row in result if row.source != normalize.SURVEY_TABLE]
    assert_same_rows(
        layer_rows, [expected_row(*feature) for feature in features(world)], 1e-6
    )


@pytest.mark.job(run=normalize.reproject_layer)
def test_reproject_layer(result, world):
    expected = [
        (layer, row.gid, stored(row, "srid"), len(row.shape.points), *row.shape.box)
        for layer, row in features(world)
        if row.shape
    ]
    assert_same_rows(result, expected, 1e-6)


@pytest.mark.job(run=normalize.layer_scan)
def test_layer_scan(result, world):
    def count_vertices(row):
        polygons = stored(row, "coords")
        if polygons is None or any(
            rings is None or None in rings for rings in polygons
        ):
            return None
        return sum(len(ring) for rings in polygons for ring in rings)

    expected = [
        (
            layer,
            r.gid,
            r.town_id,
            stored(r, "kind"),
            stored(r, "srid"),
            count_vertices(r),
        )
        for layer, r in features(world)
    ]
    assert_same_rows(result, expected)


@pytest.mark.job(run=normalize.default_crs)
def test_assigning_default_crs_preserves_coordinates(result, world):
    rows_by_key = {row[:2]: row[2:] for row in result}
    assert len(result) == len(features(world))
    for layer, row in features(world):
        if row.shape:
            points = np.array(vertices(row.geometry))
            srid = stored(row, "srid")
            assert rows_by_key[layer, row.gid] == (
                srid or 3857,
                srid is None,
                *points.min(0),
                *points.max(0),
            )


@pytest.mark.job(run=normalize.enforce_geometry_type)
def test_promotes_polygons_and_rejects_mismatched_geometry_types(result, world):
    def expected_kind(layer, kind):
        if layer == "services":
            return kind if kind == "Point" else None
        return "MultiPolygon" if kind in ("Polygon", "MultiPolygon") else None

    kinds = [(layer, row.gid, stored(row, "kind")) for layer, row in features(world)]
    assert_same_rows(
        result,
        [(layer, gid, kind, expected_kind(layer, kind)) for layer, gid, kind in kinds],
    )


def test_normalization_is_idempotent(spark, source, world, tmp_path):
    first = Namespace(spark, tmp_path / "first")
    second = Namespace(spark, tmp_path / "second")
    normalize.layers_normalize(spark, source, first.path)
    normalize.layers_normalize(spark, first.path, second.path, strict=True)
    for layer in world.layers():
        assert set(first.read(layer).columns) == set(
            Namespace(spark, source).read(layer).columns
        )
        assert_same_rows(
            collect_rows(first.read(layer)),
            collect_rows(second.read(layer)),
            tolerance=0,
        )
    quarantined_df = first.read(normalize.QUARANTINE_TABLE).select(
        "layer", "gid", "fault"
    )
    assert_same_rows(
        quarantined_df.collect(),
        [expected_normalized_row(*f)[:3] for f in features(world) if not f[1].shape],
    )


def test_strict_mode_raises_without_writing_output(spark, tmp_path):
    source = tables.write_tables(
        tmp_path / "in", services=[{"gid": 4, "geometry": tables.box(0, 0, 1, 1)}]
    )
    with pytest.raises(ValueError, match="services.*wrong_kind"):
        normalize.layers_normalize(spark, source, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()
    with pytest.raises(Exception, match="Feature 4 is a Polygon, not a Point"):
        normalize.enforce_geometry_type(spark, source, strict=True).collect()
    with pytest.raises(ValueError, match="namespace"):
        normalize.layers_normalize(spark, source, source)


def test_layers_are_joined_to_crs_registry(spark, tmp_path):
    crs_by_srid = {
        2154: Crs(
            "lambert_conic", lat_0=46.5, lon_0=3, lat_1=49, lat_2=44, false_easting=7e5
        ),
        990001: Crs("transverse_mercator", lat_0=-33, lon_0=-71.5).reaching(900, 900),
    }
    points = [(700_000, 0, 2154), (500_000, 0, 32619), (0, 0, 990001)]
    points += [(901, 0, 990001), (0, 0, 990002)]
    services = [
        {"geometry": tables.point(x, y) | {"srid": srid}} for x, y, srid in points
    ]
    source = tables.write_tables(
        tmp_path,
        services=tables.add_row_numbers(services),
        coordinate_systems=[
            {"srid": srid, **crs._asdict()} for srid, crs in crs_by_srid.items()
        ],
    )
    report_df = normalize.reproject_any_crs(spark, source).select(
        "gid", "status", "xmin", "ymin"
    )
    origins = [
        to_plane(*lon_lat, 4326) for lon_lat in ((3, 46.5), (-69, 0), (-71.5, -33))
    ]
    expected = [(n, "ok", *origin) for n, origin in enumerate(origins)]
    expected += [(3, "out_of_range", None, None), (4, "unknown_srid", None, None)]
    assert_same_rows(report_df.collect(), expected, 1e-6)


def test_reprojected_town_location_is_consistent_across_source_crs(spark, data_dir):
    source = str(data_dir / "sf0.01")
    survey_df = Namespace(spark, source).read(normalize.SURVEY_TABLE)
    survey_df = survey_df.selectExpr("gid", "town_id", "geometry.srid AS stated")
    report_df = normalize.reproject_any_crs(spark, source).where(
        "source = 'survey_features'"
    )
    assert report_df.count() == survey_df.count()
    reprojected_df = report_df.where("status = 'ok'").join(survey_df.dropna(), "gid")
    medians_df = reprojected_df.groupBy("town_id", "srid").agg(
        median("xmin"), median("ymin")
    )
    towns = group_by_town(medians_df.collect()).values()
    assert max(map(len, towns)) > 1
    assert all(
        math.dist(row[2:], rows[0][2:]) < 10_000 for rows in towns for row in rows
    )
