"""Tests for map sheet generation and clipping."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plotscout.functions.sql import BOX, wkt
from plotscout.plans.sheets import SHEETS_TABLE, cut_map_sheets, site_map_sheets
from plotscout.sources.namespace import Namespace
from tests import tables
from tests.checks import assert_same_rows, is_valid
from tests.plain_geometry import Shape, region_area
from tests.plain_model import sort_by_score, group_by_town
from tests.tables import rectangle


@pytest.mark.job(run=site_map_sheets)
def test_sheets_include_features_around_top_site_per_town(result, world):
    scores = {("parcels", s.gid): s.score for s in world.run.sites}
    expected = []
    for site in (
        sort_by_score(sites)[0] for sites in group_by_town(world.run.sites).values()
    ):
        bbox = [
            bound + offset
            for bound, offset in zip(site.shape.box, (-500, -500, 500, 500))
        ]
        window = Shape([[rectangle(*bbox)]])
        for layer in world.layers():
            for row in world.layer(layer).within(window):
                shape, area = row.shape, 0.0
                is_contained = all(
                    bbox[0] <= x <= bbox[2] and bbox[1] <= y <= bbox[3]
                    for x, y in shape.points
                )
                if layer != "services":
                    area = (
                        None if shape.crossings else region_area([shape, window], all)
                    )
                visible_area = 0.0 if area and area < 1 else area
                expected.append(
                    (
                        site.gid,
                        layer,
                        row.gid,
                        is_contained,
                        visible_area,
                        scores.get((layer, row.gid)),
                    )
                )
    assert_same_rows(result, expected, 1e-3)


def test_custom_windows_clip_stored_layers_to_valid_geometries_with_attributes(
    spark, tmp_path
):
    layers = tables.make_sample_town()
    polygon_with_hole = tables.geometry(
        [[rectangle(0, 5000, 90, 5090), rectangle(10, 5010, 80, 5080)]]
    )
    layers["zones"].append({"gid": 50, "zona": "frame", "geometry": polygon_with_hole})
    source = tables.write_tables(tmp_path / "in", **layers)
    store = Namespace(spark, tmp_path / "out")
    assert {
        row.site_gid for row in site_map_sheets(spark, source, store.path).collect()
    } == {2}

    windows = {
        "across both arms": (-5, 5040, 95, 5050),
        "inside the hole": (20, 5020, 70, 5070),
        "on a corner": (90, 5090, 99, 5099),
        "just a point": (0, 0, 0, 0),
        "inside out": (95, 5050, -5, 5040),
        "no side": (None, 0, 9, 9),
        "not a number": (math.nan, 0, 9, 9),
    }
    rows = [
        {"site_gid": n, **dict(zip(BOX, bbox))}
        for n, bbox in enumerate(windows.values())
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "windows.parquet")
    (tmp_path / "in" / "zones.parquet").write_text("deliberately unreadable")
    result = cut_map_sheets(spark, store.path, str(tmp_path / "windows.parquet")).drop(
        "score"
    )
    expected = [
        (0, "zones", 50, False, 200),
        (2, "zones", 50, False, 0),
        (3, "services", 0, True, 0),
    ]
    assert_same_rows(result.collect(), expected)

    sheets_df = store.read(SHEETS_TABLE).selectExpr(
        "*", f"{wkt('geometry.coords')} AS wkt"
    )
    multipart_row, corner_row, point_row = sheets_df.orderBy("site_gid").collect()
    assert (
        is_valid(spark, multipart_row.wkt) and len(multipart_row.geometry.coords) == 2
    )
    assert (
        multipart_row.zones.zona,
        multipart_row.zones.XMIN,
        multipart_row.parcels,
    ) == ("frame", "XMIN", None)
    assert corner_row.geometry is None and point_row.geometry.coords == [[[(0, 0)]]]
