"""Test service closure impact against rerunning the full selection with each service removed."""

import random

import pytest

from plotscout.operators.nearest import find_two_nearest
from plotscout.plans.closures import service_closure_impact
from tests import tables
from tests.checks import assert_same_rows
from tests.plain_geometry import distance
from tests.plain_model import ReferenceSelection, ReferenceDataset, sort_by_score
from tests.test_spatial_join import (
    make_layer,
    generate_mixed_size_shapes,
    generate_scattered_points,
)


def reference_closures(dataset):
    baseline = {site.gid: site.score for site in dataset.run.sites}
    rows = []
    for closed in dataset.layer("services"):
        remaining = [
            service for service in dataset.table("services") if service is not closed
        ]
        selection = ReferenceSelection(**dataset.layers() | {"services": remaining})
        new_sites = sort_by_score(
            site for site in selection.sites if site.gid not in baseline
        )
        improved_sites = [
            site
            for site in selection.sites
            if site.score - baseline.get(site.gid, site.score) > 1e-3
        ]
        best = (new_sites[0].gid, new_sites[0].score) if new_sites else (None, None)
        opened_zone_count = len(selection.open_zones) - len(dataset.run.open_zones)
        rows.append(
            (closed.gid, opened_zone_count, len(new_sites), len(improved_sites), *best)
        )
    return rows


@pytest.mark.job(run=service_closure_impact)
def test_closure_impact_matches_selection_without_service(result, world):
    assert_same_rows(result, reference_closures(world))


def test_closure_opens_zones_and_parcels_unless_colocated_service_remains(
    spark, tmp_path
):
    layers = tables.make_sample_town()
    locations = [(0, 0), (2000, -1500), (3400, 200), (9500, 800), (9500, 800)]
    layers["services"] = tables.add_row_numbers(
        [{"geometry": tables.point(*xy)} for xy in locations]
    )
    source = tables.write_tables(tmp_path, **layers)
    expected = reference_closures(ReferenceDataset(source))
    assert [row[1:4] for row in expected] == [
        (1, 2, 1),
        (0, 0, 0),
        (1, 0, 1),
        (0, 0, 0),
        (0, 0, 0),
    ]
    assert_same_rows(service_closure_impact(spark, source).collect(), expected)


def test_find_two_nearest_matches_brute_force(spark):
    rng = random.Random(5)
    cluster = [tables.point(rng.gauss(300, 40), rng.gauss(-200, 40)) for _ in range(60)]
    parcels, parcel_rows = make_layer(spark, generate_mixed_size_shapes(8, 100))
    points, point_rows = make_layer(spark, generate_scattered_points(9, 12) + cluster)
    expected = []
    for parcel in parcel_rows:
        distances = sorted(distance(parcel.shape, point.shape) for point in point_rows)
        expected.append(
            (parcel.gid, *(dist if dist <= 900 else None for dist in distances[:2]))
        )
    actual_df = find_two_nearest(parcels, points.merge_copies("min(gid) AS gid"), 900)
    assert_same_rows(actual_df.drop("nearest_gid").collect(), expected)
