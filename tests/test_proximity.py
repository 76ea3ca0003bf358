"""Tests for the proximity jobs that join each parcel to nearby features."""

import pytest

from plotscout.plans import proximity
from tests.checks import assert_same_rows
from tests.plain_geometry import distance
from tests.plain_model import Features, sum_population, people


def find_pairs_within_radius(world, layer, radius=0):
    features = world.layer(layer)
    return [
        (p, feature)
        for p in world.layer("parcels")
        for feature in features.within(p.shape, radius)
    ]


@pytest.mark.job(run=proximity.parcel_zone_pairs)
def test_parcel_zone_pairs(result, world):
    assert_same_rows(
        result,
        [(p.gid, z.gid, z.zona) for p, z in find_pairs_within_radius(world, "zones")],
    )


@pytest.mark.job(run=proximity.parcel_block_pairs)
def test_parcel_block_pairs(result, world):
    assert_same_rows(
        result,
        [
            (p.gid, b.gid, b.total_pers)
            for p, b in find_pairs_within_radius(world, "blocks")
        ],
    )


@pytest.mark.job(run=proximity.parcel_service_pairs)
def test_parcel_service_pairs(result, world):
    pairs = find_pairs_within_radius(world, "services", 200)
    assert_same_rows(
        result, [(p.gid, s.gid, distance(s.shape, p.shape)) for p, s in pairs]
    )


@pytest.mark.job(run=proximity.services_in_reach)
def test_counts_services_within_each_radius(result, world):
    services = world.layer("services")
    expected = [
        (
            parcel.gid,
            *(len(services.within(parcel.shape, r)) for r in (500, 1000, 5000)),
        )
        for parcel in world.layer("parcels")
    ]
    assert_same_rows(result, expected)


@pytest.mark.job(run=proximity.nearest_service_distance)
def test_nearest_service(result, world):
    nearest = [
        (p, *world.layer("services").nearest(p.shape, 5000))
        for p in world.layer("parcels")
    ]
    assert_same_rows(
        result, [(p.gid, s and s.gid, min(dist, 5000)) for p, dist, s in nearest]
    )


@pytest.mark.job(run=proximity.catchment_population)
def test_catchment_population(result, world):
    catchments = [
        (p, world.layer("blocks").in_buffer_of(p.shape, 500))
        for p in world.layer("parcels")
    ]
    assert_same_rows(
        result,
        [(p.gid, len(blocks), sum_population(blocks)) for p, blocks in catchments],
    )


@pytest.mark.job(run=proximity.approx_catchment_population)
def test_estimated_population_is_bounded(result, world):
    blocks = Features(
        block for block in world.table("blocks") if (block.total_pers or 0) > 0
    )
    estimates = dict(result)
    assert len(result) == len(world.layer("parcels"))
    for parcel in world.layer("parcels"):
        lower, upper = (
            people(blocks.within(parcel.shape, radius)) for radius in (400, 600)
        )
        assert lower <= estimates[parcel.gid] <= upper
