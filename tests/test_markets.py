"""Tests for the service coverage and market analysis jobs."""

import math
from collections import Counter

import pytest

from plotscout.plans import markets
from tests.checks import assert_same_rows
from tests.plain_geometry import Shape
from tests.plain_model import (
    group_by_town,
    density_clusters,
    group_by,
    nearest_rivals,
    people,
)


def centre_distance(a, b):
    return math.dist(a.shape.centre, b.shape.centre)


@pytest.mark.job(run=markets.population_coverage)
def test_population_coverage(result, world):
    def sum_covered(blocks, radius):
        return people(
            b for b in blocks if world.layer("services").nearest(b.shape, radius)[1]
        )

    expected = []
    for town, blocks in group_by_town(world.layer("blocks")).items():
        n_missing = sum(block.total_pers is None for block in blocks)
        total = people(blocks)
        coverage = (
            sum_covered(blocks, 500),
            sum_covered(blocks, 1000),
            total - sum_covered(blocks, 5000),
        )
        expected.append((town, len(blocks), n_missing, total, *coverage))
    assert_same_rows(result, expected)


@pytest.mark.job(run=markets.nearest_competitors)
def test_nearest_competitors(result, world):
    assert_same_rows(result, nearest_rivals(world.layer("services"), 3))


@pytest.mark.job(run=markets.service_clusters)
def test_service_clusters(result, world):
    assert_same_rows(result, density_clusters(world.layer("services"), 200, 4))


@pytest.mark.job(run=markets.service_market_population)
def test_service_markets(result, world):
    blocks = world.layer("blocks")
    services = world.layer("services")
    catchments = group_by(
        blocks, lambda block: id(services.nearest(block.shape, 5000)[1])
    )
    blocks_by_services = group_by(
        blocks, lambda block: tuple(s.gid for s in services.within(block.shape, 1000))
    )
    expected = [
        (
            s.gid,
            len(catchments[id(s)]),
            people(catchments[id(s)]),
            people(blocks_by_services[(s.gid,)]),
        )
        for s in services
    ]
    assert_same_rows(result, expected)


@pytest.mark.job(run=markets.new_site_capture)
def test_new_site_capture(result, world):
    blocks, expected = world.layer("blocks"), []
    baseline_dist = {
        b.gid: world.layer("services").nearest(Shape.point(*b.shape.centre), 2000)[0]
        for b in blocks
    }
    for site in world.run.sites:
        nearby = [
            b for b in blocks.near(site.shape, 1000) if centre_distance(b, site) <= 1000
        ]
        captured = [
            b
            for b in nearby
            if round(centre_distance(b, site), 4) < round(baseline_dist[b.gid], 4)
        ]
        expected.append(
            (
                site.gid,
                len(captured),
                people(captured),
                people(b for b in captured if baseline_dist[b.gid] > 1000),
            )
        )
    assert_same_rows(result, expected)


@pytest.mark.job(run=markets.gravity_market_share)
def test_gravity_market_share(result, world):
    def attraction(block, shop):
        return (centre_distance(block, shop) <= 1000) / max(
            centre_distance(block, shop), 100
        ) ** 2

    def estimate_customers(site):
        catchment = [
            b
            for b in blocks.near(site.shape, 1000)
            if b.total_pers and attraction(b, site)
        ]
        return sum(
            b.total_pers * attraction(b, site) / (attraction(b, site) + baseline[b.gid])
            for b in catchment
        )

    blocks = world.layer("blocks")
    baseline = {
        b.gid: sum(attraction(b, service) for service in world.layer("services"))
        for b in blocks
    }
    assert_same_rows(
        result, [(site.gid, estimate_customers(site)) for site in world.run.sites]
    )


@pytest.mark.job(run=markets.block_accessibility)
def test_block_accessibility(result, world):
    block_services = [
        (b, world.layer("services").within(b.shape, 1000))
        for b in world.layer("blocks")
    ]
    demand = Counter()
    for block, services in block_services:
        demand.update({service.gid: block.total_pers or 0 for service in services})
    expected = [
        (
            b.gid,
            b.total_pers,
            len(services),
            sum(1000 / demand[s.gid] for s in services if demand[s.gid] > 0),
        )
        for b, services in block_services
    ]
    assert_same_rows(result, expected, 1e-9)


@pytest.mark.job(run=markets.approx_brand_reach)
def test_approx_brand_reach_is_within_tolerance(result, world):
    brands = group_by(
        world.layer("services"),
        lambda s: (s.brand or "").strip(" ").lower() or "(independent)",
    )
    assert_same_rows(
        [row[:2] for row in result],
        [(name, len(shops)) for name, shops in brands.items()],
    )
    for row in result:
        parcel_gids = {
            p.gid
            for shop in brands[row.brand]
            for p in world.layer("parcels").within(shop.shape, 1000)
        }
        assert row.n_parcels == pytest.approx(len(parcel_gids), rel=0.02)
