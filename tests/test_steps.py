"""Tests for the output table of each site selection step."""

import pytest

from plotscout.plans import steps
from tests.checks import assert_same_rows
from tests.plain_geometry import distance
from tests.plain_model import permitted


def get_commercial_zones(world):
    return [
        zone
        for zone in world.table("zones")
        if "comercio" in (zone.uperm or "").lower()
    ]


def get_pair_distances(left, right, radius):
    return [
        (a.gid, b.gid, distance(b.shape, a.shape))
        for a in left
        for b in right.within(a.shape, radius)
    ]


def summed_pop(site):
    return None if site.pop is None else site.k * site.pop


def left_distance_rows(world):
    matches = (
        (site, world.layer("services").within(site.shape, 5000))
        for site in world.run.sites
    )
    return [
        (site.gid, s and s.gid)
        for site, services in matches
        for s in services or [None]
    ]


def default_rows(world):
    def get_raw_distance(site):
        return (
            site.dist if world.layer("services").nearest(site.shape, 5000)[1] else None
        )

    return [
        (s.gid, get_raw_distance(s), s.dist, summed_pop(s), s.score)
        for s in world.run.sites
    ]


EXPECTED = {
    steps.permitted_use_filter: lambda w: [
        (z.gid, z.zona, z.uperm) for z in get_commercial_zones(w)
    ],
    steps.distinct_zone_codes: lambda w: {(z.zona,) for z in get_commercial_zones(w)},
    steps.zone_code_semi_join: lambda w: [
        (z.gid, z.zona, z.uperm) for z in permitted(w.table("zones"))
    ],
    steps.buffer_anti_join: lambda w: [
        (z.gid, z.zona, *z.shape.box) for z in w.run.open_zones
    ],
    steps.intersects_join: lambda w: [
        (p.gid, z.gid) for p in w.run.zoned for z in p.zones
    ],
    steps.zoned_service_pairs: lambda w: get_pair_distances(
        w.run.zoned, w.layer("services"), 200
    ),
    steps.proximity_anti_join: lambda w: [
        (p.gid, z.gid) for p in w.run.eligible for z in p.zones
    ],
    steps.block_attribute_join: lambda w: [
        (s.gid, b.gid, b.total_pers, *s.shape.box)
        for s in w.run.sites
        for b in s.blocks * len(s.zones)
    ],
    steps.block_attributes: lambda w: [
        (b.gid, b.total_pers) for b in w.table("blocks")
    ],
    steps.left_distance_join: left_distance_rows,
    steps.buffer_join: lambda w: [
        (s.gid, b.gid, b.total_pers)
        for s in w.run.sites
        for b in w.run.blocks.in_buffer_of(s.shape, 500)
    ],
    steps.site_metrics: lambda w: [(s.gid, s.dist, summed_pop(s)) for s in w.run.sites],
    steps.weighted_score: lambda w: [
        (s.gid, None if s.pop is None else s.score) for s in w.run.sites
    ],
    steps.null_defaults: default_rows,
    steps.score_join_back: lambda w: [
        (s.gid, b.gid, b.total_pers, s.score)
        for s in w.run.sites
        for b in s.blocks * len(s.zones)
    ],
    steps.result_sink: lambda w: [
        (s.gid, "MultiPolygon", 3857, s.score, len(s.shape.points), s.k)
        for s in w.run.sites
    ],
    steps.pair_intersects: lambda w: [
        (a, b, dist == 0)
        for a, b, dist in get_pair_distances(w.layer("parcels"), w.layer("zones"), 50)
    ],
    steps.pair_within_distance: lambda w: [
        (a, b, dist <= 200)
        for a, b, dist in get_pair_distances(
            w.layer("parcels"), w.layer("services"), 500
        )
    ],
    steps.pair_distance: lambda w: get_pair_distances(
        w.layer("blocks"), w.layer("zones"), 500
    ),
}


@pytest.mark.parametrize(
    "expected",
    [
        pytest.param(expected_fn, marks=pytest.mark.job(run=job), id=job.__name__)
        for job, expected_fn in EXPECTED.items()
    ],
)
def test_step_matches_reference(result, world, expected):
    assert_same_rows(result, expected(world))
