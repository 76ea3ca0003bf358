"""Tests for ranking and shortlisting sites."""

import math

import pytest

from plotscout.plans import shortlists
from tests.checks import assert_same_rows
from tests.plain_model import sort_by_score, group_by_town


def group_sites_with_population(world):
    return group_by_town(
        site for site in world.run.sites if site.pop is not None
    ).values()


@pytest.mark.job(run=shortlists.best_sites)
def test_best_sites(result, world):
    ranked = enumerate(sort_by_score(world.run.sites)[:100], 1)
    assert_same_rows(
        result,
        [(rank, s.gid, s.town_id, s.roll, s.address, s.score) for rank, s in ranked],
    )


@pytest.mark.job(run=shortlists.best_sites_per_town)
def test_best_sites_per_town(result, world):
    expected = [
        (site.gid, town, rank, site.score, len(sites))
        for town, sites in group_by_town(world.run.sites).items()
        for rank, site in enumerate(sort_by_score(sites)[:3], 1)
    ]
    assert_same_rows(result, expected)


@pytest.mark.job(run=shortlists.weight_sensitivity)
def test_weight_sensitivity(result, world):
    def get_top_sites(weight_pct):
        def score(site, w=weight_pct / 100):
            return 0 if site.pop is None else w * site.dist + (1 - w) * site.pop

        ranked = enumerate(sort_by_score(world.run.sites, score)[:10], 1)
        return [(weight_pct, rank, site.gid, score(site)) for rank, site in ranked]

    assert_same_rows(
        result,
        [row for weight_pct in range(0, 101, 10) for row in get_top_sites(weight_pct)],
    )


@pytest.mark.job(run=shortlists.normalized_site_scores)
def test_normalized_scores(result, world):
    def min_max_scale(values):
        low, high = min(values), max(values)
        return [
            0 if round(low, 4) == round(high, 4) else (v - low) / (high - low)
            for v in values
        ]

    expected = [
        (site.gid, site.town_id, dist, pop, 0.4 * dist + 0.6 * pop)
        for sites in group_sites_with_population(world)
        for site, dist, pop in zip(
            sites,
            min_max_scale([s.dist for s in sites]),
            min_max_scale([s.pop for s in sites]),
        )
    ]
    assert_same_rows(result, expected, 1e-6)


@pytest.mark.job(run=shortlists.pareto_sites)
def test_pareto_sites(result, world):
    expected = []
    for sites in group_sites_with_population(world):
        metrics = [(round(site.dist, 4), site.pop) for site in sites]
        for site, candidate in zip(sites, metrics):
            if not any(
                m != candidate and m[0] >= candidate[0] and m[1] >= candidate[1]
                for m in metrics
            ):
                expected.append((site.gid, site.town_id, site.dist, site.pop))
    assert_same_rows(result, expected)


@pytest.mark.job(run=shortlists.spaced_shortlist)
def test_spaced_shortlist(result, world):
    selected = []
    for site in sort_by_score(world.run.sites, lambda site: site.score_once):
        if all(
            math.dist(site.shape.centre, other.shape.centre) > 500 for other in selected
        ):
            selected.append(site)
    assert_same_rows(result, [(s.gid, s.score_once, *s.shape.centre) for s in selected])
