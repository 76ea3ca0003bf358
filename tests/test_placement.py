"""Tests for the multi-site facility location jobs."""

from types import SimpleNamespace

import numpy as np
import pytest

from plotscout.plans import placement
from tests.checks import assert_same_rows, get_physical_plan
from tests.plain_geometry import Shape
from tests.plain_model import (
    Features,
    ReferenceSelection,
    sort_by_score,
    group_by_town,
    people,
)


def get_non_null_towns(world):
    blocks = group_by_town(world.layer("blocks"))
    return [
        (town, sites, blocks[town])
        for town, sites in group_by_town(world.run.sites).items()
        if town is not None
    ]


@pytest.mark.job(run=placement.sequential_site_rollout)
def test_rollout_matches_full_recompute_after_each_opening(result, world):
    opened, expected = [], []
    for step in range(1, 11):
        run = ReferenceSelection(
            **world.layers() | {"services": world.table("services") + opened}
        )
        candidates = [
            site for site in run.sites if site.gid not in {new.gid for new in opened}
        ]
        for site in sort_by_score(candidates, lambda site: site.score_once)[:1]:
            expected.append((step, site.gid, site.dist, site.pop, site.score_once))
            opened.append(
                SimpleNamespace(gid=site.gid, shape=Shape.point(*site.shape.centre))
            )
    assert_same_rows(result, expected)


@pytest.mark.job(run=placement.max_coverage_sites)
def test_max_coverage(result, world):
    expected = []
    for town, sites, blocks in get_non_null_towns(world):
        uncovered = Features(
            b for b in blocks if not world.layer("services").within(b.shape, 500)
        )
        coverage = {site.gid: uncovered.within(site.shape, 500) for site in sites}
        for step in range(1, 6):
            best_gid = min(coverage, key=lambda gid: (-people(coverage[gid]), gid))
            if people(coverage[best_gid]) > 0:
                expected.append((town, step, best_gid, people(coverage[best_gid])))
                covered = {block.gid for block in coverage[best_gid]}
                coverage = {
                    gid: [b for b in nearby if b.gid not in covered]
                    for gid, nearby in coverage.items()
                }
    assert_same_rows(result, expected)


@pytest.mark.job(run=placement.p_median_sites)
def test_no_single_swap_improves_p_median_cost_by_over_one_percent(result, world):
    plans = {row.town_id: row for row in result}
    assert len(result) == len(get_non_null_towns(world))
    for town, sites, blocks in get_non_null_towns(world):
        populated, plan = [
            block for block in blocks if (block.total_pers or 0) > 0
        ], plans[town]
        weights = np.array([block.total_pers for block in populated])
        centres = np.array([block.shape.centre for block in populated]).reshape(-1, 2)
        baseline_dist = np.array(
            [world.run.dist(Shape.point(*centre)) for centre in centres]
        )
        site_dist = {
            site.gid: np.hypot(*(centres - site.shape.centre).T) for site in sites
        }

        def compute_cost(
            gids, baseline_dist=baseline_dist, site_dist=site_dist, weights=weights
        ):
            return weights @ np.min(
                [baseline_dist, *(site_dist[gid] for gid in gids)], axis=0
            )

        assert plan.site_gids == sorted(set(plan.site_gids))
        assert plan.n_sites == len(plan.site_gids) == min(3, len(sites))
        assert (plan.cost_before, plan.cost_after) == pytest.approx(
            (compute_cost([]), compute_cost(plan.site_gids))
        )
        swaps = (
            {*plan.site_gids} - {old} | {new}
            for old in plan.site_gids
            for new in site_dist
        )
        assert min(map(compute_cost, swaps)) >= 0.99 * plan.cost_after


def test_filters_covered_blocks_without_shuffling_pairs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pairs_df = session.range(12).selectExpr(
        "id DIV 3 AS gid", "id DIV 3 + id % 3 AS block"
    )
    uncovered_df = placement._filter_uncovered_pairs(
        pairs_df, session.range(2).toDF("gid")
    ).select("gid", "block")
    assert "Exchange hashpartitioning" not in get_physical_plan(uncovered_df)
    assert_same_rows(uncovered_df.collect(), [(2, 4), (3, 4), (3, 5)])
