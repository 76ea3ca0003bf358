"""Tests for the site selection diagnostic jobs."""

from itertools import product
from statistics import mean
from types import SimpleNamespace

import pytest

from plotscout.plans import diagnostics
from tests.checks import assert_same_rows
from tests.plain_model import (
    PHARMACY_RULES,
    ReferenceSelection,
    sort_by_score,
    permitted,
)


@pytest.mark.job(run=diagnostics.selection_funnel)
def test_selection_funnel(result, world):
    selection, zones = world.run, world.table("zones")
    codes = {zone.zona for zone in zones if "comercio" in (zone.uperm or "").lower()}
    unserved_zones = [
        *selection.open_zones,
        *(zone for zone in permitted(zones) if not zone.shape),
    ]
    steps = [
        list(codes),
        [zone.zona for zone in permitted(zones)],
        [zone.zona for zone in unserved_zones],
        [parcel.gid for parcel in selection.zoned for _ in parcel.zones],
        [parcel.gid for parcel in selection.eligible for _ in parcel.zones],
        *[[site.gid for site in selection.sites for _ in range(site.k)]] * 2,
    ]
    assert_same_rows(
        result,
        [(n, len(rows), len(set(rows) - {None})) for n, rows in enumerate(steps, 2)],
    )


@pytest.mark.job(run=diagnostics.parcel_exclusion_reasons)
def test_exclusion_reasons(result, world):
    selection = world.run
    checks = {
        "unusable": bool,
        "unzoned": world.layer("zones").within,
        "use_not_permitted": selection.permitted.within,
        "zone_has_service": selection.open_zones.within,
        "service_too_close": lambda shape: selection.dist(shape) > 200,
        "no_block": selection.blocks.within,
        "no_population": lambda shape: selection.pop(shape) is not None,
    }

    def classify_parcel(parcel):
        return next(
            (
                reason
                for reason, predicate in checks.items()
                if not predicate(parcel.shape)
            ),
            "scored",
        )

    assert_same_rows(
        result, [(p.gid, p.town_id, classify_parcel(p)) for p in world.table("parcels")]
    )


@pytest.mark.job(run=diagnostics.score_inflation_audit)
def test_score_inflation_audit(result, world):
    deduped_ranking = sort_by_score(world.run.sites, lambda site: site.score_once)
    deduped_rank_by_gid = {
        site.gid: rank for rank, site in enumerate(deduped_ranking, 1)
    }
    expected = [
        (
            s.gid,
            len(s.zones),
            len(s.blocks),
            s.score,
            s.score_once,
            rank,
            deduped_rank_by_gid[s.gid],
        )
        for rank, s in enumerate(sort_by_score(world.run.sites), 1)
    ]
    assert_same_rows(result, expected)


@pytest.mark.job(run=diagnostics.exclusion_radius_sweep)
def test_radius_sweep_matches_separate_runs(result, world):
    expected = []
    for radii in product((250, 500, 750, 1000), (100, 200, 400)):
        settings = vars(PHARMACY_RULES) | dict(
            zip(("zone_radius", "parcel_radius"), radii)
        )
        selection = ReferenceSelection(
            **world.layers(), rules=SimpleNamespace(**settings)
        )
        ranked = [
            (site.gid, site.score) for site in sort_by_score(selection.sites)
        ] or [(None, None)]
        expected.append(
            (*radii, len(selection.open_zones), len(selection.sites), *ranked[0])
        )
    assert_same_rows(result, expected)


@pytest.mark.job(run=diagnostics.zone_score_summary)
def test_zone_score_summary(result, world):
    expected = []
    for zone in world.run.open_zones:
        sites = sort_by_score(
            s for s in world.run.sites if any(z is zone for z in s.zones)
        )
        scores = [site.score for site in sites]
        summary = (
            (mean(scores), max(scores), sites[0].gid) if sites else (None, None, None)
        )
        expected.append((zone.gid, zone.zona, len(sites), *summary))
    assert_same_rows(result, expected)
