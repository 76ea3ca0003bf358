"""Diagnostic jobs that report what each selection rule excludes and how it affects the result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from plotscout.functions.text import contains_keyword
from plotscout.operators.frames import stack, summarize
from plotscout.operators.grid import grid_join
from plotscout.operators.layer import Layer
from plotscout.operators.nearest import with_nearest_distance
from plotscout.operators.ordering import with_running_aggregates
from plotscout.operators.selection import (
    RANKING_ORDER,
    BEST_SITE,
    Selection,
    mark_permitted,
    score_sql,
)
from plotscout.operators.spatial import (
    TOUCHES,
    in_buffer,
    spatial_join,
    sum_nearby,
    with_tests,
)
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import materialize
from plotscout.sources.layers import read_selection, read_candidate_sites, read_table

# Parcel outcomes, indexed by the number of selection filters passed.
OUTCOMES = (
    "unusable",
    "unzoned",
    "use_not_permitted",
    "zone_has_service",
    "service_too_close",
    "no_block",
    "no_population",
    "scored",
)


def selection_funnel(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows and distinct codes or parcels left after each step; step 1 only reprojects.

    The steps are: 2 codes matching the keyword, 3 their zones, 4 zones outside service buffers,
    5 parcels joined to open zones, 6 service distance filter, 7 join to blocks, 8 the result.
    """
    selection = read_selection(spark, source, rules)
    zones = read_table(spark, source, "zones")
    code = f"`{rules.zone_column}` AS zona"
    codes = (
        zones.where(contains_keyword(rules.use_column, rules.keyword))
        .selectExpr(code)
        .distinct()
    )

    closed = selection.zones.rows.where("NOT open").selectExpr("gid", "true AS closed")
    permitted = (
        mark_permitted(zones, rules).where("permitted").join(closed, "gid", "left")
    )
    by_code = summarize(
        permitted, [code], "count(*) AS n3", "count_if(closed IS NULL) AS n4"
    )

    zoned = with_nearest_distance(
        selection.zoned(), selection.services, rules.parcel_radius
    )
    block_count_spec = {"n_blocks": ("other_copies", TOUCHES)}
    parcels = sum_nearby(
        zoned,
        selection.blocks.merge_copies(),
        block_count_spec,
        keep=["n_zones", "dist"],
    )
    parcels = parcels.selectExpr(
        "n_zones AS n5", "if(dist IS NULL, n_zones, 0) AS n6", "n_blocks"
    )

    def aggregate_steps(df: DataFrame, counts: dict[int, str]) -> DataFrame:
        totals = (
            f"({step}, coalesce(sum({n}), 0), count_if({n} > 0))"
            for step, n in counts.items()
        )
        return df.selectExpr(f"array({', '.join(totals)}) AS steps")

    parts = [
        codes.selectExpr("array((2, count(*), count(zona))) AS steps"),
        aggregate_steps(by_code, {3: "n3", 4: "n4"}),
        aggregate_steps(
            parcels, {5: "n5", 6: "n6", 7: "n6 * n_blocks", 8: "n6 * n_blocks"}
        ),
    ]
    return stack(parts).selectExpr("inline(steps) AS (step, n_rows, n_distinct)")


def parcel_exclusion_reasons(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first selection filter that each parcel fails, or `scored` if it passes all."""
    selection = read_selection(spark, source, rules)
    zones = selection.zones.merge_copies(
        "max(2 + int(permitted) + int(open)) AS cleared"
    )
    pairs = spatial_join(selection.parcels, zones)
    zoned = selection.parcels.regroup(
        pairs, "max(other_cleared) AS cleared"
    ).materialized()
    with_distance = with_nearest_distance(
        zoned.where("cleared = 4"), selection.services, rules.parcel_radius
    )
    catchments = selection.catchments(with_distance.where("dist IS NULL"), outer=True)
    stages = stack(
        [
            read_table(spark, source, "parcels").selectExpr(
                "gid", "town_id", "0 AS cleared"
            ),
            selection.parcels.rows.selectExpr("gid", "1 AS cleared"),
            zoned.rows.select("gid", "cleared"),
            catchments.selectExpr(
                "gid", "if(n_blocks > 0, if(pop IS NULL, 6, 7), 5) AS cleared"
            ),
        ]
    )
    outcome = f"array{OUTCOMES}[max(cleared)] AS outcome"
    return summarize(stages, ["gid"], "max(town_id) AS town_id", outcome)


def score_inflation_audit(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare candidate scores and ranks with population counted per zone-block pair vs. once."""
    columns = ["n_zones", "n_blocks", "score AS full_score", "score_once"]
    sites = materialize(read_candidate_sites(spark, source, rules, *columns))
    unpivoted = sites.selectExpr(
        "*", "posexplode(array(full_score, score_once)) AS (once, score)"
    )
    ranked = with_running_aggregates(
        unpivoted, RANKING_ORDER, ["once"], before={"ahead": ("sum", "1")}
    )
    return summarize(
        ranked,
        ["gid", "n_zones", "n_blocks", "full_score AS score", "score_once"],
        "coalesce(max(if(once = 0, ahead, NULL)), 0) + 1 AS place",
        "coalesce(max(if(once = 1, ahead, NULL)), 0) + 1 AS place_once",
    )


def _count_open_zones_by_radius(selection: Selection, radii: Sequence[int]) -> Layer:
    """Deduplicate open zones by geometry, counting those still open at radius r as `open_r`."""
    zones = selection.open_zones
    services = selection.services.merge_copies()
    predicates = {f"hit_{r}": in_buffer(r) for r in radii}
    pairs = with_tests(
        grid_join(services, zones, max(radii)), services, zones, **predicates
    )
    hits = summarize(
        pairs, ["other_gid AS gid"], *(f"any({name}) AS {name}" for name in predicates)
    )
    counts = (f"count_if(NOT hit_{r} <=> true) AS open_{r}" for r in radii)
    flagged_zones = zones.with_rows(zones.rows.join(hits, "gid", "left"))
    return flagged_zones.merge_copies(*counts).materialized()


def exclusion_radius_sweep(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    zone_radii: Sequence[int] = (250, 500, 750, 1000),
    parcel_radii: Sequence[int] = (100, 200, 400),
) -> DataFrame:
    """Return the candidate count and best site for each pair of exclusion radii.

    The smallest radii yield a superset of every other pair's sites, so the selection runs once.
    """
    zone_radii, parcel_radii = sorted(set(zone_radii)), sorted(set(parcel_radii))
    cap = rules.sql("distance_cap")
    search_radius = max(rules.distance_cap, parcel_radii[-1] + 1)
    min_radii = {"zone_radius": zone_radii[0], "parcel_radius": parcel_radii[0]}
    selection = read_selection(
        spark, source, replace(rules, **min_radii, distance_cap=search_radius)
    )
    zones = _count_open_zones_by_radius(selection, zone_radii)
    counts = (f"sum(other_open_{r}) AS open_{r}" for r in zone_radii)
    zoned = selection.parcels.regroup(spatial_join(selection.parcels, zones), *counts)
    sites = selection.catchments(selection.away_from_services(zoned)).where(
        "n_blocks > 0"
    )

    scenarios = (
        f"({z} AS zone_radius, {p} AS parcel_radius, open_{z} AS n_open_zones)"
        for z in zone_radii
        for p in parcel_radii
    )
    scenarios_sql = f"inline(array({', '.join(scenarios)}))"
    candidates = sites.selectExpr("*", scenarios_sql).where(
        "n_open_zones > 0 AND dist > parcel_radius"
    )
    score = score_sql(rules, "n_open_zones * n_blocks * pop", f"least(dist, {cap})")
    candidates = candidates.selectExpr("*", f"{score} AS score")
    radius_keys = ["zone_radius", "parcel_radius"]
    outcomes = summarize(
        candidates, radius_keys, "count(*) AS n", f"{BEST_SITE} AS best"
    )
    totals = zones.rows.selectExpr(
        *(f"coalesce(sum(open_{r}), 0) AS open_{r}" for r in zone_radii)
    )
    return (
        totals.selectExpr(scenarios_sql)
        .join(outcomes, radius_keys, "left")
        .selectExpr(
            *radius_keys,
            "n_open_zones",
            "coalesce(n, 0) AS n_candidates",
            "best.gid AS best_gid",
            "best.score AS best_score",
        )
    )


def zone_score_summary(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the count and score statistics of the candidates that intersect each open zone."""
    selection = read_selection(spark, source, rules)
    sites = selection.candidate_shapes("score")
    unique_sites = sites.merge_copies("min(gid) AS gid", by=["score"])
    by_zone = summarize(
        spatial_join(unique_sites, selection.open_zones.select("gid")),
        ["other_gid AS gid"],
        "sum(copies) AS n_sites",
        "sum(copies * score) / sum(copies) AS mean_score",
        "max(score) AS max_score",
        f"{BEST_SITE}.gid AS best_gid",
    )
    return selection.open_zones.rows.join(by_zone, "gid", "left").selectExpr(
        "gid AS zone_gid",
        "zona",
        "coalesce(n_sites, 0) AS n_sites",
        "mean_score",
        "max_score",
        "best_gid",
    )
