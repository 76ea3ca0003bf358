"""Multi-site placement jobs that account for interactions between the selected sites."""

from __future__ import annotations

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plotscout.functions.geometry import distance_to_point, touches_point_buffer
from plotscout.functions.sql import (
    CENTRE_X,
    CENTRE_Y,
    evaluate_once,
    length,
    number,
    rounded_sort_key,
)
from plotscout.operators.frames import stack, summarize
from plotscout.operators.medians import place_medians
from plotscout.operators.nearest import with_nearest_distance
from plotscout.operators.ordering import top_k
from plotscout.operators.selection import (
    RANKING_ORDER,
    aggregate_block_population,
    score_sql,
)
from plotscout.operators.skew import materialize_key_set
from plotscout.operators.spatial import spatial_join, within
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently, materialize_with, scratch_table
from plotscout.sources.layers import read_selection

_TOWN_COLUMNS = {"parcel_columns": ["town_id"], "block_columns": ["town_id"]}
# A rollout evaluates only this top fraction of candidates while it still contains the best site.
_CANDIDATE_FRACTION = 0.1
_OPENING_SCHEMA = pa.schema(
    {
        "round_no": "int32",
        "gid": "int64",
        "dist": "double",
        "pop": "int64",
        "score": "double",
    }
)


def _rescore_after_opening(
    links: DataFrame, site: dict, zones: DataFrame, rules: SitingRules
) -> DataFrame:
    """Drop the candidate-zone pairs excluded by a new service at `site` and rescore the rest."""
    x, y = lit(site["x"]), lit(site["y"])
    centre_distance = length(
        f"{CENTRE_X} - {number(site['x'])}", f"{CENTRE_Y} - {number(site['y'])}"
    )
    nearby_zones = zones.where(
        f"{centre_distance} - r_out <= {rules.sql('zone_radius')}"
    )
    closed_zones = nearby_zones.where(
        touches_point_buffer("shape", x, y, lit(rules.zone_radius))
    )
    return (
        links.join(closed_zones.selectExpr("gid AS zone_gid"), "zone_gid", "left_anti")
        .select("*", evaluate_once("gap", distance_to_point("shape", x, y)))
        .where(f"gid != {site['gid']:d} AND gap > {rules.sql('parcel_radius')}")
        .selectExpr("* EXCEPT (dist, gap, score)", "least(dist, gap) AS dist")
        .selectExpr("*", f"{score_sql(rules)} AS score")
    )


def sequential_site_rollout(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    openings: int = 10,
) -> DataFrame:
    """Select sites greedily, treating each one as an existing service in later rounds.

    A new service can only close zones and reduce distances, so the selection runs once.
    Lower-ranked candidates are not rescored until the top scores drop to the cutoff.
    """
    selection = read_selection(spark, source, rules)
    zones = selection.open_zones.merge_copies("min(gid) AS gid").materialized()
    sites = selection.candidate_shapes("dist", "pop", "score_once AS score")
    links = spatial_join(sites, zones).selectExpr(
        *sites.rows.columns, "other_gid AS zone_gid"
    )
    links, score_stats = materialize_with(
        links, cut=f"percentile_approx(score, {1 - _CANDIDATE_FRACTION})"
    )
    apply_opening = partial(_rescore_after_opening, zones=zones.rows, rules=rules)
    site_struct = f"struct({', '.join(RANKING_ORDER)}, dist, pop, score, {CENTRE_X} AS x, {CENTRE_Y} AS y)"

    scores_non_increasing = rules.distance_weight >= 0
    above_cutoff = f"{rounded_sort_key('score')} > {rounded_sort_key(number(score_stats['cut'] or 0))}"
    opened: list[dict] = []
    for predicate in [above_cutoff, "true"] if scores_non_increasing else ["true"]:
        remaining, n_applied = links, 0
        while len(opened) < openings:
            remaining = reduce(
                apply_opening, opened[n_applied:], remaining.where(predicate)
            ).where(predicate)
            remaining, stats = materialize_with(remaining, best=f"min({site_struct})")
            if not stats["best"]:
                break
            n_applied = len(opened)
            opened.append({"round_no": n_applied + 1, **stats["best"]})
    return spark.createDataFrame(pa.Table.from_pylist(opened, _OPENING_SCHEMA))


def _filter_uncovered_pairs(pairs: DataFrame, selected_sites: DataFrame) -> DataFrame:
    """Return the site-block pairs whose block is not covered by any selected site."""
    covered = pairs.join(materialize_key_set(selected_sites, "gid"), "gid", "left_semi")
    return pairs.join(materialize_key_set(covered, "block"), "block", "left_anti")


def max_coverage_sites(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    openings: int = 5,
    reach: float = 500.0,
) -> DataFrame:
    """Greedily select sites per town to cover the most unserved residents within `reach`."""
    selection = read_selection(spark, source, rules, **_TOWN_COLUMNS)
    populated = selection.blocks.where("total_pers != 0")
    unserved = with_nearest_distance(populated, selection.services, reach).where(
        "dist IS NULL"
    )
    demand = unserved.merge_copies(
        "sum(total_pers) AS people", "min(gid) AS gid", by=["town_id"]
    )
    sites = selection.candidate_shapes("town_id").merge_copies(
        "min(gid) AS gid", by=["town_id"]
    )
    sites, demand = run_concurrently(spark, sites.materialized, demand.materialized)
    pairs = spatial_join(sites, demand, within(reach), on=["town_id"])
    pairs = scratch_table(
        pairs.selectExpr(
            "town_id", "gid", "other_gid AS block", "other_people AS people"
        )
    )

    selected: list[DataFrame] = []
    for round_no in range(1, openings + 1):
        uncovered = (
            _filter_uncovered_pairs(pairs, stack(selected)) if selected else pairs
        )
        gains = summarize(uncovered, ["town_id", "gid"], "sum(people) AS gain").where(
            "gain > 0"
        )
        best = top_k(gains, 1, ["-gain", "gid"], by=["town_id"])
        best, stats = materialize_with(
            best.selectExpr("town_id", f"{round_no} AS round_no", "gid", "gain"),
            n="count(*)",
        )
        selected.append(best)
        if not stats["n"]:
            break
    return stack(selected)


def p_median_sites(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    openings: int = 3,
) -> DataFrame:
    """Jointly select sites per town to reduce residents' total distance to the nearest service."""
    selection = read_selection(spark, source, rules, **_TOWN_COLUMNS)
    demand = selection.blocks.where("total_pers > 0 AND town_id IS NOT NULL")
    demand = demand.centres("gid", "town_id", "total_pers")
    demand = with_nearest_distance(demand, selection.services, rules.distance_cap)
    demand = demand.select(
        "town_id", "total_pers", f"least(dist, {rules.sql('distance_cap')}) AS dist"
    )
    sites = selection.candidate_centres("town_id").where("town_id IS NOT NULL")
    sites, demand = run_concurrently(
        spark,
        sites.materialized,
        aggregate_block_population(demand, ["town_id", "dist"]).materialized,
    )
    return place_medians(sites, demand, openings, rules.distance_cap).selectExpr(
        "town_id",
        "size(chosen) AS n_sites",
        "cost_before",
        "cost AS cost_after",
        "sort_array(chosen.gid) AS site_gids",
    )
