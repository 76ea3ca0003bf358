"""Jobs that rank and filter scored sites into shortlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from plotscout.functions.sql import rounded_sort_key
from plotscout.operators.frames import (
    attach,
    filter_by_keys,
    summarize,
    with_optional_columns,
)
from plotscout.operators.ordering import with_running_aggregates, top_k
from plotscout.operators.selection import RANKING_ORDER
from plotscout.operators.spacing import enforce_min_spacing
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import materialize
from plotscout.sources.layers import read_selection, read_candidate_sites, read_table


def best_sites(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    count: int = 100,
) -> DataFrame:
    """Return the highest-scoring parcels with their town, roll and address where available."""
    top_sites = top_k(
        read_candidate_sites(spark, source, rules, "score"), count, RANKING_ORDER
    )
    parcels = read_table(spark, source, "parcels")
    details = with_optional_columns(
        parcels, town_id="bigint", roll="string", address="string"
    )
    details = details.select("gid", "town_id", "roll", "address")
    shortlist = details.join(broadcast(top_sites), "gid").orderBy("place").limit(count)
    return shortlist.select("place", "gid", "town_id", "roll", "address", "score")


def best_sites_per_town(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES, count: int = 3
) -> DataFrame:
    """Return each town's highest-scoring parcels and its total candidate count."""
    sites = materialize(read_candidate_sites(spark, source, rules, "town_id", "score"))
    town_counts = summarize(sites, ["town_id"], "count(*) AS n_candidates")
    top_sites = attach(
        top_k(sites, count, RANKING_ORDER, by=["town_id"]), town_counts, ["town_id"]
    )
    return top_sites.select("gid", "town_id", "place", "score", "n_candidates")


def weight_sensitivity(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    count: int = 10,
) -> DataFrame:
    """Return the top sites as weight shifts from population (counted once) to distance."""
    sites = read_candidate_sites(spark, source, rules, "dist", "pop")
    weighted = sites.selectExpr(
        "*", "explode(sequence(0, 100, 10)) AS distance_pct"
    ).selectExpr(
        "*",
        "coalesce(distance_pct / 100 * dist + (1 - distance_pct / 100) * pop, 0D) AS score",
    )
    top_sites = top_k(weighted, count, RANKING_ORDER, by=["distance_pct"])
    return top_sites.select("distance_pct", "place", "gid", "score")


def normalized_site_scores(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Score sites after min-max scaling distance and population to [0, 1] within each town."""
    sites = read_candidate_sites(spark, source, rules, "town_id", "dist", "pop")
    sites = materialize(sites.where("pop IS NOT NULL"))
    metrics = ("dist", "pop")
    min_max_exprs = (
        f"{agg}({name}) AS {agg}_{name}" for name in metrics for agg in ("min", "max")
    )
    scaled_exprs = (
        f"if({rounded_sort_key(f'max_{name}')} = {rounded_sort_key(f'min_{name}')}, 0D, "
        f"({name} - min_{name}) / (max_{name} - min_{name})) AS {name}_norm"
        for name in metrics
    )
    score = f"{rules.sql('distance_weight')} * dist_norm + {rules.sql('population_weight')} * pop_norm"
    sites_with_stats = attach(
        sites, summarize(sites, ["town_id"], *min_max_exprs), ["town_id"]
    )
    return sites_with_stats.selectExpr("gid", "town_id", *scaled_exprs).selectExpr(
        "*", f"{score} AS score"
    )


def pareto_sites(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sites on each town's Pareto front for distance and population."""
    sites = read_candidate_sites(
        spark,
        source,
        rules,
        "town_id",
        "dist",
        "pop",
        f"-{rounded_sort_key('dist')} AS rank",
    )
    sites = materialize(sites.where("pop IS NOT NULL"))
    max_pop_by_rank = summarize(sites, ["town_id", "rank"], "max(pop) AS pop")
    max_pop_by_rank = with_running_aggregates(
        max_pop_by_rank, ["rank"], ["town_id"], before={"farther_pop": ("max", "pop")}
    )
    pareto_front = max_pop_by_rank.where(
        "farther_pop IS NULL OR pop > farther_pop"
    ).drop("farther_pop")
    return filter_by_keys(sites, pareto_front).drop("rank")


def spaced_shortlist(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    spacing: float = 500.0,
) -> DataFrame:
    """Select sites greedily by score, skipping any within `spacing` of an already selected site."""
    selection = read_selection(spark, source, rules)
    sites = selection.candidate_centres(
        "score_once AS score", f"-{rounded_sort_key('score_once')} AS rank"
    )
    return enforce_min_spacing(sites, spacing).selectExpr(
        "gid", "score", "xmin AS x", "ymin AS y"
    )
