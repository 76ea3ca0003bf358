"""Market analysis jobs: service coverage, competition and demand captured by new sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotscout.functions.sql import number, rounded_sort_key
from plotscout.functions.text import BRAND_KEY
from plotscout.operators.clusters import dbscan
from plotscout.operators.frames import stack, summarize
from plotscout.operators.grid import CENTRE_DISTANCE, grid_join
from plotscout.operators.nearest import find_nearest_point, with_nearest_distance
from plotscout.operators.rivals import find_nearest_competitors
from plotscout.operators.selection import aggregate_block_population
from plotscout.operators.spatial import spatial_join, sum_nearby, within
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.sources.layers import read_layer, read_layers, read_selection

# Maximum travel distance to a service, and the lower bound on distance in the gravity model.
REACH, DOORSTEP = 1000.0, 100.0
# 2^16 HyperLogLog registers give distinct parcel counts a standard error of 0.4%.
SKETCH_BITS = 16


def population_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count residents per town within 500 and 1000 units of a service, and with none within 5000."""
    blocks, services = read_layers(
        spark, source, blocks=["town_id", "total_pers"], services=[]
    )

    def sum_population_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, total_pers, 0)), 0)"

    return summarize(
        with_nearest_distance(blocks, services, 5000).rows,
        ["town_id"],
        "count(*) AS n_blocks",
        "count_if(total_pers IS NULL) AS n_unknown",
        f"{sum_population_sql('true')} AS pop",
        f"{sum_population_sql('dist <= 500')} AS pop_500",
        f"{sum_population_sql('dist <= 1000')} AS pop_1000",
        f"{sum_population_sql('dist IS NULL')} AS pop_unserved",
    )


def nearest_competitors(spark: SparkSession, source: str, count: int = 3) -> DataFrame:
    """Find each service's nearest competitors from other brands, with no distance limit."""
    return find_nearest_competitors(
        read_layer(spark, source, "services", f"{BRAND_KEY} AS brand"), count
    )


def service_clusters(
    spark: SparkSession, source: str, radius: float = 200.0, min_services: int = 4
) -> DataFrame:
    """Cluster existing services with DBSCAN to identify saturated markets."""
    return dbscan(read_layer(spark, source, "services"), radius, min_services)


def service_market_population(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    reach: float = REACH,
) -> DataFrame:
    """Aggregate blocks by nearest service and count residents with no alternative within `reach`."""
    blocks, services = read_layers(
        spark, source, blocks=[rules.population], services=[]
    )
    assignments = find_nearest_point(
        blocks, services, rules.distance_cap, ["gid", "total_pers"]
    )
    pairs = spatial_join(
        blocks, services.merge_copies("min(gid) AS gid"), within(reach)
    )
    service_counts = summarize(
        pairs, ["gid", "total_pers"], "sum(other_copies) AS n", "min(other_gid) AS one"
    )
    metric_dfs = [
        services.rows.selectExpr(
            "gid", "0L AS n_blocks", "0L AS pop", "0L AS sole_pop"
        ),
        assignments.selectExpr(
            "nearest_gid AS gid", "1L AS n_blocks", "total_pers AS pop"
        ),
        service_counts.where("n = 1").selectExpr(
            "one AS gid", "total_pers AS sole_pop"
        ),
    ]
    sum_exprs = (f"sum({name}) AS {name}" for name in ("n_blocks", "pop", "sole_pop"))
    return summarize(stack(metric_dfs).where("gid IS NOT NULL"), ["gid"], *sum_exprs)


def new_site_capture(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    reach: float = REACH,
) -> DataFrame:
    """Aggregate the blocks within `reach` for which each candidate would be the nearest service.

    Distances are measured between centres. Ties go to the existing service.
    """
    selection = read_selection(spark, source, rules)
    block_centres = selection.blocks.centres("gid", "total_pers")
    block_centres = with_nearest_distance(block_centres, selection.services, reach + 1)
    pairs = grid_join(
        selection.candidate_centres(),
        aggregate_block_population(block_centres, ["dist"]),
        reach,
        outer=True,
        where=f"(other_dist IS NULL OR {rounded_sort_key(CENTRE_DISTANCE)} < {rounded_sort_key('other_dist')})",
    )
    is_served = f"other_dist <= {number(reach)}"
    return summarize(
        pairs,
        ["gid"],
        "sum(other_copies) AS n_blocks",
        "sum(other_total_pers) AS captured_pop",
        f"sum(if({is_served}, 0, other_total_pers)) AS newly_served_pop",
    ).fillna(0)


def gravity_market_share(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    reach: float = REACH,
) -> DataFrame:
    """Estimate customers per candidate using a gravity model with inverse-square distance decay."""
    selection = read_selection(spark, source, rules)
    clamped_distance = f"greatest({CENTRE_DISTANCE}, {number(DOORSTEP)})"
    attraction = f"(1 / ({clamped_distance} * {clamped_distance}))"
    block_centres = selection.blocks.where("total_pers != 0").centres(
        "gid", "total_pers"
    )
    service_pairs = grid_join(
        block_centres, selection.services.merge_copies(), reach, outer=True
    )
    block_centres = block_centres.regroup(
        service_pairs, f"coalesce(sum(other_copies * {attraction}), 0D) AS pull"
    )
    block_centres = block_centres.merge_copies(
        "sum(total_pers) AS total_pers", "max(pull) AS pull"
    )
    candidate_pairs = grid_join(
        selection.candidate_centres(), block_centres, reach, outer=True
    )
    customers_expr = (
        f"sum(other_total_pers * {attraction} / ({attraction} + other_pull))"
    )
    return summarize(
        candidate_pairs,
        ["gid"],
        f"coalesce({customers_expr}, 0D) AS expected_customers",
    )


def block_accessibility(
    spark: SparkSession, source: str, reach: float = REACH
) -> DataFrame:
    """Compute services per thousand residents with the two-step floating catchment area method.

    Each service is divided among all residents within `reach`, then shares are summed per block.
    """
    blocks, services = read_layers(spark, source, blocks=["total_pers"], services=[])
    service_locations = services.merge_copies("min(gid) AS gid")
    pairs = spatial_join(blocks, service_locations, within(reach))
    demand = summarize(pairs, ["other_gid AS gid"], "sum(total_pers) AS demand")
    aggregations = {
        "n_services": ("other_copies", within(reach)),
        "per_thousand": (
            "if(other_demand > 0, other_copies * 1000D / other_demand, 0D)",
            within(reach),
        ),
    }
    service_locations = service_locations.with_rows(
        service_locations.rows.join(demand, "gid")
    )
    return sum_nearby(
        blocks, service_locations, aggregations, keep=["total_pers"]
    ).fillna(0, list(aggregations))


def approx_brand_reach(
    spark: SparkSession, source: str, reach: float = REACH
) -> DataFrame:
    """Estimate the number of distinct parcels within `reach` of each brand's outlets."""
    brand_expr = f"coalesce({BRAND_KEY}, '(independent)') AS brand"
    parcels, services = read_layers(spark, source, parcels=[], services=[brand_expr])
    pairs = spatial_join(parcels, services.merge_copies(by=["brand"]), within(reach))
    approx_count_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(gid, {SKETCH_BITS})) AS n_parcels"
    )
    outlet_counts = summarize(services.rows, ["brand"], "count(*) AS n_services")
    return outlet_counts.join(
        summarize(pairs, ["other_brand AS brand"], approx_count_expr), "brand", "left"
    ).fillna(0)
