"""What-if analysis of closing each existing service, computed in a single selection run.

A closure affects only zones that no other service's buffer intersects and parcels for which that
service is the nearest. Each parcel is therefore rescored only for those few services, using the
zones that the closure unblocks and the distance to the second-nearest service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotscout.operators.frames import stack, summarize
from plotscout.operators.layer import Layer
from plotscout.operators.nearest import find_two_nearest
from plotscout.operators.selection import BEST_SITE, Selection, score_sql
from plotscout.operators.spatial import in_buffer, spatial_join
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently, materialize
from plotscout.sources.layers import read_layers, read_zones

# A score counts as raised if it increases by more than this.
_CHANGE_THRESHOLD = 0.001


def service_closure_impact(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """For each service, report the zones and sites that become available if it alone closes.

    Counts newly open zones, new candidate parcels and candidates whose score increases, and
    identifies the best new site. Closing a service that is co-located with another has no effect.
    """
    (parcels, blocks, services), zones = run_concurrently(
        spark,
        lambda: read_layers(
            spark, source, parcels=[], blocks=[rules.population], services=[]
        ),
        lambda: read_zones(spark, source, rules).where("permitted"),
    )
    locations = services.merge_copies("min(gid) AS gid").materialized()
    zones = _find_zones_with_at_most_one_blocker(zones, locations, rules.zone_radius)
    pairs = spatial_join(parcels, zones.merge_copies(by=["blocker"]))
    keys = ["gid", "other_blocker AS service"]
    zone_counts = materialize(summarize(pairs, keys, "sum(other_copies) AS n_zones"))
    open_counts = summarize(
        zone_counts, ["gid"], "sum(if(service IS NULL, n_zones, 0)) AS n_open"
    )
    zoned = Layer.of(parcels.rows.join(open_counts, "gid"))
    search_radius = rules.widest("distance_cap", "parcel_radius")
    catchments, nearest = run_concurrently(
        spark,
        lambda: materialize(
            Selection(zoned, zones, blocks, locations, rules).catchments(zoned)
        ),
        lambda: materialize(find_two_nearest(zoned, locations, search_radius)),
    )

    nearest_pairs = nearest.selectExpr("gid", "nearest_gid AS service", "0L AS n_zones")
    affected_pairs = stack([zone_counts, nearest_pairs]).where("service IS NOT NULL")
    scenarios = summarize(affected_pairs, ["gid", "service"], "sum(n_zones) AS n_freed")
    scored = _with_closure_scores(
        scenarios.join(catchments, "gid").join(nearest, "gid"), rules
    )
    effects = [
        services.rows.selectExpr("gid AS service"),
        zones.rows.where("blocker IS NOT NULL").selectExpr(
            "blocker AS service", "true AS freed"
        ),
        scored.selectExpr(
            "service",
            "gid",
            "after AS score",
            "before IS NULL AND after IS NOT NULL AS added",
            f"after - before > {_CHANGE_THRESHOLD} AS raised",
        ),
    ]
    totals = summarize(
        stack(effects),
        ["service"],
        "count_if(freed) AS n_zones",
        "count_if(added) AS n_added",
        "count_if(raised) AS n_raised",
        f"{BEST_SITE} FILTER (WHERE added) AS best",
    )
    return totals.selectExpr(
        "service AS gid",
        *totals.columns[1:4],
        "best.gid AS best_gid",
        "best.score AS best_score",
    )


def _find_zones_with_at_most_one_blocker(
    zones: Layer, locations: Layer, radius: float
) -> Layer:
    """Return zones that intersect at most one service's buffer, with that service as `blocker`."""
    pairs = spatial_join(locations, zones, in_buffer(radius))
    blockers = summarize(
        pairs, ["other_gid"], "sum(copies) AS hits", "min(gid) AS blocker"
    )
    joined = zones.rows.join(
        blockers.withColumnRenamed("other_gid", "gid"), "gid", "left"
    )
    return Layer.of(
        joined.where("hits IS NULL OR hits = 1").select("blocker", *zones.geometry)
    )


def _with_closure_scores(scenarios: DataFrame, rules: SitingRules) -> DataFrame:
    """Add each parcel's score `before` and `after` a closure, null when it is not a candidate."""

    def build_score_sql(n_zones: str, dist: str) -> str:
        multiplier = f"({n_zones}) * n_blocks"
        is_candidate = f"{multiplier} > 0 AND coalesce({dist} > {rules.sql('parcel_radius')}, true)"
        score = score_sql(
            rules, f"{multiplier} * pop", f"least({dist}, {rules.sql('distance_cap')})"
        )
        return f"if({is_candidate}, {score}, NULL)"

    after = build_score_sql(
        "n_open + n_freed", "if(service = nearest_gid, next_dist, dist)"
    )
    return scenarios.selectExpr(
        "*", f"{build_score_sql('n_open', 'dist')} AS before", f"{after} AS after"
    )
