"""Backtest the siting rules against historical service openings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from plotscout.operators.changes import SERVICE_FEED
from plotscout.operators.frames import stack, summarize
from plotscout.operators.grid import CENTRE_DISTANCE, grid_join
from plotscout.operators.layer import Layer, usable
from plotscout.operators.ordering import with_running_aggregates
from plotscout.operators.selection import aggregate_block_population, score_sql
from plotscout.operators.spatial import in_buffer, spatial_join, sum_nearby
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently, materialize
from plotscout.sources.layers import read_layer, read_tables, read_zones

# Timestamps are in microseconds. A service version is valid over the interval (`since`, `until`].
_AT, _ALWAYS = "unix_micros(changed_at)", 2**62
# Successive search radii for the nearest competitor, as fractions of the distance cap.
_SEARCH_RADIUS_FRACTIONS = (1 / 16, 1 / 4, 1)
# Time is bucketed at several scales, each with periods 2**_SCALE_BITS times as long as the last.
_SCALE_BITS = 6


def _build_service_versions(services: DataFrame, changes: DataFrame) -> Layer:
    events = stack(
        [
            services.selectExpr("gid", "geometry", f"{-_ALWAYS} AS since"),
            changes.selectExpr("gid", "geometry", f"{_AT} AS since", "change_id", "op"),
        ]
    )
    next_change = {"end": ("min", "since")}
    versions = with_running_aggregates(
        events, ["since", "change_id"], ["gid"], before={}, after=next_change
    )
    active = versions.where(
        f"NOT op <=> {SERVICE_FEED.removal!r} AND NOT since <=> end"
    )
    until = f"coalesce(end, {_ALWAYS}) AS until"
    return Layer.of(usable(active, "gid", "since", until, points=True))


def _bucket_by_period(openings: Layer, versions: Layer) -> tuple[Layer, Layer]:
    """Add `scale` and `period` join keys that match each opening to all versions active then.

    Each version uses the shortest period length that covers its duration, so it spans at most two
    periods. This keeps the versions per service and period few, however often a service changes.
    """
    first, last = openings.rows.selectExpr(
        "coalesce(min(at), 0)", "coalesce(max(at), 0)"
    ).first()
    start = f"greatest(since + 1, {first}L)"
    end = f"least(until, {last}L)"
    scale = (
        f"int({_SCALE_BITS} * ceil(log2({end} - {start} + 1) / {_SCALE_BITS})) AS scale"
    )
    periods = f"explode(sequence(shiftright({start}, scale), shiftright({end}, scale))) AS period"
    active = versions.rows.where(f"{start} <= {end}").selectExpr("*", scale)
    versions = Layer.of(active.selectExpr("*", periods))
    scales = lit(versions.rows.selectExpr("collect_set(scale)").first()[0]).cast(
        "array<int>"
    )
    openings_by_scale = openings.rows.withColumn("scale", explode(scales))
    return (
        Layer.of(openings_by_scale.selectExpr("*", "shiftright(at, scale) AS period")),
        versions,
    )


def _find_nearest_competitors(
    openings: Layer, versions: Layer, distance_cap: float
) -> DataFrame:
    """Return `dist` by `change_id`, widening the search radius only for unmatched openings."""
    is_competitor = "gid != other_gid AND other_since < at AND at <= other_until"
    matches = []
    openings, versions = _bucket_by_period(openings, versions)
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        pairs = grid_join(
            openings,
            versions,
            fraction * distance_cap,
            on=["scale", "period"],
            where=is_competitor,
        )
        matches.append(
            materialize(
                summarize(pairs, ["change_id"], f"min({CENTRE_DISTANCE}) AS dist")
            )
        )
        openings = openings.with_rows(
            openings.rows.join(matches[-1], "change_id", "left_anti")
        )
    return stack(matches)


def _with_active_count(
    events: DataFrame, partition_by: Sequence[str], name: str
) -> DataFrame:
    """Add the count of active services at each event, before any changes at that timestamp."""
    order_by = [
        key
        for key in ("at", "abs(step)", "step", "gid", "change_id")
        if key not in partition_by
    ]
    return with_running_aggregates(
        events, order_by, partition_by, before={name: ("sum", "step")}
    ).fillna(0, name)


def _check_open_zones(
    openings: Layer, versions: Layer, zones: Layer, radius: float
) -> DataFrame:
    """For each opening in a permitted zone, set `is_open` if any such zone had no competitor.

    A running count of services per zone avoids joining openings to services.
    """
    zones = zones.merge_copies("min(gid) AS zone").materialized()
    deltas = "inline(array((since AS at, 1 AS step), (until AS at, -1 AS step)))"
    service_events = spatial_join(versions, zones, in_buffer(radius)).selectExpr(
        "other_zone", "gid", deltas
    )
    opening_events = spatial_join(openings, zones)
    opening_events = opening_events.selectExpr(
        "other_zone", "gid", "at", "0 AS step", "change_id"
    )
    events = _with_active_count(
        materialize(stack([service_events, opening_events])), ["other_zone"], "everyone"
    )
    events = _with_active_count(events, ["other_zone", "gid"], "itself")
    return summarize(
        events.where("step = 0"), ["change_id"], "any(everyone = itself) AS is_open"
    )


def opening_backtest(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Classify and score each opening in the feed against the competitors active just before it."""
    services, changes = read_tables(spark, source, "services", SERVICE_FEED.table)
    changes = SERVICE_FEED.valid(changes).dropDuplicates(["change_id"])
    openings_df = usable(
        changes.where("op = 'open'"), "change_id", "gid", f"{_AT} AS at", points=True
    )
    openings, versions, zones, blocks = run_concurrently(
        spark,
        lambda: Layer.of(openings_df),
        lambda: _build_service_versions(services, changes),
        lambda: read_zones(spark, source, rules).where("permitted"),
        lambda: read_layer(spark, source, "blocks", rules.population),
    )
    zone_status, nearest = run_concurrently(
        spark,
        lambda: _check_open_zones(openings, versions, zones, rules.zone_radius),
        lambda: _find_nearest_competitors(openings, versions, rules.distance_cap),
    )
    catchment = {"pop": ("other_total_pers", in_buffer(rules.catchment_radius))}
    enriched = sum_nearby(
        openings,
        aggregate_block_population(blocks),
        catchment,
        key=["change_id", "gid"],
    )
    enriched = enriched.join(zone_status, "change_id", "left").join(
        nearest, "change_id", "left"
    )
    return enriched.selectExpr(
        "change_id",
        "gid",
        "CASE is_open WHEN true THEN 'open_zone' WHEN false THEN 'zone_has_service' "
        "ELSE 'use_not_permitted' END AS outcome",
        f"least(dist, {rules.sql('distance_cap')}) AS dist",
        "pop",
    ).selectExpr("*", f"{score_sql(rules)} AS score")
