"""Batch jobs that process the parcel and service change feeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plotscout.functions.sql import utc_date
from plotscout.operators.changes import (
    PARCEL_FEED,
    SERVICE_FEED,
    ChangeFeed,
    get_or_create_layer_table,
    merge_into_layer,
)
from plotscout.operators.frames import stack, summarize
from plotscout.operators.layer import Layer, usable, with_centre
from plotscout.operators.nearest import with_nearest_distance
from plotscout.operators.ordering import with_running_aggregates
from plotscout.operators.selection import (
    RESULT_TABLE,
    Selection,
    mark_open,
    build_result_rows,
    score_sql,
)
from plotscout.operators.spatial import spatial_join, within
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently, materialize
from plotscout.sources.layers import (
    get_layer_output_namespace,
    read_layer,
    read_tables,
    read_zones,
)
from plotscout.sources.namespace import Namespace

_STATES = ("old", "new")
_MONTHS_PER_MASK = 32


def parcels_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merges the land registry's upserts and deletes into a stored copy of the parcel layer."""
    parcels, changes = read_tables(spark, source, "parcels", PARCEL_FEED.table)
    table = get_or_create_layer_table(
        get_layer_output_namespace(spark, source, output), "parcels", parcels
    )
    merge_into_layer(table, PARCEL_FEED, changes)
    return with_centre(table.read()).select(
        "gid", "town_id", "roll", "land_use", "appraisal", "x", "y", "last_change_id"
    )


def service_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Writes every version of each service with its validity period (SCD Type 2)."""
    services, changes = read_tables(spark, source, "services", SERVICE_FEED.table)
    events = stack(
        [services.select("gid", "brand", "geometry"), SERVICE_FEED.valid(changes)]
    )
    is_version_expr = f"NOT op <=> {SERVICE_FEED.removal!r} AS is_version"
    events = with_centre(events, points=True).selectExpr(
        "gid", "changed_at", "change_id", "brand", "x", "y", is_version_expr
    )
    ordered_events = with_running_aggregates(
        events.distinct(),
        ["changed_at", "change_id"],
        ["gid"],
        before={"earlier": ("sum", "int(is_version)")},
        after={"valid_to": ("min", "changed_at")},
    )
    history = ordered_events.where("is_version").selectExpr(
        "gid",
        "int(coalesce(earlier, 0) + 1) AS version_no",
        "changed_at AS valid_from",
        "valid_to",
        "brand",
        "x",
        "y",
    )
    return Namespace.for_output(spark, output).replace("service_history", history)


def _load_old_and_new_features(
    spark: SparkSession, source: str, table: str, feed: ChangeFeed
) -> Layer:
    """Loads a layer's features before and after its change feed, flagged `in_old` and `in_new`.

    An unchanged feature is a single row with both flags set, so it is processed only once.
    """
    snapshot, changes = read_tables(spark, source, table, feed.table)
    changed_gids = feed.valid(changes).selectExpr("gid", "true AS changed").distinct()
    existing_features = (
        snapshot.select("gid", "geometry")
        .join(changed_gids, "gid", "left")
        .selectExpr("gid", "geometry", "true AS in_old", "changed IS NULL AS in_new")
    )
    upserts = feed.surviving(feed.last(changes)).selectExpr(
        "gid", "geometry", "false AS in_old", "true AS in_new"
    )
    return Layer.of(
        usable(
            stack([existing_features, upserts]),
            "gid",
            "in_old",
            "in_new",
            points=table == "services",
        )
    )


def _compute_old_and_new_zoning(
    spark: SparkSession, source: str, rules: SitingRules
) -> tuple[Layer, Layer]:
    """Returns distinct zone geometries with `open_old` and `open_new` counts, and the services."""
    zones, services = run_concurrently(
        spark,
        lambda: read_zones(spark, source, rules).where("permitted"),
        lambda: _load_old_and_new_features(spark, source, "services", SERVICE_FEED),
    )

    def get_open_zones(state: str) -> DataFrame:
        flagged_zones = mark_open(zones, services.where(f"in_{state}"), rules)
        return flagged_zones.rows.where("open").selectExpr("*", f"{state!r} AS state")

    count_exprs = (f"count_if(state = {state!r}) AS open_{state}" for state in _STATES)
    distinct_zones = zones.with_rows(stack(map(get_open_zones, _STATES))).merge_copies(
        *count_exprs
    )
    return distinct_zones.materialized(), services


def _compute_old_and_new_scores(
    spark: SparkSession, source: str, rules: SitingRules
) -> DataFrame:
    """Returns each parcel version's `shape`, plus k and score for each state where it qualifies."""
    parcels, (zones, services), blocks = run_concurrently(
        spark,
        lambda: _load_old_and_new_features(spark, source, "parcels", PARCEL_FEED),
        lambda: _compute_old_and_new_zoning(spark, source, rules),
        lambda: read_layer(spark, source, "blocks", rules.population),
    )
    version_key = ["gid", "in_old"]
    count_exprs = (f"sum(other_open_{state}) AS zones_{state}" for state in _STATES)
    zoned_parcels = parcels.regroup(
        spatial_join(parcels, zones), *count_exprs, key=version_key
    )
    search_radius = rules.widest("distance_cap", "parcel_radius")
    for state in _STATES:
        zoned_parcels = with_nearest_distance(
            zoned_parcels, services.where(f"in_{state}"), search_radius, key=version_key
        )
        zoned_parcels = replace(
            zoned_parcels,
            rows=zoned_parcels.rows.withColumnRenamed("dist", f"dist_{state}"),
        )

    selection = Selection(parcels, zones, blocks, services, rules)
    sites = selection.catchments(zoned_parcels, shapes=True, key=version_key)
    for state in _STATES:
        k_expr = f"zones_{state} * n_blocks"
        dist_col = f"dist_{state}"
        is_candidate_expr = f"in_{state} AND {k_expr} > 0 AND coalesce({dist_col} > {rules.sql('parcel_radius')}, true)"
        score_expr = score_sql(
            rules, f"{k_expr} * pop", f"least({dist_col}, {rules.sql('distance_cap')})"
        )
        sites = sites.selectExpr(
            "*",
            f"if({is_candidate_expr}, ({k_expr} AS k, {score_expr} AS score), NULL) AS {state}",
        )
    return sites.where("old IS NOT NULL OR new IS NOT NULL").select(
        "gid", "shape", *_STATES
    )


def _find_differing_gids(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Returns the gids whose rows differ in content or count between two DataFrames."""
    signed_hashes = (
        df.selectExpr("gid", "xxhash64(*) AS digest", f"{sign} AS sign")
        for df, sign in ((left_df, 1), (right_df, -1))
    )
    count_diffs = summarize(
        stack(signed_hashes), ["gid", "digest"], "sum(sign) AS balance"
    )
    return count_diffs.where("balance != 0").select("gid").distinct()


def site_scores_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Refreshes the result table from both change feeds and reports how each site changed.

    The table is rewritten only if a site differs. It is replaced in full, so it never mixes old
    and new results.
    """
    sites = materialize(_compute_old_and_new_scores(spark, source, rules))
    namespace = Namespace.for_output(spark, output)

    def to_result_rows(df: DataFrame, state: str) -> DataFrame:
        return build_result_rows(
            df.where(f"{state} IS NOT NULL").select("gid", "shape", f"{state}.*")
        )

    if not namespace.exists(RESULT_TABLE):
        namespace.replace(RESULT_TABLE, to_result_rows(sites, "old"))
    if not _find_differing_gids(
        namespace.read(RESULT_TABLE), to_result_rows(sites, "new")
    ).isEmpty():
        namespace.replace(RESULT_TABLE, to_result_rows(sites, "new"))

    scores = summarize(
        sites, ["gid"], "max(old.score) AS old_score", "max(new.score) AS new_score"
    )
    outcome_expr = (
        "CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' "
        "WHEN abs(new_score - old_score) > 0.001 THEN 'changed' ELSE 'same' END AS outcome"
    )
    return scores.selectExpr("gid", outcome_expr, "old_score", "new_score")


def _compute_monthly_positions(
    services: DataFrame, changes: DataFrame, first_month: int, last_month: int
) -> Layer:
    """Returns service positions with a bitmask of the month ends at which each was occupied.

    Bit 0 of `months` is the month at offset `period` from `first_month`.
    """
    initial_positions = services.selectExpr(
        "gid", "geometry", f"{first_month - 1} AS month"
    )
    next_month_expr = (
        f"lead(month, 1, {last_month + 1}) OVER (PARTITION BY gid ORDER BY month)"
    )
    mask_size = _MONTHS_PER_MASK
    active_intervals = (
        stack([initial_positions, SERVICE_FEED.last(changes, "month")])
        .withColumn("since", expr(f"greatest(month - {first_month}, 0)"))
        .withColumn("until", expr(f"{next_month_expr} - {first_month}"))
        .where(f"since < until AND NOT op <=> {SERVICE_FEED.removal!r}")
        .selectExpr(
            "*",
            f"explode(sequence(since - since % {mask_size}, until - 1, {mask_size})) AS period",
        )
    )
    low_bit = "greatest(since - period, 0)"
    high_bit = f"least(until - period, {mask_size})"
    mask_expr = f"shiftleft(1L, {high_bit}) - shiftleft(1L, {low_bit}) AS months"
    positions = Layer.of(usable(active_intervals, "period", mask_expr, points=True))
    return positions.merge_copies("bit_or(months) AS months", by=["period"])


def coverage_by_month(
    spark: SparkSession, source: str, reach: float = 500.0
) -> DataFrame:
    """Counts the residents within `reach` of a service at each month end, by town.

    Each service position is joined to the blocks once, with a bitmask of its active months.
    """
    blocks, (services, changes) = run_concurrently(
        spark,
        lambda: read_layer(
            spark, source, "blocks", "town_id", "coalesce(total_pers, 0) AS people"
        ),
        lambda: read_tables(spark, source, "services", SERVICE_FEED.table),
    )
    change_date = utc_date("changed_at")
    changes = SERVICE_FEED.valid(changes).withColumn(
        "month", expr(f"year({change_date}) * 12 + month({change_date}) - 1")
    )
    first_month, last_month = changes.selectExpr("min(month)", "max(month)").first()
    if first_month is None:
        blocks = blocks.where("false")
        first_month = 0
        last_month = 0

    pairs = spatial_join(
        blocks,
        _compute_monthly_positions(services, changes, first_month, last_month),
        within(reach),
    )
    covered_blocks = summarize(
        pairs,
        ["gid", "town_id", "people", "other_period"],
        "bit_or(other_months) AS months",
    )
    covered_blocks = covered_blocks.selectExpr(
        "*", f"explode(sequence(0, {_MONTHS_PER_MASK - 1})) AS bit"
    )
    town_populations = summarize(blocks.rows, ["town_id"], "sum(people) AS pop")
    population_dfs = [
        town_populations.selectExpr(
            "town_id",
            f"explode(sequence({first_month}, {last_month})) AS month",
            "pop",
            "0L AS covered_pop",
        ),
        covered_blocks.where("getbit(months, bit) = 1").selectExpr(
            "town_id",
            f"{first_month} + other_period + bit AS month",
            "people AS covered_pop",
        ),
    ]
    month_start_expr = "make_date(int(month DIV 12), month % 12 + 1, 1) AS month_start"
    return summarize(
        stack(population_dfs),
        [month_start_expr, "town_id"],
        "sum(pop) AS pop",
        "sum(covered_pop) AS covered_pop",
    )
