"""Intermediate site selection steps, exposed as tables for debugging unexpected results.

`Selection` tracks a parcel's zones and blocks as counts. These tables show the underlying
joins, including duplicate rows, and produce the same final scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotscout.functions.sql import BOX, vertex_count
from plotscout.functions.text import contains_keyword
from plotscout.operators.frames import summarize
from plotscout.operators.grid import grid_join
from plotscout.operators.layer import Layer
from plotscout.operators.nearest import with_nearest_distance
from plotscout.operators.selection import Selection, mark_open, score_sql
from plotscout.operators.spatial import (
    TOUCHES,
    distance_join,
    in_buffer,
    filter_passing_pairs,
    spatial_join,
    with_tests,
    within,
)
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently
from plotscout.sources.catalog import RESULT_SCHEMA
from plotscout.sources.layers import (
    read_layer,
    read_layers,
    read_selection,
    read_candidate_sites,
    read_table,
    read_zones,
    read_zoning,
    store_result,
)
from plotscout.sources.namespace import Namespace


def permitted_use_filter(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the zones whose permitted-use text contains the keyword."""
    zones = read_table(spark, source, "zones").where(
        contains_keyword(rules.use_column, rules.keyword)
    )
    return zones.select("gid", rules.zone_column, rules.use_column)


def distinct_zone_codes(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct zone codes from `permitted_use_filter`, including null."""
    return (
        permitted_use_filter(spark, source, rules).select(rules.zone_column).distinct()
    )


def zone_code_semi_join(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return all zones with a permitted code, regardless of use text; null codes never match."""
    codes = distinct_zone_codes(spark, source, rules)
    zones = read_table(spark, source, "zones").join(
        codes, rules.zone_column, "left_semi"
    )
    return zones.select("gid", rules.zone_column, rules.use_column)


def buffer_anti_join(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the open zones: usable, permitted zones that do not intersect any service buffer."""
    zones, services = run_concurrently(
        spark,
        lambda: read_zones(spark, source, rules),
        lambda: read_layer(spark, source, "services"),
    )
    return (
        mark_open(zones, services, rules).rows.where("open").select("gid", "zona", *BOX)
    )


def intersects_join(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per parcel and intersecting open zone."""
    selection = read_zoning(spark, source, rules)
    return spatial_join(selection.parcels, selection.open_zones).selectExpr(
        "gid", "other_gid AS zone_gid"
    )


def zoned_service_pairs(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Join parcels in open zones to the services within the parcel radius."""
    selection = read_zoning(spark, source, rules)
    pairs = distance_join(selection.zoned(), selection.services, rules.parcel_radius)
    return pairs.selectExpr("gid", "other_gid AS service_gid", "dist")


def proximity_anti_join(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `intersects_join` pairs whose parcel has no service within the parcel radius."""
    selection = read_zoning(spark, source, rules)
    pairs = spatial_join(selection.parcels, selection.open_zones)
    pairs = Layer.of(
        pairs.selectExpr(*selection.parcels.rows.columns, "other_gid AS zone_gid")
    )
    eligible_pairs = spatial_join(
        pairs,
        selection.services.merge_copies(),
        within(rules.parcel_radius),
        "left_anti",
    )
    return eligible_pairs.select("gid", "zone_gid")


def _build_parcel_block_rows(selection: Selection, eligible: Layer) -> DataFrame:
    pairs = spatial_join(eligible, selection.blocks).selectExpr(
        "*", "explode(sequence(1, n_zones))"
    )
    return pairs.selectExpr(
        "gid AS predio_id",
        "other_gid AS manzana_id",
        "other_total_pers AS poblacion",
        *BOX,
    )


def block_attribute_join(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Join eligible parcel-zone pairs to each block the parcel intersects, with its population."""
    selection = read_selection(spark, source, rules)
    return _build_parcel_block_rows(selection, selection.eligible())


def block_attributes(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the census block columns added by `block_attribute_join`, with the same aliases."""
    return read_table(spark, source, "blocks").selectExpr(
        "gid AS manzana_id", f"`{rules.population_column}` AS poblacion"
    )


def left_distance_join(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Left join candidates to all services within the distance cap, with null if none match."""
    selection = read_selection(spark, source, rules)
    pairs = spatial_join(
        selection.candidate_shapes(),
        selection.services,
        within(rules.distance_cap),
        "left",
    )
    return pairs.selectExpr("gid", "other_gid AS service_gid")


def buffer_join(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Join each candidate to every block that intersects its catchment buffer."""
    selection = read_selection(spark, source, rules)
    eligible = selection.eligible().select("gid")
    sites = spatial_join(eligible, selection.blocks.merge_copies(), how="left_semi")
    in_catchment = in_buffer(rules.catchment_radius)
    pairs = spatial_join(eligible.with_rows(sites), selection.blocks, in_catchment)
    return pairs.selectExpr(
        "gid", "other_gid AS block_gid", "other_total_pers AS total_pers"
    )


def _compute_site_metrics(selection: Selection, eligible: Layer) -> DataFrame:
    search_radius = selection.rules.distance_cap
    parcels_with_dist = with_nearest_distance(
        eligible.select("gid", "n_zones"), selection.services, search_radius
    )
    sites = selection.catchments(parcels_with_dist).where("n_blocks > 0")
    capped_dist_sql = f"coalesce(dist, {selection.rules.sql('distance_cap')}) AS dist"
    return sites.selectExpr(
        "gid", "dist AS raw_dist", capped_dist_sql, "n_zones * n_blocks * pop AS pop"
    )


def site_metrics(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each candidate's service distance and its population summed over all k rows."""
    return read_candidate_sites(spark, source, rules, "dist", "k * pop AS pop")


def weighted_score(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each candidate's weighted sum of distance and population.

    The score is null where the population is unknown.
    """
    return read_candidate_sites(
        spark, source, rules, "if(pop IS NULL, NULL, score) AS puntuacion_final"
    )


def null_defaults(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return site metrics and scores with null defaults applied.

    Distance defaults to the cap if no service is in range, and score to 0 if population is unknown.
    """
    selection = read_selection(spark, source, rules)
    return _compute_site_metrics(selection, selection.eligible()).selectExpr(
        "*", f"{score_sql(rules)} AS puntuacion_final"
    )


def score_join_back(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Join parcel scores back onto every row of `block_attribute_join`."""
    selection = read_selection(spark, source, rules)
    eligible = selection.eligible().materialized()
    scores = _compute_site_metrics(selection, eligible).selectExpr(
        "gid AS predio_id", f"{score_sql(rules)} AS puntuacion_final"
    )
    return (
        _build_parcel_block_rows(selection, eligible)
        .drop(*BOX)
        .join(scores, "predio_id", "left")
    )


def result_sink(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
    results_schema: str = RESULT_SCHEMA,
) -> DataFrame:
    """Overwrite the result table, register it for SQL queries and return a per-parcel summary."""
    selection = read_selection(spark, source, rules)
    return summarize(
        store_result(Namespace.for_output(spark, output), selection, results_schema),
        ["gid", "geometry.kind AS kind", "geometry.srid AS srid", "puntuacion_final"],
        f"max({vertex_count('geometry.coords')}) AS n_vertices",
        "count(*) AS n_rows",
    )


def pair_intersects(spark: SparkSession, source: str, gap: float = 50.0) -> DataFrame:
    """Return parcel-zone pairs within `gap`, with an `intersects` flag to identify near misses."""
    parcels, zones = read_layers(spark, source, parcels=[], zones=[])
    pairs = grid_join(parcels, zones, gap)
    pairs = with_tests(pairs, parcels, zones, near=within(gap), intersects=TOUCHES)
    return filter_passing_pairs(pairs, "near").selectExpr(
        "gid AS parcel_gid", "other_gid AS zone_gid", "intersects"
    )


def pair_within_distance(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return nearby parcel-service pairs, flagging those within the parcel radius.

    The search uses the larger of the zone and parcel radii.
    """
    parcels, services = read_layers(spark, source, "edges", parcels=[], services=[])
    pairs = distance_join(
        parcels, services, rules.widest("zone_radius", "parcel_radius")
    )
    return pairs.selectExpr(
        "gid AS parcel_gid",
        "other_gid AS service_gid",
        f"dist <= {rules.sql('parcel_radius')} AS is_within",
    )


def pair_distance(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return block-zone pairs within the catchment radius, with their minimum distance."""
    blocks, zones = read_layers(spark, source, blocks=[], zones=[])
    pairs = distance_join(blocks, zones, rules.catchment_radius)
    return pairs.selectExpr("gid AS block_gid", "other_gid AS zone_gid", "dist")
