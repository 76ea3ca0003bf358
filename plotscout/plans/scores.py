"""The main job, which scores candidate parcels and writes the result table, and its variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plotscout.functions.crs import EARTH_RADIUS
from plotscout.functions.geometry import to_geometry
from plotscout.functions.sql import CENTRE_Y, coords_box, number
from plotscout.functions.text import contains_keyword
from plotscout.operators.frames import stack, summarize
from plotscout.operators.layer import Layer, usable
from plotscout.operators.nearest import with_nearest_distance
from plotscout.operators.selection import (
    Selection,
    mark_open,
    find_areas_near_services,
    aggregate_block_population,
    score_sql,
)
from plotscout.operators.spatial import (
    TOUCHES,
    in_buffer,
    spatial_join,
    sum_nearby,
    within,
)
from plotscout.rules import DEFAULT_RULES, Profiles, SitingRules
from plotscout.runtime import run_concurrently
from plotscout.sources.layers import (
    LAYERS,
    read_layer,
    read_layers,
    read_selection,
    read_stored_tables,
    read_table,
    read_tables,
    read_zones,
    store_result,
)
from plotscout.sources.namespace import Namespace


def site_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
    results_schema: str | None = None,
) -> DataFrame:
    """Score the candidate parcels, overwrite the result table and return the stored rows.

    Each parcel has k rows, one per combination of intersecting open zone and block, and its score
    counts the catchment population k times. If `results_schema` is set, the table is registered
    in that schema for SQL queries.
    """
    selection = read_selection(spark, source, rules)
    stored = store_result(
        Namespace.for_output(spark, output), selection, results_schema
    )
    return stored.selectExpr("gid", *coords_box("geometry.coords"), "puntuacion_final")


def site_scores_count_once(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one row per candidate, with a score that counts the catchment population once."""
    sites = read_selection(spark, source, rules, parcel_columns=["town_id"]).candidates(
        shapes=True
    )
    result = sites.withColumn("geometry", to_geometry("shape")).selectExpr(
        "gid", "town_id", "dist", "pop", "score_once AS score", "geometry"
    )
    return Namespace.for_output(spark, output).replace("sites", result).drop("geometry")


def site_scores_per_town(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
    towns: Sequence[int] | None = None,
) -> DataFrame:
    """Score each town using only its own features and write the result partitioned by town.

    If `towns` is set, only those towns are computed and only their partitions are overwritten.
    """
    town_filter = (
        col("town_id").isNotNull()
        if towns is None
        else col("town_id").isin(list(towns))
    )
    tables = [
        df.where(town_filter) for df in read_stored_tables(spark, source, *LAYERS)
    ]
    sites = Selection.of(*tables, rules, scope=["town_id"]).candidates()
    result = sites.select("gid", "town_id", "k", "dist", "pop", "score").hint(
        "rebalance", "town_id"
    )
    partitions = None if towns is None else [(town,) for town in towns]
    return Namespace.for_output(spark, output).replace(
        "sites_by_town", result, ["town_id"], only=partitions
    )


def _match_zones_to_profiles(zones: DataFrame, profiles: Profiles) -> Layer:
    """Return one row per usable zone and profile whose keyword permits the zone's code.

    Use texts are prefiltered by joining their n-grams to each keyword's first three characters.
    The exploded n-grams carry a hash of the text to avoid copying long texts into every row.
    """
    ngram_exprs = (
        f"regexp_extract_all(text, '(?s)(?=({'.' * n}))')" for n in (1, 2, 3)
    )
    ngrams_sql = f"array_distinct(concat(array(''), {', '.join(ngram_exprs)}))"
    texts = zones.selectExpr("zona", "lower(uperm) AS text").dropna().distinct()
    texts = texts.selectExpr("*", "xxhash64(text) AS digest")
    n_partitions = zones.sparkSession.sparkContext.defaultParallelism
    distinct_texts = (
        texts.select("digest", "text").distinct().repartition(n_partitions, "digest")
    )
    keywords = profiles.table.selectExpr("*", "left(lower(keyword), 3) AS start")
    prefix_matches = distinct_texts.selectExpr(
        "digest", f"explode({ngrams_sql}) AS start"
    ).join(keywords, "start")
    candidates = texts.join(prefix_matches, "digest")
    codes = (
        candidates.where(contains_keyword("text", col("keyword")))
        .select("zona", "profile_id")
        .distinct()
    )
    permitted = usable(zones, "gid", "zona", "true AS permitted").join(codes, "zona")
    return Layer.of(permitted.drop("zona"))


def site_scores_by_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score several service types in one pass, each with its own keyword, competitors and radii."""
    profiles = Profiles.of(read_table(spark, source, "siting_profiles"))
    service_types = profiles.table.select("profile_id", "service_type", "zone_radius")

    def load_zones_and_services() -> tuple[Layer, Layer]:
        zones, services = read_tables(spark, source, "zones", "other_services")
        competitors = services.select("service_type", "geometry").join(
            service_types, "service_type"
        )
        zone_layer, service_layer = run_concurrently(
            spark,
            lambda: _match_zones_to_profiles(zones, profiles),
            lambda: Layer.of(
                usable(competitors, "profile_id", "zone_radius", points=True)
            ),
        )
        return (
            mark_open(zone_layer, service_layer, profiles).materialized(),
            service_layer,
        )

    (parcels, blocks), (zones, services) = run_concurrently(
        spark,
        lambda: read_layers(spark, source, parcels=[], blocks=["total_pers"]),
        load_zones_and_services,
    )
    sites = Selection(
        parcels, zones, blocks, services, profiles
    ).candidates_by_profile()
    result = sites.select("profile_id", "gid", "k", "dist", "pop", "score")
    return Namespace.for_output(spark, output).replace(
        "sites_by_profile", result, ["profile_id"]
    )


def _split_by_latitude(layer: Layer) -> list[tuple[Layer, float]]:
    """Split the layer into latitude bands, one for each doubling of the Mercator scale factor.

    Adds the scale factor (projected units per ground metre) as `stretch`. Each band is returned
    with its own maximum, so no feature increases the search radius in another band.
    """
    df = layer.rows.selectExpr(
        "*", f"cosh({CENTRE_Y} / {number(EARTH_RADIUS)}) AS stretch"
    )
    band_sql = "floor(log2(stretch))"
    bands = summarize(df, [band_sql], "max(stretch)").collect() or [(0, 1.0)]
    return [
        (layer.with_rows(df.where(f"{band_sql} = {band_id}")), max_scale)
        for band_id, max_scale in bands
    ]


def site_scores_ground_metres(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Select and score sites in ground metres, so results are comparable across latitudes."""

    def within_ground_distance(
        radius: float, max_scale: float, scale_column: str = "stretch"
    ):
        return within(radius * max_scale, f"{number(radius)} * {scale_column}")

    def load_zones_and_services() -> tuple[Layer, Layer]:
        zones, services = run_concurrently(
            spark,
            lambda: read_zones(spark, source, rules).where("permitted"),
            lambda: read_layer(spark, source, "services"),
        )
        closed_zones = stack(
            find_areas_near_services(
                band,
                services,
                within_ground_distance(rules.zone_radius, max_scale, "other_stretch"),
            )
            for band, max_scale in _split_by_latitude(zones)
        )
        open_zones = zones.rows.join(closed_zones, "gid", "left_anti").selectExpr(
            "*", "true AS open"
        )
        return Layer.of(open_zones), services

    bands, (zones, services), blocks = run_concurrently(
        spark,
        lambda: _split_by_latitude(read_layer(spark, source, "parcels")),
        load_zones_and_services,
        lambda: read_layer(spark, source, "blocks", rules.population),
    )

    def compute_band_metrics(parcels: Layer, max_scale: float) -> DataFrame:
        zoned = Selection(parcels, zones, blocks, services, rules).zoned()
        search_radius = rules.widest("distance_cap", "parcel_radius") * max_scale
        eligible = with_nearest_distance(zoned, services, search_radius).where(
            f"dist IS NULL OR dist / stretch > {rules.sql('parcel_radius')}"
        )
        sums = {
            "n_blocks": ("other_copies", TOUCHES),
            "pop": (
                "other_total_pers",
                within_ground_distance(rules.catchment_radius, max_scale),
            ),
        }
        keep_columns = ["dist", "stretch"]
        return sum_nearby(
            eligible,
            aggregate_block_population(blocks),
            sums,
            keep=keep_columns,
            outer=False,
        )

    sites = stack(compute_band_metrics(*band) for band in bands).where("n_blocks > 0")
    sites = sites.selectExpr(
        "gid", f"least(dist / stretch, {rules.sql('distance_cap')}) AS dist_m", "pop"
    )
    return sites.selectExpr("*", f"{score_sql(rules, dist='dist_m')} AS score")


def site_scores_block_rule(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Score sites with service buffers excluding census blocks instead of entire zones.

    This keeps large zones eligible. `in_open_zone` indicates whether the parcel also passes the
    default zone-level rule.
    """
    selection = read_selection(spark, source, rules)
    zones = selection.zones.where("permitted").merge_copies("any(open) AS open")
    pairs = spatial_join(selection.parcels, zones)
    zoned = selection.parcels.regroup(pairs, "any(other_open) AS in_open_zone")

    served = find_areas_near_services(
        selection.blocks, selection.services, in_buffer(rules.zone_radius)
    )
    blocks = selection.blocks.rows.join(
        served.selectExpr("gid", "true AS served"), "gid", "left"
    )
    blocks = selection.blocks.with_rows(blocks).merge_copies(
        "sum(total_pers) AS total_pers", "count_if(served IS NULL) AS n_clear"
    )
    sums = {
        "n_clear": ("other_n_clear", TOUCHES),
        "pop": ("other_total_pers", in_buffer(rules.catchment_radius)),
    }
    eligible = selection.away_from_services(zoned)
    sites = sum_nearby(
        eligible, blocks, sums, keep=["dist", "in_open_zone"], outer=False
    )
    return sites.where("n_clear > 0").selectExpr(
        "gid", "dist", "pop", f"{score_sql(rules)} AS score", "in_open_zone"
    )
