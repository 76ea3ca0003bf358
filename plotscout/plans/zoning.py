"""Jobs that analyze permitted land uses and zoning eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotscout.functions.text import composed, contains_keyword, words
from plotscout.operators.contacts import find_touching_groups
from plotscout.operators.frames import attach, summarize, with_optional_columns
from plotscout.operators.selection import (
    Selection,
    mark_permitted,
    find_areas_near_services,
)
from plotscout.operators.spatial import TOUCHES, in_buffer, sum_nearby
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently, materialize
from plotscout.sources.layers import (
    read_layer,
    read_stored_tables,
    read_table,
    read_zones,
    read_zoning,
)


def permitted_zone_codes(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Returns the zone codes whose permitted-use text contains the keyword, with zone counts."""
    zones = read_table(spark, source, "zones")
    return summarize(
        zones.withColumn("matches", contains_keyword(rules.use_column, rules.keyword)),
        [f"`{rules.zone_column}` AS zona"],
        "count_if(matches) AS n_matching",
        "count(*) AS n_zones",
        "count(DISTINCT town_id) AS n_towns",
    ).where("zona IS NOT NULL AND n_matching > 0")


def permitted_use_terms(spark: SparkSession, source: str) -> DataFrame:
    """Counts the zones that each word in the permitted-use texts would permit as the keyword."""
    zones = read_table(spark, source, "zones")
    use_texts = summarize(zones, ["zona", "uperm"], "count(*) AS n").withColumn(
        "text", composed("uperm")
    )
    tokens = use_texts.selectExpr(
        "zona", "n", f"explode(array_distinct({words('lower(text)')})) AS word"
    )
    word_counts_by_code = summarize(tokens, ["word", "zona"], "sum(n) AS n")
    zone_counts = summarize(zones, ["zona"], "count(*) AS code_size")
    return summarize(
        word_counts_by_code.join(zone_counts, "zona", "left"),
        ["word"],
        "sum(n) AS n_zones",
        "count(zona) AS n_codes",
        "coalesce(sum(code_size), 0) AS n_admitted",
    )


def zones_without_services(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Returns the permitted zones that do not intersect any service buffer.

    A zone with unusable geometry intersects nothing, so it is included.
    """
    zones, services, permitted_zones = run_concurrently(
        spark,
        lambda: read_zones(spark, source, rules).where("permitted"),
        lambda: read_layer(spark, source, "services"),
        lambda: mark_permitted(read_table(spark, source, "zones"), rules).where(
            "permitted"
        ),
    )
    unserved_zones = permitted_zones.join(
        find_areas_near_services(zones, services, in_buffer(rules.zone_radius)),
        "gid",
        "left_anti",
    )
    return unserved_zones.join(
        zones.rows.selectExpr("gid", "true AS usable"), "gid", "left"
    ).selectExpr(
        "gid",
        "town_id",
        f"`{rules.zone_column}` AS zona",
        f"`{rules.use_column}` AS uperm",
        "usable IS NOT NULL AS is_usable",
    )


def service_zoning_check(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Validates the keyword rule by checking if each existing service is in a permitted zone."""
    zones, services = run_concurrently(
        spark,
        lambda: read_zones(spark, source, rules),
        lambda: read_layer(spark, source, "services"),
    )
    sum_specs = {
        "n_zones": ("other_copies", TOUCHES),
        "n_permitted": ("other_n_permitted", TOUCHES),
    }
    zone_counts = sum_nearby(
        services, zones.merge_copies("count_if(permitted) AS n_permitted"), sum_specs
    )
    return zone_counts.fillna(0).selectExpr(
        "*",
        "CASE WHEN n_permitted > 0 THEN 'permitted' WHEN n_zones = 0 THEN 'unzoned' "
        "ELSE 'not_permitted' END AS status",
    )


def eligible_parcels(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Returns the parcels in open zones that have no nearby service, with their attributes."""
    attribute_types = {
        "town_id": "bigint",
        "roll": "string",
        "land_use": "string",
        "appraisal": "bigint",
    }
    parcels, zones, services = read_stored_tables(
        spark, source, "parcels", "zones", "services"
    )
    parcels = with_optional_columns(parcels, **attribute_types)
    selection = Selection.of(
        parcels, zones, None, services, rules, parcel_columns=[*attribute_types]
    )
    return selection.eligible().rows.select("gid", *attribute_types, "n_zones")


def parcel_assemblies(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Groups adjacent eligible parcels into sites that could be developed together."""
    parcels = read_zoning(spark, source, rules).eligible().select("gid").materialized()
    members = materialize(find_touching_groups(parcels).toDF("gid", "assembly_id"))
    assembly_sizes = summarize(members, ["assembly_id"], "count(*) AS n_parcels")
    return attach(members, assembly_sizes, ["assembly_id"])
