"""Spatial join and proximity jobs that match parcels to nearby zones, blocks and services."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plotscout.operators.nearest import find_nearest_point
from plotscout.operators.pyramid import sum_with_pyramid
from plotscout.operators.selection import aggregate_block_population
from plotscout.operators.spatial import (
    count_within,
    distance_join,
    in_buffer,
    approx_within,
    spatial_join,
)
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.sources.layers import read_layers


def parcel_zone_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return all intersecting parcel-zone pairs, regardless of permitted use."""
    parcels, zones = read_layers(spark, source, parcels=[], zones=["zona"])
    return spatial_join(parcels, zones).selectExpr(
        "gid AS parcel_gid", "other_gid AS zone_gid", "other_zona AS zona"
    )


def parcel_block_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return all intersecting parcel-block pairs with each census block's total population."""
    parcels, blocks = read_layers(spark, source, parcels=[], blocks=["total_pers"])
    return spatial_join(parcels, blocks).selectExpr(
        "gid AS predio_id", "other_gid AS manzana_id", "other_total_pers AS poblacion"
    )


def parcel_service_pairs(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return all parcel-service pairs within the parcel radius, with their distance."""
    parcels, services = read_layers(spark, source, "edges", parcels=[], services=[])
    pairs = distance_join(parcels, services, rules.parcel_radius)
    return pairs.selectExpr("gid AS parcel_gid", "other_gid AS service_gid", "dist")


def services_in_reach(
    spark: SparkSession, source: str, radii: Sequence[int] = (500, 1000, 5000)
) -> DataFrame:
    """Count the services within each radius of every parcel."""
    parcels, services = read_layers(spark, source, "edges", parcels=[], services=[])
    return count_within(
        parcels, services, {f"n_{radius:d}": radius for radius in radii}
    )


def nearest_service_distance(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each parcel's nearest service and its distance, up to the distance cap."""
    parcels, services = read_layers(spark, source, parcels=[], services=[])
    return find_nearest_point(
        parcels, services, rules.distance_cap, ["gid"]
    ).selectExpr(
        "gid",
        "nearest_gid AS service_gid",
        f"coalesce(dist, {rules.sql('distance_cap')}) AS dist",
    )


def catchment_population(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Count the census blocks intersecting each parcel's buffer and sum their full population."""
    parcels, blocks = read_layers(spark, source, parcels=[], blocks=[rules.population])
    in_catchment = in_buffer(rules.catchment_radius)
    sums = {"n_blocks": ("copies", in_catchment), "pop": ("total_pers", in_catchment)}
    return sum_with_pyramid(parcels, aggregate_block_population(blocks), sums).fillna(
        0, "n_blocks"
    )


def approx_catchment_population(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each parcel's catchment population, mostly from bounding circles for speed.

    The estimate includes every block within 90% of the catchment radius and none beyond 120%.
    """
    parcels, blocks = read_layers(spark, source, parcels=[], blocks=[rules.population])
    in_catchment = approx_within(
        0.9 * rules.catchment_radius, 1.2 * rules.catchment_radius
    )
    sums = {"pop_estimate": ("total_pers", in_catchment)}
    return sum_with_pyramid(
        parcels, aggregate_block_population(blocks.where("total_pers > 0")), sums
    ).fillna(0)
