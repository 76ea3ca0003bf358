"""Jobs that derive new geometries or apportion values by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from plotscout.functions.geometry import (
    is_crossed,
    point_buffer,
    shape_area,
    shape_bounds,
    shape_buffer,
    shape_perimeter,
    shared_area,
    stitched,
    to_geometry,
    uncrossed,
)
from plotscout.functions.kernels.buffers import INNER_RADIUS_RATIO
from plotscout.functions.sql import (
    evaluate_once,
    expand_struct,
    number,
    rounded_sort_key,
)
from plotscout.operators.dissolve import dissolve
from plotscout.operators.frames import stack, summarize
from plotscout.operators.grid import CENTRE_DISTANCE, grid_join
from plotscout.operators.layer import Layer, usable
from plotscout.operators.selection import mark_permitted, aggregate_block_population
from plotscout.operators.spatial import in_buffer, overlap_join, spatial_join
from plotscout.operators.territories import territories
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently, materialize
from plotscout.sources.layers import read_layer, read_layers, read_selection, read_table
from plotscout.sources.namespace import Namespace

# Areas and parcel fractions below these thresholds are treated as boundary slivers.
SLIVER_AREA, SMALLEST_SHARE = 100.0, 0.01
# True if a shape's area exceeds what coordinate rounding error could produce for a line.
_HAS_AREA = "area > 1e-14 * r_out * (abs(xmin) + abs(ymin) + r_out)"
_BOX_DIMENSIONS = ("box.xmax - box.xmin AS width", "box.ymax - box.ymin AS height")


def _build_valid_layer(df: DataFrame, *columns: str) -> Layer:
    """Build a layer of usable shapes with their `area`, dropping self-intersecting ones."""
    derived_columns = {"crossed": is_crossed("shape"), "area": shape_area("shape")}
    return Layer.of(usable(df, "gid", *columns).withColumns(derived_columns)).where(
        "NOT crossed"
    )


def _build_repaired_layer(df: DataFrame, *columns: str) -> Layer:
    """Build a layer of usable shapes with `area`, repairing self-intersections (even-odd rule)."""
    repaired = evaluate_once("shape", uncrossed("shape"))
    shapes = usable(df, "gid", *columns).select(expr("* EXCEPT (shape)"), repaired)
    return Layer.of(shapes.withColumn("area", shape_area("shape")))


def buffer_layer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write service exclusion and parcel catchment polygons, skipping self-intersecting parcels."""
    parcels, services = read_layers(spark, source, parcels=[], services=[])
    service_buffer = point_buffer("xmin", "ymin", lit(rules.zone_radius))
    parcel_buffer = shape_buffer("shape", lit(rules.catchment_radius))
    buffers = stack(
        df.select(lit(name).alias("layer"), "gid", evaluate_once("buffer", buffer))
        for name, df, buffer in [
            ("services", services.rows, service_buffer),
            ("parcels", parcels.spread().where(~is_crossed("shape")), parcel_buffer),
        ]
    )
    measures = {
        "area": shape_area("buffer"),
        "box": shape_bounds("buffer"),
        "geometry": to_geometry("buffer"),
    }
    df = buffers.withColumns(measures).selectExpr(
        "layer", "gid", "area", *_BOX_DIMENSIONS, "geometry"
    )
    return Namespace.for_output(spark, output).replace("buffers", df).drop("geometry")


def zone_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find zone overlaps larger than a sliver, which put parcels under conflicting rules."""
    zones = _build_valid_layer(read_table(spark, source, "zones"), "zona")
    pairs = overlap_join(zones, zones.select("gid", "zona"), where="gid < other_gid")
    return pairs.where(f"common >= {number(SLIVER_AREA)}").selectExpr(
        "gid AS gid_a",
        "other_gid AS gid_b",
        "common AS overlap_area",
        "coalesce(zona = other_zona, false) AS same_code",
    )


def parcel_dominant_zone(spark: SparkSession, source: str) -> DataFrame:
    """Return the zone with the largest share of each parcel, among those covering at least 1%."""
    parcels, zones = run_concurrently(
        spark,
        lambda: _build_repaired_layer(read_table(spark, source, "parcels")),
        lambda: _build_repaired_layer(read_table(spark, source, "zones"), "zona"),
    )
    unique_zones = zones.merge_copies("min(gid) AS gid", "min_by(zona, gid) AS zona")
    shares = overlap_join(parcels, unique_zones, outer=True).selectExpr(
        "*", f"if({_HAS_AREA}, common / area, NULL) AS share"
    )
    meets_min_share = (
        f"{rounded_sort_key('share')} >= {rounded_sort_key(number(SMALLEST_SHARE))}"
    )
    rank_struct = (
        f"struct(-{rounded_sort_key('share')} AS rank, other_gid, other_zona, share)"
    )
    dominant_zones = summarize(
        shares,
        ["gid"],
        f"sum(if({meets_min_share}, other_copies, 0)) AS n_zones",
        f"min(if({meets_min_share}, {rank_struct}, NULL)) AS best",
    )
    return dominant_zones.selectExpr(
        "gid",
        "n_zones",
        "best.other_gid AS zone_gid",
        "best.other_zona AS zona",
        "best.share",
    )


def zone_population(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each zone's population by area-weighted interpolation of block populations."""
    zones, blocks = run_concurrently(
        spark,
        lambda: _build_valid_layer(read_table(spark, source, "zones")),
        lambda: _build_valid_layer(
            read_table(spark, source, "blocks").where("total_pers != 0"), "total_pers"
        ),
    )
    blocks = aggregate_block_population(blocks.where(_HAS_AREA), ["area"])
    pairs = overlap_join(blocks, zones.select("gid"))
    population = summarize(
        pairs, ["other_gid AS gid"], "sum(total_pers * common / area) AS pop"
    )
    return zones.rows.join(population, "gid", "left").selectExpr(
        "gid", "area", "if(abs(pop) >= 0.01, pop, 0D) AS pop"
    )


def zone_free_area(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the area of each permitted zone that lies outside all service buffers.

    This measures the land lost by excluding entire zones.
    """
    permitted = mark_permitted(read_table(spark, source, "zones"), rules).where(
        "permitted"
    )
    zones, services = run_concurrently(
        spark,
        lambda: _build_valid_layer(permitted),
        lambda: read_layer(spark, source, "services"),
    )
    pairs = spatial_join(
        services.merge_copies(), zones.select("gid"), in_buffer(rules.zone_radius)
    )
    pairs = materialize(pairs.selectExpr("other_gid AS zone", "copies", "xmin", "ymin"))
    buffer = point_buffer("xmin", "ymin", lit(rules.zone_radius))
    buffers = (
        pairs.select("xmin", "ymin").distinct().select(evaluate_once("shape", buffer))
    )
    buffers = Layer.of(buffers.select("*", expand_struct(shape_bounds("shape"))))

    # Buffer coverage is the same for all zones, so dissolve it once, tile by tile.
    tiles = dissolve(buffers, side=2 ** int(4 * rules.zone_radius).bit_length())
    covered = overlap_join(
        tiles.with_column("area", shape_area("shape")), zones.select("gid")
    )
    parts = [
        zones.rows.selectExpr("gid AS zone", "area", "0L AS copies", "0D AS lost"),
        pairs.select("zone", "copies"),
        covered.selectExpr("other_gid AS zone", "common AS lost"),
    ]
    free_area = "sum(area) - if(sum(copies) > 0, sum(lost), 0D)"
    return summarize(
        stack(parts),
        ["zone AS gid"],
        "sum(area) AS area",
        "sum(copies) AS n_services",
        f"if({free_area} >= {number(SLIVER_AREA)}, {free_area}, 0D) AS free_area",
    )


def zone_dissolve(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Dissolve zones by code and write one MultiPolygon per code, without internal boundaries.

    Zones are dissolved per grid cell. Only each output row's final outline is built in one task.
    """
    zones = _build_valid_layer(
        read_table(spark, source, "zones").where("zona IS NOT NULL"), "zona"
    )
    parts = summarize(
        dissolve(zones, ["zona"]).rows, ["zona"], "collect_list(shape) AS shapes"
    )
    outlines = parts.select("zona", evaluate_once("shape", stitched("shapes")))
    measures = {"area": shape_area("shape"), "geometry": to_geometry("shape")}
    df = outlines.withColumns(measures).drop("shape")
    dissolved = Namespace.for_output(spark, output).replace("zones_by_code", df)
    extents = summarize(
        zones.rows,
        ["zona"],
        "count(*) AS n_zones",
        "max(xmax) - min(xmin) AS width",
        "max(ymax) - min(ymin) AS height",
    )
    return extents.join(dissolved, "zona", "left").selectExpr(
        "zona", "n_zones", "coalesce(area, 0D) AS area", "width", "height"
    )


def area_weighted_catchment(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Sum each candidate's catchment population, weighting blocks by their share in its buffer."""
    radius = rules.catchment_radius
    populated_blocks = read_table(spark, source, "blocks").where(
        f"`{rules.population_column}` > 0"
    )
    sites, blocks = run_concurrently(
        spark,
        lambda: read_selection(spark, source, rules).candidate_shapes("pop"),
        lambda: _build_valid_layer(populated_blocks, rules.population),
    )
    blocks = aggregate_block_population(blocks.where(_HAS_AREA), ["area"])
    sites = sites.with_column("buffer", shape_buffer(uncrossed("shape"), lit(radius)))

    contained = f"{CENTRE_DISTANCE} + other_r_out - r_in <= {number(INNER_RADIUS_RATIO * radius)}"
    operands = (
        expr(f"if(NOT {contained}, {name}, NULL)") for name in ("buffer", "other_shape")
    )
    pairs = grid_join(sites, blocks, radius, outer=True)
    weighted_population = f"other_total_pers * if({contained}, 1D, common / other_area)"
    return summarize(
        pairs.withColumn("common", shared_area(*operands)),
        ["gid", "pop"],
        f"coalesce(sum({weighted_population}), 0D) AS weighted_pop",
    )


def service_territories(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each service's territory: its Voronoi polygon, limited to the distance cap.

    Co-located services share one territory, keyed by their lowest gid.
    """
    sites = read_layer(spark, source, "services").merge_copies("min(gid) AS gid")
    measures = {
        "area": shape_area("territory"),
        "perimeter": shape_perimeter("territory"),
        "box": shape_bounds("territory"),
        "geometry": to_geometry("territory"),
    }
    df = territories(sites, rules.distance_cap).withColumns(measures)
    df = df.selectExpr(
        "gid", "copies AS n_services", "area", "perimeter", *_BOX_DIMENSIONS, "geometry"
    )
    return (
        Namespace.for_output(spark, output).replace("territories", df).drop("geometry")
    )
