"""Data quality jobs that profile, audit and repair the layers before site selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from plotscout.functions.crs import WEB_MERCATOR_SRID
from plotscout.functions.geometry import (
    count_crossings,
    is_crossed,
    shape_area,
    to_geometry,
    to_web_mercator,
    valid_polygons,
)
from plotscout.functions.sql import BOX, vertex_count, wkt
from plotscout.operators.frames import attach, summarize
from plotscout.operators.layer import project
from plotscout.runtime import materialize
from plotscout.sources.layers import (
    POLYGON_LAYERS,
    map_layers,
    get_layer_output_namespace,
    holds_points,
)

_SRID = f"coalesce(geometry.srid, {WEB_MERCATOR_SRID})"
_UNCLOSED_RING = "(array_size(ring) >= 3 AND get(ring, 0) != try_element_at(ring, -1))"


def layer_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report total and usable rows, SRID counts, maximum vertices and extent per layer and town."""

    def compute_feature_metrics(df: DataFrame, layer: str) -> DataFrame:
        return project(df, holds_points(layer)).selectExpr(
            "town_id",
            "fault IS NULL AS usable",
            "geometry.srid IS NULL AS unlabelled",
            f"{_SRID} AS srid",
            f"{vertex_count('geometry.coords')} AS n_vertices",
            *BOX,
        )

    stats_by_srid = summarize(
        map_layers(spark, source, compute_feature_metrics),
        ["layer", "town_id", "if(usable, srid, NULL) AS srid"],
        "count(*) AS n_rows",
        "count_if(usable) AS n_usable",
        "count_if(usable AND unlabelled) AS n_unlabelled",
        "max(if(usable, n_vertices, NULL)) AS max_vertices",
        *(f"{name[1:]}({name}) AS {name}" for name in BOX),
    )
    return summarize(
        stats_by_srid,
        ["layer", "town_id"],
        *(f"sum({name}) AS {name}" for name in ("n_rows", "n_usable", "n_unlabelled")),
        "count(srid) AS n_srids",
        "max(max_vertices) AS max_vertices",
        *(f"{name[1:]}({name}) AS {name}" for name in BOX),
    )


def geometry_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find usable polygons that can still distort results.

    Flags self-intersections, consecutive duplicate vertices, and coordinates that look like
    degrees but have no SRID.
    """
    repeat_count_sql = "size(filter(ring, (vertex, i) -> vertex = get(ring, i - 1)))"

    def audit_layer(df: DataFrame, _: str) -> DataFrame:
        df = project(df.withColumn("n_crossings", count_crossings("geometry.coords")))
        return df.where("fault IS NULL").selectExpr(
            "gid",
            "n_crossings",
            f"aggregate(flatten(geometry.coords), 0L, (n, ring) -> n + {repeat_count_sql}) AS n_repeats",
            "geometry.srid IS NULL AND greatest(-xmin, xmax) <= 180 AND greatest(-ymin, ymax) <= 90"
            " AS looks_like_degrees",
        )

    findings = materialize(map_layers(spark, source, audit_layer, POLYGON_LAYERS))
    return findings.where("n_crossings > 0 OR n_repeats > 0 OR looks_like_degrees")


def repair_geometries(df: DataFrame) -> DataFrame:
    """Repair unclosed rings and self-intersections, adding `was_unclosed` and `was_crossed` flags.

    Repaired geometries are valid MultiPolygons in Web Mercator. All others are unchanged.
    """
    close_ring_sql = f"if({_UNCLOSED_RING}, array_append(ring, ring[0]), ring)"
    coords_sql = f"transform(geometry.coords, polygon -> transform(polygon, ring -> {close_ring_sql}))"
    closed_geometry = col("geometry").withField("coords", expr(coords_sql))
    projected = df.withColumn(
        "_shape", to_web_mercator(closed_geometry, points=False)["shape"]
    )
    is_unclosed = f"_shape IS NOT NULL AND exists(flatten(geometry.coords), ring -> {_UNCLOSED_RING})"
    flagged = projected.withColumns(
        {"was_unclosed": expr(is_unclosed), "was_crossed": is_crossed("_shape")}
    )
    needs_repair = expr("was_unclosed OR was_crossed")
    repaired = to_geometry(valid_polygons(when(needs_repair, col("_shape"))))
    geometry = when(needs_repair, repaired).otherwise(col("geometry"))
    return flagged.withColumn("geometry", geometry).drop("_shape")


def geometry_repair(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the polygon layers with invalid geometries repaired and return the repaired rows."""
    target = get_layer_output_namespace(spark, source, output)

    def repair_layer(df: DataFrame, layer: str) -> DataFrame:
        repaired = target.replace(layer, repair_geometries(df)).where(
            "was_unclosed OR was_crossed"
        )
        return repaired.select("gid", "was_unclosed", "was_crossed", "geometry")

    area = coalesce(
        shape_area(to_web_mercator("geometry", points=False)["shape"]), lit(0.0)
    )
    report_columns = {"area": area, "wkt": expr(wkt("geometry.coords"))}
    return (
        map_layers(spark, source, repair_layer, POLYGON_LAYERS)
        .withColumns(report_columns)
        .drop("geometry")
    )


def duplicate_features(spark: SparkSession, source: str) -> DataFrame:
    """Find features within each layer that share the same SRID and set of stored vertices.

    Duplicate zones and blocks inflate scores, and duplicate parcels take up shortlist slots.
    Features are grouped by a 128-bit hash of their vertices to avoid shuffling geometries.
    """
    distinct_vertices_sql = (
        "filter(vertices, (vertex, i) -> NOT vertex <=> get(vertices, i - 1))"
    )

    def hash_geometries(df: DataFrame, layer: str) -> DataFrame:
        return (
            project(df, holds_points(layer))
            .where("fault IS NULL")
            .selectExpr(
                "gid",
                f"{_SRID} AS srid",
                "sort_array(flatten(flatten(geometry.coords))) AS vertices",
            )
            .selectExpr("gid", "srid", f"{distinct_vertices_sql} AS vertices")
            .selectExpr(
                "gid",
                "srid",
                "xxhash64(1, vertices) AS high",
                "xxhash64(2, vertices) AS low",
            )
        )

    features = materialize(map_layers(spark, source, hash_geometries))
    key_columns = ["layer", "srid", "high", "low"]
    groups = summarize(
        features, key_columns, "min(gid) AS first_gid", "count(*) AS n_copies"
    )
    duplicates = attach(features, groups.where("n_copies > 1"), key_columns)
    return duplicates.select("layer", "gid", "first_gid", "n_copies")
