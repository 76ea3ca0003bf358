"""Jobs that reproject the four layers and enforce the geometry types site selection requires."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    to_json,
    when,
)

from plotscout.functions.crs import WEB_MERCATOR_SRID, REGISTRY_TABLE
from plotscout.functions.geometry import mean_vertex, shape_perimeter
from plotscout.functions.reprojection import prepare_crs_table
from plotscout.functions.sql import BOX, coords_box, expand_struct, vertex_count
from plotscout.operators.frames import stack
from plotscout.operators.layer import project
from plotscout.runtime import run_concurrently
from plotscout.sources.layers import (
    LAYERS,
    map_layers,
    get_layer_output_namespace,
    holds_points,
    project_layers,
    read_stored_tables,
    read_table,
)
from plotscout.sources.namespace import Namespace
from plotscout.sources.projected import Projection, filter_by_bounding_boxes

QUARANTINE_TABLE = "layer_quarantine"
SURVEY_TABLE = "survey_features"
_N_VERTICES = f"{vertex_count('geometry.coords')} AS n_vertices"
_STATUS = "coalesce(fault, 'ok') AS status"


def normalize(
    layers: Mapping[str, Projection],
    target: Namespace,
    strict: bool = False,
    whole: bool = False,
) -> DataFrame:
    """Write each layer's valid rows to a projected table and quarantine the invalid rows.

    With `strict`, a wrong geometry type or unknown SRID raises ValueError before any write. With
    `whole`, quarantined rows are also kept in their layer table, with a null geometry.
    Returns the union of all projections, with a `layer` column and the attributes as JSON.
    """
    for name, layer in layers.items():
        if strict and layer.misfit:
            raise ValueError(
                f"Layer {name} has a feature that cannot be used: {layer.misfit}"
            )
    combined_df = stack(
        layer.rows.withColumns(
            {"layer": lit(name), "attributes": to_json("attributes")}
        )
        for name, layer in layers.items()
    )
    invalid_df = combined_df.where("fault IS NOT NULL")
    invalid_df = invalid_df.select("layer", "gid", "fault", "attributes", "geometry")
    output_layers = {
        name: layer if whole else layer.usable() for name, layer in layers.items()
    }
    run_concurrently(
        target.spark,
        partial(target.replace, QUARANTINE_TABLE, invalid_df),
        *(partial(layer.store, target, name) for name, layer in output_layers.items()),
    )
    return combined_df


def layers_normalize(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    whole: bool = False,
) -> DataFrame:
    """Write the four layers in EPSG:3857 and quarantine invalid features.

    Jobs that read from `output` skip reprojection and can filter by bounding box. With `whole`,
    invalid rows are kept with a null geometry, so an invalid zone's code still counts as permitted.
    """
    target = get_layer_output_namespace(spark, source, output)
    normalized_df = normalize(project_layers(spark, source), target, strict, whole)
    return normalized_df.withColumn("perimeter", shape_perimeter("shape")).selectExpr(
        "layer",
        "gid",
        _STATUS,
        "kind",
        "if(fault IS NULL, if(kind = 'Point', 0, n_polygons), NULL) AS n_polygons",
        "if(fault IS NULL, n_vertices, NULL) AS n_vertices",
        *BOX,
        "perimeter",
    )


def reproject_any_crs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reproject features from any CRS in `coordinate_systems` to EPSG:3857 and store them.

    Processes the four layers and, if present, `survey_features`, which holds features of all
    layers from other countries. Returns each invalid row with its first validation error, and each
    valid row with its source SRID, vertex count, and projected bounding box and mean vertex.
    """
    inputs = Namespace(spark, source)
    target = get_layer_output_namespace(spark, source, output)
    crs_table = None
    if inputs.holds(REGISTRY_TABLE):
        crs_table = prepare_crs_table(inputs.read(REGISTRY_TABLE), standard=False)
    layers = project_layers(spark, source, crs_table)
    if inputs.holds(SURVEY_TABLE):
        survey = read_table(spark, source, SURVEY_TABLE)
        is_service = col("layer").eqNullSafe("services")
        projection_tasks = (
            partial(
                Projection.of, survey.where(is_service == points), points, crs_table
            )
            for points in (False, True)
        )
        layers[SURVEY_TABLE] = Projection.union(
            *run_concurrently(spark, *projection_tasks)
        )
    return (
        normalize(layers, target)
        .select("*", expand_struct(mean_vertex("shape")))
        .selectExpr(
            "layer AS source",
            "gid",
            _STATUS,
            f"if(fault IS NULL, coalesce(source_srid, {WEB_MERCATOR_SRID}), NULL) AS srid",
            "if(fault IS NULL, n_vertices, NULL) AS n_vertices",
            *BOX,
            "x AS mean_x",
            "y AS mean_y",
        )
    )


def layer_scan(
    spark: SparkSession, source: str, box: Sequence[float] | None = None
) -> DataFrame:
    """List the features of a namespace's four layers as stored.

    For layers written by `layers-normalize`, `box` (xmin, ymin, xmax, ymax) keeps only features
    whose bounding box intersects it, and prunes the row groups outside it.
    """
    columns = ["gid", "town_id", "geometry.kind", "geometry.srid", _N_VERTICES]
    return stack(
        (filter_by_bounding_boxes(table, [box]) if box else table).selectExpr(
            f"{name!r} AS layer", *columns
        )
        for name, table in zip(LAYERS, read_stored_tables(spark, source, *LAYERS))
    )


def label_crs(df: DataFrame, srid: int = WEB_MERCATOR_SRID) -> DataFrame:
    """Assign `srid` to geometries that have no CRS, without transforming their coordinates."""
    resolved_srid = coalesce("geometry.srid", lit(srid))
    return df.withColumn("geometry", col("geometry").withField("srid", resolved_srid))


def default_crs(
    spark: SparkSession, source: str, srid: int = WEB_MERCATOR_SRID
) -> DataFrame:
    """Return each feature's CRS, defaulting to `srid` where it is missing."""

    def apply_default_srid(df: DataFrame, _: str) -> DataFrame:
        df = df.withColumn(
            "assumed", expr("geometry IS NOT NULL AND geometry.srid IS NULL")
        )
        return label_crs(df, srid).selectExpr(
            "gid", "geometry.srid", "assumed", *coords_box("geometry.coords")
        )

    return map_layers(spark, source, apply_default_srid)


def enforce_kind(df: DataFrame, points: bool, strict: bool = True) -> DataFrame:
    """Require Points or MultiPolygons, promoting Polygons; other types raise or become null."""
    target_type, accepted_types = (
        ("Point", ["Point"])
        if points
        else (
            "MultiPolygon",
            ["Polygon", "MultiPolygon"],
        )
    )
    geometry = col("geometry")
    validated_geometry = when(
        geometry["kind"].isin(accepted_types),
        geometry.withField("kind", lit(target_type)),
    )
    if strict:
        message = format_string(
            f"Feature %d is a %s, not a {target_type}", "gid", geometry["kind"]
        )
        validated_geometry = validated_geometry.when(
            array_size(geometry["coords"]) > 0, raise_error(message)
        )
    return df.withColumn("geometry", validated_geometry)


def enforce_geometry_type(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Return each feature's stored geometry type and enforced type (null if its layer rejects it)."""

    def enforce_layer_type(df: DataFrame, layer: str) -> DataFrame:
        df = df.withColumn("stored_kind", col("geometry.kind"))
        return enforce_kind(df, holds_points(layer), strict).select(
            "gid", "stored_kind", "geometry.kind"
        )

    return map_layers(spark, source, enforce_layer_type)


def reproject_layer(spark: SparkSession, source: str) -> DataFrame:
    """Return each valid feature's bounding box in EPSG:3857, along with its source SRID."""

    def project_valid_features(df: DataFrame, layer: str) -> DataFrame:
        valid_df = project(df, holds_points(layer)).where("fault IS NULL")
        return valid_df.selectExpr(
            "gid", "geometry.srid AS source_srid", _N_VERTICES, *BOX
        )

    return map_layers(spark, source, project_valid_features)
