"""Validates and loads deliveries: shapefile sets that towns submit, or resubmit, for their layers.

A deliveries table is a table of shapefile sets with `town_id`, `layer` and `delivered_at` columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from plotscout.operators.ordering import top_k
from plotscout.runtime import run_concurrently, materialize
from plotscout.sources.catalog import declare
from plotscout.sources.folders import temporary_tree
from plotscout.sources.layers import LAYERS
from plotscout.sources.namespace import Namespace
from plotscout.sources.shapefile_format import POINT, POLYGON
from plotscout.sources.shapefiles import (
    ShapefileScan,
    build_attribute_columns,
    infer_field_types,
    stage_shapefile_sets,
)

QUARANTINE_TABLE = "delivery_quarantine"
LOADED_TABLE = "loaded_deliveries"
TOWN_LAYER_KEY = ["town_id", "layer"]

# Fields required for site selection, named as in the source files, with their default types.
REQUIRED_FIELDS = {
    "zones": {"ZONA": "string", "UPERM": "string"},
    "blocks": {"TOTAL_PERS": "bigint"},
}


def validate(scan: ShapefileScan) -> DataFrame:
    """Validates each delivery. `status` is "ok" or the first error, which `detail` describes."""
    required_field_cases = " ".join(
        f"WHEN {layer!r} THEN array({', '.join(map(repr, fields))})"
        for layer, fields in REQUIRED_FIELDS.items()
    )
    missing_fields_expr = f"array_join(array_except(CASE layer {required_field_cases} END, map_keys(fields)), ', ')"
    error_expr = f"""CASE
        WHEN layer NOT IN {LAYERS} THEN ('unknown_layer' AS status, layer AS detail)
        WHEN fault IS NOT NULL THEN fault
        WHEN shape_type != if(layer = 'services', {POINT}, {POLYGON}) THEN
            ('wrong_type' AS status, 'shape type ' || shape_type AS detail)
        WHEN {missing_fields_expr} != '' THEN ('missing_field' AS status, {missing_fields_expr} AS detail)
    END"""
    validated_df = scan.summary().selectExpr("*", f"{error_expr} AS verdict")
    return validated_df.selectExpr(
        "path",
        *TOWN_LAYER_KEY,
        "delivered_at",
        "coalesce(verdict.status, 'ok') AS status",
        "verdict.detail",
        "if(verdict IS NULL, srid, NULL) AS srid",
        "if(verdict IS NULL, n_records, NULL) AS n_records",
        "fields",
    )


def get_latest_valid_deliveries(validated_df: DataFrame) -> DataFrame:
    """Returns the latest valid delivery per town and layer, breaking ties by path descending."""
    valid_deliveries = validated_df.where("status = 'ok'")
    return top_k(
        valid_deliveries, 1, ["delivered_at DESC", "path DESC"], by=TOWN_LAYER_KEY
    ).drop("place")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Returns the invalid deliveries as quarantine table rows."""
    return validated_df.where("status != 'ok'").select(
        "path", *TOWN_LAYER_KEY, "delivered_at", "status", "detail"
    )


def load_layers(
    deliveries: DataFrame, namespace: Namespace, schema: str | None = None
) -> list[DataFrame]:
    """Overwrites the four layer tables with the latest valid deliveries and returns the tables.

    Each has `town_id`, `gid`, a typed column per source field, and `geometry`. Two additional
    tables record the loaded deliveries, including empty ones, and the quarantined deliveries.
    If `schema` is given, the layers are registered under it in the session catalog.
    """
    with temporary_tree(deliveries.sparkSession) as staging_dir:
        staged_deliveries = (
            deliveries
            if "location" in deliveries.columns
            else stage_shapefile_sets(deliveries, staging_dir)
        )
        return _load_layers_from_scan(
            ShapefileScan.of(staged_deliveries), namespace, schema
        )


def _load_layers_from_scan(
    scan: ShapefileScan, namespace: Namespace, schema: str | None
) -> list[DataFrame]:
    validated_df = materialize(validate(scan))
    latest_deliveries = materialize(get_latest_valid_deliveries(validated_df))

    def load_layer(layer: str) -> DataFrame:
        layer_deliveries = latest_deliveries.where(f"layer = {layer!r}")
        field_types = REQUIRED_FIELDS.get(layer, {}) | infer_field_types(
            layer_deliveries
        )
        columns = build_attribute_columns(field_types, ["town_id", "gid", "geometry"])
        features = scan.features(layer_deliveries.select("path", "srid", "town_id"))
        stored_df = namespace.replace(
            layer, features.select("town_id", "gid", *columns, "geometry")
        )
        declare(namespace, layer, schema, stored_df.schema)
        return stored_df

    return run_concurrently(
        namespace.spark,
        *(partial(load_layer, layer) for layer in LAYERS),
        lambda: namespace.replace(QUARANTINE_TABLE, rejected(validated_df)),
        lambda: namespace.replace(
            LOADED_TABLE,
            latest_deliveries.select("path", *TOWN_LAYER_KEY, "delivered_at"),
        ),
    )[: len(LAYERS)]
