"""Publish the layers and the result table for use in other spatial tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from plotscout.functions.crs import WEB_MERCATOR_SRID
from plotscout.functions.sql import BOX, expand_struct
from plotscout.functions.wkb import multi_polygon_wkb, point_wkb, wkb_box
from plotscout.operators.frames import stack, summarize
from plotscout.operators.selection import RESULT_TABLE, Selection
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently, materialize
from plotscout.sources.catalog import LAYER_SCHEMA, RESULT_SCHEMA, SQL_NAMES
from plotscout.sources.layers import holds_points, project_layers
from plotscout.sources.namespace import Namespace

# Qualified names (`namespace.table`) of the published layers and the result table.
LAYER_NAMES = {layer: f"{LAYER_SCHEMA}.{name}" for layer, name in SQL_NAMES.items()}
RESULT_NAME = f"{RESULT_SCHEMA}.{RESULT_TABLE}"
GEOMETRY_METADATA = {"encoding": "WKB", "crs": f"EPSG:{WEB_MERCATOR_SRID}"}


def spatial_tables_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the four layers and the result table as plain Parquet with WKB geometry.

    Table `a.b` is written to `<output>/a/table-name=b`, with the CRS in its geometry column's
    metadata. Unusable geometries become null. No table is replaced until all five are computed,
    and the result table is written last. Returns one summary row per table and gid.
    """
    layers = project_layers(spark, source)
    root_namespace = Namespace.for_output(spark, output)
    selection = Selection.of(*(layer.bounded() for layer in layers.values()), rules)
    sites = materialize(selection.candidates(shapes=True))
    result = sites.withColumn("geometry", multi_polygon_wkb("shape")).selectExpr(
        "gid",
        "geometry",
        "score AS puntuacion_final",
        "explode(sequence(1, k)) AS copy",
    )

    def publish_table(name: str, rows: DataFrame, *extra_columns: str) -> DataFrame:
        stored = _store(root_namespace, name, rows)
        n_bytes = length("geometry").cast("long").alias("n_bytes")
        bbox = wkb_box("geometry")
        return stored.select(
            lit(name).alias("table_name"),
            "gid",
            n_bytes,
            expand_struct(bbox),
            *extra_columns,
        )

    def publish_layer(name: str) -> DataFrame:
        encode = point_wkb if holds_points(name) else multi_polygon_wkb
        return publish_table(LAYER_NAMES[name], layers[name].table(encode("shape")))

    published = run_concurrently(
        spark, *(partial(publish_layer, name) for name in layers)
    )
    published.append(
        publish_table(RESULT_NAME, result.drop("copy"), "puntuacion_final")
    )
    agg_exprs = (
        f"max({name}) AS {name}" for name in ("n_bytes", *BOX, "puntuacion_final")
    )
    return summarize(
        stack(published), ["table_name", "gid"], "count(*) AS n_rows", *agg_exprs
    )


def _store(top: Namespace, name: str, rows: DataFrame) -> DataFrame:
    namespace, table = name.split(".")
    return top.child(namespace).replace(
        table, rows.withMetadata("geometry", GEOMETRY_METADATA)
    )
