"""Newline-delimited GeoJSON output, one Feature per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plotscout.functions.geometry import shape_degrees
from plotscout.sources.namespace import Namespace


def write_geojson(
    namespace: Namespace,
    name: str,
    df: DataFrame,
    properties: Sequence[str],
    partition_column: str,
) -> DataFrame:
    """Overwrite a GeoJSON export of rows with a `shape`, partitioned by `partition_column`.

    Geometries follow RFC 7946: WGS 84 degrees, shells counterclockwise and holes clockwise.
    Returns the features read back from the output files at `namespace.location(name)`.
    """
    ring_expr = "transform(ring, vertex -> array(vertex.x, vertex.y))"
    coords_expr = (
        f"transform(degrees, polygon -> transform(polygon, ring -> {ring_expr}))"
    )
    features_df = (
        df.hint("rebalance", partition_column)
        .withColumn("degrees", shape_degrees("shape"))
        .selectExpr(
            "'Feature' AS type",
            f"struct({', '.join(properties)}) AS properties",
            f"struct('MultiPolygon' AS type, {coords_expr} AS coordinates) AS geometry",
            partition_column,
        )
    )
    return namespace.replace(name, features_df, [partition_column], kind="json")
