"""Layers that are projected once and stored for downstream jobs.

In a projected table, `geometry` uses planar coordinates and holds its bounds and packed shape in
addition to `kind`, `srid` and `coords`. No top-level columns are added, so attributes may have any
name. Rows are Z-ordered so that each row group covers a small area, which lets bounding box filters
skip row groups using Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from plotscout.functions.crs import WEB_MERCATOR_SRID
from plotscout.functions.geometry import shape_coords
from plotscout.functions.reprojection import uses_any_crs
from plotscout.functions.sql import SHAPE_COLUMNS, number, quoted, vertex_count
from plotscout.operators.layer import SIZE_CLASS, is_projected, project, with_z_order
from plotscout.runtime import materialize_with
from plotscout.settings import ROW_GROUP_BYTES
from plotscout.sources.namespace import Namespace

# Features above this size class are Z-ordered separately to avoid inflating row group bounds.
_WIDE = 12


def filter_by_bounding_boxes(
    df: DataFrame, boxes: Iterable[Sequence[float]]
) -> DataFrame:
    """Keep projected rows whose bounds intersect any of a few (xmin, ymin, xmax, ymax) boxes."""
    if not is_projected(df):
        raise ValueError("Only a layer that is stored in the plane can be read by box")
    predicate = (
        "(geometry.xmax >= {} AND geometry.ymax >= {} AND geometry.xmin <= {} "
        "AND geometry.ymin <= {})"
    )
    return df.where(
        " OR ".join(predicate.format(*map(number, box)) for box in boxes) or "false"
    )


def drop_bounds(df: DataFrame) -> DataFrame:
    """Drop precomputed bounds and packed shapes, which go stale when a job modifies geometries."""
    if not is_projected(df):
        return df
    return df.withColumn("geometry", col("geometry").dropFields(*SHAPE_COLUMNS))


@dataclass(frozen=True)
class Projection:
    """The result of projecting a layer's table to planar coordinates in a single pass.

    `rows` holds each row's `gid`, `source_srid`, `n_polygons`, `n_vertices` and `fault`. Valid rows
    have a `kind` and a projected shape; invalid rows keep their original `geometry`. The source
    columns are nested in the `attributes` struct to avoid name collisions.
    `misfit` is a sample feature with the wrong geometry type or an unknown SRID, if any.
    """

    rows: DataFrame
    columns: Sequence[str]
    misfit: dict | None

    @classmethod
    def of(
        cls, df: DataFrame, points: bool, crs_df: DataFrame | None = None
    ) -> Projection:
        """Project `df`. `crs_df` holds additional CRS definitions from `prepare_crs_table`."""
        if crs_df is not None and not uses_any_crs(df, crs_df):
            crs_df = None  # Unused CRS formulas would bloat the query plan
        attributes = struct(*map(quoted, df.drop("geometry").columns)).alias(
            "attributes"
        )
        projected_df = project(
            df.select("gid", "geometry", attributes), points, crs_df
        ).selectExpr(
            "* EXCEPT (geometry)",
            "geometry.srid AS source_srid",
            "array_size(geometry.coords) AS n_polygons",
            f"{vertex_count('geometry.coords')} AS n_vertices",
            f"if(fault IS NULL, '{'Point' if points else 'MultiPolygon'}', NULL) AS kind",
            "if(fault IS NULL, NULL, geometry) AS geometry",
        )
        invalid_sample_expr = (
            "min(if(fault IN ('wrong_kind', 'unknown_srid'), struct(gid, fault), NULL))"
        )
        materialized_df, metrics = materialize_with(
            projected_df, misfit=invalid_sample_expr
        )
        return cls(materialized_df, df.columns, metrics["misfit"])

    def usable(self) -> Projection:
        return replace(self, rows=self.rows.where("fault IS NULL"))

    def union(self, other: Projection) -> Projection:
        """Union the projections of two subsets of the same table."""
        return Projection(
            self.rows.union(other.rows), self.columns, self.misfit or other.misfit
        )

    def table(self, geometry: Column) -> DataFrame:
        """Return the source columns, with `geometry` computed from the columns of `rows`."""
        attributes = {name: col("attributes")[name] for name in self.columns}
        return self.rows.select(
            *(
                (geometry if c.lower() == "geometry" else attributes[c]).alias(c)
                for c in self.columns
            )
        )

    def bounded(self) -> DataFrame:
        """Return the table with only the geometry fields needed for spatial joins."""
        return self.table(struct("kind", *SHAPE_COLUMNS))

    def store(self, target: Namespace, name: str) -> DataFrame:
        """Overwrite and return the projected table, storing invalid geometries as null."""
        sort_keys = [expr(f"greatest({SIZE_CLASS}, {_WIDE})"), col("curve")]
        sorted_df = (
            with_z_order(self.rows)
            .repartitionByRange(*sort_keys, "gid")
            .sortWithinPartitions(*sort_keys)
        )
        srid = lit(WEB_MERCATOR_SRID).alias("srid")
        coords = shape_coords("shape").alias("coords")
        geometry = when(isnull("fault"), struct("kind", srid, coords, *SHAPE_COLUMNS))
        options = {"parquet.block.size": ROW_GROUP_BYTES.get(target.spark)}
        return target.replace(
            name, replace(self, rows=sorted_df).table(geometry), options=options
        )
