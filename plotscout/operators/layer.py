"""Layers of valid, projected features, with the statistics used for join planning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from plotscout.functions.edges import build_edges
from plotscout.functions.geometry import to_web_mercator
from plotscout.functions.reprojection import with_projected_vertices
from plotscout.functions.sql import (
    BOUNDS,
    BOX,
    CENTRE_X,
    CENTRE_Y,
    SHAPE_COLUMNS,
    evaluate_once,
    expand_struct,
)
from plotscout.operators.frames import aggregate_by_key, summarize
from plotscout.runtime import materialize_with

# A feature of size class k fits in a square of side 2^k. The full Web Mercator extent is class 26.
SIZE_CLASSES = range(4, 28)
SIZE_CLASS = "int(least(ceil(log2(greatest(xmax - xmin, ymax - ymin, 16))), 27))"

# Projected coordinates are within 2^25 of the origin, so they fit in 31 bits at 1/32 resolution.
_HALF_PLANE, _CURVE_STEPS = 1 << 25, 32
_MIN_ROWS_PER_TASK = 2_000
_TARGET_ROWS_PER_TASK = 200_000


def project(
    rows: DataFrame, points: bool = False, crs_table: DataFrame | None = None
) -> DataFrame:
    """Project the stored `geometry` to Web Mercator, adding `fault`, the bounds and `shape`.

    Existing columns with those names are replaced; `Projection` preserves them. If `crs_table`
    (from `prepare_crs_table`) is given, it is joined to look up each geometry's CRS.
    """
    rows = rows.drop("fault", *SHAPE_COLUMNS)
    if crs_table is None:
        return rows.select("*", expand_struct(to_web_mercator("geometry", points)))
    projected_df = with_projected_vertices(rows, crs_table, "_placed")
    return projected_df.select(
        "*", expand_struct(to_web_mercator("geometry", points, "_placed"))
    ).drop("_placed")


def is_projected(rows: DataFrame) -> bool:
    """Return whether `geometry` is projected and includes its bounds; see `sources.projected`."""
    dtypes = [
        field.dataType for field in rows.schema if field.name.lower() == "geometry"
    ]
    return any(
        isinstance(dtype, StructType) and {*SHAPE_COLUMNS} <= {*dtype.names}
        for dtype in dtypes
    )


def usable(
    rows: DataFrame, *columns: str, points: bool = False, form: str = "shape"
) -> DataFrame:
    """Select `columns` and the projected geometry from rows with a valid geometry.

    Other columns are ignored, so their names cannot conflict. Stored bounds are used as is.
    Polygons are returned as a packed `shape`. With `form="edges"` they can only be joined with
    points, but the join runs entirely in the JVM.
    """
    if is_projected(rows):
        shape_expr = (
            "geometry.shape"
            if form == "shape"
            else f"{build_edges('geometry.coords')} AS edges"
        )
        valid_df = rows.where(
            f"geometry.kind = '{'Point' if points else 'MultiPolygon'}'"
        )
        valid_df = valid_df.selectExpr(
            *columns, *(f"geometry.{name}" for name in BOUNDS), shape_expr
        )
    else:
        projected_cols = expand_struct(to_web_mercator("geometry", points, form=form))
        valid_df = rows.selectExpr(*columns, "geometry").select("*", projected_cols)
        valid_df = valid_df.where("fault IS NULL").drop("geometry", "fault")
    return valid_df.drop("r_in", "r_out", form) if points else valid_df


def with_centre(rows: DataFrame, points: bool = False) -> DataFrame:
    """Set `x` and `y` to the projected bounding box centre, or null for an invalid geometry."""
    centre = {"x": expr(CENTRE_X), "y": expr(CENTRE_Y)}
    return project(rows, points).withColumns(centre).drop("fault", *SHAPE_COLUMNS)


def with_z_order(rows: DataFrame) -> DataFrame:
    """Add `curve`, the Z-order (Morton) index of each bounding box centre."""
    x, y = (
        f"bigint(({v} + {_HALF_PLANE}) * {_CURVE_STEPS})" for v in (CENTRE_X, CENTRE_Y)
    )
    rows = rows.selectExpr("*", f"{x} AS _x", f"{y} AS _y")
    for shift in (16, 8, 4, 2, 1):
        mask = sum(((1 << shift) - 1) << start for start in range(0, 64, 2 * shift))
        spread_bits = (
            f"({v} | shiftleft({v}, {shift})) & {mask}L AS {v}" for v in ("_x", "_y")
        )
        rows = rows.selectExpr("* EXCEPT (_x, _y)", *spread_bits)
    return rows.selectExpr("* EXCEPT (_x, _y)", "_x | shiftleft(_y, 1) AS curve")


def row_bytes(schema: StructType) -> str:
    """Return SQL that estimates a row's in-memory size in bytes."""
    sizes = [str(8 * len(schema) + 8)]
    for field in schema:
        if isinstance(field.dataType, (BinaryType, StringType)):
            sizes.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif field.name == "edges":
            sizes.append("16 + 9L * size(edges)")
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(f"8 * coalesce(octet_length(string(`{field.name}`)), 0)")
    return " + ".join(sizes)


@dataclass(frozen=True)
class Layer:
    """Features with a bounding box and, except for points, bounding circles and `shape` or `edges`.

    The statistics are upper bounds computed from the data. They remain valid for any subset
    of the features, so a layer can be filtered and annotated without recomputing them.
    """

    rows: DataFrame
    count: int
    bytes_by_size: Mapping[int, int]
    largest_shape: int
    width: int
    stored: bool = True
    dealt: bool = False

    @classmethod
    def from_table(
        cls, table: DataFrame, *columns: str, points: bool = False, form: str = "shape"
    ) -> Layer:
        """Build a layer of a table's `usable` features, reading pre-projected shapes in place."""
        rows = usable(table, *columns, points=points, form=form)
        return cls.of(rows, copy=not is_projected(table) or form != "shape")

    @classmethod
    def of(cls, rows: DataFrame, copy: bool = True) -> Layer:
        """Compute layer statistics and, if `copy` is set, materialize the rows in the same pass."""
        schema = rows.schema
        sized_df = rows.selectExpr(
            "*", f"{SIZE_CLASS} AS _size", f"{row_bytes(schema)} AS _bytes"
        )
        size_aggs = ", ".join(
            f"sum(if(_size = {size}, _bytes, 0))" for size in SIZE_CLASSES
        )
        max_shape_bytes = (
            f"max({'octet_length(shape)' if 'shape' in schema.names else 0})"
        )
        aggregates = {
            "n": "count(*)",
            "by_size": f"array({size_aggs})",
            "largest": max_shape_bytes,
        }
        if copy:
            sized_df, stats = materialize_with(sized_df, **aggregates)
        else:
            stats = dict(
                zip(aggregates, sized_df.selectExpr(*aggregates.values()).first())
            )
        histogram = {size: n for size, n in zip(SIZE_CLASSES, stats["by_size"]) if n}
        rows = sized_df.drop("_size", "_bytes")
        return cls(rows, stats["n"], histogram, stats["largest"] or 0, len(schema))

    @property
    def points(self) -> bool:
        return "r_out" not in self.rows.columns

    @property
    def geometry(self) -> tuple[str, ...]:
        """Names of the columns that hold a feature's geometry."""
        return tuple(
            name for name in (*SHAPE_COLUMNS, "edges") if name in self.rows.columns
        )

    @property
    def n_bytes(self) -> int:
        return sum(self.bytes_by_size.values())

    @property
    def typical_size(self) -> float:
        """Side length of the median size class, weighted by bytes."""
        remaining = self.n_bytes / 2
        for size, n_bytes in sorted(self.bytes_by_size.items()):
            remaining -= n_bytes
            if remaining <= 0:
                return 2.0**size
        return 2.0 ** SIZE_CLASSES[0]

    def with_rows(self, rows: DataFrame) -> Layer:
        """Return a layer with new rows and the same statistics.

        `rows` must be a subset of these features, each at most once, and may add numeric columns.
        """
        return replace(self, rows=rows, stored=False, dealt=False)

    def where(self, condition: str) -> Layer:
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: str) -> Layer:
        """Select the given columns and the geometry."""
        return replace(self, rows=self.rows.selectExpr(*columns, *self.geometry))

    def with_column(self, name: str, value: Column) -> Layer:
        """Add an expensive column, computed on all cores. Use only on the left side of a join."""
        rows = self.spread().select("*", evaluate_once(name, value))
        return replace(self.with_rows(rows), dealt=True)

    def centres(self, *columns: str) -> Layer:
        """Return a point layer of bounding box centres, with the given columns."""
        box_exprs = [
            f"{value} AS {name}" for value, name in zip((CENTRE_X, CENTRE_Y) * 2, BOX)
        ]
        histogram = {SIZE_CLASSES[0]: self.n_bytes}
        return replace(
            self,
            rows=self.rows.selectExpr(*columns, *box_exprs),
            bytes_by_size=histogram,
        )

    def merge_copies(self, *aggregates: str, by: Sequence[str] = ()) -> Layer:
        """Deduplicate on geometry and `by`, adding a `copies` count and the given SQL aggregates.

        Joining the deduplicated layer keeps the cost linear however often a shape is repeated.
        """
        keys = [*by, *self.geometry]
        return self.with_rows(
            summarize(self.rows, keys, "count(*) AS copies", *aggregates)
        )

    def materialized(self) -> Layer:
        """Materialize this layer if needed, so that it is cheap to read more than once."""
        return self if self.stored else Layer.of(self.rows)

    def _tasks(self) -> int | None:
        """Return the partition count for a small layer, or None for a large one.

        Spark sizes partitions by bytes, which would leave cores idle on a small layer.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        if self.count > cores * _TARGET_ROWS_PER_TASK:
            return None
        return min(cores, self.count // _MIN_ROWS_PER_TASK + 1)

    def spread(self) -> DataFrame:
        """Return the rows, repartitioned if the layer is too small to use the whole cluster."""
        num_partitions = self._tasks()
        if self.dealt or num_partitions in (None, 1):
            return self.rows
        return self.rows.repartition(
            num_partitions, *(["gid"] if "gid" in self.rows.columns else BOX[:2])
        )

    def regroup(
        self, pairs: DataFrame, *aggregates: str, key: Sequence[str] = ("gid",)
    ) -> Layer:
        """Group joined pairs (a few per feature) into one row per feature, adding SQL aggregates."""
        num_partitions = self._tasks()
        pairs = pairs.repartition(num_partitions, "gid") if num_partitions else pairs
        rows = aggregate_by_key(pairs, key, self.rows.columns, *aggregates)
        return replace(self.with_rows(rows), dealt=num_partitions is not None)
