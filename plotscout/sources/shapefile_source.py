"""The `shapefile` data source, which partitions its input by record range.

    spark.read.format("shapefile").load("hdfs:///maps")

The path is a .shp file or a directory to search recursively; on a cluster it must include the file
system scheme. Each row has its shapefile's `path`, a zero-based `gid` over non-deleted records, a
typed column per field, and `geometry` in the source CRS. The SRID is 0 if the .prj does not name a
CRS in the WGS 84 family. A custom schema may select any fields, as well as `prj`, `n_shells` and
`n_holes`. Unselected fields are not decoded. A corrupt shapefile fails the read.

Options:
    rangeBytes: Target partition size. Larger shapefiles are split using their index, and smaller
        ones are packed together.
    ranges: A table of `RecordRange` rows to use instead of a path, with one partition per file.
        `ShapefileScan.read` writes one to avoid listing and counting in a single process.
"""

from __future__ import annotations

import datetime
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from plotscout.functions.crs import UNKNOWN_SRID, infer_standard_srid
from plotscout.functions.geometry import COORDS
from plotscout.sources.files import FileSystemCache
from plotscout.sources.shapefile_format import (
    DECODING_ERRORS,
    Shapefile,
    reserve_unique_name,
    get_widest_type,
)
from plotscout.sources.shapefile_sets import open_shapefile_set, set_contents

RANGE_BYTES = 64 << 20

# Estimated cost of opening a small shapefile, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 256 << 10
_BATCH_BYTES = 8 << 20
_GEOMETRY_SCHEMA = (
    StructType()
    .add("kind", StringType())
    .add("srid", IntegerType())
    .add("coords", COORDS)
)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "decimal(38,0)": pa.decimal128(38, 0),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}


class RecordRange(NamedTuple):
    """Records `[first, stop)` of a shapefile. `first_gid` is None if not yet computed."""

    path: str
    location: str
    first: int
    stop: int
    srid: int
    first_gid: int | None = None


def build_feature_schema(
    field_types: Mapping[str, str], with_path: bool = True
) -> StructType:
    """Build the schema for the given field types, adding underscores to resolve name collisions."""
    schema = StructType([StructField("path", StringType())] * with_path).add(
        "gid", LongType()
    )
    used_names = {*schema.names, "geometry"}
    for name, sql_type in sorted(field_types.items()):
        column_name = reserve_unique_name(name, used_names)
        metadata = {"field": name}
        schema.add(
            column_name, from_arrow_type(_ARROW_TYPES[sql_type]), metadata=metadata
        )
    return schema.add("geometry", _GEOMETRY_SCHEMA)


def register_shapefile_source(spark: SparkSession) -> None:
    """Register the data source with a session that was not created by `build_session`."""
    spark.dataSource.register(ShapefileSource)


def start_planners(spark: SparkSession) -> None:
    """Run an empty read to warm up the Python workers that plan this source's reads.

    Startup takes seconds, once per application, and can run concurrently with other work.
    """
    register_shapefile_source(spark)
    spark.read.format("shapefile").schema("gid long").load(paths="[]").collect()


class ShapefileSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> StructType:
        """Merge the schemas of all input shapefiles, widening each field to a common type."""
        files = FileSystemCache()
        field_types = defaultdict(set)
        for path in _iter_shp_files(files, self.options):
            with _open_shapefile(files, path[:-4]) as (shapefile, _):
                for field in shapefile.fields:
                    field_types[field.name].add(field.sql_type)
        return build_feature_schema(
            {name: get_widest_type(types) for name, types in field_types.items()}
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ShapefileReader(schema, self.options)


class _ShapefileReader(DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self.columns, self.options = schema, options

    def partitions(self) -> list[InputPartition]:
        files = FileSystemCache()
        if ranges_path := self.options.get("ranges"):
            file_names = sorted(
                name
                for name, _ in files.entries(ranges_path)
                if name.endswith(".parquet")
            )
            return [InputPartition(f"{ranges_path}/{name}") for name in file_names]
        target_bytes = int(self.options.get("rangeBytes", RANGE_BYTES))
        partition_ranges = [[]]
        remaining_bytes = target_bytes
        for path in _iter_shp_files(files, self.options):
            with _open_shapefile(files, path[:-4]) as (shapefile, prj):
                srid = infer_standard_srid(prj) or UNKNOWN_SRID
                for first, stop in shapefile.ranges(0, shapefile.n_rows, target_bytes):
                    cost_bytes = (
                        stop - first
                    ) * shapefile.record_bytes + _OPEN_COST_BYTES
                    if partition_ranges[-1] and cost_bytes > remaining_bytes:
                        partition_ranges.append([])
                        remaining_bytes = target_bytes
                    partition_ranges[-1].append(
                        RecordRange(path, path[:-4], first, stop, srid)
                    )
                    remaining_bytes -= cost_bytes
        return list(map(InputPartition, partition_ranges))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, ranges = FileSystemCache(), partition.value
        if isinstance(ranges, str):
            with files.open(ranges) as ranges_file:
                ranges = [
                    RecordRange(**row)
                    for row in pq.ParquetFile(ranges_file).read().to_pylist()
                ]
        for record_range in ranges:
            with _open_shapefile(files, record_range.location) as (shapefile, prj):
                gid = record_range.first_gid or 0
                if record_range.first_gid is None and "gid" in self.columns.names:
                    preceding_ranges = shapefile.ranges(
                        0, record_range.first, _BATCH_BYTES
                    )
                    gid = sum(
                        len(shapefile.live_rows(*bounds)[0])
                        for bounds in preceding_ranges
                    )
                for first, stop in shapefile.ranges(
                    record_range.first, record_range.stop, _BATCH_BYTES
                ):
                    batch_range = record_range._replace(
                        first=first, stop=stop, first_gid=gid
                    )
                    yield (batch := self._decode(shapefile, prj, batch_range))
                    gid += len(batch)

    def _decode(
        self, shapefile: Shapefile, prj: str | None, batch_range: RecordRange
    ) -> pa.RecordBatch:
        live_indices, records = shapefile.live_rows(batch_range.first, batch_range.stop)
        n_rows = len(live_indices)
        schema = to_arrow_schema(self.columns)
        builtin_columns = {
            "path": pa.repeat(batch_range.path, n_rows),
            "gid": pa.array(batch_range.first_gid + np.arange(n_rows)),
        }
        if "prj" in schema.names:
            builtin_columns["prj"] = pa.repeat(prj, n_rows)
        if {"geometry", "n_shells", "n_holes"} & set(schema.names):
            shapes = {
                k: v.take(live_indices)
                for k, v in shapefile.shapes(
                    batch_range.first, batch_range.stop
                ).items()
            }
            geometry = (
                shapes["kind"],
                pa.repeat(batch_range.srid, n_rows),
                shapes["coords"],
            )
            builtin_columns["geometry"] = pa.StructArray.from_arrays(
                geometry, _GEOMETRY_SCHEMA.names
            )
            builtin_columns |= {name: shapes[name] for name in ("n_shells", "n_holes")}
        fields = {field.name: field for field in shapefile.fields}

        def decode_column(column: StructField, arrow_type: pa.DataType) -> pa.Array:
            if "field" not in column.metadata and column.name in builtin_columns:
                return builtin_columns[column.name].cast(arrow_type)
            if field := fields.get(column.metadata.get("field", column.name)):
                return _cast_values(
                    field.values(records, shapefile.encoding), arrow_type
                )
            return pa.nulls(n_rows, arrow_type)

        return pa.record_batch(
            list(map(decode_column, self.columns, schema.types)), schema=schema
        )


def _iter_shp_files(
    files: FileSystemCache, options: Mapping[str, str]
) -> Iterator[str]:
    if "path" not in options and "paths" not in options:
        raise ValueError("Give the path of a .shp file or of a folder")
    pending = (
        json.loads(options["paths"])[::-1] if "paths" in options else [options["path"]]
    )
    while pending:
        if not files.is_folder(path := pending.pop()):
            yield path if path.lower().endswith(".shp") else f"{path}.shp"
            continue
        for name, is_folder in sorted(files.entries(path), reverse=True):
            if is_folder or name.lower().endswith(".shp"):
                pending.append(f"{path.rstrip('/')}/{name}")


@contextmanager
def _open_shapefile(
    files: FileSystemCache, location: str
) -> Iterator[tuple[Shapefile, str | None]]:
    """Yield an open shapefile and its .prj text, re-raising decoding errors with its location."""
    try:
        with set_contents(location, files) as parts:
            shapefile = open_shapefile_set(parts)
            if shapefile.n_shapes != shapefile.n_rows:
                raise ValueError(
                    f"{shapefile.n_shapes} shapes, {shapefile.n_rows} rows"
                )
            yield shapefile, parts.get("prj")
    except DECODING_ERRORS as error:
        raise ValueError(f"Cannot read {location}: {error}") from error


def _cast_values(values: list[str | None], arrow_type: pa.DataType) -> pa.Array:
    """Cast strings to `arrow_type`, with null for failed casts. Integer casts round half up."""

    def parse_value(text: str) -> object:
        if pa.types.is_floating(arrow_type):
            return float(text)
        if pa.types.is_boolean(arrow_type):
            return {"true": True, "false": False}[text]
        if pa.types.is_date(arrow_type):
            return datetime.date.fromisoformat(text)
        rounded = Decimal(text).to_integral_value(ROUND_HALF_UP)
        limit = (
            10**arrow_type.precision
            if pa.types.is_decimal(arrow_type)
            else 2 ** (arrow_type.bit_width - 1)
        )
        return int(rounded) if -limit < rounded < limit else None

    def try_parse_value(text: str) -> object:
        try:
            return parse_value(text)
        except (ValueError, KeyError, ArithmeticError):
            return None

    if pa.types.is_string(arrow_type):
        return pa.array(values, arrow_type)
    if arrow_type not in _ARROW_TYPES.values() and not pa.types.is_signed_integer(
        arrow_type
    ):
        raise TypeError(
            f"A field can be read as {', '.join(_ARROW_TYPES)} or int, not as {arrow_type}"
        )
    parsed_values = {text: try_parse_value(text) for text in set(values) - {None}}
    return pa.array(map(parsed_values.get, values), arrow_type)
