"""Distributed shapefile validation and reading.

The input has one row per shapefile set, with a unique `path` and the `location` of its files
without the extension. Sets stored inline (`shp`, `shx`, `dbf`, `prj`, `cpg`) are first staged as
files. Files are read in record ranges, so a large file is split across tasks. Each range is first
validated and its live (non-deleted) records counted; these counts keep feature IDs stable
regardless of how a file is split.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, struct, try_element_at, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotscout.functions.crs import WEB_MERCATOR_SRID, UNKNOWN_SRID, infer_standard_srid
from plotscout.functions.geometry import COORDS
from plotscout.functions.kernels.shapes import offsets
from plotscout.functions.prj import parse_crs_definitions
from plotscout.functions.reprojection import with_projected_coords
from plotscout.functions.sql import evaluate_once, quoted
from plotscout.operators.frames import attach, summarize
from plotscout.runtime import new_temp_path, materialize, materialize_with, qualify_path
from plotscout.settings import SHAPEFILE_RANGE_BYTES
from plotscout.sources.files import FileSystemCache
from plotscout.sources.shapefile_format import (
    DECODING_ERRORS,
    POINT_TYPES,
    POLYGON_TYPES,
    ShapeRecords,
    parse_cpg_encoding,
    reserve_unique_name,
    get_widest_type,
)
from plotscout.sources.shapefile_sets import (
    BINARY_FILES,
    TEXT_FILES,
    describe_missing_files,
    open_shapefile_set,
    set_contents,
)
from plotscout.sources.shapefile_source import (
    RecordRange,
    build_feature_schema,
    register_shapefile_source,
)

BYTES_PER_TASK, SETS_PER_TASK = 64 << 20, 256

_BATCH_BYTES = 1 << 20
_CRS_NAME_EXPR = """regexp_extract(prj, '"([^"]*)"')"""
_HEADER_COLUMNS = "missing bad_cpg shape_type n_shapes n_rows fields prj srid".split()
_RANGE_VALIDATION_SCHEMA = (
    "path string, location string, first bigint, stop bigint, n_bytes bigint, n_live bigint, "
    "error string, missing string, shape_type int, n_shapes bigint, n_rows bigint, "
    "fields map<string,string>, prj string, srid int, bad_cpg string"
)
_RECORD_SCHEMA = (
    f"gid bigint, attributes map<string,string>, kind string, coords {COORDS.simpleString()}, "
    "n_shells int, n_holes int, rings binary"
)


def stage_shapefile_sets(
    sets_df: DataFrame, staging_dir: str | None = None
) -> DataFrame:
    """Write inline sets to `staging_dir` (default: a new temp directory) and add their `location`.

    File names combine a sanitized path suffix with a hash, which prevents path traversal.
    """
    staging_dir = staging_dir or new_temp_path(sets_df.sparkSession, "shapefiles")
    safe_name_sql = r"regexp_replace(right(path, 40), r'[^\p{L}\p{N} _-]', '_')"
    stem_sql = (
        f"left(sha2(path, 256), 2) || '/' || {safe_name_sql} || '-' || sha2(path, 256)"
    )
    with_location_df = sets_df.withColumn(
        "location", concat(lit(f"{staging_dir}/"), expr(stem_sql))
    )
    output_schema = with_location_df.drop(*BINARY_FILES, *TEXT_FILES).schema

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = FileSystemCache()
        for batch in batches:
            for row in batch.select(
                ["location", *BINARY_FILES, *TEXT_FILES]
            ).to_pylist():
                for extension in (*BINARY_FILES, *TEXT_FILES):
                    if row[extension] is not None:
                        data = (
                            row[extension].encode()
                            if extension in TEXT_FILES
                            else row[extension]
                        )
                        files.write(f"{row['location']}.{extension}", [data])
            yield batch.select(output_schema.names)

    return materialize(with_location_df.mapInArrow(write_files, output_schema))


def _validate_range(parts: dict, first: int, range_bytes: int) -> dict:
    """Validate the record range starting at `first` and return its metadata or error details."""
    if missing := describe_missing_files(parts):
        return {"missing": missing}
    if not parse_cpg_encoding(parts.get("cpg")):
        return {"bad_cpg": parts["cpg"]}
    try:
        shapefile = open_shapefile_set(parts)
        n_records = max(shapefile.n_shapes, shapefile.n_rows, 1)
        _, stop = next(shapefile.ranges(first, n_records, range_bytes))
        n_live = shapefile.check(first, stop)
    except DECODING_ERRORS as error:
        return {"error": str(error)}
    return {
        "stop": stop,
        "n_bytes": (stop - first) * shapefile.record_bytes,
        "n_live": n_live,
        "shape_type": shapefile.shape_type,
        "n_shapes": shapefile.n_shapes,
        "n_rows": shapefile.n_rows,
        "fields": [(field.name, field.sql_type) for field in shapefile.fields],
        "prj": parts.get("prj"),
        "srid": infer_standard_srid(parts.get("prj")),
    }


def _validate_ranges(ranges: DataFrame, tasks: int) -> DataFrame:
    """Validate each record range, identified by `path`, `location` and `first`."""
    range_bytes = SHAPEFILE_RANGE_BYTES.get(ranges.sparkSession)
    schema = StructType.fromDDL(_RANGE_VALIDATION_SCHEMA)

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = FileSystemCache()
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                with set_contents(row["location"], files) as parts:
                    row.update(_validate_range(parts, row["first"], range_bytes))
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return _repartition_ranges(ranges, tasks).mapInArrow(validate_batches, schema)


class _RangeData(NamedTuple):
    """A range's raw shape records, plus the indices, gids and attributes of its live records."""

    shapes: ShapeRecords
    live: np.ndarray
    gids: np.ndarray
    attributes: pa.Array


def _read_range(row: dict, files: FileSystemCache) -> _RangeData:
    with set_contents(row["location"], files) as parts:
        shapefile = open_shapefile_set(parts)
        live_indices, attributes = shapefile.attributes(row["first"], row["stop"])
        shapes = shapefile.shape_records(row["first"], row["stop"])
    return _RangeData(
        shapes,
        live_indices,
        row["first_gid"] + np.arange(len(live_indices)),
        attributes,
    )


def _decode_ranges(
    ranges: Sequence[_RangeData], carried: pa.RecordBatch, rings: bool
) -> pa.RecordBatch:
    """Decode each range's live records and add its passthrough columns from `carried`."""
    shapes, live_indices, gids, attributes = zip(*ranges)
    range_offsets = offsets([len(records.starts) for records in shapes])
    batch_indices = np.concatenate(
        [indices + offset for indices, offset in zip(live_indices, range_offsets)]
    )
    range_indices = np.repeat(np.arange(len(ranges)), list(map(len, live_indices)))
    decoded = ShapeRecords.joined(shapes).shapes(rings)
    return pa.record_batch(
        {name: carried[name].take(range_indices) for name in carried.column_names}
        | {"gid": np.concatenate(gids), "attributes": pa.concat_arrays(attributes)}
        | {name: values.take(batch_indices) for name, values in decoded.items()}
    )


def _decode(
    batches: Iterator[pa.RecordBatch], carried: Sequence[str], rings: bool
) -> Iterator[pa.RecordBatch]:
    """Decode record ranges, combining small files to amortize the high per-batch overhead."""
    files = FileSystemCache()
    for batch in batches:
        ranges, n_bytes = [], 0
        rows = batch.select(["location", "first", "stop", "first_gid"]).to_pylist()
        for n_read, row in enumerate(rows, 1):
            ranges.append(range_data := _read_range(row, files))
            n_bytes += (
                len(range_data.shapes.block)
                + range_data.attributes.get_total_buffer_size()
            )
            if n_bytes >= _BATCH_BYTES or n_read == len(rows):
                yield _decode_ranges(
                    ranges, batch.select(carried)[n_read - len(ranges) : n_read], rings
                )
                ranges, n_bytes = [], 0


def _qualify_location(sets_df: DataFrame) -> Column:
    """Qualify `location` as Spark would, so tasks do not resolve it against their local disk."""
    root, working_dir = (
        qualify_path(sets_df.sparkSession, path).rstrip("/") for path in "/."
    )
    location = col("location")
    prefix = when(location.rlike(r"^\w+:/"), "").when(location.startswith("/"), root)
    return concat(prefix.otherwise(f"{working_dir}/"), location).alias("location")


def _repartition_ranges(ranges: DataFrame, tasks: int) -> DataFrame:
    """Repartition explicitly, since Spark cannot see the size of the files each row references."""
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(max(tasks, parallelism), "path", "first")


@dataclass(frozen=True)
class ShapefileScan:
    """Shapefile sets and the validation results for all their record ranges."""

    sets: DataFrame
    ranges: DataFrame
    tasks: int

    @classmethod
    def of(cls, sets_df: DataFrame) -> ShapefileScan:
        """Validate each set's first range, then use it to plan and validate the remaining ones."""
        sets_df = (
            sets_df if "location" in sets_df.columns else stage_shapefile_sets(sets_df)
        )
        starts_df = sets_df.select(
            "path", _qualify_location(sets_df), expr("0L AS first")
        )
        count_sql = "greatest(n_shapes, n_rows)"
        ranges_df, metrics = materialize_with(
            _validate_ranges(starts_df, sets_df.count() // SETS_PER_TASK),
            n_bytes=f"coalesce(sum(n_bytes * {count_sql} DIV stop), 0)",
            unfinished=f"count_if(stop < {count_sql})",
        )
        tasks = metrics["n_bytes"] // BYTES_PER_TASK
        if metrics["unfinished"]:
            next_starts_sql = f"explode(sequence(stop, {count_sql} - 1, stop)) AS first"
            starts_df = ranges_df.where(f"stop < {count_sql}").selectExpr(
                "path", "location", next_starts_sql
            )
            ranges_df = ranges_df.union(materialize(_validate_ranges(starts_df, tasks)))
        return cls(sets_df, ranges_df, tasks)

    def summary(self, registry: DataFrame | None = None) -> DataFrame:
        """Return each set's input columns, header values, `srid`, `n_records` and `fault`.

        `fault` is a struct of `status` and `detail` if the set is unreadable, and null otherwise.
        The .prj file may name a CRS in the WGS 84 family or in `registry`.
        """
        header_aggs = (f"first({name}, true) AS {name}" for name in _HEADER_COLUMNS)
        summary_df = summarize(
            self.ranges,
            ["path"],
            *header_aggs,
            "min(error) AS error",
            "sum(n_live) AS n_records",
        )
        fault_sql = """CASE
            WHEN missing IS NOT NULL THEN ('missing_file' AS status, missing AS detail)
            WHEN bad_cpg IS NOT NULL THEN ('unknown_encoding' AS status, bad_cpg AS detail)
            WHEN error IS NOT NULL THEN ('corrupt' AS status, error AS detail)
            WHEN n_shapes != n_rows THEN
                ('count_mismatch' AS status, n_shapes || ' shapes, ' || n_rows || ' rows' AS detail)
            WHEN srid IS NULL THEN ('unknown_crs' AS status, crs_name AS detail)
        END"""
        summary_df = summary_df.selectExpr("*", f"{_CRS_NAME_EXPR} AS crs_name")
        if registry is not None:
            srid_lookup_df = registry.selectExpr(
                "name AS crs_name", "int(srid) AS code"
            )
            summary_df = summary_df.join(srid_lookup_df, "crs_name", "left")
            summary_df = summary_df.selectExpr(
                "* EXCEPT (srid, code)", "coalesce(srid, code) AS srid"
            )
        return self.sets.join(
            summary_df.selectExpr("*", f"{fault_sql} AS fault"), "path"
        )

    def described(self, registry: DataFrame | None = None) -> DataFrame:
        """Return `summary` with each CRS parsed from its .prj definition, regardless of its name.

        Adds `projection` and `system`. See `parse_crs_definitions` for how `registry` is used.
        """
        summary_df = materialize(self.summary())
        crs_fault_sql = "if(projection IS NULL, ('unknown_crs' AS status, crs_name AS detail), NULL)"
        return attach(
            summary_df, parse_crs_definitions(summary_df, registry), ["prj"], "left"
        ).withColumn(
            "fault", expr(f"if(fault.status != 'unknown_crs', fault, {crs_fault_sql})")
        )

    def read(self, wanted: DataFrame, schema: StructType | str) -> DataFrame:
        """Read the valid sets listed in `wanted` (`path`, `srid`) through the data source.

        `schema` selects the columns to read; see `shapefile_source`.
        """
        spark = wanted.sparkSession
        ranges_path = qualify_path(spark, new_temp_path(spark, "ranges"))
        ranges_df = self._numbered(wanted.select("path", "srid"))
        ranges_df.select(*RecordRange._fields).write.parquet(ranges_path)
        register_shapefile_source(spark)
        return spark.read.format("shapefile").schema(schema).load(ranges=ranges_path)

    def features(self, wanted: DataFrame, rings: bool = False) -> DataFrame:
        """Return the live records of the valid sets listed in `wanted` (`path`, `srid`).

        Each row has the columns of `wanted`, a zero-based `gid` in file order, `attributes` as a
        string map, `geometry` in the source CRS, `n_shells` and `n_holes`.
        `rings` holds the packed rings in file order if requested, and is null otherwise.
        """
        ranges_df = self._numbered(wanted)
        schema = StructType(
            wanted.schema.fields + StructType.fromDDL(_RECORD_SCHEMA).fields
        )
        records_df = ranges_df.mapInArrow(
            partial(_decode, carried=wanted.columns, rings=rings), schema
        )
        return records_df.selectExpr(
            "* EXCEPT (kind, srid, coords)", "struct(kind, srid, coords) AS geometry"
        )

    def _numbered(self, wanted: DataFrame) -> DataFrame:
        """Return the selected sets' ranges with their starting gids, repartitioned across tasks."""
        first_gid_sql = "sum(n_live) OVER (PARTITION BY path ORDER BY first) - n_live"
        ranges_df = self.ranges.selectExpr(
            "path", "location", "first", "stop", f"{first_gid_sql} AS first_gid"
        )
        return _repartition_ranges(ranges_df.join(wanted, "path"), self.tasks)


def get_attribute(name: str, sql_type: str = "string") -> Column:
    """Return a field of the `attributes` map cast to `sql_type`. Integer casts round half up."""
    raw_value = try_element_at("attributes", lit(name))
    if sql_type == "bigint":
        return raw_value.try_cast("decimal(38,0)").try_cast(sql_type)
    return raw_value.try_cast(sql_type)


def infer_field_types(summary_df: DataFrame) -> dict[str, str]:
    """Infer a common type for each field across the summarized shapefile sets."""
    fields_df = summary_df.selectExpr("explode(fields) AS (name, type)")
    field_rows = summarize(fields_df, ["name"], "collect_set(type) AS types").collect()
    return {name: get_widest_type(types) for name, types in field_rows}


def build_attribute_columns(
    types: Mapping[str, str], reserved_names: Sequence[str]
) -> list[Column]:
    """Build a typed column per field, resolving name collisions with `reserve_unique_name`."""
    used_names = {name.lower() for name in reserved_names}
    return [
        get_attribute(name, types[name]).alias(reserve_unique_name(name, used_names))
        for name in sorted(types)
    ]


def read_shapefile(
    spark: SparkSession,
    path: str,
    default_srid: int | None = None,
    registry: DataFrame | None = None,
) -> DataFrame:
    """Read a shapefile as `gid`, typed attributes and `geometry`; raise ValueError if invalid.

    If the .prj names a CRS in the WGS 84 family or in `registry`, that SRID is used. Any other CRS
    is parsed from the .prj text, and the geometry is reprojected to Web Mercator. `default_srid`
    applies if parsing fails or the .prj is missing. With neither a .prj nor a default, Web Mercator
    is assumed.
    """
    location = path[:-4] if path.lower().endswith(".shp") else path
    sets_df = spark.range(0, 1, 1, 1).select(
        lit(path).alias("path"), lit(location).alias("location")
    )
    scan = ShapefileScan.of(sets_df)
    summary_df = materialize(scan.summary(registry))
    header = summary_df.first()
    status, detail = header.fault or (None, None)
    srid = header.srid if header.prj is not None else default_srid or WEB_MERCATOR_SRID
    crs_df = None
    if status == "unknown_crs":
        parsed_crs_df, metrics = materialize_with(
            parse_crs_definitions(summary_df, registry), n="count(*)"
        )
        srid, crs_df = (
            (UNKNOWN_SRID, parsed_crs_df) if metrics["n"] else (default_srid, None)
        )
    if srid is None or status not in (None, "unknown_crs"):
        raise ValueError(f"Cannot read {path}: {status} ({detail})")
    if header.shape_type not in POINT_TYPES + POLYGON_TYPES:
        raise ValueError(f"Cannot read {path}: it holds neither points nor polygons")
    selected_df = summary_df.selectExpr("path", f"{srid:d} AS srid")
    features_df = scan.read(
        selected_df, build_feature_schema(header.fields, with_path=False)
    )
    if crs_df is None:
        return features_df
    attributes = struct(*map(quoted, features_df.drop("geometry").columns)).alias("own")
    with_crs_df = features_df.select(
        attributes, "geometry", crs_df.select("system").scalar().alias("one")
    )
    with_crs_df = with_crs_df.select(
        "own", "geometry", evaluate_once("system", col("one"))
    )
    return with_projected_coords(with_crs_df, "system").select("own.*", "geometry")
