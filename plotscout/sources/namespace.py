"""Namespaces: folders of plain tables, at `<namespace>/table-name=<name>` for any tool to read.

A plain overwrite empties a table before it computes the new rows. So a table is written as one
partition of its namespace, by a dynamic overwrite: Spark writes the rows once, to a hidden folder,
and renames that into place after the last task has succeeded. A run that fails before then leaves
the earlier table as it was. Each table must have one writer at a time.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plotscout.functions.sql import quoted
from plotscout.runtime import (
    run_concurrently,
    new_temp_path,
    hadoop_path,
    path_exists,
    qualify_path,
)
from plotscout.sources.files import FileSystemCache

# Partition column that holds the table name. It cannot collide with a valid dBASE field name.
TABLE = "table-name"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_WRITES = 16


class Namespace:
    """A folder of tables on any file system that Spark can access, created on first write.

    Also reads tables written by other tools as `<name>.parquet` or `<name>`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None) -> Namespace:
        """Return the namespace at `path`, defaulting to a new one in the shared scratch folder."""
        return cls(spark, path or new_temp_path(spark, "results"))

    def child(self, name: str) -> Namespace:
        """Return the nested namespace in subfolder `name`."""
        return Namespace(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the namespace's fully qualified URI, for use on executors."""
        return qualify_path(self.spark, self.path)

    def location(self, name: str, partition: Mapping[str, object] | None = None) -> str:
        """Return the path of a table or partition. Partition values must not need escaping."""
        return _build_partition_path(self.path, {TABLE: name, **(partition or {})})

    def exists(self, name: str) -> bool:
        """Return whether the table exists in this namespace's `table-name=<name>` layout."""
        return path_exists(self.spark, self.location(name))

    def holds(self, name: str) -> bool:
        """Return whether the table exists, including tables written by other tools."""
        return path_exists(self.spark, self._find(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._find(name))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        kind: str = "parquet",
        only: Iterable[Sequence] | None = None,
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Call `overwrite`, then read back and return the full table."""
        self.overwrite(name, rows, partition_by, kind, only, options)
        stored_df = self.spark.read.load(self.location(name), kind, rows.schema)
        return stored_df.select(*map(quoted, rows.columns))

    def overwrite(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        kind: str = "parquet",
        only: Iterable[Sequence] | None = None,
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite a table or a subset of its partitions.

        Args:
            partition_by: Partition columns. Partitions are committed by rename, one at a time.
            kind: Spark file format.
            only: Values of the partitions to overwrite. All rows must belong to these partitions.
            options: DataFrameWriter options.
        """
        if path_exists(self.spark, f"{self.path}/{name}"):
            raise FileExistsError(
                f"{self.path}/{name} is another tool's table of that name"
            )
        if TABLE in map(str.lower, rows.columns):
            raise ValueError(f"No column can be called {TABLE}")
        if self.exists(name) and self.partition_columns(name) != list(partition_by):
            raise ValueError(
                f"Table {name} is partitioned by {self.partition_columns(name)}"
            )

        table_path = self.location(name)
        target_paths = [table_path]
        if only is not None:
            target_paths = [
                self.location(name, dict(zip(partition_by, values))) for values in only
            ]
        existing_files = list_data_files(self.spark, target_paths)
        writer = rows.withColumn(TABLE, lit(name)).write.partitionBy(
            TABLE, *partition_by
        )
        writer.save(
            self.path,
            kind,
            "overwrite",
            partitionOverwriteMode="dynamic",
            **options or {},
        )

        # Dynamic overwrite skips partitions that receive no rows, so empty them explicitly.
        stale_files = existing_files and existing_files & list_data_files(
            self.spark, target_paths
        )
        paths_to_clear = set(map(posixpath.dirname, stale_files))
        if not self.exists(name):
            paths_to_clear = {self.location(name, dict.fromkeys(partition_by))}
        empty_df = rows.drop(*partition_by).limit(0)
        for folders in batched(paths_to_clear, _MAX_CONCURRENT_WRITES):
            writes = (
                partial(empty_df.write.save, folder, kind, "overwrite")
                for folder in folders
            )
            run_concurrently(self.spark, *writes)

    def add_small_partitions(self, name: str, rows: DataFrame) -> None:
        """Add new partitions to a Parquet table. Each must fit in a task's memory.

        For small files, creation and commit overhead dominates Spark's write time. These
        partitions do not exist yet, so each is written directly and atomically as a single file.
        """
        table_uri = qualify_path(self.spark, self.location(name))
        keys = self.partition_columns(name)

        def write_partition(partition: pa.Table) -> pa.Table:
            folder = _build_partition_path(
                table_uri, {key: partition[key][0].as_py() for key in keys}
            )
            buffer = pa.BufferOutputStream()
            pq.write_table(partition.drop_columns(keys), buffer, store_schema=False)
            FileSystemCache().write(f"{folder}/part-00000.parquet", [buffer.getvalue()])
            return pa.table({"n": [len(partition)]})

        rows.groupBy(keys).applyInArrow(write_partition, "n bigint").selectExpr(
            "sum(n)"
        ).collect()

    def partition_columns(self, name: str) -> list[str]:
        """Infer a stored table's partition columns from its directory layout."""
        columns, folder = [], self.location(name)
        while True:
            fs, pattern = hadoop_path(self.spark, f"{folder}/*=*")
            if not (matches := fs.globStatus(pattern)):
                return columns
            folder = matches[0].getPath().toString()
            columns.append(posixpath.basename(folder).partition("=")[0])

    def _find(self, name: str) -> str:
        candidate_paths = (self.location(name), f"{self.path}/{name}.parquet")
        return next(
            filter(partial(path_exists, self.spark), candidate_paths),
            f"{self.path}/{name}",
        )


def _build_partition_path(base_path: str, partition: Mapping[str, object]) -> str:
    segments = (
        f"{key}={_NULL_PARTITION if v is None else v}" for key, v in partition.items()
    )
    return "/".join([base_path, *segments])


def list_data_files(spark: SparkSession, folders: Iterable[str]) -> set[str]:
    """Recursively list the files Spark would read under `folders`, ignoring missing folders."""
    existing_folders = [folder for folder in folders if path_exists(spark, folder)]
    if not existing_folders:
        return set()
    files_df = spark.read.load(existing_folders, "binaryFile", recursiveFileLookup=True)
    return set(map(unquote, files_df.inputFiles()))
