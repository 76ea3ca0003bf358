"""Directory tree utilities: write a DataFrame of files, list files and discover shapefiles."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from plotscout.operators.frames import stack
from plotscout.runtime import (
    hadoop_path,
    materialize,
    materialize_with,
    path_exists,
    qualify_path,
    temporary_folder,
)
from plotscout.sources.files import FileSystemCache
from plotscout.sources.shapefile_sets import BINARY_FILES, TEXT_FILES

_FOLDERS_PER_TASK = 1000
_LISTING_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})


@contextmanager
def temporary_tree(spark: SparkSession) -> Iterator[str]:
    """Yield a `temporary_folder` for many small files, then delete its subfolders in parallel.

    A single recursive delete would remove the files sequentially and leave the executors idle.
    """
    with temporary_folder(spark) as folder:
        root_uri = qualify_path(spark, folder)

        def list_subfolders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                names = [
                    name
                    for name, is_folder in FileSystemCache().entries(root_uri)
                    if is_folder
                ]
                yield pa.record_batch({"name": pa.array(names, pa.string())})

        def delete_subfolders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root_path = FileSystemCache().resolve(root_uri)
            for batch in batches:
                for name in batch["name"].to_pylist():
                    with suppress(
                        FileNotFoundError
                    ):  # May already be deleted on a task retry
                        fs.delete_dir(f"{root_path}/{name}")
                yield batch

        yield folder
        if path_exists(spark, folder):
            subfolders_df = spark.range(0, 1, 1, 1).mapInArrow(
                list_subfolders, "name string"
            )
            repartitioned_df = subfolders_df.repartition(
                spark.sparkContext.defaultParallelism, "name"
            )
            repartitioned_df.mapInArrow(delete_subfolders, subfolders_df.schema).count()


def write_tree(files_df: DataFrame, root: str) -> None:
    """Write each row's `content` to its `path` under `root`, rejecting `..` path traversal."""
    fs, root_path = hadoop_path(files_df.sparkSession, root)
    fs.mkdirs(root_path)
    root = qualify_path(files_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(f"The path {path} leaves its folder")
                fs_cache.write(f"{root}/{path}", [content.as_buffer()])
            yield batch.select(["path"])

    files_df.select("path", "content").mapInArrow(write_files, "path string").count()


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative `path` of every file under `root`, listed breadth-first on executors.

    Spark's built-in file sources skip empty files and names that start with a dot or underscore.
    """
    root = qualify_path(spark, root)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                {"path": f"{folder}/{name}".removeprefix("/"), "is_folder": is_folder}
                for name, is_folder in fs_cache.entries(f"{root}/{folder}")
            ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

    folders_df = spark.range(0, 1, 1, 1).selectExpr("'' AS path")
    n_folders = 1
    file_dfs = []
    while n_folders:
        repartitioned_df = folders_df.repartition(
            n_folders // _FOLDERS_PER_TASK + 1, "path"
        )
        entries_df, metrics = materialize_with(
            repartitioned_df.mapInArrow(list_entries, "path string, is_folder boolean"),
            n="count_if(is_folder)",
        )
        file_dfs.append(entries_df.where("NOT is_folder"))
        folders_df = entries_df.where("is_folder")
        n_folders = metrics["n"]
    return stack(file_dfs).select("path")


def find_shapefile_sets(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per shapefile set under `root`, with the extension removed from `path`."""
    extensions = "|".join(BINARY_FILES + TEXT_FILES)
    components_df = list_files_recursive(spark, root).where(
        rf"path RLIKE r'(?i)\.({extensions})\z'"
    )
    stems_df = components_df.selectExpr(
        "left(path, length(path) - 4) AS path"
    ).distinct()
    location = concat(lit(f"{qualify_path(spark, root)}/"), "path")
    return materialize(stems_df.withColumn("location", location))
