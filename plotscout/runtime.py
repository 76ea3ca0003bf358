"""Session helpers: the shared scratch directory, reliable checkpoints and concurrent jobs."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FOLDER_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONSTRAINT_PROPAGATION_CONF = "spark.sql.constraintPropagation.enabled"


@cache
def _get_checkpoint_dir(context: SparkContext, configured: str | None) -> str:
    if configured:
        context.setCheckpointDir(configured)
    elif context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="plotscout-"))
    return context.getCheckpointDir()


def get_shared_dir(spark: SparkSession) -> str:
    """Returns this application's directory under `spark.checkpoint.dir`, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    with _FOLDER_LOCK:
        return _get_checkpoint_dir(
            spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
        )


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Returns a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluates a DataFrame into a reliable checkpoint, which survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with(
    rows: DataFrame, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materializes a DataFrame and evaluates SQL aggregates over it in the same pass.

    The metrics are read from the completed query. An `Observation` would wait for a listener
    event, which a busy cluster may drop, and would leave the session unusable for MLlib models.
    """
    observed_df = rows.observe(
        "totals", *(F.expr(f"{expr} AS {name}") for name, expr in totals.items())
    )
    checkpointed_df = materialize(observed_df)
    return checkpointed_df, json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("totals").json()
    )


def scratch_table(
    rows: DataFrame, folder: str | None = None, **options: str
) -> DataFrame:
    """Materializes a DataFrame by writing it to Parquet and reading it back.

    This has more startup overhead than `materialize`, but is faster for large, narrow tables.
    `folder` must not exist yet; `options` are passed to the writer.
    """
    folder = folder or new_temp_path(rows.sparkSession, "table")
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Returns the Hadoop `FileSystem` and `Path` that Spark would use for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Returns the fully qualified path, which resolves to the same location in every task."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yields a unique shared directory for large intermediate tables and deletes it on exit."""
    temp_dir = new_temp_path(spark, "temporary")
    try:
        yield temp_dir
    finally:
        fs, jvm_path = hadoop_path(spark, temp_dir)
        fs.delete(jvm_path, True)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily overrides a session setting and restores it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def with_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enables shuffle file cleanup on query completion instead of at a later garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def without_constraint_propagation(spark: SparkSession) -> AbstractContextManager[None]:
    """Disables constraint propagation; on spatial joins it is slow and infers no useful filters."""
    return session_setting(spark, _CONSTRAINT_PROPAGATION_CONF, "false")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Runs independent Spark jobs concurrently and returns their results in submission order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
