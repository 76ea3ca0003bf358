"""Builds a Spark session tuned for these jobs. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from plotscout.sources.shapefile_source import register_shapefile_source

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The same joins recur within and across jobs, so cache their compiled codegen classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Constraint propagation takes seconds on long spatial predicates and infers no useful filters.
    "spark.sql.constraintPropagation.enabled": "false",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Geometry rows are CPU-intensive for their size, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Most rows need no exact geometry test, so batches can be large. Spark caps their byte size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "30000",
    # Let Python workers reuse memory from NumPy temporaries to avoid repeated mmap calls.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Gets or creates a Spark session; `settings` override the recommended settings."""
    builder = SparkSession.builder.appName("plotscout").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    register_shapefile_source(spark)
    return spark
