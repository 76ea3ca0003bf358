"""Helpers for running streaming queries that update tables in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plotscout.sources.namespace import Namespace

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 << 30


def read_stream(
    spark: SparkSession, source: str, table_name: str, schema: str
) -> DataFrame:
    """Read a Parquet table, either a single file or a growing directory, as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(f"{source}/{{{table_name},{table_name}.parquet}}")


def run_stream(
    stream_df: DataFrame,
    store: Namespace,
    table_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> None:
    """Call `process_batch` with each micro-batch and its ID, resuming from the table's checkpoint.

    Interrupted batches are replayed, so `process_batch` must be idempotent. By default, the call
    returns once all available input is processed. With a `trigger_interval` such as "1 minute",
    it polls for new input until the query is stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.path}/_streams/{table_name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    if not store.exists(table_name):  # No input has arrived yet, so create empty tables
        process_batch(store.spark.createDataFrame([], stream_df.schema), 0)
