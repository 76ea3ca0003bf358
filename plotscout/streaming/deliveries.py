"""Streaming ingestion of shapefile deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plotscout.operators.frames import attach, filter_by_keys, summarize
from plotscout.operators.merging import KeyedTable
from plotscout.runtime import run_concurrently, materialize
from plotscout.sources.deliveries import (
    QUARANTINE_TABLE,
    TOWN_LAYER_KEY,
    get_latest_valid_deliveries,
    rejected,
    validate,
)
from plotscout.sources.namespace import Namespace
from plotscout.sources.shapefiles import (
    ShapefileScan,
    get_attribute,
    stage_shapefile_sets,
)
from plotscout.streaming.runner import read_stream, run_stream

DELIVERY_SCHEMA = (
    "path string, town_id bigint, layer string, delivered_at timestamp, "
    "shp binary, shx binary, dbf binary, prj string, cpg string"
)
DELIVERIES_TABLE = "deliveries"
FEATURES_TABLE = "features"
FILES_FOLDER = "delivered_files"


def _extract_features(scan: ShapefileScan, deliveries_df: DataFrame) -> DataFrame:
    return scan.features(deliveries_df.select("path", "srid", *TOWN_LAYER_KEY)).select(
        *TOWN_LAYER_KEY,
        "gid",
        get_attribute("ZONA").alias("zona"),
        get_attribute("UPERM").alias("uperm"),
        get_attribute("TOTAL_PERS", "bigint").alias("total_pers"),
        "attributes",
        "geometry",
    )


def apply_deliveries(store: Namespace, batch_df: DataFrame) -> None:
    """Record a batch of deliveries and load those that are the latest valid per town and layer.

    Features are partitioned by town and layer, so a delivery overwrites only its own partition.
    The delivery log is written first, so a layer missing from it has no features to replace.
    """
    scan = ShapefileScan.of(
        stage_shapefile_sets(batch_df, f"{store.uri()}/{FILES_FOLDER}")
    )
    validated_df = materialize(validate(scan).drop("fields"))

    def load_deliveries() -> None:
        history_df = validated_df
        keys_df = validated_df.select(TOWN_LAYER_KEY)
        delivery_log = KeyedTable(store, DELIVERIES_TABLE, TOWN_LAYER_KEY)
        existing_df = validated_df.limit(0)
        if delivery_log.exists():
            existing_df = filter_by_keys(delivery_log.read(near=keys_df), keys_df)
            history_df = materialize(
                history_df.unionByName(
                    existing_df.join(validated_df, "path", "left_anti")
                )
            )
        latest_df = validated_df.join(
            get_latest_valid_deliveries(history_df).select("path"), "path", "left_semi"
        )
        known_keys_df = existing_df.selectExpr(
            *TOWN_LAYER_KEY, "true AS known"
        ).distinct()
        large_files_df = (
            scan.ranges.where("first > 0")
            .selectExpr("path", "true AS large")
            .distinct()
        )
        latest_df = materialize(
            attach(latest_df, known_keys_df, TOWN_LAYER_KEY, "left").join(
                large_files_df, "path", "left"
            )
        )
        is_log_missing = store.exists(FEATURES_TABLE) and not delivery_log.exists()
        delivery_log.patch(keys_df, history_df)

        append_condition = (
            "false" if is_log_missing else "(known IS NULL AND large IS NULL)"
        )
        overwrite_df = latest_df.where(f"NOT {append_condition}")
        overwrite_keys = overwrite_df.select(TOWN_LAYER_KEY).collect()
        store.overwrite(
            FEATURES_TABLE,
            _extract_features(scan, overwrite_df),
            TOWN_LAYER_KEY,
            only=overwrite_keys,
        )
        store.add_small_partitions(
            FEATURES_TABLE, _extract_features(scan, latest_df.where(append_condition))
        )

    quarantine = KeyedTable(store, QUARANTINE_TABLE, ["town_id", "path"])
    run_concurrently(
        batch_df.sparkSession,
        load_deliveries,
        partial(quarantine.upsert, rejected(validated_df)),
    )


def stream_layer_deliveries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep each town's layers in sync with their latest valid delivery and return their status."""
    store = Namespace.for_output(spark, output)
    stream_df = read_stream(spark, source, "shapefiles", DELIVERY_SCHEMA)
    run_stream(
        stream_df,
        store,
        FEATURES_TABLE,
        lambda batch_df, _: apply_deliveries(store, batch_df),
        every,
    )

    history_df = store.read(DELIVERIES_TABLE)
    delivery_counts_df = summarize(
        history_df,
        TOWN_LAYER_KEY,
        "count(*) AS n_deliveries",
        "count_if(status != 'ok') AS n_rejected",
    )
    feature_counts_df = summarize(
        store.read(FEATURES_TABLE), TOWN_LAYER_KEY, "count(*) AS n"
    )
    status_df = delivery_counts_df.join(
        get_latest_valid_deliveries(history_df), TOWN_LAYER_KEY, "left"
    ).join(feature_counts_df, TOWN_LAYER_KEY, "left")
    return status_df.selectExpr(
        *delivery_counts_df.columns,
        "path",
        "delivered_at",
        "if(path IS NULL, NULL, coalesce(n, 0)) AS n_features",
    )
