"""Structured Streaming jobs over the change feed of service openings, updates and closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plotscout.functions.sql import utc_date
from plotscout.operators.changes import (
    SERVICE_FEED,
    get_or_create_layer_table,
    merge_into_layer,
)
from plotscout.operators.frames import stack, summarize
from plotscout.operators.layer import Layer, usable, with_centre
from plotscout.operators.merging import KeyedTable
from plotscout.operators.regions import RegionalLayer
from plotscout.operators.spatial import in_buffer, spatial_join, within
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently, session_setting
from plotscout.sources.layers import (
    get_layer_output_namespace,
    read_selection,
    read_table,
)
from plotscout.sources.namespace import Namespace
from plotscout.streaming.runner import read_stream, run_stream

LATENESS_THRESHOLD_MICROS = 24 * 3600 * 10**6
ROCKSDB_STATE_STORE_CONF = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def _changes(spark: SparkSession, source: str) -> DataFrame:
    return read_stream(spark, source, SERVICE_FEED.table, SERVICE_FEED.schema)


def stream_service_registry(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the change feed into the stored service layer, including late-arriving changes."""
    store = get_layer_output_namespace(spark, source, output)
    table = get_or_create_layer_table(
        store, "services", read_table(spark, source, "services")
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_into_layer(table, SERVICE_FEED, batch_df)

    run_stream(_changes(spark, source), store, table.name, merge_batch, every)
    return with_centre(table.read(), points=True).select(
        "gid", "town_id", "brand", "x", "y", "last_change_id"
    )


def stream_opening_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Write one alert per opening that would close an open zone or exclude a candidate site.

    The alerts table is append-only. Each micro-batch writes its own `batch_id` partition.
    """
    store = Namespace.for_output(spark, output)
    table = "opening_alerts"
    selection = read_selection(spark, source, rules)
    zones, sites = run_concurrently(
        spark,
        lambda: RegionalLayer.of(selection.open_zones.merge_copies().materialized()),
        lambda: RegionalLayer.of(
            selection.candidate_shapes().merge_copies().materialized()
        ),
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        change_cols = ["change_id", "gid", "changed_at"]
        openings_df = SERVICE_FEED.valid(batch_df).where("op = 'open'")
        if store.exists(table):
            id_range = openings_df.selectExpr(
                "min(change_id)", "max(change_id)"
            ).first()
            prior_alerts_df = store.read(table).where(f"batch_id < {batch_id:d}")
            alerted_df = prior_alerts_df.where(col("change_id").between(*id_range))
            openings_df = openings_df.join(alerted_df, "change_id", "left_anti")
        points = Layer.of(usable(openings_df, *change_cols, points=True).distinct())
        closed_zones_df, excluded_sites_df = (
            spatial_join(points, layer.near(points, predicate.radius), predicate)
            for layer, predicate in [
                (zones, in_buffer(rules.zone_radius)),
                (sites, within(rules.parcel_radius)),
            ]
        )
        match_dfs = [
            closed_zones_df.selectExpr(
                *change_cols, "other_copies AS zones", "0L AS sites"
            ),
            excluded_sites_df.selectExpr(
                *change_cols, "0L AS zones", "other_copies AS sites"
            ),
        ]
        alerts_df = summarize(
            stack(match_dfs),
            change_cols,
            "sum(zones) AS n_zones",
            "sum(sites) AS n_sites",
        )
        alerts_df = alerts_df.withColumn("batch_id", lit(batch_id))
        store.replace(table, alerts_df, ["batch_id"], only=[(batch_id,)])

    run_stream(_changes(spark, source), store, table, write_alerts, every)
    return store.read(table).drop("batch_id")


def stream_service_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert running counts of openings, updates and closures per town and week.

    Late rows must always be counted, so there is no watermark and the deduplication state retains
    every change ID. The state is therefore stored off-heap in RocksDB.
    """
    key_cols = ["week_start", "town_id"]
    table = KeyedTable(
        Namespace.for_output(spark, output), "service_activity", key_cols, width=7
    )
    date_expr = utc_date("changed_at")
    changes_df = SERVICE_FEED.valid(_changes(spark, source)).selectExpr(
        "change_id",
        f"date_sub({date_expr}, weekday({date_expr})) AS week_start",
        "town_id",
        "op",
        f"unix_micros(received_at) - unix_micros(changed_at) > {LATENESS_THRESHOLD_MICROS} AS late",
    )
    counts_df = summarize(
        changes_df.dropDuplicates(["change_id"]),
        key_cols,
        "count_if(op = 'open') AS n_opened",
        "count_if(op = 'update') AS n_updated",
        "count_if(op = 'close') AS n_closed",
        "count_if(late) AS n_late",
    )
    with session_setting(spark, *ROCKSDB_STATE_STORE_CONF):
        run_stream(
            counts_df, table.store, table.name, lambda df, _: table.upsert(df), every
        )
    return table.read()
