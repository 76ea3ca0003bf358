"""Validate and deduplicate change feeds, and merge them into stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from plotscout.functions.geometry import GEOMETRY_TYPE
from plotscout.operators.merging import KeyedTable
from plotscout.operators.ordering import top_k
from plotscout.runtime import materialize_with
from plotscout.sources.namespace import Namespace


@dataclass(frozen=True)
class ChangeFeed:
    """A layer's change feed. The `removal` op deletes a feature; the rest upsert all `values`."""

    table: str
    ops: tuple[str, ...]
    removal: str
    values: dict[str, str]

    @property
    def schema(self) -> str:
        envelope = "change_id bigint, gid bigint, op string, changed_at timestamp, received_at timestamp"
        return ", ".join(
            [
                envelope,
                *(f"{name} {data_type}" for name, data_type in self.values.items()),
            ]
        )

    @property
    def fault(self) -> str:
        """SQL expression for a change's validation error, or null if it is valid."""
        return (
            "CASE WHEN gid IS NULL THEN 'no_gid' WHEN changed_at IS NULL THEN 'no_time' "
            f"WHEN op IS NULL OR op NOT IN ({', '.join(map(repr, self.ops))}) THEN 'unknown_op' END"
        )

    def valid(self, changes: DataFrame) -> DataFrame:
        return changes.where(f"{self.fault} IS NULL")

    def last(self, changes: DataFrame, *period_cols: str) -> DataFrame:
        """Return each gid's latest valid change by time, then change id, overall or per period."""
        order_by = ["changed_at DESC", "change_id DESC"]
        return top_k(self.valid(changes), 1, order_by, by=["gid", *period_cols]).drop(
            "place"
        )

    def surviving(self, changes: DataFrame) -> DataFrame:
        """Filter out deletes, leaving only upserts."""
        return changes.where(f"op != {self.removal!r}")


PARCEL_FEED = ChangeFeed(
    "parcel_changes",
    ops=("upsert", "delete"),
    removal="delete",
    values={
        "town_id": "bigint",
        "land_use": "string",
        "appraisal": "bigint",
        "geometry": GEOMETRY_TYPE,
    },
)
SERVICE_FEED = ChangeFeed(
    "service_changes",
    ops=("open", "update", "close"),
    removal="close",
    values={"town_id": "bigint", "brand": "string", "geometry": GEOMETRY_TYPE},
)


def quarantine_changes(store: Namespace, feed: ChangeFeed, changes: DataFrame) -> None:
    """Upsert deduplicated invalid changes and their errors into the feed's quarantine table."""
    invalid_df = changes.selectExpr("*", f"{feed.fault} AS fault").where(
        "fault IS NOT NULL"
    )
    quarantine = KeyedTable(store, f"{feed.table}_quarantine", ["change_id"])
    quarantine.upsert(invalid_df.dropDuplicates(["change_id"]))


def merge_changes(
    table: KeyedTable,
    feed: ChangeFeed,
    changes: DataFrame,
    build_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge changes into a stored table with one row per gid, regardless of arrival order.

    A state table tracks the latest change applied to each gid, including deletes, so stale
    late-arriving changes are ignored. It is written last, so an interrupted merge is safe to
    retry.

    Args:
        build_rows: Builds the table's new rows from the upserts.
    """
    state_table = KeyedTable(table.store, f"{table.name}_applied", ["gid"])
    latest_df = feed.last(changes)
    has_state = state_table.exists()
    if has_state:
        applied_df = state_table.read(near=feed.valid(changes))
        applied_df = applied_df.selectExpr(
            "gid", "struct(changed_at, change_id) AS applied"
        )
        latest_df = latest_df.join(applied_df, "gid", "left")
        latest_df = latest_df.where(
            "applied IS NULL OR struct(changed_at, change_id) > applied"
        )
    latest_df, metrics = materialize_with(latest_df.drop("applied"), n="count(*)")
    if metrics["n"] or not has_state:
        table.patch(latest_df, build_rows(feed.surviving(latest_df)))
        state_table.patch(latest_df, latest_df.select("gid", "changed_at", "change_id"))


def get_or_create_layer_table(
    store: Namespace, name: str, layer: DataFrame
) -> KeyedTable:
    """Return the merge target table for a layer, creating it from `layer` if it does not exist."""
    table = KeyedTable(store, name, ["gid"])
    if not table.exists():
        table.patch(layer, layer.withColumn("last_change_id", lit(None).cast("long")))
    return table


def merge_into_layer(table: KeyedTable, feed: ChangeFeed, changes: DataFrame) -> None:
    """Merge changes into a stored layer, preserving columns that are not in the feed."""

    def build_rows(upserts_df: DataFrame) -> DataFrame:
        preserved_df = table.read(near=upserts_df).drop(*feed.values, "last_change_id")
        updates_df = upserts_df.selectExpr(
            "gid", *feed.values, "change_id AS last_change_id"
        )
        return updates_df.join(
            preserved_df.join(updates_df.select("gid"), "gid", "left_semi"),
            "gid",
            "left",
        )

    quarantine_changes(table.store, feed, changes)
    merge_changes(table, feed, changes, build_rows)
