"""Incremental parcel scoring from the land registry change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotscout.operators.changes import PARCEL_FEED, merge_changes
from plotscout.operators.layer import Layer, usable
from plotscout.operators.merging import KeyedTable
from plotscout.operators.regions import RegionalLayer
from plotscout.operators.selection import Selection
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.sources.layers import read_tables
from plotscout.sources.namespace import Namespace
from plotscout.streaming.runner import read_stream, run_stream


def stream_parcel_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
    every: str | None = None,
) -> DataFrame:
    """Maintain a candidate flag and score for the latest geometry of each new or updated parcel.

    The three static layers are prepared and stored by region once, when the stream starts.
    """
    scores_table = KeyedTable(
        Namespace.for_output(spark, output), "parcel_scores", ["gid"]
    )
    static_layers = Selection.of(
        None, *read_tables(spark, source, "zones", "blocks", "services"), rules
    )
    layers_with_radii = [
        (RegionalLayer.of(static_layers.open_zones), 0.0),
        (RegionalLayer.of(static_layers.blocks), rules.catchment_radius),
        (
            RegionalLayer.of(static_layers.services),
            rules.widest("distance_cap", "parcel_radius"),
        ),
    ]

    def score_parcels(upserts_df: DataFrame) -> DataFrame:
        parcels = Layer.of(usable(upserts_df, "gid"))
        nearby_layers = (
            layer.near(parcels, radius) for layer, radius in layers_with_radii
        )
        candidates_df = Selection(parcels, *nearby_layers, rules).candidates()
        return upserts_df.join(candidates_df, "gid", "left").selectExpr(
            "gid", "change_id", "k IS NOT NULL AS is_candidate", "k", "score"
        )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_changes(scores_table, PARCEL_FEED, batch_df, score_parcels)

    changes_df = read_stream(spark, source, PARCEL_FEED.table, PARCEL_FEED.schema)
    run_stream(changes_df, scores_table.store, scores_table.name, merge_batch, every)
    return scores_table.read()
