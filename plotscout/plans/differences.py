"""Detect changes between consecutive shapefile deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plotscout.operators.frames import attach, stack, summarize
from plotscout.operators.ordering import with_running_aggregates
from plotscout.runtime import materialize
from plotscout.sources.deliveries import TOWN_LAYER_KEY, validate
from plotscout.sources.layers import read_table
from plotscout.sources.namespace import Namespace
from plotscout.sources.shapefiles import ShapefileScan

_CHANGE_TYPES = ("same", "edited", "added", "removed")
# Normalize attributes: ignore field order and width, drop nulls and compare numbers by value.
_NORMALIZED_NUMBER_SQL = (
    "coalesce(string(try_cast(f.value AS DECIMAL(38, 18))), string(double(f.value)))"
)
_NORMALIZED_VALUES_SQL = f"""sort_array(transform(
    filter(map_entries(attributes), f -> f.value IS NOT NULL),
    f -> if(
        fields[f.key] IN ('string', 'boolean', 'date'),
        array(f.key, fields[f.key], f.value),
        array(f.key, 'number', {_NORMALIZED_NUMBER_SQL})
    )
))"""


def _mark_paired(records: DataFrame, match_keys: Sequence[str]) -> DataFrame:
    """Add `paired`: whether a record has a one-to-one match on `match_keys` in the other delivery.

    If one delivery has more records for a key, those with the highest gids remain unmatched.
    """
    keys = ["path", *match_keys]
    pair_counts = summarize(
        records, keys, "least(count_if(is_new), count_if(NOT is_new)) AS pairs"
    )
    ranked = with_running_aggregates(
        records, ["gid"], [*keys, "is_new"], before={"earlier": ("sum", "1")}
    )
    return attach(ranked, pair_counts, keys).selectExpr(
        *records.columns, "coalesce(earlier, 0) < pairs AS paired"
    )


def delivery_diff(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the unchanged, edited, added and removed records for each valid delivery.

    Record numbers are not stable across deliveries, so records are matched by content: identical
    records first, then those with the same geometry, which count as edits. Writes every changed
    record, including both the old and new versions of edited records.
    """
    scan = ShapefileScan.of(read_table(spark, source, "shapefiles"))
    valid = materialize(validate(scan).where("status = 'ok'"))
    previous = {"previous": ("max", "struct(delivered_at, path)")}
    delivery_pairs = with_running_aggregates(
        valid, ["delivered_at", "path"], TOWN_LAYER_KEY, before=previous
    )
    delivery_pairs = delivery_pairs.selectExpr(
        "path", *TOWN_LAYER_KEY, "previous.path AS previous_path"
    )
    delivery_pairs = materialize(delivery_pairs.where("previous_path IS NOT NULL"))

    features = scan.features(
        valid.select("path", "srid", "fields"), rings=True
    ).selectExpr(
        "path AS own_path",
        "gid",
        "attributes",
        "geometry",
        "geometry.srid || sha2(rings, 256) AS shape_key",
        f"sha2(to_json({_NORMALIZED_VALUES_SQL}), 256) AS values_key",
    )
    sides = delivery_pairs.selectExpr(
        "path", "explode(array(path, previous_path)) AS own_path"
    )
    sides = sides.selectExpr("*", "path = own_path AS is_new")
    records = materialize(features.join(sides, "own_path"))

    keyed = records.select("path", "is_new", "gid", "shape_key", "values_key")
    compared = materialize(_mark_paired(keyed, ["shape_key", "values_key"]))
    remaining = _mark_paired(compared.where("NOT paired").drop("paired"), ["shape_key"])
    change = "CASE WHEN paired THEN 'edited' WHEN is_new THEN 'added' ELSE 'removed' END AS change"
    record_key = ["path", "is_new", "gid"]
    changed = remaining.selectExpr(*record_key, change).join(records, record_key)
    stored = Namespace.for_output(spark, output).replace(
        "delivery_changes",
        changed.select(*record_key, "change", "attributes", "geometry"),
    )

    unchanged = compared.where("paired").selectExpr(*record_key, "'same' AS change")
    classified = stack([stored.select(unchanged.columns), unchanged]).where(
        "is_new OR change = 'removed'"
    )
    counts = (f"count_if(change = {kind!r}) AS n_{kind}" for kind in _CHANGE_TYPES)
    totals = summarize(classified, ["path"], *counts)
    return delivery_pairs.join(totals, "path", "left").fillna(0, totals.columns[1:])
