"""Map sheets of the area around a site, clipped from layers that are projected and stored once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plotscout.functions.sql import BOX, number
from plotscout.operators.ordering import top_k
from plotscout.operators.selection import RANKING_ORDER, Selection
from plotscout.operators.windows import clip_to_windows
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently
from plotscout.sources.layers import (
    LAYERS,
    get_layer_output_namespace,
    project_layers,
    read_stored_tables,
)
from plotscout.sources.namespace import Namespace

SITES_TABLE = "scored_sites"
SHEETS_TABLE = "map_sheets"


def site_map_sheets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
    margin: float = 500.0,
) -> DataFrame:
    """Write the projected layers, score the sites and clip a map sheet for each town's best site.

    Run `cut-map-sheets` on the same `output` to generate more sheets. See that job for a
    description of the result.
    """
    namespace = get_layer_output_namespace(spark, source, output)
    layers = project_layers(spark, source)
    tables = run_concurrently(
        spark, *(partial(layers[name].store, namespace, name) for name in LAYERS)
    )
    sites = Selection.of(*tables, rules, parcel_columns=["town_id"]).candidates()
    namespace.replace(SITES_TABLE, sites.select("gid", "town_id", "score", *BOX))
    return cut_map_sheets(spark, namespace.path, margin=margin)


def cut_map_sheets(
    spark: SparkSession, source: str, windows: str | None = None, margin: float = 500.0
) -> DataFrame:
    """Overwrite the map sheets in the `site-map-sheets` output without reprojecting or rescoring.

    `windows` is the path to a table with columns `site_gid`, `xmin`, `ymin`, `xmax` and `ymax`.
    By default, each window is the bounding box of a town's best site, expanded by `margin`. The
    stored sheets contain each feature clipped to its window, along with its attributes.

    Returns one row per sheet and intersecting feature, with whether the feature is fully
    contained, its clipped area (0 if below 1), and its score if it is a candidate.
    """
    namespace = Namespace(spark, source)
    sites, *tables = read_stored_tables(spark, source, SITES_TABLE, *LAYERS)
    if windows:
        bboxes = spark.read.parquet(windows)
    else:
        padded_bounds = (
            f"{name} + {number(-margin if 'min' in name else margin)} AS {name}"
            for name in BOX
        )
        bboxes = top_k(sites, 1, RANKING_ORDER, by=["town_id"]).selectExpr(
            "gid AS site_gid", *padded_bounds
        )
    features = clip_to_windows(dict(zip(LAYERS, tables)), bboxes, "site_gid")
    scores = sites.selectExpr("'parcels' AS layer", "gid", "score")
    sheets = namespace.replace(
        SHEETS_TABLE, features.join(scores, ["layer", "gid"], "left")
    )
    return sheets.selectExpr(
        "site_gid",
        "layer",
        "gid",
        "is_whole",
        "if(area < 1, 0D, area) AS area",
        "score",
    )
