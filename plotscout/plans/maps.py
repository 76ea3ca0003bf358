"""Jobs that prepare results and layers for maps."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from plotscout.functions.geometry import shape_coords, simplified, uncrossed
from plotscout.functions.sql import (
    CENTRE_X,
    CENTRE_Y,
    number,
    rounded_sort_key,
    vertex_count,
    wkt,
)
from plotscout.operators.frames import attach, summarize
from plotscout.operators.layer import usable
from plotscout.operators.ordering import with_running_aggregates
from plotscout.operators.selection import BEST_SITE
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import materialize
from plotscout.sources.geojson import write_geojson
from plotscout.sources.layers import read_selection, read_candidate_sites, read_table
from plotscout.sources.namespace import Namespace
from plotscout.sources.vector_tiles import (
    tile_column_sql,
    tile_row_sql,
    write_vector_tiles,
)


def result_export_geojson(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Export scored parcels as GeoJSON partitioned by town and summarize each exported feature."""
    sites = read_selection(spark, source, rules, parcel_columns=["town_id"]).candidates(
        shapes=True
    )
    sites = sites.selectExpr(
        "gid",
        "score AS puntuacion_final",
        "shape",
        "coalesce(string(town_id), 'none') AS town",
    )
    target = Namespace.for_output(spark, output)
    features = write_geojson(
        target, "sites_geojson", sites, ["gid", "puntuacion_final"], "town"
    )
    longitudes, latitudes = (
        f"transform(flatten(flatten(geometry.coordinates)), p -> p[{axis}])"
        for axis in (0, 1)
    )
    return features.selectExpr(
        "properties.*",
        "array_size(geometry.coordinates) AS n_polygons",
        f"{vertex_count('geometry.coordinates')} AS n_vertices",
        f"array_min({longitudes}) AS west",
        f"array_min({latitudes}) AS south",
        f"array_max({longitudes}) AS east",
        f"array_max({latitudes}) AS north",
    )


def score_map_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
    min_zoom: int = 8,
    max_zoom: int = 16,
) -> DataFrame:
    """Write a web map tile pyramid with the site count and score statistics for each tile.

    Sites are aggregated once at `max_zoom`, then rolled up to the lower zoom levels.
    """
    tile_x = tile_column_sql(CENTRE_X, str(max_zoom))
    tile_y = tile_row_sql(CENTRE_Y, str(max_zoom))
    max_zoom_tiles = summarize(
        read_candidate_sites(
            spark, source, rules, "score", f"{tile_x} AS x", f"{tile_y} AS y"
        ),
        ["x", "y"],
        "count(*) AS n",
        "sum(score) AS total",
        "max(score) AS top",
        f"{BEST_SITE} AS best",
    )
    tiles = summarize(
        max_zoom_tiles.selectExpr(
            "*", f"explode(sequence({min_zoom:d}, {max_zoom:d})) AS zoom"
        ),
        [
            "zoom",
            *(
                f"shiftright({axis}, {max_zoom:d} - zoom) AS tile_{axis}"
                for axis in "xy"
            ),
        ],
        "sum(n) AS n_sites",
        "sum(total) / sum(n) AS mean_score",
        "max(top) AS max_score",
        "min(best).gid AS best_gid",
    )
    return Namespace.for_output(spark, output).replace("score_tiles", tiles, ["zoom"])


def score_vector_tiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
    min_zoom: int = 13,
    max_zoom: int = 15,
) -> DataFrame:
    """Write scored parcel outlines as vector tiles (`tiles/zoom/x/y.mvt`) and list the files."""
    selection = read_selection(spark, source, rules)
    sites = selection.candidate_shapes("score").spread()
    sites = sites.withColumn("shape", uncrossed("shape"))
    target = Namespace.for_output(spark, output)
    table = "vector_tiles"
    previous_manifest = target.read(table) if target.exists(table) else None
    zoom_levels = range(min_zoom, max_zoom + 1)
    manifest = write_vector_tiles(
        sites, f"{target.uri()}/tiles", zoom_levels, "sites", previous_manifest
    )
    return target.replace(table, manifest)


def score_classes(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    classes: int = 5,
) -> DataFrame:
    """Bin each town's sites into score quantile classes, keeping tied sites in the same class."""
    sites = materialize(
        read_candidate_sites(
            spark,
            source,
            rules,
            "town_id",
            "score",
            f"{rounded_sort_key('score')} AS rank",
        )
    )
    score_counts = summarize(sites, ["town_id", "rank"], "count(*) AS n")
    score_counts = with_running_aggregates(
        score_counts,
        ["rank"],
        ["town_id"],
        before={"n_lower": ("sum", "n")},
        after={"n_higher": ("sum", "n")},
    )
    return attach(
        sites, score_counts.fillna(0, ["n_lower", "n_higher"]), ["town_id", "rank"]
    ).selectExpr(
        "gid",
        "town_id",
        "score",
        "n_lower",
        f"int(1 + {classes:d} * n_lower DIV (n_lower + n + n_higher)) AS score_class",
    )


def approx_score_quantiles(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate score percentiles per town and overall with mergeable sketches (0.1% rank error)."""
    quantiles = ", ".join(number(percent / 100) for percent in percents)
    sites = read_candidate_sites(spark, source, rules, "town_id", "score")
    rollup_df = sites.rollup("town_id").agg(
        expr("if(grouping(town_id) = 1, 'all', 'town') AS scope"),
        expr("count(*) AS n_sites"),
        expr(f"percentile_approx(score, array({quantiles}), 1000) AS scores"),
    )
    explode_expr = f"inline(arrays_zip(array({', '.join(map(str, percents))}), scores)) AS (pct, score)"
    return rollup_df.selectExpr("*", explode_expr).select(
        "scope", "town_id", "pct", "n_sites", "score"
    )


def simplify_zones(
    spark: SparkSession, source: str, tolerance: float = 5.0
) -> DataFrame:
    """Simplify zone outlines, removing as many vertices as `tolerance` allows."""
    zones = usable(
        read_table(spark, source, "zones"),
        "gid",
        f"{vertex_count('geometry.coords')} AS n_vertices",
    )
    rounding_safe_tolerance = lit(tolerance * (1 - 1e-5))
    simplified_df = zones.withColumn(
        "coords", shape_coords(simplified("shape", rounding_safe_tolerance))
    )
    return simplified_df.selectExpr(
        "gid",
        "n_vertices",
        f"{vertex_count('coords')} AS n_kept",
        f"{wkt('coords')} AS wkt",
    )


def population_density_surface(
    spark: SparkSession, source: str, cell_size: float = 250.0, bandwidth: float = 750.0
) -> DataFrame:
    """Estimate residents per million square units on a grid using a quartic kernel."""
    blocks = read_table(spark, source, "blocks").where("total_pers > 0")
    cells = usable(blocks, "total_pers").selectExpr(
        "*", f"{CENTRE_X} AS x", f"{CENTRE_Y} AS y"
    )
    cell_size_sql = number(cell_size)
    bandwidth_sql = number(bandwidth)
    for axis in "xy":
        first_cell, last_cell = (
            f"floor(({axis} {sign} {bandwidth_sql}) / {cell_size_sql})" for sign in "-+"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    dx, dy = (
        f"(((cell_{axis} + 0.5D) * {cell_size_sql} - {axis}) / {bandwidth_sql})"
        for axis in "xy"
    )
    cells = cells.selectExpr("*", f"1 - {dx} * {dx} - {dy} * {dy} AS nearness").where(
        "nearness > 0"
    )
    kernel_peak = number(3 / (math.pi * bandwidth**2) * 1e6)
    density = f"sum(total_pers * {kernel_peak} * nearness * nearness) AS density"
    return summarize(cells, ["cell_x", "cell_y"], density).where("density >= 1")
