"""Readers for the map layers in a namespace."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plotscout.operators.frames import require_columns, require_unique, stack
from plotscout.operators.layer import Layer
from plotscout.operators.selection import RESULT_TABLE, Selection, build_zone_layer
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently
from plotscout.sources.catalog import declare
from plotscout.sources.namespace import Namespace
from plotscout.sources.projected import Projection, drop_bounds

POLYGON_LAYERS = ("parcels", "zones", "blocks")
LAYERS = (*POLYGON_LAYERS, "services")


def holds_points(table: str) -> bool:
    return table not in POLYGON_LAYERS


def get_layer_output_namespace(
    spark: SparkSession, source: str, output: str | None
) -> Namespace:
    """Return the namespace for modified layers, rejecting `source` to avoid shadowing inputs."""
    target = Namespace.for_output(spark, output)
    if output and target.uri() == Namespace(spark, source).uri():
        raise ValueError(
            "Altered layers need a namespace other than that of their inputs"
        )
    return target


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from the `source` namespace, dropping precomputed bounds and packed shapes."""
    return drop_bounds(Namespace(spark, source).read(name))


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the `source` namespace concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, source, name) for name in names)
    )


def read_stored_tables(
    spark: SparkSession, source: str, *names: str
) -> list[DataFrame]:
    """Read multiple tables as stored. Projected tables keep their bounds for reuse in joins."""
    return run_concurrently(
        spark, *(partial(Namespace(spark, source).read, name) for name in names)
    )


def project_tables(
    tables: Mapping[str, DataFrame], crs_df: DataFrame | None = None
) -> dict[str, Projection]:
    """Project tables, keyed by layer name, to planar coordinates concurrently."""
    spark = next(iter(tables.values())).sparkSession
    jobs = (
        partial(Projection.of, df, holds_points(name), crs_df)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *jobs)))


def project_layers(
    spark: SparkSession, source: str, crs_df: DataFrame | None = None
) -> dict[str, Projection]:
    """Apply `project_tables` to the four layers of a namespace."""
    return project_tables(
        dict(zip(LAYERS, read_tables(spark, source, *LAYERS))), crs_df
    )


def map_layers(
    spark: SparkSession,
    source: str,
    transform: Callable[[DataFrame, str], DataFrame],
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Call `transform(df, name)` for each layer and union the results, adding a `layer` column."""

    def process_layer(name: str) -> DataFrame:
        return transform(read_table(spark, source, name), name).selectExpr(
            f"{name!r} AS layer", "*"
        )

    return stack(
        run_concurrently(spark, *(partial(process_layer, name) for name in layers))
    )


def read_layer(
    spark: SparkSession, source: str, name: str, *columns: str, form: str = "shape"
) -> Layer:
    """Read a table's `usable` features, projected, with `gid` and given columns or expressions."""
    df = require_columns(Namespace(spark, source).read(name), name, "gid", "geometry")
    load = partial(
        Layer.from_table, df, "gid", *columns, points=holds_points(name), form=form
    )
    return run_concurrently(
        spark, load, partial(require_unique, ["gid"], **{name: df})
    )[0]


def read_layers(
    spark: SparkSession, source: str, form: str = "shape", **columns: Sequence[str]
) -> list[Layer]:
    """Call `read_layer` concurrently for each `table_name=columns` keyword argument."""
    read = partial(read_layer, spark, source, form=form)
    return run_concurrently(
        spark, *(partial(read, name, *cols) for name, cols in columns.items())
    )


def read_zones(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> Layer:
    """Read the valid zones with their `gid`, `zona` and `permitted` columns."""
    return build_zone_layer(Namespace(spark, source).read("zones"), rules)


def read_selection(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    **options: Sequence[str],
) -> Selection:
    """Build a selection from a namespace's four layers, passing `options` to `Selection.of`."""
    return Selection.of(*read_stored_tables(spark, source, *LAYERS), rules, **options)


def read_zoning(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> Selection:
    """Build a selection without the blocks layer, for steps that precede the population step."""
    parcels, zones, services = read_stored_tables(
        spark, source, "parcels", "zones", "services"
    )
    return Selection.of(parcels, zones, None, services, rules)


def read_candidate_sites(
    spark: SparkSession, source: str, rules: SitingRules, *columns: str
) -> DataFrame:
    """Return each candidate's `gid` and `columns`: `town_id` or any in `Selection.candidates`."""
    parcel_columns = [name for name in columns if name == "town_id"]
    sites_df = read_selection(
        spark, source, rules, parcel_columns=parcel_columns
    ).candidates()
    return sites_df.selectExpr("gid", *columns)


def store_result(
    results: Namespace, selection: Selection, schema: str | None = None
) -> DataFrame:
    """Overwrite and read back the result table, registering it in the catalog `schema` if given."""
    stored_df = results.replace(RESULT_TABLE, selection.result())
    declare(results, RESULT_TABLE, schema, stored_df.schema)
    return stored_df
