"""Jobs that ingest delivered shapefiles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from plotscout.functions.crs import EARTH_RADIUS, REGISTRY_TABLE
from plotscout.functions.geometry import GEOMETRY_TYPE, to_geometry
from plotscout.functions.reprojection import prepare_crs_table, with_projected_coords
from plotscout.functions.sql import CENTRE_X, CENTRE_Y, coords_box, number, vertex_count
from plotscout.operators.frames import stack, summarize, with_optional_columns
from plotscout.operators.ordering import with_running_aggregates
from plotscout.operators.selection import RANKING_ORDER, Selection
from plotscout.plans.normalize import normalize
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import (
    run_concurrently,
    materialize,
    without_constraint_propagation,
)
from plotscout.sources.catalog import LAYER_SCHEMA, RESULT_SCHEMA, declare
from plotscout.sources.deliveries import (
    LOADED_TABLE,
    QUARANTINE_TABLE,
    get_latest_valid_deliveries,
    load_layers,
    rejected,
    validate,
)
from plotscout.sources.folders import find_shapefile_sets, temporary_tree, write_tree
from plotscout.sources.layers import (
    LAYERS,
    project_tables,
    read_selection,
    read_stored_tables,
    read_table,
    store_result,
)
from plotscout.sources.namespace import Namespace
from plotscout.sources.shapefile_format import FIELD_TYPES, reserve_unique_name
from plotscout.sources.shapefile_source import start_planners
from plotscout.sources.shapefiles import ShapefileScan, read_shapefile

# Attribute fields returned by a scan, named exactly as in the source files.
_SCANNED_FIELDS = {
    "DESTINO": "string",
    "AVALUO": "bigint",
    "EXENTO": "boolean",
    "NOMBRE": "string",
    "APERTURA": "date",
}


def _round_to_integer_sql(column: str) -> str:
    """Return SQL that rounds a column to an integer using half-up rounding."""
    return f"try_cast(try_cast(`{column}` AS DECIMAL(38, 0)) AS BIGINT)"


def _read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "shapefiles")


def _read_valid_features(spark: SparkSession, source: str, **columns: str) -> DataFrame:
    def validate_deliveries() -> tuple[ShapefileScan, DataFrame]:
        scan = ShapefileScan.of(_read_deliveries(spark, source))
        return scan, materialize(
            validate(scan).where("status = 'ok'").select("path", "srid")
        )

    (scan, valid_df), _ = run_concurrently(
        spark, validate_deliveries, partial(start_planners, spark)
    )
    column_types = {
        "path": "string",
        "gid": "bigint",
        "geometry": GEOMETRY_TYPE,
    } | columns
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return scan.read(valid_df, schema)


def delivery_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate deliveries, quarantine the invalid ones and flag each town's current layers."""
    validated_df = materialize(
        validate(ShapefileScan.of(_read_deliveries(spark, source)))
    )
    Namespace.for_output(spark, output).replace(
        QUARANTINE_TABLE, rejected(validated_df)
    )
    latest_df = get_latest_valid_deliveries(validated_df).selectExpr(
        "path", "true AS chosen"
    )
    return validated_df.join(latest_df, "path", "left").selectExpr(
        "path",
        "town_id",
        "layer",
        "status",
        "srid",
        "n_records",
        "chosen IS NOT NULL AS is_current",
    )


def shapefile_scan(spark: SparkSession, source: str) -> DataFrame:
    """List non-deleted records of valid deliveries, superseded or not, in their source CRS."""
    features = _read_valid_features(
        spark, source, n_shells="int", n_holes="int", **_SCANNED_FIELDS
    )
    field_exprs = (f"{name} AS {name.lower()}" for name in _SCANNED_FIELDS)
    geometry_exprs = [
        "geometry.kind",
        "n_shells",
        "n_holes",
        *coords_box("geometry.coords"),
    ]
    return features.selectExpr("path", "gid", *geometry_exprs, *field_exprs)


def assign_gid(spark: SparkSession, source: str) -> DataFrame:
    """Return the assigned gid and first vertex of each non-deleted record in valid deliveries."""
    first_vertex = "get(flatten(flatten(geometry.coords)), 0)"
    return _read_valid_features(spark, source).selectExpr(
        "path", "gid", f"{first_vertex}.x AS x", f"{first_vertex}.y AS y"
    )


def layer_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schema: str = LAYER_SCHEMA,
) -> DataFrame:
    """Load each town's current shapefiles into the four layer tables and list the loaded rows.

    Tables are registered in `schema` as `predios`, `prc`, `manzanas_censales` and `servicios`.
    """
    tables = load_layers(
        _read_deliveries(spark, source), Namespace.for_output(spark, output), schema
    )
    extra_columns = {
        "zones": ["string(ZONA) AS zona", "string(UPERM) AS uperm"],
        "blocks": [f"{_round_to_integer_sql('TOTAL_PERS')} AS total_pers"],
    }
    return stack(
        table.selectExpr(
            "town_id",
            f"{layer!r} AS layer",
            "gid",
            "geometry.srid",
            f"coalesce({vertex_count('geometry.coords')}, 0) AS n_vertices",
            *extra_columns.get(layer, []),
        )
        for layer, table in zip(LAYERS, tables)
    )


def _build_town_selection(inputs: Namespace, rules: SitingRules) -> Selection:
    """Build a per-town selection from loaded layers, excluding towns with a missing layer."""
    tables = read_stored_tables(inputs.spark, inputs.path, *LAYERS, LOADED_TABLE)
    parcels, zones, blocks, services, loaded_df = tables
    complete_towns = summarize(loaded_df, ["town_id"], "count(*) AS n").where(
        f"n = {len(LAYERS)}"
    )
    zones = zones.join(complete_towns, "town_id", "left_semi")
    population_column = rules.population_column
    blocks = blocks.withColumn(
        population_column, expr(_round_to_integer_sql(population_column))
    )
    return Selection.of(parcels, zones, blocks, services, rules, scope=["town_id"])


def select_sites_from_deliveries(
    deliveries: DataFrame,
    inputs: Namespace,
    results: Namespace,
    rules: SitingRules = DEFAULT_RULES,
    schema: str | None = None,
    results_schema: str | None = None,
) -> DataFrame:
    """Run the full multi-town pipeline: load the layers, then score each town independently.

    Towns without a valid delivery for every layer are excluded. Returns the stored result.
    """
    load_layers(deliveries, inputs, schema)
    with without_constraint_propagation(inputs.spark):
        return store_result(
            results, _build_town_selection(inputs, rules), results_schema
        )


def from_files(
    spark: SparkSession,
    parcels: str,
    zones: str,
    blocks: str,
    services: str,
    layers: str,
    output: str,
    rules: SitingRules = DEFAULT_RULES,
    default_srid: int | None = None,
    registry: str | None = None,
    schema: str = LAYER_SCHEMA,
    results_schema: str = RESULT_SCHEMA,
) -> DataFrame:
    """Run the full pipeline for one town, given the paths of its four .shp files.

    Writes the projected layers to the `layers` namespace and the result to `output`, and returns
    the result. An invalid file or wrong geometry type fails the run before any table is modified.
    Each file's CRS is read from its .prj; `registry` is the path to a table of additional CRS
    definitions and their datum shifts. Tables are registered in `schema` and `results_schema`.
    """
    paths = (parcels, zones, blocks, services)
    inputs = Namespace(spark, layers)
    registry_df = spark.read.parquet(registry) if registry else None
    layer_dfs = run_concurrently(
        spark,
        *(
            partial(read_shapefile, spark, path, default_srid, registry_df)
            for path in paths
        ),
    )
    crs_table = prepare_crs_table(registry_df, standard=False) if registry_df else None
    projected_layers = project_tables(dict(zip(LAYERS, layer_dfs)), crs_table)
    normalize(projected_layers, inputs, strict=True, whole=True)
    for layer in LAYERS:
        declare(inputs, layer, schema)
    selection = read_selection(spark, layers, rules)
    return store_result(Namespace(spark, output), selection, results_schema)


def site_selection_from_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    layers: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
    schema: str = LAYER_SCHEMA,
    results_schema: str = RESULT_SCHEMA,
) -> DataFrame:
    """Run the full pipeline on the deliveries, writing to the `layers` and `output` namespaces.

    The layers are registered in `schema` and the result in `results_schema`.
    """
    inputs = Namespace.for_output(spark, layers)
    results = Namespace.for_output(spark, output)
    result_df = select_sites_from_deliveries(
        _read_deliveries(spark, source), inputs, results, rules, schema, results_schema
    )
    return result_df.selectExpr(
        "town_id", "gid", *coords_box("geometry.coords"), "puntuacion_final"
    )


def rank_loaded_sites(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each town's ranked candidates, using the layers that `layer-load` wrote to `source`.

    The output table includes each parcel's projected geometry and all its attributes.
    """
    inputs = Namespace(spark, source)
    join_keys = ["town_id", "gid"]
    with without_constraint_propagation(spark):
        sites = materialize(
            _build_town_selection(inputs, rules).candidates(shapes=True)
        )
    ranked_df = with_running_aggregates(
        sites, RANKING_ORDER, ["town_id"], before={"better": ("sum", "1")}
    )
    ranked_df = ranked_df.withColumn("geometry", to_geometry("shape")).selectExpr(
        *join_keys,
        "coalesce(better, 0) + 1 AS place",
        "score",
        f"degrees({CENTRE_X} / {number(EARTH_RADIUS)}) AS lon",
        f"degrees(atan(sinh({CENTRE_Y} / {number(EARTH_RADIUS)}))) AS lat",
        "geometry",
    )
    parcels = inputs.read("parcels").drop("geometry")
    used_names = set(ranked_df.columns) - set(join_keys)
    attributes = parcels.toDF(
        *(reserve_unique_name(name, used_names) for name in parcels.columns)
    )
    return Namespace.for_output(spark, output).replace(
        "site_ranking", ranked_df.join(attributes, join_keys)
    )


def site_ranking_from_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    layers: str | None = None,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Load deliveries into `layers` and return ranked sites per town with their main attributes."""
    inputs = Namespace.for_output(spark, layers)
    load_layers(_read_deliveries(spark, source), inputs)
    attribute_types = {
        "rol": "string",
        "destino": "string",
        "avaluo": "bigint",
        "exento": "boolean",
    }
    ranking = with_optional_columns(
        rank_loaded_sites(spark, inputs.path, output, rules), **attribute_types
    )
    ranking = ranking.withColumn("avaluo", expr(_round_to_integer_sql("avaluo")))
    attribute_columns = (
        col(name).try_cast(dtype).alias(name) for name, dtype in attribute_types.items()
    )
    return ranking.select(
        "town_id", "gid", "place", "score", *attribute_columns, "lon", "lat"
    )


def import_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Recursively import a folder's shapefiles into one table and quarantine the invalid sets.

    `registry` is the path to a table of additional CRS definitions. Returns each set's `stem` and
    `status`, along with its records and their string attributes.
    """
    registry_df = spark.read.parquet(registry) if registry else None
    return _import_shapefile_sets(
        find_shapefile_sets(spark, folder),
        Namespace.for_output(spark, output),
        registry_df,
    )


def shapefile_folder_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract the `survey_files` table to a temporary folder and run `import-folder` on it."""
    target = Namespace.for_output(spark, output)
    registry_df = read_table(spark, source, REGISTRY_TABLE)
    with temporary_tree(spark) as folder:
        write_tree(read_table(spark, source, "survey_files"), folder)
        return _import_shapefile_sets(
            find_shapefile_sets(spark, folder), target, registry_df
        )


def reproject_folder(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Reproject every shapefile under a folder from its .prj CRS to EPSG:3857 and store it.

    Projected CRSs need not be registered: `registry`, the path to a CRS table, only supplies
    shifts for legacy datums. Invalid sets are quarantined. Returns each record's `stem` and `gid`,
    its set's `projection`, and its vertex count and projected bounding box.
    """
    registry_df = spark.read.parquet(registry) if registry else None
    return _reproject_shapefile_sets(
        find_shapefile_sets(spark, folder),
        Namespace.for_output(spark, output),
        registry_df,
    )


def shapefile_prj_reproject(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract the `survey_files` table to a temporary folder and run `reproject-folder` on it."""
    target = Namespace.for_output(spark, output)
    registry_df = read_table(spark, source, REGISTRY_TABLE)
    with temporary_tree(spark) as folder:
        write_tree(read_table(spark, source, "survey_files"), folder)
        return _reproject_shapefile_sets(
            find_shapefile_sets(spark, folder), target, registry_df
        )


def _write_shapefile_sets(
    target: Namespace,
    records: DataFrame,
    table: str,
    summary: DataFrame,
    quarantine_table: str,
) -> DataFrame:
    """Write records from valid sets, quarantine invalid sets and return the stored records.

    Schemas vary too much between sets for one column per field, so records use maps keyed by field
    name: `attributes` holds each value as a typed variant, and `fields` holds the declared types.
    """
    cast_branches = " ".join(
        f"WHEN {dtype!r} THEN cast(try_cast(text AS {dtype}) AS VARIANT)"
        for dtype in FIELD_TYPES
    )
    attributes_expr = f"transform_values(attributes, (name, text) -> CASE fields[name] {cast_branches} END)"
    other_columns = "* EXCEPT (path, gid, attributes, n_shells, n_holes, rings)"
    records = records.selectExpr(
        "path AS stem", "gid", f"{attributes_expr} AS attributes", other_columns
    )
    invalid_df = summary.where("fault IS NOT NULL").selectExpr(
        "path AS stem", "fault.*"
    )
    writes = partial(target.replace, table, records), partial(
        target.replace, quarantine_table, invalid_df
    )
    return run_concurrently(target.spark, *writes)[0]


def _reproject_shapefile_sets(
    shapefile_sets: DataFrame, target: Namespace, registry: DataFrame | None
) -> DataFrame:
    """Reproject sets, attaching the CRS to record ranges to avoid joining or shuffling records."""
    scan = ShapefileScan.of(shapefile_sets)
    summary = materialize(scan.described(registry))
    valid_df = summary.where("fault IS NULL").select(
        "path", "srid", "fields", "projection", "system"
    )
    records = with_projected_coords(scan.features(valid_df), "system")
    stored_df = _write_shapefile_sets(
        target, records, "projected_records", summary, "projection_quarantine"
    )
    n_vertices = f"coalesce({vertex_count('geometry.coords')}, 0) AS n_vertices"
    return stored_df.selectExpr(
        "stem", "gid", "projection", n_vertices, *coords_box("geometry.coords")
    )


def _import_shapefile_sets(
    shapefile_sets: DataFrame, target: Namespace, registry: DataFrame | None
) -> DataFrame:
    scan = ShapefileScan.of(shapefile_sets)
    summary = materialize(scan.summary(registry))
    records = scan.features(
        summary.where("fault IS NULL").select("path", "srid", "fields")
    )
    stored_df = _write_shapefile_sets(
        target, records, "imported_records", summary, "import_quarantine"
    )
    is_text = "name -> fields[name] = 'string' AND attributes[name] IS NOT NULL"
    record_details = stored_df.selectExpr(
        "stem",
        "gid",
        f"coalesce({vertex_count('geometry.coords')}, 0) AS n_vertices",
        f"transform(sort_array(filter(map_keys(fields), {is_text})),"
        " name -> name || '=' || string(attributes[name])) AS texts",
    )
    set_metadata = summary.selectExpr(
        "path AS stem",
        "coalesce(fault.status, 'ok') AS status",
        "if(fault IS NULL, srid, NULL) AS srid",
        "if(fault IS NULL, size(fields), NULL) AS n_fields",
    )
    return set_metadata.join(record_details, "stem", "left").select(
        "stem", "gid", "status", "srid", "n_fields", "n_vertices", "texts"
    )
