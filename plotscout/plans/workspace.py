"""A SQL workspace that exposes the pre-projected layers and the result as catalog tables."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plotscout.operators.selection import RESULT_TABLE, Selection
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import run_concurrently, materialize
from plotscout.sources.catalog import (
    LAYER_SCHEMA,
    CATALOG_LOCK,
    RESULT_SCHEMA,
    SQL_NAMES,
    declare,
    kept_on_failure,
    validate_identifier,
)
from plotscout.sources.layers import LAYERS, project_layers, store_result
from plotscout.sources.namespace import Namespace

# Parcel count, site count and top-scoring site per town and land use.
SITES_BY_LAND_USE = """
WITH sites AS (
    SELECT DISTINCT gid, puntuacion_final AS score FROM {schema_resultados}.{tabla_resultado}
),
uses AS (
    SELECT
        p.town_id,
        lower(trim(p.land_use)) AS land_use,
        count(*) AS n_parcels,
        count(s.gid) AS n_sites,
        min(struct(-rint(s.score * 10000), s.gid, s.score, p.appraisal))
            FILTER (WHERE s.gid IS NOT NULL) AS best
    FROM {schema}.{tabla_predios} AS p LEFT JOIN sites AS s ON s.gid = p.gid
    GROUP BY p.town_id, lower(trim(p.land_use))
)
SELECT
    * EXCEPT (best),
    best.gid AS best_gid,
    best.score AS best_score,
    best.appraisal AS best_appraisal
FROM uses
"""

# Table name placeholders. The two schema placeholders are `schema` and `schema_resultados`.
TABLE_PLACEHOLDERS = {
    "tabla_predios": SQL_NAMES["parcels"],
    "tabla_prc": SQL_NAMES["zones"],
    "tabla_manzanas": SQL_NAMES["blocks"],
    "tabla_farmacias": SQL_NAMES["services"],
    "tabla_resultado": RESULT_TABLE,
}
_PLACEHOLDER_PATTERN = re.compile(r"\{\{|\}\}|\{([^\W\d]\w*)\}")


@dataclass(frozen=True)
class Workspace:
    """The layer and result namespaces, and the catalog schemas their tables are registered in."""

    layers: Namespace
    results: Namespace
    schema: str
    results_schema: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        directory: str | None,
        schema: str = LAYER_SCHEMA,
        results_schema: str = RESULT_SCHEMA,
    ) -> Workspace:
        """Opens or creates a workspace in `directory`, with a subdirectory named for each schema."""
        root = Namespace.for_output(spark, directory)
        namespaces = (
            root.child(validate_identifier(name)) for name in (schema, results_schema)
        )
        workspace = cls(*namespaces, schema, results_schema)
        workspace.declare()
        return workspace

    def declare(self) -> None:
        """Registers this workspace's existing tables in the session catalog."""
        tables = [(self.layers, name, self.schema) for name in LAYERS]
        for namespace, name, schema in [
            *tables,
            (self.results, RESULT_TABLE, self.results_schema),
        ]:
            if namespace.exists(name):
                declare(namespace, name, schema)

    def load(self, source: str) -> None:
        """Overwrites the layers with those in `source`. All are projected before any is written."""

        def write_layer(name: str) -> None:
            declare(
                self.layers,
                name,
                self.schema,
                layers[name].store(self.layers, name).schema,
            )

        layers = project_layers(self.layers.spark, source)
        run_concurrently(
            self.layers.spark, *(partial(write_layer, name) for name in layers)
        )

    def score(self, rules: SitingRules = DEFAULT_RULES) -> DataFrame:
        """Rebuilds and returns the result table, using only the stored layers and their bounds."""
        tables = run_concurrently(
            self.layers.spark, *(partial(self.layers.read, name) for name in LAYERS)
        )
        return store_result(
            self.results, Selection.of(*tables, rules), self.results_schema
        )

    def bind(self, statement: str) -> str:
        """Substitutes each `{placeholder}`, raising ValueError if one is unknown.

        Doubled braces escape literal ones. Braces around anything but an identifier are unchanged.
        """
        bindings = {"schema": self.schema, "schema_resultados": self.results_schema}
        bindings |= TABLE_PLACEHOLDERS
        if unbound := set(_PLACEHOLDER_PATTERN.findall(statement)) - {"", *bindings}:
            raise ValueError(
                f"Unbound placeholder {min(unbound)}; known are {', '.join(bindings)}"
            )
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: bindings.get(match[1], match[0][0]), statement
        )

    def sql(self, statement: str) -> DataFrame:
        """Binds placeholders and runs a SQL statement or a BEGIN ... END script."""
        with CATALOG_LOCK:
            self.declare()
            return self.layers.spark.sql(self.bind(statement))

    def score_and_ask(
        self, statement: str, rules: SitingRules = DEFAULT_RULES
    ) -> DataFrame:
        """Scores sites, then runs SQL. An existing result is replaced only if the SQL succeeds."""
        spark, staging = self.layers.spark, self
        if self.results.exists(RESULT_TABLE):
            staging = replace(self, results=Namespace.for_output(spark, None))
        with kept_on_failure(spark, f"{self.results_schema}.{RESULT_TABLE}"):
            scores = staging.score(rules)
            query_result = materialize(staging.sql(statement))
            if staging is not self:
                self.results.replace(RESULT_TABLE, scores)
                declare(self.results, RESULT_TABLE, self.results_schema)
        return query_result


def sql_site_workspace(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sql: str = SITES_BY_LAND_USE,
    schema: str = LAYER_SCHEMA,
    results_schema: str = RESULT_SCHEMA,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Loads the four layers as projected SQL tables, scores the sites, and runs the given SQL.

    Use {schema} and {schema_resultados} as placeholders for the schemas, and {tabla_predios},
    {tabla_prc}, {tabla_manzanas}, {tabla_farmacias} and {tabla_resultado} for the tables. The
    default query returns parcel and site counts and the top-scoring site per town and land use.
    """
    workspace = Workspace.at(spark, output, schema, results_schema)
    workspace.bind(sql)
    workspace.load(source)
    return workspace.score_and_ask(sql, rules)


def score_workspace(
    spark: SparkSession,
    source: str,
    schema: str = LAYER_SCHEMA,
    results_schema: str = RESULT_SCHEMA,
    rules: SitingRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuilds and returns the result table of the workspace in `source` from its stored layers."""
    return Workspace.at(spark, source, schema, results_schema).score(rules)


def query_workspace(
    spark: SparkSession,
    source: str,
    sql: str = SITES_BY_LAND_USE,
    schema: str = LAYER_SCHEMA,
    results_schema: str = RESULT_SCHEMA,
) -> DataFrame:
    """Runs SQL on the workspace in `source`, with the same placeholders as `sql-site-workspace`."""
    return Workspace.at(spark, source, schema, results_schema).sql(sql)
