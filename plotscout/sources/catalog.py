"""Registers stored tables in the session catalog so SQL can query them by schema and name."""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from plotscout.runtime import qualify_path
from plotscout.sources.namespace import Namespace

LAYER_SCHEMA = "datos"
RESULT_SCHEMA = "resultados"
# Table name of each layer in SQL and in published namespaces.
SQL_NAMES = {
    "parcels": "predios",
    "zones": "prc",
    "blocks": "manzanas_censales",
    "services": "servicios",
}

# Concurrent jobs share the catalog. Hold this lock to modify entries or keep them from changing.
CATALOG_LOCK = threading.RLock()


def validate_identifier(name: str) -> str:
    """Returns `name` if it is a valid unquoted SQL identifier; otherwise raises ValueError."""
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} cannot name a schema or table")
    return name


def declare(
    namespace: Namespace,
    name: str,
    schema: str | None,
    columns: StructType | None = None,
) -> None:
    """Registers a namespace's unpartitioned table in `schema`, creating the schema if needed.

    Layers are registered under their names in `SQL_NAMES`. The table is external: the catalog only
    references its location, so re-registering it leaves the data intact, whereas `saveAsTable`
    would drop the existing rows before writing the new ones. Raises ValueError if a view or a
    managed table already has that name.
    """
    if schema is None:
        return
    spark = namespace.spark
    table = f"{validate_identifier(schema)}.{validate_identifier(SQL_NAMES.get(name, name))}"
    entry = _CatalogEntry(
        qualify_path(spark, namespace.location(name)),
        columns or namespace.read(name).schema,
    )
    with CATALOG_LOCK:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :home",
            {"home": namespace.uri()},
        )
        _register_table(spark, table, entry)


@contextmanager
def kept_on_failure(spark: SparkSession, table: str) -> Iterator[None]:
    """Restores the table's previous catalog entry, if it had one, when the block raises."""
    with CATALOG_LOCK:
        previous_entry = _get_catalog_entry(spark, table)
    try:
        yield
    except BaseException:
        if previous_entry:
            with CATALOG_LOCK:
                _register_table(spark, table, previous_entry)
        raise


class _CatalogEntry(NamedTuple):
    folder: str
    columns: StructType


def _get_catalog_entry(spark: SparkSession, table: str) -> _CatalogEntry | None:
    if not spark.catalog.tableExists(table):
        return None
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])
    if (metadata["type"], metadata.get("provider")) != ("EXTERNAL", "parquet"):
        raise ValueError(
            f"{table} exists and is not an external table of Parquet files"
        )
    spark.catalog.refreshTable(table)
    return _CatalogEntry(
        qualify_path(spark, metadata["location"]), spark.table(table).schema
    )


def _register_table(spark: SparkSession, table: str, entry: _CatalogEntry) -> None:
    if (existing_entry := _get_catalog_entry(spark, table)) != entry:
        if existing_entry:
            spark.sql(f"DROP TABLE {table}")
        spark.catalog.createTable(table, entry.folder, "parquet", entry.columns)
