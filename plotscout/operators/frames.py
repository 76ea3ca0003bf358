"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType


def summarize(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group rows by SQL expressions and evaluate SQL aggregates."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def aggregate_by_key(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate by `key`, retaining `columns`, which must be functionally dependent on the key.

    Numeric columns use `first` aggregates, which Spark prunes if unused. Other columns are added
    to the grouping key, because aggregating them would force a sort.
    """
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    non_key_cols = [name for name in columns if name not in key]
    group_keys = [
        *key,
        *(f"`{name}`" for name in non_key_cols if name not in numeric_cols),
    ]
    first_aggs = [
        f"first(`{name}`) AS `{name}`" for name in non_key_cols if name in numeric_cols
    ]
    return summarize(df, group_keys, *first_aggs, *aggregates)


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup` to `rows` on `keys` using null-safe equality.

    Use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    partitioning, which prevents Spark from splitting skewed partitions; this join allows it.
    """
    aliases = {name: f"_key_{name}" for name in keys}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = rows.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key is in `keys` (or is not, with "left_anti"), using null-safe equality."""
    return attach(rows, keys, keys.columns, how)


def require_columns(rows: DataFrame, table_name: str, *columns: str) -> DataFrame:
    """Return `rows` unchanged, or raise ValueError listing the missing columns."""
    existing = {name.lower() for name in rows.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise ValueError(f"Table {table_name} has no column {', '.join(missing)}")
    return rows


def with_optional_columns(rows: DataFrame, **column_types: str) -> DataFrame:
    """Add any of the named columns that are missing, as nulls of the given types."""
    existing = {name.lower() for name in rows.columns}
    missing = {
        name: dtype for name, dtype in column_types.items() if name not in existing
    }
    return rows.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def require_unique(key: Sequence[str], **tables: DataFrame | None) -> None:
    """Raise ValueError if any table contains duplicate keys."""
    keys_df = stack(
        df.selectExpr(f"{name!r} AS table", *key) for name, df in tables.items() if df
    )
    duplicates = keys_df.groupBy(keys_df.columns).count().where("count > 1")
    if duplicate := duplicates.selectExpr(
        f"min(struct(table, {', '.join(key)}))"
    ).first()[0]:
        raise ValueError(
            f"Table {duplicate[0]} repeats {', '.join(key)} {duplicate[1:]}. If gids restart in every town,"
            " use a job that goes by town."
        )
