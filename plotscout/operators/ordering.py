"""Ranking and running aggregates that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotscout.operators.frames import stack, summarize
from plotscout.runtime import materialize


def _window_spec_sql(by: Sequence[str], order: Sequence[str]) -> str:
    return (
        f"PARTITION BY {', '.join(by)} " if by else ""
    ) + f"ORDER BY {', '.join(order)}"


def top_k(
    df: DataFrame, k: int, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows per group by ascending SQL sort keys, with row number `place`.

    For k up to 1000, Spark keeps only k rows per group and task before the shuffle.
    """
    if not by:
        df = df.orderBy(*map(expr, order)).limit(k)
    ranked = df.selectExpr(
        "*", f"row_number() OVER ({_window_spec_sql(by, order)}) AS place"
    )
    return ranked.where(f"place <= {k:d}")


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    before: Mapping[str, tuple[str, str]],
    after: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add aggregates over the rows strictly preceding or following each row in its group.

    Rows are range-partitioned. Each partition is scanned independently, seeded with one row
    holding the aggregate of the preceding or following partitions, so groups can be of any size.

    Args:
        order: Ascending SQL sort keys that uniquely order the rows within a group.
        before: Maps each new column to an aggregate function (sum, min or max) and its SQL
            argument. The result is null when there are no preceding rows.
    """
    scans = [(name, *aggregate, "ASC") for name, aggregate in before.items()]
    scans += [(name, *aggregate, "DESC") for name, aggregate in (after or {}).items()]
    output_cols = ", ".join(name for name, *_ in scans)

    def build_window_exprs(
        group_keys: Sequence[str], sort_prefix: Sequence[str], sort_keys: Sequence[str]
    ) -> list[str]:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        windows = {
            direction: _window_spec_sql(
                group_keys, [*sort_prefix, *(f"{key} {direction}" for key in sort_keys)]
            )
            for direction in ("ASC", "DESC")
        }
        return [
            f"{fn}({name}) OVER ({windows[direction]} {frame}) AS {name}"
            for name, fn, _, direction in scans
        ]

    partitioned = materialize(
        df.repartitionByRange(*map(expr, [*by, *order])).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "true AS _is_row",
            *(f"{value} AS {name}" for name, _, value, _ in scans),
        )
    )
    totals = summarize(
        partitioned, [*by, "_slice"], *(f"{fn}({n}) AS {n}" for n, fn, _, _ in scans)
    )
    seed_rows = totals.selectExpr(
        *by, "_slice", *build_window_exprs(by, [], ["_slice"])
    )
    result = stack([partitioned, seed_rows]).selectExpr(
        f"* EXCEPT ({output_cols})",
        *build_window_exprs([*by, "_slice"], ["_is_row NULLS FIRST"], order),
    )
    return result.where("_is_row").drop("_slice", "_is_row")
