"""Row assertions and DataFrame test helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect rows via Arrow, with timestamps in UTC and structs as dicts."""
    return [Row(**row) for row in df.toArrow().to_pylist()]


def _sort_key(row: tuple) -> list:
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return [exact, [value for value in row if isinstance(value, float)]]


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-5
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    expected = [
        tuple(
            float(v) if i in float_indices and v is not None else v
            for i, v in enumerate(row)
        )
        for row in expected
    ]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-13, abs_tol=tolerance) or repr(
                a
            ) == repr(b)
        return a == b

    pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
    mismatches = [
        (a, b) for a, b in pairs if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def is_valid(spark: SparkSession, wkt: str) -> bool:
    """Check a polygon against the OGC Simple Features validity rules using Spark's bundled JTS."""
    return (
        getattr(spark._jvm, "org.locationtech.jts.io.WKTReader")().read(wkt).isValid()
    )


def inject_task_failure(
    df: DataFrame, condition: str = "spark_partition_id() >= 0"
) -> DataFrame:
    """Pass rows through unchanged, but fail any task that processes a row matching `condition`."""
    return df.where(f"if({condition}, raise_error('made to fail'), true)")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
