"""Skew-aware equi-joins that salt keys with too many rows or pairs for one task."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from plotscout.functions.sql import quoted
from plotscout.operators.frames import attach, summarize
from plotscout.runtime import materialize_with
from plotscout.settings import BROADCAST_BYTES, HOT_KEY_PAIRS, HOT_KEY_ROWS

_BROADCAST_BYTES = 32 << 20
_KEY_BYTES = 32
_UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the skewed join keys and the number of slices to split each side into.

    A slice holds up to about `HOT_KEY_ROWS` rows, and joining two slices yields up to about
    `HOT_KEY_PAIRS` pairs. `weight` is a SQL expression for how many rows a right row counts as.
    """
    max_rows, max_pairs = (
        setting.get(left.sparkSession) for setting in (HOT_KEY_ROWS, HOT_KEY_PAIRS)
    )

    def slice_count_sql(row_count: str, other_count: str) -> str:
        slice_size = f"least({max_rows}, greatest({math.isqrt(max_pairs)}, {max_pairs} / greatest({other_count}, 1)))"
        return f"greatest(ceil({row_count} / {slice_size}), 1)"

    left_count = "sum(n_left)"
    right_count = "sum(n_right)"
    slice_counts = summarize(
        left.selectExpr(*keys, "1 AS n_left", "0 AS n_right").union(
            right.selectExpr(*keys, "0", weight)
        ),
        keys,
        f"{slice_count_sql(left_count, right_count)} AS left_slices",
        f"{slice_count_sql(right_count, left_count)} AS right_slices",
    )
    return _filter_keys_to_split(slice_counts)


def find_hot_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `find_hot_keys`, but use each key's left row `count`. Assumes few right rows per key."""
    slices_expr = (
        f"ceil(count / {HOT_KEY_ROWS.get(counts.sparkSession)}) AS left_slices"
    )
    return _filter_keys_to_split(
        counts.selectExpr(*keys, slices_expr, "1L AS right_slices")
    )


def _filter_keys_to_split(sizes: DataFrame) -> DataFrame:
    return materialize_lookup(sizes.where("left_slices > 1 OR right_slices > 1"))[0]


def materialize_lookup(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count a narrow DataFrame, adding a broadcast hint if it is small enough."""
    size_expr = (
        f"coalesce(sum(64 + length(string(struct({', '.join(rows.columns)})))), 0)"
    )
    lookup, metrics = materialize_with(rows, n="count(*)", n_bytes=size_expr)
    return (
        broadcast(lookup) if metrics["n_bytes"] <= _BROADCAST_BYTES else lookup
    ), metrics["n"]


def materialize_key_set(rows: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct values of an integer column, adding a broadcast hint if they fit.

    Far more rows fit than with `materialize_lookup`. Without the hint, Spark would detect that
    the set is small only after it has started shuffling the other side.
    """
    keys, metrics = materialize_with(rows.select(key).distinct(), n="count(*)")
    can_broadcast = metrics["n"] * _KEY_BYTES <= BROADCAST_BYTES.get(rows.sparkSession)
    return broadcast(keys) if can_broadcast else keys


def salted(
    rows: DataFrame, hot: DataFrame, keys: Sequence[str], is_left: bool
) -> DataFrame:
    """Add a `salt` column to one side of a join, for use as an additional join key.

    Each row is assigned to one slice of its own side and replicated for every slice of the other,
    so each pair of rows matches on exactly one salt. The slice depends only on the row's values,
    which keeps task retries deterministic.
    """
    own_slices, other_slices = (
        ("left_slices", "right_slices") if is_left else ("right_slices", "left_slices")
    )
    hash_columns = ", ".join(
        quoted(name)
        for name, dtype in rows.dtypes
        if not _UNHASHABLE_TYPE.search(dtype)
    )
    sliced = rows.join(hot, list(keys), "left").selectExpr(
        "* EXCEPT (left_slices, right_slices)",
        f"if({own_slices} > 1, pmod(xxhash64({hash_columns}), {own_slices}), 0) AS _mine",
        f"explode(sequence(0, coalesce({other_slices}, 1) - 1)) AS _theirs",
    )
    high, low = ("_mine", "_theirs") if is_left else ("_theirs", "_mine")
    return sliced.selectExpr(
        "* EXCEPT (_mine, _theirs)", f"shiftleft({high}, 32) + {low} AS salt"
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_rows_per_key: float,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left equi-join, splitting hot keys across tasks; see `find_hot_keys`.

    `max_rows_per_key` is an upper bound on any key's row count on either side.
    """
    row_threshold, pair_threshold = (
        setting.get(left.sparkSession) for setting in (HOT_KEY_ROWS, HOT_KEY_PAIRS)
    )
    if max_rows_per_key <= min(row_threshold, math.isqrt(pair_threshold)):
        return left.join(right.hint("merge"), list(keys), how)
    hot_keys = find_hot_keys(left, right, keys)
    left, right = salted(left, hot_keys, keys, True), salted(
        right, hot_keys, keys, False
    )
    return left.join(right.hint("merge"), [*keys, "salt"], how).drop("salt")


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table like `attach`, handling arbitrary key skew. `rows` is read twice.

    Rows are salted by a hash of the `by` column, with one salt value per shuffle partition. Lookup
    rows are replicated only to the salts present for their key, so rare keys add no replication.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(by), lit(num_salts)))
    salted_lookup = attach(salted_rows.select(*keys, "_salt").distinct(), lookup, keys)
    return attach(salted_rows, salted_lookup, [*keys, "_salt"], how).drop("_salt")
