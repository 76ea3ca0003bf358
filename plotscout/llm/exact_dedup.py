"""Exact deduplication by progressive filtering: length, then prefix hash, then full hash."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    replace,
    sha2,
    struct,
    substring,
    xxhash64,
)

from plotscout.llm.documents import (
    broadcast_if_small,
    select_docs_with_id,
    filter_kept_documents,
    materialize_with_row_ids,
)
from plotscout.llm.text import WHITESPACE
from plotscout.operators.frames import summarize
from plotscout.operators.skew import salted_lookup_join
from plotscout.runtime import scratch_table


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace for comparison. Literal replacements are far faster than a regex."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = 64, carry: Mapping[str, Column] | None = None
) -> DataFrame:
    """Group texts that are equal ignoring ASCII whitespace, and pick a canonical row per group.

    The first scan computes each text's length and prefix hash. Only documents that share both with
    another document are reread and fully hashed. Groups are aggregated and joined back with a
    salted join, so they can be any size. The canonical row is the one with the most characters,
    with ties broken by the smallest id.

    Null, empty and whitespace-only texts compare equal. Rows with a null id are dropped. Rows with
    duplicate ids are each counted and returned, and exactly one row per group is marked `kept`.
    Other columns are ignored. Empty input returns no rows.

    Args:
        carry: Extra output columns, computed from `doc_id` and `text`.

    Returns:
        `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` columns for each row.
    """
    carry = carry or {}
    texts_df = select_docs_with_id(docs)
    content = remove_whitespace(col("text")).cast("binary")
    carry_struct = struct(
        "doc_id", *(value.alias(name) for name, value in carry.items())
    ).alias("row")
    fingerprints_df = materialize_with_row_ids(
        texts_df.select(
            "doc_id",
            carry_struct,
            length(content).alias("length"),
            xxhash64(substring(content, 1, prefix_bytes)).alias("prefix"),
        )
    )
    same_length_df = scratch_table(
        _filter_duplicate_keys(fingerprints_df.drop("row"), ["length"])
    )
    candidates_df = scratch_table(
        _filter_duplicate_keys(same_length_df, ["length", "prefix"]).select("doc_id")
    )
    candidates_df = broadcast_if_small(candidates_df, candidates_df.count())

    hashed_df = texts_df.join(candidates_df, "doc_id", "left_semi").select(
        "doc_id",
        carry_struct,
        length("text").alias("chars"),
        sha2(content, 256).alias("digest"),
    )
    unique_df = fingerprints_df.join(candidates_df, "doc_id", "left_anti").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "row"
    )
    result_df = unique_df.unionByName(
        _select_canonical_docs(materialize_with_row_ids(hashed_df))
    )
    carry_columns = (col("row")[name].alias(name) for name in carry)
    return result_df.select("doc_id", "keep_id", "group_size", "kept", *carry_columns)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with `find_exact_duplicates`, keeping all columns; see `filter_kept_documents`."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys_df = summarize(df, keys, "count(*) AS size").where("size > 1")
    return salted_lookup_join(df, duplicate_keys_df, keys, by="serial", how="left_semi")


def _select_canonical_docs(hashed_df: DataFrame) -> DataFrame:
    groups_df = summarize(
        hashed_df,
        ["digest"],
        "min(struct(-chars, doc_id, serial)) AS best",
        "count(*) AS group_size",
    )
    return salted_lookup_join(hashed_df, groups_df, ["digest"], by="serial").selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "serial = best.serial AS kept",
        "row",
    )
