"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "spans",
    "ids",
    "start",
    "length",
    "row",
    "version",
    "fingerprint",
)
CONFLICTING_COLUMNS += (
    "component_id",
    "kept",
    "block",
    "votes",
    "count",
    "rank",
    "shard",
    "a.b",
)
CONFLICTING_COLUMNS += (
    "digest",
    "features",
    "weight",
    "serial",
    "items",
    "own",
    "found",
    "n_words",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "ÉCOLE école \x00 \x1c 日本語 🙂  two  spaces\r\n",
        "x" * 50_000,
        generate_text(first_id, 30_000),
        "la " * 400,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate = (first_id + 20, generate_text(first_id + 1, 70))
    same_id_rows = [(first_id + 21, generate_text(first_id + n, 60)) for n in (2, 3)]
    return [
        *rows,
        duplicate,
        duplicate,
        *same_id_rows,
        (None, generate_text(first_id + 1, 70)),
        (None, None),
    ]


def drop_null_ids(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, a null `lang` column and `CONFLICTING_COLUMNS`."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).withColumn("lang", lit(None).cast("string"))
    return add_conflicting_columns(df.coalesce(n_partitions))


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    ids, values = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "label": pa.array(values, pa.int32())}
    )
    return spark.createDataFrame(table).withColumn("text", lit("clash")).coalesce(1)
