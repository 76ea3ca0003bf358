"""Text functions for zoning texts and brand names."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, contains, lit, lower
from pyspark.sql.types import StringType

# Lowercased, trimmed brand name; null for an independent shop.
BRAND_KEY = "nullif(lower(trim(brand)), '')"


def contains_keyword(text: Column | str, keyword: Column | str) -> Column:
    """Check whether the text contains the keyword, ignoring case. `%` and `_` match literally."""
    return contains(lower(text), lower(lit(keyword))).eqNullSafe(True)


@arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Normalize text to Unicode NFC, for which Spark has no built-in function."""
    values = [
        value and unicodedata.normalize("NFC", value) for value in text.to_pylist()
    ]
    return pa.array(values, pa.string())


def words(text: str) -> str:
    """Build SQL that tokenizes text into sequences of consecutive Unicode letters."""
    return rf"regexp_extract_all({text}, r'\p{{L}}+', 0)"
