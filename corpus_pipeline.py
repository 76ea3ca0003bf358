"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Null text is treated as empty, and empty input produces empty output. The first deduplication
stage drops rows with a null id and removes duplicate rows. Extra columns pass through unchanged,
even if their names collide with an operator's internal columns, until the last stage drops them.
Each text is processed in full, subject to the memory limits documented in `plotscout.llm`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from plotscout.llm.documents import read_table, read_training_labels
from plotscout.llm.exact_dedup import drop_exact_duplicates
from plotscout.llm.packing import pack_documents
from plotscout.llm.pii.detector import default_detector
from plotscout.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, TOXICITY_FOLD
from plotscout.llm.simhash import drop_near_duplicates
from plotscout.llm.tokenizing import get_tokenizer_path
from plotscout.llm.toxicity.classifier import fit_toxicity_model
from plotscout.runtime import scratch_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark's default batch sizes assume small rows and use too much executor memory on full documents.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def _with_small_batches(stage: Stage) -> Stage:
    """Wrap a stage to apply `SMALL_BATCH_CONF` without overriding existing session settings.

    The settings remain in effect after the stage returns, so they also apply to the write.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in SMALL_BATCH_CONF.items():
            spark.conf.set(key, spark.conf.get(key, value))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on `labels` in `sf_dir` and drop documents with a toxicity probability above 0.5."""
    labels = read_training_labels(spark, sf_dir, "toxic", TOXICITY_FOLD)
    return fit_toxicity_model(docs, labels).drop_toxic(docs)


@_with_small_batches
def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


@_with_small_batches
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster connected by SimHash Hamming distances of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@_with_small_batches
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute `n_chars` if the column exists."""
    redacted_df = default_detector(spark).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


@_with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, pack the chunks into 2048-token sequences and checksum each chunk."""
    chunks_df = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT, capacity=2048
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory as Parquet.

    The session's batch size settings are restored on exit.
    """
    unset_keys = [key for key in SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    docs = read_table(spark, sf_dir, "documents")
    try:
        for _, stage in STAGES:
            docs = scratch_table(stage(spark, docs, sf_dir))
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    return docs
