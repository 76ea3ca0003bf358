"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from plotscout.functions.sql import quoted
from plotscout.operators.frames import summarize
from plotscout.runtime import scratch_table
from plotscout.settings import BROADCAST_BYTES

# Maximum training sample size. The sampled ids are broadcast, at 16 bytes each.
MAX_SAMPLE_ROWS = 2_000_000
# Memory used per id while the broadcast hash table is built and sent.
_BROADCAST_BYTES_PER_ID = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by empty strings."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_id_and_text` and drop rows with a null id."""
    return select_id_and_text(docs).where("doc_id IS NOT NULL")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def read_training_labels(
    spark: SparkSession, data_dir: str, column: str, holdout_fold: tuple[int, int]
) -> DataFrame:
    """Read `doc_id` and `column` (as `label`) from the `labels` table, except the holdout fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*holdout_fold))
    return labels.select("doc_id", col(column).alias("label"))


def deal(df: DataFrame, key: Column | str, n_partitions: int) -> GroupedData:
    """Group rows by a hashed `key`, one group per partition. Rehashing would cause collisions."""
    bucketed_df = df.withColumn("_group", pmod(key, lit(n_partitions)).cast("int"))
    return bucketed_df.repartitionById(n_partitions, "_group").groupBy("_group")


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a `serial` id, unique even for duplicate rows, and materialize to keep it stable."""
    return scratch_table(df.withColumn("serial", monotonically_increasing_id()))


def broadcast_if_small(ids_df: DataFrame, n_ids: int) -> DataFrame:
    """Add a broadcast hint if the ids fit the size threshold, so joins avoid shuffling text."""
    can_broadcast = n_ids * _BROADCAST_BYTES_PER_ID <= BROADCAST_BYTES.get(
        ids_df.sparkSession
    )
    return broadcast(ids_df) if can_broadcast else ids_df


def filter_kept_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return the `kept` documents with all columns, given a flag for every document with an id.

    Rows with the same id are kept if any of them is, then deduplicated on id and text. Only those
    rows are aggregated; the rest just go through an anti-join against the dropped ids.
    """
    summary_df = summarize(flags_df, ["doc_id"], "any(kept) AS kept", "count(*) AS n")
    ids_df = scratch_table(summary_df.where("NOT kept OR n > 1").drop("n"))
    n_ids, n_duplicate_ids = ids_df.selectExpr("count(*)", "count_if(kept)").first()
    result_df = docs.where("doc_id IS NOT NULL").join(
        broadcast_if_small(ids_df, n_ids), "doc_id", "left_anti"
    )
    if n_duplicate_ids:
        duplicates_df = docs.join(
            broadcast_if_small(ids_df.where("kept"), n_duplicate_ids),
            "doc_id",
            "left_semi",
        )
        result_df = result_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))
    return result_df.select(*map(quoted, docs.columns))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` labelled ids, sampled by hash.

    Null labels and labels with no matching document are ignored. Labels are averaged per id.
    """
    valid_labels = labels.where("label IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    return sample_by_id(docs, mean_labels, max_rows)


def sample_by_id(docs: DataFrame, ids_df: DataFrame, max_rows: int) -> DataFrame:
    """Join `text` to the `max_rows` ids with the lowest hashes, without shuffling any text."""
    if not 0 < max_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"A sample holds 1 to {MAX_SAMPLE_ROWS} rows, not {max_rows}")
    sampled_df = ids_df.orderBy(xxhash64("doc_id")).limit(max_rows)
    return select_docs_with_id(docs).join(broadcast(sampled_df), "doc_id")
