"""Jobs that run each operator on a directory of tables and return an auditable report.

The tables are `documents` (`doc_id`, `text`), `labels` (`doc_id`, `quality`, `toxic`), `benchmark`
(`item_id`, `text`) and `embeddings` (`vec_id`, `embedding`). Reports contain digests in place of
texts and token ids. Jobs that train a model hold out one fold of the ids and flag those rows so
that accuracy can be measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from plotscout.llm import sentence_pieces
from plotscout.llm.decontamination import find_contamination
from plotscout.llm.documents import in_fold, read_table, read_training_labels
from plotscout.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from plotscout.llm.katz import KatzModel
from plotscout.llm.packing import pack_documents
from plotscout.llm.pii.detector import default_detector
from plotscout.llm.quality import fit_quality_model
from plotscout.llm.repeated_passages import remove_repeated_passages
from plotscout.llm.resampling import importance_resample
from plotscout.llm.simhash import find_near_duplicates
from plotscout.llm.tokenizing import get_tokenizer_path
from plotscout.llm.toxicity.classifier import fit_toxicity_model
from plotscout.llm.vp_search import VectorIndex
from plotscout.llm.whitening import fit_whitening

# The held-out folds, as (fold index, number of folds).
LANGUAGE_MODEL_FOLD = (0, 10)
QUALITY_FOLD = (2, 4)
TOXICITY_FOLD = (0, 5)
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and report word counts and a digest."""
    deduplicated_docs = remove_repeated_passages(
        read_table(spark, source, "documents"), window=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, source: str, order: int = 2
) -> DataFrame:
    """Compute each document's log10 probability under a Katz model fit on 90% of the corpus."""
    docs = read_table(spark, source, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = KatzModel.fit(docs.where(~is_held_out), order)
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        col("baseline").alias("base_score"),
        col("log10_probability").alias("score"),
        expr("pow(10, -log10_probability / n_tokens) AS perplexity"),
    )


def sentence_piece_ids(spark: SparkSession, source: str) -> DataFrame:
    """Encode documents as SentencePiece ids, verified against the runtime and by decoding."""
    docs = read_table(spark, source, "documents")
    encoded_docs = sentence_pieces.encode(
        docs, get_tokenizer_path(SENTENCE_PIECE_MODEL), verify=True
    )
    return encoded_docs.withColumn("n_tokens", size("ids").cast("long"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being high quality, and its label at threshold 0.7."""
    docs = read_table(spark, source, "documents")
    model = fit_quality_model(
        docs, read_training_labels(spark, source, "quality", QUALITY_FOLD)
    )
    return _to_predictions(model.score(docs), QUALITY_FOLD, threshold=0.7)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicates by the SimHash of their 3-word shingles, within Hamming distance 3."""
    docs = read_table(spark, source, "documents")
    return find_near_duplicates(docs, shingle_words=3, max_distance=3).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    digest = sha2(remove_whitespace(col("text")), 256)
    return find_exact_duplicates(
        read_table(spark, source, "documents"), carry={"text_sha256": digest}
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the high-confidence ones."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    annotated_docs = default_detector(spark).annotate(
        read_table(spark, source, "documents")
    )
    counts = [
        expr(
            f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    ]
    high_confidence_spans = F.filter("spans", lambda span: span.certain)
    return annotated_docs.select(
        "doc_id",
        *counts,
        sha2(serialize_spans(high_confidence_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being toxic, and its label at threshold 0.5."""
    docs = read_table(spark, source, "documents")
    model = fit_toxicity_model(
        docs, read_training_labels(spark, source, "toxic", TOXICITY_FOLD)
    )
    return _to_predictions(model.score(docs), TOXICITY_FOLD, threshold=0.5)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report each chunk's sequence and offset."""
    docs = read_table(spark, source, "documents")
    chunks = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT, capacity=2048
    )
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def embedding_neighbours(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Find the `k` approximate nearest neighbours of every 20th vector.

    The search is pruned as aggressively as measured recall allows.
    """
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.where("vec_id % 20 = 0")
    index = VectorIndex.build(vectors, k)
    factor = index.tune_factor(queries)
    return index.nearest(queries, factor).withColumn("factor", lit(factor))


def whitened_embeddings(
    spark: SparkSession, source: str, components: int = 8
) -> DataFrame:
    """Return each embedding's leading whitened components, with diagnostics for the fit.

    Values are first quantized in steps of 1/1024, so their sums are exact, and offset far from the
    origin. `deviation` is the squared distance from the mean times n squared, as an integer. It
    overflows a long at several million vectors; only `wide_deviation` holds the value after that.
    """
    quantize_expr = "if(abs(c) < 9e15, floor(1024 * double(c)) + 100000, NULL)"
    vectors = read_table(spark, source, "embeddings")
    vectors = vectors.selectExpr(
        "vec_id", f"transform(embedding, c -> {quantize_expr}) AS embedding"
    )
    model = fit_whitening(vectors, components)
    count, sums, _ = model.moments
    sums_expr = f"array({', '.join(f'{total}BD' for total in sums or [0])})"
    deviations_expr = (
        f"zip_with(embedding, {sums_expr}, (x, total) -> {count}BD * x - total)"
    )
    sum_squares_expr = "(n, gap) -> try_add(n, try_multiply(gap, gap))"
    whitened_vectors = model.transform(vectors).selectExpr(
        "vec_id",
        "whitened",
        f"aggregate({deviations_expr}, cast(0 AS DECIMAL(38)), {sum_squares_expr}) AS squares",
    )
    explained_variance = lit(model.explained.tolist()).cast("array<double>")
    return whitened_vectors.select("vec_id", "squares", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(count).cast("long").alias("n"),
        col("squares").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        get(explained_variance, "pos").alias("explained"),
        lit(model.identity_error(vectors)).alias("identity_error"),
        col("squares").alias("wide_deviation"),
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words per document fall in a benchmark 10-gram, and which items match."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10, column="found").selectExpr(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        "bigint(size(found.items)) AS n_items",
        "sha2(array_join(found.items, ','), 256) AS items_sha256",
        "found.n_hit > 0 AS contaminated",
    )


def resampled_documents(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank those in the 5% sample."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return importance_resample(docs, benchmark, share=0.05, least_words=20, seed=42)


def _to_predictions(
    scored_docs: DataFrame, held_out_fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id",
        in_fold(*held_out_fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
