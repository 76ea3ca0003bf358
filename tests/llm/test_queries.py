"""End-to-end tests for the LLM jobs on the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from plotscout.llm import equivalent_sql, queries
from tests.checks import assert_same_rows
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_packing import TOKENIZER
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_resampling import reference_resample
from tests.llm.test_simhash import fingerprint


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def column(folder, table_name, column_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_duplicate_groups, equivalent_sql.EXACT_DUPLICATE_GROUPS),
        (queries.repeated_passage_report, equivalent_sql.REPEATED_PASSAGE_REPORT),
        (queries.contamination_report, equivalent_sql.CONTAMINATION_REPORT),
    ],
    ids=["exact", "passages", "contamination"],
)
def test_job_matches_equivalent_sql(spark, folder, job, statement):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(statement)
        actual_df = job(spark, folder)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())


def test_language_model_outperforms_baseline_on_held_out_texts(spark, folder):
    texts = column(folder, "documents", "text")
    reference_model = ReferenceKatzModel(
        [text for n, text in texts.items() if assign_fold(n, 10)], 2
    )
    rows = queries.language_model_scores(spark, folder).collect()
    held_out = [(r.doc_id, *r[2:4], r.base_score, r.score) for r in rows if r.held_out]
    expected = [
        (n, *reference_model.score(text))
        for n, text in texts.items()
        if not assign_fold(n, 10)
    ]
    assert_same_rows(held_out, expected)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row[4] for row in held_out) > sum(row[3] for row in held_out)


def test_sentence_piece_ids_match_runtime_and_round_trip(spark, folder):
    verified_df = queries.sentence_piece_ids(spark, folder).where(
        "matches_runtime AND round_trips"
    )
    assert verified_df.count() == len(column(folder, "documents", "text"))


@pytest.mark.parametrize(
    ("job", "label", "fold", "least"),
    [
        (queries.quality_scores, "quality", (2, 4), 0.97),
        (queries.toxicity_scores, "toxic", (0, 5), 0.9),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, data_dir, job, label, fold, least
):
    folder = str(data_dir / "sf0.1")
    true_labels = column(folder, "labels", label)
    rows = job(spark, folder).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, fold[1]) == fold[0]) for row in rows
    )
    for class_label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert predictions.count(class_label) >= least * len(predictions)


def test_fingerprints_are_formatted_as_hex(spark, folder):
    texts = column(folder, "documents", "text")
    expected = [(n, f"{fingerprint(text):016x}") for n, text in texts.items()]
    result_df = queries.near_duplicate_groups(spark, folder).drop("component_id")
    assert_same_rows(result_df.collect(), expected)


def test_pii_report_includes_high_confidence_spans(spark, folder):
    texts = column(folder, "documents", "text")
    for row in queries.personal_data_report(spark, folder).collect():
        expected_spans = [
            ":".join(map(str, span))
            for span in reference_pii_spans(texts.pop(row.doc_id))
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert sum(row[1:5]) == len(expected_spans) and set(expected_spans) <= set(
            row.spans.split(",")
        )
    assert not texts


def test_packed_piece_checksums_match_token_ids(spark, folder):
    texts = column(folder, "documents", "text")
    token_ids = {
        n: np.array([*TOKENIZER.encode(text).ids, 1], "<u4")
        for n, text in texts.items()
    }
    rows = queries.packed_pieces(spark, folder).collect()
    assert all(
        r.ids_crc32 == zlib.crc32(token_ids[r.doc_id][r.start :][: r.length])
        for r in rows
    )
    total_tokens = sum(row.length for row in rows)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 2040 * len({row.sequence_id for row in rows})
    )


def test_embedding_neighbours_meet_recall_target(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    vectors = column(folder, "embeddings", "embedding")
    matrix = np.array([vectors[n] for n in range(len(vectors))])
    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    exact_pairs = {
        (n, m)
        for n in range(0, len(matrix), 20)
        for m in np.argsort(-dot_products[n])[:20]
    }
    rows = queries.embedding_neighbours(spark, folder).collect()
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.95 * len(exact_pairs)
    assert all(
        abs(row.score - dot_products[row.query_id, row.vec_id]) < 1e-12 for row in rows
    )


def test_whitened_embeddings_match_numpy_eigendecomposition(spark, folder):
    vectors = column(folder, "embeddings", "embedding")
    quantized = (
        np.floor(1024 * np.array(list(vectors.values()))).astype(np.int64) + 100_000
    )
    count = len(quantized)
    centred = quantized - quantized.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, :-9:-1]
    deviations = ((count * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)

    table = (
        queries.whitened_embeddings(spark, folder)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: table[name].to_numpy().reshape(count, 8) for name in table.column_names
    }
    assert (
        actual["vec_id"][:, 0].tolist() == list(vectors)
        and (actual["n"] == count).all()
    )
    assert (actual["deviation"] == deviations[:, None]).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] * signs - expected).max() < 1e-10
    assert np.allclose(
        actual["explained"], variances[:-9:-1] / variances.sum(), rtol=1e-12, atol=0
    )
    assert 0 < actual["identity_error"].max() < 1e-12


def test_resampled_documents_match_reference(spark, folder):
    rows = list(column(folder, "documents", "text").items())
    expected = reference_resample(
        rows, column(folder, "benchmark", "text").values(), percent=5
    )
    assert_same_rows(queries.resampled_documents(spark, folder).collect(), expected)


@pytest.mark.parametrize(
    "job",
    [
        queries.whitened_embeddings,
        queries.contamination_report,
        queries.resampled_documents,
    ],
)
def test_empty_input_produces_empty_report(spark, folder, tmp_path, job):
    for filename in ("documents.parquet", "benchmark.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{folder}/{filename}").empty_table(), tmp_path / filename
        )
    assert job(spark, str(tmp_path)).collect() == []
