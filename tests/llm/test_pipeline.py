"""End-to-end tests for the corpus pipeline. The toxic text and email address are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from plotscout.runtime import scratch_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.test_packing import TOKENIZER
from tests.llm.test_toxicity import INSULTS, make_toxic_text


def write_labels(directory, toxic_ids, clean_ids):
    labels = pa.array([1] * len(toxic_ids) + [0] * len(clean_ids), pa.int32())
    table = pa.table(
        {"doc_id": pa.array([*toxic_ids, *clean_ids], pa.int64()), "toxic": labels}
    )
    pq.write_table(table, directory / "labels.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    long_text = generate_text(500, 4000)
    injected_rows = [
        (500, long_text),
        (501, long_text + "\n"),
        (502, long_text + " more"),
        (503, "mail a@b.test now"),
    ]
    rows = [
        (n, make_toxic_text(n, INSULTS) if n < 20 else generate_text(n, 60))
        for n in range(200)
    ]
    write_labels(tmp_path, range(10), range(20, 100))
    docs_df = documents(spark, rows + injected_rows + make_edge_case_rows()).withColumn(
        "n_chars", length("text")
    )

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = scratch_table(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids.append({row.doc_id for row in removed_df.collect()})
    assert removed_ids == [set(range(20)), {500, 9000, 9001, 9020, None}, {502}, set()]
    assert docs_df.where("doc_id = 503").select("text", "n_chars").first() == (
        "mail [EMAIL] now",
        16,
    )

    chunk = (
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        .where("doc_id = 503")
        .first()
    )
    assert (
        TOKENIZER.decode(np.frombuffer(chunk.ids, "<u4")[:-1].tolist())
        == "mail [EMAIL] now"
    )


def test_handles_empty_input_and_preserves_session_conf(spark, tmp_path):
    write_labels(tmp_path, [], [])
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    session, (unset_key, preset_key) = (
        spark.newSession(),
        corpus_pipeline.SMALL_BATCH_CONF,
    )
    session.conf.set(preset_key, "99")
    assert corpus_pipeline.run(session, str(tmp_path)).collect() == []
    assert (session.conf.get(unset_key, None), session.conf.get(preset_key)) == (
        None,
        "99",
    )
