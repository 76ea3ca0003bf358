"""Tests that no job truncates a 20 MB document. All text and the email address are synthetic."""

import hashlib
import math
import random
import string
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plotscout.llm import queries
from tests.llm.corpus import generate_text
from tests.llm.test_toxicity import INSULTS, make_toxic_text

WORD_COUNT = 2_000_000
# IDs of the long document, a copy with a different last character, and an excerpt of its end.
LONG, ALMOST, QUOTE = 1001, 1002, 1003
JOBS = (
    queries.repeated_passage_report,
    queries.language_model_scores,
    queries.sentence_piece_ids,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.personal_data_report,
    queries.near_duplicate_groups,
    queries.exact_duplicate_groups,
    queries.packed_pieces,
)


@pytest.fixture(scope="module")
def text():
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(5000)
    ]
    return " ".join([*rng.choices(vocabulary, k=WORD_COUNT - 1), "jo@example.org"])


@pytest.fixture(scope="module")
def report(spark, text, tmp_path_factory):
    """Run the jobs in a thread pool and yield a function returning a job's rows for a document."""
    input_dir = tmp_path_factory.mktemp("long")
    texts = {
        n: make_toxic_text(n, INSULTS) if n < 20 else generate_text(n, 60)
        for n in range(100)
    }
    texts |= {
        LONG: text,
        ALMOST: text[:-1] + "x",
        QUOTE: " ".join(text[-999:].split()[-60:]),
    }
    docs = pa.table({"doc_id": [*texts], "text": [*texts.values()]})
    toxic = [int(n < 20) for n in range(100)]
    labels = pa.table(
        {"doc_id": range(100), "toxic": toxic, "quality": [1 - n for n in toxic]}
    )
    pq.write_table(docs, input_dir / "documents.parquet", row_group_size=101)
    pq.write_table(labels, input_dir / "labels.parquet")

    def run_job(job):
        return job(spark.newSession(), str(input_dir)).drop("ids").collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(run_job, job) for job in JOBS}
        yield lambda job, doc_id=LONG: [
            row for row in futures[job].result() if row.doc_id == doc_id
        ]
        pool.shutdown(cancel_futures=True)


def test_finds_repeated_passages_through_last_word(report):
    counts = [
        report(queries.repeated_passage_report, n)[0][1:3]
        for n in (LONG, ALMOST, QUOTE)
    ]
    assert counts == [(WORD_COUNT, 0), (WORD_COUNT, WORD_COUNT - 1), (60, 60)]


def test_language_model_scores_every_token(report):
    (row,) = report(queries.language_model_scores)
    assert row.n_tokens == WORD_COUNT + 1 and -math.inf < row.score < 0


def test_sentencepiece_ids_match_runtime_and_round_trip(report):
    (row,) = report(queries.sentence_piece_ids)
    assert row.matches_runtime and row.round_trips and row.n_tokens > WORD_COUNT


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.quality_scores])
def test_classifier_score_is_stable_under_single_character_edit(report, job):
    (original,), (edited,) = report(job), report(job, ALMOST)
    assert 0 <= original.score <= 1 and original.score == pytest.approx(
        edited.score, abs=0.01
    )


def test_detects_email_at_end_of_document(report, text):
    (row,) = report(queries.personal_data_report)
    assert row.spans == f"email:{text.rindex(' ') + 1}:{len(text)}"


def test_last_character_edit_is_near_duplicate_but_not_exact(report, text):
    assert report(queries.near_duplicate_groups, ALMOST)[0].component_id == LONG
    assert report(queries.exact_duplicate_groups, ALMOST)[0].keep_id == ALMOST
    digest = hashlib.sha256(text.replace(" ", "").encode()).hexdigest()
    assert report(queries.exact_duplicate_groups)[0].text_sha256 == digest


def test_packed_chunks_are_contiguous(report):
    chunks = sorted(report(queries.packed_pieces), key=lambda chunk: chunk.start)
    ends = [chunk.start + chunk.length for chunk in chunks]
    assert [chunk.start for chunk in chunks] == [0, *ends[:-1]]
    assert ends[-1] == chunks[0].doc_tokens > WORD_COUNT
