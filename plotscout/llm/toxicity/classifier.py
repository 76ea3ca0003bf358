"""Train a toxicity classifier on probabilistic labels from weak supervision."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from plotscout.llm.arrays import to_list_array
from plotscout.llm.documents import (
    select_id_and_text,
    sample_labelled_documents,
    sample_by_id,
)
from plotscout.llm.ftrl import FtrlConfig, LinearModel, SparseMatrix, train
from plotscout.llm.text import iter_row_slices
from plotscout.llm.toxicity.label_model import LabelModel, fit_label_model
from plotscout.llm.toxicity.lexicons import learn_lexicons
from plotscout.llm.toxicity.voters import Terms, LabelingFunctions
from plotscout.operators.frames import summarize


class ToxicityModel(NamedTuple):
    voters: LabelingFunctions
    label_model: LabelModel
    classifier: LinearModel

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Set `output_col` to the probability that the text is toxic; see `LinearModel.score`."""
        return self.classifier.score(docs, output_col)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score strictly below `threshold`, unchanged."""
        return docs.where(
            self.classifier.probability(docs.sparkSession, "text") < threshold
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    config: FtrlConfig = FtrlConfig(l1=0.2),
) -> ToxicityModel:
    """Fit a toxicity model using any number of `labels` (`doc_id` and `label`, where 1 is toxic).

    1. Learn lexicons from labeled documents to extend the built-in lexicon and regex labeling
       functions.
    2. Apply the labeling functions to all documents and fit the label model to the vote patterns.
    3. Label a sample with the posteriors and train a linear classifier on word and vote features.

    Steps 1 and 3 each use at most `sample_rows` IDs, sampled by hash. Null IDs and labels are
    treated as unlabeled, and conflicting labels for an ID are averaged. With no labels, supervision
    comes only from the built-in labeling functions; with no documents, every text scores 0.5.
    Scores depend only on `text`.
    """
    voters = LabelingFunctions.including(
        learn_lexicons(sample_labelled_documents(docs, labels, sample_rows))
    )

    @arrow_udf("array<tinyint>")
    def votes_udf(texts: pa.Array) -> pa.Array:
        votes = _compute_votes(voters, texts)
        return to_list_array(votes.ravel(), np.arange(len(texts) + 1) * votes.shape[1])

    doc_labels_df = summarize(labels, ["doc_id"], "round(avg(double(label))) AS label")
    votes_df = select_id_and_text(docs).select(
        "doc_id", votes_udf("text").alias("votes")
    )
    patterns_df = (
        votes_df.join(doc_labels_df, "doc_id", "left").groupBy("votes", "label").count()
    )
    label_model = fit_label_model(patterns_df, len(voters.names))

    @arrow_udf("double")
    def posterior_udf(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(_compute_votes(voters, texts)))

    sample_df = sample_by_id(docs, docs.select("doc_id").distinct(), sample_rows)
    train_df = sample_df.select("text", posterior_udf("text").alias("label"))
    return ToxicityModel(
        voters, label_model, train(train_df, partial(_extract_features, voters), config)
    )


def _compute_votes(voters: LabelingFunctions, texts: pa.Array) -> np.ndarray:
    votes = np.zeros((len(texts), len(voters.names)), np.int8)
    for row_slice in iter_row_slices(texts):
        votes[row_slice] = voters.vote(texts[row_slice], Terms.of(texts[row_slice]))
    return votes


def _extract_features(voters: LabelingFunctions, texts: pa.Array) -> SparseMatrix:
    terms = Terms.of(texts)
    word_features = SparseMatrix.counting(
        terms.texts, terms.hashes[0][terms.words]
    ).unit_rows()
    return word_features.beside(SparseMatrix.named(voters.vote(texts, terms)))
