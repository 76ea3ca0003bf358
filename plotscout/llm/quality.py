"""A quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plotscout.llm.arrays import mix64, parent_indices, ranges
from plotscout.llm.documents import sample_labelled_documents
from plotscout.llm.ftrl import FtrlConfig, LinearModel, SparseMatrix, train
from plotscout.llm.text import WORD_AND_PUNCT_BYTE_TABLE, PhraseHasher, Words, split

# Row normalization hides text length and repetitiveness, so both are added as binned features.
_LENGTH_BIN_EDGES = 2 ** np.arange(8)
_DIVERSITY_BIN_EDGES = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5])
# Map uppercase to "A", digits to "0", and lowercase or non-ASCII bytes to "a". Keep punctuation.
_CHARACTER_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_ngram_size: int = 2,
    sample_rows: int = 30_000,
    config: FtrlConfig = FtrlConfig(),
) -> LinearModel:
    """Train a quality classifier from `labels` (`doc_id`, and `label`: 1 for good, 0 for poor).

    At most `sample_rows` labelled documents are sampled by id hash. Null ids and labels are
    ignored, and conflicting labels for the same id or text are averaged. With no labels, every
    text scores 0.5. Scores depend only on `text`; see `LinearModel.score`.
    """
    featurize = partial(ngram_features, longest=max_ngram_size)
    return train(
        sample_labelled_documents(docs, labels, sample_rows), featurize, config
    )


def ngram_features(texts: pa.Array, longest: int) -> SparseMatrix:
    """Build hashed token and word-shape n-gram features, plus length and diversity bins.

    Tokens are words and punctuation runs. Each n-gram block is normalized to unit length per row.
    """
    tokens = split(texts, WORD_AND_PUNCT_BYTE_TABLE)
    words = split(texts)
    ngrams = _count_ngrams(tokens, tokens.hashes(), longest, parity=0)
    shapes = _count_ngrams(words, _word_shapes(words), longest, parity=1)

    sum_per_row = partial(np.bincount, ngrams.rows, minlength=len(texts))
    diversity = (sum_per_row() + 1) / (sum_per_row(ngrams.values) + 1)
    bin_features = np.hstack(
        [
            words.counts[:, None] < _LENGTH_BIN_EDGES,
            diversity[:, None] < _DIVERSITY_BIN_EDGES,
        ]
    )
    return (
        ngrams.unit_rows()
        .beside(shapes.unit_rows())
        .beside(SparseMatrix.named(bin_features))
    )


def _word_shapes(words: Words) -> np.ndarray:
    """Hash each word's first and last character classes and whether it repeats the previous word.

    These features generalize to out-of-vocabulary words.
    """
    char_classes = np.frombuffer(words.data.translate(_CHARACTER_CLASSES), np.uint8)
    hashes = words.hashes()
    is_repeat = (hashes == np.roll(hashes, 1)) & (ranges(0, words.counts) > 0)
    first = char_classes[words.starts].astype(np.int64)
    last = char_classes[words.ends - 1].astype(np.int64)
    return mix64(first << 16 | last << 8 | 2 | is_repeat)


def _count_ngrams(
    words: Words, hashes: np.ndarray, longest: int, parity: int
) -> SparseMatrix:
    """Count hashed n-grams per text, using even or odd column indices according to `parity`."""
    hasher = PhraseHasher(hashes)
    windows = {n: words.windows(n) for n in range(1, longest + 1)}
    rows = np.concatenate([parent_indices(counts) for _, counts in windows.values()])
    ngrams = np.concatenate([hasher(starts, n) for n, (starts, _) in windows.items()])
    return SparseMatrix.counting(rows, ngrams << 1 | parity)
