"""Pack documents into training sequences with balanced attention cost and minimal padding."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from plotscout.llm.arrays import to_binary_array, sizes_to_offsets
from plotscout.llm.documents import deal, select_docs_with_id
from plotscout.llm.text import iter_row_slices
from plotscout.llm.tokenizing import (
    WordEncoder,
    cut_before_spaces,
    uncut,
    set_thread_count,
)
from plotscout.operators.frames import summarize

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)
# Per-row overhead added to the text size, so that groups of short texts also stay bounded.
_ROW_BYTES = 64
_ENCODE_BYTES = 4 << 20


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def attention_cost(length: int, model_width: int = 1024) -> float:
    """Estimate a piece's compute cost, in units of one token's dense-layer cost.

    Assumes attention is masked to the piece. A transformer layer of width d takes about 24 d^2
    operations per token and 4 d per token pair.
    """
    return length + length * length / (6 * model_width)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    cost_fn: Callable[[int], float] = attention_cost,
    group_bytes: int = 12 << 20,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack the token ids into sequences.

    Documents are hash-partitioned by id into groups of about `group_bytes` of text. Each group is
    packed by `balance` and has less than one sequence of padding. The layout does not depend on
    the input's order or partitioning; ties are broken by the smaller id.

    A null or empty text is encoded as `eos_id` alone. Special-token strings are parsed as defined
    in the tokenizer file. Rows with a null id are dropped, and duplicate rows are packed once per
    occurrence. Other columns are ignored.

    Returns:
        One row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`
        tokens, its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian
        32-bit integers.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    texts_df = select_docs_with_id(docs)
    (total_bytes,) = texts_df.select(
        F.sum(octet_length("text").cast("long") + _ROW_BYTES)
    ).first()
    num_groups = (total_bytes or 0) // group_bytes + 1
    get_encoder = WordEncoder.shared(
        docs.sparkSession, Tokenizer.from_file(tokenizer_path)
    )

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, lengths = _tokenize(get_encoder(), group["text"].combine_chunks(), eos_id)
        pieces = Piece(
            *np.array(sorted(balance(lengths.tolist(), capacity, cost_fn))).T
        )
        return pa.table(
            {
                "doc_id": group["doc_id"].take(pieces.document),
                "start": pieces.start,
                "length": pieces.length,
                "doc_tokens": lengths[pieces.document],
                "sequence_id": pieces.sequence * num_groups + key[0].as_py(),
                "offset": pieces.offset,
                "ids": to_binary_array(ids, 4 * sizes_to_offsets(pieces.length)),
            }
        )

    return deal(texts_df, xxhash64("doc_id"), num_groups).applyInArrow(
        pack_group, _PIECES_SCHEMA
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids` and piece `lengths` for attention masking."""
    sorted_pieces_expr = (
        "array_sort(collect_list(struct(offset, length, ids))) AS pieces"
    )
    return summarize(pieces_df, ["sequence_id"], sorted_pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (head, piece) -> concat(head, piece)) AS ids",
        "pieces.length AS lengths",
    )


def _tokenize(
    encoder: WordEncoder, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    set_thread_count(1)
    tokenizer = encoder.tokenizer
    pre_tokenizer = tokenizer.pre_tokenizer
    can_split_on_spaces = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and tokenizer.normalizer is None
        and not any(
            token.rstrip or " " in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    split_fn = cut_before_spaces if can_split_on_spaces else uncut
    slices = iter_row_slices(texts, _ENCODE_BYTES)
    encoded = pa.concat_arrays(
        [encoder.encode(split_fn(texts[rows])) for rows in slices]
    )
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy().view("<u4"), offsets[1:], eos_id)
    return ids, np.diff(offsets) + 1


def balance(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float]
) -> Iterator[Piece]:
    """Bin-pack documents into the minimum number of sequences.

    Long documents first fill whole sequences. Remainders are assigned, longest first, to the
    lowest-cost sequence with enough space. Any that do not fit are split to fill the gaps.
    """
    num_shared = -(-sum(length % capacity for length in lengths) // capacity)
    full_sequence_ids = count(num_shared)
    for document, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            yield Piece(document, start, capacity, next(full_sequence_ids), 0)

    available = [
        (0.0, sequence, 0) for sequence in range(num_shared)
    ]  # (cost, sequence, used)
    deferred = []  # (used, sequence, cost): currently too full, least used first
    unassigned = []
    remainders = [
        (-(length % capacity), document) for document, length in enumerate(lengths)
    ]
    for neg_size, document in sorted(
        remainder for remainder in remainders if remainder[0]
    ):
        size = -neg_size
        start = lengths[document] + neg_size
        while deferred and deferred[0][0] + size <= capacity:
            heapq.heappush(available, heapq.heappop(deferred)[::-1])
        if not available:
            unassigned.append((document, start))
            continue
        sequence_cost, sequence, used = heapq.heappop(available)
        yield Piece(document, start, size, sequence, used)
        heapq.heappush(deferred, (used + size, sequence, sequence_cost + cost_fn(size)))

    gaps = [(used, sequence) for used, sequence, _ in deferred]
    gaps += [(used, sequence) for _, sequence, used in available]
    heapq.heapify(gaps)
    for document, start in unassigned:
        while start < lengths[document]:
            used, sequence = gaps[0]
            size = min(lengths[document] - start, capacity - used)
            yield Piece(document, start, size, sequence, used)
            heapq.heapreplace(gaps, (used + size, sequence))
            start += size
