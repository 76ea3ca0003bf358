"""SentencePiece encoding and decoding using the `tokenizers` library.

The model's protobuf is converted to a `Tokenizer`, including its normalizer, metaspace marker,
piece scores and byte fallback. Unigram models use the scores directly; BPE models use them to rank
merges. The SentencePiece runtime is only used to verify the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from plotscout.llm.arrays import sizes_to_offsets, to_list_array
from plotscout.llm.documents import select_id_and_text
from plotscout.llm.text import slice_batches
from plotscout.llm.tokenizing import (
    WordEncoder,
    cut_before_spaces,
    uncut,
    set_thread_count,
)

WORD_BOUNDARY_MARKER = "▁"
_PIECE_TYPE = ModelProto.SentencePiece
_BATCH_BYTES = 12 << 20
_DECODE_BATCH_SIZE = 256


def encode(
    docs: DataFrame, model_path: str, threads: int = 2, verify: bool = False
) -> DataFrame:
    """Encodes each row's `text`, without BOS or EOS tokens, and returns `doc_id` and `ids`.

    A null or empty text has no ids. Strings such as "<s>" are treated as ordinary text. Rows are
    encoded independently, regardless of their id; other columns are ignored.

    Args:
        threads: Threads per task; `spark.task.cpus` should account for them.
        verify: Adds `matches_runtime`, whether the SentencePiece runtime produces the same ids, and
            `round_trips`, whether they decode to the original text. The round trip fails if
            normalization changes the text, or if it contains the word boundary marker, which
            decodes to a space.
    """
    serialized = Path(model_path).read_bytes()
    model = ModelProto.FromString(serialized)
    split_words = _encodes_words_independently(model)
    decode_table = _build_decode_table(model)
    get_encoder = WordEncoder.shared(docs.sparkSession, build_tokenizer(model))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_thread_count(threads)
        encoder = get_encoder()
        runtime = SentencePieceProcessor(model_proto=serialized) if verify else None
        for batch in slice_batches(batches, _BATCH_BYTES):
            ids = encoder.encode(_pretokenize(batch["text"], split_words))
            for rows in slice_batches([batch.append_column("ids", ids)]):
                result = (
                    _verify_tokenization(rows, encoder.tokenizer, decode_table, runtime)
                    if verify
                    else rows
                )
                yield result.drop_columns("text")

    verification_fields = (
        ", matches_runtime boolean, round_trips boolean" if verify else ""
    )
    return select_id_and_text(docs).mapInArrow(
        encode_batches, f"doc_id long, ids array<int>{verification_fields}"
    )


def decode(encoded: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Sets `text` to the decoded `ids` of each row, and keeps all other columns.

    A null list decodes to an empty string. Control ids, nulls and out-of-vocabulary ids are
    skipped, and a sequence of byte pieces that is not valid UTF-8 becomes replacement characters.
    """
    model = ModelProto.FromString(Path(model_path).read_bytes())
    non_control_ids = np.flatnonzero(
        [piece.type != _PIECE_TYPE.CONTROL for piece in model.pieces]
    )
    decoder_state = build_tokenizer(model), _build_decode_table(model), non_control_ids
    state_broadcast = encoded.sparkSession.sparkContext.broadcast(decoder_state)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        set_thread_count(threads)
        tokenizer, decode_table, decodable_ids = state_broadcast.value
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_decodable = np.isin(flat_ids, decodable_ids)
        row_bounds = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        rows = to_list_array(
            flat_ids[is_decodable], sizes_to_offsets(is_decodable)[row_bounds]
        )
        chunks = (
            rows[start : start + _DECODE_BATCH_SIZE]
            for start in range(0, len(rows), _DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [decode_table.decode(chunk, tokenizer) for chunk in chunks]
        )

    return encoded.withColumn("text", decode_ids("ids"))


def build_tokenizer(model: ModelProto) -> Tokenizer:
    """Converts a unigram or BPE model. Raises `ValueError` if it cannot be reproduced exactly."""
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    unsupported = {
        "word or character pieces": trainer_spec.model_type
        in (TrainerSpec.WORD, TrainerSpec.CHAR),
        "markers at the end of words": trainer_spec.treat_whitespace_as_suffix,
        "unescaped white space": not normalizer_spec.escape_whitespaces,
        "user-defined or unused pieces": any(
            piece.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for piece in model.pieces
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"SentencePiece models with {' and '.join(found)} are not supported"
        )

    # Normalized text has no spaces, so a leading space stops special tokens from matching it.
    tokens = [
        (
            f" {piece.piece}"
            if piece.type in (_PIECE_TYPE.CONTROL, _PIECE_TYPE.UNKNOWN)
            else piece.piece
        )
        for piece in model.pieces
    ]
    if trainer_spec.model_type == TrainerSpec.UNIGRAM:
        vocab = [(token, piece.score) for token, piece in zip(tokens, model.pieces)]
        tokenizer = Tokenizer(
            models.Unigram(vocab, trainer_spec.unk_id, trainer_spec.byte_fallback)
        )
    else:
        tokenizer = Tokenizer(_build_bpe(model, tokens))

    steps = []
    if normalizer_spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(normalizer_spec.precompiled_charsmap))
    if normalizer_spec.remove_extra_whitespaces:
        steps.append(
            normalizers.Replace(
                Regex(rf"\A +|[ {WORD_BOUNDARY_MARKER}]+\z|(?<= ) +"), ""
            )
        )
    if normalizer_spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(WORD_BOUNDARY_MARKER))
    tokenizer.normalizer = normalizers.Sequence(
        [*steps, normalizers.Replace(" ", WORD_BOUNDARY_MARKER)]
    )
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Strip(
                WORD_BOUNDARY_MARKER, left=int(normalizer_spec.add_dummy_prefix)
            ),
            decoders.Replace(tokens[trainer_spec.unk_id], trainer_spec.unk_surface),
            decoders.Metaspace(WORD_BOUNDARY_MARKER, prepend_scheme="never"),
        ]
    )
    return tokenizer


def _build_bpe(model: ModelProto, tokens: list[str]) -> models.BPE:
    """Builds a BPE model that merges any two pieces forming a third, ranked by its score."""
    scores = {
        piece.piece: piece.score
        for piece in model.pieces
        if piece.type == _PIECE_TYPE.NORMAL
    }
    merges = [
        (piece[:split_at], piece[split_at:])
        for piece in scores
        for split_at in range(1, len(piece))
        if piece[:split_at] in scores and piece[split_at:] in scores
    ]
    # The runtime breaks score ties by merging leftmost, which keeps extending the longest prefix.
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)},
        merges,
        unk_token=tokens[model.trainer_spec.unk_id],
        fuse_unk=True,
        byte_fallback=model.trainer_spec.byte_fallback,
    )


def _encodes_words_independently(model: ModelProto) -> bool:
    """Returns whether encoding word by word produces the same ids as encoding the whole text."""
    normalizer_spec = model.normalizer_spec
    pieces = [piece.piece for piece in model.pieces]
    return (
        normalizer_spec.add_dummy_prefix
        and not normalizer_spec.precompiled_charsmap
        and WORD_BOUNDARY_MARKER in pieces
        and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
    )


def _pretokenize(texts: pa.Array, split_words: bool) -> pa.ListArray:
    if not split_words:
        return uncut(texts)
    # Strip the leading space from every word but a text's first; the dummy prefix restores it.
    parts = cut_before_spaces(texts)
    is_first = np.zeros(len(parts.values) + 1, bool)
    is_first[parts.offsets.to_numpy()] = True
    words = pc.if_else(
        is_first[:-1], parts.values, pc.utf8_slice_codeunits(parts.values, 1)
    )
    return pa.ListArray.from_arrays(parts.offsets, words)


class _DecodeTable(NamedTuple):
    """A lookup table from token id to bytes, and whether the model adds a dummy prefix."""

    by_id: pa.Array
    dummy_prefix: bool

    def decode(self, ids: pa.ListArray, tokenizer: Tokenizer) -> pa.Array:
        """Decodes without creating a string per id. Falls back to `tokenizer` on invalid UTF-8."""
        pieces = to_list_array(
            self.by_id.take(ids.flatten()),
            sizes_to_offsets(ids.value_lengths().to_numpy()),
        )
        try:
            texts = pc.binary_join(pieces, b"").cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(tokenizer.decode_batch(ids.to_pylist()), pa.string())
        if self.dummy_prefix:
            without_prefix = pc.utf8_slice_codeunits(texts, 1)
            texts = pc.if_else(
                pc.starts_with(texts, WORD_BOUNDARY_MARKER), without_prefix, texts
            )
        return pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")


def _build_decode_table(model: ModelProto) -> _DecodeTable:
    def piece_to_bytes(piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == _PIECE_TYPE.BYTE:
            return bytes([int(piece.piece.strip("<>"), 16)])
        is_unknown = piece.type == _PIECE_TYPE.UNKNOWN
        return (model.trainer_spec.unk_surface if is_unknown else piece.piece).encode()

    return _DecodeTable(
        pa.array(map(piece_to_bytes, model.pieces)),
        model.normalizer_spec.add_dummy_prefix,
    )


def _verify_tokenization(
    rows: pa.RecordBatch,
    tokenizer: Tokenizer,
    decode_table: _DecodeTable,
    runtime: SentencePieceProcessor,
) -> pa.RecordBatch:
    ids = (row.values.to_numpy() for row in rows["ids"])
    expected = runtime.encode_as_numpy(rows["text"].to_pylist(), num_threads=1)
    matches = pa.array(map(np.array_equal, ids, expected), pa.bool_())
    round_trips = pc.equal(decode_table.decode(rows["ids"], tokenizer), rows["text"])
    return rows.append_column("matches_runtime", matches).append_column(
        "round_trips", round_trips
    )
