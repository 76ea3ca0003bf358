"""Parity tests between the `tokenizers`-based implementation and the SentencePiece runtime."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from plotscout.llm.sentence_pieces import build_tokenizer, decode, encode
from plotscout.llm.tokenizing import get_tokenizer_path
from tests.checks import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns

MODEL_PATH = get_tokenizer_path("piece_bpe_32k.model")
TEXT_FRAGMENTS = [
    " ",
    " ",
    " " * 9,
    "\n",
    "\t",
    "the",
    "ing",
    "é",
    "ﬁ",
    "Ｘ",
    "7",
    "<s>",
    "<unk>",
    "𓀀",
    "▁",
]


def generate_fragment_rows(fragments, num_rows=600):
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for n in range(num_rows)
    ]


def make_unigram_model(byte_fallback, normalise):
    """Build a small unigram model with synthetic pieces and scores."""
    model = ModelProto()
    piece_type = ModelProto.SentencePiece
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    if normalise:
        rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        charsmap = ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = charsmap
    model.normalizer_spec.remove_extra_whitespaces = normalise
    model.pieces.add(piece="<unk>", type=piece_type.UNKNOWN)
    for token in ("<s>", "</s>"):
        model.pieces.add(piece=token, type=piece_type.CONTROL)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_type.BYTE)
    for piece in [*"▁theingéfX", "▁the", "▁t", "he", "ing", "in", "fi", "ein", "gt"]:
        model.pieces.add(piece=piece, score=-random.Random(piece).uniform(2, 9))
    return model


def test_token_ids_match_runtime_and_round_trip(spark):
    rows = (
        generate_fragment_rows(TEXT_FRAGMENTS)
        + [(1000 + n, "a" + " " * n) for n in range(70)]
        + make_edge_case_rows()
    )
    processor = SentencePieceProcessor(model_file=MODEL_PATH)
    result_df = decode(
        encode(documents(spark, rows), MODEL_PATH, verify=True), MODEL_PATH
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (n, processor.encode(t), True, "▁" not in t, t.replace("▁", " "))
        for n, t in texts
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("normalise", [False, True])
def test_unigram_models_match_runtime(spark, tmp_path, byte_fallback, normalise):
    path = tmp_path / "unigram.model"
    path.write_bytes(make_unigram_model(byte_fallback, normalise).SerializeToString())
    rows = generate_fragment_rows(TEXT_FRAGMENTS[:-1])
    processor = SentencePieceProcessor(model_file=str(path))
    result_df = decode(encode(documents(spark, rows, 1), str(path)), str(path))
    expected = [
        (n, processor.encode(t), processor.decode(processor.encode(t))) for n, t in rows
    ]
    assert_same_rows(result_df.collect(), expected)


def test_decode_handles_null_special_and_invalid_ids(spark):
    rows = [
        (0, None),
        (1, []),
        (2, [1, 272, None, -4, 99_999, 2]),
        (3, [272, 3 + 0xFF]),
    ]
    encoded_df = add_conflicting_columns(
        spark.createDataFrame(rows, "n int, given array<int>")
    )
    result = (
        decode(encoded_df.withColumn("ids", encoded_df.given), MODEL_PATH)
        .orderBy("n")
        .collect()
    )
    assert [row.text for row in result] == ["", "", "the", "the�"]


def test_decode_matches_tokenizer_across_vocabulary(spark):
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    valid_utf8_ids = [0, *range(3, 3 + 0x80), *range(3 + 0x100, len(model.pieces))]
    rows = [
        [first, second]
        for first, second in zip(valid_utf8_ids, reversed(valid_utf8_ids))
    ]
    rows.append([3 + byte for byte in "▁é𓀀▁".encode()])
    result = decode(
        spark.createDataFrame(list(zip(rows)), "ids array<int>"), MODEL_PATH
    ).collect()
    assert [row.text for row in result] == build_tokenizer(model).decode_batch(rows)


def test_rejects_unsupported_model():
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    model.trainer_spec.treat_whitespace_as_suffix = True
    with pytest.raises(ValueError, match="end of words"):
        build_tokenizer(model)


def test_handles_empty_input(spark):
    assert decode(encode(documents(spark, []), MODEL_PATH), MODEL_PATH).collect() == []
