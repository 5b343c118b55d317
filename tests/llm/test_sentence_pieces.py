from __future__ import annotations

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from acopio.llm import queries
from acopio.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from acopio.llm.word_cache import get_tokenizer_path
from acopio.sources.tables import local_table
from tests.llm.support import make_documents, edge_case_rows, read_sample_rows
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [*"abcz \n\t.=é漢𓀀▁\0", "    ", "the", "ing", "<s>", "<0x41>", "2024"]


def build_unigram_model() -> bytes:
    """Serialize a synthetic model: all short strings over a small alphabet, with random scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        score_field = b"\x15" + struct.pack("<f", score)
        return encode_field(
            1, encode_field(1, text.encode()) + score_field + bytes([0x18, piece_type])
        )

    rng = random.Random(0)
    texts = [
        "".join(letters) for n in (1, 2, 3) for letters in product("▁abcé", repeat=n)
    ]
    pieces = [
        encode_piece(text, -rng.randrange(8, 80) / 8) for text in [*texts, "zz", "the"]
    ]
    return (
        encode_piece("<unk>", 0, 2)
        + b"".join(pieces)
        + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def codecs(request, model_path):
    model_bytes = (
        Path(model_path).read_bytes()
        if request.param == "bpe"
        else build_unigram_model()
    )
    return PieceCodec(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=4)
)
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_sample_encoding_matches_sentencepiece(spark, data_root, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = [
        (i, ids := reference.encode(t), True, len(ids))
        for i, t in read_sample_rows(data_root)
    ]
    assert_same_rows(queries.sentence_pieces(spark, f"{data_root}/sf0.01"), expected)


def test_edge_case_rows_round_trip(spark, model_path):
    encoded_df = encode_texts(make_documents(spark, edge_case_rows()), model_path)
    assert all(row.round_trip for row in encoded_df.select("round_trip").collect())
    assert_same_rows(
        decode_ids(encoded_df, model_path), [(i, t or "") for i, t in edge_case_rows()]
    )


def test_literal_whitespace_marker_fails_round_trip_check(spark, model_path):
    assert (
        not encode_texts(make_documents(spark, [(1, "a▁b")]), model_path)
        .first()
        .round_trip
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model_path):
    rows = [
        (1, None),
        (2, [1, 264, 2]),
        (3, [264, None, -5, 10**6]),
        (4, [264, 3 + 0xFF]),
    ]
    decoded_df = decode_ids(
        local_table(spark, rows, "doc_id bigint, ids array<int>"), model_path
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, "a"),
        (3, "a ⁇  ⁇  ⁇ "),
        (4, "a�"),
    ]


def test_handles_empty_input(spark, model_path):
    assert (
        decode_ids(
            encode_texts(make_documents(spark, []), model_path), model_path
        ).collect()
        == []
    )
