"""Tests that the unigram tokenizer matches the SentencePiece encoder and round-trips text exactly."""

import random
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tellerflow.llm import unigram
from tellerflow.llm.double_array import DoubleArrayTrie
from tellerflow.llm.queries import PIECE_MODEL, sentence_pieces
from tellerflow.llm.tokenizing import vocabulary_file
from tellerflow.llm.unigram import (
    MARKER,
    SCORE_UNIT,
    UNKNOWN_SURFACE,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df, values

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(vocabulary_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(vocabulary_file(PIECE_MODEL)))


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize scored pieces as a SentencePiece model protobuf with byte fallback and no normalisation."""

    def encode_field(field_number: int, body: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(body)]) + body

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{value:02X}>", 0, 6) for value in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return b"".join(
        [
            *pieces,
            encode_field(2, unigram_with_byte_fallback),
            encode_field(3, preserve_whitespace),
        ]
    )


@pytest.mark.parametrize("extra", [{}, {f"of{MARKER}the": -1.5, f"e{MARKER}": -2.25}])
def test_ids_match_sentencepiece_for_unigram_model(
    model, library, data_dir, tmp_path, monkeypatch, extra
):
    monkeypatch.setattr(unigram, "_LATTICE_BYTES", 997)
    # Round scores to multiples of 0.25, which sum exactly in SentencePiece's float32 and produce many ties.
    piece_ids = range(259, library.get_piece_size())
    scores = {
        library.id_to_piece(i): round(model.scores[i] * SCORE_UNIT * 4) / 4
        for i in piece_ids
    }
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(serialize_unigram_model(scores | extra))
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()[:100]
        + EDGE_CASE_TEXTS[1:]
        + [" " * 50 + "a "]
    )
    (ids,) = PieceModel.load(model_path).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=str(model_path)).encode(
        texts
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none() | st.text() | st.text(f" {MARKER}ab<s>\n"), min_size=1, max_size=4
    )
)
def test_encode_decode_round_trip(model, texts):
    (decoded,) = model.decode(*model.encode(pa.array(texts, pa.string())))
    assert decoded.cast(pa.string()).to_pylist() == texts


@HYPOTHESIS_SETTINGS
@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=4)), st.text("ab\x00é", max_size=30)
)
def test_trie_finds_every_key_at_every_position(keys, text):
    key_ids = {key.encode(): i for i, key in enumerate(keys)}
    data = text.encode() + b"\xff"
    matches = DoubleArrayTrie.build(key_ids).matches(np.frombuffer(data, np.uint8))
    actual = {
        (start, length, key_id)
        for length, starts, ids in matches
        for start, key_id in zip(starts, ids)
    }
    positions = range(len(data))
    assert actual == {
        (pos, len(key), i)
        for key, i in key_ids.items()
        for pos in positions
        if data.startswith(key, pos)
    }


def test_edge_case_rows_preserve_columns_and_decode_with_sentencepiece(
    spark, model, library
):
    long_text = " ".join(generate_words(random.Random(1), 300_000))
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate([*EDGE_CASE_TEXTS, long_text]),
                (None, "twice"),
                (None, "twice"),
            ],
        )
    )
    encoded_df = encode_pieces(docs_df, model, output="words")
    assert encoded_df.columns == docs_df.columns
    rows = (
        decode_pieces(encoded_df, model, ids="words", output="start")
        .select("text", "words", "start")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for text, ids, decoded in rows:
        assert decoded == text and (
            ids is None if text is None else library.decode(ids) == text
        )


def test_decodes_special_and_invalid_ids(spark, model, library):
    hello_id = library.piece_to_id(f"{MARKER}Hello")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        [hello_id, library.eos_id()],
        [utf8_lead_byte_id],
        [None],
        [-1],
        [10**6],
        [library.unk_id()],
    ]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id long, piece_ids array<int>", enumerate(id_lists)), model
    )
    assert values(decoded_df, "doc_id", "text") == list(
        enumerate(["Hello", "�", *[UNKNOWN_SURFACE] * 4])
    )


def test_sample_corpus_round_trips(spark, data_dir):
    assert set(values(sentence_pieces(spark, data_dir), "round_trip")) == {True}
