"""Tests for encoding and decoding against the SentencePiece library, and for lossless round trips."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import documents
from tests.support import create_df, collect_sorted_rows
from wattsettle.llm.corpus import read_corpus_table
from wattsettle.llm.piece_model import (
    NORMAL,
    TOKENIZER_FILE,
    UNKNOWN,
    read_piece_model,
    load_default_tokenizer,
)
from wattsettle.llm.queries import piece_tokens
from wattsettle.llm.tokenization import PieceCodec, decode_tokens, encode_texts

FRAGMENTS = [
    " ",
    " " * 7,
    "the",
    "ing",
    "a",
    "aa",
    "==",
    "-",
    "\n",
    "\r",
    ");",
    "▁",
    "日本",
    "😀",
    "при",
    "<s>",
    "0",
]


@pytest.fixture(scope="module")
def model():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode, texts)
    )


def test_encode_matches_sentencepiece_for_concatenated_pieces(codec, library, model):
    rng = random.Random(11)
    pieces = list(model.ids_of(NORMAL))
    texts = [
        piece + "".join(rng.choices(pieces, k=2)).replace("▁", "") for piece in pieces
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_for_long_unbroken_strings(codec, library):
    rng = random.Random(14)
    texts = [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("ACGT", "aeinrst", " ", "=-")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_for_random_token_ids(codec, library):
    rng = random.Random(12)
    id_lists = [
        rng.choices([0, 1, 2, 13, 35, *range(259, 300), 31_999], k=rng.randrange(6))
        for _ in range(500)
    ]
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == list(
        map(library.decode, id_lists)
    )


def write_unigram_model(
    path: Path, scores: dict[str, float], collapses_spaces: bool = False
) -> str:
    """Write a SentencePiece unigram model with the given piece scores and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    entries = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(piece, score, NORMAL) for piece, score in scores.items()),
    ]
    path.write_bytes(
        b"".join(entries) + encode_field(3, bytes([0x20, collapses_spaces]))
    )
    return str(path)


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    rng = random.Random(13)
    pieces = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "cab", "cd"]
    path = write_unigram_model(
        tmp_path / "unigram.model", {piece: -rng.uniform(1, 6) for piece in pieces}
    )
    texts = ["".join(rng.choices("aabbccd x", k=rng.randrange(25))) for _ in range(500)]
    texts.append("".join(rng.choices(["abc", "abcabc"], k=400)) + "d")
    encoded = PieceCodec(read_piece_model(path)).encode(pa.array(texts))
    assert encoded.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


def test_rejects_model_that_normalizes_text(tmp_path):
    with pytest.raises(ValueError, match="normalizes"):
        read_piece_model(
            write_unigram_model(
                tmp_path / "altering.model", {"a": -1}, collapses_spaces=True
            )
        )


def test_round_trips_edge_case_rows(spark, model, library):
    texts = [
        "twice",
        "twice",
        None,
        "",
        "  a\x00\n𠜎 ",
        "word " * 300_000,
        "a" * 300_000,
        "a▁b",
    ]
    encoded_df = encode_texts(
        documents(spark, texts, [None, None, *range(6)]), model, verify=True
    )
    expected_ids = [tuple(library.encode(text or "")) for text in texts]
    assert [row[1:] for row in collect_sorted_rows(encoded_df)] == [
        (ids, len(ids), ids != expected_ids[-1]) for ids in expected_ids
    ]
    assert [
        text for _, text in collect_sorted_rows(decode_tokens(encoded_df, model))
    ] == [*(text or "" for text in texts[:-1]), "a b"]
    assert encode_texts(documents(spark, []), model).isEmpty()


def test_decode_handles_null_and_invalid_token_ids(spark, model):
    tokens_df = create_df(
        spark,
        "doc_id long, token_ids array<int>",
        [(1, None), (2, [None, 10**6]), (3, [258])],
    )
    assert collect_sorted_rows(decode_tokens(tokens_df, model)) == [
        (1, ""),
        (2, " ⁇  ⁇ "),
        (3, "\ufffd"),
    ]


def test_query_matches_sentencepiece_and_round_trips(spark, small_dir, library):
    texts = collect_sorted_rows(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, tuple(library.encode(text)), True) for doc_id, text in texts]
    assert (
        collect_sorted_rows(
            piece_tokens(spark, small_dir), "doc_id", "token_ids", "round_trip"
        )
        == expected
    )
