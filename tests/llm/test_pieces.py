"""Tests for transducer parity with the SentencePiece library and lossless round trips."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from parcelhouse.llm.corpus import PIECE_MODEL
from parcelhouse.llm.piece_model import PieceType, read_piece_model
from parcelhouse.llm.pieces import PieceTransducer, decode_documents, encode_documents
from parcelhouse.llm.queries import document_pieces
from tests.llm.texts import EDGE_CASE_ROWS, documents, to_sorted_tuples


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_dir / PIECE_MODEL))


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return read_piece_model(tokenizer_dir / PIECE_MODEL)


def write_unigram_model(
    path, piece_scores: dict[str, float], piece_type: PieceType = PieceType.NORMAL
):
    """Write a synthetic unigram model file with byte fallback and extra whitespace removal enabled."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, type_code: PieceType) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, type_code]),
        )

    entries = [
        encode_piece("<unk>", 0, PieceType.UNKNOWN),
        *(encode_piece(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)),
    ]
    entries += [
        encode_piece(text, score, piece_type) for text, score in piece_scores.items()
    ]
    path.write_bytes(
        b"".join(entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )
    return path


def test_random_piece_sequences_match_reference_bpe(model, library):
    rng = random.Random(1)
    fragments = [piece.text for piece in model.pieces] + [
        " " * n for n in range(1, 40)
    ] * 40
    texts = [
        "".join(rng.choices(fragments, k=6)) + chr(rng.randrange(0xD000))
        for _ in range(4_000)
    ]
    assert PieceTransducer(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("unit", ["z", " ", "-", "=-", "haha", "на", "🙂"])
def test_long_runs_without_split_points_match_reference_bpe(model, library, unit):
    texts = ["before", f"a{unit * 20_001}b {unit * 300}", "between", unit * 7_000]
    assert PieceTransducer(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_unigram_model_selects_lowest_cost_segmentation(tmp_path):
    rng = random.Random(2)
    vocabulary = "▁ a b c ▁a ab bc ca abc ▁ab cab b▁c".split()
    path = write_unigram_model(
        tmp_path / "toy.model", {text: -rng.uniform(1, 9) for text in vocabulary}
    )
    texts = [
        "".join(rng.choices("abcabc  é", k=length % 20)) for length in range(1_000)
    ] + ["abc" * 400]
    encoded = PieceTransducer(read_piece_model(path)).encode(pa.array(texts))
    assert encoded.to_pylist() == SentencePieceProcessor(model_file=str(path)).encode(
        texts
    )


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        read_piece_model(
            write_unigram_model(
                tmp_path / "toy.model", {"<tool>": 0}, PieceType.USER_DEFINED
            )
        )


def test_edge_case_rows_round_trip(spark, model, library):
    encoded_df = encode_documents(
        documents(spark, EDGE_CASE_ROWS, "ids", "it"), model
    ).cache()
    expected = [
        (doc_id, ids := library.encode(text or ""), len(ids), True)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(expected)
    assert to_sorted_tuples(decode_documents(encoded_df, model)) == to_sorted_tuples(
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )
    encoded_df.unpersist()
    assert encode_documents(documents(spark, []), model).collect() == []


def test_decode_handles_null_control_and_invalid_ids(model, library):
    hello_ids = library.encode("Hello")
    transducer = PieceTransducer(model)
    ids = pa.array(
        [
            None,
            [],
            [1, *hello_ids, 2],
            [*hello_ids, None, 99_999, -3],
            [library.piece_to_id("<0xFF>")],
        ]
    )
    assert transducer.decode(ids).to_pylist() == [
        "",
        "",
        "Hello",
        "Hello" + " ⁇ " * 3,
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert transducer.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_sample_corpus_matches_reference(spark, sample, library):
    texts = dict(
        spark.read.parquet(f"{sample.path}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    encoded = document_pieces(spark, sample.path).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in encoded} == dict(
        zip(texts, library.encode(list(texts.values())))
    )
    assert all(row["round_trip"] for row in encoded)
