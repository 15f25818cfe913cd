"""Tests for token count parity with the reference tokenizers and cache behaviour across runs."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelhouse.llm.queries import document_token_counts
from parcelhouse.llm.token_counts import TokenCountCache, TokenCounter, count_tokens
from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, to_sorted_tuples

BYTE_BPE_FILE = "byte_bpe_50k.json"


def get_reference_token_counts(path, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        return [
            len(ids)
            for ids in SentencePieceProcessor(model_file=str(path)).encode(texts)
        ]
    return [
        len(ids)
        for ids in Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name", [BYTE_BPE_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(tokenizer_dir, name):
    rng = random.Random(1)
    fragments = [*"   \n\taéÅ日7.'", "'s", "the", "\x85", "\xa0", " ", "<|endoftext|>"]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=12)) for _ in range(3_000)
    ]
    counts = TokenCounter(tokenizer_dir / name).count(pa.array(texts))
    assert counts.to_pylist() == get_reference_token_counts(tokenizer_dir / name, texts)


@pytest.mark.parametrize("bound", [1_000, -1])
def test_counts_all_edge_case_rows_and_caches_each_text_once(
    spark, tokenizer_dir, tmp_path, monkeypatch, bound
):
    monkeypatch.setattr("parcelhouse.operators.joins.BROADCAST_ROWS", bound)
    path = tokenizer_dir / BYTE_BPE_FILE
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS, "digest", "n_tokens"), path, str(tmp_path)
    )
    expected = zip(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS),
        (len(text.encode()) for text in texts),
        get_reference_token_counts(path, texts),
    )
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(expected)
    assert TokenCountCache(
        spark, str(tmp_path), TokenCounter(path).version
    ).read().count() == len(set(texts))


def test_cached_counts_are_reused_only_for_same_tokenizer(
    spark, tokenizer_dir, tmp_path
):
    cache = TokenCountCache(
        spark, str(tmp_path), TokenCounter(tokenizer_dir / BYTE_BPE_FILE).version
    )
    # A fake cached count proves the text is not re-encoded. The entry is duplicated to simulate two concurrent runs.
    cache.append(
        spark.range(2).select(
            F.unhex(F.sha2(F.lit("one"), 256)).alias("digest"),
            F.expr("99L AS n_tokens"),
        )
    )
    docs_df = documents(spark, [(1, "ONE"), (2, "two")])
    assert to_sorted_tuples(
        count_tokens(docs_df, tokenizer_dir / BYTE_BPE_FILE, str(tmp_path), F.lower)
    ) == [(1, 3, 99), (2, 3, 1)]
    assert cache.read().count() == 3
    piece_counts_df = count_tokens(
        docs_df, tokenizer_dir / "piece_bpe_32k.model", str(tmp_path), F.lower
    )
    assert to_sorted_tuples(piece_counts_df) == [(1, 3, 1), (2, 3, 1)]


def test_empty_input_returns_no_counts(spark, tokenizer_dir, tmp_path):
    assert (
        count_tokens(
            documents(spark, []), tokenizer_dir / BYTE_BPE_FILE, str(tmp_path)
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference(spark, sample, tokenizer_dir):
    doc_ids, texts = zip(
        *spark.read.parquet(f"{sample.path}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    counts = get_reference_token_counts(tokenizer_dir / BYTE_BPE_FILE, texts)
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    assert to_sorted_tuples(
        document_token_counts(spark, sample.path)
    ) == to_sorted_tuples(expected)
