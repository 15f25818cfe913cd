"""Tests for Stupid Backoff scoring against a recursive pure-Python reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from parcelhouse.llm.backoff import BackoffConfig, compute_backoff_scores
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows


def padded(text: str | None, order: int) -> list[str]:
    return ["^"] * order + re.findall(r"\w+", (text or "").lower())


def ngrams(text: str | None, order: int) -> Counter:
    """Count all n-grams up to `order`. The empty n-gram counts words, and start-token n-grams count documents."""
    words = padded(text, order)
    counts = Counter(
        tuple(words[end - n : end])
        for end in range(order + 1, len(words) + 1)
        for n in range(order + 1)
    )
    return counts + Counter(("^",) * n for n in range(1, order) if counts)


def compute_expected_score(
    doc_id: int | None, text: str | None, counts: Counter, order: int
) -> dict:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = padded(text, order)
    log_scores = [
        math.log10(score_ngram(tuple(words[end - order : end])))
        for end in range(order + 1, len(words) + 1)
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(log_scores),
        "n_unknown": sum(not counts[word,] for word in words[order:]),
        "log10_score": float(sum(log_scores)),
        "perplexity": (
            10 ** (-sum(log_scores) / len(log_scores)) if log_scores else None
        ),
    }


def make_repetitive_texts(count: int, start_id: int = 0) -> list[tuple]:
    """Generate texts from a small vocabulary so that n-grams of every order repeat."""
    doc_ids = range(start_id, start_id + count)
    words = "aaaaaaaaabbbbbcccddefgh"
    return [
        (doc_id, " ".join(random.Random(doc_id).choices(words, k=doc_id % 23)))
        for doc_id in doc_ids
    ]


def test_leave_one_out_scores_match_reference(spark):
    rows = make_repetitive_texts(120) + EDGE_CASE_ROWS
    config = BackoffConfig(order=4, block_bytes=500, partition_ngrams=2_000)
    corpus_counts, expected = Counter(), []
    for _, text in rows:
        corpus_counts.update(ngrams(text, 4))
    for doc_id, text in rows:
        corpus_counts.subtract(doc_counts := ngrams(text, 4))
        expected.append(compute_expected_score(doc_id, text, corpus_counts, 4))
        corpus_counts.update(doc_counts)
    assert_same_rows(
        compute_backoff_scores(
            documents(spark, rows, "block", "n_words"), model=config
        ),
        expected,
    )


@pytest.mark.parametrize("corpus", [make_repetitive_texts(60), []])
def test_scores_documents_against_separate_corpus(spark, corpus):
    rows = [*make_repetitive_texts(30, 500), (1, "a new word")]
    counts = sum((ngrams(text, 2) for _, text in corpus), Counter())
    scores_df = compute_backoff_scores(
        documents(spark, rows),
        documents(spark, corpus).select("text"),
        BackoffConfig(order=2),
    )
    assert_same_rows(
        scores_df,
        [compute_expected_score(doc_id, text, counts, 2) for doc_id, text in rows],
    )


def test_block_salting_does_not_change_scores(spark):
    corpus = make_repetitive_texts(200)
    rows = [*make_repetitive_texts(30, 500), (1, "a new word"), (2, None)]
    counts = sum((ngrams(text, 2) for _, text in corpus), Counter())
    config = BackoffConfig(2, block_bytes=200, bundle_blocks=4)
    scores_df = compute_backoff_scores(
        documents(spark, rows), documents(spark, corpus), config
    )
    assert_same_rows(
        scores_df,
        [compute_expected_score(doc_id, text, counts, 2) for doc_id, text in rows],
    )


def test_handles_null_text_and_empty_input(spark):
    config = BackoffConfig(order=1)
    assert compute_backoff_scores(
        documents(spark, [(1, None)]), model=config
    ).collect() == [(1, 0, 0, 0.0, None)]
    assert compute_backoff_scores(documents(spark, []), model=config).collect() == []
