"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import Mock

import pyarrow as pa
import pytest

from parcelhouse.llm import linking
from parcelhouse.llm.minhash import MinHashConfig
from parcelhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from parcelhouse.sources.scratch import workspace
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    to_sorted_tuples,
    prose,
)


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    min_ids = {doc_id: min(component) for doc_id, component in components.items()}
    return [
        (
            doc_id,
            len(get_shingles(text)),
            min_ids.get(doc_id),
            min_ids.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


def corpus() -> list[tuple]:
    """Build variants of one text on both sides of the threshold, an edit chain, texts sharing a passage and exact duplicates."""
    base_text = prose("base", 200)
    edit_chain = [prose("chain", 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = [
        replace_random_words(base_text, seed, seed % 16) for seed in range(150)
    ] + edit_chain
    texts += [f"{prose('passage', 60)} {prose(seed, 10 + seed)}" for seed in range(30)]
    texts += [
        "a b c d e",
        "A b c d e f",
        "a b c d x",
        "É",
        "é",
        *[prose("copy", 50)] * 40,
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts, -5), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingle_words=2, block_bytes=60_000)],
)
def test_components_match_brute_force_regardless_of_block_size(spark, similarity):
    result_df = near_duplicates(
        documents(spark, corpus(), "id", "group", "digest", "kept"), similarity
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_near_duplicates(corpus(), similarity.shingle_words)
    )


def test_keeps_one_document_per_group_with_all_columns(spark):
    text = prose("kept", 200)
    docs_df = documents(
        spark,
        [
            (3, replace_random_words(text, 1, 1)),
            (2, text),
            (2, text),
            (4, ""),
            (5, ""),
            (None, text),
        ],
        "kept",
    )
    expected = [(2, text), (4, ""), (5, ""), (None, text)]
    assert to_sorted_tuples(drop_near_duplicates(docs_df)) == to_sorted_tuples(
        [(*row, "clash") for row in expected]
    )


def test_keeps_text_when_another_text_with_same_id_is_duplicate(spark):
    docs_df = documents(
        spark,
        [(1, "first"), (2, "first"), (2, "second"), (3, "second")],
        "text_hash",
        "count",
    )
    assert to_sorted_tuples(drop_near_duplicates(docs_df).select("doc_id", "text")) == [
        (1, "first"),
        (2, "second"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "signatures",
    [MinHashConfig(), MinHashConfig(chunks=5, chunk_symbols=4, chunk_errors=2)],
)
def test_signatures_within_max_distance_share_key_regardless_of_error_distribution(
    spark, signatures
):
    rng = random.Random(2)

    def make_signature(error_counts: list[int]) -> list[int]:
        error_positions = (
            rng.sample(range(signatures.chunk_symbols), count) for count in error_counts
        )
        return [
            sum(rng.randint(1, 255) << 8 * position for position in positions)
            for positions in error_positions
        ]

    over_limit = signatures.chunk_errors + 1
    chunk_ids = range(signatures.chunks)
    rows = [
        (
            matching_chunk,
            make_signature(
                [over_limit - (chunk == matching_chunk) for chunk in chunk_ids]
            ),
        )
        for matching_chunk in chunk_ids
    ]
    rows += [
        (-1, [0] * signatures.chunks),
        (99, make_signature([over_limit] * signatures.chunks)),
    ]
    key_rows = signatures.keys(
        spark.createDataFrame(rows, "id bigint, signature array<bigint>")
    ).collect()
    reference_keys = {row.key for row in key_rows if row.id == -1}
    assert {row.id for row in key_rows if row.key in reference_keys} == {-1, *chunk_ids}


def test_rejects_minhash_config_with_high_miss_rate():
    assert MinHashConfig().miss_rate(0.8) < 0.0004
    with pytest.raises(ValueError, match="would miss links"):
        SimilarityConfig(percent=70)
    SimilarityConfig(percent=70, signatures=MinHashConfig(chunk_errors=2))


@pytest.mark.parametrize("links_per_task", [1_000, 0])
def test_connected_components_do_not_depend_on_links_per_task(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(3).sample(range(12), 12)
    edges_df = spark.createDataFrame(
        pa.table({"source": [*chain[1:], 21], "target": [*chain[:-1], 20]})
    )
    with workspace(spark) as materialize:
        assert dict(
            linking.find_connected_components(edges_df, materialize).collect()
        ) == dict.fromkeys(chain, 0) | {20: 20, 21: 20}


def test_small_graph_is_reduced_per_partition_before_contraction(spark, monkeypatch):
    contraction_spy = Mock(wraps=linking.connected_components)
    monkeypatch.setattr(linking, "connected_components", contraction_spy)
    clique_edges = [*combinations(range(5), 2), *combinations(range(4, 9), 2)]
    edges_df = spark.sparkContext.parallelize(clique_edges, 2).toDF(
        "source bigint, target bigint"
    )
    assert dict(
        linking.find_connected_components(edges_df, lambda df: df).collect()
    ) == dict.fromkeys(range(9), 0)
    contraction_spy.assert_called_once()
    star_edges_df = contraction_spy.call_args.args[0].filter("source != target")
    assert to_sorted_tuples(star_edges_df) == [
        (node, 0 if node <= 4 else 4) for node in range(1, 9)
    ]
