"""Tests for benchmark decontamination. The benchmark items and contaminated documents are synthetic."""

import random

import numpy as np
import pytest

from parcelhouse.llm.decontamination import (
    MatchConfig,
    align,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from parcelhouse.llm.queries import document_contamination
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    to_sorted_tuples,
    prose,
)

TEMPLATE = "read the following question with care and then choose the one best answer from the options below"
ITEMS = [prose(f"item {i}", 30) for i in range(5)]


@pytest.fixture(scope="module")
def benchmark(spark):
    templated_items = [f"{TEMPLATE} {prose(f'question {i}', 20)}" for i in range(12)]
    rows = [
        *enumerate([*ITEMS, ITEMS[0], None, "", "the of"]),
        *enumerate(templated_items, 100),
    ]
    return documents(spark, rows, "score").withColumnRenamed("doc_id", "item_id")


def make_contaminated_text(seed: int, passage: str) -> str:
    return f"{prose(seed, 100)} {passage} {prose(-seed, 100)}"


def test_alignment_scores_match_smith_waterman_reference():
    for seed in range(300):
        item, passage = (
            random.Random(f"{seed} {offset}").choices(range(4), k=seed % (9 + offset))
            for offset in (0, 8)
        )
        matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
        for row, column in np.ndindex(len(item), len(passage)):
            diagonal = matrix[row, column] + (2 if item[row] == passage[column] else -1)
            matrix[row + 1, column + 1] = max(
                0, diagonal, matrix[row, column + 1] - 1, matrix[row + 1, column] - 1
            )
        score, *end = align(np.array(item), np.array(passage))
        assert score == matrix.max() == matrix[*end]


def test_detects_exact_edited_and_partial_copies_without_false_positives(
    spark, benchmark
):
    words = ITEMS[2].split()
    rows = [
        (1, make_contaminated_text(1, ITEMS[0].upper().replace(" ", ",\n"))),
        (2, make_contaminated_text(2, replace_random_words(ITEMS[1], 1, 6))),
        (
            3,
            make_contaminated_text(
                3,
                " ".join(
                    [*words[:8], "well", "you", "know", *words[8:18], *words[21:]]
                ),
            ),
        ),
        (4, " ".join(ITEMS[3].split()[10:25])),
        (
            5,
            f"{prose(5, 40_000)} {replace_random_words(ITEMS[4], 2, 3)} {prose(6, 80)} {ITEMS[4]} {ITEMS[0]}",
        ),
        (6, make_contaminated_text(6, " ".join(ITEMS[3].split()[:6]))),
        (
            7,
            make_contaminated_text(
                7, " ".join(random.Random(1).sample(words, len(words)))
            ),
        ),
        (8, make_contaminated_text(8, TEMPLATE)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows, "item_id", "share")
    leaks = {
        (row.doc_id, row.item_id): row[2:]
        for row in find_leaks(docs_df, benchmark).collect()
    }
    assert leaks.keys() == {(1, 0), (2, 1), (3, 2), (4, 3), (5, 4), (5, 0)}
    assert (leaks[1, 0], leaks[3, 2], leaks[5, 4]) == (
        (60, 1, 100, 130),
        (48, 0.8, 100, 130),
        (60, 1, 40_110, 40_140),
    )
    assert to_sorted_tuples(
        drop_contaminated(docs_df, benchmark).select("doc_id", "text")
    ) == to_sorted_tuples(rows[5:])


def test_detects_paraphrases_with_reordered_clauses_or_no_shared_trigrams(
    spark, benchmark
):
    words = ITEMS[2].split()
    paraphrases = [
        ["other" if i % 3 == 2 else word for i, word in enumerate(words)],
        [*words[20:], *words[10:20], *words[:10]],
        [*words[24:], *words[:5]],
    ]
    padding = ["unrelated"] * 100
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(padding + tokens + padding))
            for doc_id, tokens in enumerate(paraphrases, 1)
        ],
    )
    assert to_sorted_tuples(find_leaks(docs_df, benchmark).drop("share")) == [
        (1, 2, 31, 100, 129),
        (2, 2, 60, 100, 130),
    ]


def test_flags_every_copy_of_frequent_item_regardless_of_sharding(spark, benchmark):
    rows = [
        (doc_id, f"{prose(doc_id, 5)} {ITEMS[1] * (doc_id % 3 == 0)}")
        for doc_id in range(900)
    ]
    config = MatchConfig(max_chance=0, shard_bytes=2_500)
    flags_df = flag_contaminated(
        documents(spark, [*rows, (None, ITEMS[2])]), benchmark, config
    )
    expected = [
        (doc_id, True, 1, 1, 1.0) if doc_id % 3 == 0 else (doc_id, False, 0, None, 0.0)
        for doc_id, _ in rows
    ]
    assert to_sorted_tuples(flags_df) == to_sorted_tuples(
        [*expected, (None, True, 1, 2, 1.0)]
    )


@pytest.mark.parametrize(
    "size, matching",
    [(8, MatchConfig()), (9, MatchConfig()), (12, MatchConfig(shard_bytes=6_000))],
)
def test_detects_text_shared_by_item_group_regardless_of_size_and_sharding(
    spark, size, matching
):
    def make_variant(name: str) -> str:
        return f"{prose('before', 19)} {name} {prose('after', 19)}"

    passage = prose("passage", 60)
    item_indices = range(size)
    items = [(i, f"{TEMPLATE} {make_variant(f'name{i}')}") for i in item_indices]
    items += [(100 + i, f"{passage} {prose(f'about {i}', 10)}") for i in item_indices]
    items += [(200 + i, f"{TEMPLATE} {prose(f'question {i}', 20)}") for i in range(2)]
    half_replaced = " ".join(
        word if i % 2 else "other"
        for i, word in enumerate(prose("question 0", 20).split())
    )
    copies = [
        make_variant("someone"),
        passage,
        " ".join(passage.split()[20:40]),
        f"{TEMPLATE} {half_replaced}",
        TEMPLATE,
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, make_contaminated_text(doc_id, text))
            for doc_id, text in enumerate(copies, 1)
        ],
    )
    leaks_df = find_leaks(
        docs_df, documents(spark, items).toDF("item_id", "text"), matching
    )
    expected = [
        (doc_id, start_id + i)
        for doc_id, start_id in [(1, 0), (2, 100), (3, 100)]
        for i in item_indices
    ]
    assert to_sorted_tuples(leaks_df.select("doc_id", "item_id")) == to_sorted_tuples(
        [*expected, (4, 200)]
    )


def test_matches_all_items_in_large_group_despite_many_seed_only_matches(spark):
    items_df = documents(
        spark, [(item_id, f"{ITEMS[0]} {item_id}") for item_id in range(400)]
    ).toDF("item_id", "text")
    rows = [
        (doc_id, ITEMS[0] if doc_id % 300 == 0 else " ".join(ITEMS[0].split()[:10]))
        for doc_id in range(601)
    ]
    flags_df = flag_contaminated(
        documents(spark, rows).coalesce(1), items_df, MatchConfig(max_chance=1)
    )
    expected = [(doc_id, 400) for doc_id in (0, 300, 600)]
    assert (
        to_sorted_tuples(flags_df.filter("contaminated").select("doc_id", "n_leaks"))
        == expected
    )


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(documents(spark, [(1, ITEMS[0])]), benchmark.limit(0)).count()
        == 1
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, sample):
    def load_normalized_texts(table_name: str, id_column: str) -> dict[int, str]:
        df = spark.read.parquet(f"{sample.path}/{table_name}.parquet")
        return dict(
            df.selectExpr(
                id_column, r"trim(regexp_replace(lower(text), '[^\\pL\\pN]+', ' '))"
            ).collect()
        )

    items = load_normalized_texts("benchmark", "item_id").values()
    expected_ids = {
        doc_id
        for doc_id, text in load_normalized_texts("documents", "doc_id").items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in document_contamination(spark, sample.path).collect()
        if row.contaminated
    }
    assert flagged_ids == expected_ids != set()
