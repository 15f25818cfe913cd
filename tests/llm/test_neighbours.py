"""Tests for collision-counting nearest neighbour search against brute-force distances."""

import math

import numpy as np
import pytest

from parcelhouse.llm import neighbours
from parcelhouse.llm.neighbours import (
    SearchConfig,
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from parcelhouse.llm.queries import embedding_neighbours


def create_vectors_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(
        2
    )
    return df.selectExpr("*", "1 AS shard", "'x' AS score")


def test_sample_search_has_high_recall_and_ranks_by_exact_distance(spark, data_dir):
    table = (
        spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
        .orderBy("vec_id")
        .toArrow()
    )
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    results = sorted(embedding_neighbours(spark, f"{data_dir}/sf0.1").collect())
    hits = []
    for query_idx in np.flatnonzero(ids % 100 == 0):
        distances = dict(zip(ids, np.linalg.norm(vectors - vectors[query_idx], axis=1)))
        del distances[ids[query_idx]]
        query_results = [row for row in results if row.query_id == ids[query_idx]]
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert [row.score for row in query_results] == pytest.approx(
            sorted(distances[row.vec_id] for row in query_results)
        )
        hits += [
            row.vec_id in sorted(distances, key=distances.get)[:10]
            for row in query_results
        ]
    assert np.mean(hits) >= 0.95


@pytest.mark.parametrize(("length", "scale"), [(2, 1e-9), (64, 1.0), (300, 1e9)])
def test_index_prunes_candidates_at_any_dimension_and_scale(monkeypatch, length, scale):
    rng = np.random.default_rng(1)
    candidate_counts = []
    original_closest = neighbours._Shard.closest
    vectors = scale * (
        rng.normal(size=(40, length)).repeat(100, axis=0)
        + rng.normal(size=(4_000, length))
    )
    shard = neighbours._Shard(np.arange(4_000), vectors)

    def closest_spy(self, query, rows, *args):
        candidate_counts.append(len(rows))
        return original_closest(self, query, rows, *args)

    monkeypatch.setattr(neighbours._Shard, "closest", closest_spy)
    results = neighbours._CollisionIndex(shard, SearchConfig()).nearest(
        shard.ids[::100], vectors[::100], 10
    )
    expected = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]
        for query in vectors[::100]
    ]
    assert (
        np.mean(
            [
                np.isin(expected_ids, ids)
                for expected_ids, (ids, _) in zip(expected, results)
            ]
        )
        >= 0.95
    )
    assert sum(candidate_counts) < 0.1 * 40 * 4_000


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 4")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, search=SearchConfig(shard_rows=4, block_rows=3)
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


def test_handles_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    vectors_df = create_vectors_df(spark, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    config = SearchConfig(shard_rows=200, block_rows=5)
    neighbours_df = find_nearest_neighbours(vectors_df, queries_df, search=config)
    assert [
        row.vec_id for row in sorted(neighbours_df.filter("query_id = 0").collect())
    ] == list(range(3, 33, 3))
    assert (
        compute_recall(
            neighbours_df, find_exact_neighbours(vectors_df, queries_df, search=config)
        )
        >= 0.95
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            create_vectors_df(spark, []), create_vectors_df(spark, [(0, [1.0])])
        ).collect()
        == []
    )
