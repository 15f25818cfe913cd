"""Approximate nearest neighbour search using collision counting in query-centred windows.

Implements query-aware locality-sensitive hashing (QALSH; Huang et al., 2015). The index stores one sorted
array per random projection. A vector collides with a query in a projection if it falls within a window
around the query's projected value, and its exact distance is computed once it reaches the collision
threshold. Widening the windows replaces rehashing with a larger radius (virtual rehashing), and the search
terminates when the k nearest candidates are within that radius.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from parcelhouse.llm.workers import prepare_workers

SearchResult = tuple[np.ndarray, np.ndarray]

_QUERY_BATCH_SIZE = 256
_FIRST_RADIUS = 1 / 64
_LEAST_GROWTH = 1.1
_MOST_GROWTH = 8.0


@dataclass(frozen=True)
class SearchConfig:
    """Index and partitioning settings for nearest neighbour search.

    `width` is the window half-width, in standard deviations of a projected distance. The collision threshold
    is `margin` binomial standard deviations below the expected count for a vector at the search radius, so a
    larger margin improves recall but yields more candidates to verify. Each task indexes about `shard_rows`
    vectors and processes about `block_rows` queries.
    """

    projections: int = 128
    width: float = 1.15
    margin: float = 1.5
    shard_rows: int = 8192
    block_rows: int = 8192
    seed: int = 0

    @property
    def threshold(self) -> int:
        probability = math.erf(self.width / math.sqrt(2))
        expected = self.projections * probability
        return max(
            math.floor(
                expected - self.margin * math.sqrt(expected * (1 - probability))
            ),
            1,
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `query_id`, `rank`, `vec_id` and Euclidean `score`.

    Both inputs need `vec_id` and `embedding` columns; other columns are ignored. Each query is searched
    against all vectors of the same dimension, excluding those with its own id. Ties are broken by the smaller
    id, and all candidates are returned if there are fewer than `k`. Rows are dropped if the id is null, or
    if the embedding is null, empty, all zeros, or contains a null or non-finite value. Results with the same
    id are deduplicated, keeping the smallest distance.

    Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate embeddings do not
    cause skew. Each task keeps only its top `k` per query before the results are merged.
    """

    def approximate_search(
        shard: _Shard, ids: np.ndarray, points: np.ndarray
    ) -> list[SearchResult]:
        index = _CollisionIndex(shard, search)
        batches = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(ids), _QUERY_BATCH_SIZE)
        )
        return [
            result
            for batch in batches
            for result in index.nearest(ids[batch], points[batch], k)
        ]

    return _search_shards(vectors, queries, k, search, approximate_search)


def find_exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find exact neighbours by brute force, as ground truth for the recall of `find_nearest_neighbours`."""

    def exact_search(
        shard: _Shard, ids: np.ndarray, points: np.ndarray
    ) -> list[SearchResult]:
        return [
            shard.closest(
                point, np.flatnonzero(shard.ids != query_id), _EMPTY_RESULT, k
            )
            for query_id, point in zip(ids, points)
        ]

    return _search_shards(vectors, queries, k, search, exact_search)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `approximate`, or 1 if `exact` is empty."""
    pairs = exact.select("query_id", "vec_id").join(
        approximate, ["query_id", "vec_id"], "left"
    )
    hits, total = pairs.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


_EMPTY_RESULT: SearchResult = np.empty(0, np.int64), np.empty(0)


@dataclass(frozen=True)
class _Shard:
    ids: np.ndarray
    points: np.ndarray

    def closest(
        self, query: np.ndarray, rows: np.ndarray, current_best: SearchResult, k: int
    ) -> SearchResult:
        """Merge the candidate `rows` with `current_best` and return the ids and distances of the `k` nearest."""
        ids = np.concatenate([current_best[0], self.ids[rows]])
        distances = np.concatenate(
            [current_best[1], np.sqrt(np.square(self.points[rows] - query).sum(axis=1))]
        )
        order = np.lexsort((ids, distances))
        top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[top_k], distances[top_k]


class _CollisionIndex:
    """QALSH index of a shard's vectors, sorted along each projection."""

    def __init__(self, shard: _Shard, search: SearchConfig):
        self._shard, self._search = shard, search
        self._directions = _directions(shard.points.shape[1], search)
        projected = self._directions @ shard.points.T
        self._rows = np.argsort(projected, axis=1)
        self._values = np.take_along_axis(projected, self._rows, axis=1)
        # Estimate the data scale from gaps between adjacent values, which is robust to outliers and duplicates.
        gaps = np.diff(self._values[0])
        self._spread = (
            np.median(gaps[gaps > 0]) * np.count_nonzero(gaps) if gaps.any() else 1.0
        )

    def nearest(
        self, ids: np.ndarray, points: np.ndarray, k: int
    ) -> list[SearchResult]:
        centres = self._directions @ points.T
        lows = self._positions(centres, "left")
        highs = lows.copy()
        radii = np.full(len(ids), self._spread * _FIRST_RADIUS)
        collisions = np.zeros((len(ids), len(self._shard.ids)), np.int16)
        results = [_EMPTY_RESULT] * len(ids)
        active_queries = np.arange(len(ids))
        while len(active_queries):
            half_widths = self._search.width * radii[active_queries]
            new_lows = self._positions(centres[:, active_queries] - half_widths, "left")
            new_highs = self._positions(
                centres[:, active_queries] + half_widths, "right"
            )
            for query, low, high in zip(active_queries, new_lows, new_highs):
                candidates = self._collide(
                    collisions[query], [low, highs[query]], [lows[query], high]
                )
                if len(
                    candidates := candidates[self._shard.ids[candidates] != ids[query]]
                ):
                    results[query] = self._shard.closest(
                        points[query], candidates, results[query], k
                    )
                radii[query] = self._next_radius(
                    radii[query], collisions[query], results[query][1], k
                )
            lows[active_queries], highs[active_queries] = new_lows, new_highs
            active_queries = active_queries[np.isfinite(radii[active_queries])]
        return results

    def _positions(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion index into the flattened sorted arrays for each query and projection."""
        local_indices = np.stack(
            [np.searchsorted(*pair, side) for pair in zip(self._values, values)], axis=1
        )
        return local_indices + np.arange(len(values)) * self._values.shape[1]

    def _collide(
        self, collisions: np.ndarray, starts: list[np.ndarray], ends: list[np.ndarray]
    ) -> np.ndarray:
        """Update `collisions` in place for the newly covered ranges and return rows that just reached the threshold."""
        rows = self._rows.ravel()
        threshold = self._search.threshold
        spans = map(
            slice, np.concatenate(starts).tolist(), np.concatenate(ends).tolist()
        )
        was_below = collisions < threshold
        collisions += np.bincount(
            np.concatenate([rows[span] for span in spans]), minlength=len(collisions)
        )
        return np.flatnonzero(was_below & (collisions >= threshold))

    def _next_radius(
        self, radius: float, collisions: np.ndarray, distances: np.ndarray, k: int
    ) -> float:
        """Return the next search radius, or infinity if the search is complete.

        Collision counts grow sublinearly with the radius, so scaling it by the ratio of the threshold to the
        k-th best vector's count only skips radii that would yield too few candidates.
        """
        threshold = self._search.threshold
        kth_distance = distances[-1] if len(distances) == k else math.inf
        if kth_distance <= radius or collisions.min() >= threshold:
            return math.inf
        kth_index = max(len(collisions) - k - 1, 0)
        growth_factor = threshold / max(
            np.partition(collisions, kth_index)[kth_index], 1
        )
        return min(
            radius * min(max(growth_factor, _LEAST_GROWTH), _MOST_GROWTH), kth_distance
        )


def _directions(dim: int, search: SearchConfig) -> np.ndarray:
    """Generate random projections that preserve distances on average. Orthogonality reduces collision count variance."""
    rng = np.random.default_rng(search.seed)
    per_basis = min(dim, search.projections)
    samples = rng.standard_normal(
        (math.ceil(search.projections / per_basis), dim, per_basis)
    )
    return np.concatenate(np.linalg.qr(samples).Q, axis=1).T[
        : search.projections
    ] * math.sqrt(dim)


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: SearchConfig,
    search_fn: Callable[[_Shard, np.ndarray, np.ndarray], list[SearchResult]],
) -> DataFrame:
    """Cogroup every query block with every shard, apply `search_fn` and merge the results into a global top `k`."""
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_workers(vectors.sparkSession)
    n_shards = max(math.ceil(vectors.count() / search.shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / search.block_rows), 1)

    def group_vectors(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        group_keys = (
            F.size("embedding").alias("length"),
            shard.alias("shard"),
            block.alias("block"),
        )
        return (
            _filter_valid_vectors(df)
            .select("*", *group_keys)
            .groupBy("length", "shard", "block")
        )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        results = [_EMPTY_RESULT] * len(block)
        if len(shard) and len(block):
            results = search_fn(
                _Shard(shard["vec_id"].to_numpy(), _to_embedding_matrix(shard)),
                query_ids,
                _to_embedding_matrix(block),
            )
        ids, scores = (
            np.concatenate(arrays) for arrays in zip(_EMPTY_RESULT, *results)
        )
        repeated_query_ids = query_ids.repeat(
            [len(neighbour_ids) for neighbour_ids, _ in results]
        )
        return pa.table(
            {"query_id": repeated_query_ids, "vec_id": ids, "score": scores}
        )

    shards = group_vectors(
        vectors, shard=_hash_bucket(n_shards), block=_explode_buckets(n_blocks)
    )
    blocks = group_vectors(
        queries, shard=_explode_buckets(n_shards), block=_hash_bucket(n_blocks)
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        search_cogroup, "query_id bigint, vec_id bigint, score double"
    )
    candidates = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
