"""Find connected components of a similarity graph within groups of any size, without materializing all pairs.

Only connectivity is needed, so a task compares only rows that are not yet connected and emits one edge per
row. A group too large for one task is split into overlapping blocks, which connects a dense set of mutually
similar rows in linear time. Rows still outside the group's largest component are then compared with the
whole group, one pair of blocks at a time. No edge that affects connectivity is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.graphs import connected_components
from parcelhouse.operators.joins import apply_join_strategy, look_up
from parcelhouse.sources.scratch import Materializer

# Takes a block's payloads and returns a predicate that tests which candidate rows are similar to a given row.
SimilarityPredicateFactory = Callable[
    [pa.Array], Callable[[int, np.ndarray], np.ndarray]
]

# Approximate number of edges a task merges at a time (4 MB of ids).
LINKS_PER_TASK = 250_000

# One in this many members is replicated to a second block of its group.
_VISITORS = 8

# Minimum block weight as a fraction of the maximum. Smaller blocks would hold too few members to find edges.
_MIN_BLOCK_FRACTION = 1 / 16

# Pairwise block comparison replicates each row once per block, so a group exceeds this many blocks only if it must to fit.
_SPARE_BLOCKS = 16


def find_similarity_components(
    members: DataFrame,
    predicate_factory: SimilarityPredicateFactory,
    max_block_weight: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return each `id` that is similar to another in its `group`, with the minimum reachable id as `component`.

    `members` must be materialized and have an integer `id` (which may appear in several groups), a `payload`
    to compare, and its `weight`. Blocks are capped at roughly `max_block_weight`. The first pass also targets
    the average weight per task, so a larger Spark cluster splits large groups into smaller blocks.
    """
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_per_task = members.agg(F.sum("weight") / n_partitions).scalar()
    initial_block_weight = F.least(
        F.greatest(weight_per_task, F.lit(_MIN_BLOCK_FRACTION * max_block_weight)),
        F.lit(max_block_weight),
    )
    group_weights = members.groupBy("group").agg(F.sum("weight").alias("weight"))
    large_groups = materialize_temp(
        group_weights.select(
            "group", F.ceil(F.col("weight") / initial_block_weight).alias("blocks")
        ).filter("blocks > 1")
    )
    n_large_groups = large_groups.count()
    members = members.join(
        apply_join_strategy(large_groups, n_large_groups), "group", "left"
    )

    n_blocks = F.coalesce("blocks", F.lit(1))
    primary_block = _hash_bucket(n_blocks, "home")
    secondary_block = F.when(
        _hash_bucket(F.lit(_VISITORS), "visitor") == 0,
        _hash_bucket(n_blocks, "visited"),
    ).otherwise(primary_block)
    tiles = F.explode(F.array_distinct(F.array(primary_block, secondary_block)))
    edges = _find_edges(
        members.withColumn("tile", tiles).withColumn("component", F.col("id")),
        predicate_factory,
    )
    components = find_connected_components(edges, materialize_temp)
    if not n_large_groups:
        return components

    labeled_members = members.filter(F.col("blocks").isNotNull()).join(
        apply_join_strategy(components, components.count()), "id", "left"
    )
    labeled_members = labeled_members.withColumn(
        "component", F.coalesce("component", "id")
    )
    disconnected_groups = materialize_temp(
        _find_multi_component_groups(labeled_members, max_block_weight)
    )
    if not (n_disconnected := disconnected_groups.count()):
        return components
    extra_edges = _find_edges(
        _build_comparison_tiles(
            labeled_members.join(
                apply_join_strategy(disconnected_groups, n_disconnected), "group"
            )
        ),
        predicate_factory,
    )
    return find_connected_components(extra_edges.union(components), materialize_temp)


def find_connected_components(
    edges: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Return each `id` connected to another by a `source`/`target` edge, with the minimum id of its `component`.

    Each partition first reduces its edges to star graphs, which are then merged by distributed contraction.
    """
    star_edges = materialize_temp(edges).mapInArrow(
        _reduce_edges, "source bigint, target bigint"
    )
    labels = connected_components(star_edges).toDF("id", "label")
    min_ids = labels.groupBy("label").agg(F.min("id").alias("component"))
    return materialize_temp(look_up(labels, min_ids, "label").select("id", "component"))


def _hash_bucket(choices: Column, salt: str) -> Column:
    return F.pmod(F.xxhash64("group", "id", F.lit(salt)), choices)


def _find_multi_component_groups(
    labeled_members: DataFrame, max_block_weight: int
) -> DataFrame:
    """Return groups with multiple components, with the largest (`main`) and block counts for it and the rest."""
    component_weights = labeled_members.groupBy("group", "blocks", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(F.struct("weight", "component"))
    groups = component_weights.groupBy("group", "blocks").agg(
        largest.alias("top"), F.sum("weight").alias("all")
    )
    weight_per_block = F.least(
        F.col("all") / F.least("blocks", F.lit(_SPARE_BLOCKS)), F.lit(max_block_weight)
    )
    return groups.filter(F.col("all") > F.col("top.weight")).select(
        "group",
        F.col("top.component").alias("main"),
        F.ceil(F.col("top.weight") / weight_per_block).alias("inner_blocks"),
        F.ceil((F.col("all") - F.col("top.weight")) / weight_per_block).alias(
            "outer_blocks"
        ),
    )


def _build_comparison_tiles(labeled_members: DataFrame) -> DataFrame:
    """Assign a `tile` to each pair of blocks in a group, skipping pairs that lie within the main component."""
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    is_outside_main = F.col("component") != F.col("main")
    block_id = F.when(is_outside_main, _hash_bucket(n_outer, "home")).otherwise(
        n_outer + _hash_bucket(n_inner, "home")
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outside_main, n_outer + n_inner).otherwise(n_outer) - 1
    )
    replicated = labeled_members.withColumn("partner", F.explode(partner_blocks))
    return replicated.withColumn(
        "tile",
        F.least(block_id, "partner") * (n_outer + n_inner)
        + F.greatest(block_id, "partner"),
    )


def _find_edges(
    tiled_members: DataFrame, predicate_factory: SimilarityPredicateFactory
) -> DataFrame:
    """Traverse each tile from its lowest unvisited component id, emitting an edge to that root per component reached."""

    def traverse_tile(tile: pa.Table) -> pa.Table:
        is_similar = predicate_factory(tile["payload"].combine_chunks())
        component_ids, row_to_component = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        roots = np.full(len(component_ids), -1)
        unvisited = np.argsort(row_to_component)
        frontier = []
        while len(unvisited):
            if frontier:
                discovered = unvisited[is_similar(frontier.pop(), unvisited)]
            else:
                discovered = unvisited[:1]
                root = row_to_component[unvisited[0]]
            roots[row_to_component[discovered]] = root
            is_reached = roots[row_to_component[unvisited]] >= 0
            frontier += unvisited[is_reached].tolist()
            unvisited = unvisited[~is_reached]
        is_non_root = roots != np.arange(len(component_ids))
        return pa.table(
            {
                "source": component_ids[is_non_root],
                "target": component_ids[roots[is_non_root]],
            }
        )

    tiles = tiled_members.select("group", "tile", "component", "payload").groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(traverse_tile, "source bigint, target bigint")


def _reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce edges to star graphs with the same connectivity, buffering a bounded number at a time."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield _union_find(buffer)
            buffer = []
    yield _union_find(buffer)


def _union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Attach each edge's higher root to its lower root and compress paths until no edge spans two trees."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    ids, endpoints = np.unique(
        np.concatenate([np.empty((2, 0), np.int64), *edge_arrays], axis=1),
        return_inverse=True,
    )
    parents = np.arange(len(ids))
    while np.ptp(roots := parents[endpoints.reshape(2, -1)], axis=0).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while np.any(parents != parents[parents]):
            parents = parents[parents]
    return pa.record_batch([ids, ids[parents]], ["source", "target"])
