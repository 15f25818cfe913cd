"""Iterative graph algorithms using joins and aggregations on edges with `source` and `target` columns.

State is checkpointed to shared storage between iterations. This truncates lineage, tolerates executor
loss, and lets Spark choose join strategies from actual sizes. Messages to a node are aggregated before
the shuffle, so even a hub with a third of the edges does not cause a skewed group.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.measures import or_zero
from parcelhouse.operators.current import first_row
from parcelhouse.operators.joins import (
    look_up,
    select_and_rename,
    prepare_for_skew_join,
    union_by_name,
)
from parcelhouse.sources.scratch import materialize, workspace

ITERATIONS_PER_WRITE = 5

# Key of the virtual node that pools dangling scores in `page_rank`. Real node keys are prefixed to avoid collisions.
_DANGLING_POOL_KEY = ""


def shortest_paths(edges: DataFrame, start_node: str) -> DataFrame:
    """Return each `node` reachable from `start_node` with the `cost`, `hops` and `previous` node of its shortest path.

    Ties on cost are broken by fewest hops, then by smallest previous node. Edges must have a non-negative
    integer `cost`.

    Uses Bellman-Ford. A node updated in iteration k has k hops, so only those nodes form the next
    frontier. The search ends when the frontier is empty.
    """
    spark = edges.sparkSession
    zero = F.lit(0).cast("bigint")
    origin = spark.range(1, numPartitions=1).select(
        F.lit(start_node).alias("node"),
        zero.alias("cost"),
        zero.alias("hops"),
        F.lit(None).cast("string").alias("previous"),
    )
    with workspace(spark) as checkpoint:
        edges = checkpoint(
            select_and_rename(
                edges, {"source": "node", "target": "target", "cost": "edge_cost"}
            )
        )
        best_paths = checkpoint(origin)
        for hops in itertools.count():
            frontier = best_paths.filter(F.col("hops") == hops)
            if frontier.isEmpty():
                return materialize(best_paths)
            candidates = edges.join(frontier, "node").select(
                F.col("target").alias("node"),
                (F.col("cost") + F.col("edge_cost")).alias("cost"),
                (F.col("hops") + 1).alias("hops"),
                F.col("node").alias("previous"),
            )
            best_paths = checkpoint(
                first_row(
                    best_paths.unionByName(candidates),
                    ["node"],
                    ["cost", "hops", "previous"],
                )
            )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each `node` with its total `weight_in` and `weight_out`, and its weighted PageRank `score`.

    Edges must have a positive `weight`. A dangling node (one with no outgoing edges) distributes its score
    uniformly over all nodes. To avoid a separate action per iteration to sum those scores, one virtual node
    pools them: it receives a copy of every edge into a dangling node, and has an edge to every node. Each
    iteration is then one join and one aggregation, and consecutive iterations reuse one shuffle of the edges.
    """
    with workspace(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        nodes = checkpoint(_weighted_degrees(edges))
        uniform_prob = F.lit(1 / max(nodes.count(), 1))
        transitions = checkpoint(_build_transitions(edges, nodes, uniform_prob))

        score_keys = nodes.select(
            F.explode(_score_keys(F.col("node"), F.col("weight_out") == 0)).alias(
                "holder"
            )
        )
        scores = score_keys.groupBy("holder").agg(F.sum(uniform_prob).alias("score"))
        # The virtual node's edges also distribute the teleport probability (1 - damping) to every node.
        outgoing_score = damping * F.col("score") + F.when(
            F.col("holder") == _DANGLING_POOL_KEY, 1 - damping
        ).otherwise(0.0)
        incoming_score = F.sum(F.col("share") * outgoing_score).alias("score")
        for iteration in range(1, iterations + 1):
            contributions = transitions.join(prepare_for_skew_join(scores), "holder")
            scores = contributions.groupBy(F.col("receiver").alias("holder")).agg(
                incoming_score
            )
            if iteration % ITERATIONS_PER_WRITE == 0:
                scores = checkpoint(scores)
        return materialize(
            nodes.join(scores, _score_key(F.col("node")) == F.col("holder")).drop(
                "holder"
            )
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that is connected to another node with a `component` id unique to its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node merges into
    the minimum of itself and its neighbours under a new pseudo-random order. The graph shrinks by a constant
    factor each time, so even a long chain takes a logarithmic number of iterations.
    """
    with workspace(edges.sparkSession) as checkpoint:
        edges = checkpoint(
            edges.select("source", "target").filter(F.col("source") != F.col("target"))
        )
        mappings = []
        while not edges.isEmpty():
            mappings.append(checkpoint(_find_min_neighbours(edges, seed=len(mappings))))
            edges = checkpoint(_contract_edges(edges, mappings[-1]))

        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            labels = look_up(mapping, labels.toDF("component", "final"), "component")
            labels = labels.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(labels)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the minimum of itself and its neighbours, ordered by seeded hash.

    Seed 0 orders by id, so a star centred on its smallest id contracts in one iteration.
    """
    ranks = {
        endpoint: F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0)
        for endpoint in edges.columns
    }
    endpoints = (
        F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))
        for endpoint, rank in ranks.items()
    )
    candidates = edges.select(
        F.explode(F.array(*edges.columns)).alias("node"),
        F.least(*endpoints).alias("choice"),
    )
    return candidates.groupBy("node").agg(F.min("choice")["id"].alias("component"))


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, then drop self-loops and duplicate edges."""
    for endpoint in ("source", "target"):
        edges = look_up(edges, components.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = F.col("new_source"), F.col("new_target")
    remaining = edges.filter(endpoints[0] != endpoints[1])
    return remaining.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def _score_key(node: Column) -> Column:
    return F.concat(F.lit(":"), node)


def _score_keys(node: Column, is_dangling: Column) -> Column:
    """Return the keys that accumulate a node's score: its own key, plus the pool key for a dangling node."""
    return F.when(
        is_dangling, F.array(_score_key(node), F.lit(_DANGLING_POOL_KEY))
    ).otherwise(F.array(_score_key(node)))


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    endpoints = union_by_name(
        [
            select_and_rename(edges, {"target": "node", "weight": "weight_in"}),
            select_and_rename(edges, {"source": "node", "weight": "weight_out"}),
        ]
    )
    return endpoints.groupBy("node").agg(
        *(or_zero(F.sum(name)).alias(name) for name in ("weight_in", "weight_out"))
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, uniform_prob: Column
) -> DataFrame:
    """Return the transition probability (`share`) from each `holder` to each `receiver`, including the virtual node."""
    is_dangling = F.col("weight_out") == 0
    targets = nodes.select(
        F.col("node").alias("target"),
        _score_keys(F.col("node"), is_dangling).alias("receivers"),
    )
    sources = select_and_rename(nodes, {"node": "source", "weight_out": "weight_out"})
    edge_transitions = look_up(
        look_up(edges, sources, "source"), targets, "target"
    ).select(
        _score_key(F.col("source")).alias("holder"),
        "receivers",
        (F.col("weight") / F.col("weight_out")).alias("share"),
    )
    pool_transitions = targets.select(
        F.lit(_DANGLING_POOL_KEY).alias("holder"),
        "receivers",
        uniform_prob.alias("share"),
    )
    return edge_transitions.unionByName(pool_transitions).select(
        "holder", F.explode("receivers").alias("receiver"), "share"
    )
