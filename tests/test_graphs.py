"""Test graph algorithms and the reports built on them against pure-Python reference implementations."""

import heapq
import random
import statistics
from collections import Counter, defaultdict

import pytest

from parcelhouse.analytics import queries
from parcelhouse.operators.graphs import connected_components, page_rank, shortest_paths
from tests.support import Snapshot, customer, create_df

EDGE_SCHEMA = {"source": "string", "target": "string"}


def create_edges_df(spark, edges: dict[tuple[str, str], int], value_column: str):
    rows = [
        {"source": source, "target": target, value_column: value}
        for (source, target), value in edges.items()
    ]
    return create_df(spark, rows, EDGE_SCHEMA | {value_column: "bigint"})


def dijkstra(costs: dict[tuple[str, str], int], start: str) -> set[tuple]:
    adjacency = defaultdict(list)
    for (source, target), cost in costs.items():
        adjacency[source].append((target, cost))
    visited, queue = {}, [(0, 0, None, start)]
    while queue:
        distance, hops, predecessor, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node, distance, hops, predecessor)
            for target, cost in adjacency[node]:
                heapq.heappush(queue, (distance + cost, hops + 1, node, target))
    return set(visited.values())


def power_iteration(
    weights: dict[tuple[str, str], int], iterations: int
) -> dict[str, float]:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def merge_overlapping_sets(sets: list[set]) -> set[frozenset]:
    groups = []
    for members in sets:
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return set(map(frozenset, groups))


def test_shortest_paths_with_zero_cost_edges_cycles_and_ties(spark):
    rng = random.Random(1)
    costs = {
        (f"n{rng.randrange(25)}", f"n{rng.randrange(25)}"): rng.randrange(3)
        for _ in range(70)
    }
    costs |= {
        ("start", "n1"): 0,
        ("n1", "start"): 0,
        ("start", "n2"): 9,
        ("island", "n3"): 0,
    }
    paths = shortest_paths(create_edges_df(spark, costs, "cost"), "start").collect()
    assert set(map(tuple, paths)) == dijkstra(costs, "start")


def test_page_rank_with_dangling_and_unreachable_nodes(spark):
    weights = {
        ("a", "b"): 3,
        ("a", ""): 1,
        ("b", "a"): 2,
        ("b", ":"): 5,
        ("unreached", ""): 1,
    }
    scores = {
        row.node: row.score
        for row in page_rank(
            create_edges_df(spark, weights, "weight"), iterations=7
        ).collect()
    }
    assert scores == pytest.approx(power_iteration(weights, 7), rel=1e-12)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)]
    edges += [("star", f"leaf{n}") for n in range(100)] + [
        ("r1", "r2"),
        ("r2", "r3"),
        ("r3", "r1"),
        ("r1", "r1"),
    ]
    edges_df = create_df(
        spark,
        [dict(zip(EDGE_SCHEMA, edge, strict=True)) for edge in edges * 2],
        EDGE_SCHEMA,
    )
    members = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, merge_overlapping_sets([set(edge) for edge in edges]))
    )


def test_fastest_paths_from_hub(spark, snapshot):
    minutes_by_lane = defaultdict(list)
    for move in snapshot.expected("package_moves"):
        minutes_by_lane[move["source"], move["target"]].append(move["minutes"])
    costs = {
        lane: statistics.median_low(minutes)
        for lane, minutes in minutes_by_lane.items()
    }
    paths = queries.fastest_paths_from_hub(spark, snapshot.path).collect()
    assert sorted(map(tuple, paths)) == sorted(dijkstra(costs, queries.MAIN_HUB))


def test_location_flow_rank(spark, snapshot):
    moves = [
        (move["source"], move["target"]) for move in snapshot.expected("package_moves")
    ]
    ranks = queries.location_flow_rank(spark, snapshot.path).collect()
    scores = {row.location_id: row.flow_score for row in ranks}
    assert scores == pytest.approx(power_iteration(Counter(moves), 20), rel=1e-9)
    assert Counter({row.location_id: row.moves_out for row in ranks}) == Counter(
        source for source, _ in moves
    )
    assert Counter({row.location_id: row.moves_in for row in ranks}) == Counter(
        target for _, target in moves
    )


def test_customer_identity_groups(spark, snapshot):
    ids_by_match_key = defaultdict(set)
    for row in snapshot.expected("stg_customers"):
        email = row["email"] or ""
        phone = row["phone_normalized"] or ""
        ids_by_match_key["own", row["customer_id"]].add(row["customer_id"])
        if "@" in email:
            ids_by_match_key["email", email].add(row["customer_id"])
        if len(phone) == 10 and int(phone):
            ids_by_match_key["phone", phone].add(row["customer_id"])
    expected = [
        (member, min(group), len(group))
        for group in merge_overlapping_sets(list(ids_by_match_key.values()))
        for member in group
    ]
    assert sorted(
        map(tuple, queries.customer_identity_groups(spark, snapshot.path).collect())
    ) == sorted(expected)


def test_customer_identity_groups_with_skewed_match_key(spark, tmp_path):
    # Fictitious email addresses.
    customers = [
        customer(f"C{i:04}", email="shared@example.com") for i in range(2_000)
    ] + [customer("alone")]
    groups_df = queries.customer_identity_groups(
        spark, Snapshot.write(tmp_path, customers=customers).path
    )
    member_counts = Counter(
        (row.group_id, row.group_size) for row in groups_df.collect()
    )
    assert member_counts == {("C0000", 2_000): 2_000, ("alone", 1): 1}


def test_graphs_without_edges(spark, empty):
    assert queries.fastest_paths_from_hub(spark, empty.path).collect() == [
        (queries.MAIN_HUB, 0, 0, None)
    ]
    assert queries.location_flow_rank(spark, empty.path).isEmpty()
    assert queries.customer_identity_groups(spark, empty.path).isEmpty()
