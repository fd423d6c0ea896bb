"""Compare graph algorithms with pure-Python reference implementations.

The test graph contains a hub, a clique, chains and disconnected components.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from fleetgauge import workspace
from fleetgauge.graph import connectivity, ranking, similarity, triangles
from fleetgauge.graph.topology import Topology, peer_join
from fleetgauge.operators import skew
from fleetgauge.storage import Storage
from tests.compare import assert_rows

VERTICES = range(-3, 50)
_RNG = random.Random(3)
LINKS = [
    *((vertex, 0) for vertex in range(25)),
    *((_RNG.randrange(25), _RNG.randrange(25)) for _ in range(45)),
    *combinations(range(30, 36), 2),
    *pairwise([24, 26, 27, 28, 27]),
    *pairwise([-3, 40, 41, -3, 42, 43, 44, 42]),
]
DIRECTED_EDGES = {(src, dst) for src, dst in LINKS if src != dst}
OUT_NEIGHBORS = {
    vertex: {dst for src, dst in DIRECTED_EDGES if src == vertex} for vertex in VERTICES
}
NEIGHBORS = {
    v: OUT_NEIGHBORS[v] | {src for src, dst in DIRECTED_EDGES if dst == v}
    for v in VERTICES
}


def build_topology(spark, vertices: range, links: list[tuple]) -> Topology:
    ids = spark.range(vertices.start, vertices.stop, numPartitions=2)
    return Topology(
        ids, spark.createDataFrame(links, "src_id long, dst_id long").coalesce(2)
    )


@pytest.fixture(scope="module")
def graph(spark):
    return build_topology(spark, VERTICES, LINKS)


def shortest_distances(start: int, adjacency: dict[int, set]) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for peer in adjacency[vertex] - distances.keys():
            distances[peer] = distances[vertex] + 1
            queue.append(peer)
    return distances


@pytest.mark.usefixtures("without_broadcasts")
def test_peer_join_spreads_hub_across_partitions_without_duplicates(graph, monkeypatch):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 3)
    with peer_join(graph.adjacency()) as links:
        joined_df = links.with_values(graph.vertices.withColumn("value", -col("id")))
        rows = joined_df.select(
            "id", "peer", "value", spark_partition_id().alias("task")
        ).collect()
    assert_rows(
        [row[:3] for row in rows], [(v, p, -p) for v in VERTICES for p in NEIGHBORS[v]]
    )
    assert len({row.task for row in rows if row.peer == 0}) > 2


def test_connected_components(graph):
    components = {vertex: shortest_distances(vertex, NEIGHBORS) for vertex in VERTICES}
    expected = [
        (vertex, min(members), len(members)) for vertex, members in components.items()
    ]
    assert_rows(connectivity.connected_components(graph), expected)


def test_dependency_cycles(graph):
    reachable = {
        vertex: shortest_distances(vertex, OUT_NEIGHBORS) for vertex in VERTICES
    }
    components = {
        v: [other for other in reachable[v] if v in reachable[other]] for v in VERTICES
    }
    expected = [
        (v, min(members), len(members))
        for v, members in components.items()
        if len(members) > 1
    ]
    assert_rows(connectivity.dependency_cycles(graph), expected)


@pytest.mark.parametrize(
    "grouping", [connectivity.connected_components, connectivity.dependency_cycles]
)
def test_long_cycle_converges_in_few_iterations(spark, grouping, monkeypatch):
    iterations = []
    original_advance = workspace.Checkpoint.advance

    def spy_advance(checkpoint, df, **metrics):
        iterations.append(checkpoint)
        return original_advance(checkpoint, df, **metrics)

    monkeypatch.setattr(workspace.Checkpoint, "advance", spy_advance)
    cycle_graph = build_topology(spark, range(300), list(pairwise([*range(300), 0])))
    assert_rows(grouping(cycle_graph), [(vertex, 0, 300) for vertex in range(300)])
    assert len(iterations) < 30


def test_hop_distances(spark, graph):
    hops = shortest_distances(28, NEIGHBORS)
    expected = [
        (
            vertex,
            distance,
            min(
                (p for p in NEIGHBORS[vertex] if hops[p] == distance - 1), default=None
            ),
        )
        for vertex, distance in hops.items()
    ]
    assert_rows(connectivity.hop_distances(graph, spark.range(28, 29)), expected)


def test_triangles(graph):
    expected = []
    for vertex, peers in NEIGHBORS.items():
        closed = [
            second in NEIGHBORS[first] for first, second in combinations(peers, 2)
        ]
        expected.append(
            (vertex, len(peers), sum(closed), sum(closed) / max(len(closed), 1))
        )
    assert_rows(triangles.clustering_coefficients(graph), expected)


def test_pagerank(graph):
    scores = dict.fromkeys(VERTICES, 1 / len(VERTICES))
    for _ in range(7):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not OUT_NEIGHBORS[vertex]
        )
        next_scores = dict.fromkeys(
            VERTICES, (0.15 + 0.85 * dangling_mass) / len(VERTICES)
        )
        for src, dst in DIRECTED_EDGES:
            next_scores[dst] += 0.85 * scores[src] / len(OUT_NEIGHBORS[src])
        scores = next_scores
    assert_rows(ranking.pagerank(graph, iterations=7), scores.items())


def test_core_numbers(graph):
    remaining, core, expected = set(VERTICES), 0, []
    while remaining:
        degree, vertex = min(
            (len(NEIGHBORS[vertex] & remaining), vertex) for vertex in remaining
        )
        core = max(core, degree)
        expected.append((vertex, core))
        remaining.remove(vertex)
    assert_rows(ranking.core_numbers(graph), expected)


def test_communities(graph):
    labels = {vertex: vertex for vertex in VERTICES}
    for _ in range(6):
        votes = {
            v: Counter(labels[voter] for voter in NEIGHBORS[v] | {v}) for v in VERTICES
        }
        labels = {
            vertex: max(sorted(counts), key=counts.get)
            for vertex, counts in votes.items()
        }
    sizes = Counter(labels.values())
    expected = [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    assert_rows(ranking.detect_communities(graph, iterations=6), expected)


@pytest.mark.parametrize("threshold", [0.25, 0.6])
def test_similar_vertices_match_brute_force_jaccard(graph, threshold):
    expected = []
    for first, second in combinations(
        (v for v in VERTICES if len(NEIGHBORS[v]) >= 3), 2
    ):
        intersection_size = len(NEIGHBORS[first] & NEIGHBORS[second])
        union_size = len(NEIGHBORS[first] | NEIGHBORS[second])
        if intersection_size / union_size >= threshold:
            expected.append(
                (first, second, intersection_size, intersection_size / union_size)
            )
    assert_rows(similarity.find_similar_vertices(graph, threshold), expected)


def test_shared_services_do_not_cause_candidate_pair_explosion(spark):
    rng = random.Random(4)
    services = {
        client: frozenset(rng.sample(range(60), 8)) for client in range(100, 4100)
    }
    services |= {4100: services[100], 4101: services[100]}
    topology = build_topology(
        spark, range(4102), [(c, service) for c in services for service in services[c]]
    )
    overlaps = (
        (a, b, len(services[a] & services[b])) for a, b in combinations(services, 2)
    )
    expected = {
        (a, b, count, count / (16 - count)) for a, b, count in overlaps if count >= 6
    }

    actual = list(map(tuple, similarity.find_similar_vertices(topology).collect()))
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)
    adjacency = topology.adjacency()
    neighbour_sets = similarity.group_by_neighbour_set(adjacency)
    assert (
        similarity.generate_candidate_pairs(adjacency, neighbour_sets, 0.6, 3).count
        < 150_000
    )


MESH_SIZE, CHAIN_END = 80, 92
MESH_WITH_CHAIN = [
    *combinations(range(MESH_SIZE), 2),
    *pairwise(range(MESH_SIZE - 1, CHAIN_END)),
]


@pytest.mark.usefixtures("without_broadcasts")
def test_incremental_core_updates_checkpoint_only_chain_vertices(spark, monkeypatch):
    snapshots = []
    original_advance = workspace.Checkpoint.advance

    def spy_advance(checkpoint, df, **metrics):
        snapshots.append(original_advance(checkpoint, df, **metrics))
        return snapshots[-1]

    monkeypatch.setattr(workspace.Checkpoint, "advance", spy_advance)
    cores = ranking.core_numbers(
        build_topology(spark, range(CHAIN_END), MESH_WITH_CHAIN)
    )
    assert_rows(
        cores, [(v, MESH_SIZE - 1 if v < MESH_SIZE else 1) for v in range(CHAIN_END)]
    )
    # Both ends of the chain change initially, which is too many changes for an incremental
    # update in a graph this small.
    assert [snapshot.count for snapshot in snapshots[:2]] == [CHAIN_END] * 2
    assert max(snapshot.count for snapshot in snapshots[2:]) <= CHAIN_END - MESH_SIZE


def test_deep_bfs_leaves_single_result_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    hops = connectivity.hop_distances(
        build_topology(spark, range(CHAIN_END), MESH_WITH_CHAIN), spark.range(1)
    )
    mesh_rows = [(vertex, 1, 0) for vertex in range(1, MESH_SIZE)]
    chain_rows = [(v, v - MESH_SIZE + 2, v - 1) for v in range(MESH_SIZE, CHAIN_END)]
    assert_rows(hops, [(0, 0, None), *mesh_rows, *chain_rows])
    assert len(Storage(spark).glob(f"{tmp_path}/*")) == 1


def test_dependency_cycles_avoid_broadcast_joins(spark, loop_plans):
    cycles = connectivity.dependency_cycles(
        build_topology(spark, range(3), [(0, 1), (1, 0), (1, 2)])
    )
    assert_rows(cycles, [(0, 0, 2), (1, 0, 2)])
    assert loop_plans
    assert not any("Broadcast" in plan for plan in loop_plans)


def test_core_numbers_avoid_broadcast_joins(spark, loop_plans):
    cores = ranking.core_numbers(
        build_topology(spark, range(4), list(pairwise([0, 1, 2, 0, 3])))
    )
    assert_rows(cores, [(0, 2), (1, 2), (2, 2), (3, 1)])
    assert loop_plans
    assert not any("Broadcast" in plan for plan in loop_plans)
