"""Compare graph algorithms with single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from marketgraph.algorithms import paths, structure
from marketgraph.algorithms.embeddings import embed_nodes
from marketgraph.algorithms.modularity import louvain_hierarchy
from marketgraph.algorithms.network import to_bidirectional_arcs, build_network, sending
from marketgraph.operators.graph import Graph
from marketgraph.schemas import EDGE_SCHEMA
from marketgraph.sources.scratch import ScratchSpace
from marketgraph.sources.tables import read_table
from marketgraph.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows_equal, collect_sorted_rows, table

pytestmark = pytest.mark.usefixtures("written_plans")

EDGE_CASE_TABLES = generate_edge_case_tables()


def make_chain_edges(*ids):
    return [(a, b, "AIME", 1) for a, b in pairwise(ids)]


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst, *_ in edges:
        if None not in (src, dst) and src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return dict(adjacency)


def search(graph, source):
    """Return BFS distances and shortest-path counts for all nodes reachable from the source."""
    distance = {source: 0}
    path_counts = Counter([source])
    queue = [source]
    for node in queue:
        for neighbour in graph.get(node, ()):
            if neighbour not in distance:
                distance[neighbour] = distance[node] + 1
                queue.append(neighbour)
            if distance[neighbour] == distance[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distance, path_counts


def make_niche_market(niches=12):
    """Generate edges for planted user-product communities linked by one shared popular product."""
    rng = random.Random(0)
    edges = [(None, "hit", "AIME", 1), ("hit", "hit", None, 1)]
    for niche in range(niches):
        for user in range(15):
            liked = [f"{niche}/prod_{i}" for i in rng.sample(range(10), 5)]
            edges += [(f"{niche}/usr_{user}", product, "AIME", 2) for product in liked]
            edges.append((f"{niche}/usr_{user}", "hit", "VOUT", 1))
    return edges


def test_message_passing_survives_cache_eviction(spark):
    scratch = ScratchSpace(spark, "test")
    network = build_network(
        table(spark, EDGE_CASE_TABLES["graph_edges"], EDGE_SCHEMA), scratch
    )
    degrees = collect_sorted_rows(network.nodes.select("node", "degree"))
    with sending(to_bidirectional_arcs(network.links), network.nodes) as send:
        for _ in range(2):
            assert_rows_equal(send(network.nodes).groupBy("node").count(), degrees)
            spark.catalog.clearCache()


def test_connected_components_match_bfs_on_small_giant_and_chain_components(
    spark, awkward
):
    rng = random.Random(0)
    edges = EDGE_CASE_TABLES["graph_edges"] + make_chain_edges(
        *(f"link_{n:04}" for n in range(500))
    )
    for i in range(190):
        edges.append((f"a{rng.randrange(200)}", f"b{rng.randrange(200)}", str(i), 1))
    graph, expected = build_adjacency(edges), {}
    ids = {node_id for edge in edges for node_id in edge[:2]}
    ids |= {node_id for node_id, *_ in EDGE_CASE_TABLES["graph_nodes"]}
    for node in sorted(ids - {None}):
        if node not in expected:
            members, _ = search(graph, node)
            expected |= {member: (member, node, len(members)) for member in members}
    full_graph = Graph(
        read_table(spark, awkward, "graph_nodes"), table(spark, edges, EDGE_SCHEMA)
    )
    assert_rows_equal(structure.components(full_graph), expected.values())


@pytest.mark.parametrize("k", [3, 50])
def test_k_core_matches_iterative_peeling(spark, k):
    ladder = ["usr_0", "usr_1", *(f"rung_{n}" for n in range(6))]
    edges = (
        EDGE_CASE_TABLES["graph_edges"]
        + make_chain_edges(*ladder)
        + make_chain_edges(*ladder[::2])
        + make_chain_edges(*ladder[1::2])
    )
    graph = build_adjacency(edges)
    core = set(graph)
    while low_degree_nodes := {node for node in core if len(graph[node] & core) < k}:
        core -= low_degree_nodes
    expected = [(node, len(graph[node]), len(graph[node] & core)) for node in core]
    assert_rows_equal(structure.k_core(table(spark, edges, EDGE_SCHEMA), k), expected)


@pytest.mark.parametrize("nb_hubs", [4, 80])
def test_nearest_hubs_match_bfs(spark, nb_hubs):
    edges = EDGE_CASE_TABLES["graph_edges"] + make_chain_edges(
        "usr_9", *(f"tail_{n}" for n in range(8))
    )
    graph = build_adjacency(edges)
    degrees = Counter(
        node for a, b, *_ in edges if b in graph.get(a, ()) for node in (a, b)
    )
    hubs = sorted(degrees, key=lambda node: (-degrees[node], node))[:nb_hubs]
    distances = {hub: search(graph, hub)[0] for hub in hubs}
    expected = []
    for node in graph:
        reachable_hubs = [
            (dist[node], hub) for hub, dist in distances.items() if node in dist
        ]
        hops, hub = min(reachable_hubs, default=(None, None))
        expected.append((node, hub, hops))
    assert_rows_equal(
        paths.nearest_hubs(table(spark, edges, EDGE_SCHEMA), nb_hubs), expected
    )


def exact_betweenness(edges):
    graph = build_adjacency(edges)
    bfs_results = {node: search(graph, node) for node in graph}
    scores = dict.fromkeys(graph, 0.0)
    for start, end in combinations(graph, 2):
        (start_dist, start_counts), (end_dist, end_counts) = (
            bfs_results[start],
            bfs_results[end],
        )
        for node in start_dist.keys() & end_dist.keys() - {start, end}:
            if start_dist[node] + end_dist[node] == start_dist[end]:
                scores[node] += (
                    start_counts[node] * end_counts[node] / start_counts[end]
                )
    return scores


def brandes_betweenness(edges):
    """Compute exact betweenness with Brandes' algorithm, for graphs of a few thousand nodes."""
    graph = build_adjacency(edges)
    node_index = {node: n for n, node in enumerate(graph)}
    src, dst = np.array(
        [(node_index[a], node_index[b]) for a in graph for b in graph[a]]
    ).T
    scores = np.zeros(len(graph))
    for source in range(len(graph)):
        # Brandes' notation: sigma holds shortest-path counts and delta holds dependencies.
        sigma, levels = np.zeros(len(graph)), []
        sigma[source], frontier = 1, np.arange(len(graph)) == source
        while len(arcs := np.flatnonzero(frontier[src] & (sigma == 0)[dst])):
            new_path_counts = np.bincount(dst[arcs], sigma[src[arcs]], len(graph))
            sigma = sigma + new_path_counts
            frontier = new_path_counts > 0
            levels.append((src[arcs], dst[arcs]))
        delta = np.zeros(len(graph))
        for pred, succ in reversed(levels[1:]):
            delta += np.bincount(
                pred, sigma[pred] / sigma[succ] * (1 + delta[succ]), len(graph)
            )
        scores += delta / 2
    return dict(zip(graph, scores))


def test_louvain_adds_levels_until_gain_is_within_tolerance(spark):
    ring = table(spark, make_chain_edges(*map(str, range(256)), "0"), EDGE_SCHEMA)
    scores = sorted(
        {row.modularity for row in louvain_hierarchy(ring, tolerance=0.05).collect()}
    )
    gains = [after - before for before, after in pairwise(scores)]
    assert len(scores) > 3 and min(gains[:-1]) > 0.05
    # The optimal partition of the ring, into 16 contiguous communities, has modularity 0.875.
    assert scores[-1] > 0.875 - 0.05


def test_louvain_levels_are_nested_and_recover_planted_communities(spark):
    edges = make_niche_market()
    valid_edges = [edge for edge in edges if edge[0] not in (None, edge[1])]
    volume = 2 * sum(weight for *_, weight in valid_edges)
    levels = defaultdict(dict)
    for row in louvain_hierarchy(table(spark, edges, EDGE_SCHEMA)).collect():
        levels[row.level][row.node_id] = row
    for rows in levels.values():
        assert rows.keys() == build_adjacency(edges).keys()
        sizes, strengths, internal_weight = (
            Counter(row.community_id for row in rows.values()),
            Counter(),
            0,
        )
        for src, dst, _, weight in valid_edges:
            strengths[rows[src].community_id] += weight
            strengths[rows[dst].community_id] += weight
            internal_weight += (
                2 * weight * (rows[src].community_id == rows[dst].community_id)
            )
        modularity = internal_weight / volume - sum(
            (s / volume) ** 2 for s in strengths.values()
        )
        assert rows["hit"].modularity == pytest.approx(modularity)
        assert all(
            row.community_size == sizes[row.community_id] for row in rows.values()
        )
    for fine, coarse in pairwise(levels[level] for level in sorted(levels)):
        parents = {
            (fine[node].community_id, coarse[node].community_id) for node in fine
        }
        assert len(parents) == len(dict(parents))
        assert coarse["hit"].modularity > fine["hit"].modularity
    top = levels[max(levels)]
    niches = {
        (node.split("/")[0], row.community_id)
        for node, row in top.items()
        if node != "hit"
    }
    assert len(niches) == len({community for _, community in niches}) == 12


def test_embeddings_rank_held_out_edges_above_cross_community_pairs(spark):
    edges = make_niche_market()
    held_out = edges[2::6]
    train_df = table(
        spark, [edge for edge in edges if edge not in held_out], EDGE_SCHEMA
    )
    vectors = {
        row.node_id: np.array(row.embedding) for row in embed_nodes(train_df).collect()
    }
    assert np.allclose(
        [np.linalg.norm(vector) for vector in vectors.values()], 1, atol=1e-5
    )
    ranked_correctly = [
        vectors[user] @ vectors[product] > vectors[user] @ vectors[negative]
        for user, product, *_ in held_out
        for negative in vectors
        if "prod" in negative and negative.split("/")[0] != user.split("/")[0]
    ]
    assert np.mean(ranked_correctly) > 0.95
