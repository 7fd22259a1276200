import itertools
import random
from collections import Counter, defaultdict, deque

import pytest

from strataloom.operators import components, traversal
from strataloom.operators.components import (
    connected_components,
    label_connected_components,
    strong_components,
)
from strataloom.operators.estimates import two_hop_sizes
from strataloom.operators.ranking import page_rank
from tests.support import to_multiset, table


def make_edges_df(spark, edges):
    return table(spark, "src string, dst string", edges)


def make_seeds_df(spark, seeds):
    return table(spark, "seed string", [(seed,) for seed in seeds])


def random_edges(num_vertices=150, count=210):
    rng = random.Random(2)
    nodes = [f"v{i}" for i in range(num_vertices)] + ["", "é", "\U0001f527", "\uffee"]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(count)]
    return [
        *edges,
        *edges[:9],
        *((b, a) for a, b in edges[:20]),
        ("alone", "alone"),
        ("v1", "v1"),
    ]


def chain(length, prefix="n"):
    return list(itertools.pairwise(f"{prefix}{i:05}" for i in range(length + 1)))


def distances(edges, seeds):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    hops = {(seed, seed): 0 for seed in seeds}
    queue = deque(hops)
    while queue:
        seed, node = queue.popleft()
        for neighbour in adjacency[node]:
            if (seed, neighbour) not in hops:
                hops[seed, neighbour] = hops[seed, node] + 1
                queue.append((seed, neighbour))
    return hops


def hops_to_rows(hops):
    return Counter((*pair, count) for pair, count in hops.items())


def reference_strong_components(edges):
    nodes = {node for edge in edges for node in edge}
    hops = distances(edges, nodes)
    component_by_node = {
        a: [b for b in nodes if (a, b) in hops and (b, a) in hops] for a in nodes
    }
    return Counter(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def symmetrize_edges(edges):
    return [*edges, *((b, a) for a, b in edges)]


def test_transitive_closure_matches_bfs_from_every_vertex(spark):
    edges = random_edges()
    expected = {
        pair: hops
        for pair, hops in distances(edges, {src for src, _ in edges}).items()
        if hops
    }
    assert to_multiset(
        traversal.transitive_closure(make_edges_df(spark, edges))
    ) == hops_to_rows(expected)


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_neighbourhood_ignores_direction_and_respects_hop_limit(spark, limit):
    edges = random_edges()
    seeds = ["v1", "v1", "v2", "unknown"]
    expected = {
        pair: hops
        for pair, hops in distances(symmetrize_edges(edges), seeds).items()
        if hops <= limit
    }
    assert to_multiset(
        traversal.neighbourhood(
            make_edges_df(spark, edges), make_seeds_df(spark, seeds), limit
        )
    ) == hops_to_rows(expected)


def test_find_reachable_fully_traverses_long_cycle_with_shortcut(spark):
    edges = [*chain(1_500), ("n01500", "n00000"), ("n00100", "n00777")]
    seeds = ["n00000", "n00101"]
    assert to_multiset(
        traversal.find_reachable(
            make_edges_df(spark, edges), make_seeds_df(spark, seeds)
        )
    ) == hops_to_rows(distances(edges, seeds))


def test_deep_traversal_is_exact_when_hub_prevents_shortcuts(spark):
    hub_edges = [
        edge
        for i in range(1_000)
        for edge in ((f"in{i}", "n00022"), ("n00022", f"out{i}"))
    ]
    edges = [*chain(25), *hub_edges]
    reachable_df = traversal.find_reachable(
        make_edges_df(spark, edges), make_seeds_df(spark, ["n00000"])
    )
    assert to_multiset(reachable_df) == hops_to_rows(distances(edges, ["n00000"]))


def test_connected_components_match_brute_force(spark):
    edges = random_edges(count=110)
    assert to_multiset(
        connected_components(make_edges_df(spark, edges))
    ) == reference_strong_components(symmetrize_edges(edges))


def test_components_are_merged_across_batches_and_tasks(spark, configure, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_PER_SLAB", 100)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(3)
    ids = rng.sample(range(-(2**61), 2**61), 3_000)
    paths = ids[:2_500], ids[2_500:2_998], ids[2_998:]
    edges = [edge for path in paths for edge in itertools.pairwise(path)] + [
        (ids[0], ids[0])
    ] * 2
    labels_df = label_connected_components(
        table(spark, "src bigint, dst bigint", rng.sample(edges, len(edges)))
    )
    assert to_multiset(labels_df) == Counter(
        pair for path in paths for pair in itertools.product(path, [min(path)])
    )


def test_long_path_is_single_component(spark):
    components_df = connected_components(make_edges_df(spark, chain(3_000)))
    assert to_multiset(components_df, "component", "component_size") == Counter(
        {("n00000", 3_001): 3_001}
    )


@pytest.mark.parametrize(
    "piece_limit", [0, 1_000], ids=["all pieces large", "all pieces small"]
)
def test_strong_components_match_brute_force(spark, piece_limit):
    ring_edges = [*chain(120, "r"), ("r00120", "r00000"), ("r00005", "v1")]
    chained_two_cycles = [
        edge for a, b in chain(12, "p") for edge in ((a, b), (a, a + "'"), (a + "'", a))
    ]
    edges = [*random_edges(), *ring_edges, *chained_two_cycles]
    assert to_multiset(
        strong_components(make_edges_df(spark, edges), piece_limit)
    ) == reference_strong_components(edges)


@pytest.mark.parametrize("links_per_salt", [2, 10_000])
def test_page_rank_matches_power_iteration(spark, links_per_salt):
    edges = set(random_edges())
    nodes = {node for edge in edges for node in edge}
    out_degree, scores = Counter(src for src, _ in edges), dict.fromkeys(
        nodes, 1 / len(nodes)
    )
    for _ in range(10):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    ranks = page_rank(
        make_edges_df(spark, random_edges()), links_per_salt=links_per_salt
    ).collect()
    assert {row.node: row.score for row in ranks} == pytest.approx(scores)
    assert all(row.out_degree == out_degree[row.node] for row in ranks)


def test_two_hop_size_estimates_are_within_tolerance_around_hub(spark):
    edges = [
        *random_edges(),
        *(("hub", f"leaf{i}") for i in range(20_000)),
        ("hub", "v1"),
    ]
    closed_neighbourhoods = defaultdict(set)
    for a, b in symmetrize_edges(edges):
        closed_neighbourhoods[a] |= {a, b}
    rows = two_hop_sizes(make_edges_df(spark, edges)).collect()
    assert {row.node: row.degree for row in rows} == {
        node: len(members) - 1 for node, members in closed_neighbourhoods.items()
    }
    for row in rows:
        is_leaf = row.node.startswith("leaf")
        expected_size = (
            len(closed_neighbourhoods["hub"])
            if is_leaf
            else len(
                set().union(
                    *(
                        closed_neighbourhoods[neighbour]
                        for neighbour in closed_neighbourhoods[row.node]
                    )
                )
            )
        )
        assert row.two_hop_size == pytest.approx(expected_size, rel=0.06)


@pytest.mark.parametrize(
    "algorithm",
    [traversal.transitive_closure, connected_components, strong_components, page_rank],
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(make_edges_df(spark, [])).isEmpty()
