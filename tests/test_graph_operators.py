"""Test the iterative graph operators against pure Python references on graphs with long chains, cycles and hubs."""

import random
from collections import defaultdict

import pytest

from ontoprobe.operators.ancestry import compute_ancestry
from ontoprobe.operators.chains import follow_chains, trace_chains, walk_chains
from ontoprobe.operators.closure import transitive_closure
from ontoprobe.operators.components import connected_components
from ontoprobe.operators.pagerank import pagerank
from tests.support.compare import to_multiset
from tests.support.tables import frame


def shuffle_node_ids(edges, seed: int) -> list[tuple[int, int]]:
    shuffled_ids = random.Random(seed).sample(range(2000), 2000)
    return [(shuffled_ids[a], shuffled_ids[b]) for a, b in edges]


def random_edges(nodes: range, count: int, seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(count)]


def path(nodes: range) -> list[tuple[int, int]]:
    return [(node, node + 1) for node in nodes]


def follow_successors(successors: dict, start) -> list:
    visited = {start: None}
    while start in successors and successors[start] not in visited:
        visited[start := successors[start]] = None
    return list(visited)


def distances(edges) -> dict[tuple, int]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distance_by_pair = {}
    for source in list(adjacency):
        frontier, distance = adjacency[source], 1
        while frontier := {
            node for node in frontier if (source, node) not in distance_by_pair
        }:
            distance_by_pair |= {(source, node): distance for node in frontier}
            frontier, distance = {
                neighbor for node in frontier for neighbor in adjacency[node]
            }, distance + 1
    return distance_by_pair


SUCCESSORS = {
    "long chain and long lasso": dict(
        shuffle_node_ids([*path(range(230)), *path(range(300, 800)), (800, 550)], 1)
    ),
    "short chain, long cycle": dict(
        shuffle_node_ids([(0, 1), *path(range(10, 60)), (60, 10), (70, 70)], 2)
    ),
    "lengths at the edge of a pass": dict(
        [*path(range(6)), *path(range(10, 46)), *path(range(50, 55)), (55, 50)]
    ),
    "random": dict(random_edges(range(300), 900, 3)),
    "none": {},
}


@pytest.fixture(params=SUCCESSORS)
def successors(request):
    return SUCCESSORS[request.param]


def make_links_df(spark, successors: dict):
    return frame(spark, "node INT, next INT", successors.items())


def test_trace_chains(spark, successors):
    expected = []
    for node in successors:
        visited = follow_successors(successors, node)
        if visited[-1] in successors:
            steps = visited.index(successors[visited[-1]])
            expected.append((node, visited[steps], steps, min(visited[steps:])))
        else:
            expected.append((node, visited[-1], len(visited) - 1, None))
    assert to_multiset(trace_chains(make_links_df(spark, successors))) == to_multiset(
        expected
    )


def test_walk_chains(spark, successors):
    starts = [*list(successors)[::25], -1]
    visits_df = walk_chains(
        frame(spark, "start INT", [(start,) for start in starts]),
        make_links_df(spark, successors),
    )
    expected = [
        (start, node, step)
        for start in starts
        for step, node in enumerate(follow_successors(successors, start))
    ]
    assert to_multiset(visits_df.select("start", "node", "step")) == to_multiset(
        expected
    )


def test_chains_too_large_to_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    successors = dict([*path(range(8)), *path(range(10, 18)), (18, 13)])
    test_trace_chains(spark, successors)
    test_walk_chains(spark, successors)


def test_follow_chains_accumulates_values_in_order_up_to_max_steps(spark):
    links_df = make_links_df(spark, dict(path(range(50)))).selectExpr(
        "*", "array(node) AS passed"
    )
    rows = follow_chains(links_df, max_steps=30, carry={"passed": "concat"}).collect()
    assert {row.node: row.passed for row in rows if row.steps <= 30} == {
        n: list(range(n, 50)) for n in range(20, 50)
    }
    assert all(row.ended for row in rows if row.steps <= 30)


def test_transitive_closure(spark):
    edges = shuffle_node_ids(
        [
            *path(range(70)),
            (5, 40),
            *random_edges(range(100, 160), 70, 4),
            (200, 200),
            (0, 1),
        ],
        4,
    )
    closure_df = transitive_closure(frame(spark, "source INT, target INT", edges))
    assert to_multiset(closure_df) == to_multiset(
        [(*pair, distance) for pair, distance in distances(edges).items()]
    )


def test_connected_components(spark):
    hub_edges = [(500, node) for node in range(501, 600)]
    edges = shuffle_node_ids(
        [
            *path(range(150)),
            *random_edges(range(200, 400), 120, 5),
            *hub_edges,
            (700, 700),
        ],
        5,
    )
    expected = {}
    for node, reachable_node in distances(
        [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]
    ):
        expected[node] = min(expected.get(node, node), reachable_node)
    assert to_multiset(
        connected_components(frame(spark, "a INT, b INT", edges))
    ) == to_multiset(expected.items())


@pytest.mark.parametrize(
    "edges, iterations",
    [(random_edges(range(40), 60, 6), 12), (path(range(3)), 20), ([], 3)],
)
def test_pagerank(spark, edges, iterations):
    nodes, edges = range(45), set(edges)
    out_degree = {node: sum(source == node for source, _ in edges) for node in nodes}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not out_degree[node]
        ) / len(nodes)
        contributions = {
            node: sum(scores[a] / out_degree[a] for a, b in edges if b == node)
            for node in nodes
        }
        scores = {
            node: 0.15 / len(nodes) + 0.85 * (contributions[node] + dangling_share)
            for node in nodes
        }
    ranks_df = pagerank(
        frame(spark, "node INT", [(n,) for n in nodes]),
        frame(spark, "source INT, target INT", edges),
        iterations,
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_ancestry_of_long_chain_does_not_materialize_ancestor_pairs(spark):
    # Materializing every (class, ancestor) pair would produce five billion rows.
    size = 100_000
    branch_edges_df = frame(
        spark, "node BIGINT, next BIGINT", [(-1, 0), (-1, size - 1), (5, 2)]
    )
    ancestry_df = compute_ancestry(
        spark.range(size)
        .selectExpr("id AS node", "id + 1 AS next")
        .union(branch_edges_df)
    )
    assert to_multiset(
        ancestry_df.filter(f"node IN (-1, 0, 2, 5, 6, {size})")
    ) == to_multiset(
        [
            (-1, 2, size + 1, False, 2, size),
            (0, 1, size, False, size, size),
            (2, 1, size - 2, True, size - 2, size),
            (5, 2, size - 2, True, size - 5, size),
            (6, 1, size - 6, False, size - 6, size),
            (size, 0, 0, False, 0, size),
        ]
    )
