import random

import numpy as np
import pytest

from spendloom.jobs import supplier_win_rank
from spendloom.operators.graph import connected_components, resolve_chains, page_rank
from spendloom.specifications import load_specification
from tests.support import make_df, query_duckdb, rows


def follow_successors(successors, node):
    path = [node]
    while (next_node := successors.get(path[-1])) is not None:
        if next_node in path:
            return min(path[path.index(next_node) :]), None
        path.append(next_node)
    return path[-1], len(path) - 1


def test_resolve_chains_matches_reference_traversal_for_chains_and_cycles(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(1, 1000), 200)
    chain = nodes[:70]
    cycle = nodes[70:91]
    tail = nodes[91:110]
    others = nodes[110:]
    successors = dict(zip(chain, chain[1:])) | dict(zip(cycle, [*cycle[1:], cycle[0]]))
    successors |= dict(zip([*tail, 0], [*tail[1:], 0, cycle[3]]))
    successors |= {node: rng.choice([None, node, *others]) for node in others}

    actual = resolve_chains(
        make_df(spark, "node int, successor int", successors.items())
    )
    assert rows(actual) == sorted(
        (node, *follow_successors(successors, node)) for node in successors
    )


def test_connected_components_match_reference_set_merging(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 60)
    alternating_edges = [
        pair if step % 2 else pair[::-1]
        for step, pair in enumerate(zip(path, path[1:]))
    ]
    edges = [
        *alternating_edges,
        *((200, leaf) for leaf in range(201, 220)),
        (300, 300),
        (400, 401),
        (401, 400),
        (400, 401),
    ]
    edges += [(rng.randrange(500, 560), rng.randrange(500, 560)) for _ in range(35)]
    expected = []
    for edge in edges:
        overlapping = [group for group in expected if group & set(edge)]
        expected = [group for group in expected if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]

    labelled = rows(
        connected_components(make_df(spark, "source int, target int", edges))
    )
    actual = {
        label: [node for node, node_label in labelled if node_label == label]
        for _, label in labelled
    }
    assert sorted(actual.values()) == sorted(map(sorted, expected))
    assert all(label in members for label, members in actual.items())


def solve_page_rank(edges):
    """Compute exact PageRank scores for a list of (source, target) edges, each of weight 1."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        weights[nodes.index(target), nodes.index(source)] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return dict(zip(nodes, scores))


def test_page_rank_is_within_tolerance_with_rank_sinks(spark):
    """Cover a hub that links into a closed cycle, dangling nodes, and groups with no sources or no targets."""
    cycle = [([2], [3]), ([3], [4]), ([4], [2])]
    groups = [
        (list(range(10, 60)), [1, 7]),
        ([1], [2]),
        *cycle,
        ([5], [6]),
        ([8], []),
        ([], [9]),
    ]
    sources_df, targets_df = (
        make_df(
            spark,
            "project int, node int",
            [(n, node) for n, group in enumerate(groups) for node in group[side]],
        )
        for side in (0, 1)
    )
    expected = solve_page_rank(
        [
            (source, target)
            for left, right in groups
            for source in left
            for target in right
        ]
    )
    assert dict(
        rows(page_rank(sources_df, targets_df, "node", "project"))
    ) == pytest.approx(expected, rel=0.01)


def test_win_rank_matches_exact_page_rank_of_loser_to_winner_graph(spark, awkward):
    edges_query = f"""
        WITH entrants AS ({load_specification("project_suppliers")})
        SELECT l.supplier_name AS loser, w.supplier_name AS winner
        FROM entrants l JOIN entrants w USING (projectid) WHERE l.lost AND w.won"""
    edges = rows(query_duckdb(awkward, edges_query))
    expected = [
        (
            name,
            pytest.approx(score, rel=0.01),
            len({loser for loser, winner in edges if winner == name}),
        )
        for name, score in solve_page_rank(edges).items()
    ]
    assert rows(supplier_win_rank(spark, awkward)) == expected
