"""Tests for graph algorithms on topologies that converge slowly: long chains, cycles and dangling nodes."""

from random import Random

import numpy as np
import pytest

from flightlake.operators.graphs import connected_components, page_rank, shortest_paths
from tests.support.comparing import as_tuples, assert_same_rows

USED_JOBS = ["airport_hub_rank"]


def stationary_scores(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    out_weights = weights.sum(axis=1)
    weights[out_weights == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return [
        (node, weight, pytest.approx(score, abs=1e-9))
        for node, weight, score in zip(nodes, out_weights, scores)
    ]


def test_page_rank_converges_with_cycles_and_dangling_nodes(spark):
    edges = [(n, (n + 1) % 5, 1) for n in range(5)] + [
        (5, 0, 3),
        (5, 6, 1),
        (7, 8, 1),
        (8, 7, 9),
        (9, 7, 1),
    ]
    ranks_df = page_rank(spark.createDataFrame(edges, ["source", "target", "weight"]))
    assert as_tuples(ranks_df) == stationary_scores(edges)


def test_shortest_paths_traverse_long_chain_and_ignore_costly_shortcuts(spark):
    num_nodes, rng = 70, Random(5)
    edges = [(n, n + 1, rng.choice([0.0, 0.1, 1.7])) for n in range(num_nodes - 1)]
    edges += [
        (rng.randrange(num_nodes), rng.randrange(num_nodes), 50.0) for _ in range(10)
    ]
    distances = np.where(np.eye(num_nodes), 0, np.inf)
    for source, target, length in edges:
        distances[source, target] = min(distances[source, target], length)
    for via in range(num_nodes):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    expected = [
        {"source": s, "target": t, "length": distances[s, t]}
        for s, t in np.argwhere(np.isfinite(distances))
    ]
    assert_same_rows(
        shortest_paths(spark.createDataFrame(edges, ["source", "target", "length"])),
        expected,
    )


def test_connected_components_span_long_shuffled_chain_without_merging_graphs(spark):
    chain = Random(3).sample(range(100), 100)
    edges = [("x", *edge) for edge in zip(chain, chain[1:])] + [
        ("y", 1, 2),
        ("y", 2, 1),
        ("y", 4, 3),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, ["graph", "source", "target"]), ["graph"]
    )
    expected = [("x", node, 0) for node in range(100)] + [
        ("y", 1, 1),
        ("y", 2, 1),
        ("y", 3, 3),
        ("y", 4, 3),
    ]
    assert as_tuples(components_df) == expected
