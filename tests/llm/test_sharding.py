"""Tests for sharding by balanced label propagation."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from flightlake.llm.sharding import (
    admit_moves,
    build_star_edges,
    shard_linked_documents,
)
from flightlake.operators import staging
from tests.support.comparing import as_tuples


def shard(spark, sizes, edges, **options):
    docs = spark.createDataFrame(list(sizes), "doc_id long, size long")
    edges = spark.createDataFrame(edges, "source long, target long")
    assignments = as_tuples(shard_linked_documents(docs, edges, **options))
    loads = Counter()
    for _, size, shard_id, _ in assignments:
        loads[shard_id] += size
    return {doc_id: shard_id for doc_id, _, shard_id, _ in assignments}, loads


@pytest.fixture
def staged_passes(monkeypatch):
    paths, original_stage = [], staging._stage

    def record_and_stage(df, path):
        paths.extend([path] * ("wanted" in df.columns))
        return original_stage(df, path)

    monkeypatch.setattr(staging, "_stage", record_and_stage)
    return paths


def test_colocates_communities_when_all_documents_are_linked_and_shards_are_full(
    spark, staged_passes
):
    rng = random.Random(0)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(6)
    ]
    shards, loads = shard(
        spark, [(node, 10) for node in range(800)], edges, shards=4, slack=0.05
    )
    assert max(loads.values()) <= 1.05 * 2000
    # A random assignment would cut 75% of the edges.
    assert sum(shards[src] != shards[dst] for src, dst in edges) < 0.15 * len(edges)
    assert (
        len(staged_passes) > 3
        and list(filter(os.path.exists, staged_passes)) == staged_passes[-3:]
    )


def test_oversized_group_fills_one_shard_without_exceeding_capacity(spark, monkeypatch):
    monkeypatch.setattr("flightlake.llm.sharding.LINKS_PER_SALT", 50)
    edges = [(node, 0) for node in range(1, 1000)] + [
        (node, node + 1) for node in range(1000, 1400, 2)
    ]
    shards, loads = shard(
        spark, [(node, 8) for node in range(3000)], edges, shards=8, slack=0.01
    )
    assert 0.99 * 3000 <= min(loads.values()) and max(loads.values()) <= 1.01 * 3000
    assert sum(shards[node] == shards[0] for node in range(1000)) >= 300
    assert all(shards[node] == shards[node + 1] for node in range(1000, 1400, 2))


@pytest.mark.parametrize(
    ("groups", "copies", "others"),
    [(1500, 2, [15_001]), (400, 50, []), (80, 50, [100] * 4000)],
    ids=["a very long text", "only groups", "half in groups"],
)
def test_balances_shards_and_colocates_groups_when_feasible(
    spark, groups, copies, others
):
    edges = [(node, node % groups) for node in range(groups, groups * copies)]
    shards, loads = shard(
        spark, enumerate([100] * groups * copies + others), edges, slack=0.001
    )
    assert list(loads.values()) == pytest.approx([loads.total() / 16] * 16, rel=0.02)
    assert all(shards[src] == shards[dst] for src, dst in edges)


def test_shard_balance_takes_priority_over_group_colocation(spark):
    edges = [(node, node % 6) for node in range(6, 1200)]
    shards, loads = shard(spark, enumerate([100] * 1200), edges, shards=4)
    assert (
        list(loads.values()) == pytest.approx([30_000] * 4, rel=0.06)
        and max(loads.values()) <= 30_600
    )
    assert (
        sum(
            len({shards[node] for node in range(group, 1200, 6)}) == 1
            for group in range(6)
        )
        >= 4
    )


def test_two_connected_cliques_match_brute_force_min_cut(spark):
    # The edge (0, 9) initially assigns node 9 to the wrong clique.
    edges = [
        *combinations(range(0, 10, 2), 2),
        *combinations(range(1, 10, 2), 2),
        (0, 9),
        (4, 7),
    ]
    splits = (subset for size in (4, 5) for subset in combinations(range(10), size))
    min_cut = min(
        sum((src in subset) != (dst in subset) for src, dst in edges)
        for subset in splits
    )
    shards, _ = shard(spark, enumerate([1] * 10), edges, shards=2, slack=0.2)
    assert sum(shards[src] != shards[dst] for src, dst in edges) == min_cut


def test_handles_nulls_duplicates_self_loops_and_dangling_edges(spark):
    sizes = [(1, 5), (1, 2), (2, None), (None, 9), (3, 5), (4, 0)]
    edges = [(1, 2), (2, 1), (1, 2), (3, 3), (3, None), (None, None), (4, 99)]
    shards, loads = shard(spark, sizes, edges, shards=2)
    assert (
        sorted(shards) == [1, 2, 3, 4]
        and shards[1] == shards[2] != shards[3]
        and loads == {0: 5, 1: 5}
    )


def test_full_shards_can_swap_but_not_overflow():
    # The source shard is encoded as priority % 2.
    thresholds, loads = admit_moves(
        [(0, 9, 5), (1, 8, 5), (1, 4, 3)], np.array([10, 10]), capacity=10
    )
    assert (thresholds, loads.tolist()) == ([0, 5], [10, 10])


def test_star_edges_link_group_members_to_min_doc_id(spark):
    df = spark.createDataFrame(
        [(3, "a"), (1, "a"), (2, "a"), (4, "b"), (5, None), (6, None)],
        ["doc_id", "key"],
    )
    assert as_tuples(build_star_edges(df, "key")) == [(2, 1), (3, 1)]
