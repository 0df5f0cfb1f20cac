"""Tests for similarity sketches, connected components and near-duplicate detection."""

import random
from itertools import pairwise

import numpy as np
import pytest
from flightlake.llm.components import EDGE_SCHEMA, find_connected_components
from flightlake.llm.sketching import compute_band_keys, compute_fast_sketches
from tests.llm import plain
from tests.support.comparing import as_tuples


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_sketches_estimate_jaccard_similarity_and_share_an_lsh_band(union):
    n_pairs = 500
    hashes = np.random.default_rng(union).integers(
        2**64, size=(n_pairs, union), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        compute_fast_sketches(hashes[:, :size].ravel(), np.full(n_pairs, size), 128)
        for size in (union, union * 3 // 4)
    )
    similarity = (full_sketches == subset_sketches).mean(axis=1)
    assert similarity.mean() == pytest.approx(0.75, abs=0.006)
    assert similarity.std() <= 1.1 * np.sqrt(0.75 * 0.25 / 128)
    assert (
        (compute_band_keys(full_sketches, 32) == compute_band_keys(subset_sketches, 32))
        .any(axis=1)
        .all()
    )


def test_singleton_sketch_is_dense_and_independent_of_its_batch():
    hashes = np.arange(1, 1003, dtype=np.uint64)
    batch_sketches = compute_fast_sketches(hashes, np.array([1, 0, 1000, 1]), 128)
    assert (
        batch_sketches[0] == compute_fast_sketches(hashes[:1], np.array([1]), 128)
    ).all()
    assert not (batch_sketches[0] == batch_sketches[3]).any()


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("flightlake.llm.components.LINKS_PER_PART", 40)
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(-150, 150), 2)) for _ in range(200)]
    edges += [
        *pairwise(rng.sample(range(1000, 3000), 2000)),
        *((4000, leaf) for leaf in range(3500, 4500)),
    ]
    expected = plain.components([node for edge in edges for node in edge], edges)
    actual = as_tuples(
        find_connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    )
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
