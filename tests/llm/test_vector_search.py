"""Tests for the pivot-distance index against brute-force search."""

import numpy as np
import pytest

from flightlake.llm.queries import nearest_vectors
from flightlake.llm.vector_search import build_pivot_index, search_top_k
from tests.llm import plain
from tests.support.comparing import as_tuples, assert_same_rows


def create_vector_df(spark, vectors):
    return spark.createDataFrame(
        list(vectors.items()), "vec_id long, vector array<long>"
    )


def clustered():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(6, size=3000)] + rng.normal(scale=20, size=(3000, 8))
    ).astype(int)


def uneven_norms():
    rng = np.random.default_rng(1)
    return (rng.normal(size=(3000, 3)) * rng.lognormal(3, 1, size=(3000, 1))).astype(
        int
    )


def mostly_ties():
    points = np.random.default_rng(2).integers(-1, 2, size=(3000, 4))
    points[::3] = 1
    return points


def beyond_doubles():
    return 2**29 + np.random.default_rng(3).integers(3, size=(600, 4))


@pytest.mark.parametrize(
    "points", [clustered, uneven_norms, mostly_ties, beyond_doubles]
)
def test_top_k_search_matches_brute_force(spark, points):
    vectors = dict(enumerate(points().tolist()))
    vectors_df = create_vector_df(spark, vectors)
    index = build_pivot_index(vectors_df, sample_rows=500, cell_rows=300)
    actual = search_top_k(
        index, vectors_df.filter("vec_id % 50 = 0"), k=7, block_rows=16
    )
    assert_same_rows(
        actual, plain.top_k(vectors, list(range(0, len(vectors), 50)), k=7)
    )
    cell_sizes = [size for _, size in as_tuples(index.rows.groupBy("cell").count())]
    assert sum(cell_sizes) == len(vectors) and max(cell_sizes) <= 300


def test_bounds_prune_most_cells_for_clustered_vectors(spark):
    points = clustered()
    _, annuli = build_pivot_index(
        create_vector_df(spark, dict(enumerate(points.tolist()))), cell_rows=100
    ).cells.value
    fifth_best_scores = np.sort(points[:50] @ points.T)[:, -6]
    assert (annuli.reach(points[:50])[0] >= fifth_best_scores[:, None]).mean() < 0.4


def test_external_queries_return_all_rows_when_index_is_smaller_than_k(spark):
    index = build_pivot_index(
        create_vector_df(spark, {1: [1, 0], 2: [0, -2], 3: [2**40, 0]})
    )
    actual = search_top_k(
        index, create_vector_df(spark, {1: [3, 1, 8]}), exclude_self=False
    )
    assert as_tuples(actual) == [(1, 1, 3, 3 * 2**40), (1, 2, 1, 3), (1, 3, 2, -2)]
    assert search_top_k(
        build_pivot_index(create_vector_df(spark, {})),
        create_vector_df(spark, {1: [1]}),
    ).isEmpty()
