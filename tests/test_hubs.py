"""Joins to master tables and networks that are too large to broadcast, when one key holds many of the rows."""

import pytest

from flightlake.cli import find_jobs
from flightlake.operators.graphs import page_rank
from flightlake.operators.sizes import fits_broadcast, get_source_sizes
from flightlake.operators.skew import make_fan_out_joiner, join_dimension
from flightlake.operators.staging import materialize
from tests.support.comparing import as_tuples
from tests.support.faults import create_isolated_session
from tests.test_graphs import stationary_scores
from tests.test_scale import NO_BROADCAST_CONF, max_partition_fraction, explain_plan


@pytest.fixture
def shuffling(spark):
    return create_isolated_session(spark, NO_BROADCAST_CONF)


@pytest.fixture
def salting(shuffling, monkeypatch):
    """Return a session in which even the smallest tables are salted."""
    monkeypatch.setattr("flightlake.operators.skew.MIN_HOT_ROWS", 1)
    monkeypatch.setattr("flightlake.operators.skew.COPIES_BUDGET", 1000)
    return shuffling


def has_same_rows(left_df, right_df):
    return left_df.exceptAll(right_df).union(right_df.exceptAll(left_df)).isEmpty()


def create_lookup_df(session, num_rows):
    return materialize(
        session.range(0, num_rows, 1, 1).selectExpr("id AS key", "string(id) AS name")
    )


@pytest.mark.parametrize(
    ("hot_key", "identity"), [("7", "id"), ("-1", "id"), ("NULL", "number")]
)
def test_dimension_join_distributes_matched_unmatched_or_null_hot_key(
    shuffling, hot_key, identity
):
    fact_df = shuffling.range(60_000).selectExpr(
        f"id AS {identity}", f"IF(id % 3 > 0, {hot_key}, id % 997) AS key"
    )
    dim_df = create_lookup_df(shuffling, 900)
    joined_df = join_dimension(fact_df, dim_df, "key")
    unsalted_df = fact_df.join(dim_df, "key", "left")
    assert joined_df.columns == unsalted_df.columns and has_same_rows(
        joined_df, unsalted_df
    )
    assert (
        max_partition_fraction(joined_df) < 1 / 3
        and max_partition_fraction(unsalted_df) > 2 / 3
    )


def test_dimension_is_not_salted_when_small_or_as_large_as_facts_or_of_unknown_size(
    spark, shuffling
):
    def explain_join(dim_df):
        return explain_plan(
            join_dimension(dim_df.sparkSession.range(60_000).toDF("key"), dim_df, "key")
        )

    small_df = create_lookup_df(spark, 900)
    large_df = create_lookup_df(shuffling, 60_000)
    assert (
        fits_broadcast(small_df)
        and not fits_broadcast(large_df)
        and get_source_sizes(small_df) < get_source_sizes(large_df)
    )
    assert "BroadcastHashJoin" in explain_join(small_df)
    unknown_size_rdd = shuffling.sparkContext.parallelize([(1, "one")])
    assert not any(
        "_salt" in explain_join(df)
        for df in (
            small_df,
            large_df,
            shuffling.createDataFrame(unknown_size_rdd, small_df.schema),
        )
    )


def test_fan_out_join_distributes_hub_edges_across_partitions(salting):
    edges_df = salting.range(3000).selectExpr(
        "IF(id % 3 > 0, 0, id) AS node", "id AS target"
    )
    visitors_df = salting.range(30_000).selectExpr("id % 3000 AS node", "id AS visitor")
    join_edges = make_fan_out_joiner(edges_df, ["node"])
    unsalted_df = visitors_df.join(edges_df, "node")
    assert has_same_rows(
        join_edges(visitors_df).select(unsalted_df.columns), unsalted_df
    )
    assert (
        max_partition_fraction(join_edges(visitors_df)) < 1 / 3
        and max_partition_fraction(unsalted_df) > 2 / 3
    )
    with pytest.raises(TypeError, match="node"):
        join_edges(visitors_df.selectExpr("int(node) AS node"))


def test_page_rank_is_unchanged_when_hub_is_salted(salting):
    edges = [(0, spoke, spoke) for spoke in range(1, 40)] + [
        (spoke, 0, 1) for spoke in range(1, 30)
    ]
    ranks_df = page_rank(salting.createDataFrame(edges, ["source", "target", "weight"]))
    assert as_tuples(ranks_df) == stationary_scores(edges)
