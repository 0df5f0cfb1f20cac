"""Tests for skew from hot words, passages and duplicate groups when neither join side can be broadcast."""

import pytest
from flightlake.llm.queries import benchmark_overlap
from flightlake.llm.runs import attach_spans
from tests.support.faults import create_isolated_session


@pytest.fixture
def shuffling(spark, monkeypatch):
    monkeypatch.setattr("flightlake.llm.corpus.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("flightlake.operators.skew.MIN_HOT_ROWS", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return create_isolated_session(spark, settings)


@pytest.mark.parametrize(
    ("filter_words", "least_moved", "most_moved"),
    [(2**19, 500, 505), (16, 900, 1300), (1, 2000, 2000)],
    ids=["roomy filter", "crowded filter", "no filter"],
)
@pytest.mark.parametrize("tasks", [1, 20])
def test_only_texts_that_may_have_spans_are_shuffled(
    shuffling, monkeypatch, filter_words, least_moved, most_moved, tasks
):
    monkeypatch.setattr("flightlake.llm.runs._FILTER_WORDS", filter_words)
    texts_df = shuffling.range(-1000, 1000, 1, 1).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    spans_df = texts_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "array(doc_id) AS spans"
    )
    partitions = attach_spans(texts_df, spans_df, tasks).rdd.glom().collect()
    expected = [
        (doc_id, str(doc_id), None if doc_id % 4 else [doc_id])
        for doc_id in range(-1000, 1000)
    ]
    assert sorted(tuple(row) for rows in partitions for row in rows) == expected
    num_shuffled = sum(
        len(rows) for rows in partitions if any(row.spans for row in rows)
    )
    assert least_moved <= num_shuffled <= most_moved
