"""Tests for importance resampling and language identification, evaluated on held-out documents."""

import math

import pytest
from pyspark.sql.functions import expr

from flightlake.llm.corpus import read_corpus_table
from flightlake.llm.importance import gumbel_top_k, select_quality_documents
from flightlake.llm.language_id import identify_languages, train_language_model
from tests.support.comparing import as_tuples


def test_resampling_separates_held_out_documents_by_quality(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    selected = select_quality_documents(docs, labels.filter("doc_id % 2 = 0"))
    held_out = selected.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        as_tuples(held_out.groupBy("quality").agg(expr("avg(int(kept))")))
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_sample_size_and_max_labels_are_configurable(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    selected = select_quality_documents(docs, labels, size=300, max_labels=100).filter(
        "kept"
    )
    assert selected.count() == 300
    assert selected.join(labels, "doc_id").filter("quality = 0").isEmpty()


@pytest.mark.parametrize("size", [0, 1, 777, 29_999, 30_001])
def test_gumbel_top_k_keeps_exactly_the_largest_keys(spark, size):
    weights = spark.range(30_000).selectExpr(
        "id AS doc_id", "double(id % 7) AS log_weight"
    )
    kept_flags = [
        is_kept
        for _, is_kept in reversed(
            as_tuples(gumbel_top_k(weights, size), "key", "kept")
        )
    ]
    assert kept_flags == [rank < size for rank in range(30_000)]


def test_gumbel_top_k_breaks_ties_by_id_when_noise_is_lost_to_rounding(spark):
    weights = spark.range(20_000).selectExpr("id AS doc_id", "1e300 AS log_weight")
    assert as_tuples(gumbel_top_k(weights, 3).filter("kept"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_small_sample_is_proportional_to_weights(spark):
    weights = spark.range(200_000).selectExpr(
        "id AS doc_id", f"id % 2 * {math.log(3)}D AS log_weight"
    )
    assert gumbel_top_k(weights, 4000).filter(
        "kept AND doc_id % 2 = 1"
    ).count() == pytest.approx(3000, abs=100)


def test_training_sample_bounds_model_size_and_oversized_model_raises(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("flightlake.llm.language_id.MAX_ENTRIES", 100_000)
    docs = read_corpus_table(spark, sample_dir, "documents")
    model = train_language_model(docs, docs_per_language=20)
    assert (
        identify_languages(docs, model)
        .join(docs, "doc_id")
        .filter("lang = lang_pred")
        .count()
        >= 0.97 * docs.count()
    )
    with pytest.raises(ValueError, match="too large to broadcast"):
        train_language_model(docs)
