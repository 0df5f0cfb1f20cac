"""Tests for feature drift metrics, checked against hand-computed values."""

import math
from datetime import date

import pytest

from flightlake.plans.models.drift import feature_drift, count_feature_values
from tests.support.comparing import as_tuples

WEEKS = [date(2025, 5, 5), date(2025, 5, 12), date(2025, 5, 19)]


def compute_drift(spark, *rows):
    weekly_df = spark.createDataFrame(
        list(rows), "week_start date, number double, text string"
    )
    return as_tuples(
        feature_drift(count_feature_values(weekly_df, ["number"], ["text"]))
    )


def test_distances_exclude_nulls_and_include_values_unique_to_one_distribution(spark):
    baseline = [
        (None, -1e300, "a"),
        (None, 0.0, "a"),
        (None, 1.0, "a "),
        (None, 1.0, "b"),
        (None, math.nan, None),
    ]
    drifted = [
        (WEEKS[0], 1.0, "a"),
        (WEEKS[0], math.inf, "A"),
        (WEEKS[0], 2.0, "A"),
        (WEEKS[0], None, "A"),
    ]
    unchanged = [(WEEKS[1], number or -0.0, text) for _, number, text in baseline[:4]]
    assert compute_drift(
        spark, *baseline, *drifted, *unchanged, (WEEKS[2], math.nan, None)
    ) == [
        (WEEKS[0], "number", 4, 0.25, 0.2, pytest.approx(2 / 3)),
        (WEEKS[0], "text", 4, 0.0, 0.2, 0.75),
        (WEEKS[1], "number", 4, 0.0, 0.2, 0.0),
        (WEEKS[1], "text", 4, 0.0, 0.2, 0.0),
        (WEEKS[2], "number", 1, 1.0, 0.2, None),
        (WEEKS[2], "text", 1, 1.0, 0.2, None),
    ]


def test_drift_is_null_without_baseline(spark):
    assert compute_drift(spark, (WEEKS[0], 1.0, "a")) == [
        (WEEKS[0], name, 1, 0.0, None, None) for name in ("number", "text")
    ]
