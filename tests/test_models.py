"""Tests that evaluate the models on held-out data."""

import shutil

import numpy as np
import pytest

from flightlake.plans.delay_stats.reports import CAUSE_SHARES
from flightlake.plans.models.airport_profiles import cluster_profiles
from flightlake.plans.models.monthly_forecast import forecast_monthly_delay_rate
from flightlake.schemas import AIRPORTS, ROUTES
from tests.support.comparing import as_tuples
from tests.support.tables import write_table


def area_under_curve(scores, is_late):
    return (scores.rank()[is_late].sum() - is_late.sum() * (is_late.sum() + 1) / 2) / (
        is_late.sum() * (~is_late).sum()
    )


def test_identical_profiles_share_cluster_when_fewer_profiles_than_clusters(spark):
    rows = [
        ("A", 1.0, 0.0, 0.0, 0.0, 0.0),
        ("B", 1.0, 0.0, 0.0, 0.0, 0.0),
        ("C", 0.0, 0.0, 0.0, 0.0, 1.0),
    ]
    profiles_df = spark.createDataFrame(rows, ["airport", *CAUSE_SHARES])
    clusters = dict(as_tuples(cluster_profiles(profiles_df, 4), "airport", "cluster"))
    assert clusters["A"] == clusters["B"] != clusters["C"]


def test_forecast_reports_error_below_baseline_with_over_100_000_carrier_airport_pairs(
    spark, data_dir, warehouse
):
    spark.range(2 * 120_000).selectExpr(
        "id",
        "int(2024 + id % 2) AS year",
        "1 AS month",
        "string(id div 2 % 300) AS carrier",
        "string(id div 600) AS airport",
        "2000 AS arr_flights",
        "int(100 + pmod(xxhash64(id div 2), 600)) AS arr_del15",
    ).write.parquet(f"{data_dir}/delay_stats.parquet")
    forecast_monthly_delay_rate(spark, data_dir, warehouse.root)
    report = spark.read.parquet(
        warehouse.folder("model_quality/monthly_delay_rate").latest().path
    ).first()
    assert (
        report.months == 120_000
        and report.mean_absolute_error < 0.2 * report.baseline_error
    )
