"""Forecast the monthly late-arrival rate per carrier and airport."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, log

from flightlake.functions.numbers import safe_divide
from flightlake.operators.staging import materialize
from flightlake.plans.delay_stats.reports import get_latest_stats
from flightlake.plans.models.training import (
    fit_logistic,
    probability,
    report_quality,
    save_model,
)
from flightlake.schemas import DELAY_STATS
from flightlake.sources.warehouse import Warehouse

MODEL_NAME = "monthly_delay_rate"
FEATURE_COLUMNS = ["carrier", "airport", "season"]
INTERACTION_KEYS = ["carrier", "airport"]
REGULARIZATION_STRENGTH = 50.0
PRIOR_FLIGHTS = 300


def build_monthly_examples(stats: DataFrame) -> DataFrame:
    """Return the latest statistics that have a valid ``actual_rate``, with the model features."""
    has_valid_counts = (col("arr_flights") > 0) & col("arr_del15").between(
        0, col("arr_flights")
    )
    return (
        get_latest_stats(stats)
        .filter(has_valid_counts)
        .select(
            *DELAY_STATS.natural_key,
            "arr_flights",
            "arr_del15",
            safe_divide("arr_del15", "arr_flights").alias("actual_rate"),
            col("month").cast("string").alias("season"),
        )
    )


def train_monthly_rate(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of late arrivals on carrier, airport and calendar month.

    Rows with identical features are aggregated into one late and one on-time example, weighted by flight count.
    """
    totals = examples.groupBy(*FEATURE_COLUMNS).agg(
        F.sum("arr_del15").alias("late"), F.sum("arr_flights").alias("flights")
    )
    weighted_examples = totals.selectExpr(
        *FEATURE_COLUMNS, "stack(2, 1D, late, 0D, flights - late) AS (label, weight)"
    )
    return fit_logistic(weighted_examples, FEATURE_COLUMNS, REGULARIZATION_STRENGTH)


def compute_interaction_effects(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Compute each carrier-airport pair's additive log-odds ``effect``, shrunk toward zero for small samples.

    The number of pairs grows with the data, so effects are stored in a table rather than as model coefficients.
    Each effect is the log ratio of the pair's observed odds to the model's expected odds, after smoothing with
    ``PRIOR_FLIGHTS`` pseudo-observations at the expected rate.
    """
    total_flights = F.sum("arr_flights")
    expected_rate = F.sum(col("arr_flights") * probability()) / total_flights
    smoothed_rate = (F.sum("arr_del15") + PRIOR_FLIGHTS * expected_rate) / (
        total_flights + PRIOR_FLIGHTS
    )
    effect = log(
        safe_divide(
            smoothed_rate * (1 - expected_rate), expected_rate * (1 - smoothed_rate)
        )
    )
    return (
        model.transform(examples).groupBy(INTERACTION_KEYS).agg(effect.alias("effect"))
    )


def forecast_monthly_delay_rate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_year: int = 2025,
) -> DataFrame:
    """Forecast the monthly late-arrival rate per carrier and airport, training on the years before ``first_year``.

    The quality report compares the flight-weighted error with a baseline that always predicts the historical rate.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    examples = materialize(
        build_monthly_examples(warehouse.current(DELAY_STATS, data_dir))
    )
    train_df = examples.filter(col("year") < first_year)
    model = save_model(warehouse, MODEL_NAME, train_monthly_rate(train_df))
    effects = warehouse.hand_over(
        f"models/{MODEL_NAME}_pairings", compute_interaction_effects(model, train_df)
    )
    forecast_rate = 1 / (
        1 + exp(-vector_to_array("rawPrediction")[1] - coalesce("effect", lit(0.0)))
    )
    forecasts = (
        model.transform(examples.filter(col("year") >= first_year))
        .join(effects, INTERACTION_KEYS, "left")
        .select(
            *INTERACTION_KEYS,
            "year",
            "month",
            "arr_flights",
            "actual_rate",
            forecast_rate.alias("forecast_rate"),
        )
    )

    def weighted_mae(forecast: Column) -> Column:
        return safe_divide(
            F.sum(F.abs(forecast - col("actual_rate")) * col("arr_flights")),
            F.sum("arr_flights"),
        )

    baseline_rate = train_df.agg(
        safe_divide(F.sum("arr_del15"), F.sum("arr_flights"))
    ).first()[0]
    metrics = forecasts.agg(
        count("*").alias("months"),
        weighted_mae(col("forecast_rate")).alias("mean_absolute_error"),
        weighted_mae(lit(baseline_rate)).alias("baseline_error"),
    )
    report_quality(warehouse, MODEL_NAME, metrics)
    return forecasts
