"""Predict a flight's arrival delay at departure time."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from flightlake.functions.times import SECONDS_PER_MINUTE, minutes_between
from flightlake.operators.staging import materialize, repartition_across_cores
from flightlake.plans.enrichment.weather_join import (
    WEATHER_JOIN_TABLES,
    enrich_with_weather,
)
from flightlake.plans.flights.facts import build_flight_facts, with_utc_timestamps
from flightlake.plans.models.late_arrival import CUTOFF
from flightlake.plans.models.training import (
    clamp,
    fit_linear,
    report_quality,
    save_model,
)
from flightlake.plans.sizing import with_sized_session
from flightlake.sources.warehouse import Warehouse

MODEL_NAME = "arrival_delay"
FEATURE_COLUMNS = [
    "airline",
    "destination",
    "block_hours",
    "delay_hours",
    "wind",
    "haze",
]
REGULARIZATION_STRENGTH = 500.0
# Training labels are clipped to this limit: a larger in-flight change almost always means the arrival date is a day off.
PLAUSIBLE_CHANGE_MINUTES = 45.0


def build_arrival_delay_examples(
    flights: DataFrame, routes: DataFrame, airports: DataFrame, weather_docs: DataFrame
) -> DataFrame:
    """Return departed flights with departure and arrival delays in minutes and features, including departure weather."""
    facts = build_flight_facts(repartition_across_cores(flights))
    utc_facts = with_utc_timestamps(
        facts,
        routes,
        airports,
        "scheduled_departure",
        "real_departure",
        "scheduled_arrival",
    )
    departure_delay = col("departure_delay_seconds") / SECONDS_PER_MINUTE
    block_minutes = minutes_between("scheduled_departure_utc", "scheduled_arrival_utc")
    examples = enrich_with_weather(
        utc_facts, weather_docs, time="real_departure_utc"
    ).select(
        "id",
        "flight_date",
        departure_delay.alias("departure_delay"),
        (col("arrival_delay_seconds") / SECONDS_PER_MINUTE).alias("arrival_delay"),
        "airline",
        "destination",
        clamp(block_minutes / 60, 0.0, 20.0).alias("block_hours"),
        clamp(departure_delay / 60, 0.0, 5.0).alias("delay_hours"),
        clamp(col("wind_speed") / 10, 0.0, 3.0).alias("wind"),
        clamp(1 - col("visibility") / 10_000, 0.0, 1.0).alias("haze"),
    )
    return materialize(examples).filter(isnotnull("departure_delay"))


def train_arrival_delay(examples: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a linear model of arrival delay minus departure delay, in minutes, on flights before ``cutoff``."""
    train_df = examples.filter(
        (col("flight_date") < cutoff) & isnotnull("arrival_delay")
    )
    delay_change = col("arrival_delay") - col("departure_delay")
    label = clamp(delay_change, -PLAUSIBLE_CHANGE_MINUTES, PLAUSIBLE_CHANGE_MINUTES)
    return fit_linear(
        train_df.withColumns({"label": label, "weight": lit(1.0)}),
        FEATURE_COLUMNS,
        REGULARIZATION_STRENGTH,
    )


@with_sized_session(*WEATHER_JOIN_TABLES)
def predict_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train on flights before ``cutoff`` and predict the arrival delay of departed flights on or after it.

    The quality report compares the error with a baseline that predicts an arrival delay equal to the departure delay.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    examples = build_arrival_delay_examples(
        *warehouse.current_tables(data_dir, *WEATHER_JOIN_TABLES)
    )
    model = save_model(warehouse, MODEL_NAME, train_arrival_delay(examples, cutoff))
    predicted_delay = (col("departure_delay") + col("prediction")).alias(
        "predicted_delay"
    )
    predictions = model.transform(examples.filter(col("flight_date") >= cutoff)).select(
        "id", "departure_delay", predicted_delay, "arrival_delay"
    )
    metrics = predictions.agg(
        count("arrival_delay").alias("flights"),
        avg(F.abs(col("predicted_delay") - col("arrival_delay"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("departure_delay") - col("arrival_delay"))).alias(
            "baseline_error"
        ),
    )
    report_quality(warehouse, MODEL_NAME, metrics)
    return predictions
