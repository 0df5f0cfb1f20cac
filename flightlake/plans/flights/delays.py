"""Per-flight delays in local wall-clock time and in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlake.functions.times import SECONDS_PER_MINUTE, minutes_between
from flightlake.plans.flights.facts import (
    EVENT_TIME_COLUMNS,
    build_flight_facts,
    with_utc_timestamps,
)
from flightlake.schemas import AIRPORTS, FLIGHTS, ROUTES
from flightlake.sources.inputs import read_table, read_tables


def flight_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's departure and arrival delay in wall-clock minutes, and whether it was late."""
    return build_flight_facts(read_table(spark, data_dir, FLIGHTS)).select(
        "id",
        (col("departure_delay_seconds") / SECONDS_PER_MINUTE).alias(
            "departure_delay_minutes"
        ),
        (col("arrival_delay_seconds") / SECONDS_PER_MINUTE).alias(
            "arrival_delay_minutes"
        ),
        "is_late",
    )


def flight_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert flight times to UTC, so that durations and delays are correct across time zones and DST transitions."""
    flights, routes, airports = read_tables(spark, data_dir, FLIGHTS, ROUTES, AIRPORTS)
    return with_utc_timestamps(
        build_flight_facts(flights), routes, airports, *EVENT_TIME_COLUMNS
    ).select(
        "id",
        *(f"{time_col}_utc" for time_col in EVENT_TIME_COLUMNS),
        minutes_between("scheduled_departure_utc", "scheduled_arrival_utc").alias(
            "scheduled_minutes"
        ),
        minutes_between("scheduled_arrival_utc", "real_arrival_utc").alias(
            "arrival_delay_minutes"
        ),
    )
