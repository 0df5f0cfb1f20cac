"""Check the flights feed for internal consistency and reconcile it with the published statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    max_by,
    month,
    unix_seconds,
    when,
    year,
)

from flightlake.functions.numbers import safe_divide
from flightlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    parse_duration_seconds,
)
from flightlake.operators.relational import all_not_null
from flightlake.operators.staging import evaluate_once
from flightlake.plans.delay_stats.reports import get_latest_stats
from flightlake.plans.flights.facts import (
    FLIGHT_KEY,
    LATE_SECONDS,
    arrival_aggregates,
    build_flight_facts,
    late_share,
    latest_non_null,
    with_utc_timestamps,
    with_route,
)
from flightlake.schemas import AIRPORTS, DELAY_STATS, FLIGHTS, ROUTES
from flightlake.sources.inputs import read_tables


def find_duration_conflicts(
    flights: DataFrame, routes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return flights whose stated duration differs from the interval between their scheduled UTC timestamps.

    A difference of whole days indicates a ``wrong_date``; a difference of whole hours suggests a ``wrong_zone``.
    """
    utc_facts = with_utc_timestamps(
        build_flight_facts(flights),
        routes,
        airports,
        "scheduled_departure",
        "scheduled_arrival",
    )
    scheduled_seconds = unix_seconds("scheduled_arrival_utc") - unix_seconds(
        "scheduled_departure_utc"
    )
    diff_seconds = col("scheduled") - col("stated")
    rule = (
        when(diff_seconds % SECONDS_PER_DAY == 0, "wrong_date")
        .when(diff_seconds % SECONDS_PER_HOUR == 0, "wrong_zone")
        .otherwise("differs")
    )
    return (
        evaluate_once(
            utc_facts,
            stated=parse_duration_seconds("total_journey_duration"),
            scheduled=scheduled_seconds,
        )
        .filter(diff_seconds != 0)
        .select(
            "id",
            (col("stated") / SECONDS_PER_MINUTE).alias("stated_minutes"),
            (col("scheduled") / SECONDS_PER_MINUTE).alias("scheduled_minutes"),
            rule.alias("rule"),
        )
    )


def compute_monthly_feed_totals(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate arrivals to the grain of the monthly statistics, using each flight's latest schedule and non-null arrival."""
    arrival_delay = latest_non_null("real_arrival") - max_by("scheduled_arrival", "id")
    latest_flights = (
        build_flight_facts(flights)
        .filter(all_not_null(FLIGHT_KEY))
        .groupBy(FLIGHT_KEY)
        .agg(
            max_by("route_id", "id").alias("route_id"),
            arrival_delay.alias("arrival_delay_seconds"),
        )
        .withColumn("is_late", col("arrival_delay_seconds") >= LATE_SECONDS)
    )
    return (
        with_route(latest_flights, routes)
        .filter(isnotnull("destination"))
        .groupBy(
            year("flight_date").alias("year"),
            month("flight_date").alias("month"),
            col("airline").alias("carrier"),
            col("destination").alias("airport"),
        )
        .agg(*arrival_aggregates())
    )


def check_flight_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose stated duration conflicts with their scheduled times, e.g. an arrival date that is a day off."""
    return find_duration_conflicts(
        *read_tables(spark, data_dir, FLIGHTS, ROUTES, AIRPORTS)
    )


def compare_feed_with_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's monthly late-arrival rate per carrier and airport with the published rate.

    The models use the published statistics as a proxy for historical performance; this shows how closely the two
    sources agree. Both rates cover arrived flights only, excluding cancelled and diverted flights.
    """
    flights, routes, stats = read_tables(spark, data_dir, FLIGHTS, ROUTES, DELAY_STATS)
    join_keys = list(DELAY_STATS.natural_key)
    arrived_count = expr(
        "bigint(arr_flights) - coalesce(arr_cancelled, 0) - coalesce(arr_diverted, 0)"
    )
    return (
        compute_monthly_feed_totals(flights, routes)
        .join(get_latest_stats(stats), join_keys, "left")
        .select(
            *join_keys,
            "flights",
            late_share(),
            col("arr_flights").alias("published_flights"),
            safe_divide("arr_del15", arrived_count).alias("published_late_share"),
        )
    )
