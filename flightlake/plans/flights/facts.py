"""Canonical flight facts, derived from the flights feed and shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, max_by, when

from flightlake.functions.numbers import safe_divide
from flightlake.functions.times import (
    SECONDS_PER_MINUTE,
    valid_timezone_or_null,
    local_seconds_to_utc,
    to_local_seconds,
)
from flightlake.operators.relational import all_not_null
from flightlake.operators.skew import join_dimension

# Minimum delay for a flight to count as late, matching the monthly statistics.
LATE_MINUTES = 15
LATE_SECONDS = LATE_MINUTES * SECONDS_PER_MINUTE

FLIGHT_KEY = ["airline", "flight_number", "flight_date"]

# Maps each event time to the prefix of its date and time columns in the feed.
EVENT_TIME_COLUMNS = {
    "scheduled_departure": "departure_schedule",
    "real_departure": "real_departure_schedule",
    "scheduled_arrival": "arrival_schedule",
    "real_arrival": "real_arrival_schedule",
}

_COLUMN_ALIASES = {
    "airline": "marketing_carrier_airline_id",
    "flight_number": "marketing_carrier_flight_number",
    "flight_date": "departure_schedule_date",
    "aircraft_code": "equipment_aircraft_code",
}


def build_flight_facts(flights: DataFrame) -> DataFrame:
    """Add aliases for the key columns, the four event times in local wall-clock seconds, and the delays.

    An event time is null unless it has a date and a valid time. ``departure_delay_seconds`` and
    ``arrival_delay_seconds`` are actual minus scheduled wall-clock time, and ``is_late`` is true if the flight
    arrived at least 15 minutes late. Spark prunes any columns that a job does not use.
    """
    aliases = {name: col(column) for name, column in _COLUMN_ALIASES.items()}
    event_times = {
        name: to_local_seconds(f"{prefix}_date", f"{prefix}_time")
        for name, prefix in EVENT_TIME_COLUMNS.items()
    }
    delays = {
        f"{event}_delay_seconds": col(f"real_{event}") - col(f"scheduled_{event}")
        for event in ("departure", "arrival")
    }
    return (
        flights.withColumns({**aliases, **event_times})
        .withColumns(delays)
        .withColumn("is_late", col("arrival_delay_seconds") >= LATE_SECONDS)
    )


def get_latest_versions(facts: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ``id`` and ``columns`` of the latest row (highest ``id``) for each flight with a complete key."""
    latest_values = (max_by(column, "id").alias(column) for column in columns)
    return (
        facts.filter(all_not_null(FLIGHT_KEY))
        .groupBy(FLIGHT_KEY)
        .agg(F.max("id").alias("id"), *latest_values)
    )


def latest_non_null(column: str) -> Column:
    """Return an aggregate expression for the latest non-null value of ``column`` across a flight's versions."""
    return max_by(column, when(isnotnull(column), col("id")))


def select_route_airports(routes: DataFrame) -> DataFrame:
    return routes.select("id", "departure_airport", "arrival_airport").toDF(
        "route_id", "origin", "destination"
    )


def with_route(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``origin`` and ``destination`` of each row's ``route_id``; null if there is no matching route."""
    return join_dimension(df, select_route_airports(routes), "route_id")


def get_airport_timezones(airports: DataFrame) -> DataFrame:
    """Return ``(airport, zone)``, where ``zone`` is null unless it is a valid time zone."""
    return airports.select("iata_code", valid_timezone_or_null("timezone")).toDF(
        "airport", "zone"
    )


def with_utc_timestamps(
    facts: DataFrame, routes: DataFrame, airports: DataFrame, *time_cols: str
) -> DataFrame:
    """Add the route's airports and each event time as ``<time_col>_utc``, converted from its airport's time zone."""
    airport_cols = {
        time_col: "origin" if time_col.endswith("departure") else "destination"
        for time_col in time_cols
    }
    # Join routes and time zones separately: Spark knows the size of each, but not the size of their join.
    timezones = get_airport_timezones(airports)
    joined = with_route(facts, routes)
    for airport_col in sorted(set(airport_cols.values())):
        joined = join_dimension(
            joined, timezones.toDF(airport_col, f"{airport_col}_zone"), airport_col
        )
    return joined.withColumns(
        {
            f"{time_col}_utc": local_seconds_to_utc(time_col, f"{airport_col}_zone")
            for time_col, airport_col in airport_cols.items()
        }
    )


def arrival_aggregates() -> list[Column]:
    """Return aggregate expressions over flight facts. All four are additive and can be rolled up to coarser groups."""
    return [
        count("*").alias("flights"),
        count("arrival_delay_seconds").alias("measured"),
        count_if("is_late").alias("late"),
        F.sum("arrival_delay_seconds").alias("delay_seconds"),
    ]


def arrival_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the output of :func:`arrival_aggregates`."""
    return [
        F.sum(name).alias(name)
        for name in ("flights", "measured", "late", "delay_seconds")
    ]


def late_share() -> Column:
    """Return the fraction of flights with a known delay that were late, from :func:`arrival_aggregates` columns."""
    return safe_divide("late", "measured").alias("late_share")


def mean_delay() -> Column:
    """Return the mean of the known delays in minutes, from :func:`arrival_aggregates` columns."""
    return (safe_divide("delay_seconds", "measured") / SECONDS_PER_MINUTE).alias(
        "mean_delay"
    )
