"""Airport traffic metrics: congestion, recent delays and connection risk.

Each metric counts flights in a window of wall-clock time. The counts use running totals instead of a self-join,
which would be quadratic at hub airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, least, lit, stack, when

from flightlake.functions.numbers import safe_divide
from flightlake.functions.times import SECONDS_PER_MINUTE
from flightlake.operators.relational import all_not_null
from flightlake.operators.temporal import with_range_totals
from flightlake.plans.flights.facts import LATE_SECONDS, build_flight_facts, with_route
from flightlake.schemas import FLIGHTS, ROUTES
from flightlake.sources.inputs import read_tables

# All durations are in seconds.
CONGESTION_WINDOW_SECONDS = 30 * SECONDS_PER_MINUTE
RECENT_FROM = 180 * SECONDS_PER_MINUTE
RECENT_UNTIL = 60 * SECONDS_PER_MINUTE
SHORTEST_CONNECTION = 45 * SECONDS_PER_MINUTE
LONGEST_CONNECTION = 180 * SECONDS_PER_MINUTE
MIN_TRANSFER_SECONDS = 30 * SECONDS_PER_MINUTE


def compute_congestion(legs: DataFrame) -> DataFrame:
    """Count the arrivals and other departures scheduled at each flight's origin within 30 minutes of its departure."""
    movements = legs.selectExpr(
        "stack(2, origin, scheduled_departure, 1, 0, destination, scheduled_arrival, 0, 1)"
        " AS (origin, second, departures, nearby_arrivals)"
    )
    ranges = _build_departure_ranges(
        legs, -CONGESTION_WINDOW_SECONDS, CONGESTION_WINDOW_SECONDS
    )
    return with_range_totals(
        ranges, movements, ["origin"], ["departures", "nearby_arrivals"]
    ).select(
        "id",
        "origin",
        (col("departures") - 1).alias("nearby_departures"),
        "nearby_arrivals",
    )


def compute_recent_delay(legs: DataFrame) -> DataFrame:
    """Aggregate actual departures at each flight's origin from three hours to one hour before its scheduled departure."""
    delay = col("departure_delay_seconds")
    measures = {
        "recent_departures": delay.isNotNull().cast("int"),
        "recent_delayed": (delay >= LATE_SECONDS).cast("int"),
        "delay_seconds": delay,
    }
    departures = legs.withColumns({"second": col("real_departure"), **measures})
    ranges = _build_departure_ranges(legs, -RECENT_FROM, -RECENT_UNTIL - 1)
    return with_range_totals(ranges, departures, ["origin"], list(measures)).select(
        "id",
        "origin",
        "recent_departures",
        "recent_delayed",
        (safe_divide("delay_seconds", "recent_departures") / SECONDS_PER_MINUTE).alias(
            "recent_mean_delay"
        ),
    )


def compute_connection_risk(legs: DataFrame) -> DataFrame:
    """Count planned same-airline connections per airport and day, and those with insufficient transfer time.

    Each inbound flight yields up to two time ranges for counting onward departures: its full connection window,
    and the part of that window before its passengers can complete the transfer.
    """
    join_keys = ["airport", "airline"]
    range_start = col("scheduled_arrival") + SHORTEST_CONNECTION
    range_end = col("scheduled_arrival") + LONGEST_CONNECTION
    missed_end = when(
        isnotnull("real_arrival"),
        least(range_end, col("real_arrival") + MIN_TRANSFER_SECONDS - 1),
    )
    ranges = legs.select(
        "id",
        col("destination").alias("airport"),
        "airline",
        col("arrival_schedule_date").alias("arrival_date"),
        when(col("origin") == col("destination"), col("scheduled_departure")).alias(
            "own_departure"
        ),
        range_start.alias("first_second"),
        stack(lit(2), lit(False), range_end, lit(True), missed_end).alias(
            "missed", "last_second"
        ),
    ).filter(all_not_null(join_keys) & (col("first_second") <= col("last_second")))
    departures = legs.selectExpr(
        "origin AS airport", "airline", "scheduled_departure AS second", "1 AS onward"
    )

    is_self_match = col("own_departure").between(
        col("first_second"), col("last_second")
    )
    onward_count = col("onward") - when(is_self_match, 1).otherwise(0)
    is_missed = col("missed")
    return (
        with_range_totals(ranges, departures, join_keys, ["onward"])
        .filter(onward_count > 0)
        .groupBy("airport", "arrival_date")
        .agg(
            count_if(~is_missed).alias("inbound_flights"),
            F.sum(when(is_missed, 0).otherwise(onward_count)).alias("connections"),
            F.sum(when(is_missed, onward_count).otherwise(0)).alias("broken"),
        )
    )


def airport_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the scheduled traffic at each flight's origin around its departure time."""
    return compute_congestion(_read_legs(spark, data_dir))


def airport_recent_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recent departure delays at each flight's origin, as of one hour before its scheduled departure."""
    return compute_recent_delay(_read_legs(spark, data_dir))


def connections_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned same-airline connections per airport and day, and those missed because of a late arrival."""
    return compute_connection_risk(_read_legs(spark, data_dir))


def _read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    flights, routes = read_tables(spark, data_dir, FLIGHTS, ROUTES)
    return with_route(build_flight_facts(flights), routes)


def _build_departure_ranges(
    legs: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    departure = col("scheduled_departure")
    return legs.filter(all_not_null(["origin", "scheduled_departure"])).select(
        "id",
        "origin",
        (departure + start_offset).alias("first_second"),
        (departure + end_offset).alias("last_second"),
    )
