"""Punctuality reports. Flights are pre-aggregated, so only the aggregates are joined to routes and airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping_id,
    isnotnull,
    last,
    trunc,
    unix_date,
)

from flightlake.functions.times import SECONDS_PER_MINUTE
from flightlake.operators.quantiles import exact_quantiles
from flightlake.operators.relational import all_not_null
from flightlake.operators.staging import materialize
from flightlake.plans.flights.facts import (
    LATE_SECONDS,
    arrival_aggregates,
    build_flight_facts,
    late_share,
    mean_delay,
    get_latest_versions,
    arrival_rollup_aggregates,
    with_route,
)
from flightlake.schemas import AIRPORTS, COUNTRIES, FLIGHTS, ROUTES
from flightlake.sources.inputs import read_table, read_tables


def compute_punctuality_by_pair(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the late share and the mean, median and p90 arrival delay per origin and destination."""
    group_keys = ["origin", "destination"]
    delay_counts = (
        build_flight_facts(flights)
        .groupBy("route_id", "arrival_delay_seconds")
        .agg(*arrival_aggregates())
    )
    delay_counts = materialize(
        with_route(delay_counts, routes).filter(all_not_null(group_keys))
    )
    histogram = delay_counts.filter(isnotnull("arrival_delay_seconds")).select(
        *group_keys,
        (col("arrival_delay_seconds") / SECONDS_PER_MINUTE).alias("delay"),
        col("measured").alias("count"),
    )
    quantiles = exact_quantiles(
        histogram,
        group_keys,
        "delay",
        {"median_delay": 0.5, "p90_delay": 0.9},
        band_width=10,
    )
    return (
        delay_counts.groupBy(*group_keys)
        .agg(*arrival_rollup_aggregates())
        .join(quantiles, group_keys, "left")
        .select(
            *group_keys,
            "flights",
            "measured",
            late_share(),
            mean_delay(),
            "median_delay",
            "p90_delay",
        )
    )


def compute_punctuality_cube(flights: DataFrame) -> DataFrame:
    """Cube arrivals by airline, aircraft type and month; ``rolled_up`` is the bitmask of rolled-up dimensions."""
    dimensions = ["airline", "aircraft_code", "month_start"]
    return (
        build_flight_facts(flights)
        .withColumn("month_start", trunc("flight_date", "month"))
        .groupBy(*dimensions)
        .agg(*arrival_aggregates())
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *arrival_rollup_aggregates())
        .select("rolled_up", *dimensions, "flights", "measured", "late", mean_delay())
    )


def compute_country_pair_traffic(
    flights: DataFrame, routes: DataFrame, airports: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute flight count, airline count and late share per ordered country pair; unknown countries are null."""
    country_lookup = airports.select("iata_code", "country_code")
    route_airline_totals = (
        build_flight_facts(flights)
        .groupBy("route_id", "airline")
        .agg(*arrival_aggregates())
    )
    return (
        with_route(route_airline_totals, routes)
        .join(country_lookup.toDF("origin", "from_country"), "origin", "left")
        .join(country_lookup.toDF("destination", "to_country"), "destination", "left")
        .groupBy("from_country", "to_country")
        .agg(count_distinct("airline").alias("airlines"), *arrival_rollup_aggregates())
        .join(countries.toDF("from_country", "from_name"), "from_country", "left")
        .join(countries.toDF("to_country", "to_name"), "to_country", "left")
        .select(
            "from_country",
            "to_country",
            "from_name",
            "to_name",
            "flights",
            "airlines",
            late_share(),
        )
    )


def compute_trailing_punctuality(flights: DataFrame, days: int) -> DataFrame:
    """For each flight's latest version, compute its flight number's punctuality over the prior ``days`` calendar days."""
    latest = get_latest_versions(
        build_flight_facts(flights).withColumnRenamed("arrival_delay_seconds", "delay"),
        "delay",
    )
    # After deduplication, a flight number has one row per calendar day, however many versions the feed contains.
    lookback = (
        Window.partitionBy("airline", "flight_number")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-days, -1)
    )
    return latest.select(
        "id",
        count("delay").over(lookback).alias("prior_flights"),
        avg((col("delay") >= LATE_SECONDS).cast("int"))
        .over(lookback)
        .alias("prior_late_share"),
        (avg("delay").over(lookback) / SECONDS_PER_MINUTE).alias("prior_mean_delay"),
        (last("delay", ignorenulls=True).over(lookback) / SECONDS_PER_MINUTE).alias(
            "last_delay"
        ),
    )


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise punctuality and the distribution of arrival delays for each airport pair."""
    return compute_punctuality_by_pair(*read_tables(spark, data_dir, FLIGHTS, ROUTES))


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report punctuality by airline, aircraft type and month, with all subtotals."""
    return compute_punctuality_cube(read_table(spark, data_dir, FLIGHTS))


def country_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flight count, airline count and late share for each pair of countries."""
    return compute_country_pair_traffic(
        *read_tables(spark, data_dir, FLIGHTS, ROUTES, AIRPORTS, COUNTRIES)
    )


def flight_number_track_record(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compute the trailing punctuality of each flight's flight number, without look-ahead."""
    return compute_trailing_punctuality(read_table(spark, data_dir, FLIGHTS), days)
