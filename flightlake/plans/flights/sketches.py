"""Approximate aggregates from mergeable sketches, using one pass over the flights and fixed memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trunc,
    unix_date,
    xxhash64,
)

from flightlake.functions.times import SECONDS_PER_MINUTE
from flightlake.operators.relational import all_not_null
from flightlake.operators.staging import materialize_with_metrics
from flightlake.plans.flights.facts import FLIGHT_KEY, build_flight_facts, with_route
from flightlake.schemas import FLIGHTS, ROUTES
from flightlake.sources.inputs import read_table, read_tables

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14
TRAILING_DAYS = 28


def estimate_delay_percentiles(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Estimate arrival delay percentiles, in minutes, per destination and arrival month."""
    estimates = percentile_approx(
        "arrival_delay_seconds", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_route(build_flight_facts(flights), routes)
        .filter(isnotnull("destination"))
        .groupBy(
            "destination", trunc("arrival_schedule_date", "month").alias("month_start")
        )
        .agg(
            count("arrival_delay_seconds").alias("measured"),
            estimates.alias("estimates"),
        )
        .filter(col("measured") > 0)
        .withColumns(
            {
                name: get("estimates", index) / SECONDS_PER_MINUTE
                for index, name in enumerate(PERCENTILES)
            }
        )
        .drop("estimates")
    )


def estimate_distinct_services(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Estimate distinct flight numbers per origin and day; the trailing count merges the daily HLL sketches."""
    sketch = hll_sketch_agg(xxhash64("airline", "flight_number"), HLL_PRECISION_BITS)
    trailing_window = (
        Window.partitionBy("origin")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return (
        with_route(build_flight_facts(flights), routes)
        .filter(all_not_null(["origin", *FLIGHT_KEY]))
        .groupBy("origin", "flight_date")
        .agg(count("*").alias("flights"), sketch.alias("sketch"))
        .withColumn("services_day", hll_sketch_estimate("sketch"))
        .withColumn(
            "services_28d",
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)),
        )
        .drop("sketch")
    )


def find_frequent_late_routes(flights: DataFrame, min_share: float) -> DataFrame:
    """Return the airline and route combinations that account for at least ``min_share`` of all late arrivals.

    Uses plain counts because, unlike top-k sketches, they merge in parallel and are exact.
    """
    late_flights = build_flight_facts(flights).filter(
        all_not_null(["airline", "route_id"]) & col("is_late")
    )
    counts = late_flights.groupBy("airline", "route_id").agg(
        count("*").alias("late_flights")
    )
    counts, metrics = materialize_with_metrics(counts, late=F.sum("late_flights"))
    return counts.filter(col("late_flights") >= min_share * (metrics["late"] or 0))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival-delay percentiles per destination and month."""
    return estimate_delay_percentiles(*read_tables(spark, data_dir, FLIGHTS, ROUTES))


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct flight numbers departing each airport per day and over the trailing four weeks."""
    return estimate_distinct_services(*read_tables(spark, data_dir, FLIGHTS, ROUTES))


def approx_frequent_late_routes(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find the airline and route combinations with the most late arrivals.

    The default ``share`` includes every combination with at least 0.2% of late arrivals and none with less than 0.1%.
    """
    return find_frequent_late_routes(read_table(spark, data_dir, FLIGHTS), share)
