"""Reports on the weekly frequency and fulfilment of published schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    ltrim,
    sequence,
    substring,
)

from flightlake.operators.relational import all_not_null, dedupe_last
from flightlake.plans.flights.facts import build_flight_facts
from flightlake.plans.schedules.loads import extract_scheduled_flights
from flightlake.schemas import FLIGHTS, RESPONSES, ROUTES
from flightlake.sources.inputs import read_table, read_tables


def compute_weekly_frequency(schedules: DataFrame) -> DataFrame:
    """Count services and airlines per airport pair and weekday (Monday is 1).

    Only the latest operating days of each service are used; if they are malformed, the service is excluded.
    """
    route_key = list(ROUTES.natural_key)
    service_key = ["airline_code", "flight_number", *route_key]
    entries = schedules.filter(all_not_null(route_key)).select(
        *service_key, "fetched_at", "response_id", "pos", "operating_days"
    )
    return (
        dedupe_last(entries, service_key, ["fetched_at", "response_id", -col("pos")])
        .filter(col("operating_days").rlike(r"^[01]{7}\z"))
        .withColumn("weekday", explode(sequence(lit(1), lit(7))))
        .filter(substring("operating_days", col("weekday"), 1) == "1")
        .groupBy(*route_key, "weekday")
        .agg(
            count("*").alias("services"),
            count_distinct("airline_code").alias("airlines"),
        )
    )


def compute_fulfilment(schedules: DataFrame, flights: DataFrame) -> DataFrame:
    """Count published flights per airline and date, broken down by their completion status in the feed.

    The two sources pad flight numbers differently, so leading zeros are stripped from the join key.
    """
    normalized_number = ltrim("flight_number", lit("0")).alias("number")
    published = (
        schedules.filter(isnotnull("flight_date"))
        .select("airline_code", normalized_number, "flight_date")
        .distinct()
    )
    feed_flights = (
        build_flight_facts(flights)
        .groupBy(col("airline").alias("airline_code"), normalized_number, "flight_date")
        .agg(bool_or(isnotnull("real_arrival")).alias("arrived"))
    )
    return (
        published.join(feed_flights, published.columns, "left")
        .groupBy("airline_code", "flight_date")
        .agg(
            count("*").alias("published"),
            count_if("arrived").alias("completed"),
            count_if(~col("arrived")).alias("incomplete"),
            count_if(isnull("arrived")).alias("not_in_feed"),
        )
    )


def route_weekly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the services and airlines on each airport pair per weekday, using the latest schedules."""
    return compute_weekly_frequency(
        extract_scheduled_flights(read_table(spark, data_dir, RESPONSES))
    )


def schedule_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published flights that the feed shows as completed, per airline and day."""
    responses, flights = read_tables(spark, data_dir, RESPONSES, FLIGHTS)
    return compute_fulfilment(extract_scheduled_flights(responses), flights)
