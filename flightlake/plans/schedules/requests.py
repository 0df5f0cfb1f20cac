"""Generate API request lists for the schedule collector."""

from __future__ import annotations

from datetime import date
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)

from flightlake.functions.times import date_range, iso_date
from flightlake.functions.urls import build_request_path
from flightlake.schemas import AIRPORTS, RESPONSES
from flightlake.session import task_count
from flightlake.sources.inputs import read_table
from flightlake.sources.responses import NOT_FOUND, OK
from flightlake.sources.warehouse import Warehouse

# Default date range of a schedule sweep.
SWEEP_START = date(2025, 5, 28)
SWEEP_DAYS = 7

_REQUEST_KEY = ["origin", "destination", "flight_date"]


def generate_airport_pairs(airports: DataFrame) -> DataFrame:
    """Return every ordered pair of distinct airports, since the schedule API accepts only one pair per request.

    The cross join is implemented as an equi-join on a grid of (origin, destination) hash buckets. This spreads
    the output evenly across tasks, and no task needs the full list of airports.
    """
    num_partitions = task_count(airports.sparkSession)
    num_buckets = 2 * isqrt(num_partitions) + 2
    hash_bucket = pmod(F.hash("iata_code"), num_buckets)
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))
    code = col("iata_code")
    origins = airports.select(
        code.alias("origin"), hash_bucket.alias("row"), all_buckets.alias("column")
    )
    destinations = airports.select(
        code.alias("destination"), all_buckets.alias("row"), hash_bucket.alias("column")
    )
    return (
        origins.repartition(num_partitions, "row", "column")
        .join(destinations, ["row", "column"])
        .filter(col("origin") != col("destination"))
        .select("origin", "destination")
    )


def schedule_requests(
    pairs: DataFrame, start: date, days: int = SWEEP_DAYS
) -> DataFrame:
    """Build one request, with its API ``path``, per airport pair and date for ``days`` days from ``start``."""
    pair_dates = pairs.withColumn("flight_date", explode(date_range(start, days)))
    return pair_dates.withColumn(
        "path", build_request_path("origin", "destination", iso_date("flight_date"))
    )


def find_pending_requests(planned: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the planned requests that have no ``OK`` or ``NOT_FOUND`` response, with their attempt counts."""
    attempt_stats = (
        responses.filter(col("endpoint") == "schedules")
        .select(*_REQUEST_KEY, "response_id", "fetched_at", "status")
        .distinct()
        .groupBy(*_REQUEST_KEY)
        .agg(
            count("*").alias("attempts"),
            max_by("status", struct("fetched_at", "response_id")).alias("last_status"),
            bool_or(col("status").isin(OK, NOT_FOUND)).alias("settled"),
        )
    )
    return (
        planned.join(attempt_stats, _REQUEST_KEY, "left")
        .fillna({"attempts": 0, "settled": False})
        .filter(~col("settled"))
        .drop("settled")
    )


def plan_schedule_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = SWEEP_START,
    days: int = SWEEP_DAYS,
) -> DataFrame:
    """Publish all requests for a schedule sweep, one per airport pair and date."""
    warehouse = Warehouse(spark, warehouse_dir)
    planned = schedule_requests(
        generate_airport_pairs(warehouse.current(AIRPORTS, data_dir)), start, days
    )
    return warehouse.hand_over("schedule_requests", planned)


def pending_schedule_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = SWEEP_START,
    days: int = SWEEP_DAYS,
) -> DataFrame:
    """Publish the remaining requests of an interrupted schedule sweep."""
    warehouse = Warehouse(spark, warehouse_dir)
    planned = schedule_requests(
        generate_airport_pairs(warehouse.current(AIRPORTS, data_dir)), start, days
    )
    pending = find_pending_requests(planned, read_table(spark, data_dir, RESPONSES))
    return warehouse.hand_over("pending_schedule_requests", pending).drop("path")
