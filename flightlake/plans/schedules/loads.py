"""Load schedule responses and add missing routes and distances to the routes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from flightlake.functions.geo import great_circle_km, position
from flightlake.operators.ids import assign_ids
from flightlake.operators.relational import union_batches
from flightlake.operators.staging import materialize, temporary_stages
from flightlake.schemas import (
    AIRPORTS,
    INT,
    LONG,
    RESPONSES,
    ROUTES,
    STRING,
    TableSchema,
)
from flightlake.sources.increments import filter_new_rows
from flightlake.sources.inputs import read_table
from flightlake.sources.responses import filter_successful
from flightlake.sources.schedule_responses import parse_schedules
from flightlake.sources.warehouse import Warehouse

ROUTE_SCHEDULES = TableSchema(
    "route_schedules",
    {
        "response_id": LONG,
        "pos": INT,
        "flight_number": STRING,
        "airline_code": STRING,
        "departure_airport": STRING,
        "arrival_airport": STRING,
        "operating_days": STRING,
    },
    key=("response_id", "pos"),
)


def extract_scheduled_flights(responses: DataFrame) -> DataFrame:
    """Return the valid schedule entries, without deduplicating responses."""
    return parse_schedules(responses).filter(isnull("rule"))


@temporary_stages()
def store_route_schedules(
    warehouse: Warehouse, responses: DataFrame, label: str = ""
) -> int:
    """Append valid entries from responses with no stored entries yet, and quarantine the invalid ones."""
    table = warehouse.table(ROUTE_SCHEDULES)
    new_responses = filter_new_rows(
        table, filter_successful(responses, "schedules"), ["response_id"]
    )
    entries = materialize(parse_schedules(new_responses).distinct())
    warehouse.quarantine(
        ROUTE_SCHEDULES.name, entries.filter(isnotnull("rule")), ROUTE_SCHEDULES.key
    )
    return table.append(
        entries.filter(isnull("rule")).select(ROUTE_SCHEDULES.columns), label
    )


@temporary_stages()
def store_routes(
    warehouse: Warehouse, data_dir: str, schedules: DataFrame, label: str = ""
) -> int:
    """Append a route for each new scheduled airport pair, and quarantine pairs with an unknown airport."""
    route_key = list(ROUTES.natural_key)
    routes = warehouse.working_copy(ROUTES, data_dir)
    airport_codes = warehouse.current(AIRPORTS, data_dir).select("iata_code")
    valid_pairs = materialize(schedules.select(route_key).distinct())
    unmatched_dfs = []
    for key_col in route_key:
        unmatched_dfs.append(
            valid_pairs.join(
                airport_codes.toDF(key_col), key_col, "left_anti"
            ).withColumn("rule", lit(f"unknown:{key_col}"))
        )
        valid_pairs = valid_pairs.join(
            airport_codes.toDF(key_col), key_col, "left_semi"
        )
    warehouse.quarantine(ROUTES.name, union_batches(*unmatched_dfs), route_key)
    new_routes = valid_pairs.join(routes.read(), route_key, "left_anti")
    return routes.append(
        assign_ids(new_routes, route_key, after=routes.last_id()), label
    )


def with_direct_km(
    df: DataFrame, airports: DataFrame, origin_col: str, destination_col: str
) -> DataFrame:
    """Add ``direct_km``, the great-circle distance between two airports; null if either lacks coordinates."""
    airport_positions = airports.select("iata_code", position("latitude", "longitude"))
    return (
        df.join(
            airport_positions.toDF(origin_col, "start_position"), origin_col, "left"
        )
        .join(
            airport_positions.toDF(destination_col, "end_position"),
            destination_col,
            "left",
        )
        .select(
            *df.columns,
            great_circle_km("start_position", "end_position").alias("direct_km"),
        )
    )


def load_route_schedules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the scheduled flights per airport pair from the schedule responses, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_route_schedules(warehouse, read_table(spark, data_dir, RESPONSES))
    return warehouse.table(ROUTE_SCHEDULES).read()


def load_routes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the scheduled airport pairs missing from the routes table, and return the new routes."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_routes(
        warehouse,
        data_dir,
        extract_scheduled_flights(read_table(spark, data_dir, RESPONSES)),
    )
    return warehouse.table(ROUTES).written()


def fill_route_distances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill missing route distances (stored as 0) with the great-circle distance in whole kilometres."""
    warehouse = Warehouse(spark, warehouse_dir)
    routes = warehouse.current(ROUTES, data_dir)
    airports = warehouse.current(AIRPORTS, data_dir)
    action = (
        when(col("distance") != 0, "kept")
        .when(isnotnull("direct_km"), "filled")
        .otherwise("unknown")
    )
    distance = when(action == "filled", F.round("direct_km").cast("int")).otherwise(
        col("distance")
    )
    updated_routes = with_direct_km(routes, airports, *ROUTES.natural_key).withColumns(
        {"distance": distance, "action": action}
    )
    warehouse.table(ROUTES).replace(updated_routes.select(ROUTES.columns))
    return updated_routes.select("id", "distance", "action")
