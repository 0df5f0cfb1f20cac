"""The end-to-end refresh, from landed input to the feature table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flightlake.operators.relational import union_batches
from flightlake.plans.delay_stats.historical import store_historical_flights
from flightlake.plans.delay_stats.loads import store_delay_files
from flightlake.plans.enrichment.feature_upkeep import update_features
from flightlake.plans.enrichment.features import DELAY_FEATURES
from flightlake.plans.flights.history import store_flight_history
from flightlake.plans.lifecycle.setup import ensure_tables
from flightlake.plans.master_data.sync import MASTER_LOADS, store_master_data
from flightlake.plans.schedules.loads import (
    ROUTE_SCHEDULES,
    store_route_schedules,
    store_routes,
)
from flightlake.plans.scraped.loads import SCRAPED_FLIGHTS, store_scraped_flights
from flightlake.plans.sizing import with_sized_session
from flightlake.plans.steps import Step, run_steps
from flightlake.plans.weather.ingest import TRACED_WEATHER_DOCS, store_weather
from flightlake.schemas import (
    DELAY_FILES,
    DELAY_STATS,
    FLIGHT_HISTORY,
    FLIGHTS,
    HISTORICAL_FLIGHTS,
    HISTORY_PAGES,
    INT,
    LONG,
    RESPONSES,
    ROUTES,
    STRING,
    TableSchema,
)
from flightlake.sources.inputs import read_table
from flightlake.sources.warehouse import Warehouse

REFRESH_LOG = TableSchema(
    "refresh_log",
    {"run": INT, "table_name": STRING, "rows_written": LONG},
    key=("run", "table_name"),
)


@with_sized_session(FLIGHTS, TRACED_WEATHER_DOCS, RESPONSES, HISTORY_PAGES)
def refresh_all_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run every load in dependency order and return the final row count of each table.

    Each load sees the output of the upstream loads, so new airports allow new routes and new routes allow more
    flights to load. ``refresh_log`` records the rows written per load; when an interrupted run resumes, the loads
    already logged are skipped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_tables(warehouse, data_dir)
    warehouse.working_copy(TRACED_WEATHER_DOCS, data_dir)

    def read_input(schema: TableSchema) -> DataFrame:
        return read_table(spark, data_dir, schema)

    def read_warehouse(schema: TableSchema) -> DataFrame:
        return warehouse.table(schema).read()

    loads: dict[TableSchema, Callable[[str], int]] = {
        ROUTE_SCHEDULES: lambda label: store_route_schedules(
            warehouse, read_input(RESPONSES), label
        ),
        ROUTES: lambda label: store_routes(
            warehouse, data_dir, read_warehouse(ROUTE_SCHEDULES), label
        ),
        DELAY_STATS: lambda label: store_delay_files(
            warehouse, read_input(DELAY_FILES), label
        ),
        HISTORICAL_FLIGHTS: lambda label: store_historical_flights(
            warehouse, read_warehouse(DELAY_STATS), label
        ),
        TRACED_WEATHER_DOCS: lambda label: store_weather(
            warehouse, read_input(RESPONSES), label
        ),
        SCRAPED_FLIGHTS: lambda label: store_scraped_flights(
            warehouse, read_input(HISTORY_PAGES), label
        ),
        FLIGHT_HISTORY: lambda label: store_flight_history(
            warehouse, data_dir, read_input(FLIGHTS), label
        ),
        DELAY_FEATURES: lambda label: update_features(
            warehouse, data_dir, FLIGHT_HISTORY, label
        ),
    }

    def load_master_data(label: str) -> DataFrame:
        return store_master_data(warehouse, data_dir, label).selectExpr(
            "table_name", "appended AS rows_written"
        )

    def make_load_step(schema: TableSchema) -> Step:
        def run_load(label: str) -> DataFrame:
            # More input may have landed since an interrupted attempt committed its rows, so each attempt gets its
            # own label. Loads skip rows that are already stored, so row counts are summed across attempts.
            attempt_counts = (
                warehouse.table(schema).rows_written(f"{label}.{attempt}")
                for attempt in count(1)
            )
            prior_counts = list(
                takewhile(lambda row_count: row_count is not None, attempt_counts)
            )
            rows_written = sum(prior_counts) + loads[schema](
                f"{label}.{len(prior_counts) + 1}"
            )
            return spark.sql(
                "SELECT ? AS table_name, ? AS rows_written", [schema.name, rows_written]
            )

        return run_load

    steps = {
        "master_data": load_master_data,
        **{schema.name: make_load_step(schema) for schema in loads},
    }
    run_steps(warehouse.table(REFRESH_LOG), steps)
    table_counts = (
        read_warehouse(schema).agg(
            lit(schema.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for schema in (*MASTER_LOADS, *loads)
    )
    return union_batches(*table_counts)
