"""Appends new codes from the master-data API to the five master tables.

The first valid record per code is kept, existing codes are not updated, and invalid records are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from flightlake.operators.relational import dedupe_first
from flightlake.operators.staging import materialize, temporary_stages
from flightlake.plans.master_data import dimensions
from flightlake.plans.master_data.page_store import PageStore
from flightlake.plans.steps import run_steps
from flightlake.schemas import (
    AIRCRAFTS,
    AIRLINES,
    AIRPORTS,
    CITIES,
    COUNTRIES,
    INT,
    LONG,
    RESPONSES,
    STRING,
    TableSchema,
)
from flightlake.session import run_concurrently
from flightlake.sources import master_pages
from flightlake.sources.increments import append_new
from flightlake.sources.inputs import read_table
from flightlake.sources.master_pages import ARRIVAL_ORDER, Endpoint
from flightlake.sources.warehouse import Warehouse

SYNC_REPORT = TableSchema(
    "sync_report",
    {
        "run": INT,
        "table_name": STRING,
        **dict.fromkeys(
            [
                "records",
                "dropped",
                "repeated",
                "already_stored",
                "appended",
                "total_rows",
            ],
            LONG,
        ),
    },
    key=("run", "table_name"),
)


@dataclass(frozen=True)
class MasterLoadSpec:
    """A master table's schema, its source endpoint and the builder that transforms records into its rows."""

    schema: TableSchema
    endpoint: Endpoint
    build: Callable[..., DataFrame]

    def candidates(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Build this table's candidate rows from the stored pages, validated against the current parent tables."""
        parents = [
            warehouse.current(parent, data_dir)
            for parent in self.schema.parents.values()
        ]
        return materialize(
            self.build(PageStore(warehouse).records([self.endpoint]), *parents)
        )

    def store(
        self,
        warehouse: Warehouse,
        data_dir: str,
        candidates: DataFrame,
        label: str = "",
    ) -> int:
        """Quarantine the invalid candidates and append the new codes."""
        valid = candidates.filter(isnull("rule"))
        invalid = candidates.filter(isnotnull("rule"))
        deduplicated = dedupe_first(valid, self.schema.key, ARRIVAL_ORDER).select(
            self.schema.columns
        )
        appended_count, _ = run_concurrently(
            warehouse.spark,
            lambda: append_new(
                warehouse.working_copy(self.schema, data_dir), deduplicated, label
            ),
            partial(
                warehouse.quarantine, self.schema.name, invalid, ["response_id", "pos"]
            ),
        )
        return appended_count


# In dependency order: parent tables load before the tables that reference them.
MASTER_LOADS = {
    COUNTRIES: MasterLoadSpec(
        COUNTRIES, master_pages.COUNTRY_PAGES, dimensions.build_countries
    ),
    CITIES: MasterLoadSpec(CITIES, master_pages.CITY_PAGES, dimensions.build_cities),
    AIRPORTS: MasterLoadSpec(
        AIRPORTS, master_pages.AIRPORT_PAGES, dimensions.build_airports
    ),
    AIRLINES: MasterLoadSpec(
        AIRLINES, master_pages.AIRLINE_PAGES, dimensions.build_airlines
    ),
    AIRCRAFTS: MasterLoadSpec(
        AIRCRAFTS, master_pages.AIRCRAFT_PAGES, dimensions.build_aircrafts
    ),
}


def sync_countries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new countries and return them."""
    return _sync_table(Warehouse(spark, warehouse_dir), data_dir, COUNTRIES)


def sync_cities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new cities that reference a known country, and return them."""
    return _sync_table(Warehouse(spark, warehouse_dir), data_dir, CITIES)


def sync_airports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new airports that reference a known city and country, and return them."""
    return _sync_table(Warehouse(spark, warehouse_dir), data_dir, AIRPORTS)


def sync_airlines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new airlines and return them."""
    return _sync_table(Warehouse(spark, warehouse_dir), data_dir, AIRLINES)


def sync_aircrafts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new aircraft types and return them."""
    return _sync_table(Warehouse(spark, warehouse_dir), data_dir, AIRCRAFTS)


def sync_reference_data(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all five master tables in dependency order and return a reconciliation report.

    Each record counts as ``dropped`` (failed validation), ``repeated`` (duplicate code), ``already_stored`` or
    ``appended``. An interrupted run resumes from the table it was loading and produces the same report.
    """
    return store_master_data(Warehouse(spark, warehouse_dir), data_dir)


@temporary_stages()
def store_master_data(
    warehouse: Warehouse, data_dir: str, label: str = ""
) -> DataFrame:
    """Run the five loads as resumable steps, and return their report."""
    PageStore(warehouse).take_in(read_table(warehouse.spark, data_dir, RESPONSES))
    steps = {
        schema.name: partial(
            _load_and_report, MASTER_LOADS[schema], warehouse, data_dir
        )
        for schema in MASTER_LOADS
    }
    return run_steps(warehouse.table(SYNC_REPORT), steps, label)


@temporary_stages()
def store_new_codes(warehouse: Warehouse, data_dir: str, *schemas: TableSchema) -> None:
    """Load the given master tables, parsing only the pages that have not been ingested yet."""
    loads = [MASTER_LOADS[schema] for schema in schemas]
    PageStore(warehouse).take_in(
        read_table(warehouse.spark, data_dir, RESPONSES),
        [load.endpoint for load in loads],
    )
    for load in loads:
        load.store(warehouse, data_dir, load.candidates(warehouse, data_dir))


def _load_and_report(
    load: MasterLoadSpec, warehouse: Warehouse, data_dir: str, label: str
) -> DataFrame:
    candidates = load.candidates(warehouse, data_dir)
    appended_count = load.store(warehouse, data_dir, candidates, label)
    valid_code = when(isnull("rule"), col(load.schema.key[0]))
    return candidates.agg(
        lit(load.schema.name).alias("table_name"),
        count("*").alias("records"),
        count("rule").alias("dropped"),
        (count(valid_code) - count_distinct(valid_code)).alias("repeated"),
        (count_distinct(valid_code) - appended_count).alias("already_stored"),
        lit(appended_count).alias("appended"),
        lit(warehouse.table(load.schema).count()).alias("total_rows"),
    )


def _sync_table(warehouse: Warehouse, data_dir: str, schema: TableSchema) -> DataFrame:
    store_new_codes(warehouse, data_dir, schema)
    return warehouse.table(schema).written()
