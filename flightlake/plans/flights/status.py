"""Merges advance notices, actual times and corrections into one current status row per flight."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from flightlake.functions.times import local_seconds_to_timestamp_ntz
from flightlake.operators.relational import all_not_null
from flightlake.plans.flights.facts import (
    FLIGHT_KEY,
    EVENT_TIME_COLUMNS,
    build_flight_facts,
    latest_non_null,
)
from flightlake.plans.summaries import update_summary
from flightlake.schemas import (
    DATE,
    FLIGHTS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    PartitionSpec,
    TableSchema,
)
from flightlake.sources.inputs import read_table
from flightlake.sources.warehouse import Warehouse

_KEY_FIELDS = {"airline": STRING, "flight_number": STRING, "flight_date": DATE}

FLIGHT_VERSIONS = TableSchema(
    "flight_versions",
    {
        "id": LONG,
        **_KEY_FIELDS,
        "route_id": LONG,
        "aircraft_code": STRING,
        **dict.fromkeys(EVENT_TIME_COLUMNS, LONG),
    },
    key=("id",),
    split=PartitionSpec("flight_date"),
)
FLIGHT_STATUS = TableSchema(
    "flight_status",
    {
        **_KEY_FIELDS,
        "first_id": LONG,
        "last_id": LONG,
        "versions": LONG,
        "route_id": LONG,
        "aircraft_code": STRING,
        "scheduled_departure": TIMESTAMP_NTZ,
        "scheduled_arrival": TIMESTAMP_NTZ,
        "real_departure": TIMESTAMP_NTZ,
        "real_arrival": TIMESTAMP_NTZ,
    },
    key=tuple(FLIGHT_KEY),
    split=PartitionSpec("flight_date"),
)


def flight_versions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return the feed rows with a complete natural key in the ``flight_versions`` schema, and quarantine the rest."""
    has_key = all_not_null(FLIGHTS.natural_key)
    invalid_rows = feed.filter(~has_key).withColumn("rule", lit("missing:key"))
    warehouse.quarantine(
        FLIGHT_VERSIONS.name, invalid_rows, ["id"], col("departure_schedule_date")
    )
    return build_flight_facts(feed.filter(has_key)).select(FLIGHT_VERSIONS.columns)


def current_status(versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per flight with the schedule from its latest version and the latest non-null actual times.

    A late-arriving advance notice therefore never overwrites an actual time with null.
    """
    return versions.groupBy(*within, *FLIGHT_KEY).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("versions"),
        *(max_by(name, "id").alias(name) for name in ("route_id", "aircraft_code")),
        *(
            local_seconds_to_timestamp_ntz(max_by(name, "id")).alias(name)
            for name in ("scheduled_departure", "scheduled_arrival")
        ),
        *(
            local_seconds_to_timestamp_ntz(latest_non_null(name)).alias(name)
            for name in ("real_departure", "real_arrival")
        ),
    )


def merge_flight_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert any subset of the feed into ``flight_status``, rewriting only the affected dates."""
    versions = flight_versions(warehouse, batch)
    versions_table = warehouse.table(FLIGHT_VERSIONS)
    status_table = warehouse.table(FLIGHT_STATUS)
    update_summary(
        versions_table,
        versions,
        status_table,
        partial(current_status, within=["_share"]),
        gathered=True,
    )


def upsert_flight_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert the full feed into one current row per flight, split into ``batches`` in delivery order."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed = read_table(spark, data_dir, FLIGHTS)
    min_id, max_id = feed.agg(F.min("id"), F.max("id")).first()
    if min_id is not None:
        batch_size = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, batch_size):
            merge_flight_batch(
                warehouse,
                feed.filter(
                    col("id").between(start, min(start + batch_size - 1, max_id))
                ),
            )
    return warehouse.table(FLIGHT_STATUS).read()
