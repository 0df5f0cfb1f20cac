"""Retention, compaction and export of the weather history."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from flightlake.functions.times import utc_date
from flightlake.schemas import DATE, LONG, WEATHER_DOCS, PartitionSpec
from flightlake.sources.json_lines import append_documents, read_documents
from flightlake.sources.table import Table
from flightlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# TTL of a document in the live table, measured from its timestamp.
RETENTION_SECONDS = 5400
# Jobs never read the system clock, so runs are reproducible; a scheduler passes the current time as ``as_of``.
DEFAULT_CLOCK = datetime(2025, 5, 20, tzinfo=UTC)

LIVE_WEATHER = WEATHER_DOCS.derive("live_weather")
WEATHER_HISTORY = WEATHER_DOCS.derive(
    "weather_history", PartitionSpec("utc_date"), utc_date=DATE, copies=LONG
)


def filter_unexpired(
    documents: DataFrame, as_of: datetime, ttl_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Return the documents less than ``ttl_seconds`` old at ``as_of``. Those with a null timestamp never expire."""
    return documents.filter(
        isnull("timestamp")
        | (col("timestamp") > as_of - timedelta(seconds=ttl_seconds))
    )


def dedupe_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by content, keeping the lowest ``doc_id`` and counting occurrences in ``copies``."""
    return (
        documents.groupBy("airport", "timestamp", "valid_until", "weather")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("utc_date", utc_date("timestamp"))
    )


def expire_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = DEFAULT_CLOCK,
    ttl_seconds: int = RETENTION_SECONDS,
) -> DataFrame:
    """Overwrite the live table with the unexpired documents, and return their metadata.

    The history is left intact, because historical flights are joined to historical weather.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cutoff_date = (as_of - timedelta(seconds=ttl_seconds)).astimezone(UTC).date()
    recent_docs = warehouse.current(WEATHER_DOCS, data_dir, (cutoff_date, date.max))
    live_table = warehouse.table(LIVE_WEATHER)
    retained_count = live_table.replace(
        filter_unexpired(recent_docs, as_of, ttl_seconds)
    )
    source_table = next(
        filter(
            Table.exists,
            (Table(spark, root, WEATHER_DOCS) for root in (warehouse.root, data_dir)),
        ),
        None,
    )
    log.info(
        "%d weather documents had expired at %s",
        (source_table or recent_docs).count() - retained_count,
        as_of.isoformat(),
    )
    return live_table.read().drop("weather")


def compact_weather_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write the deduplicated weather history, partitioned by UTC date; with ``day``, overwrite only that partition."""
    warehouse = Warehouse(spark, warehouse_dir)
    documents = warehouse.current(WEATHER_DOCS, data_dir, day and (day, day))
    history = warehouse.table(WEATHER_HISTORY)
    if day:
        day_bounds = (
            datetime.combine(day, time_of_day, UTC)
            for time_of_day in (time.min, time.max)
        )
        documents = documents.filter(col("timestamp").between(*day_bounds))
    history.replace(dedupe_documents(documents), [day.isoformat()] if day else None)
    return history.read().select("doc_id", "airport", "timestamp", "utc_date", "copies")


def export_weather_documents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the documents as nested JSON Lines for a document store, then read the export back and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.folder("weather_export").new_version() as path:
        append_documents(warehouse.current(WEATHER_DOCS, data_dir), path)
    return read_documents(spark, path, WEATHER_DOCS).select(
        "doc_id",
        "airport",
        "timestamp",
        "valid_until",
        isnotnull("weather").alias("has_weather"),
        "weather.*",
    )
