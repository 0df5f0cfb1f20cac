"""Streaming jobs for weather API responses and documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, window

from flightlake.functions.numbers import safe_divide
from flightlake.operators.relational import all_not_null, dedupe_last
from flightlake.operators.staging import materialize
from flightlake.plans.weather.ingest import (
    TRACED_WEATHER_DOCS,
    ingested_documents,
    store_weather,
)
from flightlake.schemas import (
    DOUBLE,
    INT,
    LONG,
    RESPONSES,
    STRING,
    TIMESTAMP,
    WEATHER_DOCS,
    WEATHER_READINGS,
    PartitionSpec,
    TableSchema,
)
from flightlake.sources.increments import upsert
from flightlake.sources.periods import collect_periods
from flightlake.sources.responses import filter_successful
from flightlake.sources.table import Table
from flightlake.sources.warehouse import Warehouse
from flightlake.streaming.runner import FILES_PER_BATCH, StreamJob

LATEST_WEATHER = TableSchema(
    "latest_weather",
    {
        "airport": STRING,
        "doc_id": LONG,
        "timestamp": TIMESTAMP,
        "valid_until": TIMESTAMP,
        **WEATHER_READINGS,
        "documents": LONG,
    },
    key=("airport",),
)
HOURLY_WEATHER = TableSchema(
    "hourly_weather",
    {
        "airport": STRING,
        "hour_start": TIMESTAMP,
        "documents": LONG,
        "mean_temperature": DOUBLE,
        "max_wind_speed": DOUBLE,
        "min_visibility": INT,
        "temperatures": LONG,
        "temperature_sum": DOUBLE,
    },
    key=("airport", "hour_start"),
    split=PartitionSpec("hour_start"),
)


def filter_valid_documents(documents: DataFrame) -> DataFrame:
    """Return the documents with a non-null airport and timestamp."""
    return documents.filter(all_not_null(["airport", "timestamp"]))


def latest_weather(documents: DataFrame) -> DataFrame:
    """Return each airport's latest document and document count. Supports streaming and batch DataFrames."""
    latest = dedupe_last(
        filter_valid_documents(documents),
        ["airport"],
        ["timestamp", "doc_id"],
        documents=count("*"),
    )
    return latest.select(
        "airport", "doc_id", "timestamp", "valid_until", "weather.*", "documents"
    )


def hourly_weather(documents: DataFrame) -> DataFrame:
    """Aggregate by airport and UTC hour, keeping the sum and count needed by :func:`merge_hourly_aggregates`."""
    partial_aggregates = filter_valid_documents(documents).select(
        "airport",
        window("timestamp", "1 hour")["start"].alias("hour_start"),
        lit(1).alias("documents"),
        col("weather.wind_speed").alias("max_wind_speed"),
        col("weather.visibility").alias("min_visibility"),
        isnotnull("weather.temperature").cast("int").alias("temperatures"),
        col("weather.temperature").alias("temperature_sum"),
    )
    return merge_hourly_aggregates(partial_aggregates)


def merge_hourly_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per airport and hour."""
    sums = (
        F.sum(name).alias(name)
        for name in ("documents", "temperatures", "temperature_sum")
    )
    return (
        partial_aggregates.groupBy(*HOURLY_WEATHER.key)
        .agg(
            *sums,
            F.max("max_wind_speed").alias("max_wind_speed"),
            F.min("min_visibility").alias("min_visibility"),
        )
        .withColumn("mean_temperature", safe_divide("temperature_sum", "temperatures"))
    )


def update_hourly_weather(table: Table, documents: DataFrame, label: str) -> None:
    """Merge a batch into the affected daily partitions. The table holds all state, so the stream stays stateless."""
    new_aggregates = materialize(hourly_weather(documents))
    affected_days = collect_periods(new_aggregates, HOURLY_WEATHER)
    table.replace(
        merge_hourly_aggregates(table.read(affected_days).unionByName(new_aggregates)),
        affected_days,
        label,
    )


def stream_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each weather response exactly once as it arrives, and return the resulting documents."""
    job = StreamJob(
        "weather_ingest",
        Warehouse(spark, warehouse_dir),
        data_dir,
        files_per_batch,
        interval,
    )
    responses = filter_successful(job.follow(RESPONSES), "weather")
    job.warehouse.continuation(TRACED_WEATHER_DOCS, data_dir)
    job.run(responses, partial(store_weather, job.warehouse))
    return ingested_documents(job.warehouse)


def stream_latest_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each airport's latest weather; a late, older document never replaces a newer one."""
    job = StreamJob(
        LATEST_WEATHER.name,
        Warehouse(spark, warehouse_dir),
        data_dir,
        files_per_batch,
        interval,
    )
    table = job.warehouse.table(LATEST_WEATHER)
    updates = latest_weather(job.follow(WEATHER_DOCS))
    # Materialize the changed rows once, because every action on a batch would update the state store again.
    job.run(
        updates,
        lambda batch_df, label: upsert(table, materialize(batch_df), label),
        output_mode="update",
    )
    return table.read()


def stream_weather_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly weather aggregates per airport, updating an hour whenever a late document arrives."""
    job = StreamJob(
        HOURLY_WEATHER.name,
        Warehouse(spark, warehouse_dir),
        data_dir,
        files_per_batch,
        interval,
    )
    table = job.warehouse.table(HOURLY_WEATHER)
    job.run(job.follow(WEATHER_DOCS), partial(update_hourly_weather, table))
    return table.read().drop("temperatures", "temperature_sum")
