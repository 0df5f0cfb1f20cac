"""Ingest delay CSV files as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from flightlake.plans.delay_stats.historical import store_historical_flights
from flightlake.plans.delay_stats.loads import (
    LOADED_FILES,
    TRACED_DELAY_STATS,
    store_delay_files,
)
from flightlake.schemas import DELAY_FILES, HISTORICAL_FLIGHTS
from flightlake.sources.warehouse import Warehouse
from flightlake.streaming.runner import FILES_PER_BATCH, StreamJob


def load_and_derive(warehouse: Warehouse, files: DataFrame, label: str) -> None:
    """Append the files' statistics, then read those rows back with their assigned ids to derive historical flights."""
    store_delay_files(warehouse, files, label)
    store_historical_flights(
        warehouse, warehouse.table(TRACED_DELAY_STATS).written(label), label
    )


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Report each loaded file's accepted and rejected record counts and its delay totals in the historical table."""
    stats = (
        warehouse.table(TRACED_DELAY_STATS)
        .read()
        .selectExpr("id AS bts_flight_history_id", "file_id")
    )
    totals = (
        warehouse.table(HISTORICAL_FLIGHTS)
        .read()
        .join(stats, "bts_flight_history_id")
        .groupBy("file_id")
        .agg(
            count_if("is_delayed").alias("delayed"),
            F.sum("delay_minutes").alias("delay_minutes"),
        )
    )
    return (
        warehouse.table(LOADED_FILES)
        .read()
        .join(totals, "file_id", "left")
        .fillna({"delayed": 0})
    )


def stream_delay_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Load each new delay file exactly once into the statistics and historical tables, and return a per-file report."""
    job = StreamJob(
        DELAY_FILES.name,
        Warehouse(spark, warehouse_dir),
        data_dir,
        files_per_batch,
        interval,
    )
    job.warehouse.continuation(TRACED_DELAY_STATS, data_dir)
    job.run(job.follow(DELAY_FILES), partial(load_and_derive, job.warehouse))
    return build_file_report(job.warehouse)
