"""A change log of each flight's status as reported by the tracker."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlake.functions.times import SECONDS_PER_MINUTE, time_bucket
from flightlake.operators.sliced_window import SlicedWindow
from flightlake.plans.scraped.loads import (
    FLIGHT_OBSERVATIONS,
    extract_dated_observations,
)
from flightlake.plans.scraped.rows import SCRAPED_FLIGHT_KEY
from flightlake.plans.summaries import update_summary
from flightlake.schemas import (
    DATE,
    HISTORY_PAGES,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    PartitionSpec,
    TableSchema,
)
from flightlake.sources.warehouse import Warehouse
from flightlake.streaming.runner import FILES_PER_BATCH, StreamJob

STATUS_LOG = TableSchema(
    "flight_status_log",
    {
        "page_id": LONG,
        "pos": INT,
        "flight_number": STRING,
        "flight_date": DATE,
        "seen_at": TIMESTAMP,
        "previous_status": STRING,
        "status": STRING,
    },
    key=("page_id", "pos"),
    split=PartitionSpec("flight_date"),
)


def status_changes(sightings: DataFrame) -> DataFrame:
    """Return each flight's first observation and every later one whose status differs from the previous scrape."""
    observations = sightings.select(
        "page_id",
        "pos",
        *SCRAPED_FLIGHT_KEY,
        col("fetched_at").alias("seen_at"),
        "status",
    )
    flight_window = SlicedWindow(
        SCRAPED_FLIGHT_KEY,
        ["seen_at", "page_id", "pos"],
        time_bucket("seen_at", SECONDS_PER_MINUTE),
    )
    return (
        flight_window.lag(observations, "previous", "status")
        .withColumn("previous_status", col("previous.status"))
        .filter(~col("status").eqNullSafe(col("previous_status")))
        .drop("previous")
    )


def log_status_changes(
    warehouse: Warehouse, pages: DataFrame, _label: str = ""
) -> None:
    """Store the pages' observations and recompute the log for the affected flight dates. Pages may be redelivered."""
    observations_table = warehouse.table(FLIGHT_OBSERVATIONS)
    status_log = warehouse.table(STATUS_LOG)
    update_summary(
        observations_table,
        extract_dated_observations(warehouse, pages),
        status_log,
        status_changes,
    )


def stream_flight_status_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a log of status changes per flight; late pages are applied in event-time order and correct the log."""
    job = StreamJob(
        STATUS_LOG.name,
        Warehouse(spark, warehouse_dir),
        data_dir,
        files_per_batch,
        interval,
    )
    job.run(job.follow(HISTORY_PAGES), partial(log_status_changes, job.warehouse))
    return job.warehouse.table(STATUS_LOG).read()
