"""Request volume, throttling and failures per API endpoint."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from flightlake.operators.staging import materialize
from flightlake.schemas import (
    INT,
    LONG,
    RESPONSES,
    STRING,
    TIMESTAMP,
    PartitionSpec,
    TableSchema,
)
from flightlake.sources.increments import append_new
from flightlake.sources.periods import collect_periods
from flightlake.sources.responses import NOT_FOUND, OK, TOO_MANY_REQUESTS
from flightlake.sources.warehouse import Warehouse
from flightlake.streaming.runner import FILES_PER_BATCH, StreamJob

WINDOW, SLIDE = "1 hour", "15 minutes"

# Status codes with a dedicated count column; all other codes and timeouts count as failures.
_OUTCOME_STATUS_CODES = {
    "succeeded": OK,
    "not_found": NOT_FOUND,
    "throttled": TOO_MANY_REQUESTS,
}
_COUNT_COLUMNS = ["requests", *_OUTCOME_STATUS_CODES, "failed"]

API_REQUESTS = TableSchema(
    "api_requests",
    {"response_id": LONG, "endpoint": STRING, "status": INT, "fetched_at": TIMESTAMP},
    key=("response_id",),
    split=PartitionSpec("fetched_at"),
)
API_HEALTH = TableSchema(
    "api_health",
    {
        "endpoint": STRING,
        "window_start": TIMESTAMP,
        **dict.fromkeys(_COUNT_COLUMNS, LONG),
    },
    key=("endpoint", "window_start"),
    split=PartitionSpec("window_start", "month"),
)


def count_requests_by_window(requests: DataFrame) -> DataFrame:
    """Count requests by outcome for each endpoint and sliding window."""
    status = col("status")
    return (
        requests.groupBy("endpoint", window("fetched_at", WINDOW, SLIDE))
        .agg(
            count("*").alias("requests"),
            *(
                count_if(status == code).alias(name)
                for name, code in _OUTCOME_STATUS_CODES.items()
            ),
            count_if(
                status.isNull() | ~status.isin(*_OUTCOME_STATUS_CODES.values())
            ).alias("failed"),
        )
        .select("endpoint", col("window.start").alias("window_start"), *_COUNT_COLUMNS)
    )


def update_api_health(warehouse: Warehouse, responses: DataFrame, label: str) -> None:
    """Deduplicate and store the responses, then add only the new ones to their window counts."""
    requests_table = warehouse.table(API_REQUESTS)
    health_table = warehouse.table(API_HEALTH)
    append_new(requests_table, responses.distinct(), label)
    new_counts = materialize(count_requests_by_window(requests_table.written(label)))
    affected_months = collect_periods(new_counts, API_HEALTH)
    grouped = (
        health_table.read(affected_months)
        .unionByName(new_counts)
        .groupBy(*API_HEALTH.key)
    )
    health_table.replace(
        grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)),
        affected_months,
        label,
    )


def stream_api_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Count each endpoint's requests by outcome over one-hour windows that slide every 15 minutes."""
    job = StreamJob(
        API_HEALTH.name,
        Warehouse(spark, warehouse_dir),
        data_dir,
        files_per_batch,
        interval,
    )
    job.run(
        job.follow(RESPONSES).select(API_REQUESTS.columns),
        partial(update_api_health, job.warehouse),
    )
    return job.warehouse.table(API_HEALTH).read()
