"""Sessionize severe weather reports into one alert per airport and continuous period of severe weather.

Spark's session windows need a watermark to emit output, and would drop the late reports that extend or merge
alerts. Alerts are stored as mergeable intervals in a table instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count_if, lit, unix_seconds

from flightlake.functions.times import SECONDS_PER_HOUR, add_minutes, time_bucket
from flightlake.operators.staging import materialize
from flightlake.plans.enrichment.weather_impact import LOW_VISIBILITY_METRES
from flightlake.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    WEATHER_DOCS,
    PartitionSpec,
    TableSchema,
)
from flightlake.sources.periods import period_column
from flightlake.sources.table import Table
from flightlake.sources.warehouse import Warehouse
from flightlake.sources.weather_responses import VALID_MINUTES
from flightlake.streaming.runner import FILES_PER_BATCH, StreamJob
from flightlake.streaming.weather import filter_valid_documents

# Severity criteria in addition to low visibility: wind speed in m/s, and weather conditions.
STRONG_WIND_THRESHOLD = 15.0
SEVERE_CONDITIONS = ["Thunderstorm", "Snow"]

WEATHER_ALERTS = TableSchema(
    "weather_alerts",
    {
        "airport": STRING,
        "alert_start": TIMESTAMP,
        "alert_end": TIMESTAMP,
        "documents": LONG,
        "min_visibility": INT,
        "max_wind_speed": DOUBLE,
    },
    key=("airport", "alert_start"),
    split=PartitionSpec("alert_start"),
)


def build_severe_weather_alerts(documents: DataFrame) -> DataFrame:
    """Build a 90-minute alert for each document that reports severe weather."""
    is_severe = (
        (col("weather.visibility") < LOW_VISIBILITY_METRES)
        | (col("weather.wind_speed") >= STRONG_WIND_THRESHOLD)
        | arrays_overlap("weather.conditions", lit(SEVERE_CONDITIONS))
    )
    alert_end = add_minutes("timestamp", VALID_MINUTES)
    return (
        filter_valid_documents(documents)
        .filter(is_severe)
        .select(
            "airport",
            "timestamp",
            alert_end,
            lit(1),
            "weather.visibility",
            "weather.wind_speed",
        )
        .toDF(*WEATHER_ALERTS.columns)
    )


def merge_overlapping(alerts: DataFrame) -> DataFrame:
    """Merge each airport's alerts that overlap, directly or transitively.

    Each window partition stays small regardless of report volume: stored alerts last at least 90 minutes, and
    new reports are pre-aggregated by hour.
    """
    airport_window = Window.partitionBy("airport").orderBy("alert_start", "alert_end")
    max_previous_end = F.max("alert_end").over(
        airport_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = alerts.withColumn(
        "starts_spell",
        max_previous_end.isNull() | (max_previous_end <= col("alert_start")),
    )
    return _aggregate_alert_groups(
        flagged.withColumn("pool", count_if("starts_spell").over(airport_window))
    )


def update_alerts(alerts: Table, reports: DataFrame, label: str) -> None:
    """Merge severe reports into their daily partitions and any partitions with alerts they may extend.

    Each commit records the time bounds of each day's alerts, so all other partitions can be pruned.
    """
    new_alerts = materialize(
        _aggregate_alert_groups(
            reports.withColumn("pool", time_bucket("alert_start", SECONDS_PER_HOUR))
        )
    )
    stored_bounds = alerts.note("spans", {})
    new_bounds = _collect_period_bounds(new_alerts)
    affected_days = set(new_bounds) | {
        day
        for day, (start, end) in stored_bounds.items()
        if any(
            start <= new_end and new_start <= end
            for new_start, new_end in new_bounds.values()
        )
    }
    merged = materialize(
        merge_overlapping(alerts.read(affected_days).unionByName(new_alerts))
    )
    updated_bounds = {
        day: bounds for day, bounds in stored_bounds.items() if day not in affected_days
    } | _collect_period_bounds(merged)
    alerts.replace(merged, affected_days, label, notes={"spans": updated_bounds})


def stream_severe_weather_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Group severe weather reports less than 90 minutes apart into alerts as they arrive."""
    job = StreamJob(
        WEATHER_ALERTS.name,
        Warehouse(spark, warehouse_dir),
        data_dir,
        files_per_batch,
        interval,
    )
    alerts = job.warehouse.table(WEATHER_ALERTS)
    job.run(
        build_severe_weather_alerts(job.follow(WEATHER_DOCS)),
        partial(update_alerts, alerts),
    )
    return alerts.read()


def _collect_period_bounds(alerts: DataFrame) -> dict[str, list[int]]:
    bound_exprs = F.min(unix_seconds("alert_start")), F.max(unix_seconds("alert_end"))
    return {
        day: bounds
        for day, *bounds in alerts.groupBy(period_column(WEATHER_ALERTS))
        .agg(*bound_exprs)
        .collect()
    }


def _aggregate_alert_groups(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy("airport", "pool")
        .agg(
            F.min("alert_start").alias("alert_start"),
            F.max("alert_end").alias("alert_end"),
            F.sum("documents").alias("documents"),
            F.min("min_visibility").alias("min_visibility"),
            F.max("max_wind_speed").alias("max_wind_speed"),
        )
        .drop("pool")
    )
