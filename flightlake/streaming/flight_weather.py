"""Join the flight stream to the weather stream, regardless of which side arrives first.

Spark's stream-stream join can neither select the latest match nor update a row it has already emitted. Both sides
are therefore stored in tables partitioned by UTC day, and each batch recomputes the join for the days it may affect.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from flightlake.operators.relational import union_batches
from flightlake.operators.staging import materialize
from flightlake.plans.enrichment.closings import (
    affected_spans,
    closings_table,
    update_closings,
)
from flightlake.plans.enrichment.weather_join import (
    ENRICHED_FLIGHTS,
    departures,
    enrich_with_weather,
)
from flightlake.schemas import AIRPORTS, FLIGHTS, ROUTES, WEATHER_DOCS, PartitionSpec
from flightlake.sources.periods import NULL_PARTITION, periods_between, collect_periods
from flightlake.sources.warehouse import Warehouse
from flightlake.streaming.runner import FILES_PER_BATCH, StreamJob
from flightlake.streaming.weather import filter_valid_documents

FLIGHT_WEATHER = ENRICHED_FLIGHTS.derive(
    "flight_weather", PartitionSpec("departure_utc")
)
PROCESSED_WEATHER_DOCS = WEATHER_DOCS.derive(
    "flight_weather_documents", PartitionSpec("timestamp")
)
CLOSING_WEATHER = closings_table("flight_weather_closings")

_FLIGHT_COLUMNS = ["id", "origin", "departure_utc"]


def update_flight_weather(
    warehouse: Warehouse, arrivals: DataFrame, label: str
) -> None:
    """Store a batch of flights and weather documents, and re-enrich the flights those documents may affect."""
    enriched_table, documents_table, closing_table = map(
        warehouse.table, (FLIGHT_WEATHER, PROCESSED_WEATHER_DOCS, CLOSING_WEATHER)
    )
    arrivals = materialize(arrivals)
    flights = arrivals.filter(isnotnull("id")).select(_FLIGHT_COLUMNS)
    documents = arrivals.filter(isnotnull("doc_id")).select(WEATHER_DOCS.columns)

    documents_table.append(documents, label)
    changes = update_closings(closing_table, documents, label)
    closing_weather = closing_table.read()

    affected_days = collect_periods(flights, FLIGHT_WEATHER)
    if stored_days := enriched_table.periods() - {NULL_PARTITION}:
        affected_days = affected_days.union(
            *(
                periods_between(stored_days, *span)
                for span in affected_spans(closing_weather, changes)
            )
        )
    existing_flights = (
        enriched_table.read(affected_days)
        .select(_FLIGHT_COLUMNS)
        .join(flights, "id", "left_anti")
    )
    weather = documents_table.read(affected_days).unionByName(
        closing_weather.select(WEATHER_DOCS.columns)
    )
    enriched_table.replace(
        enrich_with_weather(existing_flights.unionByName(flights), weather),
        affected_days,
        label,
    )


def stream_flight_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each flight's departure weather, updating it when a better-matching document arrives late."""
    job = StreamJob(
        FLIGHT_WEATHER.name,
        Warehouse(spark, warehouse_dir),
        data_dir,
        files_per_batch,
        interval,
    )
    flights = departures(
        job.follow(FLIGHTS), *job.warehouse.current_tables(data_dir, ROUTES, AIRPORTS)
    )
    combined_stream = union_batches(
        flights.select(_FLIGHT_COLUMNS),
        filter_valid_documents(job.follow(WEATHER_DOCS)),
    )
    job.run(combined_stream, partial(update_flight_weather, job.warehouse))
    return job.warehouse.table(FLIGHT_WEATHER).read().drop("origin", "conditions")
