"""Test that streams produce the same tables regardless of micro-batch boundaries and restarts."""

import time

import pytest

from flightlake.cli import find_jobs
from flightlake.schemas import (
    AIRPORTS,
    FLIGHTS,
    ROUTES,
    WEATHER_DOCS,
)
from flightlake.streaming.alerts import (
    WEATHER_ALERTS,
    build_severe_weather_alerts,
    stream_severe_weather_alerts,
    update_alerts,
)
from flightlake.streaming.flight_weather import FLIGHT_WEATHER, stream_flight_weather
from flightlake.streaming.weather import (
    HOURLY_WEATHER,
    LATEST_WEATHER,
    stream_latest_weather,
    update_hourly_weather,
)
from tests.support.comparing import as_tuples
from tests.support.faults import opened_periods
from tests.support.tables import (
    document,
    make_flight,
    create_df,
    write_landing_file,
    utc,
    write_table,
)


def test_late_document_merges_alerts_across_month_boundary(spark, data_dir, warehouse):
    def ingest_and_get_alerts(*events):
        write_landing_file(
            data_dir,
            WEATHER_DOCS,
            [document(doc_id, "AAA", ts, None, visibility=10) for doc_id, ts in events],
        )
        return as_tuples(
            stream_severe_weather_alerts(spark, data_dir, warehouse.root),
            "alert_start",
            "documents",
        )

    may_ts = "2025-05-31 23:00"
    june_ts = "2025-06-01 00:30"
    assert ingest_and_get_alerts((1, may_ts), (2, june_ts)) == [
        (utc(may_ts), 1),
        (utc(june_ts), 1),
    ]
    assert ingest_and_get_alerts((3, "2025-05-31 23:01")) == [(utc(may_ts), 3)]


def test_late_document_rewrites_only_affected_partitions(spark, data_dir, warehouse):
    write_table(data_dir, AIRPORTS, [{"iata_code": "AAA", "timezone": "UTC"}])
    write_table(data_dir, ROUTES, [{"id": 1, "departure_airport": "AAA"}])
    write_landing_file(
        data_dir,
        FLIGHTS,
        [
            make_flight(day, f"2025-05-{day} 10:00:00", route_id=1)
            for day in (10, 15, 25)
        ],
    )

    def ingest_and_get_matches(*document_args):
        write_landing_file(data_dir, WEATHER_DOCS, [document(*document_args)])
        return as_tuples(
            stream_flight_weather(spark, data_dir, warehouse.root), "id", "doc_id"
        )

    assert ingest_and_get_matches(1, "AAA", "2025-05-01", "2025-05-20") == [
        (10, 1),
        (15, 1),
        (25, None),
    ]
    unaffected_parts = warehouse.table(FLIGHT_WEATHER).parts(
        ["2025-05-10", "2025-05-25"]
    )
    # Document 2 expires after a minute but still supersedes the long-lived document from its timestamp onward.
    assert ingest_and_get_matches(2, "AAA", "2025-05-12 10:00", "2025-05-12 10:01") == [
        (10, 1),
        (15, None),
        (25, None),
    ]
    assert (
        warehouse.table(FLIGHT_WEATHER).parts(["2025-05-10", "2025-05-25"])
        == unaffected_parts
    )


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    spark, data_dir, warehouse, pool
):
    session = spark.newSession()
    latest_weather = warehouse.table(LATEST_WEATHER)

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while (
            not latest_weather.exists() or latest_weather.folder.latest().number < count
        ):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    write_landing_file(data_dir, WEATHER_DOCS, [document(1, "AAA", "2025-06-02", None)])
    future = pool.submit(
        stream_latest_weather, session, data_dir, warehouse.root, interval="1 second"
    )
    try:
        wait_for_batches(1)
        write_landing_file(
            data_dir, WEATHER_DOCS, [document(2, "AAA", "2025-06-01", None)]
        )
        wait_for_batches(2)
    finally:
        for query in session.streams.active:
            query.stop()
    assert as_tuples(future.result(), "doc_id", "documents") == [(1, 2)]


def test_long_lived_document_does_not_expand_reprocessing_for_other_airports(
    spark, data_dir, warehouse
):
    write_table(
        data_dir,
        AIRPORTS,
        [{"iata_code": code, "timezone": "UTC"} for code in ("AAA", "BBB")],
    )
    write_table(
        data_dir,
        ROUTES,
        [{"id": 1, "departure_airport": "AAA"}, {"id": 2, "departure_airport": "BBB"}],
    )
    flights = [
        make_flight(day + route, f"2025-05-{day} 10:00:00", route_id=route)
        for day in (10, 20)
        for route in (1, 2)
    ]
    write_landing_file(data_dir, FLIGHTS, flights)
    long_lived = document(1, "AAA", "2025-01-01", "2026-01-01")
    write_landing_file(
        data_dir, WEATHER_DOCS, [long_lived, document(2, "BBB", "2025-03-01", None)]
    )
    stream_flight_weather(spark, data_dir, warehouse.root)

    write_landing_file(
        data_dir,
        WEATHER_DOCS,
        [document(3, "BBB", "2025-05-10 09:00", "2025-05-10 10:30")],
    )
    with opened_periods(warehouse, "flight_weather_documents") as scanned_partitions:
        joined = stream_flight_weather(spark, data_dir, warehouse.root)
    assert as_tuples(joined, "id", "doc_id") == [(11, 1), (12, 3), (21, 1), (22, None)]
    assert scanned_partitions == {"2025-05-10"}
    assert as_tuples(warehouse.table(FLIGHT_WEATHER).written(), "id") == [(11,), (12,)]


@pytest.mark.parametrize(
    ("schema", "update"),
    [
        (HOURLY_WEATHER, update_hourly_weather),
        (
            WEATHER_ALERTS,
            lambda table, documents, label: update_alerts(
                table, build_severe_weather_alerts(documents), label
            ),
        ),
    ],
)
def test_batch_reads_only_affected_partitions(spark, warehouse, schema, update):
    def make_batch(*days):
        return create_df(
            spark,
            WEATHER_DOCS,
            [
                document(day, "AAA", f"2025-05-{day} 10:00", None, visibility=1)
                for day in days
            ],
        )

    update(warehouse.table(schema), make_batch(10, 11, 12), "first")
    with opened_periods(warehouse, schema.name) as scanned_partitions:
        update(warehouse.table(schema), make_batch(11), "second")
    assert scanned_partitions == {"2025-05-11"}
    assert as_tuples(warehouse.table(schema).read(), "documents") == [(1,), (1,), (2,)]
