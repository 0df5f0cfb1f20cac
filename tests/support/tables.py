"""Builds small input tables from dictionaries. Omitted columns default to null."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flightlake.plans.quality.table_checks import CHECKED_TABLES
from flightlake.schemas import (
    DELAY_FILES,
    HISTORY_PAGES,
    RESPONSES,
    WEATHER_DOCS,
    WEATHER_READINGS,
    TableSchema,
)
from flightlake.sources.master_pages import ENDPOINTS

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES[WEATHER_DOCS.fields["weather"].type] = pa.struct(
    [(name, _ARROW_TYPES[field.type]) for name, field in WEATHER_READINGS.items()]
)


def create_arrow_table(schema: TableSchema, rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= schema.fields.keys() for row in rows)
    fields = [(name, _ARROW_TYPES[field.type]) for name, field in schema.fields.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def create_df(spark: SparkSession, schema: TableSchema, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_table(data_dir: Path | str, schema: TableSchema, rows: list[dict]) -> None:
    """Write the rows as a single-file Parquet table."""
    pq.write_table(
        create_arrow_table(schema, rows), Path(data_dir) / f"{schema.name}.parquet"
    )


def write_inputs(data_dir: Path | str, **tables: list[dict]) -> str:
    """Write all input tables. Any table not passed by name is written empty."""
    for schema in (
        *CHECKED_TABLES,
        WEATHER_DOCS,
        DELAY_FILES,
        RESPONSES,
        HISTORY_PAGES,
    ):
        write_table(data_dir, schema, tables.pop(schema.name, []))
    assert not tables
    return str(data_dir)


def write_landing_file(
    data_dir: Path | str, schema: TableSchema, rows: list[dict]
) -> None:
    """Atomically add a file to a table's landing directory, so a running stream never reads a partial file."""
    landing_dir = Path(data_dir) / f"{schema.name}.parquet"
    landing_dir.mkdir(exist_ok=True)
    file_name = f"part-{len(list(landing_dir.iterdir())):03d}.parquet"
    pq.write_table(create_arrow_table(schema, rows), landing_dir / f".{file_name}")
    (landing_dir / f".{file_name}").rename(landing_dir / file_name)


def read_stored_rows(data_dir: Path | str, schema: TableSchema) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{schema.name}.parquet").to_pylist()


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_response(
    response_id: int, endpoint: str, body: object, **columns: object
) -> dict:
    """Build a successful response. The body is serialized to JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "endpoint": endpoint,
        "seq": response_id,
        "url": f"https://api.example/{endpoint}?limit=100&offset={response_id * 100}",
        "status": 200,
        "fetched_at": utc("2025-05-28 10:00"),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_master_page(
    response_id: int,
    endpoint: str,
    *records: dict,
    more: bool = False,
    **columns: object,
) -> dict:
    """Build a master data page, with a next-page link if ``more`` is set. Record names default to "N"."""
    resource_key, collection_key, record_key = next(
        e for e in ENDPOINTS if e.name == endpoint
    ).record_path.split(".")
    entries = [{"Names": {"Name": {"$": "N"}}} | record for record in records]
    links = [{"@Rel": "next", "@Href": "https://api.example/next"}] * more
    return make_response(
        response_id,
        endpoint,
        {
            resource_key: {
                collection_key: {record_key: entries},
                "Meta": {"Link": links},
            }
        },
        **columns,
    )


def make_weather_response(
    response_id: int, temperature: object, **body: object
) -> dict:
    """Build a weather response for airport AAA."""
    readings = {"main": {"temp": temperature}, "wind": {"speed": 1}, "weather": []}
    return make_response(response_id, "weather", readings | body, airport="AAA")


def make_schedule_response(
    response_id: int,
    origin: str,
    destination: str,
    *flight_numbers: str,
    days: str = "1111111",
) -> dict:
    """Build a schedule response listing the given flights for airline ZZ on 28 May 2025."""
    carriers = (
        {"MarketingCarrier": {"AirlineID": "ZZ", "FlightNumber": number}}
        for number in flight_numbers
    )
    entries = [
        {"Flight": carrier, "OperatingDays": {"DaysOfOperation": days}}
        for carrier in carriers
    ]
    request_params = {
        "origin": origin,
        "destination": destination,
        "flight_date": date(2025, 5, 28),
    }
    return make_response(
        response_id,
        "schedules",
        {"ScheduleResource": {"Schedule": entries}},
        **request_params,
    )


def document(
    doc_id: int, airport: str, start: str, end: str | None, **readings: object
) -> dict:
    """Build a weather document that is valid from ``start`` to ``end``, both in UTC."""
    return {
        "doc_id": doc_id,
        "airport": airport,
        "timestamp": utc(start),
        "valid_until": end and utc(end),
        "weather": readings,
    }


def make_flight(
    flight_id: int,
    sched_dep: str | None = None,
    sched_arr: str | None = None,
    **columns: object,
) -> dict:
    """Build a flight feed row. Scheduled and actual (``left``, ``landed``) times use ``yyyy-MM-dd HH:mm:ss``."""
    timestamps = {
        "departure_schedule": sched_dep,
        "arrival_schedule": sched_arr,
        "real_departure_schedule": columns.pop("left", None),
        "real_arrival_schedule": columns.pop("landed", None),
    }
    row = {
        "id": flight_id,
        "marketing_carrier_airline_id": "ZZ",
        "marketing_carrier_flight_number": str(flight_id),
    }
    for prefix, timestamp in timestamps.items():
        if timestamp:
            day, time = timestamp.split(" ", 1)
            row |= {
                f"{prefix}_date": datetime.fromisoformat(day).date(),
                f"{prefix}_time": time,
            }
    return row | columns


def page(
    page_id: int,
    flight_number: str,
    sched_arr: str,
    status: str,
    day: str = "28 May 2025",
) -> dict:
    """Build a scraped page with one row. ``fetched_at`` increases with ``page_id``."""
    cells = ["", "", day, "", "", "", "", "", "", sched_arr, "", status]
    return {
        "page_id": page_id,
        "flight_number": flight_number,
        "fetched_at": utc(f"2025-06-01 00:{page_id:02d}"),
        "html": f"<table id=tbl-datatable><tbody><tr class=data-row><td>{'<td>'.join(cells)}</table>",
    }


def make_delay_file(file_id: int, fetched_at: str, *lines: str) -> dict:
    """Build a CSV file record whose lines contain year, month, carrier, airport, arr_del15 and arr_delay."""
    content = "\n".join(
        ["year,month,carrier,airport,arr_del15,arr_delay", *lines]
    ).encode()
    return {
        "file_id": file_id,
        "file_name": "delays.csv",
        "fetched_at": utc(fetched_at),
        "content": content,
    }


def make_delay_statistic(
    stat_id: int, month: int | None = 1, **columns: object
) -> dict:
    return {
        "id": stat_id,
        "year": 2025,
        "month": month,
        "carrier": "ZZ",
        "airport": "AAA",
        **columns,
    }


def route(route_id: int, origin: str | None, destination: str | None) -> dict:
    airports = {"departure_airport": origin, "arrival_airport": destination}
    return {"id": route_id, **airports, "distance": 0, "important": True}
