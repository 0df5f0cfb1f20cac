"""Schemas of the core tables: columns, keys, maximum lengths and defaults.

Parquet enforces none of these constraints, so load jobs and data quality checks read them from here. Tables
maintained by a single job are declared next to that job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal


@dataclass(frozen=True)
class Field:
    """A column's Spark type and constraints."""

    type: str
    length: int | None = None
    required: bool = False
    default: int | bool | None = None
    parent: TableSchema | None = None
    time_of_day: bool = False


@dataclass(frozen=True)
class PartitionSpec:
    """Daily or monthly partitioning of a table by a date expression, or by a timestamp column in UTC."""

    date: str
    period: Literal["day", "month"] = "day"


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table's ordered columns, its primary key and, if that is a surrogate key, its natural key."""

    name: str
    fields: Mapping[str, Field]
    key: tuple[str, ...]
    natural_key: tuple[str, ...] = ()
    split: PartitionSpec | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {field.type}" for name, field in self.fields.items()
        )

    @property
    def serial(self) -> str | None:
        """The name of the primary key column if the key is a single bigint, otherwise ``None``."""
        return (
            self.key[0]
            if [self.fields[name].type for name in self.key] == ["bigint"]
            else None
        )

    @property
    def id_columns(self) -> list[str]:
        """The bigint ID columns. Each write records their min/max values to enable data skipping on lookups."""
        bigint_columns = (
            name for name, field in self.fields.items() if field.type == "bigint"
        )
        return [name for name in bigint_columns if name.rpartition("_")[2] == "id"]

    @property
    def parents(self) -> dict[str, TableSchema]:
        """A mapping from each foreign key column to the table it references."""
        return {
            name: field.parent for name, field in self.fields.items() if field.parent
        }

    def derive(
        self, name: str, split: PartitionSpec | None = None, **extra_fields: Field
    ) -> TableSchema:
        """Return a copy of this schema with a new name, the partition spec ``split`` and additional columns."""
        return replace(
            self, name=name, fields={**self.fields, **extra_fields}, split=split
        )


def text(length: int, parent: TableSchema | None = None) -> Field:
    """Return a string field of at most ``length`` code points."""
    return Field("string", length=length, parent=parent)


BOOLEAN = Field("boolean")
DATE = Field("date")
DOUBLE = Field("double")
INT = Field("int")
INTERVAL = Field("interval day to second")
LONG = Field("bigint")
STRING = Field("string")
STRINGS = Field("array<string>")
TIME = Field("string", time_of_day=True)
TIMESTAMP = Field("timestamp")
TIMESTAMP_NTZ = Field("timestamp_ntz")

# Delay causes reported in the monthly statistics; "nas" is the National Airspace System.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")

WEATHER_READINGS = {
    "temperature": DOUBLE,
    "wind_speed": DOUBLE,
    "visibility": INT,
    "conditions": STRINGS,
}

COUNTRIES = TableSchema(
    "countries", {"code": text(10), "name": text(100)}, key=("code",)
)

CITIES = TableSchema(
    "cities",
    {"city_code": text(10), "name": text(100), "country_code": text(10, COUNTRIES)},
    key=("city_code",),
)

AIRPORTS = TableSchema(
    "airports",
    {
        "iata_code": text(10),
        "name": text(255),
        "city_code": text(10, CITIES),
        "country_code": text(10, COUNTRIES),
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        "timezone": text(100),
        "utc_offset": text(10),
        "location_type": text(80),
    },
    key=("iata_code",),
)

AIRLINES = TableSchema(
    "airlines",
    {
        "airline_code": text(10),
        "airline_name": text(255),
        "airline_code_icao": text(10),
    },
    key=("airline_code",),
)

AIRCRAFTS = TableSchema(
    "aircrafts",
    {"aircraft_code": text(10), "airline_equip_code": text(10), "model": text(100)},
    key=("aircraft_code",),
)

ROUTES = TableSchema(
    "routes",
    {
        "id": LONG,
        "departure_airport": text(10, AIRPORTS),
        "arrival_airport": text(10, AIRPORTS),
        "distance": Field("int", required=True, default=0),
        "important": Field("boolean", required=True, default=False),
    },
    key=("id",),
    natural_key=("departure_airport", "arrival_airport"),
)

# Statistics are revised monthly, so they are partitioned by month. Rows with an invalid year or month share a partition.
STATISTICS_YEARS = range(1980, 2100)
STATISTICS_MONTH_PARTITION = PartitionSpec(
    f"CASE WHEN year BETWEEN {STATISTICS_YEARS[0]} AND {STATISTICS_YEARS[-1]} AND month BETWEEN 1 AND 12 "
    "THEN make_date(year, month, 1) END",
    "month",
)

DELAY_STATS = TableSchema(
    "delay_stats",
    {
        "id": LONG,
        "year": INT,
        "month": INT,
        "carrier": text(10),
        "carrier_name": text(100),
        "airport": text(10),
        "airport_name": text(100),
        "arr_flights": INT,
        "arr_del15": INT,
        **{f"{cause}_ct": INT for cause in DELAY_CAUSES},
        "arr_cancelled": INT,
        "arr_diverted": INT,
        "arr_delay": INT,
        **{f"{cause}_delay": INT for cause in DELAY_CAUSES},
    },
    key=("id",),
    natural_key=("year", "month", "carrier", "airport"),
    split=STATISTICS_MONTH_PARTITION,
)

HISTORICAL_FLIGHTS = TableSchema(
    "historical_flights",
    {
        "id": LONG,
        "source": Field("string", length=20, required=True),
        "delay_minutes": INT,
        "is_delayed": BOOLEAN,
        "bts_flight_history_id": Field("bigint", parent=DELAY_STATS),
    },
    key=("id",),
    natural_key=("bts_flight_history_id",),
)

FLIGHTS = TableSchema(
    "flights",
    {
        "id": LONG,
        "total_journey_duration": text(15),
        "route_id": Field("bigint", parent=ROUTES),
        "route_sens": text(5),
        "departure_schedule_date": DATE,
        "departure_schedule_time": TIME,
        "departure_terminal": text(10),
        "arrival_schedule_date": DATE,
        "arrival_schedule_time": TIME,
        "arrival_terminal": text(10),
        "marketing_carrier_airline_id": text(10, AIRLINES),
        "marketing_carrier_flight_number": text(10),
        "equipment_aircraft_code": text(10, AIRCRAFTS),
        "real_departure_schedule_date": DATE,
        "real_departure_schedule_time": TIME,
        "real_arrival_schedule_date": DATE,
        "real_arrival_schedule_time": TIME,
    },
    key=("id",),
    natural_key=(
        "marketing_carrier_airline_id",
        "marketing_carrier_flight_number",
        "departure_schedule_date",
    ),
)

FLIGHT_HISTORY = FLIGHTS.derive(
    "flight_history",
    PartitionSpec("departure_schedule_date"),
    delay_on_departure=INTERVAL,
    delay_on_arrival=INTERVAL,
)

WEATHER_DOCS = TableSchema(
    "weather_docs",
    {
        "doc_id": LONG,
        "airport": STRING,
        "timestamp": TIMESTAMP,
        "valid_until": TIMESTAMP,
        "weather": Field(
            "struct<temperature:double,wind_speed:double,visibility:int,conditions:array<string>>"
        ),
    },
    key=("doc_id",),
    split=PartitionSpec("timestamp"),
)

DELAY_FILES = TableSchema(
    "delay_files",
    {
        "file_id": LONG,
        "file_name": STRING,
        "fetched_at": TIMESTAMP,
        "content": Field("binary"),
    },
    key=("file_id",),
)

# Collectors may deliver rows of the next two tables more than once; rows with the same key are duplicates.
RESPONSES = TableSchema(
    "responses",
    {
        "response_id": LONG,
        "run_id": LONG,
        "endpoint": STRING,
        "seq": LONG,
        "url": STRING,
        "status": INT,
        "fetched_at": TIMESTAMP,
        "airport": STRING,
        "origin": STRING,
        "destination": STRING,
        "flight_date": DATE,
        "body": STRING,
    },
    key=("response_id",),
)

HISTORY_PAGES = TableSchema(
    "history_pages",
    {
        "page_id": LONG,
        "flight_number": STRING,
        "url": STRING,
        "fetched_at": TIMESTAMP,
        "html": STRING,
    },
    key=("page_id",),
)
