"""Transforms master-data records into rows of the five master tables.

Every builder returns one row per record: its arrival order, ``fetched_at``, the table's columns and the ``rule``
it violates (null if valid). Deduplication happens after validation, so an invalid record never displaces a valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from flightlake.operators.constraints import flag_violations
from flightlake.operators.staging import evaluate_once
from flightlake.schemas import AIRCRAFTS, AIRLINES, AIRPORTS, CITIES, COUNTRIES
from flightlake.sources.master_pages import ARRIVAL_ORDER, RECORD


def build_countries(records: DataFrame) -> DataFrame:
    return flag_violations(
        _rows(records, "code", "name"), COUNTRIES, filled=["code", "name"]
    )


def build_cities(records: DataFrame, countries: DataFrame) -> DataFrame:
    rows = _rows(
        records, "city_code", "name", country_code=RECORD["CountryCode"].as_code()
    )
    return flag_violations(rows, CITIES, {COUNTRIES: countries}, filled=CITIES.columns)


def build_airports(
    records: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    rows = _rows(
        records,
        "iata_code",
        "name",
        city_code=RECORD["CityCode"].as_code(),
        country_code=RECORD["CountryCode"].as_code(),
        latitude=RECORD["Position.Coordinate.Latitude"].as_number(),
        longitude=RECORD["Position.Coordinate.Longitude"].as_number(),
        timezone=RECORD["TimeZoneId"].as_code(),
        utc_offset=RECORD["UtcOffset"].as_code(),
        location_type=lit(None).cast("string"),
    )
    required_columns = ["iata_code", "name", "city_code", "country_code"]
    return flag_violations(
        rows, AIRPORTS, {CITIES: cities, COUNTRIES: countries}, filled=required_columns
    )


def build_airlines(records: DataFrame) -> DataFrame:
    rows = _rows(
        records,
        "airline_code",
        "airline_name",
        airline_code_icao=RECORD["AirlineID_ICAO"].as_code(),
    )
    return flag_violations(rows, AIRLINES, filled=["airline_code", "airline_name"])


def build_aircrafts(records: DataFrame) -> DataFrame:
    rows = _rows(
        records,
        "aircraft_code",
        "model",
        airline_equip_code=RECORD["AirlineEquipCode"].as_code(),
    )
    return flag_violations(rows, AIRCRAFTS, filled=["aircraft_code", "model"])


def _rows(
    records: DataFrame, code_column: str, name_column: str, **extra_columns: Column
) -> DataFrame:
    extracted = evaluate_once(records, **extra_columns) if extra_columns else records
    return extracted.select(
        *ARRIVAL_ORDER,
        "fetched_at",
        col("code").alias(code_column),
        col("name").alias(name_column),
        *extra_columns,
    )
