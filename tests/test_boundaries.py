"""Hand-computed boundary and tie cases for the reports and data quality checks."""

from datetime import date
from pathlib import Path

import pytest

from flightlake.plans.quality.weather_checks import validate_weather_documents
from tests.support.comparing import as_tuples
from tests.support.job_results import JOBS
from tests.support.tables import (
    document,
    make_flight,
    route,
    write_inputs,
)

DAY = "2025-05-28"
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
# Length of one degree of longitude at the equator.
KM_PER_DEGREE = 111.19492664455873


def airport(code, longitude, **columns):
    return {
        "iata_code": code,
        "latitude": 0.0,
        "longitude": longitude,
        "timezone": "UTC",
        **columns,
    }


def make_same_day_flight(
    flight_id,
    sched_dep="10:00:00",
    sched_arr="12:00:00",
    route_id=1,
    day=DAY,
    number=None,
    **columns,
):
    """Build a flight whose scheduled and actual (``left``, ``landed``) times all fall on the same day."""
    actual_times = {
        name: f"{day} {columns.pop(name)}"
        for name in ("left", "landed")
        if name in columns
    }
    columns["marketing_carrier_flight_number"] = number or str(flight_id)
    return make_flight(
        flight_id,
        f"{day} {sched_dep}",
        f"{day} {sched_arr}",
        route_id=route_id,
        **actual_times,
        **columns,
    )


def weather(doc_id, start, end=None, airport_code="AAA", **readings):
    return document(
        doc_id, airport_code, f"{DAY} {start}", end and f"{DAY} {end}", **readings
    )


def make_name_fields(name):
    return {"Names": {"Name": name}}


# Unless a test overrides them, AAA, BBB and CCC are one degree apart, with routes AAA-BBB and BBB-CCC.
BASE_TABLES = {
    "countries": [{"code": "X", "name": "Xland"}],
    "cities": [{"city_code": "XC", "country_code": "X"}],
    "airports": [
        airport("AAA", 0.0, country_code="X"),
        airport("BBB", 1.0),
        airport("CCC", 2.0),
    ],
    "airlines": [{"airline_code": "ZZ"}],
    "routes": [route(1, "AAA", "BBB"), route(2, "BBB", "CCC")],
}
DELAY_THRESHOLD_FLIGHTS = [
    make_same_day_flight(1, landed="12:14:59"),
    make_same_day_flight(2, landed="12:15:00"),
    make_same_day_flight(3),
]
NAMES_WITH_ENGLISH = [
    {"@LanguageCode": "de", "$": "D"},
    {"@LanguageCode": "EN", "$": "E"},
]


def test_valid_and_invalid_documents_are_written_to_separate_partitions(
    spark, data_dir, warehouse
):
    readings = {
        "temperature": 0.0,
        "wind_speed": 0.0,
        "visibility": 0,
        "conditions": [],
    }
    invalid_readings = readings | {"temperature": float("nan"), "conditions": [None]}
    write_inputs(
        data_dir,
        weather_docs=[
            weather(1, "10:00", "09:00", **readings),
            weather(2, "10:00", **invalid_readings),
        ],
    )
    assert as_tuples(validate_weather_documents(spark, data_dir, warehouse.root)) == [
        (2, "valid_until", "missing"),
        (2, "weather.conditions", "wrong_type"),
        (2, "weather.temperature", "missing"),
    ]
    valid_path = Path(
        warehouse.folder("validated_weather").latest().path, "verdict=valid"
    )
    assert as_tuples(spark.read.parquet(str(valid_path)), "doc_id") == [(1,)]


def test_audit_counts_and_lists_key_violations(spark, data_dir, warehouse):
    countries = [{"code": code} for code in ("X", "X", "X", "", None)]
    cities = [
        {"city_code": str(n), "country_code": code}
        for n, code in enumerate(["X", "x", "x", "", None])
    ]
    write_inputs(data_dir, countries=countries, cities=cities)
    report_df = JOBS["audit_warehouse_keys"](spark, data_dir, warehouse.root)
    assert as_tuples(report_df.filter("violations > 0")) == [
        ("cities", "foreign", "country_code", 5, 1, 3, 2),
        ("countries", "primary", "code", 5, 1, 2, 3),
    ]
    violations_df = spark.read.parquet(warehouse.folder("key_violations").latest().path)
    assert (
        as_tuples(violations_df, "table_name")
        == [("cities",)] * 2 + [("countries",)] * 4
    )
