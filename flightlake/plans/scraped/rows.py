"""Parse and deduplicate scraped flight rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lower,
    regexp_extract,
    substring_index,
    try_to_date,
    upper,
    when,
)

from flightlake.functions.numbers import extract_number
from flightlake.functions.text import empty_to_null, strip_text
from flightlake.functions.times import time_of_day_diff_minutes, parse_minute_of_day
from flightlake.operators.relational import dedupe_last

SCRAPED_FLIGHT_KEY = ["flight_number", "flight_date"]

# Recognized flight states, matched against the first word of the status.
STATES = ("landed", "estimated", "scheduled", "canceled", "diverted")

# Scraped times have no date of their own, so delays are assumed to range from 4 hours early to 20 hours late.
EARLIEST_DELAY_MINUTES = -240


def tracker_flight_number() -> Column:
    """Concatenate a feed row's ``airline`` and ``flight_number`` in the tracker's format."""
    return upper(concat("airline", "flight_number"))


def landing_minute_of_day() -> Column:
    """Parse a ``Landed HH:mm`` status into minutes after midnight; null for any other status."""
    return parse_minute_of_day(regexp_extract("status", r"(?s)^Landed (.*)", 1))


def with_flight_date(df: DataFrame) -> DataFrame:
    """Add ``flight_date``, parsed from a ``date_text`` like ``08 May 2025``; null for any other format."""
    is_well_formed = col("date_text").rlike(r"^[0-9]{2} [A-Za-z]{3} (?!0000)[0-9]{4}\z")
    return df.withColumn(
        "flight_date", when(is_well_formed, try_to_date("date_text", "dd MMM yyyy"))
    )


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Add the aircraft type, registration and state, plus the flight time and both delays in minutes."""
    first_word = lower(regexp_extract("status", r"(?U)^\S*", 0))
    hours, minutes = (
        extract_number("flight_time", r"^(\d{1,9}):([0-5]\d)\z", group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "aircraft_code": empty_to_null(
                strip_text(substring_index("aircraft", "(", 1))
            ),
            "registration": empty_to_null(
                regexp_extract("aircraft", r"\(([^)]*)\)", 1)
            ),
            "state": when(first_word.isin(*STATES), first_word).otherwise("unknown"),
            "flight_minutes": (hours * 60 + minutes).try_cast("int"),
            "departure_delay": time_of_day_diff_minutes(
                parse_minute_of_day("atd"),
                parse_minute_of_day("std"),
                EARLIEST_DELAY_MINUTES,
            ),
            "arrival_delay": time_of_day_diff_minutes(
                landing_minute_of_day(),
                parse_minute_of_day("sta"),
                EARLIEST_DELAY_MINUTES,
            ),
        }
    )


def scrape_order() -> list[Column]:
    """Return the sort order for deduplication, in which the topmost row of the latest page sorts last."""
    return [col("fetched_at"), col("page_id"), -col("pos")]


def latest_scrapes(sightings: DataFrame) -> DataFrame:
    """Return the latest scraped row per flight and date, with its observation count and first and last seen times."""
    return dedupe_last(
        sightings.filter(isnotnull("flight_date")),
        SCRAPED_FLIGHT_KEY,
        scrape_order(),
        sightings=count("*"),
        first_seen=F.min("fetched_at"),
        last_seen=F.max("fetched_at"),
    )
