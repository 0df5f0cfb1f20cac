"""Parse schedule API responses, which list the flights offered between two airports on a date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    to_json,
    when,
)

from flightlake.functions.json_values import VariantPath
from flightlake.operators.staging import evaluate_once
from flightlake.sources.responses import (
    DOCUMENT,
    filter_successful,
    parse_failure_reason,
    with_document,
)

# Default operating-days mask (Monday first) for entries that do not specify one.
EVERY_DAY = "1111111"


def parse_schedules(responses: DataFrame) -> DataFrame:
    """Return one row per schedule entry and one per unparseable body; ``rule`` is null for valid entries.

    The airports and ``flight_date`` come from the request. Rejected rows keep their JSON in ``rejected_text``.
    Responses are not deduplicated here, because most callers remove duplicates when they aggregate.
    """
    schedule = DOCUMENT["ScheduleResource.Schedule"]
    entry = VariantPath("entry")
    entries = when(schedule.is_object(), array(schedule.cast("variant"))).otherwise(
        schedule.as_array()
    )
    exploded = evaluate_once(
        with_document(filter_successful(responses, "schedules")),
        fault=parse_failure_reason(),
    ).select(
        "response_id",
        "fetched_at",
        "flight_date",
        col("origin").alias("departure_airport"),
        col("destination").alias("arrival_airport"),
        "fault",
        when(isnotnull("fault"), col("body")).alias("body"),
        posexplode_outer(entries).alias("pos", "entry"),
    )
    parsed = evaluate_once(
        exploded.filter(isnotnull("fault") | isnotnull("pos")),
        flight_number=entry["Flight.MarketingCarrier.FlightNumber"].as_code(),
        airline_code=entry["Flight.MarketingCarrier.AirlineID"].as_code(),
    )
    failed_rule = (
        when(isnotnull("fault"), concat("fault", lit(":body")))
        .when(~entry["Flight"].is_object(), "not_a_single_flight")
        .when(isnull("flight_number"), "missing:flight_number")
        .when(isnull("airline_code"), "missing:airline_code")
    )
    operating_days = entry.default_if_absent("OperatingDays.DaysOfOperation", EVERY_DAY)
    return (
        parsed.withColumns({"operating_days": operating_days, "rule": failed_rule})
        .withColumn(
            "rejected_text", when(isnotnull("rule"), coalesce(to_json("entry"), "body"))
        )
        .drop("fault", "body", "entry")
    )
