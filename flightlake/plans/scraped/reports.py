"""Reports on scraped flight histories and their reconciliation with the flights feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    max_by,
    pmod,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from flightlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    time_of_day_diff_minutes,
    parse_minute_of_day,
    local_seconds_to_utc,
    local_seconds_to_timestamp_ntz,
)
from flightlake.operators.relational import all_not_null, dedupe_last
from flightlake.operators.sliced_window import SlicedWindow
from flightlake.operators.staging import materialize
from flightlake.plans.flights.facts import (
    FLIGHT_KEY,
    LATE_MINUTES,
    get_airport_timezones,
    build_flight_facts,
)
from flightlake.plans.scraped.rows import (
    SCRAPED_FLIGHT_KEY,
    landing_minute_of_day,
    latest_scrapes,
    scrape_order,
    tracker_flight_number,
    with_flight_date,
    with_typed_columns,
)
from flightlake.schemas import (
    AIRPORTS,
    DATE,
    FLIGHTS,
    HISTORY_PAGES,
    LONG,
    STRING,
    TableSchema,
)
from flightlake.sources.history_pages import materialize_scan, parse_flight_history
from flightlake.sources.inputs import read_table
from flightlake.sources.warehouse import Warehouse

MATCH_TOLERANCE_MINUTES = 5

# Terminal states of a scraped flight.
FINAL_STATES = ("landed", "canceled", "diverted")

FLIGHT_OUTCOMES = TableSchema(
    "flight_outcomes",
    {
        "airline": STRING,
        "flight_number": STRING,
        "flight_date": DATE,
        "page_id": LONG,
        "scraped_state": STRING,
        "outcome": STRING,
    },
    key=tuple(FLIGHT_KEY),
)


def get_latest_feed_rows(flights: DataFrame) -> DataFrame:
    """Return the ``flight_id`` and arrival times of the latest feed row per tracker flight number and date.

    ``has_arrived`` is true if any of the flight's rows has an actual arrival time.
    """
    arrival_aggs = (
        max_by(col_name, "id").alias(col_name)
        for col_name in ("scheduled_arrival", "real_arrival")
    )
    return (
        build_flight_facts(flights)
        .groupBy(tracker_flight_number().alias("flight_number"), "flight_date")
        .agg(
            F.max("id").alias("flight_id"),
            *arrival_aggs,
            (count("real_arrival") > 0).alias("has_arrived"),
        )
    )


def reconcile_arrivals(scrapes: DataFrame, flights: DataFrame) -> DataFrame:
    """Compare each scraped landing time with the actual arrival time in the flight's latest feed row."""
    diff_minutes = time_of_day_diff_minutes(
        landing_minute_of_day(),
        floor(col("real_arrival") / SECONDS_PER_MINUTE),
        lowest=-12 * 60,
    )
    match_status = (
        when(isnull("flight_id"), "not_in_feed")
        .when(isnull("difference_minutes"), "no_arrival")
        .when(F.abs("difference_minutes") <= MATCH_TOLERANCE_MINUTES, "agree")
        .otherwise("differ")
    )
    return (
        scrapes.join(get_latest_feed_rows(flights), SCRAPED_FLIGHT_KEY, "left")
        .select(
            *SCRAPED_FLIGHT_KEY, "flight_id", diff_minutes.alias("difference_minutes")
        )
        .withColumn("verdict", match_status)
    )


def backfill_arrivals(observations: DataFrame, flights: DataFrame) -> DataFrame:
    """Derive actual arrivals from scraped landing times for flights that have none in any feed row.

    Uses the most recently scraped landing whose scheduled arrival matches the feed's, since only matching rows
    can be assumed to describe the same leg.
    """
    delay = col("arrival_delay")
    leg_key = [*SCRAPED_FLIGHT_KEY, "due"]
    landings = (
        with_typed_columns(observations)
        .filter(delay.isNotNull())
        .withColumn("due", parse_minute_of_day("sta") * SECONDS_PER_MINUTE)
    )
    missing_arrivals = get_latest_feed_rows(flights).filter(~col("has_arrived"))
    return (
        dedupe_last(
            landings.select(*leg_key, "fetched_at", "page_id", "pos", "arrival_delay"),
            leg_key,
            scrape_order(),
        )
        .join(
            missing_arrivals.withColumn(
                "due", pmod("scheduled_arrival", SECONDS_PER_DAY)
            ),
            leg_key,
        )
        .select(
            "flight_id",
            "page_id",
            local_seconds_to_timestamp_ntz(
                col("scheduled_arrival") + delay * SECONDS_PER_MINUTE
            ).alias("real_arrival"),
            "arrival_delay",
            (delay >= LATE_MINUTES).alias("is_late"),
        )
    )


def flight_outcomes(flights: DataFrame, observations: DataFrame) -> DataFrame:
    """Resolve each flight's outcome, preferring an actual arrival in the feed over the latest scraped final state.

    Missing actual times alone never imply a cancellation, because rows published before departure also lack them.
    """
    final_states = with_typed_columns(observations).filter(
        col("state").isin(*FINAL_STATES) & all_not_null(SCRAPED_FLIGHT_KEY)
    )
    final_states = final_states.select(
        *SCRAPED_FLIGHT_KEY,
        "fetched_at",
        "page_id",
        "pos",
        col("state").alias("scraped_state"),
    )
    latest_states = dedupe_last(
        final_states, SCRAPED_FLIGHT_KEY, scrape_order()
    ).withColumnRenamed("flight_number", "tracked_as")
    fallback_outcome = when(col("departures") > 0, "departed").otherwise("unknown")
    return (
        build_flight_facts(flights)
        .filter(all_not_null(FLIGHT_KEY))
        .groupBy(FLIGHT_KEY)
        .agg(
            count("real_departure").alias("departures"),
            count("real_arrival").alias("arrivals"),
        )
        .withColumn("tracked_as", tracker_flight_number())
        .join(latest_states, ["tracked_as", "flight_date"], "left")
        .withColumn(
            "outcome",
            coalesce(
                when(col("arrivals") > 0, "landed"), "scraped_state", fallback_outcome
            ),
        )
        .select(FLIGHT_OUTCOMES.columns)
    )


def build_aircraft_legs(scrapes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the scraped flights that have a registration and a scheduled ``departure`` (in epoch seconds)."""
    local_departure = (
        unix_date("flight_date").cast("bigint") * SECONDS_PER_DAY
        + parse_minute_of_day("std") * SECONDS_PER_MINUTE
    )
    return (
        with_typed_columns(scrapes)
        .join(get_airport_timezones(airports), col("from_airport") == col("airport"))
        .select(
            "registration",
            unix_seconds(local_seconds_to_utc(local_departure, "zone")).alias(
                "departure"
            ),
            *SCRAPED_FLIGHT_KEY,
            "from_airport",
            "to_airport",
            "departure_delay",
            "arrival_delay",
        )
        .filter(all_not_null(["registration", "departure"]))
    )


def find_delay_chains(legs: DataFrame) -> DataFrame:
    """Find consecutive legs of an aircraft where each departs late from the airport the previous leg reached late."""
    aircraft_window = SlicedWindow(
        ["registration"],
        ["departure", *SCRAPED_FLIGHT_KEY],
        floor(col("departure") / SECONDS_PER_HOUR),
    )
    is_knock_on_delay = (
        (col("departure") - col("previous.departure") <= SECONDS_PER_DAY)
        & (col("from_airport") == col("previous.to_airport"))
        & (col("previous.arrival_delay") >= LATE_MINUTES)
        & (col("departure_delay") >= LATE_MINUTES)
    )
    flagged_legs = aircraft_window.lag(
        legs, "previous", "to_airport", "arrival_delay"
    ).select(
        "registration",
        *aircraft_window.order,
        when(is_knock_on_delay, col("departure_delay")).alias("knock_on"),
    )
    return (
        aircraft_window.label_runs(
            materialize(flagged_legs), "first_leg", isnull("knock_on")
        )
        .filter(isnotnull("knock_on"))
        .groupBy(
            col("first_leg.flight_number").alias("first_flight"),
            col("first_leg.flight_date").alias("first_date"),
            "registration",
        )
        .agg(
            max_by("flight_number", struct(*aircraft_window.order)).alias(
                "last_flight"
            ),
            (count("*") + 1).cast("int").alias("legs"),
            F.sum("knock_on").alias("knock_on_minutes"),
        )
    )


def type_scraped_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw scraped rows into typed columns: date, aircraft, state, and flight time and delays in minutes."""
    return with_typed_columns(_load_observations(spark, data_dir)).select(
        "page_id",
        "pos",
        "flight_date",
        "aircraft_code",
        "registration",
        "state",
        "flight_minutes",
        "departure_delay",
        "arrival_delay",
    )


def reconcile_scraped_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile scraped flights with the feed, flagging missing flights and mismatched landing times."""
    return reconcile_arrivals(
        latest_scrapes(_load_observations(spark, data_dir)),
        read_table(spark, data_dir, FLIGHTS),
    )


def recover_missing_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill arrival times and delay labels from scraped landings for flights with no arrival in the feed."""
    return backfill_arrivals(
        _load_observations(spark, data_dir), read_table(spark, data_dir, FLIGHTS)
    )


def resolve_flight_outcomes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each flight's outcome (landed, cancelled, diverted or unresolved), falling back to scraped data."""
    table = Warehouse(spark, warehouse_dir).table(FLIGHT_OUTCOMES)
    table.replace(
        flight_outcomes(
            read_table(spark, data_dir, FLIGHTS), _load_observations(spark, data_dir)
        )
    )
    return table.read()


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how an arrival delay propagates through subsequent legs of the same aircraft."""
    legs = build_aircraft_legs(
        latest_scrapes(_load_observations(spark, data_dir)),
        read_table(spark, data_dir, AIRPORTS),
    )
    return find_delay_chains(materialize(legs))


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_scan(
        with_flight_date(
            parse_flight_history(read_table(spark, data_dir, HISTORY_PAGES))
        )
    )
