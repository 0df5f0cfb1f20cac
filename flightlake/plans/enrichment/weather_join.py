"""Enriches flights with weather using as-of joins.

The *effective* document at a timestamp is the airport's latest one as of that timestamp, provided that it has not
expired. There is no fallback to older documents, and future weather is never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from flightlake.functions.geo import position
from flightlake.operators.relational import dedupe_first
from flightlake.operators.skew import balanced_join, salted_join
from flightlake.operators.spatial import find_neighbours_within
from flightlake.operators.staging import materialize, temporary_stages
from flightlake.operators.temporal import latest_as_of
from flightlake.plans.flights.facts import build_flight_facts, with_utc_timestamps
from flightlake.plans.sizing import with_sized_session
from flightlake.schemas import (
    AIRPORTS,
    FLIGHTS,
    LONG,
    ROUTES,
    STRING,
    TIMESTAMP,
    WEATHER_DOCS,
    WEATHER_READINGS,
    TableSchema,
)
from flightlake.sources.inputs import read_tables
from flightlake.sources.warehouse import Warehouse

WEATHER_JOIN_TABLES = (FLIGHTS, ROUTES, AIRPORTS, WEATHER_DOCS)

ENRICHED_FLIGHTS = TableSchema(
    "enriched_flights",
    {
        "id": LONG,
        "origin": STRING,
        "departure_utc": TIMESTAMP,
        "doc_id": LONG,
        **WEATHER_READINGS,
    },
    key=("id",),
)
ARRIVAL_WEATHER = TableSchema(
    "arrival_weather",
    {
        "id": LONG,
        "destination": STRING,
        "scheduled_arrival_utc": TIMESTAMP,
        "doc_id": LONG,
        **WEATHER_READINGS,
    },
    key=("id",),
)


def departures(flights: DataFrame, routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Return flight facts with the route's airports and the scheduled departure timestamp as ``departure_utc``."""
    utc_facts = with_utc_timestamps(
        build_flight_facts(flights), routes, airports, "scheduled_departure"
    )
    return utc_facts.withColumnRenamed("scheduled_departure_utc", "departure_utc")


def get_weather_as_of(
    df: DataFrame, weather_docs: DataFrame, airport_col: str, time: str
) -> DataFrame:
    """Return the effective document's ``doc_id`` and readings for each distinct ``airport_col`` and ``time``."""
    events = weather_docs.select(WEATHER_DOCS.columns).withColumnRenamed(
        "airport", airport_col
    )
    return (
        latest_as_of(df, events, airport_col, time, ["timestamp", "doc_id"], "document")
        .withColumn(
            "document", when(col(time) < col("document.valid_until"), col("document"))
        )
        .select(airport_col, time, "matches", "document.doc_id", "document.weather.*")
    )


def enrich_with_weather(
    flights: DataFrame,
    weather_docs: DataFrame,
    airport_col: str = "origin",
    time: str = "departure_utc",
) -> DataFrame:
    """Add the ``doc_id`` and readings of the document effective at each flight's ``airport_col`` and ``time``."""
    return salted_join(
        flights,
        get_weather_as_of(flights, weather_docs, airport_col, time),
        [airport_col, time],
        "left",
    )


def impute_nearby_weather(
    flights: DataFrame, airports: DataFrame, weather_docs: DataFrame, radius_km: float
) -> DataFrame:
    """Impute each flight's weather from the nearest other airport within ``radius_km`` that has an effective document.

    The search runs once per distinct origin and departure time, however many flights share them.
    """
    join_keys = ["origin", "departure_utc"]
    points = airports.select("iata_code", position("latitude", "longitude")).toDF(
        "code", "position"
    )
    reporting_airports = weather_docs.select(
        col("airport").alias("neighbour")
    ).distinct()
    neighbours = find_neighbours_within(points, radius_km).join(
        reporting_airports, "neighbour", "left_semi"
    )
    neighbours = materialize(
        neighbours.withColumnsRenamed(
            {"code": "origin", "neighbour": "weather_airport"}
        )
    )
    key_counts = materialize(
        flights.groupBy(join_keys).agg(count("*").alias("matches"))
    )
    candidates = balanced_join(key_counts, neighbours, ["origin"])
    weather = get_weather_as_of(
        candidates, weather_docs, "weather_airport", "departure_utc"
    )
    matched = candidates.join(
        weather.filter(isnotnull("doc_id")), ["weather_airport", "departure_utc"]
    )
    weather_cols = [
        "weather_airport",
        "distance_km",
        "doc_id",
        "temperature",
        "visibility",
    ]
    nearest = dedupe_first(
        matched.select(*join_keys, *weather_cols),
        join_keys,
        ["distance_km", "weather_airport"],
    )
    return salted_join(
        flights, key_counts.join(nearest, join_keys, "left"), join_keys, "left"
    ).select("id", *weather_cols)


def flights_with_weather(
    flights: DataFrame, routes: DataFrame, airports: DataFrame, weather_docs: DataFrame
) -> DataFrame:
    """Return flight facts with the weather at scheduled departure, given the tables in :data:`WEATHER_JOIN_TABLES`."""
    return enrich_with_weather(departures(flights, routes, airports), weather_docs)


@with_sized_session(*WEATHER_JOIN_TABLES)
def enrich_flights_with_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every flight with the weather at its origin as of its scheduled departure."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(ENRICHED_FLIGHTS)
    with temporary_stages():
        enriched = flights_with_weather(
            *warehouse.current_tables(data_dir, *WEATHER_JOIN_TABLES)
        )
        table.replace(enriched.select(ENRICHED_FLIGHTS.columns))
    return table.read()


@with_sized_session(*WEATHER_JOIN_TABLES)
def enrich_flights_with_arrival_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every flight with the weather at its destination as of its scheduled arrival.

    This helps explain holding and diversions. It is unknown at departure, so using it as a feature would leak data.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    flights, routes, airports, weather_docs = warehouse.current_tables(
        data_dir, *WEATHER_JOIN_TABLES
    )
    arrivals = with_utc_timestamps(
        build_flight_facts(flights), routes, airports, "scheduled_arrival"
    )
    table = warehouse.table(ARRIVAL_WEATHER)
    with temporary_stages():
        enriched = enrich_with_weather(
            arrivals, weather_docs, "destination", "scheduled_arrival_utc"
        )
        table.replace(enriched.select(ARRIVAL_WEATHER.columns))
    return table.read()


@with_sized_session(*WEATHER_JOIN_TABLES)
def enrich_with_nearby_weather(
    spark: SparkSession, data_dir: str, radius_km: float = 150.0
) -> DataFrame:
    """Impute missing departure weather from the nearest airport that has weather data."""
    flights, routes, airports, weather_docs = read_tables(
        spark, data_dir, *WEATHER_JOIN_TABLES
    )
    enriched = flights_with_weather(flights, routes, airports, weather_docs)
    unmatched = enriched.filter(isnotnull("departure_utc") & isnull("doc_id"))
    unmatched = materialize(unmatched.select("id", "origin", "departure_utc"))
    return impute_nearby_weather(unmatched, airports, weather_docs, radius_km)
