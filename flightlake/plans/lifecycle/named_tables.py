"""Ad hoc SQL queries over the nine relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.plans.lifecycle.setup import RELATIONAL_TABLES, ensure_tables
from flightlake.session import create_isolated_session
from flightlake.sources.catalog import register_views
from flightlake.sources.warehouse import Warehouse

# One row per airport with its location, inbound traffic and reported delays. Flights are pre-aggregated by route,
# airline and aircraft type to avoid the skew of shuffling all of a hub's flights to one task.
AIRPORT_OVERVIEW_SQL = """
WITH inbound AS (
    SELECT arrival_airport AS iata_code, count(*) AS inbound_routes FROM routes GROUP BY arrival_airport
), services AS (
    SELECT route_id, marketing_carrier_airline_id AS airline_code, equipment_aircraft_code AS aircraft_code,
           count(*) AS flights
    FROM flight_history
    GROUP BY ALL
), traffic AS (
    SELECT arrival_airport AS iata_code, sum(flights) AS arrivals,
           count(DISTINCT airline_name) AS airline_names, count(DISTINCT model) AS aircraft_models
    FROM services
    JOIN routes ON routes.id = route_id
    LEFT JOIN airlines USING (airline_code)
    LEFT JOIN aircrafts USING (aircraft_code)
    GROUP BY arrival_airport
), reports AS (
    SELECT airport AS iata_code, sum(delay_minutes) AS delay_minutes, count_if(is_delayed) AS delayed_reports
    FROM historical_flights JOIN delay_stats ON delay_stats.id = bts_flight_history_id
    GROUP BY airport
)
SELECT iata_code, airports.name, cities.name AS city_name, countries.name AS country_name,
       coalesce(inbound_routes, 0) AS inbound_routes, coalesce(arrivals, 0) AS arrivals,
       coalesce(airline_names, 0) AS airline_names, coalesce(aircraft_models, 0) AS aircraft_models,
       delay_minutes, coalesce(delayed_reports, 0) AS delayed_reports
FROM airports
LEFT JOIN cities ON cities.city_code = airports.city_code
LEFT JOIN countries ON countries.code = airports.country_code
LEFT JOIN inbound USING (iata_code)
LEFT JOIN traffic USING (iata_code)
LEFT JOIN reports USING (iata_code)
"""


def query_warehouse_by_name(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sql: str | None = None,
) -> DataFrame:
    """Run ``sql``, by default the airport overview, against the nine relational tables registered as views.

    Missing tables are created first. The warehouse's ``tables.sql`` can then register the same names in any Spark SQL
    session, where they always reflect the current data. Views in the calling session are not modified.
    """
    warehouse = Warehouse(create_isolated_session(spark), warehouse_dir)
    ensure_tables(warehouse, data_dir)
    register_views(warehouse, RELATIONAL_TABLES)
    return warehouse.spark.sql(sql or AIRPORT_OVERVIEW_SQL)
