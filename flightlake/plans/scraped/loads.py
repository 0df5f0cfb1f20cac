"""Generate scrape requests, load scraped rows and merge overlapping scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    lower,
    upper,
)

from flightlake.functions.times import utc_date
from flightlake.operators.relational import filter_non_empty
from flightlake.operators.staging import temporary_stages
from flightlake.plans.flights.facts import build_flight_facts
from flightlake.plans.scraped.rows import (
    latest_scrapes,
    tracker_flight_number,
    with_flight_date,
)
from flightlake.plans.summaries import update_summary
from flightlake.schemas import (
    BOOLEAN,
    DATE,
    FLIGHTS,
    HISTORY_PAGES,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    PartitionSpec,
    TableSchema,
)
from flightlake.sources.history_pages import (
    CELL_INDEXES,
    extract_tables,
    explode_flight_rows,
    has_all_cells,
    materialize_scan,
    parse_flight_history,
)
from flightlake.sources.increments import append_new, filter_new_rows
from flightlake.sources.inputs import read_table, read_tables
from flightlake.sources.warehouse import Warehouse

TRACKER_URL = "https://tracker.example/flights/"

SCRAPED_FLIGHTS = TableSchema(
    "scraped_flights",
    {
        "page_id": LONG,
        "pos": INT,
        "flight_number": STRING,
        **dict.fromkeys(CELL_INDEXES, STRING),
        "fetched_at": TIMESTAMP,
    },
    key=("page_id", "pos"),
)
SCRAPED_PAGES = TableSchema(
    "scraped_pages",
    {"page_id": LONG, "has_table": BOOLEAN, "loaded_rows": INT, "skipped_rows": INT},
    key=("page_id",),
)
FLIGHT_OBSERVATIONS = SCRAPED_FLIGHTS.derive(
    "flight_sightings", PartitionSpec("flight_date"), flight_date=DATE
)
LATEST_SCRAPES = TableSchema(
    "latest_scraped_flights",
    {
        "flight_number": STRING,
        "flight_date": DATE,
        "page_id": LONG,
        **dict.fromkeys(
            ["from_airport", "to_airport", "aircraft", "std", "atd", "sta", "status"],
            STRING,
        ),
        "sightings": LONG,
        "first_seen": TIMESTAMP,
        "last_seen": TIMESTAMP,
    },
    key=("flight_number", "flight_date"),
    split=PartitionSpec("flight_date"),
)


def scrape_requests(
    flights: DataFrame, pages: DataFrame, base_url: str = TRACKER_URL
) -> DataFrame:
    """Return the tracker URL, last flight date and scrape statistics for each flight number in the feed."""
    flight_numbers = (
        filter_non_empty(build_flight_facts(flights), ["airline", "flight_number"])
        .groupBy(tracker_flight_number().alias("flight_number"))
        .agg(F.max("flight_date").alias("last_flight_date"))
    )
    scrape_stats = pages.groupBy(upper("flight_number").alias("flight_number")).agg(
        count_distinct("page_id").alias("pages"),
        F.max("fetched_at").alias("last_scraped_at"),
    )
    url = concat(lit(base_url), lower("flight_number"))
    return (
        flight_numbers.join(scrape_stats, "flight_number", "left")
        .fillna({"pages": 0})
        .select(
            "flight_number",
            url.alias("url"),
            "last_flight_date",
            "pages",
            "last_scraped_at",
        )
    )


@temporary_stages()
def store_scraped_flights(
    warehouse: Warehouse, pages: DataFrame, label: str = ""
) -> int:
    """Append the flight rows from pages that have not been loaded yet.

    Each page is then recorded in ``scraped_pages``, along with whether it contained the HTML table and how many
    rows were skipped for missing cells. Recorded pages are not parsed again.
    """
    loaded_pages = warehouse.table(SCRAPED_PAGES)
    html_tables = materialize_scan(extract_tables(filter_new_rows(loaded_pages, pages)))
    rows_written = append_new(
        warehouse.table(SCRAPED_FLIGHTS), explode_flight_rows(html_tables), label
    )
    complete_row_count = array_size(F.filter("rows", has_all_cells))
    page_stats = html_tables.select(
        "page_id",
        isnotnull("rows").alias("has_table"),
        complete_row_count.alias("loaded_rows"),
        (array_size("rows") - complete_row_count).alias("skipped_rows"),
    )
    loaded_pages.append(page_stats.fillna(0))
    return rows_written


def extract_dated_observations(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Return the scraped rows with a parseable date, and quarantine the rest."""
    observations = materialize_scan(with_flight_date(parse_flight_history(pages)))
    invalid_rows = observations.filter(isnull("flight_date")).withColumn(
        "rule", lit("unreadable:date_text")
    )
    warehouse.quarantine(
        FLIGHT_OBSERVATIONS.name,
        invalid_rows,
        FLIGHT_OBSERVATIONS.key,
        utc_date("fetched_at"),
    )
    return observations.filter(isnotnull("flight_date"))


def plan_scrape_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    base_url: str = TRACKER_URL,
) -> DataFrame:
    """Publish the URL to scrape and the last scrape time for every flight number in the feed."""
    requests = scrape_requests(
        *read_tables(spark, data_dir, FLIGHTS, HISTORY_PAGES), base_url
    )
    return Warehouse(spark, warehouse_dir).hand_over("scrape_requests", requests)


def load_scraped_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the scraped flight rows as raw strings, tagged with their flight number, and return them."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_scraped_flights(warehouse, read_table(spark, data_dir, HISTORY_PAGES))
    return warehouse.table(SCRAPED_FLIGHTS).read().drop("fetched_at")


def merge_scraped_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge overlapping, possibly out-of-order scrapes into a table of the latest row per flight and date."""
    warehouse = Warehouse(spark, warehouse_dir)
    latest_table = warehouse.table(LATEST_SCRAPES)
    with temporary_stages():
        observations = extract_dated_observations(
            warehouse, read_table(spark, data_dir, HISTORY_PAGES)
        )
        update_summary(
            warehouse.table(FLIGHT_OBSERVATIONS),
            observations,
            latest_table,
            latest_scrapes,
        )
    return latest_table.read()
