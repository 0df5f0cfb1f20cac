"""Airport jobs that follow the initial load: rejected records, upserts and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from flightlake.functions.text import is_filled
from flightlake.operators.relational import (
    dedupe_first,
    dedupe_last,
    split_by_known_keys,
)
from flightlake.operators.staging import materialize, temporary_stages
from flightlake.plans.master_data.dimensions import build_airports
from flightlake.plans.master_data.page_store import PageStore
from flightlake.schemas import (
    AIRPORTS,
    CITIES,
    COUNTRIES,
    INT,
    LONG,
    RESPONSES,
    STRING,
    TIMESTAMP,
    TableSchema,
)
from flightlake.sources.inputs import read_table, read_tables
from flightlake.sources.master_pages import (
    AIRPORT_PAGES,
    ARRIVAL_ORDER,
    RECORD,
    explode_page_records,
)
from flightlake.sources.warehouse import Warehouse

TRACKED_COLUMNS = [
    "name",
    "city_code",
    "country_code",
    "latitude",
    "longitude",
    "timezone",
]
# The UTC offset is also updated, but it derives from the time zone, so a change does not create a history version.
REFRESHED_COLUMNS = [*TRACKED_COLUMNS, "utc_offset"]
_SNAPSHOT_ORDER = ("fetched_at", "run_id")

AIRPORT_HISTORY = TableSchema(
    "airport_history",
    {
        "iata_code": STRING,
        "version": INT,
        **{name: AIRPORTS.fields[name] for name in TRACKED_COLUMNS},
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
        "sightings": LONG,
    },
    key=("iata_code", "version"),
)


def build_airport_snapshots(
    records: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the first valid record of each airport in each run."""
    candidates = build_airports(records, cities, countries)
    return dedupe_first(
        candidates.filter(isnull("rule")), ["run_id", "iata_code"], ARRIVAL_ORDER
    )


def merge_airports(existing: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge each airport's latest snapshot into the existing rows, recording the outcome in ``action``."""
    attributes = struct(*REFRESHED_COLUMNS)
    latest = dedupe_last(snapshots, ["iata_code"], _SNAPSHOT_ORDER).select(
        "iata_code", attributes.alias("new")
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select("iata_code", "location_type", attributes.alias("old"))
        .join(latest, "iata_code", "full")
        .withColumn("merged", coalesce("new", "old"))
        .select("iata_code", "merged.*", "location_type", action.alias("action"))
    )


def build_airport_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive identical snapshots into numbered SCD Type 2 versions with validity intervals."""
    # Each window partition has at most one row per collector run, however often the pages repeat an airport.
    snapshot_window = Window.partitionBy("iata_code").orderBy(*_SNAPSHOT_ORDER)
    attributes = struct(*TRACKED_COLUMNS)
    return (
        snapshots.withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(snapshot_window))
        )
        .withColumn("version", count_if("changed").over(snapshot_window).cast("int"))
        .groupBy("iata_code", "version", *TRACKED_COLUMNS)
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("sightings"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy("iata_code").orderBy("version")),
        )
    )


def airports_with_unknown_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airport records, across all runs, whose city code is missing or not in the cities table."""
    responses, cities = read_tables(spark, data_dir, RESPONSES, CITIES)
    records = explode_page_records(responses, [AIRPORT_PAGES]).select(
        "response_id",
        "pos",
        "run_id",
        col("code").alias("iata_code"),
        RECORD["CityCode"].as_code().alias("city_code"),
    )
    _, unmatched = split_by_known_keys(records, cities, "city_code")
    reason = when(is_filled("city_code"), "unknown_city").otherwise("no_city")
    return unmatched.select(*records.columns, reason.alias("reason"))


def upsert_airports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically upsert the latest API values into the airports table, without deleting any rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    merged = materialize(
        merge_airports(
            warehouse.current(AIRPORTS, data_dir), _load_snapshots(warehouse, data_dir)
        )
    )
    warehouse.table(AIRPORTS).replace(merged.drop("action"))
    return merged


def airport_change_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each airport's name, location and time zone across master-data runs."""
    warehouse = Warehouse(spark, warehouse_dir)
    history_table = warehouse.table(AIRPORT_HISTORY)
    with temporary_stages():
        history_table.replace(
            build_airport_versions(_load_snapshots(warehouse, data_dir))
        )
    return history_table.read()


def _load_snapshots(warehouse: Warehouse, data_dir: str) -> DataFrame:
    store = PageStore(warehouse)
    store.take_in(read_table(warehouse.spark, data_dir, RESPONSES), [AIRPORT_PAGES])
    return build_airport_snapshots(
        store.records([AIRPORT_PAGES]),
        *warehouse.current_tables(data_dir, CITIES, COUNTRIES),
    )
