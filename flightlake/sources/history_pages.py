"""Parse scraped history pages, each listing the recent and upcoming flights for one flight number."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, size, upper

from flightlake.functions.text import extract_parenthesized_code, strip_text
from flightlake.operators.staging import materialize, repartition_across_cores
from flightlake.session import arrow_batches_within
from flightlake.sources import html_table

# Pickle the parser module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(html_table)

# Approximate size limit for each Arrow batch of HTML sent to a Python worker.
SCAN_BATCH_BYTES = 2**20

# Zero-based cell index for each output column.
CELL_INDEXES = {
    "date_text": 2,
    "from_airport": 3,
    "to_airport": 4,
    "aircraft": 5,
    "flight_time": 6,
    "std": 7,
    "atd": 8,
    "sta": 9,
    "status": 11,
}


def normalize_flight_number(pages: DataFrame) -> DataFrame:
    """Uppercase the requested flight number, which is propagated to every row parsed from the page."""
    return pages.withColumn("flight_number", upper("flight_number"))


def extract_tables(pages: DataFrame) -> DataFrame:
    """Return one row per page, with its history table's cell text in ``rows`` (null if there is no table).

    Pages are deduplicated after parsing to avoid shuffling raw HTML in that step.
    """
    normalized = normalize_flight_number(pages).select(
        "page_id", "flight_number", "fetched_at", "html"
    )
    schema = "page_id bigint, flight_number string, fetched_at timestamp, rows array<array<string>>"
    return (
        repartition_across_cores(normalized)
        .mapInArrow(html_table.add_history_rows, schema)
        .dropDuplicates(["page_id"])
    )


def has_all_cells(cells: Column) -> Column:
    return size(cells) > max(CELL_INDEXES.values())


def explode_flight_rows(tables: DataFrame) -> DataFrame:
    """Return one row of string columns per complete HTML table row.

    ``pos`` is the row's position on the page before incomplete rows are filtered out.
    """

    def extract_cell(name: str) -> Column:
        text = strip_text(get("cells", CELL_INDEXES[name]))
        return (
            extract_parenthesized_code(text) if name.endswith("_airport") else text
        ).alias(name)

    return (
        tables.select(
            "page_id",
            "flight_number",
            "fetched_at",
            posexplode("rows").alias("pos", "cells"),
        )
        .filter(has_all_cells(col("cells")))
        .select(
            "page_id",
            "pos",
            "flight_number",
            *map(extract_cell, CELL_INDEXES),
            "fetched_at",
        )
    )


def parse_flight_history(pages: DataFrame) -> DataFrame:
    """Parse history pages into flight rows."""
    return explode_flight_rows(extract_tables(pages))


def materialize_scan(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame derived from :func:`extract_tables`, sending the parser small Arrow batches.

    By default, Spark sends up to 10,000 pages or 64 MB per batch, which takes several times that much memory in each
    Python worker. The limit is read when an action runs, so it cannot be attached to a lazy DataFrame.
    """
    with arrow_batches_within(df.sparkSession, SCAN_BATCH_BYTES):
        return materialize(df)
