"""Page-level audit reports for master-data pagination runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor

from flightlake.operators.skew import join_aggregate
from flightlake.operators.sliced_window import SlicedWindow
from flightlake.operators.staging import materialize
from flightlake.schemas import RESPONSES
from flightlake.sources.inputs import read_table
from flightlake.sources.master_pages import (
    DATA_LOSS_OUTCOMES,
    REQUEST_ORDER,
    RUN_KEY,
    audit_pages,
    explode_page_records,
)

_REQUESTS_PER_SLICE = 10_000


def build_load_report(pages: DataFrame) -> DataFrame:
    """Return the record count of each audited page, with the running and final totals of its run.

    A run is complete if it reached a reliable last page (not flagged ``lone_link``) and no page had a data-loss outcome.
    """
    outcome = col("outcome")
    is_complete = bool_or((outcome == "last") & ~col("lone_link")) & ~bool_or(
        outcome.isin(*DATA_LOSS_OUTCOMES)
    )
    run_totals = pages.groupBy(*RUN_KEY).agg(
        F.sum("records").alias("run_total"), is_complete.alias("run_complete")
    )
    request_window = SlicedWindow(
        RUN_KEY, REQUEST_ORDER, floor(col("seq") / _REQUESTS_PER_SLICE)
    )
    running_totals = request_window.running_sum(pages, "running_total", col("records"))
    return join_aggregate(running_totals, run_totals, RUN_KEY).select(
        "response_id", *RUN_KEY, "records", "running_total", "run_total", "run_complete"
    )


def audit_reference_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each master-data response was accepted, retried or skipped, or ended its run."""
    pages = audit_pages(read_table(spark, data_dir, RESPONSES))
    return pages.select(
        "response_id", *RUN_KEY, "outcome", "accepted", "page_offset", "next_url"
    )


def unnest_reference_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the accepted master-data pages into records, each with its code, name and JSON."""
    records = explode_page_records(read_table(spark, data_dir, RESPONSES), as_text=True)
    return records.select(
        "response_id", "pos", *RUN_KEY, "seq", "code", "name", "record"
    )


def reference_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per master-data page and run, and flag the runs that fetched the complete list."""
    return build_load_report(
        materialize(audit_pages(read_table(spark, data_dir, RESPONSES)))
    )
