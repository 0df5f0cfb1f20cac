"""Upserts revised months into the delay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from flightlake.operators.constraints import conform_to_schema
from flightlake.operators.ids import assign_ids_in_order
from flightlake.operators.relational import all_not_null, union_batches, dedupe_last
from flightlake.operators.staging import materialize
from flightlake.plans.delay_stats.historical import (
    CHANGE_FEED,
    MONTHLY_HISTORY,
    changes_since,
    compare_with_earlier,
    revise_historical_flights,
    store_historical_flights,
)
from flightlake.plans.delay_stats.loads import (
    DELIVERY_ORDER,
    RECORD,
    TRACED_DELAY_STATS,
    FileLedger,
    quarantine_records,
)
from flightlake.schemas import DELAY_FILES, DELAY_STATS, LONG, TIMESTAMP
from flightlake.sources.delay_csv import CSV_COLUMNS, screen_records
from flightlake.sources.inputs import read_table
from flightlake.sources.periods import period_column, collect_periods
from flightlake.sources.warehouse import Warehouse

_KEY = list(DELAY_STATS.natural_key)
_CANDIDATES = TRACED_DELAY_STATS.derive(
    "delay_candidates", fetched_at=TIMESTAMP, record_no=LONG
)


def get_latest_revisions(candidates: DataFrame) -> DataFrame:
    """Return the latest row per month, carrier and airport, with its number of ``versions`` and the merge ``action``.

    A file record takes precedence over a stored row, which has no ``fetched_at``, and inherits its id. ``is_stored``
    is true if the table already contains an identical row and no other row for that key.
    """
    values = struct("file_id", *CSV_COLUMNS)
    stored = struct(
        F.max("id").alias("id"),
        count("id").alias("rows"),
        max_by(values, "id").alias("values"),
    )
    latest = dedupe_last(
        candidates,
        _KEY,
        ["fetched_at", "id", *RECORD],
        versions=count("*"),
        stored=stored,
    )
    action = (
        when(isnull("stored.id"), "inserted")
        .when(isnull("fetched_at"), "kept")
        .otherwise("replaced")
    )
    is_stored = (col("stored.rows") == 1) & values.eqNullSafe(col("stored.values"))
    return latest.withColumns(
        {"action": action, "is_stored": is_stored, "id": col("stored.id")}
    ).drop("stored")


def merge_delay_revisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the delay files into the statistics, keeping only the latest row per month, carrier and airport.

    Rows with an incomplete key are quarantined. Changed months are overwritten atomically, and the historical
    table, if it has been derived, is updated to match.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    stats_table = warehouse.table(TRACED_DELAY_STATS)
    existing = warehouse.current(TRACED_DELAY_STATS, data_dir)
    files = read_table(spark, data_dir, DELAY_FILES)
    ledger = FileLedger(warehouse)
    records = materialize(screen_records(files))
    candidates = union_batches(
        conform_to_schema(
            records.filter(isnull("rule")).drop("line", "rule"), _CANDIDATES
        ),
        existing,
    )

    null_key_rows = candidates.filter(~all_not_null(_KEY))
    warehouse.quarantine(
        "delay_revisions",
        null_key_rows.withColumn("rule", lit("missing:key")),
        ["id", *RECORD],
    )
    quarantine_records(warehouse, records)

    merged = materialize(get_latest_revisions(candidates.filter(all_not_null(_KEY))))
    output = merged
    changed_months = None
    last_id = stats_table.last_id()
    if stats_table.exists():
        changed_months = collect_periods(
            union_batches(
                merged.filter("NOT is_stored"), null_key_rows.dropna(subset="id")
            ),
            DELAY_STATS,
        )
        output = merged.filter(period_column(DELAY_STATS).isin(*changed_months))
    else:
        last_id = existing.agg(F.max("id")).first()[0] or 0
    inserted = assign_ids_in_order(output.filter(isnull("id")), DELIVERY_ORDER, last_id)
    output = (
        output.filter(isnotnull("id"))
        .unionByName(inserted)
        .select(TRACED_DELAY_STATS.columns)
    )
    stats_table.replace(output, changed_months, notes=ledger.notes)
    ledger.mark(ledger.unmarked(files), records)
    revise_historical_flights(warehouse)

    measures = [
        "arr_flights",
        "arr_del15",
        "arr_cancelled",
        "arr_diverted",
        "arr_delay",
    ]
    return merged.select(*_KEY, *measures, "versions", "action")


def propagate_delay_revisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the delay files, propagate the revisions to the historical table, and report the effect on each row.

    The report is built from the change feed, so a restarted run reports the same changes as an uninterrupted one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.table(MONTHLY_HISTORY)
    change_feed = warehouse.table(CHANGE_FEED)
    if (start_revision := change_feed.note("unreported_after")) is None:
        store_historical_flights(warehouse, warehouse.current(DELAY_STATS, data_dir))
        change_feed.mark(
            {"unreported_after": (start_revision := history.note("revision", 0))}
        )
    merge_delay_revisions(spark, data_dir, warehouse.root)
    report = compare_with_earlier(
        history.read(), changes_since(warehouse, start_revision)
    )
    change_feed.mark({"unreported_after": None})
    return report
