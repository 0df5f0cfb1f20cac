"""A registry that tracks which master-data codes the API no longer lists.

A code is withdrawn once it is missing from a complete run that ended after its last listing. The registry stores
enough state to avoid rescanning old runs, so a batch only processes the runs it reopens plus one pass over the codes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)

from flightlake.functions.times import SECONDS_PER_HOUR, time_bucket
from flightlake.operators.relational import union_batches, filter_non_empty
from flightlake.operators.skew import join_aggregate
from flightlake.operators.sliced_window import SlicedWindow
from flightlake.operators.staging import (
    materialize,
    materialize_with_metrics,
    temporary_stages,
)
from flightlake.plans.master_data.page_store import PageStore
from flightlake.plans.master_data.sync import MASTER_LOADS
from flightlake.schemas import (
    BOOLEAN,
    LONG,
    RESPONSES,
    STRING,
    TIMESTAMP,
    Field,
    TableSchema,
)
from flightlake.sources.increments import get_parts_after
from flightlake.sources.master_pages import (
    ENDPOINTS,
    RUN_KEY,
    extract_accepted_records,
    filter_by_endpoints,
    summarise_runs,
)
from flightlake.sources.table import Table
from flightlake.sources.warehouse import Warehouse
from flightlake.streaming.runner import FILES_PER_BATCH, StreamJob

# ``later_runs`` holds the few complete runs that include the code but ended after its last listing.
CODE_REGISTRY = TableSchema(
    "code_register",
    {
        "endpoint": STRING,
        "code": STRING,
        "stored": BOOLEAN,
        "runs": LONG,
        "last_listed": TIMESTAMP,
        "missed_runs": LONG,
        "withdrawn": BOOLEAN,
        "later_runs": Field("array<struct<run_id:bigint,completed_at:timestamp>>"),
    },
    key=("endpoint", "code"),
)

# The stream uses its own page store to avoid writing to the same table concurrently with a sync.
_STORE_NAME = "listed"
_CODE_KEY = list(CODE_REGISTRY.key)
_LISTING_KEY = [*_CODE_KEY, "run_id"]


def get_latest_listings(records: DataFrame) -> DataFrame:
    """Return one row per code and run, with the code's latest fetch time in that run as ``listed_at``."""
    return (
        filter_non_empty(records, ["code"])
        .groupBy(_LISTING_KEY)
        .agg(F.max("fetched_at").alias("listed_at"))
    )


def with_missed_runs(codes: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``missed_runs`` and ``withdrawn`` using a newest-first running count of complete runs, not a per-code count."""
    last_listed_micros = coalesce(unix_micros("last_listed"), lit(-(2**63)))
    listing_events = codes.select(
        "endpoint",
        last_listed_micros.alias("since"),
        col("last_listed").alias("at"),
        lit(0).alias("ends"),
    )
    completion_events = runs.dropna(subset="completed_at").selectExpr(
        "endpoint", "completed_at AS at", "1 AS ends"
    )
    descending_window = SlicedWindow(
        ["endpoint"],
        ["at", "since"],
        time_bucket("at", SECONDS_PER_HOUR),
        descending=True,
    )
    run_counts = descending_window.running_sum(
        union_batches(listing_events.distinct(), completion_events),
        "ended_later",
        col("ends"),
    )
    run_counts = run_counts.filter("ends = 0").select(
        "endpoint", "since", "ended_later"
    )
    missed_runs = col("ended_later") - zeroifnull(array_size("later_runs"))
    codes_with_counts = join_aggregate(
        codes.withColumn("since", last_listed_micros), run_counts, ["endpoint", "since"]
    )
    return codes_with_counts.withColumns(
        {"missed_runs": missed_runs, "withdrawn": missed_runs > 0}
    ).select(CODE_REGISTRY.columns)


def update_registry(registry: Table, store: PageStore, stored_codes: DataFrame) -> None:
    """Incrementally update the registry from the runs affected by pages ingested since its last write."""
    last_intake_id = registry.note("intakes", 0)
    runs = store.runs.read()
    pages = store.reopened_since(last_intake_id)
    processed_pages = (
        pages.filter(col("intake_id") <= last_intake_id)
        if last_intake_id
        else pages.limit(0)
    )
    previous_listings = get_latest_listings(
        extract_accepted_records(processed_pages, summarise_runs(processed_pages))
    ).toDF(*_LISTING_KEY, "was_listed_at")
    is_cancelled = isnotnull("was_listed_at") & (
        isnull("listed_at") | expr("listed_at < was_listed_at")
    )
    listing_diff, metrics = materialize_with_metrics(
        get_latest_listings(extract_accepted_records(pages, runs)).join(
            previous_listings, _LISTING_KEY, "full"
        ),
        cancelled=count_if(is_cancelled),
    )
    existing, updates = registry.read(), listing_diff
    if metrics["cancelled"]:
        # A listing cannot be retracted from a max aggregate, so recompute these codes from all their stored records.
        cancelled_codes = listing_diff.filter(is_cancelled).select(_CODE_KEY).distinct()
        recomputed = get_latest_listings(
            store.records().join(cancelled_codes, _CODE_KEY, "left_semi")
        )
        existing = existing.join(cancelled_codes, _CODE_KEY, "left_anti")
        updates = materialize(
            union_batches(
                listing_diff.join(cancelled_codes, _CODE_KEY, "left_anti"), recomputed
            )
        )

    partial_aggregates = union_batches(
        existing.select(*_CODE_KEY, "runs", "last_listed"),
        updates.selectExpr(
            *_CODE_KEY,
            "bigint(was_listed_at IS NULL) AS runs",
            "listed_at AS last_listed",
        ),
        stored_codes.withColumn("stored", lit(True)),
    )
    totals = partial_aggregates.groupBy(_CODE_KEY).agg(
        (count("stored") > 0).alias("stored"),
        zeroifnull(F.sum("runs")).alias("runs"),
        F.max("last_listed").alias("last_listed"),
    )
    unchanged_runs = existing.select(*_CODE_KEY, inline("later_runs")).join(
        updates, _LISTING_KEY, "left_anti"
    )
    later_runs = (
        unchanged_runs.unionByName(
            updates.join(runs, list(RUN_KEY)).select(unchanged_runs.columns)
        )
        .join(totals, _CODE_KEY)
        .filter("completed_at > last_listed")
        .groupBy(_CODE_KEY)
        .agg(collect_list(struct("run_id", "completed_at")).alias("later_runs"))
    )
    codes = materialize(totals.join(later_runs, _CODE_KEY, "left"))
    registry.replace(with_missed_runs(codes, runs), notes={"intakes": store.intakes()})


def register_pages(
    warehouse: Warehouse,
    stored_codes: DataFrame,
    responses: DataFrame,
    _label: str = "",
) -> None:
    """Ingest a batch of responses, which may be redelivered, and update the registry if any pages are unprocessed."""
    store = PageStore(warehouse, _STORE_NAME)
    registry = warehouse.table(CODE_REGISTRY)
    store.take_in(responses)
    if get_parts_after(store.pages, "intake_id", registry.note("intakes", 0)):
        update_registry(registry, store, stored_codes)


def stream_withdrawn_codes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a registry of all master-data codes, flagging those the API no longer lists.

    Only a complete run can withdraw a code. A late page can complete its run or invalidate previously accepted pages,
    and the registry is corrected accordingly. The master tables are read as of stream start and are not modified.
    """
    job = StreamJob(
        CODE_REGISTRY.name,
        Warehouse(spark, warehouse_dir),
        data_dir,
        files_per_batch,
        interval,
    )
    code_dfs = (
        job.warehouse.current(schema, data_dir)
        .select(lit(load.endpoint.name), *schema.key)
        .toDF(*_CODE_KEY)
        for schema, load in MASTER_LOADS.items()
    )
    registry = job.warehouse.table(CODE_REGISTRY)
    stored_codes = filter_non_empty(union_batches(*code_dfs), ["code"])
    job.run(
        filter_by_endpoints(job.follow(RESPONSES), ENDPOINTS),
        partial(register_pages, job.warehouse, stored_codes),
    )
    if not registry.made:
        # No new pages arrived, but the master tables may contain codes missing from the registry.
        with temporary_stages():
            update_registry(
                registry, PageStore(job.warehouse, _STORE_NAME), stored_codes
            )
    return registry.read().drop("later_runs")
