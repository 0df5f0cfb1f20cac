"""Persists parsed master-data pages and the state of each pagination run, so that each page is parsed only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flightlake.operators.skew import join_aggregate
from flightlake.operators.staging import (
    materialize,
    materialize_distinct,
    temporary_stages,
)
from flightlake.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, Field, TableSchema
from flightlake.sources.increments import (
    get_parts_after,
    scan_rows_after,
    scan_overlapping_rows,
    filter_new_rows,
    upsert,
)
from flightlake.sources.master_pages import (
    ENDPOINTS,
    RUN_KEY,
    Endpoint,
    extract_accepted_records,
    filter_by_endpoints,
    parse_pages,
    summarise_runs,
)
from flightlake.sources.warehouse import Warehouse

# One row per response, with its outcome evaluated independently of its run and the ID of its ingestion batch.
_PAGES = TableSchema(
    "pages",
    {
        **dict.fromkeys(["response_id", "run_id", "intake_id", "seq"], LONG),
        **dict.fromkeys(["endpoint", "url", "next_link", "outcome"], STRING),
        **dict.fromkeys(["status", "records"], INT),
        "fetched_at": TIMESTAMP,
        "lone_link": BOOLEAN,
        "entries": Field("array<struct<record:variant,text:string>>"),
    },
    key=("response_id",),
)
_RUNS = TableSchema(
    "runs",
    {
        "run_id": LONG,
        "endpoint": STRING,
        "run_end": Field("struct<seq:bigint,response_id:bigint>"),
        "completed_at": TIMESTAMP,
    },
    key=RUN_KEY,
)


class PageStore:
    """Manages the ``<name>_pages`` and ``<name>_runs`` tables.

    Whether a page is accepted depends on the other pages in its run. A late-arriving page therefore *reopens* its run,
    which is re-evaluated from its stored pages and may gain or lose records. Other runs are not reprocessed.
    """

    def __init__(self, warehouse: Warehouse, name: str = "master"):
        self.pages, self.runs = (
            warehouse.table(schema.derive(f"{name}_{schema.name}"))
            for schema in (_PAGES, _RUNS)
        )

    def intakes(self) -> int:
        return self.pages.note("intakes", 0)

    def take_in(
        self, responses: DataFrame, endpoints: Sequence[Endpoint] = ENDPOINTS
    ) -> int:
        """Ingest the endpoints' new responses, re-evaluate the affected runs, and return the number of pages added."""
        intake_id = self.intakes() + 1
        runs_watermark = self.runs.note("intakes", 0)
        new_pages = parse_pages(
            filter_new_rows(self.pages, filter_by_endpoints(responses, endpoints)),
            endpoints,
        )
        with temporary_stages():
            new_pages = materialize_distinct(new_pages, "response_id").withColumn(
                "intake_id", lit(intake_id)
            )
            appended_count = self.pages.append(new_pages, notes={"intakes": intake_id})
        if get_parts_after(self.pages, "intake_id", runs_watermark):
            upsert(
                self.runs,
                summarise_runs(self.reopened_since(runs_watermark)),
                notes={"intakes": intake_id},
            )
        return appended_count

    def reopened_since(self, intake_id: int) -> DataFrame:
        """Return all pages of the runs that received a page after ingestion batch ``intake_id``."""
        if not intake_id:
            return self.pages.read()
        run_keys = materialize(
            scan_rows_after(self.pages, "intake_id", intake_id)
            .select(*RUN_KEY)
            .distinct()
        )
        return join_aggregate(
            scan_overlapping_rows(self.pages, run_keys, "run_id"),
            run_keys,
            RUN_KEY,
            "left_semi",
        )

    def records(self, endpoints: Sequence[Endpoint] = ENDPOINTS) -> DataFrame:
        """Return the records of all accepted pages, like :func:`~flightlake.sources.master_pages.explode_page_records`."""
        return extract_accepted_records(
            filter_by_endpoints(self.pages.read(), endpoints),
            self.runs.read(),
            endpoints,
        ).drop("text")
