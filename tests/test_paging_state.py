"""Test persisted pagination state: each page is parsed once, and late pages update their run and the code registry."""

from datetime import timedelta
from flightlake.plans.master_data.sync import sync_countries
from flightlake.schemas import RESPONSES
from flightlake.streaming.withdrawn_codes import CODE_REGISTRY, register_pages
from tests.support.comparing import as_tuples, assert_same_rows, run_sql_definition
from tests.support.tables import create_df, make_master_page, utc, write_inputs


def listing(run_id, seq, codes, more=False, hour=None, **columns):
    """Build a page of countries with one-letter codes. Unless `hour` is set, each run is fetched on a separate day."""
    fetched_at = utc("2025-05-01") + timedelta(
        hours=24 * run_id + seq if hour is None else hour
    )
    records = ({"CountryCode": code} for code in codes)
    metadata = {"run_id": run_id, "seq": seq, "fetched_at": fetched_at}
    return make_master_page(
        10 * run_id + seq, "countries", *records, more=more, **metadata, **columns
    )


def test_sync_does_not_reparse_processed_pages(spark, data_dir, warehouse):
    first_page = listing(1, 1, "AB")
    assert (
        sync_countries(
            spark, write_inputs(data_dir, responses=[first_page]), warehouse.root
        ).count()
        == 2
    )
    # Real response bodies are immutable. This one is changed to detect reparsing, which would load X.
    write_inputs(data_dir, responses=[listing(1, 1, "X"), listing(2, 1, "BC")])
    assert as_tuples(sync_countries(spark, data_dir, warehouse.root), "code") == [
        ("C",)
    ]


def test_code_registry_matches_reference_sql_after_every_batch(
    spark, data_dir, warehouse
):
    existing_codes = spark.createDataFrame(
        [("countries", "A"), ("countries", "S")], ["endpoint", "code"]
    )
    ingested_pages = []

    def ingest_and_get_withdrawn(*pages):
        ingested_pages.extend(pages)
        register_pages(
            warehouse, existing_codes, create_df(spark, RESPONSES, list(pages))
        )
        registry = warehouse.table(CODE_REGISTRY).read().drop("later_runs").toArrow()
        write_inputs(
            data_dir, countries=[{"code": "A"}, {"code": "S"}], responses=ingested_pages
        )
        assert_same_rows(
            registry, run_sql_definition("stream_withdrawn_codes", data_dir)
        )
        return "".join(
            code * missed_runs
            for code, missed_runs in as_tuples(registry, "code", "missed_runs")
        )

    assert (
        ingest_and_get_withdrawn(
            listing(1, 1, "AB", more=True),
            listing(1, 2, "C"),
            listing(2, 1, "A", more=True),
        )
        == "S"
    )
    # Run 2 completes, and run 3 lists B while run 2 is still in progress.
    assert (
        ingest_and_get_withdrawn(
            listing(2, 5, "D"), listing(3, 2, "B", more=True, hour=50)
        )
        == "BCSS"
    )
    # A listing with the same timestamp as a run's last page does not count as earlier.
    assert (
        ingest_and_get_withdrawn(
            listing(4, 2, "CE", more=True, hour=53), listing(2, 5, "D")
        )
        == "BSS"
    )
    # A late-arriving failure invalidates that listing, so E is treated as never listed.
    assert ingest_and_get_withdrawn(listing(4, 1, "", status=500)) == "BCSS"
    # A late-arriving 404 makes run 2 incomplete, so it no longer withdraws any codes.
    assert ingest_and_get_withdrawn(listing(2, 3, "", status=404)) == "S"
