"""Test that the HTML parser's input and output Arrow batches stay small regardless of the page count per task."""

import pyarrow as pa
import pytest

from flightlake.plans.lifecycle.refresh import refresh_all_tables
from flightlake.plans.scraped.loads import load_scraped_flights
from flightlake.plans.scraped.reports import recover_missing_arrivals
from flightlake.schemas import HISTORY_PAGES
from flightlake.session import arrow_batches_within
from flightlake.sources.html_table import add_history_rows, parse_history_rows
from flightlake.streaming.status_changes import stream_flight_status_changes
from tests.support.comparing import as_tuples
from tests.support.faults import create_isolated_session
from tests.support.tables import create_arrow_table, make_flight, page, write_inputs

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_pages(spark, monkeypatch):
    """Return 4 MB of synthetic pages per core and patch the parser to fail on input batches over 2 MB."""

    def check_batch_size(batch):
        if batch.nbytes > 2 * 10**6:
            raise MemoryError(f"The scanner was given {batch.nbytes} bytes at once.")
        return batch

    monkeypatch.setattr(
        "flightlake.sources.html_table.add_history_rows",
        lambda batches: add_history_rows(map(check_batch_size, batches)),
    )
    template = page(1, "ZZ1", "12:00", "Landed 12:20")
    template["html"] = " " * 100_000 + template["html"]
    page_ids = range(40 * spark.sparkContext.defaultParallelism)
    return [
        template | {"page_id": page_id, "flight_number": f"ZZ{page_id}"}
        for page_id in page_ids
    ]


def test_large_input_batch_is_split_into_small_output_batches():
    pages = [
        page(1, "ZZ1", "10:00", f"{page_id:05d}" * 1000) | {"page_id": page_id}
        for page_id in range(1000)
    ]
    pages[500]["html"] = None
    [batch] = create_arrow_table(HISTORY_PAGES, pages).to_batches()
    output_batches = list(add_history_rows(iter([batch.slice(0, 0), batch])))
    assert (
        max(output_batch.nbytes for output_batch in output_batches)
        < 1.5 * 2**20
        < batch.nbytes / 3
    )
    combined = pa.Table.from_batches(output_batches)
    assert combined["page_id"].to_pylist() == list(range(1000))
    assert combined["rows"].to_pylist() == [
        parse_history_rows(row["html"] or "") for row in pages
    ]


@pytest.mark.parametrize(
    ("own", "inside"), [(None, "2048"), ("8m", "2048"), ("1k", "1k")]
)
def test_session_batch_size_is_restored_after_error(spark, own, inside):
    session = create_isolated_session(spark, {MAX_BATCH_BYTES_KEY: own} if own else {})
    with pytest.raises(InterruptedError), arrow_batches_within(session, 2048):
        assert session.conf.get(MAX_BATCH_BYTES_KEY) == inside
        raise InterruptedError
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) == own


def test_page_exceeding_batch_size_is_fully_parsed(spark, data_dir):
    pages = [
        page(page_id, "ZZ1", "12:00", f"Landed 12:0{page_id}") for page_id in range(3)
    ]
    pages[1]["html"] = " " * 3 * 2**20 + pages[1]["html"]
    loaded = load_scraped_flights(spark, write_inputs(data_dir, history_pages=pages))
    assert as_tuples(loaded, "page_id", "status") == [
        (page_id, f"Landed 12:0{page_id}") for page_id in range(3)
    ]


def test_refresh_limits_parser_batch_size(spark, data_dir, long_pages):
    row_counts = dict(
        as_tuples(
            refresh_all_tables(spark, write_inputs(data_dir, history_pages=long_pages))
        )
    )
    assert row_counts["scraped_flights"] == len(long_pages)


def test_report_limits_parser_batch_size(spark, data_dir, long_pages):
    flight_ids = range(len(long_pages))
    flights = [
        make_flight(flight_id, "2025-05-28 10:00:00", "2025-05-28 12:00:00")
        for flight_id in flight_ids
    ]
    recovered = recover_missing_arrivals(
        spark, write_inputs(data_dir, history_pages=long_pages, flights=flights)
    )
    assert sorted(as_tuples(recovered, "flight_id", "arrival_delay")) == [
        (flight_id, 20) for flight_id in flight_ids
    ]


def test_stream_limits_parser_batch_size(spark, data_dir, long_pages):
    changes = stream_flight_status_changes(
        spark, write_inputs(data_dir, history_pages=long_pages)
    )
    assert sorted(as_tuples(changes, "page_id", "status")) == [
        (row["page_id"], "Landed 12:20") for row in long_pages
    ]
