"""Parsed master-data pages are large, so deduplicating them and joining them to their runs must not sort them."""

import pytest

from flightlake.operators import staging
from flightlake.schemas import RESPONSES
from flightlake.sources.master_pages import explode_page_records
from tests.support.comparing import as_tuples
from tests.support.faults import create_isolated_session
from tests.support.plans import get_operator_columns
from tests.support.tables import create_df, make_master_page


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_pages_are_deduplicated_without_sorting_records(spark, monkeypatch, threshold):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    )
    original_stage, staged_dfs = staging._stage, []
    monkeypatch.setattr(
        staging,
        "_stage",
        lambda df, path: staged_dfs.append(df) or original_stage(df, path),
    )
    pages = [
        make_master_page(n, "countries", {"CountryCode": f"C{n}"}, more=n == 1)
        for n in (1, 2, 1, 3, 1)
    ]
    records = explode_page_records(create_df(session, RESPONSES, pages), as_text=True)
    assert as_tuples(records, "response_id", "code") == [(1, "C1"), (2, "C2")]
    session_dfs = [df for df in (*staged_dfs, records) if df.sparkSession is session]
    assert not any(
        "entries" in columns
        for df in session_dfs
        for columns in get_operator_columns(df, "Sort")
    )


def test_null_keys_are_treated_as_duplicates(spark):
    df = spark.range(0, 7, 1, 2).selectExpr("nullif(id div 3, 0) AS key")
    assert sorted(
        (row.key for row in staging.materialize_distinct(df, "key").collect()), key=str
    ) == [1, 2, None]
