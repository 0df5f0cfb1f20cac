"""Runs SQL definitions in DuckDB and compares results regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlake.sql_definitions import build_sql_query

Rows = DataFrame | pa.Table


def query_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains no NaN values.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return query_sql(build_sql_query(name), data_dir)


def as_arrow(rows: Rows) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def as_dicts(rows: Rows) -> list[dict]:
    return as_arrow(rows).to_pylist()


def as_tuples(rows: Rows, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, optionally selecting only the given columns."""
    tuples = (tuple(row[name] for name in columns or row) for row in as_dicts(rows))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Rows, expected: Rows | list[dict]) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and using a float tolerance."""
    actual = as_arrow(actual)
    if isinstance(expected, list):
        assert all(
            row.keys() == set(actual.column_names) for row in expected
        ), actual.column_names
        expected = pa.Table.from_pylist(expected, actual.schema)
    expected = as_arrow(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"

    min_rows = min(actual.num_rows, expected.num_rows)
    actual_rows = _sort_table(actual).slice(0, min_rows)
    expected_rows = _sort_table(expected).slice(0, min_rows)
    matches = np.all(
        [
            _elementwise_equal(actual_rows[name], expected_rows[name])
            for name in actual_rows.column_names
        ],
        axis=0,
    )
    message = f"{actual.num_rows} rows found, {expected.num_rows} expected"
    if not matches.all():
        first_diff = int(np.argmin(matches))
        raise AssertionError(
            f"{message}\n{as_dicts(actual_rows.slice(first_diff, 1))}\n{as_dicts(expected_rows.slice(first_diff, 1))}"
        )
    assert actual.num_rows == expected.num_rows, message


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _elementwise_equal(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if actual.equals(expected):
        return np.ones(len(actual), dtype=bool)
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
        return is_close & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
    return np.array(
        [
            left == right
            for left, right in zip(actual.to_pylist(), expected.to_pylist())
        ],
        dtype=bool,
    )
