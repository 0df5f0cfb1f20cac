"""Audit every key constraint on the relational tables, including constraints with no violations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from flightlake.operators.constraints import Tables
from flightlake.operators.ids import assign_ids
from flightlake.operators.relational import all_not_null, union_batches
from flightlake.operators.skew import salted_join
from flightlake.operators.staging import materialize_with_metrics
from flightlake.plans.delay_stats.historical import historical_rows
from flightlake.plans.lifecycle.setup import STORED_TABLES
from flightlake.schemas import (
    DELAY_STATS,
    FLIGHT_HISTORY,
    FLIGHTS,
    HISTORICAL_FLIGHTS,
    TableSchema,
)
from flightlake.session import run_concurrently
from flightlake.sources.inputs import has_table, read_table
from flightlake.sources.warehouse import Warehouse


class Constraint(NamedTuple):
    schema: TableSchema
    kind: str
    columns: Sequence[str]


def get_key_constraints(schema: TableSchema) -> list[Constraint]:
    """Return a table's primary and foreign key constraints. Only the flight history also requires a unique natural key."""
    foreign_keys = [
        Constraint(schema, "foreign", [column]) for column in schema.parents
    ]
    unique_keys = (
        [Constraint(schema, "unique", schema.natural_key)]
        if schema is FLIGHT_HISTORY
        else []
    )
    return [Constraint(schema, "primary", schema.key), *foreign_keys, *unique_keys]


def audit_constraint(
    constraint: Constraint, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Return the constraint's summary row and its violating rows (null primary keys, duplicates or orphans).

    Rows are aggregated by key first, so the parent join only sees distinct keys and is unaffected by key skew.
    """
    schema, kind, columns = constraint
    df = tables[schema]
    has_complete_key = all_not_null(columns)
    rows_per_key = col("matches")
    key_counts = df.groupBy(*columns).agg(count("*").alias("matches"))
    if kind == "foreign":
        parent = schema.parents[columns[0]]
        parent_keys = (
            tables[parent]
            .select(*parent.key, lit(True))
            .toDF(*columns, "is_known")
            .distinct()
        )
        key_counts = key_counts.join(parent_keys, list(columns), "left")
        violation_count = when(has_complete_key & isnull("is_known"), rows_per_key)
    else:
        violation_count = when(has_complete_key, rows_per_key - 1).otherwise(
            rows_per_key if kind == "primary" else None
        )
    metric_exprs = {
        "row_count": F.sum(rows_per_key),
        "null_rows": F.sum(when(~has_complete_key, rows_per_key)),
        "distinct_keys": count_if(has_complete_key),
        "violations": F.sum("violations"),
    }
    key_counts, metrics = materialize_with_metrics(
        key_counts.select(*columns, rows_per_key, violation_count.alias("violations")),
        **metric_exprs,
    )
    labels = {
        "table_name": schema.name,
        "kind": kind,
        "column_name": "*" if kind == "unique" else columns[0],
    }
    label_cols = [lit(value).alias(name) for name, value in labels.items()]
    metric_cols = (
        lit(metrics[name] or 0).cast("bigint").alias(name) for name in metric_exprs
    )

    violating_rows = df.limit(0)
    if metrics["violations"]:
        violating_keys = key_counts.filter("violations > 0").drop("violations")
        violating_rows = salted_join(
            df, violating_keys, columns, spread_by=schema.key[0]
        )
        violating_rows = violating_rows.unionByName(
            df.filter(~has_complete_key & lit(kind == "primary"))
        )
    record = to_json(struct(*df.columns)).alias("record")
    return df.sparkSession.range(1, numPartitions=1).select(
        *label_cols, *metric_cols
    ), violating_rows.select(*label_cols, record)


def audit_warehouse_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit the nine primary keys, the nine foreign keys and the unique flight key of the tables in ``data_dir``.

    ``data_dir`` is either a warehouse or a directory of input tables. For input tables, the unvalidated feed is used
    as the flight history and the historical table is derived. Violating rows are written to ``key_violations``; the
    audited tables are not modified.
    """
    tables = {schema: read_table(spark, data_dir, schema) for schema in STORED_TABLES}
    tables[FLIGHT_HISTORY] = read_table(spark, data_dir, FLIGHTS)
    if has_table(spark, data_dir, HISTORICAL_FLIGHTS):
        tables[HISTORICAL_FLIGHTS] = read_table(spark, data_dir, HISTORICAL_FLIGHTS)
    else:
        tables[HISTORICAL_FLIGHTS] = assign_ids(
            historical_rows(tables[DELAY_STATS]), HISTORICAL_FLIGHTS.natural_key
        )
    audit_tasks = (
        partial(audit_constraint, constraint, tables)
        for schema in tables
        for constraint in get_key_constraints(schema)
    )
    summary_dfs, violation_dfs = zip(*run_concurrently(spark, *audit_tasks))
    Warehouse(spark, warehouse_dir).hand_over(
        "key_violations", union_batches(*violation_dfs)
    )
    return union_batches(*summary_dfs)
