"""Validate the relational tables against their declared constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    inline,
    length,
    lit,
    struct,
    when,
)

from flightlake.functions.numbers import total
from flightlake.operators.constraints import (
    Tables,
    find_column_violations,
    find_duplicate_keys,
    find_orphans,
    require_unique_keys,
)
from flightlake.operators.relational import union_batches
from flightlake.schemas import (
    AIRCRAFTS,
    AIRLINES,
    AIRPORTS,
    CITIES,
    COUNTRIES,
    DELAY_CAUSES,
    DELAY_STATS,
    FLIGHTS,
    ROUTES,
    TableSchema,
)
from flightlake.sources.inputs import read_table

CHECKED_TABLES = (
    COUNTRIES,
    CITIES,
    AIRPORTS,
    AIRLINES,
    AIRCRAFTS,
    ROUTES,
    DELAY_STATS,
    FLIGHTS,
)

# Maximum error in the sum of the five cause counts when each is rounded to an integer.
CAUSE_COUNT_TOLERANCE = 2


def find_inconsistent_totals(stats: DataFrame) -> DataFrame:
    """Return ``(id, rule, actual, expected)`` for each total that does not reconcile with its component columns."""

    def check_total(
        rule: str,
        component_cols: list[str],
        total_col: str,
        min_diff: int | None,
        max_diff: int,
    ) -> Column:
        actual = total(component_cols)
        expected = col(total_col).cast("bigint")
        is_violation = (actual - expected > max_diff) | (actual - expected < min_diff)
        return when(
            is_violation,
            struct(
                lit(rule).alias("rule"),
                actual.alias("actual"),
                expected.alias("expected"),
            ),
        )

    tolerance = CAUSE_COUNT_TOLERANCE
    findings = array(
        check_total(
            "too_many_flights",
            ["arr_del15", "arr_cancelled", "arr_diverted"],
            "arr_flights",
            None,
            0,
        ),
        check_total(
            "cause_minutes",
            [f"{cause}_delay" for cause in DELAY_CAUSES],
            "arr_delay",
            0,
            0,
        ),
        check_total(
            "cause_counts",
            [f"{cause}_ct" for cause in DELAY_CAUSES],
            "arr_del15",
            -tolerance,
            tolerance,
        ),
    )
    return stats.select("id", inline(array_compact(findings)))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed the maximum length, invalid times of day and nulls in required columns."""
    findings = (
        _format_findings(find_column_violations(df, schema, schema.key), schema)
        for schema, df in _read_checked_tables(spark, data_dir).items()
    )
    return (
        union_batches(*findings)
        .withColumn("value_length", length("value"))
        .drop("value")
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the flights, routes and monthly statistics.

    Findings are identified by primary key, so a duplicate primary key raises an error.
    """
    tables = {
        schema: read_table(spark, data_dir, schema)
        for schema in CHECKED_TABLES
        if schema.natural_key
    }
    require_unique_keys(tables)
    findings = (
        find_duplicate_keys(df, schema.natural_key).select(
            lit(schema.name).alias("table_name"), "*"
        )
        for schema, df in tables.items()
    )
    return union_batches(*findings)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows that reference a missing country, city, airport, route, airline or aircraft type."""
    tables = _read_checked_tables(spark, data_dir)
    findings = (
        _format_findings(find_orphans(df, schema, tables), schema)
        for schema, df in tables.items()
        if schema.parents
    )
    return (
        union_batches(*findings)
        .drop("rule")
        .withColumnRenamed("value", "missing_value")
    )


def check_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly statistics whose flight counts or delay minutes do not reconcile with their totals."""
    return find_inconsistent_totals(read_table(spark, data_dir, DELAY_STATS))


def _read_checked_tables(spark: SparkSession, data_dir: str) -> Tables:
    return {schema: read_table(spark, data_dir, schema) for schema in CHECKED_TABLES}


def _format_findings(findings: DataFrame, schema: TableSchema) -> DataFrame:
    row_key = concat_ws("/", *schema.key).alias("row_key")
    return findings.select(
        lit(schema.name).alias("table_name"), row_key, "column_name", "rule", "value"
    )
