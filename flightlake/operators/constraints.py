"""Enforce the constraints declared by a :class:`~flightlake.schemas.TableSchema`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from flightlake.functions.numbers import is_number, to_int
from flightlake.functions.text import is_filled
from flightlake.functions.times import is_time_of_day
from flightlake.operators.relational import all_not_null, union_batches
from flightlake.operators.skew import join_dimension, salted_join
from flightlake.schemas import TableSchema

Tables = Mapping[TableSchema, DataFrame]

_INT_DIGITS = len(str(2**31))


class ConstraintViolationError(ValueError):
    """Raised for a constraint violation that cannot be resolved by quarantining rows."""


class _Rule(NamedTuple):
    column: str
    name: str
    broken: Column


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select and cast columns by name to match the schema, filling missing ones with their default or null.

    Fractional values are rounded for integer columns. A column that is not in the schema raises an error.
    """
    input_types = dict(df.dtypes)
    unknown_cols = sorted(input_types.keys() - schema.fields.keys())
    if unknown_cols:
        raise ConstraintViolationError(
            f"{schema.name} has no column named {', '.join(unknown_cols)}"
        )

    def conform_column(name: str) -> Column | str:
        field = schema.fields[name]
        if name not in input_types:
            return lit(field.default).cast(field.type).alias(name)
        if input_types[name] == field.type:
            return name
        return (
            to_int(name) if field.type == "int" else col(name).cast(field.type)
        ).alias(name)

    return df.select(*map(conform_column, schema.columns))


def flag_violations(
    df: DataFrame,
    schema: TableSchema,
    parents: Tables | None = None,
    filled: Iterable[str] = (),
) -> DataFrame:
    """Add a ``rule`` column with each row's first violation, formatted as ``rule:column``, or null if it is valid.

    In addition to the schema's rules, the ``filled`` columns must be neither null nor empty.
    """
    rules = [
        _Rule(column, "missing", ~is_filled(column)) for column in filled
    ] + _build_column_rules(df, schema)
    joined_df, foreign_key_rules = _join_parent_keys(df, schema, parents or {})
    violations = (
        when(rule.broken, f"{rule.name}:{rule.column}")
        for rule in rules + foreign_key_rules
    )
    return joined_df.select(*df.columns, coalesce(*violations).alias("rule"))


def find_column_violations(
    df: DataFrame, schema: TableSchema, id_cols: Sequence[str]
) -> DataFrame:
    """Return ``(*id_cols, column_name, rule, value)`` for every value that violates a column constraint.

    The rules are ``missing``, ``too_long``, ``bad_time`` and, for strings that have yet to be cast to an integer
    column, ``not_a_number`` and ``out_of_range``.
    """
    return _explode_violations(df, _build_column_rules(df, schema), id_cols)


def find_orphans(df: DataFrame, schema: TableSchema, parents: Tables) -> DataFrame:
    """Return ``(*key, column_name, rule, value)`` for every non-null foreign key with no matching parent row."""
    return _explode_violations(*_join_parent_keys(df, schema, parents), schema.key)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], existing_df: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, first_id, copies)`` for every row whose key is in ``existing_df`` or in a row with a smaller id.

    Rows with a null in any key column are ignored.
    """

    def select_keys(table_df: DataFrame, is_stored: bool) -> DataFrame:
        return table_df.filter(all_not_null(keys)).select(
            *keys, "id", lit(is_stored).alias("is_stored")
        )

    incoming_df = select_keys(df, False)
    first_id = coalesce(F.min(when(col("is_stored"), col("id"))), F.min("id"))
    duplicates_df = (
        (
            incoming_df
            if existing_df is None
            else incoming_df.unionByName(select_keys(existing_df, True))
        )
        .groupBy(*keys)
        .agg(
            first_id.alias("first_id"),
            count("*").alias("copies"),
            F.max("is_stored").alias("taken"),
        )
        .filter(col("copies") > 1)
    )
    return (
        salted_join(
            incoming_df, duplicates_df.withColumn("matches", col("copies")), keys
        )
        .filter(col("taken") | (col("id") != col("first_id")))
        .select("id", "first_id", "copies")
    )


def require_unique_keys(tables: Tables) -> None:
    """Raise :class:`ConstraintViolationError` if any of the tables has a duplicate primary key."""
    duplicate_dfs = (
        df.groupBy(*schema.key)
        .count()
        .filter(col("count") > 1)
        .select(
            lit(schema.name).alias("table_name"),
            concat_ws("/", *schema.key).alias("row_key"),
        )
        for schema, df in tables.items()
    )
    example = (
        union_batches(*duplicate_dfs)
        .agg(F.min(struct("table_name", "row_key")))
        .first()[0]
    )
    if example:
        raise ConstraintViolationError(
            f"{example.table_name} holds the primary key {example.row_key} more than once"
        )


def _build_column_rules(df: DataFrame, schema: TableSchema) -> list[_Rule]:
    rules = []
    for name, input_type in df.dtypes:
        field = schema.fields.get(name)
        if field is None:
            continue
        if field.required or name in schema.key:
            rules.append(_Rule(name, "missing", isnull(name)))
        if field.length:
            rules.append(_Rule(name, "too_long", length(name) > field.length))
        if field.time_of_day:
            rules.append(_Rule(name, "bad_time", ~is_time_of_day(name)))
        if field.type == "int" and input_type == "string":
            is_numeric = is_number(name)
            may_overflow = length(name) >= _INT_DIGITS
            rules.append(_Rule(name, "not_a_number", ~is_numeric))
            rules.append(
                _Rule(
                    name,
                    "out_of_range",
                    may_overflow & is_numeric & isnull(to_int(name)),
                )
            )
    return sorted(rules, key=lambda rule: rule.name == "bad_time")


def _join_parent_keys(
    df: DataFrame, schema: TableSchema, parents: Tables
) -> tuple[DataFrame, list[_Rule]]:
    rules = []
    for column, parent in schema.parents.items():
        match_col = f"_parent_of_{column}"
        df = join_dimension(
            df,
            parents[parent].select(*parent.key, lit(True)).toDF(column, match_col),
            column,
        )
        rules.append(_Rule(column, "unknown", isnotnull(column) & isnull(match_col)))
    return df, rules


def _explode_violations(
    df: DataFrame, rules: Sequence[_Rule], id_cols: Sequence[str]
) -> DataFrame:
    def build_violation(rule: _Rule) -> Column:
        details = f"'column_name', '{rule.column}', 'rule', '{rule.name}', 'value', string(`{rule.column}`)"
        return when(rule.broken, expr(f"named_struct({details})"))

    invalid_df = df.filter(reduce(or_, (rule.broken for rule in rules)))
    return invalid_df.select(
        *id_cols, inline(array_compact(array(*map(build_violation, rules))))
    )
