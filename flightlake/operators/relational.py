"""Unions, key filters, deduplication and lookups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, max_by, min_by, struct

from flightlake.functions import ColumnOrName
from flightlake.functions.text import is_filled


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that no column is null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return reduce(and_, (isnotnull(column) for column in columns))


def filter_non_empty(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the rows in which none of the given string columns is null or empty."""
    return df.filter(reduce(and_, map(is_filled, columns)))


def split_by_known_keys(
    df: DataFrame, parent_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with and without a matching key in ``parent_df``. Null and empty keys never match."""
    parent_keys_df = filter_non_empty(parent_df.select(join_key), [join_key])
    return df.join(parent_keys_df, join_key, "left_semi"), df.join(
        parent_keys_df, join_key, "left_anti"
    )


def dedupe_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row per key by ``order_by``, adding ``aggregates`` computed over the whole group."""
    return _dedupe_by_order(df, keys, order_by, min_by, aggregates)


def dedupe_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Keep the last row per key by ``order_by``, adding ``aggregates`` computed over the whole group."""
    return _dedupe_by_order(df, keys, order_by, max_by, aggregates)


def _dedupe_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Aggregate instead of using a ranking window, so each task shuffles only one row per key, even for hot keys.
    values = struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        agg_fn(values, struct(*order_by)).alias("_picked"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return deduped_df.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns),
        *aggregates,
    )
