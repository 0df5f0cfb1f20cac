"""Date partitioning helpers. A period is the ISO start date of a day or month, or :data:`NULL_PARTITION`."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    lit,
    pmod,
    trunc,
    try_element_at,
    xxhash64,
)

from flightlake.functions.times import utc_date
from flightlake.schemas import TIMESTAMP, TableSchema

# Spark's directory name for null partition values. It is also the only period of an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ROWS_PER_SALT_BUCKET = 1_000_000

Periods = Collection[str]


def period_column(schema: TableSchema) -> Column:
    """Build the expression for a row's partition value."""
    if not (spec := schema.split):
        return lit(NULL_PARTITION)
    day = (
        utc_date(spec.date)
        if schema.fields.get(spec.date) == TIMESTAMP
        else expr(spec.date)
    )
    return coalesce(
        (trunc(day, "month") if spec.period == "month" else day).cast("string"),
        lit(NULL_PARTITION),
    )


def collect_periods(df: DataFrame, schema: TableSchema) -> set[str]:
    """Collect the distinct partition values in ``df``, at most one per calendar day."""
    if not schema.split:
        return {NULL_PARTITION}
    return {
        period for (period,) in df.select(period_column(schema)).distinct().collect()
    }


def repartition_by_period(
    df: DataFrame, schema: TableSchema, keys: Sequence[str]
) -> DataFrame:
    """Repartition by period, keeping each small period in one task and salting large ones by a hash of ``keys``.

    An aggregation that also groups by the added ``_share`` column needs no further shuffle, nor does writing its result.
    """
    row_counts = dict(df.groupBy(period_column(schema)).count().collect())
    bucket_counts = {
        period: math.ceil(count / ROWS_PER_SALT_BUCKET)
        for period, count in row_counts.items()
    }
    skewed_buckets = from_json(
        lit(json.dumps({period: n for period, n in bucket_counts.items() if n > 1})),
        "map<string,int>",
    )
    salt = pmod(
        xxhash64(*keys),
        coalesce(try_element_at(skewed_buckets, period_column(schema)), lit(1)),
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Salt buckets are hash partitioned, so allocate several partitions per full bucket to reduce collisions.
    num_partitions = (
        min(sum(bucket_counts.values()), num_cores)
        + 4 * sum(row_counts.values()) // ROWS_PER_SALT_BUCKET
    )
    return df.withColumn("_share", F.hash(period_column(schema), salt)).repartition(
        max(num_partitions, 1), "_share"
    )


def period_start_date(period: str) -> date | None:
    """Return the period's start date, or None for the null partition or a year outside 1 to 9999."""
    return (
        date.fromisoformat(period) if str(date.min) <= period <= str(date.max) else None
    )


def periods_between(periods: Periods, start_date: date, end_date: date) -> set[str]:
    """Return the periods that start within the inclusive date range, plus any with no :func:`period_start_date`."""
    return {
        period
        for period in periods
        if start_date <= (period_start_date(period) or start_date) <= end_date
    }
