"""Assign consecutive surrogate ids without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from flightlake.operators.staging import materialize
from flightlake.session import task_count

_BUCKETS_PER_TASK = 16
# monotonically_increasing_id() stores the row's position in this many low bits, and the partition id in the rest.
_POSITION_BITS = 33


def assign_ids(
    df: DataFrame, key_cols: Sequence[str], after: int = 0, id_col: str = "id"
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``.

    Rows are hashed into buckets by ``key_cols``, which must uniquely identify them, and each bucket is numbered
    from its own offset. Only the bucket sizes are collected, a few per task. Ids do not depend on how the
    input is partitioned or ordered, so they are deterministic across task retries.
    """
    num_buckets = _BUCKETS_PER_TASK * task_count(df.sparkSession)
    bucketed_df = df.withColumn(
        "_bucket", pmod(xxhash64(*key_cols), num_buckets).cast("int")
    )
    row_number = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key_cols))
    return bucketed_df.withColumn(
        id_col, _bucket_offset(bucketed_df, after) + row_number
    ).drop("_bucket")


def assign_ids_in_order(
    df: DataFrame, order_by: Sequence[str], after: int = 0, id_col: str = "id"
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, ascending by ``order_by``, which must uniquely identify rows.

    Rows are range-partitioned, sorted and materialized with their positions. Only the partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(id_col, monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        "_bucket", shiftright(id_col, _POSITION_BITS).cast("int")
    )
    position = col(id_col) % 2**_POSITION_BITS + 1
    return indexed_df.withColumn(
        id_col, _bucket_offset(indexed_df, after) + position
    ).drop("_bucket")


def _bucket_offset(bucketed_df: DataFrame, after: int) -> Column:
    sizes = dict(bucketed_df.groupBy("_bucket").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(bucket, 0) for bucket in range(max(sizes, default=0))),
            initial=after,
        )
    )
    return get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_bucket")
