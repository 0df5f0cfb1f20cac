"""Partitioning and Z-order clustering as a substitute for database indexes."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    left,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from flightlake.operators.constraints import ConstraintViolationError
from flightlake.sources.folders import VersionedFolder

ROWS_PER_FILE = 2_000_000

_RANK_BITS = 10
_SAMPLE_ROWS = 20 * 2**_RANK_BITS
_BOUND_CHARACTERS = 32


def write_clustered_table(
    df: DataFrame,
    folder: VersionedFolder,
    cluster_by: Sequence[str],
    partition_by: Sequence[str] = (),
    unique_key: str = "id",
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write one copy of a table clustered for lookups on several columns, validate its row count and return it.

    Filters on ``partition_by`` prune partitions. Within a partition, rows are Z-ordered by the string or integer
    columns in ``cluster_by``, so a filter on any of them skips files, row groups and pages using min/max statistics.
    ``unique_key`` is the tiebreaker, which spreads a hot key combination across tasks.
    """
    expected_count = df.count()
    sort_cols = [*partition_by, "_z", unique_key]
    sample = df.filter(
        pmod(xxhash64(unique_key), expected_count // _SAMPLE_ROWS + 1) == 0
    )
    clustered = df.withColumn(
        "_z", z_value(sample.select(*cluster_by))
    ).repartitionByRange(*sort_cols)
    writer = (
        clustered.sortWithinPartitions(*sort_cols)
        .drop("_z")
        .write.option("maxRecordsPerFile", rows_per_file)
    )
    with folder.new_version() as path:
        writer.parquet(path, partitionBy=list(partition_by))
        written = (
            df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
        )
        if (actual_count := written.count()) != expected_count:
            raise ConstraintViolationError(
                f"{folder.path} would hold {actual_count} rows instead of {expected_count}"
            )
    return written


def z_value(sample: DataFrame) -> Column:
    """Build a Z-order value over the columns of ``sample``, which has up to six columns and some thousands of rows.

    Interleaving the bits of each value's quantile rank, rather than of the value itself, buckets every column evenly
    regardless of its type and distribution. The sample affects only row order.
    """
    num_cols = len(sample.columns)
    ranks = range(2**_RANK_BITS)
    truncated_cols = (
        left(c, lit(_BOUND_CHARACTERS)) if dtype == "string" else c
        for c, dtype in sample.dtypes
    )
    arrow_sample = sample.select(*truncated_cols).toArrow()
    morton_lookup = _array_literal(
        [
            sum((rank >> bit & 1) << bit * num_cols for bit in range(_RANK_BITS))
            for rank in ranks
        ],
        "long",
    )

    def encode_rank(index: int) -> Column:
        (name, dtype), values = sample.dtypes[index], arrow_sample[
            index
        ].drop_null().sort().to_pylist() or [None]
        bounds = _array_literal(
            [values[rank * len(values) // len(ranks)] for rank in ranks], dtype
        )

        def bisect(rank: Column, step: Column) -> Column:
            return when(col(name) > bounds[rank + step], rank + step).otherwise(rank)

        quantile_rank = aggregate(
            lit([2**bit for bit in reversed(range(_RANK_BITS))]), lit(0), bisect
        )
        return shiftleft(morton_lookup[quantile_rank], num_cols - 1 - index)

    return sum(map(encode_rank, range(num_cols)))


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
