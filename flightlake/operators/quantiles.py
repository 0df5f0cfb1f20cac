"""Compute exact quantiles without loading a whole group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    band_width: float,
) -> DataFrame:
    """Return one row per group with its ``count`` and a column for each entry in ``quantiles``.

    ``histogram`` has the non-null ``keys``, a non-null ``value_col`` and its ``count``. Quantile ``p`` is
    interpolated at position ``p * (n - 1)`` of the sorted values. Values are binned into bands of ``band_width``,
    and only the bands that contain a target position are sorted, each independently.
    """
    positions = {
        name: (col("_size") - 1) * quantile for name, quantile in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (col("_start") <= rank) & (rank < col("_start") + col("count"))

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("count")

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(contains_rank(round_fn(position)), col(value_col)))
            for round_fn in (floor, ceil)
        )
        weight = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    banded_df = histogram.withColumn("_band", floor(col(value_col) / band_width))
    group_window = Window.partitionBy(*keys)
    target_bands_df = (
        banded_df.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "_start": count_preceding(group_window.orderBy("_band")),
                "_size": F.sum("count").over(group_window),
            }
        )
        .filter(
            reduce(
                or_,
                (
                    contains_rank(round_fn(pos))
                    for pos in positions.values()
                    for round_fn in (floor, ceil)
                ),
            )
        )
        .drop("count")
    )
    return (
        banded_df.join(target_bands_df, [*keys, "_band"])
        .withColumn(
            "_start",
            col("_start")
            + count_preceding(Window.partitionBy(*keys, "_band").orderBy(value_col)),
        )
        .groupBy(*keys)
        .agg(
            F.max("_size").alias("count"),
            *(interpolate(pos).alias(name) for name, pos in positions.items()),
        )
    )
