"""Running aggregates over window partitions that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, lit, struct, when

from flightlake.operators.relational import union_batches


@dataclass(frozen=True)
class SlicedWindow:
    """Like ``Window.partitionBy(*keys).orderBy(*order)``, but each task sorts only one slice of a partition.

    ``slice_by`` must be non-decreasing in ``order``; the hour of a timestamp is typical. Each slice is first
    aggregated to one row. A small window over those rows computes the aggregate of all preceding slices,
    which is added to the slice as a seed row that sorts first.

    The input is read twice, so materialize it first if it is expensive to compute.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column
    descending: bool = False

    def reversed(self) -> SlicedWindow:
        """Return the same window with the sort order reversed."""
        return replace(self, descending=not self.descending)

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` up to and including each row."""
        return self._scan(df, output_col, value, F.sum, last_row=0)

    def running_max(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum of ``value`` up to and including each row."""
        return self._scan(df, output_col, value, F.max, last_row=0)

    def max_before(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum of ``value`` over the preceding rows, excluding the current row."""
        return self._scan(df, output_col, value, F.max, last_row=-1)

    def lag(self, df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        """Add the previous row's sort key and ``columns`` as a struct; null for a partition's first row."""
        return self._scan(
            df,
            output_col,
            struct(*self.order, *columns),
            self._most_recent,
            last_row=-1,
        )

    def label_runs(
        self, df: DataFrame, output_col: str, is_run_start: Column
    ) -> DataFrame:
        """Add a run identifier: the sort key of the most recent row at which ``is_run_start`` was true."""
        return self._scan(
            df,
            output_col,
            when(is_run_start, struct(*self.order)),
            self._most_recent,
            last_row=0,
        )

    def _most_recent(self, column: str) -> Column:
        return F.min(column) if self.descending else F.max(column)

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_func: Callable[[str], Column],
        last_row: int,
    ) -> DataFrame:
        direction = desc if self.descending else asc
        sliced = df.withColumns(
            {"_slice": self.slice_by, "_value": value, "_is_row": lit(True)}
        )
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(direction("_slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seeds = (
            sliced.groupBy(*self.keys, "_slice")
            .agg(agg_func("_value").alias("_value"))
            .withColumns(
                {
                    "_value": agg_func("_value").over(preceding_slices),
                    "_is_row": lit(False),
                }
            )
        )
        within_slice = (
            Window.partitionBy(*self.keys, "_slice")
            .orderBy("_is_row", *map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        return (
            union_batches(sliced, seeds)
            .withColumn(output_col, agg_func("_value").over(within_slice))
            .filter("_is_row")
            .drop("_slice", "_value", "_is_row")
        )
