"""Incrementally refresh a summary table from its detail table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from flightlake.sources.increments import append_to_partitions
from flightlake.sources.periods import repartition_by_period
from flightlake.sources.table import Table


def update_summary(
    detail_table: Table,
    batch: DataFrame,
    summary_table: Table,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    gathered: bool = False,
) -> None:
    """Append a batch to ``detail_table`` and recompute the affected partitions of ``summary_table``.

    Both tables must have the same partitioning. Rows already in ``detail_table`` are skipped and the summary
    depends only on that table, so batches may overlap, arrive out of order or be replayed after an interruption.

    With ``gathered``, the aggregation and the write share a single shuffle. ``aggregate_fn`` must then group by
    the summary's key and the ``_share`` column added by :func:`repartition_by_period`.
    """
    affected_partitions = append_to_partitions(detail_table, batch)
    detail_df = detail_table.read(affected_partitions)
    if gathered:
        detail_df = repartition_by_period(
            detail_df, detail_table.schema, summary_table.schema.key
        )
    summary_table.replace(
        aggregate_fn(detail_df).select(summary_table.schema.columns),
        affected_partitions,
        gathered=gathered,
    )
