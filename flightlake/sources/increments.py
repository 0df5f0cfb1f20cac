"""Incremental reads, appends and upserts that use partition pruning and data skipping to avoid full table scans."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from flightlake.sources.folders import CommitMetadata
from flightlake.sources.periods import period_column, collect_periods
from flightlake.sources.table import PartitionMetadata, Table

# Maximum number of ID bounds from the latest writes used to bucket a batch. Each bucket yields one min/max range.
_SPAN_BOUNDS = 32


def scan_overlapping_rows(table: Table, batch: DataFrame, id_col: str) -> DataFrame:
    """Scan the existing rows that may match a batch row on period and ``id_col``.

    Partitions with other periods or ID ranges are pruned, and the batch's ID ranges are pushed down to skip row groups
    in the rest. A single redelivered old ID therefore does not trigger a scan of everything written since.
    """
    parts = table.parts()
    bounds = list(
        dict.fromkeys(
            bound for part in reversed(parts) for bound in part.ranges.get(id_col, ())
        )
    )[:_SPAN_BOUNDS]
    segment = expr(
        " + ".join(["0", *(f"int(`{id_col}` > {bound}L)" for bound in bounds)])
    ).alias("segment")
    id_ranges = (
        batch.groupBy(period_column(table.schema), segment)
        .agg(F.min(id_col), F.max(id_col))
        .dropna()
        .collect()
    )
    ranges_by_period = defaultdict(list)
    bounds_by_segment = defaultdict(list)
    for period, segment_id, min_id, max_id in id_ranges:
        ranges_by_period[period].append((min_id, max_id))
        bounds_by_segment[segment_id] += min_id, max_id
    matching_parts = [
        part
        for part in parts
        if any(_overlaps(part, id_col, *r) for r in ranges_by_period[part.period])
    ]
    range_filters = (
        col(id_col).between(min(ids), max(ids)) for ids in bounds_by_segment.values()
    )
    return table.scan(matching_parts).filter(reduce(or_, range_filters, lit(False)))


def get_parts_after(
    table: Table, id_col: str, high_watermark: int
) -> list[PartitionMetadata]:
    """Return the partitions that may contain an ``id_col`` value above ``high_watermark``."""
    return [
        part
        for part in table.parts()
        if _overlaps(part, id_col, high_watermark + 1, 2**63)
    ]


def scan_rows_after(table: Table, id_col: str, high_watermark: int) -> DataFrame:
    return table.scan(get_parts_after(table, id_col, high_watermark)).filter(
        col(id_col) > high_watermark
    )


def filter_new_rows(
    table: Table, batch: DataFrame, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the batch rows whose key is not yet in their partition. ``key_cols`` defaults to the table's key."""
    key_cols = list(key_cols or table.schema.key)
    if not table.parts():
        return batch
    if key_cols[0] in table.schema.id_columns:
        return batch.join(
            scan_overlapping_rows(table, batch, key_cols[0]), key_cols, "left_anti"
        )
    return batch.join(
        table.read(collect_periods(batch, table.schema)), key_cols, "left_anti"
    )


def append_new(
    table: Table, batch: DataFrame, label: str = "", notes: CommitMetadata | None = None
) -> int:
    """Append the rows whose key is not yet in the table."""
    return table.append(filter_new_rows(table, batch), label, notes)


def append_to_partitions(table: Table, batch: DataFrame) -> set[str]:
    """Append the rows whose key is not in any partition the batch touches, and return those partitions' periods.

    Partitions outside the batch's ID range are pruned, so a batch with an entirely new ID range skips the anti-join.
    """
    key_cols = list(table.schema.key)
    id_ranges = (
        batch.groupBy(period_column(table.schema))
        .agg(F.min(key_cols[0]), F.max(key_cols[0]))
        .collect()
    )
    periods = {period for period, _, _ in id_ranges}
    parts, ids = table.parts(periods), [
        bound for _, *bounds in id_ranges for bound in bounds if bound is not None
    ]
    if ids and key_cols[0] in table.schema.id_columns:
        min_id, max_id = min(ids), max(ids)
        parts = [part for part in parts if _overlaps(part, key_cols[0], min_id, max_id)]
    table.append(
        batch.join(table.scan(parts), key_cols, "left_anti") if parts else batch
    )
    return periods


def upsert(
    table: Table, batch: DataFrame, label: str = "", notes: CommitMetadata | None = None
) -> int:
    """Upsert rows by key, rewriting only the partitions they belong to."""
    periods = collect_periods(batch, table.schema)
    unchanged_rows = table.read(periods).join(
        batch, list(table.schema.key), "left_anti"
    )
    return table.replace(unchanged_rows.unionByName(batch), periods, label, notes=notes)


def get_partition_versions(table: Table) -> dict[str, str]:
    """Map each period to the write that last modified it. Derived tables store this for change detection."""
    return {part.period: part.write for part in table.parts()}


def find_changed_partitions(
    previous: Mapping[str, str], current: Mapping[str, str]
) -> set[str]:
    """Return the periods written or emptied between two snapshots from :func:`get_partition_versions`."""
    return {period for period, _ in previous.items() ^ current.items()}


def _overlaps(part: PartitionMetadata, id_col: str, min_id: int, max_id: int) -> bool:
    # A write has no min/max range if the column is missing or entirely null.
    id_range = part.ranges.get(id_col)
    return bool(id_range) and id_range[0] <= max_id and min_id <= id_range[1]
