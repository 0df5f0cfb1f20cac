"""Test helpers for injecting write failures, recording table scans and overriding session configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from flightlake.sources.folders import VersionedFolder
from flightlake.sources.table import PartitionMetadata, Table
from flightlake.sources.warehouse import Warehouse

_original_new_version = VersionedFolder.new_version
# Maps each folder whose write should fail to whether the write is published before the failure.
_pending_faults: dict[str, bool] = {}
# Maps a warehouse root to a callback that returns the same flag for each write, or None for no failure.
_fault_callbacks: dict[str, Callable[[str], bool | None]] = {}


@contextmanager
def stoppable_version(folder: VersionedFolder, *arguments: object) -> Iterator[str]:
    """Wrap ``VersionedFolder.new_version`` with fault injection. Replaces the original in all tests."""
    published = _pending_faults.get(folder.path)
    for root, callback in list(_fault_callbacks.items()):
        published = callback(folder.path) if folder.path.startswith(root) else published
    with _original_new_version(folder, *arguments) as path:
        yield path
        if published is False:
            raise RuntimeError("stopped by the test")
    if published:
        raise RuntimeError("stopped by the test")


@contextmanager
def stopped_while_writing(
    warehouse: Warehouse, table_name: str, published: bool = False
) -> Iterator[None]:
    """Inject and expect a failure once the block has written the table's files, before or after publishing them."""
    path = warehouse.folder(table_name).path
    _pending_faults[path] = published
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _pending_faults[path]


def run_with_restarts(
    warehouse: Warehouse, job: Callable[[], DataFrame], *table_names: str
) -> DataFrame:
    """Rerun a job to completion, failing it twice per table: before and after publishing the table's first write."""
    faults_by_path = {
        warehouse.folder(name).path: [True, False] for name in table_names
    }
    _fault_callbacks[warehouse.root] = lambda path: (
        faults_by_path[path].pop() if faults_by_path.get(path) else None
    )
    try:
        while any(faults_by_path.values()):
            with pytest.raises(Exception, match="stopped by the test"):
                job()
    finally:
        del _fault_callbacks[warehouse.root]
    return job()


@contextmanager
def opened_parts(
    warehouse: Warehouse, table_name: str = ""
) -> Iterator[list[PartitionMetadata]]:
    """Record the partitions scanned within the block, for the given table or for all tables by default."""
    scanned_partitions, original_scan = [], Table.scan

    def record_scan(table: Table, parts: list[PartitionMetadata]) -> DataFrame:
        if table.folder.path == warehouse.folder(table_name or table.schema.name).path:
            scanned_partitions.extend(parts)
        return original_scan(table, parts)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "scan", record_scan)
        yield scanned_partitions


@contextmanager
def opened_periods(warehouse: Warehouse, table_name: str) -> Iterator[set[str]]:
    """Record the table's periods scanned within the block. The set is only populated after the block exits."""
    periods = set()
    with opened_parts(warehouse, table_name) as partitions:
        yield periods
    periods.update(partition.period for partition in partitions)


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a separate session so that its configuration does not leak into other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
