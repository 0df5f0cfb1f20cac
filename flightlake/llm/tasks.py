"""Helpers for running vectorised Python functions on size-bounded Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlake.llm.arrays import group_start_mask
from flightlake.session import resolve_hadoop_path, make_scratch_path, task_count

# Keep blocks small: intermediate arrays can be tens of times the size of the block.
BLOCK_BYTES = 2 * 2**20

Columns = Mapping[str, Any]

_shipped_apps: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package via shared storage so that executors can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_apps:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{make_scratch_path(spark, 'library')}.zip"
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        stream = fs.create(hadoop_path, False)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(path)
        _shipped_apps.add(spark.sparkContext.applicationId)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about ``size`` bytes of ``text``, exceeding that by at most one row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            group_start_mask((np.cumsum(lengths) - lengths) // size)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    ship_library(rows.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _worker_memory_scope():
            yield from (
                _to_record_batch(columns, arrow_schema) for columns in function(batches)
            )

    return rows.mapInArrow(process_partition, schema)


def map_blocks(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to each size-bounded block of a DataFrame that has a ``text`` column."""
    return map_partitions(
        rows, lambda batches: map(function, iter_text_blocks(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Run ``applyInArrow`` per group, in at least ``tasks`` partitions if given. The caller must bound group sizes."""
    ship_library(rows.sparkSession)
    if tasks is not None:
        rows = rows.repartition(max(tasks, task_count(rows.sparkSession)), *keys)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        with _worker_memory_scope() if group.nbytes > BLOCK_BYTES else nullcontext():
            return pa.table(_to_record_batch(function(group), arrow_schema))

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


@contextmanager
def _worker_memory_scope() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release unused memory on exit as workers are reused."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
