"""Helpers that control where and how often intermediate results are computed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    monotonically_increasing_id,
    struct,
)

from flightlake.operators.sizes import hint_hash_join
from flightlake.session import resolve_hadoop_path, make_scratch_path

_SMALL_BYTES_PER_CORE = 16 * 2**20

_staged_paths: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "staged", default=None
)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing the rows to the shared scratch directory and reading them back.

    Unlike a checkpoint, the result has accurate size statistics, which Spark uses to decide whether to broadcast it.
    """
    return _stage(rows, make_scratch_path(rows.sparkSession, "stage"))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    return IterationCheckpointer().materialize(rows, **metrics)


def materialize_distinct(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but deduplicate by ``key``. Use for large rows, which ``dropDuplicates`` would sort.

    Duplicates are identified from the keys alone, and the full rows are only streamed through an anti join.
    """
    staged = materialize(rows.withColumn("_place", monotonically_increasing_id()))
    key_stats = staged.groupBy(col(key).alias("_key")).agg(
        F.min("_place").alias("_first"), count("*").alias("_rows")
    )
    is_duplicate = col(key).eqNullSafe(col("_key")) & (col("_place") > col("_first"))
    return staged.join(
        hint_hash_join(materialize(key_stats.filter("_rows > 1"))),
        is_duplicate,
        "left_anti",
    ).drop("_place")


class IterationCheckpointer:
    """Materializes each state of an iterative algorithm and deletes it once the next state is written."""

    def __init__(self) -> None:
        self._previous: str | None = None

    def materialize(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_with_metrics`, but invalidates the DataFrame returned by the previous call."""
        spark = rows.sparkSession
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(value.alias(name) for name, value in metrics.items())
            )
        staged = _stage(rows, path := make_scratch_path(spark, "stage"))
        if self._previous:
            _remove_staging_dir(spark, self._previous)
        self._previous = path
        return staged, observation.get if metrics else {}

    def advance(self, step: Callable[..., DataFrame], *args: Any) -> DataFrame:
        """Materialize the result of ``step`` as the next state, and delete any intermediate data the step staged."""
        outer_context = copy_context()
        with temporary_stages():
            return outer_context.run(self.materialize, step(*args))[0]


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the data that :func:`materialize` staged inside the block or decorated function.

    Use this for work that ends in a write. DataFrames created inside can no longer be read afterwards.
    """
    staged_paths: list[tuple[SparkSession, str]] = []
    token = _staged_paths.set(staged_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for spark, path in staged_paths:
            _remove_staging_dir(spark, path)


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition a micro-batch, or a scan of only a few small files, to one partition per core.

    Use this for rows that are expensive to process relative to their size, such as highly compressed text that is
    yet to be parsed. Larger scans are already parallel and are not shuffled.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Counting through the Python method would fetch every file name from the JVM, one call at a time.
    if rows.isStreaming or len(rows._jdf.inputFiles()) >= cores:
        return rows
    input_paths = (
        resolve_hadoop_path(spark, unquote(uri)) for uri in rows.inputFiles()
    )
    total_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in input_paths
    )
    return (
        rows.repartition(cores) if total_bytes < cores * _SMALL_BYTES_PER_CORE else rows
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that downstream filters reuse their values.

    With a plain projection, predicate pushdown would copy their expressions into every filter pushed below it.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def _stage(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    if (staged_paths := _staged_paths.get()) is not None:
        staged_paths.append((rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_staging_dir(spark: SparkSession, path: str) -> None:
    """Delete a randomly named staging directory created by this module, leaving the shared scratch directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
