"""Spark session configuration and helpers for the checkpoint directory shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hub airports skew join partitions. Splitting them is worth an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has min/max statistics for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming queries never drop late rows, so state is never evicted and should be kept off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The JVM's case mapping is enough for flight numbers; ICU's takes seconds to load in every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("flightlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark):
        # In local mode, listing daily partitions on the driver is faster than launching a job to do it.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
    return spark


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but its own temporary views."""
    session = spark.newSession()
    settings = spark.conf.getAll
    for key, value in settings.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


@contextmanager
def arrow_batches_within(spark: SparkSession, largest_bytes: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``largest_bytes`` for actions in the block. Rows are never split.

    An existing lower limit is left unchanged. Otherwise, the previous setting is restored on exit.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES, None)
    if (
        previous_limit
        and spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            previous_limit
        )
        <= largest_bytes
    ):
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES, largest_bytes)
    try:
        yield
    finally:
        if previous_limit:
            spark.conf.set(_ARROW_BATCH_BYTES, previous_limit)
        else:
            spark.conf.unset(_ARROW_BATCH_BYTES)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when Spark cannot estimate the workload from the input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to reduce executor idle time.

    All actions finish before the first error, if any, is raised. They inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the same credentials as Spark's I/O."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_subdirectories(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subdirectory names, or an empty list if the path does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightlake-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/flightlake/{prefix}-{uuid.uuid4().hex}"
