"""Scale a job's partition count with its input size to keep tasks small.

Flight and weather rows take about 15 bytes each in Parquet, and over ten times that during a sort. Spark's default
input split size and a fixed number of shuffle partitions would therefore exhaust task memory and spill to disk.
"""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from flightlake.schemas import TableSchema
from flightlake.session import resolve_hadoop_path, create_isolated_session

STORED_BYTES_PER_PARTITION = 4 * 2**20
_MAX_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}

Job = Callable[..., DataFrame]


def with_sized_session(*schemas: TableSchema) -> Callable[[Job], Job]:
    """Decorate a job to run in a session sized for the given tables by :func:`get_sized_session`.

    The tables are looked up in the directories passed as the job's ``*_dir`` arguments.
    """

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
            bound_args = inspect.signature(job).bind(spark, *args, **kwargs).arguments
            directories = {
                directory
                for name, directory in bound_args.items()
                if name.endswith("_dir") and directory
            }
            table_paths = (
                f"{directory}/{schema.name}"
                for directory in directories
                for schema in schemas
            )
            total_bytes = sum(
                _stored_bytes(spark, path) + _stored_bytes(spark, f"{path}.parquet")
                for path in table_paths
            )
            return job(get_sized_session(spark, total_bytes), *args, **kwargs)

        return wrapper

    return decorator


def get_sized_session(spark: SparkSession, stored_bytes: int) -> SparkSession:
    """Return a session tuned to keep tasks small for ``stored_bytes`` of input, or ``spark`` as is for small inputs."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = math.ceil(stored_bytes / STORED_BYTES_PER_PARTITION)
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return spark
    session = create_isolated_session(spark)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    session.conf.set(
        "spark.sql.shuffle.partitions", max(shuffle_partitions, required_partitions)
    )
    for conf_key, max_bytes in _MAX_SIZE_SETTINGS.items():
        session.conf.set(
            conf_key,
            min(parse_bytes(spark.conf.get(conf_key, str(max_bytes))), max_bytes),
        )
    return session


def _stored_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )
