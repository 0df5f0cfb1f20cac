"""Read input tables, each stored as a ``<table>.parquet`` file or directory under one data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructType

from flightlake.functions.numbers import nan_to_null
from flightlake.schemas import FLIGHT_HISTORY, FLIGHTS, TableSchema
from flightlake.session import resolve_hadoop_path
from flightlake.sources.periods import periods_between
from flightlake.sources.table import Table


def has_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, f"{data_dir}/{schema.name}.parquet")
    return fs.exists(hadoop_path) or Table(spark, data_dir, schema).exists()


def read_table(
    spark: SparkSession,
    data_dir: str,
    schema: TableSchema,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Read a table with its declared schema, treating NaN as null.

    ``data_dir`` may also be a warehouse, so that reports can run on loaded tables. In that case, flight history is
    read instead of the flights feed, and daily partitions are pruned to ``date_range`` (inclusive).
    """
    table = Table(spark, data_dir, FLIGHT_HISTORY if schema is FLIGHTS else schema)
    if table.exists():
        return table.read(
            date_range and periods_between(table.periods(), *date_range)
        ).select(schema.columns)
    return _replace_nan_with_null(
        spark.read.schema(schema.ddl).parquet(f"{data_dir}/{schema.name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *schemas: TableSchema
) -> list[DataFrame]:
    return [read_table(spark, data_dir, schema) for schema in schemas]


def stream_table(
    spark: SparkSession, data_dir: str, schema: TableSchema, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, processing the oldest files first."""
    # File streams accept only a directory or a glob. Using a glob lets the name match a single file too.
    path_glob = f"{data_dir}/{{{schema.name}.parquet}}"
    reader = spark.readStream.schema(schema.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files over a week older than the newest one, which could skip backfilled files.
    return _replace_nan_with_null(
        reader.option("maxFileAge", "36500d").parquet(path_glob)
    )


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    replacements = {}
    for field in df.schema:
        if field.dataType == DoubleType():
            replacements[field.name] = nan_to_null(field.name)
        elif isinstance(field.dataType, StructType):
            struct = col(field.name)
            for nested_field in field.dataType:
                if nested_field.dataType == DoubleType():
                    struct = struct.withField(
                        nested_field.name,
                        nan_to_null(f"{field.name}.{nested_field.name}"),
                    )
            replacements[field.name] = struct
    return df.withColumns(replacements) if replacements else df
