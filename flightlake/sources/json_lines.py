"""Read and write JSON Lines, the import format used by document stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.schemas import TableSchema

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def append_documents(documents: DataFrame, path: str) -> None:
    """Append documents to a directory as JSON Lines, including null fields."""
    documents.write.options(**_TIMESTAMP_OPTIONS).json(
        path, mode="append", ignoreNullFields=False
    )


def read_documents(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read JSON Lines documents, failing on records that do not match the schema instead of returning nulls."""
    return spark.read.options(**_TIMESTAMP_OPTIONS).json(
        path, schema=schema.ddl, mode="FAILFAST"
    )
