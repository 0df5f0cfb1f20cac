"""Validate weather responses and documents against the declared document schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    inline,
    isnotnull,
    isnull,
    size,
    when,
)

from flightlake.schemas import RESPONSES, WEATHER_DOCS, WEATHER_READINGS
from flightlake.sources.inputs import read_table
from flightlake.sources.warehouse import Warehouse
from flightlake.sources.weather_responses import parse_weather, problem

REQUIRED_FIELDS = ("airport", "timestamp", "valid_until", "weather")


def validate_weather(weather_docs: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing missing required fields and non-string (null) weather conditions."""
    reading_fields = [f"weather.{reading}" for reading in WEATHER_READINGS]
    findings = array(
        *(when(isnull(field), problem(field, "missing")) for field in REQUIRED_FIELDS),
        *(
            when(isnotnull("weather") & isnull(field), problem(field, "missing"))
            for field in reading_fields
        ),
        when(
            exists("weather.conditions", isnull),
            problem("weather.conditions", "wrong_type"),
        ),
    )
    return weather_docs.withColumn("problems", array_compact(findings))


def validate_weather_documents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the stored documents to valid and invalid partitions, and return the validation errors."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated_df = validate_weather(warehouse.current(WEATHER_DOCS, data_dir))
    validation_status = when(size("problems") == 0, "valid").otherwise("invalid")
    validated_df = validated_df.withColumn("verdict", validation_status)
    with warehouse.folder("validated_weather").new_version() as path:
        validated_df.write.parquet(path, partitionBy="verdict")
    written_df = spark.read.schema(validated_df.schema).parquet(path)
    return written_df.filter(col("verdict") == "invalid").select(
        "doc_id", inline("problems")
    )


def validate_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields in successful weather responses that do not conform to the document schema."""
    parsed_df = parse_weather(read_table(spark, data_dir, RESPONSES))
    return parsed_df.select("response_id", inline("problems")).distinct()
