"""Profile the observed JSON structure of API responses."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, timestamp_micros, unix_micros

from flightlake.operators.staging import repartition_across_cores
from flightlake.plans.quality import json_shapes
from flightlake.schemas import RESPONSES
from flightlake.sources.inputs import read_table
from flightlake.sources.responses import OK

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(json_shapes)

_PARTIAL_PROFILE_SCHEMA = "endpoint string, path string, json_type string, occurrences bigint, responses bigint, first bigint, last bigint"


def profile_json_structure(responses: DataFrame) -> DataFrame:
    """Return occurrence and response counts and first/last seen timestamps per endpoint, JSON path and type."""
    bodies = (
        responses.filter((col("status") == OK) & isnotnull("body"))
        .dropDuplicates(["response_id"])
        .select("endpoint", unix_micros("fetched_at").alias("fetched"), "body")
    )
    return (
        repartition_across_cores(bodies)
        .mapInArrow(json_shapes.profile_batches, _PARTIAL_PROFILE_SCHEMA)
        .groupBy("endpoint", "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("responses").alias("responses"),
            timestamp_micros(F.min("first")).alias("first_seen"),
            timestamp_micros(F.max("last")).alias("last_seen"),
        )
    )


def response_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types of each endpoint to detect mixed object/array fields and schema drift."""
    return profile_json_structure(read_table(spark, data_dir, RESPONSES))
