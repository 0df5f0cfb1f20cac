"""Shared filtering and parsing for landed API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from flightlake.functions.json_values import (
    VariantPath,
    exceeds_parser_limits,
    parse_wrapped_json,
)
from flightlake.operators.staging import evaluate_once, repartition_across_cores

OK = 200
NOT_FOUND = 404
TOO_MANY_REQUESTS = 429

DOCUMENT = VariantPath.framed("document")

UNREADABLE = "unreadable"
BEYOND_LIMITS = "beyond_parser_limits"


def filter_successful(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter((col("endpoint") == endpoint) & (col("status") == OK))


def with_document(responses: DataFrame) -> DataFrame:
    """Parse the body into the ``document`` column read by :data:`DOCUMENT`; null unless it is one complete JSON object.

    Duplicate keys are valid JSON, and the last value takes precedence. Spark rejects them by default, so this enables
    ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return evaluate_once(
        repartition_across_cores(responses), document=parse_wrapped_json("body")
    )


def parse_failure_reason() -> Column:
    """Classify a parse failure as malformed, or possibly valid but over Spark's parser limits; null if the body parsed."""
    return when(
        isnull("document"),
        when(exceeds_parser_limits("body"), BEYOND_LIMITS).otherwise(UNREADABLE),
    )
