"""Estimate table sizes from Spark's query plan statistics, without reading any rows."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    return (
        _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hint_hash_join(lookup_df: DataFrame) -> DataFrame:
    """Have a narrow table joined by hash even if it is too large to broadcast, so that the other side is not sorted."""
    return lookup_df if fits_broadcast(lookup_df) else lookup_df.hint("shuffle_hash")


def get_source_sizes(df: DataFrame) -> list[int]:
    """Return the stored size in bytes of each source in the DataFrame's query plan."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [_plan_size_bytes(sources.apply(i)) for i in range(sources.size())]


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
