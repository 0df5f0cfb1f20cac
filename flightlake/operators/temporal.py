"""Sort-based as-of and range joins that avoid pairwise comparisons.

Both sides are first aggregated to distinct seconds per key and then partitioned into time slices. The work per task
is therefore bounded by the slice length, not by the number of rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from flightlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    ceil_epoch_seconds,
)
from flightlake.operators.relational import all_not_null, union_batches
from flightlake.operators.skew import salted_join
from flightlake.operators.sliced_window import SlicedWindow

_RANGE_SLICE_SECONDS = 12 * SECONDS_PER_HOUR


def latest_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    as_of_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Find the latest event for each distinct ``key`` and ``as_of_col`` timestamp in ``probes``.

    ``order_by`` lists the events' timestamp column followed by tie-breakers, where the highest value is chosen. An
    event is effective from its timestamp, inclusive. Probe timestamps must be whole seconds. The result has ``key``,
    ``as_of_col``, the probe count as ``matches``, and the event's other columns in the struct ``output_col``, which
    is null if there is no event at or before the probe.
    """
    event_time_col = order_by[0]
    event_struct = struct(
        *order_by,
        *(column for column in events.columns if column not in (key, *order_by)),
    )
    latest_per_second = (
        events.filter(all_not_null([key, event_time_col]))
        .groupBy(key, ceil_epoch_seconds(event_time_col).alias("_second"))
        .agg(F.max(event_struct).alias("_event"))
        .withColumn("_is_probe", lit(False))
    )
    probe_counts = (
        probes.groupBy(key, unix_seconds(as_of_col).alias("_second"))
        .agg(count("*").alias("matches"))
        # Always true, but stops the count being pruned from either read of the window, so both reuse this shuffle.
        .filter(col("matches") > 0)
        .withColumn("_is_probe", lit(True))
    )
    window = SlicedWindow(
        [key], ["_second", "_is_probe"], floor(col("_second") / SECONDS_PER_DAY)
    )
    return (
        window.running_max(
            union_batches(latest_per_second, probe_counts), output_col, col("_event")
        )
        .filter("_is_probe")
        .select(
            key, timestamp_seconds("_second").alias(as_of_col), "matches", output_col
        )
    )


def with_range_totals(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    spread_by: str = "id",
) -> DataFrame:
    """Add the sums of the integer ``measures`` over the events that match each row's keys and time range.

    Rows define their range with ``first_second`` and ``last_second``, both inclusive; an empty range ends one
    second before it starts. Events have a ``second`` column. Each sum is the running total at the end of the range
    minus the running total just before its start, so rows and events are never joined pairwise.
    """
    range_keys = [*keys, "first_second", "last_second"]

    def slice_index(column: str) -> Column:
        return floor(col(column) / _RANGE_SLICE_SECONDS)

    totals_per_second = (
        events.groupBy(*keys, "second")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumn("_slice", slice_index("second"))
    )
    signed_endpoints = stack(
        lit(2), col("first_second") - 1, lit(-1), col("last_second"), lit(1)
    )
    probes = (
        df.groupBy(*range_keys)
        .agg(count("*").alias("matches"))
        .withColumn(
            "_slice",
            explode(sequence(slice_index("first_second"), slice_index("last_second"))),
        )
        .select("*", signed_endpoints.alias("second", "_sign"))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("second", asc_nulls_first("_sign"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_totals = (
        union_batches(totals_per_second, probes)
        .withColumns(
            {
                measure: F.sum(measure).over(running_window) * col("_sign")
                for measure in measures
            }
        )
        .filter(isnotnull("_sign"))
        .groupBy(*range_keys)
        .agg(
            F.max("matches").alias("matches"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
    )
    return salted_join(df, range_totals, range_keys, "left", spread_by).fillna(
        0, list(measures)
    )
