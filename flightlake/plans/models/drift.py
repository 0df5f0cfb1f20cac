"""Measure weekly feature drift relative to the models' training period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    rint,
    signum,
    stack,
    weekday,
    when,
    zeroifnull,
)

from flightlake.functions.numbers import nan_to_null
from flightlake.operators.relational import union_batches
from flightlake.operators.sliced_window import SlicedWindow
from flightlake.operators.staging import materialize, temporary_stages
from flightlake.plans.enrichment.features import (
    DELAY_FEATURES,
    FEATURE_INPUTS,
    delay_features,
)
from flightlake.plans.models.late_arrival import CUTOFF
from flightlake.plans.sizing import with_sized_session
from flightlake.schemas import FLIGHTS
from flightlake.sources.inputs import read_table
from flightlake.sources.warehouse import Warehouse

NUMERIC_FEATURES = [
    name
    for name, field in DELAY_FEATURES.fields.items()
    if field.type in ("int", "double")
]
CATEGORICAL_FEATURES = [
    name
    for name, field in DELAY_FEATURES.fields.items()
    if field.type in ("string", "boolean")
]

_GROUP_KEYS = ["week_start", "feature"]
# Approximate width of the slices used to sort distinct numeric values, relative to their magnitude.
_SLICE_WIDTH = 2.0**-10


def count_feature_values(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Count each ``number`` or ``text`` value, including nulls, per ``week_start`` and ``feature``."""

    def build_stack_row(name: str) -> tuple:
        if name in numeric_cols:
            return (
                lit(name),
                nan_to_null(col(name).cast("double")),
                lit(None).cast("string"),
            )
        return lit(name), lit(None).cast("double"), col(name).cast("string")

    stack_args = [
        expr
        for name in (*numeric_cols, *categorical_cols)
        for expr in build_stack_row(name)
    ]
    unpivoted = df.select(
        "week_start",
        stack(lit(len(stack_args) // 3), *stack_args).alias(
            "feature", "number", "text"
        ),
    )
    return unpivoted.groupBy(unpivoted.columns).count()


def feature_drift(counts: DataFrame) -> DataFrame:
    """Compare each week's :func:`count_feature_values` output with the baseline (rows with a null ``week_start``).

    ``distance`` is the exact Kolmogorov-Smirnov statistic for numeric features and the total variation distance for
    categorical ones. It excludes nulls, whose shares are reported separately, and is null if either side has no
    non-null values.
    """
    is_baseline = isnull("week_start")
    count = col("count")
    non_null_count = F.sum(when(isnotnull("number") | isnotnull("text"), count)).alias(
        "known"
    )
    totals = materialize(
        counts.groupBy(_GROUP_KEYS).agg(F.sum(count).alias("flights"), non_null_count)
    )
    totals = totals.withColumn(
        "null_share", (col("flights") - zeroifnull("known")) / col("flights")
    )
    baseline = totals.filter(is_baseline).select("feature", "null_share", "known")
    baseline = baseline.toDF("feature", "baseline_null_share", "base_known")
    weekly_totals = totals.filter(~is_baseline).join(baseline, "feature", "left")

    # Both distances only need evaluating at values observed in the week, so the baseline is never replicated per week.
    d_plus = col("through") / col("known") - col("base_through") / col("base_known")
    d_minus = col("base_before") / col("base_known") - col("before") / col("known")
    excess_share = greatest(
        count / col("known") - zeroifnull("base_count") / col("base_known"), lit(0.0)
    )
    distances = (
        comparison_df.join(weekly_totals.dropna(subset="base_known"), _GROUP_KEYS)
        .groupBy(_GROUP_KEYS)
        .agg(distance.alias("distance"))
        for comparison_df, distance in [
            (
                _compute_cumulative_counts(counts.dropna(subset="number")),
                F.max(greatest(d_plus, d_minus)),
            ),
            (_join_baseline(counts.dropna(subset="text")), F.sum(excess_share)),
        ]
    )
    return weekly_totals.join(union_batches(*distances), _GROUP_KEYS, "left").select(
        *_GROUP_KEYS, "flights", "null_share", "baseline_null_share", "distance"
    )


@with_sized_session(FLIGHTS, *FEATURE_INPUTS)
def monitor_feature_drift(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Publish the weekly drift in each feature's distribution and null share, relative to flights before ``cutoff``.

    A spike in the null share suggests a failing source; a growing distance suggests the model is becoming stale.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    flight_date = col("flight_date")
    flights = read_table(spark, data_dir, FLIGHTS).filter(
        isnotnull("departure_schedule_date")
    )
    with temporary_stages():
        features = delay_features(
            flights, *warehouse.current_tables(data_dir, *FEATURE_INPUTS)
        )
        weekly_features = features.withColumn(
            "week_start",
            when(flight_date >= cutoff, date_sub(flight_date, weekday(flight_date))),
        )
        counts = materialize(
            count_feature_values(
                weekly_features, NUMERIC_FEATURES, CATEGORICAL_FEATURES
            )
        )
        return warehouse.hand_over("feature_drift", feature_drift(counts))


def _join_baseline(categorical_counts: DataFrame) -> DataFrame:
    baseline = categorical_counts.filter(isnull("week_start")).selectExpr(
        "feature", "text", "count AS base_count"
    )
    return categorical_counts.dropna(subset="week_start").join(
        baseline, ["feature", "text"], "left"
    )


def _compute_cumulative_counts(numeric_counts: DataFrame) -> DataFrame:
    """Add exclusive (``before``) and inclusive (``through``) cumulative counts per value, for the week and the baseline."""
    number, count = col("number"), col("count")
    slice_by = rint(signum(number) * log1p(F.abs(number)) / _SLICE_WIDTH) + 0.0
    baseline_count = F.sum(when(isnull("week_start"), count).otherwise(0)).alias(
        "count"
    )
    baseline = numeric_counts.groupBy("feature", number).agg(baseline_count)
    baseline = SlicedWindow(["feature"], ["number"], slice_by).running_sum(
        baseline, "base_through", count
    )
    weekly_counts = SlicedWindow(_GROUP_KEYS, ["number"], slice_by).running_sum(
        numeric_counts.dropna(subset="week_start"), "through", count
    )
    return weekly_counts.withColumn("before", col("through") - count).join(
        baseline.withColumn("base_before", col("base_through") - count).drop("count"),
        ["feature", "number"],
    )
