"""Rates, causes, rankings and trends from the monthly statistics. Rates are always ratios of sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    col,
    desc,
    element_at,
    grouping_id,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    try_divide,
    when,
)

from flightlake.functions.numbers import safe_divide, total
from flightlake.functions.times import month_index, month_start
from flightlake.operators.relational import all_not_null
from flightlake.schemas import DELAY_CAUSES, DELAY_STATS
from flightlake.sources.inputs import read_table

CAUSE_MINUTES = [f"{cause}_delay" for cause in DELAY_CAUSES]
CAUSE_SHARES = [f"{cause}_share" for cause in DELAY_CAUSES]

# Numerator column for each rate; the denominator is the number of flights.
RATE_COUNTS = {
    "delay_rate": "arr_del15",
    "cancel_rate": "arr_cancelled",
    "divert_rate": "arr_diverted",
}


def filter_valid_keys(stats: DataFrame) -> DataFrame:
    """Keep rows with a complete natural key and a month between 1 and 12."""
    return stats.filter(
        all_not_null(DELAY_STATS.natural_key) & col("month").between(1, 12)
    )


def get_latest_stats(stats: DataFrame) -> DataFrame:
    """Return the measures of the latest row for each month, carrier and airport."""
    measures = ["arr_flights", *RATE_COUNTS.values(), "arr_delay", *CAUSE_MINUTES]
    # Ids are unique, so all measures come from one row; separate aggregates let Spark prune unused columns.
    latest_values = (max_by(measure, "id").alias(measure) for measure in measures)
    return (
        filter_valid_keys(stats).groupBy(*DELAY_STATS.natural_key).agg(*latest_values)
    )


def rate_aggregates(prefix: str = "") -> list[Column]:
    """Return aggregate expressions for the delay, cancellation and diversion rates."""
    return [
        safe_divide(F.sum(count), F.sum("arr_flights")).alias(prefix + rate)
        for rate, count in RATE_COUNTS.items()
    ]


def compute_rate_rollup(stats: DataFrame) -> DataFrame:
    """Compute totals and rates per carrier and month, per carrier and year, per carrier and overall."""
    level = element_at(
        lit(["month", "year", "carrier", "all"]), bit_count(grouping_id()) + 1
    )
    totals = (
        get_latest_stats(stats)
        .rollup("carrier", "year", "month")
        .agg(
            level.alias("level"),
            F.sum("arr_flights").alias("flights"),
            F.sum("arr_del15").alias("late"),
            F.sum("arr_delay").alias("delay_minutes"),
            *rate_aggregates(),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def compute_cause_shares(stats: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's total delay minutes across causes, each cause's share and the main cause."""
    sums = (
        stats.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in CAUSE_MINUTES))
        .fillna(0, CAUSE_MINUTES)
    )
    minutes = array(*CAUSE_MINUTES)
    main_cause = element_at(
        lit(list(DELAY_CAUSES)), array_position(minutes, array_max(minutes)).cast("int")
    )
    return sums.withColumn("cause_minutes", total(CAUSE_MINUTES)).select(
        *keys,
        "cause_minutes",
        *(
            safe_divide(name, "cause_minutes").alias(share)
            for name, share in zip(CAUSE_MINUTES, CAUSE_SHARES)
        ),
        when(col("cause_minutes") > 0, main_cause).alias("main_cause"),
    )


def find_worst_airports(stats: DataFrame, top_n: int, min_flights: int) -> DataFrame:
    """Return each month's ``top_n`` airports by delay rate, among those with at least ``min_flights`` flights."""
    rank_window = Window.partitionBy("year", "month").orderBy(
        desc("delay_rate"), desc("flights"), "airport"
    )
    return (
        get_latest_stats(stats)
        .filter(all_not_null(["arr_flights", "arr_del15"]))
        .groupBy("year", "month", "airport")
        .agg(F.sum("arr_flights").alias("flights"), F.sum("arr_del15").alias("late"))
        .filter(col("flights") >= min_flights)
        .withColumn("delay_rate", safe_divide("late", "flights"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("year", "month", "place", "airport", "flights", "late", "delay_rate")
    )


def compute_rate_trend(stats: DataFrame) -> DataFrame:
    """Compute each month's delay rate with the previous-month, previous-year and rolling 12-month rates.

    The window frames range over calendar months, not rows, so a missing month never widens them.
    """
    is_valid = (col("arr_flights") > 0) & isnotnull("arr_del15")
    monthly_stats = get_latest_stats(stats).withColumns(
        {
            "period": month_index("year", "month"),
            "late": when(is_valid, col("arr_del15")),
            "flights": when(is_valid, col("arr_flights")),
        }
    )
    window = _monthly_window()

    def rate_over(start: int, end: int) -> Column:
        frame = window.rangeBetween(start, end)
        return try_divide(F.sum("late").over(frame), F.sum("flights").over(frame))

    return monthly_stats.select(
        "carrier",
        "airport",
        "year",
        "month",
        safe_divide("late", "flights").alias("delay_rate"),
        rate_over(-1, -1).alias("prev_month_rate"),
        rate_over(-12, -12).alias("prev_year_rate"),
        rate_over(-11, 0).alias("rate_12m"),
        F.count("flights")
        .over(window.rangeBetween(-11, 0))
        .cast("int")
        .alias("months_used"),
    )


def find_reporting_gaps(stats: DataFrame) -> DataFrame:
    """Find ranges of missing months between two reported months for each carrier and airport."""
    return (
        filter_valid_keys(stats)
        .filter(col("year").between(1, 9999) & isnotnull("arr_flights"))
        .select("carrier", "airport", month_index("year", "month").alias("period"))
        .distinct()
        .withColumn("expected", lag("period").over(_monthly_window()) + 1)
        .filter(col("expected") < col("period"))
        .select(
            "carrier",
            "airport",
            month_start("expected").alias("first_missing"),
            month_start(col("period") - 1).alias("last_missing"),
            (col("period") - col("expected")).cast("int").alias("months"),
        )
    )


def delay_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay, cancellation and diversion rates per carrier and month, with subtotals."""
    return compute_rate_rollup(read_table(spark, data_dir, DELAY_STATS))


def airport_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airport's yearly delay minutes by cause and identify the main cause."""
    return compute_cause_shares(
        get_latest_stats(read_table(spark, data_dir, DELAY_STATS)), "airport", "year"
    )


def worst_airports_by_month(
    spark: SparkSession, data_dir: str, places: int = 10, min_flights: int = 100
) -> DataFrame:
    """Rank the airports with the highest share of late arrivals in each month."""
    return find_worst_airports(
        read_table(spark, data_dir, DELAY_STATS), places, min_flights
    )


def delay_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier and airport's monthly delay rate with prior periods."""
    return compute_rate_trend(read_table(spark, data_dir, DELAY_STATS))


def delay_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing from each carrier and airport's statistics, so they can be backfilled."""
    return find_reporting_gaps(read_table(spark, data_dir, DELAY_STATS))


def _monthly_window() -> WindowSpec:
    """Return a window per carrier and airport for deduplicated statistics, which have one row per calendar month."""
    return Window.partitionBy("carrier", "airport").orderBy("period")
