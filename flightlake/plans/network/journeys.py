"""Compute earliest arrival times from the flight schedule, including connecting flights."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    isnotnull,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from flightlake.functions import ColumnOrName, as_column
from flightlake.functions.times import SECONDS_PER_DAY
from flightlake.operators.relational import union_batches
from flightlake.operators.skew import make_fan_out_joiner
from flightlake.operators.staging import (
    IterationCheckpointer,
    evaluate_once,
    materialize,
)
from flightlake.plans.flights.facts import build_flight_facts, with_utc_timestamps
from flightlake.plans.flights.traffic import SHORTEST_CONNECTION
from flightlake.schemas import AIRPORTS, FLIGHTS, ROUTES
from flightlake.sources.inputs import read_tables


def build_scheduled_legs(
    flights: DataFrame, routes: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the earliest ``arrival`` (epoch seconds) and number of ``flights`` per airport pair and ``departure``."""
    utc_facts = with_utc_timestamps(
        build_flight_facts(flights),
        routes,
        airports,
        "scheduled_departure",
        "scheduled_arrival",
    )
    epoch_cols = {
        event: unix_seconds(f"scheduled_{event}_utc")
        for event in ("departure", "arrival")
    }
    return (
        evaluate_once(utc_facts, **epoch_cols)
        .filter(col("arrival") > col("departure"))
        .groupBy("origin", "destination", "departure")
        .agg(F.min("arrival").alias("arrival"), count("*").alias("flights"))
    )


def find_busiest_origin(legs: DataFrame) -> str | None:
    totals = legs.groupBy("origin").agg(F.sum("flights").alias("flights"))
    return totals.agg(min_by("origin", struct(-col("flights"), "origin"))).first()[0]


def build_daily_departures(legs: DataFrame) -> DataFrame:
    """Return the candidate onward legs for each ``origin`` and UTC ``day``.

    Candidates are that day's legs plus one synthetic leg per destination, which departs at the end of the day and
    has the earliest arrival among legs on later days. A single equi-join on origin and day can then find the best
    onward legs, regardless of layover length.
    """
    pair_keys = ["origin", "destination"]
    daily_legs = legs.select(
        *pair_keys, _epoch_day("departure").alias("day"), "departure", "arrival"
    )
    layover_days = legs.select(
        col("destination").alias("origin"),
        _epoch_day(_earliest_connection_time("arrival")).alias("day"),
    ).distinct()
    layovers = layover_days.join(
        legs.select(pair_keys).distinct(), "origin"
    ).withColumn("waits", lit(True))
    later_days_window = (
        Window.partitionBy(*pair_keys)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overnight_legs = (
        union_batches(daily_legs, layovers)
        .groupBy(*pair_keys, "day")
        .agg(F.min("arrival").alias("arrival"), bool_or("waits").alias("waits"))
        .withColumns(
            {
                "arrival": F.min("arrival").over(later_days_window),
                "departure": (col("day") + 1) * SECONDS_PER_DAY,
            }
        )
        .filter(col("waits") & isnotnull("arrival"))
    )
    return daily_legs.unionByName(overnight_legs.drop("waits"))


def compute_earliest_arrivals(legs: DataFrame, hub: str | None) -> DataFrame:
    """Return the earliest arrival at every reachable airport for each UTC departure date from ``hub``.

    Each iteration extends only the journeys that improved in the previous one, until convergence.
    """
    join_departures = make_fan_out_joiner(
        materialize(build_daily_departures(legs)), ["origin", "day"]
    )
    checkpointer = IterationCheckpointer()
    best_arrivals = (
        legs.filter(col("origin") == hub)
        .groupBy(_epoch_day("departure").alias("start_day"), "destination")
        .agg(F.min("arrival").alias("arrival"), lit(True).alias("improved"))
    )
    while True:
        best_arrivals, metrics = checkpointer.materialize(
            best_arrivals, improved=count_if("improved")
        )
        if not metrics["improved"]:
            break
        best_arrivals = _extend_journeys(best_arrivals, join_departures)
    return best_arrivals.filter(col("destination") != hub).select(
        date_from_unix_date(col("start_day").cast("int")).alias("start_date"),
        col("destination").alias("airport"),
        lit(hub).cast("string").alias("hub"),
        timestamp_seconds("arrival").alias("earliest_arrival"),
    )


def earliest_arrival_from_hub(
    spark: SparkSession, data_dir: str, hub: str | None = None
) -> DataFrame:
    """Compute the earliest arrival at each airport per departure date from ``hub`` (default: the busiest airport)."""
    legs = materialize(
        build_scheduled_legs(*read_tables(spark, data_dir, FLIGHTS, ROUTES, AIRPORTS))
    )
    return compute_earliest_arrivals(
        legs, find_busiest_origin(legs) if hub is None else hub
    )


def _extend_journeys(
    best_arrivals: DataFrame, join_departures: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    ready_time = _earliest_connection_time("arrival")
    frontier = best_arrivals.filter("improved").select(
        "start_day",
        col("destination").alias("origin"),
        ready_time.alias("ready"),
        _epoch_day(ready_time).alias("day"),
    )
    candidate_arrivals = (
        join_departures(frontier)
        .filter(col("departure") >= col("ready"))
        .select("start_day", "destination", "arrival")
    )
    return (
        union_batches(
            candidate_arrivals,
            best_arrivals.selectExpr(
                "start_day", "destination", "arrival", "arrival AS before"
            ),
        )
        .groupBy("start_day", "destination")
        .agg(
            F.min("arrival").alias("arrival"),
            (~F.min("arrival").eqNullSafe(F.min("before"))).alias("improved"),
        )
    )


def _epoch_day(epoch_seconds: ColumnOrName) -> Column:
    return floor(as_column(epoch_seconds) / SECONDS_PER_DAY)


def _earliest_connection_time(arrival_col: str) -> Column:
    return col(arrival_col) + SHORTEST_CONNECTION
