"""Compare the generic operators with brute-force results on data with hot keys, ties and nulls."""

from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lead,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
    when,
)

from flightlake.functions.geo import position
from flightlake.operators.constraints import (
    ConstraintViolationError,
    find_duplicate_keys,
    conform_to_schema,
    require_unique_keys,
    flag_violations,
)
from flightlake.operators.ids import assign_ids
from flightlake.operators.quantiles import exact_quantiles
from flightlake.operators.relational import (
    dedupe_first,
    dedupe_last,
    split_by_known_keys,
)
from flightlake.operators.sliced_window import SlicedWindow
from flightlake.operators.spatial import find_neighbours_within
from flightlake.operators.temporal import latest_as_of, with_range_totals
from flightlake.schemas import AIRPORTS, ROUTES
from tests.support.comparing import as_tuples, assert_same_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def dice():
    return Random(11)


def hot_key(rng):
    return rng.choice(["hot"] * 4 + ["a", "b", "c"])


def test_ids_are_consecutive_and_do_not_depend_on_partitioning(spark):
    df = spark.range(500).toDF("n")
    results = [
        as_tuples(assign_ids(df.repartition(num_partitions), ["n"], after=40))
        for num_partitions in (1, 7)
    ]
    assert results[0] == results[1]
    assert sorted(new_id for _, new_id in results[0]) == list(range(41, 541))


def test_deduplication_keeps_whole_rows_including_nulls(spark):
    df = spark.createDataFrame(
        [("k", 2, "x"), ("k", 1, None), ("k", 3, "a"), (None, 5, "n")],
        ["key", "n", "v"],
    )
    assert as_tuples(dedupe_first(df, ["key"], ["n"])) == [
        (None, 5, "n"),
        ("k", 1, None),
    ]
    assert as_tuples(dedupe_last(df, ["key"], ["n"], copies=F.count("*"))) == [
        (None, 5, "n", 1),
        ("k", 3, "a", 3),
    ]


def test_split_by_known_keys_rejects_null_and_empty_codes(spark):
    df = spark.createDataFrame([("A",), ("a",), ("",), (None,)], "code: string")
    valid_df, rejected_df = split_by_known_keys(
        df, df.filter("code IS DISTINCT FROM 'a'"), "code"
    )
    assert (as_tuples(valid_df), as_tuples(rejected_df)) == (
        [("A",)],
        [(None,), ("",), ("a",)],
    )


def test_conform_to_schema_fills_defaults_and_rejects_unknown_columns(spark):
    df = spark.sql("SELECT 'BBB' AS arrival_airport, 1 AS id")
    assert as_tuples(conform_to_schema(df, ROUTES)) == [(1, None, "BBB", 0, False)]
    assert as_tuples(
        conform_to_schema(df.withColumn("distance", lit(4.5)), ROUTES), "distance"
    ) == [(5,)]
    with pytest.raises(ConstraintViolationError, match="no column named days"):
        conform_to_schema(df.withColumn("days", lit(1)), ROUTES)


def test_flag_violations_allows_null_foreign_keys_but_not_null_required_values(spark):
    rows = [
        (1, "AAA", None, 0),
        (2, "AAA", "aaa", 0),
        (3, None, None, None),
        (None, "x" * 11, None, 0),
    ]
    routes = spark.createDataFrame(
        rows,
        "id: long, departure_airport: string, arrival_airport: string, distance: int",
    )
    flagged = flag_violations(
        routes, ROUTES, {AIRPORTS: spark.sql("SELECT 'AAA' AS iata_code")}
    )
    expected = [
        (None, "missing:id"),
        (1, None),
        (2, "unknown:arrival_airport"),
        (3, "missing:distance"),
    ]
    assert as_tuples(flagged, "id", "rule") == expected


def test_existing_row_takes_precedence_over_duplicate_with_smaller_id(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "b"), (4, None), (5, None)], "id: long, key: string"
    )
    existing_df = spark.createDataFrame([(9, "a")], df.schema)
    assert as_tuples(find_duplicate_keys(df, ["key"], existing_df)) == [
        (1, 9, 2),
        (3, 2, 2),
    ]


def test_duplicate_primary_key_raises(spark):
    with pytest.raises(
        ConstraintViolationError, match="routes holds the primary key 2"
    ):
        require_unique_keys({ROUTES: spark.range(3).union(spark.range(2, 4))})


def test_sliced_window_matches_native_window(spark, dice):
    rows = [
        (dice.choice([hot_key(dice), None]), n * n, dice.choice([None, 1, 5, -2]))
        for n in range(200)
    ]
    df = spark.createDataFrame(rows, "key: string, at: int, value: int")
    value = col("value")
    sliced = SlicedWindow(["key"], ["at"], floor(col("at") / 900))
    native = Window.partitionBy("key").orderBy("at")
    row = struct("at", "value")
    cases = [
        (sliced.running_sum(df, "out", value), F.sum(value).over(native)),
        (
            sliced.max_before(df, "out", value),
            F.max(value).over(native.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        (sliced.lag(df, "out", "value"), lag(row).over(native)),
        (sliced.reversed().lag(df, "out", "value"), lead(row).over(native)),
        (
            sliced.label_runs(df, "out", value < 0),
            F.max(when(value < 0, struct("at"))).over(native),
        ),
    ]
    for actual, expected in cases:
        assert_same_rows(actual, df.withColumn("out", expected))


def test_latest_as_of_finds_latest_event_with_unbounded_lookback(spark, dice):
    def random_second():
        return dice.choice([0, 1, 2, 400]) * SECONDS_PER_DAY + dice.randrange(-2, 3)

    events = [
        (hot_key(dice), random_second() * 10**6 + dice.choice([-1, 0, 0, 1]), n)
        for n in range(60)
    ]
    probes = {
        (hot_key(dice), random_second() + dice.choice([0, 0, 5 * SECONDS_PER_DAY]))
        for _ in range(150)
    }
    actual = latest_as_of(
        spark.createDataFrame(list(probes) * 2, ["key", "s"]).select(
            "key", timestamp_seconds("s").alias("at")
        ),
        spark.createDataFrame(events, ["key", "stamp", "n"]).withColumn(
            "stamp", timestamp_micros("stamp")
        ),
        "key",
        "at",
        ["stamp", "n"],
        "event",
    )
    expected = [
        (
            key,
            second,
            max(
                (e for e in events if e[0] == key and e[1] <= second * 10**6),
                default=[None],
            )[-1],
        )
        for key, second in sorted(probes)
    ]
    assert as_tuples(actual.select("key", unix_seconds("at"), "event.n")) == expected


def test_range_totals_match_self_join(spark, dice):
    def random_second():
        return dice.randrange(-3, 4) * SECONDS_PER_DAY // 2 + dice.randrange(-2, 3)

    events = [
        (
            dice.choice([hot_key(dice), None]),
            random_second(),
            dice.choice([None, 1, -7]),
        )
        for _ in range(300)
    ]
    starts = [(n, hot_key(dice), random_second()) for n in range(200)]
    ranges = [
        (
            n,
            key,
            first,
            first + dice.choice([-1, 0, 2, SECONDS_PER_DAY, 3 * SECONDS_PER_DAY]),
        )
        for n, key, first in starts
    ]
    totals = with_range_totals(
        spark.createDataFrame(ranges, ["n", "key", "first_second", "last_second"]),
        spark.createDataFrame(
            [*events, ("hot", None, 1)], "key: string, second: long, amount: int"
        ),
        ["key"],
        ["amount"],
    )
    expected = [
        (
            n,
            sum(
                amount or 0
                for k, second, amount in events
                if k == key and first <= second <= last
            ),
        )
        for n, key, first, last in ranges
    ]
    assert as_tuples(totals, "n", "amount") == expected


def test_exact_quantiles_match_numpy(spark, dice):
    value_counts = [
        (hot_key(dice), dice.randrange(-40, 40) / 4, dice.randrange(1, 4))
        for _ in range(150)
    ]
    value_counts += [("single", 3.0, 1), ("apart", -1000.0, 1), ("apart", 1000.0, 1)]
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual = exact_quantiles(
        spark.createDataFrame(value_counts, ["key", "x", "count"]),
        ["key"],
        "x",
        probabilities,
        2.0,
    )
    expected = []
    for key in {row[0] for row in value_counts}:
        values = [x for k, x, count in value_counts if k == key for _ in range(count)]
        expected.append(
            {"key": key, "count": len(values)}
            | {n: np.quantile(values, p) for n, p in probabilities.items()}
        )
    assert_same_rows(actual, expected)


def test_neighbours_are_found_across_the_pole_and_the_date_line(spark, dice):
    points = [(n, dice.uniform(88, 90), dice.uniform(-180, 180)) for n in range(30)]
    points += [
        (n, dice.uniform(-2, 2), dice.choice([-1, 1]) * dice.uniform(178, 180))
        for n in range(30, 60)
    ]
    df = spark.createDataFrame([*points, (60, None, 1.0)], ["code", "lat", "lon"])
    actual = find_neighbours_within(
        df.select("code", position("lat", "lon").alias("position")), 150
    )

    def great_circle_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = np.radians([a[1:], b[1:]])
        return 6371 * np.arccos(
            np.sin(lat_a) * np.sin(lat_b)
            + np.cos(lat_a) * np.cos(lat_b) * np.cos(lon_a - lon_b)
        )

    expected = [
        (a[0], b[0]) for a, b in permutations(points, 2) if great_circle_km(a, b) <= 150
    ]
    assert as_tuples(actual, "code", "neighbour") == expected
