"""Test the query plan properties that determine whether jobs scale on a large cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from flightlake.cli import find_jobs
from flightlake.operators.skew import balanced_join, join_aggregate, salted_join
from flightlake.operators.staging import repartition_across_cores
from flightlake.plans.schedules.requests import generate_airport_pairs
from flightlake.plans.weather.upkeep import DEFAULT_CLOCK, filter_unexpired
from flightlake.schemas import RESPONSES, WEATHER_DOCS
from flightlake.sources.inputs import read_table
from flightlake.sources.schedule_responses import parse_schedules
from tests.support.comparing import as_tuples, assert_same_rows
from tests.support.faults import create_isolated_session

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def explain_plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in as_tuples(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    df = create_isolated_session(spark, NO_BROADCAST_CONF).range(240_000)
    df = df.selectExpr("id", f"IF(id % 2 = 0, {hot_key}, id % 999) AS key")
    lookup = df.groupBy("key").agg(
        count("*").alias("matches"), F.min("id").alias("first_id")
    )
    joined = salted_join(df, lookup, ["key"], "left")
    assert_same_rows(joined, df.join(lookup.drop("matches"), "key", "left"))
    assert max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize(
    ("hot_key", "how"),
    [("7", "inner"), ("7", "left_semi"), ("-1", "left"), ("NULL", "left")],
)
def test_balanced_join_distributes_hot_key_with_multiple_or_no_matches(
    spark, hot_key, how
):
    session = create_isolated_session(spark, NO_BROADCAST_CONF)
    left_df = session.range(240_000).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, id % 999) AS key"
    )
    right_df = session.range(1800).selectExpr("id % 900 AS key", "id AS other_id")
    joined = balanced_join(left_df, right_df, ["key"], how)
    baseline = left_df.join(right_df, "key", how)
    assert joined.exceptAll(baseline).union(baseline.exceptAll(joined)).isEmpty()
    assert (
        max_partition_fraction(joined) < 0.3
        and max_partition_fraction(baseline) > 1 / 3
    )


def test_aqe_splits_skewed_partition_in_join_aggregate(spark):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = create_isolated_session(spark, NO_BROADCAST_CONF | small_partition_conf).range(
        0, 100_000, 1, 8
    )
    df = df.selectExpr("id", "IF(id % 10 > 0, -1, id) AS key")
    joined = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in explain_plan(joined)


def test_only_scans_of_few_small_files_are_repartitioned(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    few_files_path = str(tmp_path / "100% few")
    many_files_path = str(tmp_path / "many")
    spark.range(0, 1000, 1, 1).write.parquet(few_files_path)
    spark.range(0, 1000, 1, cores).write.parquet(many_files_path)

    def is_shuffled(path):
        return "Exchange" in explain_plan(
            repartition_across_cores(spark.read.parquet(path))
        )

    assert (is_shuffled(few_files_path), is_shuffled(many_files_path)) == (
        cores > 1,
        False,
    )
    monkeypatch.setattr("flightlake.operators.staging._SMALL_BYTES_PER_CORE", 1)
    assert not is_shuffled(few_files_path)


def test_airport_pairs_are_evenly_partitioned_without_cross_join(spark):
    pairs = generate_airport_pairs(
        spark.range(0, 400, 1, 1).select(col("id").cast("string").alias("iata_code"))
    )
    assert pairs.distinct().count() == pairs.count() == 400 * 399
    assert max_partition_fraction(pairs) < 0.25
    assert not re.search("Cartesian|NestedLoop", explain_plan(pairs))


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("flight_delays", "terminal|route_id|carrier"),
        ("punctuality_cube", "terminal|real_departure"),
        ("worst_airports_by_month", "_name|_ct|_delay"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, job, unread):
    schemas = re.findall(
        "ReadSchema: (.*)", explain_plan(find_jobs()[job](spark, sample_dir))
    )
    assert schemas and not any(re.search(unread, schema) for schema in schemas)


def test_reading_nan_as_null_preserves_nested_schema_pruning(spark, sample_dir):
    visibility = read_table(spark, sample_dir, WEATHER_DOCS).select(
        "weather.visibility"
    )
    assert "ReadSchema: struct<weather:struct<visibility:int>>" in explain_plan(
        visibility
    )


def test_retention_filter_is_pushed_down(spark, sample_dir):
    unexpired = filter_unexpired(
        read_table(spark, sample_dir, WEATHER_DOCS), DEFAULT_CLOCK
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(timestamp", explain_plan(unexpired)
    )


@pytest.mark.parametrize("parse", [parse_schedules])
def test_bodies_are_parsed_once_and_endpoint_filter_is_pushed_down(
    spark, sample_dir, parse
):
    plan = explain_plan(
        parse(read_table(spark, sample_dir, RESPONSES)).filter("rule IS NULL")
    )
    assert plan.count("parseJson") == 1
    assert re.search(r"PushedFilters: .*EqualTo\(endpoint", plan)
