"""Tests for the positional index and benchmark contamination detection."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from flightlake.llm.queries import benchmark_overlap


def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, monkeypatch):
    session = spark.newSession()
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if writer._df.sparkSession is session:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(
        benchmark_overlap(session, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(plans) > 3 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
