"""Tests for shuffling short strings into a large number of buckets."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightlake.llm import parcels
from flightlake.llm.parcels import ShufflePlan
from tests.support.comparing import as_tuples

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(
    st.lists(
        st.tuples(st.integers(0, 3), LONGS, LONGS, st.binary(max_size=9)),
        min_size=1,
        max_size=20,
    )
)
def test_payloads_round_trip_rows_grouped_by_address(rows):
    addresses, ids, numbers, texts = zip(*rows)
    table = pa.table(
        {"id": ids, "number": numbers, "text": pa.array(texts, pa.large_binary())}
    )
    payloads = pa.record_batch(
        dict(parcels.serialize_table(table, np.array(addresses)))
    )
    decoded = parcels.decode_payloads_by_address(
        iter([payloads[:1], payloads[1:]]), ["id", "number"]
    )
    actual = [
        (address, *row.values())
        for address, tables in decoded
        for chunk in tables
        for row in chunk.to_pylist()
    ]
    assert actual == sorted(rows, key=lambda row: row[0])


@given(st.integers(1, 2**34))
def test_shuffle_plan_bounds_task_fan_out(num_buckets):
    plan = ShufflePlan.to(num_buckets)
    assert num_buckets <= plan.buckets < num_buckets + plan.buckets_per_depot
    assert (
        plan.buckets_per_depot <= parcels.MAX_BUCKETS_PER_DEPOT and plan.widths[-1] == 1
    )
    assert (
        max(
            math.ceil(width / next_width)
            for width, next_width in pairwise([plan.depots, *plan.widths])
        )
        <= 4096
    )


@pytest.mark.parametrize(("terabytes", "shuffles"), [(0.001, 1), (1, 1), (100, 2)])
def test_shuffle_plan_uses_few_stages(terabytes, shuffles):
    assert len(ShufflePlan.to(int(terabytes * 2**18)).widths) == shuffles


@pytest.mark.parametrize(
    "route",
    [ShufflePlan(21), ShufflePlan(7, 3), ShufflePlan(7, 3, (4, 2, 1))],
    ids=["direct", "split", "relayed"],
)
def test_each_bucket_receives_exactly_its_rows_in_one_call(spark, route):
    def assign_partitions(batches):
        for batch in batches:
            table = pa.table(
                {
                    "id": batch["id"],
                    "text": batch["id"].cast(pa.string()).cast(pa.large_binary()),
                }
            )
            yield table, batch[
                "id"
            ].to_numpy() % route.buckets // route.buckets_per_depot

    def assign_buckets(tables, num_buckets):
        return ((table, table["id"].to_numpy() % num_buckets) for table in tables)

    def collect_ids(bucket, partition_id):
        assert [int(text) for text in bucket["text"].to_pylist()] == bucket[
            "id"
        ].to_pylist()
        return {
            "ids": [" ".join(map(str, sorted(bucket["id"].to_pylist())))],
            "depot": [partition_id],
        }

    actual = parcels.map_buckets(
        spark.range(500),
        route,
        ["id"],
        assign_partitions,
        assign_buckets,
        collect_ids,
        "ids string, depot long",
    )
    expected = [
        (" ".join(map(str, range(i, 500, 21))), i // route.buckets_per_depot)
        for i in range(21)
    ]
    assert sorted(as_tuples(actual)) == sorted(expected)
