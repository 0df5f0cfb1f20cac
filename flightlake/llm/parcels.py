"""Shuffles tables of short strings into many buckets, using compressed payloads that stay large at any corpus size.

On a large corpus, a task that wrote to every bucket would send one string to each, which compresses poorly and is
expensive to shuffle. Strings are instead sent to a *depot*, a coarse partition that one task splits into buckets
without another shuffle. If there are also too many depots, strings go to a range of depots and are relayed from there.

Each table has integer columns, the first of which is an id, followed by a binary ``text`` column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from flightlake.llm.arrays import (
    lengths_to_offsets,
    group_start_mask,
    strings_to_buffers,
    strings_from_buffers,
)
from flightlake.llm.tasks import Columns, map_partitions, iter_text_blocks
from flightlake.session import task_count

Batches = Iterator[pa.RecordBatch]
# A table and the destination depot or bucket index of each row.
RoutedTable = tuple[pa.Table, np.ndarray]

SHUFFLE_BUFFER_BYTES = 16 * 2**20
# Above this many buckets, each depot holds several. The depot count only grows again at MAX_BUCKETS_PER_DEPOT.
USUAL_DEPOTS = 1024
MAX_BUCKETS_PER_DEPOT = 64
# A shuffle buffer is split into at most this many payloads of about 4 KB each.
MAX_FAN_OUT = 4096

_BUCKETS_PER_TASK = 4
_PAYLOAD_SCHEMA = "address long, numbers binary, text binary"
# Compression levels for payloads shuffled over the network and for those only sorted within a task.
_SHUFFLED, _LOCAL = 3, -1


@dataclass(frozen=True)
class ShufflePlan:
    """A multi-stage shuffle. ``widths`` is the number of consecutive depots per address at each stage, ending in 1."""

    depots: int
    buckets_per_depot: int = 1
    widths: tuple[int, ...] = (1,)

    @classmethod
    def to(cls, buckets: int) -> ShufflePlan:
        """Return the plan that reaches at least ``buckets`` buckets with the fewest shuffles."""
        buckets_per_depot = min(
            math.ceil(buckets / USUAL_DEPOTS), MAX_BUCKETS_PER_DEPOT
        )
        depots = math.ceil(buckets / buckets_per_depot)
        num_shuffles = next(n for n in count(1) if MAX_FAN_OUT**n >= depots)
        fan_out = next(n for n in count(1) if n**num_shuffles >= depots)
        return cls(
            depots,
            buckets_per_depot,
            tuple(fan_out**power for power in reversed(range(num_shuffles))),
        )

    @property
    def buckets(self) -> int:
        return self.depots * self.buckets_per_depot

    def tasks(self, spark: SparkSession) -> int:
        """Return the task count. A task handles one depot or a few buckets, so it does not grow with the corpus."""
        return min(
            max(math.ceil(self.buckets / _BUCKETS_PER_TASK), task_count(spark)),
            self.depots,
        )


def map_buckets(
    rows: DataFrame,
    route: ShufflePlan,
    names: Sequence[str],
    partitioner: Callable[[Batches], Iterable[RoutedTable]],
    split: Callable[[Iterator[pa.Table], int], Iterable[RoutedTable]],
    function: Callable[[pa.Table, int], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle rows into buckets and call ``function`` with each bucket's table and depot index.

    ``partitioner`` converts a partition of ``rows`` to tables with the integer columns ``names`` and routes them to
    depots. It must be deterministic across task retries. ``split`` routes a depot's tables to the given number of
    buckets, if there is more than one. Tables arrive in pseudorandom order, so the first ones can serve as a sample.
    """
    payloads = map_partitions(
        rows,
        lambda batches: encode_payloads(partitioner(batches), route.widths[0]),
        _PAYLOAD_SCHEMA,
    )
    for width, next_width in pairwise(route.widths):
        relay_fn = partial(relay, names=names, width=width, narrower=next_width)
        payloads = map_partitions(
            _shuffle_payloads(payloads, route, width), relay_fn, _PAYLOAD_SCHEMA
        )
    payloads = _shuffle_payloads(payloads, route, 1)
    if route.buckets_per_depot > 1:
        split_fn = partial(
            split_depots, names=names, split=split, buckets=route.buckets_per_depot
        )
        payloads = map_partitions(
            payloads, split_fn, _PAYLOAD_SCHEMA
        ).sortWithinPartitions("address")

    def process_buckets(batches: Batches) -> Iterator[Columns]:
        for bucket, tables in decode_payloads_by_address(batches, names):
            yield function(
                pa.concat_tables(tables).combine_chunks(),
                bucket // route.buckets_per_depot,
            )

    return map_partitions(payloads, process_buckets, schema)


def buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Buffer tables until they are large enough to compress well even when split into payloads."""
    buffer: list[pa.Table] = []

    def flush() -> pa.Table:
        combined = pa.concat_tables(buffer).combine_chunks()
        buffer.clear()
        return combined

    buffered_bytes = 0
    for table in filter(len, tables):
        buffer.append(table)
        if (buffered_bytes := buffered_bytes + table.nbytes) >= SHUFFLE_BUFFER_BYTES:
            buffered_bytes = 0
            yield flush()
    if buffer:
        yield flush()


def get_text_array(table: pa.Table) -> pa.Array:
    """Return the ``text`` column as a single array, without copying if it has only one chunk."""
    column = table["text"]
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def encode_payloads(
    routed_tables: Iterable[RoutedTable], width: int
) -> Iterator[Columns]:
    """Encode payloads for ranges of ``width`` depots. If ``width > 1``, each row stores its offset in the range."""
    for table, depots in routed_tables:
        if width > 1:
            table = table.add_column(
                table.num_columns - 1, "onward", pa.array(depots % width)
            )
        yield serialize_table(table, depots // width)


def relay(
    parcels: Batches, names: Sequence[str], width: int, narrower: int
) -> Iterator[Columns]:
    """Merge the payloads for each range of ``width`` depots and re-encode them for ranges of ``narrower`` depots."""
    for address, tables in decode_payloads_by_address(parcels, [*names, "onward"]):
        for table in buffer_tables(tables):
            depots = address * width + table["onward"].to_numpy()
            yield from encode_payloads(
                [(table.drop_columns("onward"), depots)], narrower
            )


def split_depots(
    parcels: Batches,
    names: Sequence[str],
    split: Callable[[Iterator[pa.Table], int], Iterable[RoutedTable]],
    buckets: int,
) -> Iterator[Columns]:
    """Split each depot's payloads into payloads for its ``buckets``."""
    for depot, tables in decode_payloads_by_address(parcels, names):
        for table, local_buckets in split(tables, buckets):
            yield serialize_table(table, depot * buckets + local_buckets, _LOCAL)


def decode_payloads_by_address(
    parcels: Batches, names: Sequence[str]
) -> Iterator[tuple[int, Iterator[pa.Table]]]:
    """Group payloads that are sorted by address, and yield each address with its rows, decoded one block at a time."""

    def slice_by_address() -> Batches:
        for batch in parcels:
            starts = np.flatnonzero(group_start_mask(batch["address"].to_numpy()))
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([*starts, len(batch)])
            )

    for address, group in groupby(
        slice_by_address(), lambda batch: batch["address"][0].as_py()
    ):
        yield address, (
            deserialize_table(block, names) for block in iter_text_blocks(group)
        )


def serialize_table(
    table: pa.Table, addresses: np.ndarray, level: int = _SHUFFLED
) -> Columns:
    """Serialize the rows into one compressed payload per distinct address."""
    order = np.argsort(addresses, kind="stable")
    table, addresses = table.take(order), addresses[order]
    data, offsets = strings_to_buffers(get_text_array(table))
    integers = np.stack(
        [*(column.to_numpy() for column in table.columns[:-1]), np.diff(offsets)],
        axis=1,
        dtype="<i8",
    )
    group_starts = np.flatnonzero(is_group_start := group_start_mask(addresses))
    # Delta-encode the ids and split the integers into byte planes, which yields mostly runs of zeros.
    integers[:, 0] = np.where(
        is_group_start, integers[:, 0], np.diff(integers[:, 0], prepend=0)
    )
    planes = integers.view(np.uint8).T
    group_bounds = np.append(group_starts, len(table))
    compress = zstandard.ZstdCompressor(level).compress
    return {
        "address": addresses[group_starts],
        "numbers": [
            compress(planes[:, start:end].tobytes())
            for start, end in pairwise(group_bounds.tolist())
        ],
        "text": [
            compress(data[start:end])
            for start, end in pairwise(offsets[group_bounds].tolist())
        ],
    }


def deserialize_table(parcels: pa.RecordBatch, names: Sequence[str]) -> pa.Table:
    """Deserialize one or more payloads into a table. ``names`` lists its integer columns."""
    decompress = zstandard.ZstdDecompressor().decompress
    row_bytes = 8 * (len(names) + 1)
    planes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(row_bytes, -1)
        for blob in parcels["numbers"].to_pylist()
    ]
    id_deltas, *columns, text_lengths = (
        np.concatenate(planes, axis=1).T.copy().view("<i8").T
    )
    row_counts = np.array([block.shape[1] for block in planes])
    prefix_sums = lengths_to_offsets(id_deltas)
    ids = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(row_counts)[:-1]], row_counts
    )
    data = np.frombuffer(
        b"".join(map(decompress, parcels["text"].to_pylist())), np.uint8
    )
    return pa.table(
        [ids, *columns, strings_from_buffers(data, lengths_to_offsets(text_lengths))],
        names=[*names, "text"],
    )


def _shuffle_payloads(parcels: DataFrame, route: ShufflePlan, width: int) -> DataFrame:
    """Repartition payloads evenly, salting each range of ``width`` depots across that many tasks."""
    num_tasks = route.tasks(parcels.sparkSession)
    salt = xxhash64("numbers")
    partition_id = (col("address") * width + pmod(salt, width)) % num_tasks
    return parcels.repartitionById(
        num_tasks, partition_id.cast("int")
    ).sortWithinPartitions("address", salt)
