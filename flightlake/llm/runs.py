"""Shuffles runs of overlapping windows into buckets and joins the duplicate spans found there back to their documents.

A run is a single string that holds consecutive windows of a document. Run tables have the columns ``doc_id``, ``start``
and ``length`` (both in the same unit as the windows), optional extra integer columns, and finally ``text``. A run
already known to be a duplicate is *resolved* (see :func:`settled`) and is shuffled without its text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from flightlake.llm import parcels
from flightlake.llm.arrays import group_start_mask, mix64
from flightlake.llm.corpus import repartition_per_core
from flightlake.llm.parcels import Batches, RoutedTable, ShufflePlan, get_text_array
from flightlake.llm.tasks import Columns
from flightlake.operators.relational import union_batches
from flightlake.operators.staging import materialize, materialize_with_metrics
from flightlake.session import task_count

SPAN_LIST_TYPE = "array<struct<start: long, end: long>>"

_SPAN_SCHEMA = "doc_id long, start long, end long"
_RESOLVED_RUNS_PER_PAYLOAD = 256
# The Bloom filter of documents with spans is broadcast as at most this many 64-bit words, one per row (12 MB).
_FILTER_WORDS = 2**19
# Exceeds any text length, so positions from many documents can share one global offset space.
_DOCUMENT_STRIDE = 2**32


def plan_shuffle(
    spark: SparkSession, total_bytes: int, bucket_bytes: int
) -> ShufflePlan:
    return ShufflePlan.to(max(math.ceil(total_bytes / bucket_bytes), task_count(spark)))


def exchange(
    texts: DataFrame,
    route: ShufflePlan,
    names: Sequence[str],
    partitioner: Callable[[Batches], Iterable[RoutedTable]],
    split: Callable[[Iterator[pa.Table], int], Iterable[RoutedTable]],
    find_spans: Callable[[pa.Table, int], Columns],
) -> DataFrame:
    """Add to each text the ``spans`` that ``find_spans`` returns for the buckets of :func:`parcels.map_buckets`."""
    # Row order determines which runs share a shuffle buffer, so sort to keep task retries deterministic.
    spans = parcels.map_buckets(
        texts.sortWithinPartitions("doc_id"),
        route,
        names,
        partitioner,
        split,
        find_spans,
        _SPAN_SCHEMA,
    )
    span_lists = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return attach_spans(texts, span_lists, route.tasks(texts.sparkSession))


def attach_spans(texts: DataFrame, span_lists: DataFrame, tasks: int) -> DataFrame:
    """Left-join texts to their ``spans`` in at least ``tasks`` tasks, shuffling only the texts that may have a match.

    Each id in ``span_lists`` sets one bit in a fixed-size Bloom filter. A text whose bit is unset has no spans and
    skips the shuffle. With more ids than bits, the filter prunes too little to justify a second scan and is not used.
    """
    span_lists, metrics = materialize_with_metrics(
        repartition_per_core(span_lists), ids=count("*")
    )

    def join_spans(df: DataFrame) -> DataFrame:
        if tasks <= task_count(texts.sparkSession):
            return df.join(span_lists, "doc_id", "left")
        return df.repartition(tasks, "doc_id").join(
            span_lists.repartition(tasks, "doc_id"), "doc_id", "left"
        )

    if metrics["ids"] > 64 * _FILTER_WORDS:
        return join_spans(texts)
    word_index = pmod(shiftright(xxhash64("doc_id"), 6), _FILTER_WORDS)
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bloom_df = materialize(
        repartition_per_core(
            span_lists.groupBy(word_index.alias("word")).agg(
                bit_or(bit_mask).alias("bits")
            )
        )
    )
    probed_df = texts.withColumn("word", word_index).join(
        broadcast(bloom_df), "word", "left"
    )
    is_unset = coalesce("bits", lit(0)).bitwiseAND(bit_mask) == 0
    unmatched_df, candidate_df = (
        probed_df.filter(cond).select(texts.columns) for cond in (is_unset, ~is_unset)
    )
    return union_batches(join_spans(candidate_df), unmatched_df)


def buffer_and_deduplicate_runs(
    tables: Iterable[pa.Table], within_document: bool
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Buffer runs with :func:`parcels.buffer_tables` and deduplicate each buffer with :func:`set_copies_aside`."""
    return map(
        partial(set_copies_aside, within_document=within_document),
        parcels.buffer_tables(tables),
    )


def find_first_occurrences(
    group_ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each occurrence, return the index of its group's first occurrence in corpus order."""
    first_indices = np.arange(len(group_ids))
    repeated = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    order = repeated[
        np.lexsort((starts[repeated], doc_ids[repeated], group_ids[repeated]))
    ]
    is_group_start = group_start_mask(group_ids[order])
    first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_indices


def set_copies_aside(
    runs: pa.Table, within_document: bool
) -> tuple[pa.Table, pa.Table]:
    """Split runs into those still to be checked and known duplicates (already resolved or equal to an earlier run).

    Deduplicating before the shuffle leaves one run per passage in each buffer, however often the passage is repeated.
    """
    doc_ids = runs["doc_id"].to_numpy()
    group_ids = get_text_array(runs).dictionary_encode().indices.to_numpy()
    first_indices = find_first_occurrences(group_ids, doc_ids, runs["start"].to_numpy())
    is_duplicate = (
        first_indices != np.arange(len(runs))
        if within_document
        else doc_ids[first_indices] != doc_ids
    )
    is_duplicate |= pc.binary_length(get_text_array(runs)).to_numpy() == 0
    return runs.filter(~is_duplicate), runs.filter(is_duplicate)


def settled(duplicates: pa.Table, num_targets: int) -> RoutedTable:
    """Distribute known duplicates evenly, as runs without text, across depots or buckets that only forward them."""
    spans = merge_spans(whole_spans(duplicates))
    num_spans = len(spans["doc_id"])
    columns = dict.fromkeys(duplicates.column_names, np.zeros(num_spans, np.int64))
    columns.update(
        doc_id=spans["doc_id"],
        start=spans["start"],
        length=spans["end"] - spans["start"],
    )
    columns.update(text=pa.repeat(pa.scalar(b"", pa.large_binary()), num_spans))
    first_target = mix64(spans["doc_id"][:1].astype(np.uint64)) % np.uint64(num_targets)
    return (
        pa.table(columns),
        (
            first_target.astype(np.int64)
            + np.arange(num_spans) // _RESOLVED_RUNS_PER_PAYLOAD
        )
        % num_targets,
    )


def whole_spans(runs: pa.Table) -> Columns:
    starts = runs["start"].to_numpy()
    return {
        "doc_id": runs["doc_id"].to_numpy(),
        "start": starts,
        "end": starts + runs["length"].to_numpy(),
    }


def merge_spans(*parts: Columns) -> Columns:
    """Merge overlapping or adjacent spans within each document. The result is sorted."""
    doc_ids, starts, ends = (
        np.concatenate([part[name] for part in parts])
        for name in ("doc_id", "start", "end")
    )
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    starts = np.sort(starts + doc_indices * _DOCUMENT_STRIDE)
    ends = np.sort(ends + doc_indices * _DOCUMENT_STRIDE)
    is_span_start = starts > np.concatenate([[-1], ends])[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices, starts = np.divmod(starts, _DOCUMENT_STRIDE)
    return {
        "doc_id": unique_ids[doc_indices],
        "start": starts,
        "end": ends % _DOCUMENT_STRIDE,
    }


def merge_span_lists(span_lists: pa.ListArray) -> list[list[tuple[int, int]]]:
    """Return the merged spans of each document in a block of :func:`exchange` output."""
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    row_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    merged = merge_spans({"doc_id": row_indices, "start": starts, "end": ends})
    pairs = list(zip(merged["start"].tolist(), merged["end"].tolist()))
    return [
        pairs[a:b]
        for a, b in pairwise(
            np.searchsorted(merged["doc_id"], np.arange(len(span_lists) + 1)).tolist()
        )
    ]


def remove_spans(text: bytes, spans: Iterable[Sequence[int]]) -> bytes:
    """Remove the given byte ranges from ``text``. The ranges must be sorted and non-overlapping."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
