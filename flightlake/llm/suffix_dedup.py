"""Exact substring deduplication using a suffix array that is range-partitioned by sampled splitters.

The suffix array is sparse but misses no matches. Each window has an anchor (its minimizer): the position whose prefix
has the lowest hash, so identical windows have the same anchor offset. Only suffixes at anchors are shuffled, each with
the bytes its windows cover. Windows are sorted by anchor prefix, then content, then corpus position, and sampled
windows split that order into balanced buckets. This avoids skew: a string that makes up a third of the corpus is
spread over a third of the buckets, and each bucket is compared with the last window of the previous one.

Large corpora are partitioned in two levels so that no process needs every splitter: first into one range per depot
(first-level partition) using a corpus sample, then into buckets using a sample of each depot's input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from flightlake.llm import arrays, runs
from flightlake.llm.corpus import select_document_texts, total_text_bytes
from flightlake.llm.multikey_sort import sliding_uint64_view, multikey_quicksort
from flightlake.llm.parcels import Batches, RoutedTable, get_text_array
from flightlake.llm.tasks import Columns, map_blocks
from flightlake.operators.staging import materialize, temporary_stages

PREFIX_BYTES = 16

_INT_COLUMNS = ("doc_id", "start", "length", "anchor")
_SAMPLES_PER_BUCKET = 64
# Maximum number of sampled windows to sort in a single process (about 70 MB).
_SAMPLES_AT_ONCE = 2**19
_SLICE_BYTES = 2**17
_WINDOWS_PER_BATCH = 2**17


@dataclass(frozen=True)
class Splitters:
    """Inclusive upper bounds of all buckets except the last, as sort keys from :func:`_build_sort_keys`."""

    keys: np.ndarray
    length: int

    def window_before(self, bucket: int) -> bytes:
        return (
            self.keys[bucket - 1, PREFIX_BYTES : PREFIX_BYTES + self.length].tobytes()
            if bucket
            else b""
        )

    def buckets_of(self, keys: np.ndarray, side: str = "left") -> np.ndarray:
        """Return the first (``side="left"``) or last bucket that can contain each sort key or key prefix."""
        key_dtype = f"S{keys.shape[1]}"
        splitter_keys = np.ascontiguousarray(self.keys[:, : keys.shape[1]])
        return np.searchsorted(
            splitter_keys.view(key_dtype).ravel(), keys.view(key_dtype).ravel(), side
        )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, bucket_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence is one in a document with a smaller id, or at a smaller offset in the same document, where
    the two may overlap. Substrings never cross document boundaries and are matched against the original input, not the
    deduplicated output. Each bucket holds the suffixes of about ``bucket_bytes`` of text, or more if that would
    require over 2**25 buckets (128 TB by default).

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans and the
    ``kept`` bytes, which are binary because a span can end inside a character. Nothing is removed from texts that are
    null, empty or shorter than ``length``. Rows with a null id are dropped, and duplicate ids are counted once.
    """
    if length < PREFIX_BYTES:
        raise ValueError(f"Repeats must be at least {PREFIX_BYTES} bytes long.")
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    total_bytes = total_text_bytes(texts)
    plan = runs.plan_shuffle(spark, total_bytes, bucket_bytes)
    splitters_bc = spark.sparkContext.broadcast(
        sample_splitters(texts, length, total_bytes, plan.depots)
    )
    map_fn = partial(_route_runs, splitters=splitters_bc)
    reduce_fn = partial(_find_duplicate_spans, splitters=splitters_bc)
    spans_df = runs.exchange(
        texts,
        plan,
        _INT_COLUMNS,
        map_fn,
        partial(_split_into_buckets, length=length),
        reduce_fn,
    )
    schema = f"doc_id long, n_bytes long, n_removed long, removed {runs.SPAN_LIST_TYPE}, kept binary"
    return map_blocks(spans_df, _remove_byte_spans, schema)


@temporary_stages()
def sample_splitters(
    texts: DataFrame, length: int, total_bytes: int, buckets: int
) -> Splitters:
    """Choose splitters from windows sampled uniformly across all corpus positions."""
    num_samples = buckets * _SAMPLES_PER_BUCKET
    stride = total_bytes // num_samples + 1

    def sample_keys(block: pa.RecordBatch) -> Columns:
        data, text_offsets = arrays.strings_to_buffers(block["text"])
        first_starts = block["first"].to_numpy()
        counts = (np.diff(text_offsets) - length - first_starts) // stride + 1
        rows = arrays.lengths_to_segment_ids(counts)
        starts = first_starts[rows] + stride * arrays.ranges(0, counts)
        windows = sliding_window_view(data, length)[text_offsets[rows] + starts]
        anchors = _find_anchors(windows.ravel(), length)[::length] % length
        keys = _build_sort_keys(
            windows, anchors, block["doc_id"].to_numpy()[rows], starts
        )
        return {"key": [key.tobytes() for key in keys]}

    sampled_df = texts.withColumn("first", pmod(xxhash64("doc_id"), stride))
    sampled_df = sampled_df.filter(col("first") + length <= octet_length("text"))
    keys_df = _downsample_keys(
        map_blocks(sampled_df, sample_keys, "key binary"),
        math.ceil(num_samples / _SAMPLES_AT_ONCE),
    )
    sorted_keys = keys_df.toArrow().sort_by("key")["key"].combine_chunks()
    keys, _ = arrays.strings_to_buffers(
        sorted_keys.take(_quantile_ranks(len(sorted_keys), buckets))
    )
    return Splitters(keys.reshape(-1, PREFIX_BYTES + length + 16).copy(), length)


def _downsample_keys(keys_df: DataFrame, step: int) -> DataFrame:
    """Keep every ``step``-th key in sorted order. Unlike drawing a smaller sample, this keeps the splits as balanced."""
    if step == 1:
        return keys_df
    sorted_df = (
        materialize(keys_df).repartitionByRange(step, "key").sortWithinPartitions("key")
    )
    return sorted_df.filter(monotonically_increasing_id() % step == 0)


def _quantile_ranks(count: int, parts: int) -> np.ndarray:
    """Return the distinct ranks that split ``count`` sorted values into at most ``parts`` equal-sized ranges."""
    return np.unique(np.arange(1, parts) * count // parts)[:count]


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the position of each window's lowest-hash prefix that fits in the window, taking the first on ties."""
    uint64_values = sliding_uint64_view(data)[: len(data) - 7].astype(np.uint64)
    hashes = uint64_values[:-8] * arrays.GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(29)
    hashes += uint64_values[8:]
    hashes *= arrays.GOLDEN_GAMMA
    hashes &= np.uint64(0xFFFFFFFF00000000)
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    return arrays.sliding_min(hashes, length - PREFIX_BYTES + 1).astype(np.uint32)


def _build_sort_keys(
    windows: np.ndarray, anchors: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Build a byte-comparable sort key for each window from its anchor prefix, content and corpus position."""
    prefixes = sliding_window_view(windows, PREFIX_BYTES, axis=1)[
        np.arange(len(windows)), anchors
    ]
    positions = np.stack([doc_ids ^ np.int64(-(2**63)), starts], axis=1).astype(">i8")
    return np.hstack([prefixes, windows, positions.view(np.uint8)])


def _extract_anchored_runs(batch: pa.RecordBatch, length: int) -> Iterator[pa.Table]:
    """Yield runs of consecutive windows that share an ``anchor``, stored as an offset into the run."""
    data, text_offsets = arrays.strings_to_buffers(batch["text"])
    breaks = np.sort(np.concatenate([text_offsets, text_offsets - length + 1]))
    for chunk_start in range(0, len(data) - length + 1, _SLICE_BYTES):
        chunk = data[chunk_start : chunk_start + _SLICE_BYTES + length - 1]
        anchors = _find_anchors(chunk, length)
        is_start = arrays.group_start_mask(anchors)
        is_start[
            breaks[
                slice(
                    *np.searchsorted(breaks, [chunk_start, chunk_start + len(anchors)])
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(anchors)) + length - 1
        rows = np.searchsorted(text_offsets, chunk_start + starts, "right") - 1
        within_doc = chunk_start + ends <= text_offsets[rows + 1]
        starts = starts[within_doc]
        ends = ends[within_doc]
        rows = rows[within_doc]
        yield pa.table(
            {
                "doc_id": batch["doc_id"].to_numpy()[rows],
                "start": chunk_start + starts - text_offsets[rows],
                "length": ends - starts,
                "anchor": anchors[starts] - starts,
                "text": arrays.extract_substrings(chunk, starts, ends),
            }
        )


def _route_runs(batches: Batches, splitters: Broadcast) -> Iterator[RoutedTable]:
    depot_splitters: Splitters = splitters.value
    tables = (
        table
        for batch in batches
        for table in _extract_anchored_runs(batch, depot_splitters.length)
    )
    for pending, duplicates in runs.buffer_and_deduplicate_runs(
        tables, within_document=True
    ):
        yield runs.settled(duplicates, len(depot_splitters.keys) + 1)
        yield from _range_partition_runs(pending, depot_splitters)


def _split_into_buckets(
    tables: Iterator[pa.Table], buckets: int, length: int
) -> Iterator[RoutedTable]:
    """Range-partition a depot's runs into buckets, using splitters sampled from the first runs it receives.

    Each splitter window is also sent to the next bucket, so that identical windows there are detected as duplicates.
    """
    splitters = None
    for pending, duplicates in runs.buffer_and_deduplicate_runs(
        tables, within_document=True
    ):
        yield runs.settled(duplicates, buckets)
        if not len(pending):
            continue
        if splitters is None:
            sample_rows = np.arange(
                0, len(pending), len(pending) // (buckets * _SAMPLES_PER_BUCKET) + 1
            )
            windows, keys = _explode_windows(
                pending, sample_rows, np.zeros_like(sample_rows), length
            )
            splitter_rows = np.argsort(keys.view(f"S{keys.shape[1]}").ravel())[
                _quantile_ranks(len(keys), buckets)
            ]
            splitters = Splitters(keys[splitter_rows], length)
            yield windows.take(splitter_rows), np.arange(len(splitter_rows)) + 1
        yield from _range_partition_runs(pending, splitters)


def _range_partition_runs(
    pending: pa.Table, splitters: Splitters
) -> Iterator[RoutedTable]:
    """Assign runs to buckets, exploding those that share a splitter's prefix because their windows may straddle it."""
    data, run_offsets = arrays.strings_to_buffers(get_text_array(pending))
    prefixes = sliding_window_view(data, PREFIX_BYTES)[
        run_offsets[:-1] + pending["anchor"].to_numpy()
    ]
    buckets = splitters.buckets_of(prefixes)
    in_one_bucket = buckets == splitters.buckets_of(prefixes, "right")
    yield pending.filter(in_one_bucket), buckets[in_one_bucket]
    straddling_rows = np.flatnonzero(~in_one_bucket)
    batch_size = _WINDOWS_PER_BATCH // splitters.length + 1
    for start in range(0, len(straddling_rows), batch_size):
        rows = straddling_rows[start : start + batch_size]
        counts = run_offsets[rows + 1] - run_offsets[rows] - splitters.length + 1
        windows, keys = _explode_windows(
            pending, np.repeat(rows, counts), arrays.ranges(0, counts), splitters.length
        )
        yield windows, splitters.buckets_of(keys)


def _explode_windows(
    table: pa.Table, rows: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the windows at ``offsets`` within the given rows as single-window runs, along with their sort keys."""
    data, run_offsets = arrays.strings_to_buffers(get_text_array(table))
    windows = sliding_window_view(data, length)[run_offsets[rows] + offsets]
    columns = {
        "doc_id": table["doc_id"].to_numpy()[rows],
        "start": table["start"].to_numpy()[rows] + offsets,
        "length": np.full(len(rows), length),
        "anchor": table["anchor"].to_numpy()[rows] - offsets,
        "text": arrays.strings_from_buffers(
            windows.ravel(), length * np.arange(len(rows) + 1)
        ),
    }
    return pa.table(columns), _build_sort_keys(
        windows, columns["anchor"], columns["doc_id"], columns["start"]
    )


def _find_duplicate_spans(
    bucket: pa.Table, depot: int, splitters: Broadcast
) -> Columns:
    depot_splitters: Splitters = splitters.value
    pending, duplicates = runs.set_copies_aside(bucket, within_document=True)
    # The previous depot ends with its splitter, so any identical window here is a later occurrence.
    boundary = pa.scalar(depot_splitters.window_before(depot), pa.large_binary())
    boundary_matches = pending.filter(pc.equal(pending["text"], boundary))
    return runs.merge_spans(
        *map(runs.whole_spans, (duplicates, boundary_matches)),
        *_find_repeated_windows(pending, depot_splitters.length),
    )


def _find_repeated_windows(pending: pa.Table, length: int) -> Iterator[Columns]:
    """Yield duplicate window spans by sorting the anchor suffixes, then the windows that end within a common prefix."""
    data, run_offsets = arrays.strings_to_buffers(get_text_array(pending))
    view = sliding_uint64_view(data)
    doc_ids, starts, anchors = (
        pending[name].to_numpy() for name in ("doc_id", "start", "anchor")
    )
    _, lcp_lengths = multikey_quicksort(
        view, run_offsets[:-1] + anchors, run_offsets[1:]
    )

    # Identical windows start at the same distance from their anchors, so each distance range is sorted independently.
    min_distances = length - lcp_lengths
    num_passes = min(
        np.maximum(anchors - min_distances + 1, 0).sum() // _WINDOWS_PER_BATCH + 1,
        length,
    )
    for distances in np.array_split(np.arange(length), num_passes):
        max_distances = np.minimum(anchors, distances[-1])
        counts = np.maximum(
            max_distances - np.maximum(min_distances, distances[0]) + 1, 0
        )
        rows = arrays.lengths_to_segment_ids(counts)
        offsets = arrays.ranges(anchors - max_distances, counts)
        ranks, _ = multikey_quicksort(
            view, run_offsets[rows] + offsets, run_offsets[rows] + offsets + length
        )
        window_doc_ids = doc_ids[rows]
        positions = starts[rows] + offsets
        is_dup = runs.find_first_occurrences(
            ranks, window_doc_ids, positions
        ) != np.arange(len(rows))
        yield runs.merge_spans(
            {
                "doc_id": window_doc_ids[is_dup],
                "start": positions[is_dup],
                "end": positions[is_dup] + length,
            }
        )


def _remove_byte_spans(block: pa.RecordBatch) -> Columns:
    removed_spans = runs.merge_span_lists(block["spans"])
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    return {
        "doc_id": block["doc_id"],
        "n_bytes": pc.binary_length(block["text"]),
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
        "kept": [
            runs.remove_spans(text, spans) for text, spans in zip(texts, removed_spans)
        ],
    }
