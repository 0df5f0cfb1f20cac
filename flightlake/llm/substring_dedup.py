"""Removes word sequences that already occur in an earlier document, using super-k-mer partitioning.

A window's minimiser is the minimum hash of its short word n-grams. Equal windows have equal minimisers, so they are
routed to the same bucket. Adjacent windows usually share a minimiser and are shuffled as one string (a *run*), so each
word is shuffled about three times instead of once per window. The method is that of Li et al., "Memory Efficient
Minimum Substring Partitioning" (2013), with words in place of DNA bases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from flightlake.llm import arrays, runs
from flightlake.llm.corpus import select_document_texts, total_text_bytes, uniform_hash
from flightlake.llm.parcels import Batches, RoutedTable, ShufflePlan, get_text_array
from flightlake.llm.tasks import Columns, map_blocks, iter_text_blocks

_INT_COLUMNS = ("doc_id", "start", "length", "key")
_MINIMISER_WORDS = 3
_TEXT_BYTES_PER_RUN = 40
# A minimiser is hot if it would fill a quarter of a bucket; the sample is sized so that one appears this many times.
_HOT_MINIMISER_MIN_COUNT = 24
_MAX_HOT_MINIMISERS = 2**20


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, before
    any removal, and duplicates within one document are kept. Each bucket holds the windows of about ``bucket_bytes``
    of text.

    Returns, for every document, ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` spans of word
    positions, and the ``kept`` text, in which each word retains its trailing whitespace. Nothing is removed from a
    text that is null, empty or shorter than a window. Rows with a null id are dropped, and rows are deduplicated
    by id.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    total_bytes = total_text_bytes(texts)
    route = runs.plan_shuffle(spark, total_bytes, bucket_bytes)
    hot_minimisers = spark.sparkContext.broadcast(
        _find_hot_minimisers(texts, window, total_bytes / route.buckets)
    )
    route_fn = partial(_route_runs, window=window, route=route, hot=hot_minimisers)
    with_spans = runs.exchange(
        texts,
        route,
        _INT_COLUMNS,
        route_fn,
        _split_into_buckets,
        lambda bucket, _: _find_duplicate_spans(bucket, window),
    )
    schema = f"doc_id long, n_words long, n_removed long, removed {runs.SPAN_LIST_TYPE}, kept string"
    return map_blocks(with_spans, _remove_word_spans, schema)


def _compute_minimisers(word_hashes: np.ndarray, window: int) -> np.ndarray:
    ngram_size = min(_MINIMISER_WORDS, window)
    return arrays.sliding_min(
        arrays.window_hashes(word_hashes, ngram_size), window - ngram_size + 1
    )


def _find_hot_minimisers(
    texts: DataFrame, window: int, bytes_per_bucket: float
) -> np.ndarray:
    """Find minimisers so frequent that their windows must be routed individually to avoid skew. They affect only routing."""

    def extract_minimisers(block: pa.RecordBatch) -> Columns:
        words, word_counts = arrays.split_words(block["text"])
        starts, rows = arrays.window_starts(word_counts, window)
        minimisers = _compute_minimisers(arrays.hash_strings(words), window)[starts]
        return {
            "minimiser": minimisers[arrays.group_start_mask(minimisers, rows)].view(
                np.int64
            )
        }

    sample_fraction = _HOT_MINIMISER_MIN_COUNT / max(
        bytes_per_bucket / _TEXT_BYTES_PER_RUN / 4, _HOT_MINIMISER_MIN_COUNT
    )
    sampled = map_blocks(
        texts.filter(uniform_hash("doc_id") < sample_fraction),
        extract_minimisers,
        "minimiser long",
    )
    hot = (
        sampled.groupBy("minimiser")
        .count()
        .filter(col("count") >= _HOT_MINIMISER_MIN_COUNT)
    )
    return (
        hot.orderBy(desc("count"))
        .limit(_MAX_HOT_MINIMISERS)
        .toArrow()["minimiser"]
        .to_numpy()
        .view(np.uint64)
    )


def _extract_super_kmers(
    block: pa.RecordBatch, window: int, hot: np.ndarray
) -> pa.Table:
    """Extract runs of windows that share a routing ``key``: the minimiser, or the window's hash if the minimiser is hot."""
    words, word_counts = arrays.split_words(block["text"])
    word_hashes = arrays.hash_strings(words)
    starts, rows = arrays.window_starts(word_counts, window)
    keys = _compute_minimisers(word_hashes, window)[starts]
    if (is_hot := pc.is_in(keys, pa.array(hot)).to_numpy(zero_copy_only=False)).any():
        keys[is_hot] = arrays.window_hashes(word_hashes, window)[starts[is_hot]]
    run_starts = np.flatnonzero(arrays.group_start_mask(keys, rows))
    lengths = np.diff(run_starts, append=len(keys)) + window - 1
    starts = starts[run_starts]
    rows = rows[run_starts]
    empty, space = pa.array(["", " "], words.type)
    data, offsets = arrays.strings_to_buffers(
        pc.binary_join_element_wise(words, empty, space)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"].to_numpy()[rows],
            "start": starts - arrays.lengths_to_offsets(word_counts)[rows],
            "length": lengths,
            "key": keys[run_starts],
            "text": arrays.extract_substrings(
                data, offsets[starts], offsets[starts + lengths]
            ),
        }
    )


def _route_runs(
    batches: Batches, window: int, route: ShufflePlan, hot: Broadcast
) -> Iterator[RoutedTable]:
    """Route runs to bucket groups (depots), replacing ``key`` with the bucket's index within its group."""
    tables = (
        _extract_super_kmers(block, window, hot.value)
        for block in iter_text_blocks(batches)
    )
    for unique_runs, duplicate_runs in runs.buffer_and_deduplicate_runs(
        tables, within_document=False
    ):
        buckets = (
            arrays.mix64(unique_runs["key"].to_numpy()) % np.uint64(route.buckets)
        ).astype(np.int64)
        bucket_groups, local_buckets = np.divmod(buckets, route.buckets_per_depot)
        yield unique_runs.set_column(
            _INT_COLUMNS.index("key"), "key", pa.array(local_buckets)
        ), bucket_groups
        yield runs.settled(duplicate_runs, route.depots)


def _split_into_buckets(
    tables: Iterator[pa.Table], buckets: int
) -> Iterator[RoutedTable]:
    for unique_runs, duplicate_runs in runs.buffer_and_deduplicate_runs(
        tables, within_document=False
    ):
        yield unique_runs, unique_runs["key"].to_numpy()
        yield runs.settled(duplicate_runs, buckets)


def _find_duplicate_spans(bucket: pa.Table, window: int) -> Columns:
    unique_runs, duplicate_runs = runs.set_copies_aside(bucket, within_document=False)
    data, _ = arrays.strings_to_buffers(get_text_array(unique_runs))
    words = arrays.strings_from_buffers(
        data, np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
    )
    word_ids = words.dictionary_encode().indices.to_numpy()
    lengths = unique_runs["length"].to_numpy()
    starts, rows = arrays.window_starts(lengths, window)

    candidates, group_ids = _group_equal_windows(word_ids, starts, window)
    starts = starts[candidates]
    rows = rows[candidates]
    doc_ids = unique_runs["doc_id"].to_numpy()[rows]
    positions = (
        unique_runs["start"].to_numpy()[rows]
        + starts
        - arrays.lengths_to_offsets(lengths)[rows]
    )
    is_duplicate = (
        doc_ids != doc_ids[runs.find_first_occurrences(group_ids, doc_ids, positions)]
    )
    spans = {
        "doc_id": doc_ids[is_duplicate],
        "start": positions[is_duplicate],
        "end": positions[is_duplicate] + window,
    }
    return runs.merge_spans(spans, runs.whole_spans(duplicate_runs))


def _group_equal_windows(
    word_ids: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate duplicate windows and their group ids. Hashes only prefilter; grouping compares the actual words."""
    hashes = arrays.window_hashes(word_ids.astype(np.uint64), window)[starts]
    order = np.argsort(hashes)
    is_group_start = arrays.group_start_mask(hashes[order])
    candidates = order[~(is_group_start & np.roll(is_group_start, -1))]
    if not len(candidates):
        return candidates, candidates
    sequences = sliding_window_view(word_ids, window)[starts[candidates]]
    return (
        candidates,
        np.unique(
            sequences.view(f"V{word_ids.itemsize * window}").ravel(),
            return_inverse=True,
        )[1],
    )


def _remove_word_spans(block: pa.RecordBatch) -> Columns:
    data, offsets = arrays.strings_to_buffers(block["text"])
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[offsets] = True
    word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
    first_word_indices = np.searchsorted(word_starts, offsets)

    removed_spans = runs.merge_span_lists(block["spans"])
    kept_texts = block["text"].cast(pa.large_binary()).to_pylist()
    for row, spans in enumerate(removed_spans):
        if spans:
            word_offsets = (
                np.append(
                    word_starts[first_word_indices[row] : first_word_indices[row + 1]],
                    offsets[row + 1],
                )
                - offsets[row]
            )
            kept_texts[row] = runs.remove_spans(
                kept_texts[row], word_offsets[np.array(spans)].tolist()
            )
    return {
        "doc_id": block["doc_id"],
        "n_words": np.diff(first_word_indices),
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
        "kept": kept_texts,
    }
