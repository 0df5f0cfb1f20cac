"""Computes shingle sets and their fast similarity sketches for a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlake.llm import arrays

_EMPTY_BIN = np.uint64(2**64 - 1)
_VALUE_BITS = np.uint64(48)


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text.

    Texts are split on ASCII whitespace, with A to Z lowercased. Fewer than ``size`` words form a single shingle.
    """
    words, word_counts = arrays.split_words(pc.ascii_lower(texts))
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, size), 0)
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[
        arrays.ranges(arrays.lengths_to_offsets(padded_lengths)[:-1], word_counts)
    ] = arrays.hash_strings(words)
    starts, rows = arrays.window_starts(padded_lengths, size)
    shingles = arrays.window_hashes(padded_hashes, size)[starts]
    for start, end in pairwise(
        np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:end].sort()
    is_first = arrays.group_start_mask(shingles, rows)
    return shingles[is_first], np.bincount(rows[is_first], minlength=len(texts))


def compute_fast_sketches(
    shingles: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Return ``width`` coordinates per set, each matching another set's with probability equal to their Jaccard similarity.

    This is the sketch of Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). In each of the first
    ``width`` passes, every element is hashed to a bin, which keeps the minimum value from its earliest pass. Each of
    the next ``width`` passes fills one fixed bin, so none stays empty. A set is skipped once all its bins are filled,
    which takes one pass for a long text. The number of matching coordinates obeys Chernoff bounds.
    """
    sketches = np.full((len(counts), width), _EMPTY_BIN)
    active_rows = np.flatnonzero(counts)
    rows = arrays.lengths_to_segment_ids(counts)
    for pass_index, seed in enumerate(
        arrays.mix64(np.arange(1, 2 * width + 1, dtype=np.uint64))
    ):
        if not len(active_rows):
            break
        hashes = arrays.mix64(shingles ^ seed)
        bins = (
            (hashes % np.uint64(width)).astype(np.int64)
            if pass_index < width
            else pass_index - width
        )
        values = np.uint64(pass_index) << _VALUE_BITS | hashes >> (
            np.uint64(64) - _VALUE_BITS
        )
        np.minimum.at(sketches.ravel(), rows * width + bins, values)
        if not (
            has_empty_bin := (sketches[active_rows] == _EMPTY_BIN).any(axis=1)
        ).all():
            is_active = np.repeat(has_empty_bin, counts[active_rows])
            active_rows = active_rows[has_empty_bin]
            rows = rows[is_active]
            shingles = shingles[is_active]
    return sketches


def compute_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch, seeding with the band index so that keys differ between bands."""
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sketches), 1))
    for coordinates in np.split(sketches, sketches.shape[1] // bands, axis=1):
        keys = arrays.mix64(keys * arrays.GOLDEN_GAMMA + coordinates)
    return keys.view(np.int64)
