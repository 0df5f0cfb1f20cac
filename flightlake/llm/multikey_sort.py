"""Multikey quicksort (Bentley and Sedgewick, 1997) of substrings, vectorized across all partitions of each level."""

from __future__ import annotations

import numpy as np

# A digit packs up to seven bytes of a string, followed by one byte holding the number of bytes present.
_DIGIT_BYTES = 7
_PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(_DIGIT_BYTES + 1)], np.uint64
)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the big-endian uint64 at each byte offset from 0 through ``len(data)``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def multikey_quicksort(
    view: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the substrings between ``starts`` and ``ends`` of a :func:`sliding_uint64_view`.

    Returns each substring's rank (the number of smaller substrings) and an upper bound on its longest common prefix
    with any other substring, which overestimates by at most six bytes.
    """

    def read_digits(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        num_bytes = np.minimum(limits - positions, _DIGIT_BYTES)
        return view[positions] & _PREFIX_MASKS[num_bytes] | num_bytes.astype(np.uint64)

    count = len(starts)
    ranks = np.zeros(count, np.int64)
    depths = np.zeros(count, np.int64)
    pivots = np.empty(count, np.uint64)
    # A partition's id is its first rank. Its pivot is the last element written, so shuffle to randomize the pivots.
    active = np.random.default_rng(0).permutation(count)
    partition_ids = np.zeros(count, np.int64)
    digits = read_digits(starts[active], ends[active])
    sizes = np.zeros((count, 3), np.int64)
    while len(active):
        pivots[partition_ids] = digits
        pivot = pivots[partition_ids]
        side = (digits >= pivot).astype(np.int64) + (digits > pivot)
        flat_indices = 3 * partition_ids + side
        flat_sizes = sizes.ravel()
        np.add.at(flat_sizes, flat_indices, 1)
        new_partition_ids = (
            partition_ids
            + (side > 0) * flat_sizes[3 * partition_ids]
            + (side > 1) * flat_sizes[3 * partition_ids + 1]
        )
        is_unsorted = flat_sizes[flat_indices] > 1
        flat_sizes[flat_indices] = 0

        equal_indices = np.flatnonzero(is_unsorted & (side == 1))
        is_exhausted = digits[equal_indices] & np.uint64(0xFF) < _DIGIT_BYTES
        is_unsorted[equal_indices[is_exhausted]] = False
        to_advance = active[equal_indices[~is_exhausted]]
        depths[to_advance] += _DIGIT_BYTES
        digits[equal_indices[~is_exhausted]] = read_digits(
            starts[to_advance] + depths[to_advance], ends[to_advance]
        )

        finished = np.flatnonzero(~is_unsorted)
        remaining = np.flatnonzero(is_unsorted)
        ranks[active[finished]] = new_partition_ids[finished]
        active = active[remaining]
        partition_ids = new_partition_ids[remaining]
        digits = digits[remaining]
    return ranks, np.minimum(depths + _DIGIT_BYTES - 1, ends - starts)
