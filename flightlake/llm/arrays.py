"""NumPy and Arrow helpers for vectorized text processing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for values in columns:
        is_group_start[1:] |= values[1:] != values[:-1]
    return is_group_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and the offsets of each string."""
    _, offsets_buffer, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`strings_to_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all strings as one flat array."""
    return np.frombuffer(
        strings_to_buffers(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy the given byte ranges, which may overlap, into a binary array."""
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.large_binary(),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ]
    )
    return words if is_word.all() else words.filter(is_word), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive 64-bit values."""
    num_windows = max(len(values) - size + 1, 0)
    hashes = np.full(num_windows, size, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def window_starts(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and segment index of each sliding window that lies within a single segment."""
    window_counts = np.maximum(lengths - size + 1, 0)
    return ranges(
        lengths_to_offsets(lengths)[:-1], window_counts
    ), lengths_to_segment_ids(window_counts)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``size`` values."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
