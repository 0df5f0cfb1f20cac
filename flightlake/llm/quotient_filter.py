"""Lossless counting quotient filters over n-grams of word ids.

The structure follows Pandey et al., "A General-Purpose Counting Filter" (2017). An n-gram's ids are packed into a key,
which is hashed with an invertible permutation. The key's leading bits (the quotient) are stored only as a set bit in an
occupancy bitmap. All remaining bits are stored in a slot, so n-grams never collide and each can be recovered. A count
of one needs no extra space; larger counts are stored as digits in additional slots.

The filters are bulk-built and only read sequentially, so they have no empty slots. Slots are sorted by key, so a filter
can be partitioned into quotient ranges and slices of the same range can be merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flightlake.llm import arrays
from flightlake.llm.tasks import Columns

MAX_WORDS = 4
MIN_ID_BITS = 16

SLICE_SCHEMA = "range long, occupied binary, slots binary"

_HASH_MULTIPLIER = int(arrays.GOLDEN_GAMMA)
# A slot's two lowest bits are flags: whether it starts a quotient's run, and whether it holds a count digit.
_STARTS_RUN = np.uint64(1)
_IS_DIGIT = np.uint64(2)
_FLAG_BITS = 2
_DIGIT_BITS = 6


class KeyCounts(NamedTuple):
    """Distinct permuted keys in ascending order, each split into two 64-bit parts, with their counts."""

    heads: np.ndarray
    tails: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class KeySpace:
    """Key encoding for n-grams of length ``words``. The head holds as many ids as fit in 64 bits, the tail the rest."""

    words: int
    id_bits: int

    @property
    def head_words(self) -> int:
        return min(self.words, 64 // self.id_bits)

    @property
    def head_bits(self) -> int:
        return self.head_words * self.id_bits

    @property
    def tail_bits(self) -> int:
        return self.words * self.id_bits - self.head_bits

    def keys(self, ids: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pack and permute n-grams, given as one array of ids per position. The head depends on all of their ids."""
        heads, tails = np.zeros((2, len(ids[0])), np.uint64)
        for position, column in enumerate(ids):
            packed = heads if position < self.head_words else tails
            packed |= column.astype(np.uint64) << np.uint64(
                position % self.head_words * self.id_bits
            )
        return self._permute(heads ^ self._digest(tails), _HASH_MULTIPLIER), tails

    def ids(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Decode keys into word ids, one row per n-gram. This is the inverse of :meth:`keys`."""
        packed = (
            self._permute(heads, pow(_HASH_MULTIPLIER, -1, 2**64))
            ^ self._digest(tails),
            tails,
        )
        locations = (
            divmod(position, self.head_words) for position in range(self.words)
        )
        shifted = [
            packed[part] >> np.uint64(index * self.id_bits) for part, index in locations
        ]
        return np.stack(shifted, axis=1) & _bit_mask(self.id_bits)

    def _digest(self, tails: np.ndarray) -> np.ndarray:
        return (
            arrays.mix64(tails) & _bit_mask(self.head_bits) if self.tail_bits else tails
        )

    def _permute(self, heads: np.ndarray, multiplier: int) -> np.ndarray:
        """Apply an invertible hash: an odd multiplier has a modular inverse, and the xorshift is its own inverse."""
        heads = heads * np.uint64(multiplier) & _bit_mask(self.head_bits)
        heads ^= heads >> np.uint64((self.head_bits + 1) // 2)
        return heads * np.uint64(multiplier) & _bit_mask(self.head_bits)


def count_keys(
    heads: np.ndarray, tails: np.ndarray, counts: np.ndarray | None = None
) -> KeyCounts:
    """Sort the keys and sum ``counts`` per distinct key. Each count defaults to 1."""
    if counts is None and not tails.any():
        heads = np.sort(heads)
    else:
        order = np.argsort(heads)
        heads = heads[order]
        # Head collisions are rare, so only colliding keys need a secondary sort by tail.
        is_new_head = arrays.group_start_mask(heads)
        if (is_collision := arrays.group_start_mask(tails[order]) & ~is_new_head).any():
            group_ids = np.cumsum(is_new_head)
            tied = np.flatnonzero(
                np.isin(group_ids, group_ids[is_collision], kind="table")
            )
            order[tied] = order[tied][np.lexsort((tails[order[tied]], heads[tied]))]
        tails = tails[order]
        counts = None if counts is None else counts[order]
    group_starts = np.flatnonzero(arrays.group_start_mask(heads, tails))
    totals = (
        np.diff(group_starts, append=len(heads))
        if counts is None
        else np.add.reduceat(counts, group_starts)
    )
    return KeyCounts(heads[group_starts], tails[group_starts], totals)


@dataclass(frozen=True)
class FilterLayout:
    """The storage layout of a filter, which is partitioned into one range per value of the leading ``range_bits``."""

    space: KeySpace
    quotient_bits: int
    range_bits: int

    @classmethod
    @cache
    def fitting(cls, space: KeySpace, keys: int, range_bits: int) -> FilterLayout:
        """Return the layout that uses the fewest bytes for a total of ``keys`` keys across the whole key space."""
        max_quotient_bits = space.head_bits - _DIGIT_BITS
        range_bits = min(range_bits, max_quotient_bits - 3)
        layouts = (
            cls(space, bits, range_bits)
            for bits in range(range_bits + 3, max_quotient_bits + 1)
        )
        return min(
            layouts,
            key=lambda layout: 2**layout.quotient_bits // 8
            + keys * len(layout._slot_bytes),
        )

    def encode(self, key_counts: KeyCounts) -> Columns:
        """Encode the counts as a filter, with one :data:`SLICE_SCHEMA` row per non-empty range."""
        heads, tails, counts = key_counts
        quotients = (heads >> np.uint64(self._remainder_bits)).astype(np.int64)
        ranges, local_quotients = np.divmod(quotients, self._quotients_per_range)
        is_slice_start = arrays.group_start_mask(ranges)
        occupied = np.zeros((is_slice_start.sum(), self._quotients_per_range), bool)
        occupied[np.cumsum(is_slice_start) - 1, local_quotients] = True

        digits = []
        slots_per_key = np.ones(len(heads), np.int64)
        key_indices = np.flatnonzero(counts > 1)
        remaining = (counts[key_indices] - 1).astype(np.uint64)
        while len(key_indices):
            digits.append((key_indices, remaining & _bit_mask(_DIGIT_BITS)))
            slots_per_key[key_indices] += 1
            remaining >>= np.uint64(_DIGIT_BITS)
            key_indices = key_indices[remaining > 0]
            remaining = remaining[remaining > 0]

        key_offsets = arrays.lengths_to_offsets(slots_per_key)
        flag_bits = np.uint64(_FLAG_BITS)
        slots = np.zeros((key_offsets[-1], 2), "<u8")
        slots[key_offsets[:-1], 0] = (
            heads & _bit_mask(self._remainder_bits)
        ) << flag_bits | arrays.group_start_mask(quotients)
        slots[key_offsets[:-1], 1] = tails
        for digit_offset, (key_indices, values) in enumerate(digits, 1):
            slots[key_offsets[key_indices] + digit_offset, 0] = (
                values << flag_bits | _IS_DIGIT
            )

        packed = slots.view(np.uint8).take(self._slot_bytes, axis=1)
        slot_bounds = key_offsets[np.append(is_slice_start, True)] * packed.shape[1]
        bitmap_bounds = np.arange(len(occupied) + 1) * (self._quotients_per_range // 8)
        return {
            "range": ranges[is_slice_start],
            "occupied": arrays.strings_from_buffers(
                np.packbits(occupied), bitmap_bounds
            ),
            "slots": arrays.strings_from_buffers(packed.ravel(), slot_bounds),
        }

    def merge(self, slices: pa.Table) -> KeyCounts:
        """Decode slices from any number of filters with this layout and sum their counts per key."""
        bitmap, packed = (
            arrays.strings_to_buffers(slices[name].combine_chunks())[0]
            for name in ("occupied", "slots")
        )
        parents, local_quotients = np.divmod(
            np.flatnonzero(np.unpackbits(bitmap).view(bool)), self._quotients_per_range
        )
        quotients = (
            slices["range"].to_numpy()[parents] * self._quotients_per_range
            + local_quotients
        ).astype(np.uint64)

        slots = np.zeros((len(packed) // len(self._slot_bytes), 2), "<u8")
        slots.view(np.uint8)[:, self._slot_bytes] = packed.reshape(
            -1, len(self._slot_bytes)
        )
        values, tails = slots.T
        is_key = values & _IS_DIGIT == 0
        key_slots = np.flatnonzero(is_key)
        digit_slots = np.flatnonzero(~is_key)
        run_ids = np.cumsum(values[key_slots] & _STARTS_RUN, dtype=np.int64) - 1
        values = values >> np.uint64(_FLAG_BITS)

        counts = np.ones(len(key_slots), np.int64)
        parents = digit_slots - np.arange(len(digit_slots)) - 1
        np.add.at(
            counts,
            parents,
            values[digit_slots].astype(np.int64)
            << (digit_slots - key_slots[parents] - 1) * _DIGIT_BITS,
        )
        return count_keys(
            quotients[run_ids] << np.uint64(self._remainder_bits) | values[key_slots],
            tails[key_slots],
            counts,
        )

    @property
    def _remainder_bits(self) -> int:
        return self.space.head_bits - self.quotient_bits

    @property
    def _quotients_per_range(self) -> int:
        return 2 ** (self.quotient_bits - self.range_bits)

    @property
    def _slot_bytes(self) -> np.ndarray:
        """Indices of the bytes in use within a slot's two little-endian integers."""
        bit_widths = np.array([self._remainder_bits + _FLAG_BITS, self.space.tail_bits])
        return arrays.ranges(np.array([0, 8]), (bit_widths + 7) // 8)


def _bit_mask(bits: int) -> np.uint64:
    return np.uint64(2**bits - 1)
