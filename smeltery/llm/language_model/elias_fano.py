"""Elias-Fano encoding: sorted integers in about ``2 + log2(average gap)`` bits each, searchable without decoding.

Each value's low bits are stored verbatim. Its high part is stored in unary: the value at index ``i`` sets
bit ``high + i + 1`` of a bit vector, in which each zero starts the bucket for the next high part.
"""

from functools import cached_property

import numpy as np

from smeltery.llm.arrays import lengths_to_offsets

# Lookup table of set bit positions for each byte value, least significant first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()

# One lookup in the encoded data costs about as much as decoding this many values.
_VALUES_PER_QUERY = 12


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, ascending ``values`` into the 64-bit words that ``EliasFano`` reads."""
    size = len(values)
    max_value = int(values.max(initial=0))
    width = max(0, (max_value // max(size, 1)).bit_length() - 1)
    bits = np.zeros(((max_value >> width) + size + 3) // 64 * 64 + 64, bool)
    bits[(values >> width) + np.arange(1, size + 1)] = True
    highs = np.packbits(bits, bitorder="little").view(np.uint64)
    low_bits = (values & (2**width - 1)).view(np.uint64)
    bit_offsets = np.arange(size) * width
    shifts = (bit_offsets & 63).view(np.uint64)
    lows = np.zeros(size * width // 64 + 2, np.uint64)
    if width:
        first_indices = (
            64 * np.arange((bit_offsets[-1] >> 6) + 1) + width - 1
        ) // width
        last_indices = np.append(first_indices[1:], size) - 1
        lows[: len(first_indices)] = np.bitwise_or.reduceat(
            low_bits << shifts, first_indices
        )
        lows[1 : len(first_indices) + 1] |= low_bits[last_indices] >> (
            64 - shifts[last_indices]
        )
    return np.concatenate(
        [
            np.array([size, width, max_value >> width, len(highs)], np.uint64),
            highs,
            lows,
        ]
    )


class EliasFano:
    """A view of encoded ``words``, which may be memory-mapped. All lookups are vectorized.

    Query batches large enough to touch most of the words are served by decoding the whole sequence once.
    """

    def __init__(self, words: np.ndarray):
        self._size, self._width, self._top, num_high_words = words[:4].tolist()
        self._highs = words[4 : 4 + num_high_words]
        lows = words[4 + num_high_words :]
        self._lows = np.ndarray(lows.nbytes - 7, np.int64, lows, strides=(1,))
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(num_high_words + 1) - self._ones_before

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if self._are_many(indices):
            return self._values[indices]
        return (
            self._select(indices, ones=True) - indices - 1
        ) << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value at or above each target, and whether it is an exact match."""
        if self._are_many(targets):
            indices = np.searchsorted(self._values, targets)
            return indices, self._values.take(indices, mode="clip") == targets
        highs = np.minimum(targets >> self._width, self._top + 1)
        lows = targets & (2**self._width - 1)
        starts = self._select(highs, ones=False) - highs
        ends = self._select(highs + 1, ones=False) - highs - 1
        active = np.flatnonzero(starts < ends)
        left = starts[active]
        right = ends[active]
        target_lows = lows[active]
        while len(active):
            middle = (left + right) >> 1
            is_below = self._low(middle) < target_lows
            left = np.where(is_below, middle + 1, left)
            right = np.where(is_below, right, middle)
            starts[active] = left
            pending = np.flatnonzero(left < right)
            active = active[pending]
            left = left[pending]
            right = right[pending]
            target_lows = target_lows[pending]
        return starts, (starts < ends) & (self._low(starts) == lows)

    def _are_many(self, queries: np.ndarray) -> bool:
        return 0 < self._size <= _VALUES_PER_QUERY * len(queries)

    @cached_property
    def _values(self) -> np.ndarray:
        values = np.flatnonzero(
            np.unpackbits(self._highs.view(np.uint8), bitorder="little").view(bool)
        )
        values -= np.arange(1, self._size + 1)
        if width := self._width:
            values <<= width
            # The low bits of every eighth value start at the same bit offset within a byte.
            for index in range(min(8, self._size)):
                strided, (byte_offset, shift) = values[index::8], divmod(
                    index * width, 8
                )
                strided |= self._lows[byte_offset::width][: len(strided)] >> shift & (
                    2**width - 1
                )
        return values

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (2**self._width - 1)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the set bit (or unset bit, if ``ones`` is false) with each zero-based rank."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._highs[word_indices] if ones else ~self._highs[word_indices]
        ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(word_indices), np.uint8)
        for half_width, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_popcount = np.bitwise_count(bits.astype(dtype))
            in_upper_half = (ranks >= lower_popcount).view(np.uint8)
            bits = (bits >> in_upper_half * half_width).astype(dtype)
            ranks -= in_upper_half * lower_popcount
            bit_offsets += in_upper_half * half_width
        return (
            64 * word_indices
            + bit_offsets
            + _SET_BITS[bits.astype(np.uint16) * 8 + ranks]
        )
