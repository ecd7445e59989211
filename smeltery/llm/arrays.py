"""Vectorized NumPy helpers for processing batches of text as bytes on executors."""

import numpy as np
import pyarrow as pa
import xxhash

# An odd constant near 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# XXH64 consumes inputs shorter than a stripe in chunks of 8, 4 and 1 bytes, and mixes them with these primes.
_XXH_STRIPE = 32
_XXH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position of ``data`` as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that maps similar inputs to dissimilar outputs."""
    mixed = values.view(np.uint64) * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= GOLDEN_RATIO_64
    return mixed


def hash_partition(values: np.ndarray, num_partitions: int) -> np.ndarray:
    """Hash 64-bit ``values`` uniformly to ids in ``[0, num_partitions)``. Equal values share a partition."""
    return ((mix64(values) >> 24) % num_partitions).view(np.int64)


def hash_substrings(
    windows: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length``-byte substring at each of ``starts``. ``windows`` must come from ``uint64_windows``."""
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        chunk = windows[offset:][starts]
        if length - offset < 8:
            chunk = chunk & np.uint64(256 ** (length - offset) - 1)
        hashes = mix64(chunk ^ hashes)
    return hashes


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute the XXH64 of each binary value. Short values use a vectorized path to avoid a call per word."""
    data, offsets = flatten_bytes(words)
    windows, lengths, (p1, p2, p3, p4, p5) = (
        uint64_windows(data),
        np.diff(offsets),
        _XXH_PRIMES,
    )
    hashes = lengths.view(np.uint64) + p5
    remaining = np.where(lengths < _XXH_STRIPE, lengths, 0)
    mixers = {
        8: lambda state, chunk: _rotate_left(
            state ^ _rotate_left(chunk * p2, 31) * p1, 27
        )
        * p1
        + p4,
        4: lambda state, chunk: _rotate_left(state ^ chunk * p1, 23) * p2 + p3,
        1: lambda state, chunk: _rotate_left(state ^ chunk * p5, 11) * p1,
    }
    for size, mix in mixers.items():
        while len(indices := np.flatnonzero(remaining >= size)):
            hashes[indices] = mix(
                hashes[indices],
                windows[offsets[1:][indices] - remaining[indices]] & (256**size - 1),
            )
            remaining[indices] -= size
    hashes = (hashes ^ hashes >> 33) * p2
    hashes = (hashes ^ hashes >> 29) * p3
    hashes ^= hashes >> 32
    long_indices = np.flatnonzero(lengths >= _XXH_STRIPE)
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh64_intdigest, words.take(long_indices).to_numpy(False)),
        np.uint64,
        len(long_indices),
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
