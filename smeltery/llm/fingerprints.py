"""Context-triggered piecewise hashing: short fingerprints that stay similar when a text is partly edited.

A chunk ends wherever a rolling hash of the last seven bytes falls below a threshold, on average
once per *block size*. An edit therefore only affects local chunk boundaries. Each chunk adds one character
to a signature. The fingerprint format is ``<block size>:<signature>:<signature at twice that size>``, so
that texts whose lengths differ by up to a factor of two have a block size in common.
"""

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.llm.arrays import uint64_windows, is_group_start, mix64, hash_substrings
from smeltery.llm.batches import apply_text_udf

_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)

_CONTEXT_BYTES = 7
_MIN_BLOCK_SIZE = 3

# The initial block size targets up to 64 chunks. It is halved, at most three times, if the text yields
# fewer than 16, and doubled if it yields more than 128. Signatures are never truncated.
_FEWEST_PIECES = 16
_AIMED_PIECES = 64
_MOST_PIECES = 128
_MAX_HALVINGS = 3

_SLAB_BYTES = 2**16


def fingerprint(text: Column | str) -> Column:
    """Compute a fingerprint of the whole ``text``, at most a few hundred characters long.

    It depends only on the text, so duplicate rows get the same fingerprint. Null and empty texts return ``3::``.
    """
    return apply_text_udf(piecewise_hash, "string", text)


def fingerprint_similarity(
    left: Column | str, right: Column | str, min_overlap: int = 4
) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is one minus the edit distance of the signatures divided by the longer one's length, maximized
    over their common block sizes. It is 0 if they share no block size, or no substring of ``min_overlap``
    characters, which filters out chance matches. Identical fingerprints score 1, even empty ones.
    """

    def score_signatures(_: Column, left_sig: Column, right_sig: Column) -> Column:
        last_start = F.length(left_sig) - min_overlap + 1
        has_common_substring = F.exists(
            F.sequence(F.lit(1), last_start),
            lambda start: right_sig.contains(F.substring(left_sig, start, min_overlap)),
        )
        distance = F.levenshtein(left_sig, right_sig) / F.greatest(
            F.length(left_sig), F.length(right_sig)
        )
        return F.when(
            right_sig.isNotNull() & (last_start >= 1) & has_common_substring,
            1 - distance,
        ).otherwise(0.0)

    score = F.array_max(
        F.map_values(
            F.map_zip_with(
                _parse_signatures(left), _parse_signatures(right), score_signatures
            )
        )
    )
    return (
        F.when(F.isnull(left) | F.isnull(right), None)
        .when(F.equal_null(left, right), 1.0)
        .otherwise(score)
    )


def piecewise_hash(text: bytes) -> str:
    """Compute the fingerprint of a single text."""
    block = _MIN_BLOCK_SIZE
    while block * _AIMED_PIECES < len(text):
        block *= 2
    min_block = max(_MIN_BLOCK_SIZE, block >> _MAX_HALVINGS)
    boundary_hashes, prefix_sums = _find_boundaries(text, min_block)

    def compute_signature(block_size: int) -> str:
        chunk_hashes = np.diff(prefix_sums[boundary_hashes < 2**64 // block_size])
        # Drop consecutive duplicates: they add no information and would dominate a repetitive text's signature.
        chunk_hashes = chunk_hashes[is_group_start(chunk_hashes) & (chunk_hashes != 0)]
        return _BASE64_ALPHABET[mix64(chunk_hashes) >> 58].tobytes().decode()

    signature = compute_signature(block)
    while len(signature) < _FEWEST_PIECES and block > min_block:
        block //= 2
        signature = compute_signature(block)
    while len(signature) > _MOST_PIECES:
        block *= 2
        signature = compute_signature(block)
    return f"{block}:{signature}:{compute_signature(2 * block)}"


def _find_boundaries(text: bytes, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash and the prefix sum of rolling hashes at each chunk boundary for this ``block`` size.

    The difference of two prefix sums is the hash of the chunk between them. The start and end of the text are
    boundaries at every block size.
    """
    windows = uint64_windows(np.frombuffer(bytes(_CONTEXT_BYTES - 1) + text, np.uint8))
    total = sentinel = np.zeros(1, np.uint64)
    boundary_hashes, prefix_sums = [sentinel], [total]
    for start in range(0, len(text), _SLAB_BYTES):
        rolling_hashes = hash_substrings(
            windows, slice(start, min(start + _SLAB_BYTES, len(text))), _CONTEXT_BYTES
        )
        running_sums = rolling_hashes.cumsum()
        boundaries = np.flatnonzero(rolling_hashes < 2**64 // block)
        boundary_hashes.append(rolling_hashes[boundaries])
        prefix_sums.append(running_sums[boundaries] + total)
        total = running_sums[-1:] + total
    return np.concatenate([*boundary_hashes, sentinel]), np.concatenate(
        [*prefix_sums, total]
    )


def _parse_signatures(value: Column | str) -> Column:
    parts = F.split(value, ":")
    block = parts[0].cast("long")
    return F.create_map(block, parts[1], 2 * block, parts[2])
