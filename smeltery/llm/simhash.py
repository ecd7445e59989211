"""Group near-duplicate documents by a self-join of a binary trie over their SimHash fingerprints.

Fingerprints are deduplicated first. Their bits are then split into enough blocks that any two fingerprints
within the Hamming distance threshold match exactly on some blocks. With those blocks at the top of the
trie, each subtrie only needs a self-join, so Spark can distribute the subtries across tasks, once per
combination of blocks. Each task traverses node pairs top-down and prunes a pair when its distance exceeds
the threshold or all of its leaves are already connected. There are no false negatives.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import is_group_start
from smeltery.llm.batches import apply_text_udf, choose_partition_count
from smeltery.llm.linking import split_into_tiles, label_components, union_components
from smeltery.llm.rows import fetch_rows, row_digest
from smeltery.operators.joins import Lookup, enrich
from smeltery.runtime.scratch import materialize
from smeltery.runtime.shipping import ship_library

_SEED = 42

# Matches up to 256 KiB of text, extended to the next word boundary.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)

# Target subtrie size and maximum mask count. Blocks are added to meet the target, within the mask limit.
_AIMED_SUBTRIE, _MOST_TRIES = 1024, 64

_PAIR_BATCH_SIZE = 2**16


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of
    more than half of the shingles. Text with fewer than ``shingle_words`` words forms a single shingle.
    Null text and text without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(
        lambda value: _fingerprint(value, shingle_words), "long", text
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the minimum id in the connected component. Texts without words are linked like any other. Linking depends
    only on the text, even for rows that share an id. ``component_id`` is null only if all ids in it are null.
    """
    rows = materialize(
        documents.select(
            F.col(key).alias("doc_id"), simhash(text, shingle_words).alias("node")
        )
    )
    components = materialize(_groups(rows, F.col("doc_id"), max_distance))
    labelled = enrich(
        rows, Lookup(components, F.col("node"), F.col("node"), ["leader"])
    )
    return labelled.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row from each of the ``near_duplicate_groups``.

    The row with the minimum id is kept, with nulls last. Ties are broken by a digest of the row's content.
    """
    rank = F.struct(
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("doc_id"),
        row_digest().alias("digest"),
    )
    rows = materialize(
        documents.select(rank.alias("rank"), simhash(text, shingle_words).alias("node"))
    )
    representatives = _groups(rows, F.col("rank"), max_distance).filter(
        F.col("first") == F.col("leader")
    )
    return fetch_rows(
        materialize(representatives.select("leader.digest")), documents
    ).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, rows_per_join: int = 100_000
) -> DataFrame:
    """Return enough (``node``, ``other``) edges to connect all distinct ``node`` values within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    ship_library(fingerprints.sparkSession)
    count = fingerprints.count()
    masks = _blocking_masks(count, max_distance)
    block_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    ]
    tiles = split_into_tiles(
        fingerprints.select("node", F.explode(F.array(*block_keys)).alias("cell")),
        rows_per_join,
    )
    num_partitions = choose_partition_count(
        fingerprints.sparkSession, count * len(masks), rows_per_join
    )

    def join_subtries(entries: pa.Table) -> pa.Table:
        subtries = entries["subtrie"].to_numpy()
        keys = entries["node"].to_numpy().view(np.uint64)
        order = np.lexsort((keys, subtries))
        order = order[is_group_start(subtries[order], keys[order])]
        roots = _Tries.over(keys[order], subtries[order]).self_join(max_distance)
        nodes = keys[order].view(np.int64)
        linked = np.flatnonzero(nodes != nodes[roots])
        return pa.table({"node": nodes[linked], "other": nodes[roots[linked]]})

    return (
        tiles.select("node", F.xxhash64("cell", "low", "high").alias("subtrie"))
        .groupBy(F.pmod("subtrie", F.lit(num_partitions)))
        .applyInArrow(join_subtries, "node long, other long")
    )


def _groups(rows: DataFrame, rank: Column, max_distance: int) -> DataFrame:
    nodes = materialize(rows.groupBy("node").agg(F.min(rank).alias("first")))
    return label_components(nodes, link_fingerprints(nodes, max_distance))


def _blocking_masks(count: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one."""
    num_blocks = max_distance + 1
    while (
        count > _AIMED_SUBTRIE * 2 ** (64 * (num_blocks - max_distance) / num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= _MOST_TRIES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one text chunk at a time to limit memory use on long texts."""
    words, is_short = [], True
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = words[max(0, len(words) - size + 1) :] + chunk[0].lower().split()
        is_short &= len(words) < size
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if is_short and words:
        yield iter([b" ".join(words)])


@dataclass(frozen=True)
class _Tries:
    """Path-compressed binary tries. Leaves are stored first, in key order.

    A node covers the leaves from ``first`` to ``last``, whose keys share all but the ``free`` lowest bits.
    """

    keys: np.ndarray
    first: np.ndarray
    last: np.ndarray
    free: np.ndarray
    children: np.ndarray

    @classmethod
    def over(cls, keys: np.ndarray, trie_ids: np.ndarray) -> "_Tries":
        """Build from keys in ascending order per trie. Adjacent keys branch at their highest differing bit."""
        size = len(keys)
        diff_bits = np.where(trie_ids[1:] == trie_ids[:-1], keys[1:] ^ keys[:-1], 0)
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> shift
        heights = np.bitwise_count(diff_bits)
        first, last = np.tile(np.arange(2 * size - 1) % size, (2, 1))
        children = np.zeros((2, 2 * size - 1), np.int64)
        root_by_first = np.arange(size)
        root_by_last = np.arange(size)
        for height in range(1, 65):
            splits = np.flatnonzero(heights == height)
            nodes = size + splits
            left = root_by_last[splits]
            right = root_by_first[splits + 1]
            children[:, nodes] = left, right
            first[nodes], last[nodes] = first[left], last[right]
            root_by_first[first[nodes]] = root_by_last[last[nodes]] = nodes
        return cls(
            keys,
            first,
            last,
            np.concatenate([np.zeros(size, np.uint8), heights]),
            children,
        )

    def self_join(self, max_distance: int) -> np.ndarray:
        """Map each leaf to the first leaf of its component, linking same-trie keys within ``max_distance`` bits."""
        roots = np.arange(len(self.keys))
        prefixes = self.keys[self.first]
        components = self._groups(roots)
        stack = [self.children[:, self.free > 0]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            left, right = pairs
            free_bits = np.maximum(self.free[left], self.free[right])
            distances = np.bitwise_count(
                (prefixes[left] ^ prefixes[right]) >> free_bits
            )
            is_candidate = (distances <= max_distance) & (
                components[left] != components[right]
            )
            is_match = is_candidate & (free_bits == 0)
            if is_match.any():
                union_components(roots, left[is_match], right[is_match])
                components = self._groups(roots)
            left, right = pairs[:, is_candidate & ~is_match]
            if len(left):
                higher = np.where(self.free[left] >= self.free[right], left, right)
                stack.append(
                    np.stack(
                        [
                            self.children[:, higher].ravel(),
                            np.tile(left + right - higher, 2),
                        ]
                    )
                )
        return roots

    def _groups(self, roots: np.ndarray) -> np.ndarray:
        """Return, for each node, the component root shared by all its leaves, or a unique id if they differ."""
        run_ids = np.cumsum(is_group_start(roots))
        is_connected = run_ids[self.first] == run_ids[self.last]
        return np.where(is_connected, roots[self.first], np.arange(len(self.first)))
