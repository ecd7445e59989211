"""One shard of the model: a trie over a range of the sorted n-grams, stored level by level.

N-grams are matrices with one row per word position and one column per n-gram. A level has four arrays:

- *Words*, Elias-Fano encoded. Each successor of a context is stored as its id plus one plus the last
  value of the previous context, which makes the whole level increasing. The array starts with a zero.
- *Pointers*, Elias-Fano encoded: the offset of each context's successors within this level.
- *Probabilities*, a byte per node: the discounted probability of its word given its context.
- *Backoff weights*, a byte per context: the probability mass reserved for the next lower order.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from smeltery.llm.arrays import lengths_to_offsets, is_group_start
from smeltery.llm.language_model import elias_fano
from smeltery.llm.language_model.elias_fano import EliasFano

# Dequantization table for the byte codes: 1 down to 2**-50 in steps that are finest near 1, and then zero.
_CODES_PER_ROOT_BIT = 36
PROBABILITIES = np.append(2 ** -np.square(np.arange(255) / _CODES_PER_ROOT_BIT), 0)
_CERTAIN, _NEVER = 0, 255


class TrieLevel(NamedTuple):
    """The nodes at one depth: each node's first n-gram index, count and parent (context) node index."""

    heads: np.ndarray
    counts: np.ndarray
    parents: np.ndarray


def sort_keys(grams: np.ndarray) -> np.ndarray:
    """Return one integer sort key per n-gram, preserving lexicographic order."""
    keys = grams[0].astype(np.int64)
    keys -= keys.min(initial=2**62)
    for words in grams[1:]:
        radix = int(words.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += words
    return keys


def rank_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column index for each distinct n-gram, in n-gram order, and the dense rank of each input n-gram."""
    keys = sort_keys(grams)
    sort_indices = np.argsort(keys)
    is_start = is_group_start(keys[sort_indices])
    ranks = np.cumsum(is_start)
    ranks -= 1
    keys[sort_indices] = ranks
    return sort_indices.compress(is_start), keys


def distinct_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that map each input n-gram to them."""
    unique_indices, inverse = rank_grams(grams)
    return grams.take(unique_indices, axis=1), inverse


def count_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts.

    N-grams that fit into one integer are bit-packed and sorted directly, which is much faster than an argsort.
    """
    bit_width = int(grams.max(initial=0)).bit_length()
    if bit_width * len(grams) > 63:
        distinct, inverse = distinct_grams(grams)
        return distinct, np.bincount(inverse)
    keys = grams[0].astype(np.int64)
    for words in grams[1:]:
        keys <<= bit_width
        keys |= words
    keys.sort()
    starts = np.flatnonzero(is_group_start(keys))
    distinct = keys[starts] >> bit_width * np.arange(len(grams))[::-1, None]
    distinct &= 2**bit_width - 1
    return distinct, np.diff(starts, append=len(keys))


def iter_levels(grams: np.ndarray, counts: np.ndarray) -> Iterator[TrieLevel]:
    """Yield the levels of the trie over distinct, sorted ``grams``."""
    is_start = np.zeros(len(counts), bool)
    prefix_sums = lengths_to_offsets(counts)
    is_start[:1] = True
    for words in grams:
        is_context_start = is_start
        is_start = is_start | is_group_start(words)
        starts = np.flatnonzero(is_start)
        yield TrieLevel(
            starts,
            np.diff(prefix_sums[starts], append=prefix_sums[-1]),
            np.cumsum(is_context_start[starts]) - 1,
        )


def write_trie(
    uri: str,
    grams: np.ndarray,
    counts: np.ndarray,
    discounts: Sequence[float],
    boundary_stats: Mapping[tuple[int, ...], Sequence[int]],
) -> None:
    """Smooth the ``counts`` of distinct, sorted ``grams`` by absolute discounting, and write the trie.

    The first and last node of a level may span multiple shards. ``boundary_stats`` holds the global count
    and number of successors of each such path.
    """
    arrays, parent_level = [], None
    for depth, level in enumerate(iter_levels(grams, counts)):
        num_successors = np.bincount(level.parents)
        pointers = lengths_to_offsets(num_successors)
        words = grams[depth, level.heads] + 1
        words += lengths_to_offsets(words[pointers[1:] - 1])[level.parents]
        probabilities = backoffs = np.empty(0)
        if parent_level is not None:
            totals = parent_level.counts.copy()
            for node in (0, -1):
                totals[node], num_successors[node] = boundary_stats[
                    tuple(grams[:depth, parent_level.heads[node]].tolist())
                ]
            node_counts = level.counts.copy()
            for node in (0, -1):
                node_counts[node] = boundary_stats[
                    tuple(grams[: depth + 1, level.heads[node]].tolist())
                ][0]
            probabilities = (node_counts - discounts[depth]) / totals[level.parents]
            backoffs = discounts[depth] * num_successors / totals
        arrays += [elias_fano.encode(np.append(0, words)), elias_fano.encode(pointers)]
        arrays += [_quantise(probabilities), _quantise(backoffs)]
        parent_level = level
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_output_stream(path) as file:
        for array in [np.array([len(arrays), *map(len, arrays)], np.uint64), *arrays]:
            file.write(array.tobytes())


def search_trie(uri: str, grams: np.ndarray) -> np.ndarray:
    """Look up sorted ``grams``, returning a probability byte and a backoff byte for each position after the first.

    A word never seen in its context has probability zero, and an unseen context has backoff weight one.
    """
    arrays = _open_trie(uri)
    codes = np.empty((len(grams) - 1, 2, grams.shape[1]), np.uint8)
    is_start = np.zeros(grams.shape[1], bool)
    contexts = np.zeros(grams.shape[1], np.int64)
    for depth, query_words in enumerate(grams):
        words, pointers, probabilities, backoffs = arrays[4 * depth : 4 * depth + 4]
        is_start |= is_group_start(query_words)
        prefix_ids = np.cumsum(is_start) - 1
        starts = np.flatnonzero(is_start)
        parents = contexts[starts]
        nodes = _find_successors(
            EliasFano(words), EliasFano(pointers), parents, query_words[starts]
        )
        if depth:
            codes[depth - 1, 0] = np.where(
                nodes < 0, _NEVER, probabilities.view(np.uint8)[nodes]
            )[prefix_ids]
            codes[depth - 1, 1] = np.where(
                parents < 0, _CERTAIN, backoffs.view(np.uint8)[parents]
            )[prefix_ids]
        contexts = nodes[prefix_ids]
    return codes.reshape(-1, grams.shape[1])


def _find_successors(
    words: EliasFano, pointers: EliasFano, contexts: np.ndarray, query_words: np.ndarray
) -> np.ndarray:
    """Find each query word's node under its context. In both ``contexts`` and the result, -1 means not found."""
    valid_indices = np.flatnonzero(contexts >= 0)
    is_start = is_group_start(contexts[valid_indices])
    distinct_contexts = contexts[valid_indices[is_start]]
    inverse = np.cumsum(is_start) - 1
    bases = words[pointers[distinct_contexts]]
    ends = pointers[distinct_contexts + 1]
    positions, is_exact = words.successor(
        bases[inverse] + query_words[valid_indices] + 1
    )
    nodes = np.full(len(contexts), -1)
    nodes[valid_indices] = np.where(
        is_exact & (positions <= ends[inverse]), positions - 1, -1
    )
    return nodes


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = np.minimum(
        np.rint(_CODES_PER_ROOT_BIT * np.sqrt(-np.log2(probabilities))), _NEVER - 1
    )
    return np.pad(codes.astype(np.uint8), (0, -len(codes) % 8)).view(np.uint64)


def _open_trie(uri: str) -> list[np.ndarray]:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        content = np.frombuffer(file.read_buffer(), np.uint64)
    num_arrays = int(content[0])
    offsets = (
        lengths_to_offsets(content[1 : num_arrays + 1].view(np.int64)) + num_arrays + 1
    )
    return [content[start:stop] for start, stop in pairwise(offsets)]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for ``uri``. Local shards are memory-mapped; others are fetched individually."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
