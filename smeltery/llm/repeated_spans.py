"""Deduplicate substrings across documents with a depth-limited radix sort of all suffixes.

Two suffixes start with the same window if and only if they are still in the same group after sorting
on ``window`` bytes, so no suffix is compared beyond that depth.

The leading radix digit of a suffix is its *anchor* (a minimizer): the short substring of its window
with the smallest hash, plus its offset in the window. Equal windows have equal anchors, so Spark can
partition the suffixes by this digit. Consecutive suffixes usually share an anchor and are shuffled as
one *run* of text, which costs about 4 bytes per suffix before compression instead of 50. Each task
then sorts its suffixes by their bytes, most significant digit first, and prunes a group as soon as it
covers only one document. Hashes only determine the partition; windows are compared byte for byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    uint64_windows,
    lengths_to_offsets,
    is_group_start,
    concat_ranges,
    hash_partition,
    hash_substrings,
)
from smeltery.llm.batches import (
    Batches,
    rebatch_by_size,
    map_batches,
    choose_partition_count,
    encode_utf8,
)
from smeltery.llm.blocks import BLOCK_SCHEMA, Channel
from smeltery.runtime.scratch import materialize

# A document is keyed by its id and a ``variant``, which distinguishes texts that share an id.
_DOCUMENT_FIELDS = [("doc_id", pa.int64()), ("variant", pa.int64())]
_SPAN_SCHEMA = pa.schema(
    [*_DOCUMENT_FIELDS, ("start", pa.int64()), ("length", pa.int64())]
)

# A run's ``content`` occurs at each of the ``starts`` in a document; ``anchor`` is an offset into the content.
# A record with empty content forwards a span of ``settled`` bytes already known to be a duplicate.
_RUN_SCHEMA = pa.schema(
    [
        *_DOCUMENT_FIELDS,
        ("starts", pa.large_list(pa.int32())),
        ("settled", pa.int32()),
        ("anchor", pa.int32()),
        ("content", pa.large_binary()),
    ]
)

# Suffixes per block when selecting anchors, small enough to fit in the CPU cache.
_BLOCK_SIZE = 2**15
_POSITION_BITS = 24

# Limits the runs a task packs at once. In a text of one repeated character, every suffix is its own run.
_MAX_RUNS = 2**19

_MAX_HOT_ANCHORS = 100_000
_SAMPLED_RUNS_PER_PARTITION = 200


def remove_repeated_spans(
    documents: DataFrame,
    window: int = 50,
    *,
    key: str = "doc_id",
    text: str = "text",
    suffixes_per_sort: int = 1_500_000,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``
    and exclusive ``end``, in UTF-8 bytes) and the ``kept`` bytes. A span may split a multi-byte character.

    Windows are matched against the original input and never cross documents. Nothing is removed from
    texts that are null, empty or shorter than ``window``. Repeats within a document, or between rows with
    the same id, are kept. Rows with a null id are excluded from matching and pass through intact.
    """
    if not 2 <= window <= _BLOCK_SIZE:
        raise ValueError(f"window must be between 2 and {_BLOCK_SIZE} bytes")
    rows = _with_variants(
        documents.select(
            F.col(key).cast("long").alias("doc_id"), encode_utf8(text).alias("text")
        )
    )
    spans = _find_repeated_spans(
        rows.dropna(subset=["doc_id"]), window, suffixes_per_sort
    )
    removed = F.coalesce("removed", F.array())
    return rows.join(spans, ["doc_id", "variant"], "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        _bytes_outside(F.col("text"), removed).alias("kept"),
    )


def _with_variants(rows: DataFrame) -> DataFrame:
    """Add ``variant``: the text hash for null or duplicate ids, otherwise 0, which is cheap to shuffle."""
    duplicate_ids = materialize(
        rows.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    is_ambiguous = F.col("count").isNotNull() | F.col("doc_id").isNull()
    variant = F.when(is_ambiguous, F.xxhash64("text")).otherwise(0)
    return rows.join(duplicate_ids, "doc_id", "left").select(
        "doc_id", variant.alias("variant"), "text"
    )


def _find_repeated_spans(
    rows: DataFrame, window: int, suffixes_per_sort: int
) -> DataFrame:
    """Return one row per document that has duplicate spans, listed in ``removed``."""
    n_suffixes = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n_partitions = choose_partition_count(
        rows.sparkSession, n_suffixes, suffixes_per_sort
    )
    sorter = _SuffixSort(
        window,
        batch_bytes=4 * suffixes_per_sort,
        hot_anchors=_find_hot_anchors(rows, window, n_suffixes, n_partitions),
        runs=Channel(_RUN_SCHEMA, n_partitions, rising=("doc_id",)),
        spans=Channel(_SPAN_SCHEMA, max(1, n_partitions // 12), rising=("doc_id",)),
    )
    # Each shuffle stage writes a copy of the runs, so use as many waves as stages to keep disk usage constant.
    wave_results = [
        materialize(
            sorter.runs.gather(
                map_batches(rows, partial(sorter.deal, wave=wave), BLOCK_SCHEMA)
            ).applyInArrow(lambda blocks: sorter.find_spans(blocks), BLOCK_SCHEMA)
        )
        for wave in range(sorter.runs.legs)
    ]
    return sorter.spans.gather(reduce(DataFrame.union, wave_results)).applyInArrow(
        lambda blocks: sorter.list_spans(blocks),
        "doc_id long, variant long, removed array<struct<start: long, end: long>>",
    )


def _find_hot_anchors(
    rows: DataFrame, window: int, suffixes: int, shares: int
) -> np.ndarray:
    """Return the hashes of anchors that would each fill over half a partition, estimated from a document sample."""
    if shares == 1:
        return np.empty(0, np.int64)
    suffixes_per_partition = suffixes / shares
    fraction = min(
        1.0, _SAMPLED_RUNS_PER_PARTITION * (window / 3) / suffixes_per_partition
    )

    def count_suffixes(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", 4 * 2**20):
            data, offsets = flatten_bytes(batch["text"])
            text = uint64_windows(data)
            _, sizes, anchors = _split_into_runs(text, offsets, window)
            hashes = hash_substrings(text, anchors, _anchor_length(window))
            yield pa.record_batch({"anchor": hashes.view(np.int64), "suffixes": sizes})

    hot_anchors = (
        map_batches(
            rows.select("text").sample(fraction=fraction, seed=0),
            count_suffixes,
            "anchor long, suffixes long",
        )
        .groupBy("anchor")
        .agg(F.sum("suffixes").alias("suffixes"))
        .filter(F.col("suffixes") > fraction * suffixes_per_partition / 2)
        .orderBy(F.desc("suffixes"))
        .take(_MAX_HOT_ANCHORS)
    )
    return np.array([row.anchor for row in hot_anchors], np.int64)


def _bytes_outside(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side logic for the three stages: partition runs, sort suffixes and merge spans."""

    window: int
    batch_bytes: int
    hot_anchors: np.ndarray
    runs: Channel
    spans: Channel

    def deal(self, batches: Batches, wave: int) -> Batches:
        """Split texts into runs and partition those in this ``wave`` by anchor."""
        for batch in rebatch_by_size(batches, "text", self.batch_bytes):
            doc_keys = np.stack(
                [batch["doc_id"].to_numpy(), batch["variant"].to_numpy()]
            )
            doc_keys, unique_idx = np.unique(doc_keys, axis=1, return_index=True)
            data, offsets = flatten_bytes(batch["text"].take(unique_idx))
            for runs in self._run_batches(uint64_windows(data), offsets):
                yield from self._pack_runs(
                    doc_keys, data, offsets, runs[:, runs[-1] % self.runs.legs == wave]
                )

    def find_spans(self, blocks: pa.Table) -> pa.Table:
        """Sort the suffixes of one partition and emit the duplicate spans, partitioned by document."""
        records = self.runs.unpack(blocks)
        ids, variants, resolved_lengths = (
            records[name].to_numpy() for name in ("doc_id", "variant", "settled")
        )
        data, offsets = flatten_bytes(records["content"])
        unresolved = np.flatnonzero(resolved_lengths == 0)
        duplicates = _find_duplicate_suffixes(
            uint64_windows(data),
            firsts=offsets[unresolved],
            sizes=np.diff(offsets)[unresolved] - self.window + 1,
            anchors=offsets[unresolved] + records["anchor"].to_numpy()[unresolved],
            owners=ids[unresolved],
            window=self.window,
        )
        heads = np.flatnonzero(is_group_start(duplicates - np.arange(len(duplicates))))
        matched = np.searchsorted(offsets, duplicates[heads], "right") - 1
        resolved = np.flatnonzero(resolved_lengths)
        row_idx = np.concatenate([matched, resolved])
        shifts = np.concatenate(
            [duplicates[heads] - offsets[matched], np.zeros_like(resolved)]
        )
        lengths = np.concatenate(
            [
                np.diff(heads, append=len(duplicates)) + self.window - 1,
                resolved_lengths[resolved],
            ]
        )
        starts = records["starts"].take(row_idx)
        parent = starts.value_parent_indices().to_numpy()
        spans = _merge_spans(
            ids[row_idx][parent],
            variants[row_idx][parent],
            starts.values.to_numpy() + shifts[parent],
            lengths[parent],
        )
        partition_ids = hash_partition(
            spans["doc_id"] ^ spans["variant"], self.spans.addresses
        )
        return pa.table(self.spans.pack(spans, partition_ids))

    def list_spans(self, blocks: pa.Table) -> pa.Table:
        """Merge the spans from all sort tasks into one list per document in this partition."""
        records = self.spans.unpack(blocks)
        spans = _merge_spans(*(records[name].to_numpy() for name in _SPAN_SCHEMA.names))
        heads = np.flatnonzero(is_group_start(spans["doc_id"], spans["variant"]))
        ends = spans["start"] + spans["length"]
        bounds = pa.StructArray.from_arrays([spans["start"], ends], ["start", "end"])
        removed = pa.ListArray.from_arrays(np.append(heads, len(ends)), bounds)
        return pa.table(
            {
                "doc_id": spans["doc_id"][heads],
                "variant": spans["variant"][heads],
                "removed": removed,
            }
        )

    def _run_batches(
        self, text: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield all ``_addressed_runs`` in batches of bounded size, even for long or repetitive texts."""
        buffer = []
        for begin in range(0, len(text), _MAX_RUNS):
            chunk = text[begin : begin + _MAX_RUNS + self.window - 1]
            runs = self._addressed_runs(chunk, np.clip(offsets - begin, 0, len(chunk)))
            buffer.append(runs + [[begin], [0], [begin], [0]])
            if (
                begin + _MAX_RUNS >= len(text)
                or sum(part.shape[1] for part in buffer) >= _MAX_RUNS
            ):
                yield np.hstack(buffer)
                buffer = []

    def _addressed_runs(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start position, length, anchor position and partition id of each run.

        To avoid skew, runs with a hot anchor are split into single suffixes and partitioned by their full window.
        """
        run_starts, sizes, anchors = _split_into_runs(text, offsets, self.window)
        hashes = hash_substrings(text, anchors, _anchor_length(self.window))
        is_hot = np.isin(hashes.view(np.int64), self.hot_anchors)
        n_splits = np.where(is_hot, sizes, 1)
        run_starts = concat_ranges(run_starts, n_splits)
        sizes, anchors, hashes, is_hot = (
            np.repeat(array, n_splits) for array in (sizes, anchors, hashes, is_hot)
        )
        sizes[is_hot] = 1
        hashes[is_hot] = hash_substrings(text, run_starts[is_hot], self.window)
        return np.stack(
            [
                run_starts,
                sizes + self.window - 1,
                anchors,
                hash_partition(hashes, self.runs.addresses),
            ]
        )

    def _pack_runs(
        self,
        doc_keys: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        runs: np.ndarray,
    ) -> Batches:
        """Pack runs, deduplicating map-side to avoid skew: only the earliest document's copy is sent for sorting."""
        run_starts, lengths, anchors, partition_ids = runs
        row_idx = np.searchsorted(offsets, run_starts, "right") - 1
        starts = run_starts - offsets[row_idx]
        contents = _substrings(data, run_starts, lengths).dictionary_encode()
        codes = contents.indices.to_numpy()
        min_doc_ids = np.full(len(contents.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_keys[0, row_idx])
        is_dup = doc_keys[0, row_idx] > min_doc_ids[codes]
        yield self._pack_settled(
            _merge_spans(*doc_keys[:, row_idx[is_dup]], starts[is_dup], lengths[is_dup])
        )

        unresolved = np.flatnonzero(~is_dup)
        unresolved = unresolved[np.argsort(codes[unresolved], kind="stable")]
        list_offsets = np.flatnonzero(
            is_group_start(codes[unresolved], row_idx[unresolved])
        )
        heads = unresolved[list_offsets]
        records = {
            "doc_id": doc_keys[0, row_idx[heads]],
            "variant": doc_keys[1, row_idx[heads]],
            "starts": _to_list_array(
                np.append(list_offsets, len(unresolved)), starts[unresolved]
            ),
            "settled": np.zeros(len(heads), np.int32),
            "anchor": anchors[heads] - run_starts[heads],
            "content": contents.dictionary.take(codes[heads]),
        }
        yield self.runs.pack(records, partition_ids[heads])

    def _pack_settled(self, spans: dict[str, np.ndarray]) -> pa.RecordBatch:
        n_spans = len(spans["start"])
        records = {
            "doc_id": spans["doc_id"],
            "variant": spans["variant"],
            "starts": _to_list_array(np.arange(n_spans + 1), spans["start"]),
            "settled": spans["length"],
            "anchor": np.zeros(n_spans, np.int32),
            "content": to_binary_array(
                np.empty(0, np.uint8), np.zeros(n_spans + 1, np.int64)
            ),
        }
        return self.runs.pack(
            records,
            hash_partition(spans["doc_id"] ^ spans["variant"], self.runs.addresses),
        )


def _anchor_length(window: int) -> int:
    return min(16, max(1, window // 3))


def _split_into_runs(
    text: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start position, suffix count and anchor position of each run in the texts at ``offsets``."""
    anchor_len = _anchor_length(window)
    n_suffixes = len(text) - window + 1
    n_choices = window - anchor_len + 1
    positions = np.arange(_BLOCK_SIZE + n_choices, dtype=np.uint64)
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for begin in range(0, n_suffixes, _BLOCK_SIZE):
        min_hash = hash_substrings(
            text,
            slice(begin, min(begin + _BLOCK_SIZE, n_suffixes) + n_choices - 1),
            anchor_len,
        )
        min_hash &= ~position_mask
        min_hash |= positions[: len(min_hash)]
        covered = 1
        while covered < n_choices:
            step = min(covered, n_choices - covered)
            min_hash = np.minimum(min_hash[:-step], min_hash[step:])
            covered += step
        change_idx = np.flatnonzero(is_group_start(min_hash))
        change_points.append(begin + change_idx)
        anchors.append(begin + (min_hash[change_idx] & position_mask).view(np.int64))
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    doc_bounds = np.clip(
        np.concatenate([offsets, offsets - window + 1]), 0, max(n_suffixes, 0)
    )
    split_points = np.sort(np.concatenate([change_points, doc_bounds]), kind="stable")
    run_starts = split_points[:-1]
    sizes = np.diff(split_points)
    run_starts = run_starts[sizes > 0]
    sizes = sizes[sizes > 0]
    in_doc = (
        run_starts + window <= offsets[np.searchsorted(offsets, run_starts, "right")]
    )
    return (
        run_starts[in_doc],
        sizes[in_doc],
        anchors[np.searchsorted(change_points, run_starts[in_doc], "right") - 1],
    )


def _find_duplicate_suffixes(
    text: np.ndarray,
    firsts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
    owners: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the sorted positions of suffixes whose window also occurs under a smaller document id in ``owners``."""
    run_idx, groups = _find_shared_keys(
        hash_substrings(text, anchors, _anchor_length(window)), owners
    )
    suffixes = concat_ranges(firsts[run_idx], sizes[run_idx])
    owners = np.repeat(owners[run_idx], sizes[run_idx])
    groups = np.repeat(groups * window + anchors[run_idx], sizes[run_idx]) - suffixes
    depth = 0
    while depth < window and len(suffixes):
        digit_bytes = min(window - depth, (63 - int(groups.max()).bit_length()) // 8)
        digits = text[depth:][suffixes].byteswap() >> (64 - 8 * digit_bytes)
        shared_idx, groups = _find_shared_keys(
            (groups << 8 * digit_bytes) | digits.view(np.int64), owners
        )
        suffixes = suffixes[shared_idx]
        owners = owners[shared_idx]
        depth += digit_bytes
    heads = np.flatnonzero(is_group_start(groups))
    min_doc_ids = np.repeat(
        np.minimum.reduceat(owners, heads), np.diff(heads, append=len(groups))
    )
    return np.sort(suffixes[owners > min_doc_ids])


def _find_shared_keys(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and group ids, in key order, of entries whose key occurs in multiple documents."""
    order = np.argsort(keys, kind="stable")
    is_new_key = is_group_start(keys[order])
    groups = np.cumsum(is_new_key)
    is_shared_group = np.zeros(len(keys) + 1, bool)
    is_shared_group[groups[is_group_start(owners[order]) & ~is_new_key]] = True
    is_shared = is_shared_group[groups]
    return order[is_shared], groups[is_shared]


def _merge_spans(
    ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    """Merge each document's overlapping and adjacent spans, and return them as sorted ``_SPAN_SCHEMA`` columns."""
    order = np.lexsort((starts, variants, ids))
    ids = ids[order]
    variants = variants[order]
    starts = starts[order]
    lengths = lengths[order]
    # Offset each document into a disjoint range so a single running maximum works across all of them.
    global_starts = (np.cumsum(is_group_start(ids, variants)) << 32) + starts
    max_ends = np.maximum.accumulate(global_starts + lengths)
    heads = np.flatnonzero(global_starts > np.append(0, max_ends)[:-1])
    lengths = np.maximum.reduceat(max_ends, heads) - global_starts[heads]
    return {
        "doc_id": ids[heads],
        "variant": variants[heads],
        "start": starts[heads],
        "length": lengths,
    }


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    max_length = int(lengths.max(initial=1))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )
    positions = np.arange(max_length, dtype=np.uint16)
    offsets = lengths_to_offsets(lengths)
    content = np.empty(offsets[-1], np.uint8)
    for begin in range(0, len(starts), _BLOCK_SIZE):
        end = min(begin + _BLOCK_SIZE, len(starts))
        in_substring = positions < lengths[begin:end, None].astype(np.uint16)
        content[offsets[begin] : offsets[end]] = windows[starts[begin:end]][
            in_substring
        ]
    return to_binary_array(content, offsets)


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets, values.astype(np.int32))
