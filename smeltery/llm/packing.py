"""Pack tokenized documents into training sequences of several context sizes, and group those into steps.

A document goes to the smallest *tier* (context size) that fits it. A document longer than the largest tier
fills whole windows, and its remainder is routed like a separate document. Tiers are packed from largest
to smallest, and a window's remaining capacity is filled by best fit from its own and smaller tiers.
A piece is split only when nothing fits, so every window is full except the last one of a pool.

Each task packs pools of adjacent documents. Text and tokens are therefore never shuffled, and any input
ordering, such as a curriculum, is preserved. Only sequence metadata is shuffled to form steps.
"""

import math
import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.llm.arrays import to_binary_array, lengths_to_offsets
from smeltery.llm.batches import Batches, rebatch_by_size, map_batches, encode_utf8
from smeltery.llm.tokenizing import BatchTokenizer
from smeltery.operators.windows import number_rows, with_preceding_sum
from smeltery.runtime.scratch import materialize

_SEQUENCE_SCHEMA = """tier long, ids binary, pieces array<struct<
    doc_id: long, row_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


class Piece(NamedTuple):
    """A slice of ``length`` tokens, beginning at ``start``, of the document at index ``row`` in a pool."""

    length: int
    row: int
    start: int


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    tiers: Sequence[int] = (256, 512, 1024),
    *,
    end_id: int = 0,
    order: Column | None = None,
    pool_bytes: int = 6 * 2**20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``tier``, unpadded ``ids``, ``pieces`` and ``place``.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields only that id.
    ``ids`` are little-endian uint32 values. Each piece maps ``length`` ids, beginning at ``start`` in a document
    of ``doc_tokens`` ids, to ``offset`` in the sequence. Every input row is packed, and ``row_id`` distinguishes
    rows with a duplicate or null ``doc_id``. ``place`` is the ``order`` value (by default the row id) of the
    sequence's first document.

    Sequences depend on the input partitioning, so materialize them before reusing them.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive context sizes")
    tokenizer_config = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    input_df = documents.select(
        F.col(key).cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row_id"),
        (F.monotonically_increasing_id() if order is None else order).alias("place"),
        encode_utf8(text).alias("text"),
    )

    def pack_partition(batches: Batches) -> Batches:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = None
        for pool in rebatch_by_size(batches, "text", pool_bytes):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_config.value)
            ids, offsets = tokenizer.encode(pool["text"])
            yield _pack_pool(
                pool,
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                sorted(tiers),
            )

    sequences = map_batches(
        input_df,
        pack_partition,
        StructType.fromDDL(_SEQUENCE_SCHEMA).add(
            "place", input_df.schema["place"].dataType
        ),
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def balance_steps(
    sequences: DataFrame, workers: int = 8, tokens_per_worker: int = 8192
) -> DataFrame:
    """Assign a zero-based training ``step`` and ``worker`` to each ``sequence_id`` in materialized ``sequences``.

    A step holds consecutive sequences of one tier, ``tokens_per_worker`` for each worker, and only the
    last step of a tier has fewer. Attention cost is quadratic in each piece's length. A step's sequences
    are sorted by that cost and assigned to workers in snake order to balance the load.
    """
    cost = F.aggregate(
        "pieces.length",
        F.lit(0).cast("long"),
        lambda acc, length: acc + length * length,
    )
    costs_df = sequences.select("sequence_id", "tier", "place", cost.alias("cost"))
    ranked_df = with_preceding_sum(
        costs_df, ["tier"], ["place", "sequence_id"], ahead=F.lit(1)
    )
    batch_size = workers * F.greatest(
        F.floor(tokens_per_worker / F.col("tier")), F.lit(1)
    )
    batched_df = materialize(
        ranked_df.withColumn("opener", F.col("ahead") - F.col("ahead") % batch_size)
    )
    step_starts_df = batched_df.filter(F.col("ahead") == F.col("opener"))
    steps_df = number_rows(
        step_starts_df, ["place", "sequence_id"], "step", start=0
    ).select("tier", "opener", "step")
    cost_window = Window.partitionBy("tier", "opener").orderBy(
        F.desc("cost"), "sequence_id"
    )
    slot = (F.row_number().over(cost_window) - 1) % (2 * workers)
    assigned_df = batched_df.join(steps_df, ["tier", "opener"]).withColumn("seat", slot)
    return assigned_df.select(
        "sequence_id",
        "step",
        F.least("seat", 2 * workers - 1 - F.col("seat")).alias("worker"),
    )


def pack_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[tuple[int, list[Piece]]]:
    """Bin-pack documents by their ``lengths`` and return each window's tier and pieces. ``tiers`` must be ascending."""
    max_tier = tiers[-1]
    windows, pending = [], []
    for row, length in enumerate(lengths):
        remainder = length % max_tier
        windows += [
            (max_tier, [Piece(max_tier, row, start)])
            for start in range(0, length - remainder, max_tier)
        ]
        if remainder:
            pending.append(Piece(remainder, row, length - remainder))
    pending.sort()
    while pending:
        capacity = tier = tiers[bisect_left(tiers, pending[-1].length)]
        pieces = []
        while capacity and pending:
            best_fit_index = bisect_right(pending, (capacity, math.inf)) - 1
            piece = pending.pop(max(best_fit_index, 0))
            if piece.length > capacity:
                insort(
                    pending,
                    Piece(piece.length - capacity, piece.row, piece.start + capacity),
                )
                piece = piece._replace(length=capacity)
            pieces.append(piece)
            capacity -= piece.length
        windows.append((tier, pieces))
    return sorted(windows, key=lambda window: (window[1][0].row, window[1][0].start))


def _pack_pool(
    pool: pa.RecordBatch, ids: np.ndarray, doc_tokens: np.ndarray, tiers: list[int]
) -> pa.RecordBatch:
    window_tiers, window_pieces = zip(*pack_windows(doc_tokens.tolist(), tiers))
    piece_counts = np.array([len(pieces) for pieces in window_pieces])
    lengths, rows, starts = np.array(
        [piece for pieces in window_pieces for piece in pieces]
    ).T
    piece_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    source_offsets = lengths_to_offsets(doc_tokens)[rows] + starts
    packed = np.concatenate(
        [
            ids[offset : offset + length]
            for offset, length in zip(source_offsets, lengths)
        ]
    )
    pieces = {
        "doc_id": pool["doc_id"].take(rows),
        "row_id": pool["row_id"].take(rows),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[rows],
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[piece_offsets[:-1]], piece_counts),
    }
    return pa.record_batch(
        {
            "tier": np.array(window_tiers),
            "ids": to_binary_array(
                packed.astype("<u4", copy=False).view(np.uint8),
                4 * token_offsets[piece_offsets],
            ).cast("binary"),
            "pieces": pa.ListArray.from_arrays(
                piece_offsets, pa.record_batch(pieces).to_struct_array()
            ),
            "place": pool["place"].take(rows[piece_offsets[:-1]]),
        }
    )
