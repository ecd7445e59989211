"""Shuffle small records, such as one per word, as compressed blocks instead of individual Spark rows.

Each task packs its records into blocks by shuffle key (``address``), and Spark shuffles one row per
block. This greatly reduces shuffle size and avoids per-row overhead.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from smeltery.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    is_group_start,
    hash_partition,
)
from smeltery.llm.batches import Batches, rebatch_by_size, map_batches

BLOCK_SCHEMA = "route long, block binary"

# Compressed bytes to unpack at a time when a task does not need all records for an address at once.
_CHUNK_BYTES = 3 * 2**20


class Compressor:
    """Compresses integer arrays by byte plane, omitting high-order planes that are all zero."""

    def __init__(self) -> None:
        self._deflater = zstandard.ZstdCompressor(level=1)
        self._inflater = zstandard.ZstdDecompressor()

    def compress(self, values: np.ndarray, steps: bool = False) -> bytes:
        """Compress ``values``. ``steps`` enables zigzag delta encoding, which suits sorted 64-bit values."""
        return self.compress_parts(values, np.array([0, len(values)]), steps)[0]

    def expand(
        self, compressed: bytes, dtype: type = np.int64, steps: bool = False
    ) -> np.ndarray:
        """Decompress the output of ``compress`` into an array of ``dtype``."""
        return self.expand_parts([compressed], dtype, steps)

    def compress_parts(
        self, values: np.ndarray, offsets: np.ndarray, steps: bool = False
    ) -> list[bytes]:
        """Compress each slice between consecutive ``offsets`` separately, vectorizing the encoding across slices."""
        values = values[: offsets[-1]]
        is_nonempty = offsets[:-1] < offsets[1:]
        starts = offsets[:-1][is_nonempty]
        if steps:
            deltas = values.copy()
            deltas[1:] -= values[:-1]
            deltas[starts] = values[starts]
            values = deltas >> 63
            deltas <<= 1
            values ^= deltas
        max_values = np.ones(len(is_nonempty), np.uint64)
        max_values[is_nonempty] |= np.maximum.reduceat(
            values.view(f"u{values.itemsize}"), starts
        )
        widths = [(value.bit_length() + 7) // 8 for value in max_values.tolist()]
        planes = (
            values.view(np.uint8)
            .reshape(-1, values.itemsize)[:, : max(widths, default=1)]
            .T.copy()
        )
        return [
            bytes([width]) + self._deflater.compress(planes[:width, start:stop].ravel())
            for width, (start, stop) in zip(widths, pairwise(offsets.tolist()))
        ]

    def expand_parts(
        self, compressed: Sequence[bytes], dtype: type = np.int64, steps: bool = False
    ) -> np.ndarray:
        """Decompress all parts and concatenate their values."""
        parts = [
            np.frombuffer(self._inflater.decompress(part[1:]), np.uint8).reshape(
                part[0], -1
            )
            for part in compressed
        ]
        lengths = np.array([part.shape[1] for part in parts], np.int64)
        offsets = lengths_to_offsets(lengths)
        planes = np.zeros((max(map(len, parts), default=1), offsets[-1]), np.uint8)
        for part, (start, stop) in zip(parts, pairwise(offsets.tolist())):
            planes[: len(part), start:stop] = part
        values = planes[0].astype(dtype)
        for byte_index in range(1, len(planes)):
            values.view(np.uint8)[byte_index :: values.itemsize] = planes[byte_index]
        if steps:
            signs = -(planes[0] & 1).view(np.int8)
            starts = offsets[:-1][lengths > 0]
            np.right_shift(values.view(np.uint64), 1, out=values.view(np.uint64))
            values ^= signs
            # Each part's deltas start from zero, so subtract the previous part's total to reset the cumulative sum.
            values[starts[1:]] -= np.add.reduceat(values, starts)[:-1]
            np.cumsum(values, out=values)
        return values


@dataclass(frozen=True)
class Channel:
    """Shuffles records of one ``schema`` by a 64-bit key with about ``addresses`` distinct values.

    Fields must be non-null integers, large binaries or large lists of integers. Fields in ``rising`` are
    mostly ascending and are delta-encoded. With more than ``fan_out`` addresses, a task's blocks would be
    too small to compress, so the shuffle runs in several rounds (``legs``), each splitting them
    ``fan_out`` ways further.
    """

    schema: pa.Schema
    addresses: int
    rising: tuple[str, ...] = ()
    fan_out: int = 1024

    @property
    def legs(self) -> int:
        """The number of shuffle rounds that a record goes through."""
        num_rounds = 1
        while self.fan_out**num_rounds < self.addresses:
            num_rounds += 1
        return num_rounds

    def pack(
        self, records: Mapping[str, object], address: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize columnar ``records`` into ``BLOCK_SCHEMA`` rows. Runs on executors."""
        return self._pack(
            pa.record_batch({**records, "address": address}, self._addressed), leg=1
        )

    def gather(self, blocks_df: DataFrame) -> GroupedData:
        """Group packed blocks by address. Use ``unpack`` to deserialize each group."""
        return self._relayed(blocks_df).groupBy("route")

    def process(
        self, blocks_df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch]
    ) -> DataFrame:
        """Map records to new blocks by applying ``func`` to size-bounded chunks sorted by address.

        A skewed address is split across chunks and tasks.
        """
        return self._in_portions(self._relayed(blocks_df), func)

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        """Deserialize ``blocks`` into records, including their ``address``. Runs on executors."""
        compressor, layout = Compressor(), self._layout()
        parts_by_stream = [[] for _ in layout]
        for block in blocks["block"].to_pylist():
            offsets = accumulate(
                np.frombuffer(block, np.uint32, len(layout)).tolist(),
                initial=4 * len(layout),
            )
            for parts, (start, stop) in zip(parts_by_stream, pairwise(offsets)):
                parts.append(block[start:stop])
        streams = (
            compressor.expand_parts(parts, *encoding)
            for parts, encoding in zip(parts_by_stream, layout)
        )
        columns = []
        for field in self._addressed:
            first_stream = next(streams)
            if pa.types.is_integer(field.type):
                columns.append(first_stream)
            elif pa.types.is_large_binary(field.type):
                columns.append(
                    to_binary_array(next(streams), lengths_to_offsets(first_stream))
                )
            else:
                columns.append(
                    pa.LargeListArray.from_arrays(
                        lengths_to_offsets(first_stream), next(streams)
                    )
                )
        return pa.record_batch(columns, self._addressed)

    @property
    def _addressed(self) -> pa.Schema:
        return self.schema.append(pa.field("address", pa.int64()))

    def _layout(self) -> list[tuple[type, bool]]:
        """Return the dtype and delta-encoding flag of each stream in a block.

        Integer fields use one stream. Other fields use two: lengths and values.
        """
        layout = []
        for field in self._addressed:
            if pa.types.is_integer(field.type):
                layout.append(
                    (
                        field.type.to_pandas_dtype(),
                        field.name in (*self.rising, "address"),
                    )
                )
            else:
                value_type = getattr(field.type, "value_type", pa.uint8())
                layout += [(np.int64, False), (value_type.to_pandas_dtype(), False)]
        return layout

    def _pack(self, records: pa.RecordBatch, leg: int) -> pa.RecordBatch:
        routes = records["address"].to_numpy()
        if leg < self.legs:
            routes = hash_partition(routes, self.fan_out**leg)
        if (routes[1:] < routes[:-1]).any():
            encoded = pa.array(routes).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            )
            order = np.argsort(codes, kind="stable")
            records = records.take(order)
            routes = routes[order]
        group_offsets = np.append(np.flatnonzero(is_group_start(routes)), len(routes))
        streams = []
        for column in records.columns:
            if pa.types.is_integer(column.type):
                streams.append((column.to_numpy(), group_offsets))
                continue
            if pa.types.is_large_binary(column.type):
                data, offsets = flatten_bytes(column)
            else:
                data = column.values.to_numpy()
                offsets = column.offsets.to_numpy()
            streams += [
                (np.diff(offsets), group_offsets),
                (data, offsets[group_offsets]),
            ]
        compressor = Compressor()
        compressed = [
            compressor.compress_parts(values, part_offsets, delta_encode)
            for (values, part_offsets), (_, delta_encode) in zip(
                streams, self._layout()
            )
        ]
        blocks = [
            b"".join([np.uint32([*map(len, parts)]).tobytes(), *parts])
            for parts in zip(*compressed)
        ]
        return pa.record_batch(
            {
                "route": routes[group_offsets[:-1]],
                "block": pa.array(blocks, pa.binary()),
            }
        )

    def _relayed(self, blocks_df: DataFrame) -> DataFrame:
        for leg in range(2, self.legs + 1):
            blocks_df = self._in_portions(blocks_df, partial(self._pack, leg=leg))
        return blocks_df

    def _in_portions(self, blocks_df: DataFrame, func: Callable) -> DataFrame:
        def process_partition(batches: Batches) -> Batches:
            for chunk in rebatch_by_size(batches, "block", _CHUNK_BYTES):
                yield func(self.unpack(chunk))

        return map_batches(
            blocks_df.hint("rebalance", "route").sortWithinPartitions("route"),
            process_partition,
            BLOCK_SCHEMA,
        )
