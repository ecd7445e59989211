"""Pass text to Python workers in size-bounded Arrow batches."""

import ctypes
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from smeltery.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from smeltery.runtime.shipping import ship_library
from smeltery.runtime.sizing import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = "4m"

# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_BYTES = 64


def encode_utf8(text: Column | str) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library to executors and limiting the batch size."""
    _limit_arrow_batch_size(df.sparkSession)

    def run_task(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(run_task, schema)


def apply_batch_udf(
    func: Callable[..., Iterable], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as a UDF that maps Arrow arrays to one value of SQL type ``return_type`` per row."""
    _limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(func(*arrays)), arrow_type)

    return F.arrow_udf(apply, return_type)(*columns)


def apply_text_udf(
    func: Callable[[bytes], object], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each ``text`` value, returning a column of SQL type ``return_type``."""
    return apply_batch_udf(
        lambda texts: (func(value.as_py()) for value in texts),
        return_type,
        encode_utf8(text),
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Rebatch rows, flushing as soon as ``column`` plus per-row overhead reaches ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split binary ``texts`` on ASCII whitespace and return the ASCII-lowercased words and each text's word count."""
    # Arrow lowercases the wrong bytes of a sliced array, so rebase the offsets to zero first.
    parts = pc.ascii_split_whitespace(
        pc.ascii_lower(to_binary_array(*flatten_bytes(texts)).view(pa.large_string()))
    )
    words = parts.values.view(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word).dictionary_encode(), np.diff(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def choose_partition_count(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Choose enough partitions to stay within ``max_partition_size``, with a few per task unless they would be tiny."""
    min_partitions = total_size / max_partition_size
    return max(
        1,
        math.ceil(min_partitions),
        min(math.ceil(16 * min_partitions), 2 * get_shuffle_partitions(spark)),
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Ship the library and lower the Arrow batch size limit, unless it is already configured.

    Spark's default suits narrow rows. With text, each task would hold several copies of a 64 MB batch.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)


def _release_memory() -> None:
    """Return unused memory to the OS, since a reused Python worker would otherwise retain its peak while idle."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
