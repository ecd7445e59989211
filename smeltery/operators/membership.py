"""Bloom filtering: discard most rows whose key is absent from another table, without shuffling them."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.runtime.scratch import materialize

# The filter size is fixed at 4 MiB, regardless of the number of keys.
_WORD_BITS = 19
_BITS_PER_KEY = 3


def may_occur_in(table: DataFrame, key: Column) -> Column:
    """Build a Bloom filter predicate: true for every ``key`` value in ``table``, false for most others, never null.

    ``key`` must have the same type in the filtered rows. The false positive rate grows with the number of keys.
    """
    hashed = F.xxhash64(key)
    word_index = F.shiftrightunsigned(hashed, 64 - _WORD_BITS).cast("int")
    bit_positions = [
        F.shiftright(hashed, 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    nonzero_words = (
        table.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(2**_WORD_BITS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitset_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    bitset_df = materialize(table.sparkSession.createDataFrame(bitset_table))
    return F.get(bitset_df.scalar(), word_index).bitwiseAND(mask).eqNullSafe(mask)
