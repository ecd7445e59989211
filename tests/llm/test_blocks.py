"""Tests that batching, compression and block shuffles preserve records."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltery.llm.batches import (
    rebatch_by_size,
    map_batches,
    apply_batch_udf,
    split_words,
)
from smeltery.llm.blocks import BLOCK_SCHEMA, Channel, Compressor
from tests.comparison import collect_sorted


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.booleans())
def test_integer_compression_round_trips(values, delta_encode):
    compressed = Compressor().compress(np.array(values, np.int64), delta_encode)
    assert Compressor().expand(compressed, np.int64, delta_encode).tolist() == values


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary() | st.text(" \t\n\x0b\x0c\r\x1c\x85aZé").map(str.encode), min_size=1
    )
)
def test_split_words_splits_on_ascii_whitespace(texts):
    words, counts = split_words(pa.array([b"skipped", *texts])[1:])
    assert words.to_pylist() == [
        word for text in texts for word in text.lower().split()
    ]
    assert counts.tolist() == [len(text.split()) for text in texts]


def test_rebatch_merges_and_splits_to_target_size():
    texts = [b"x" * length for length in (0, 5000, 10, 10, 900, 900, 900, 0)]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.binary())})
        for part in (texts[:3], [], texts[3:])
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, "text", 2000)
    ]
    assert rebatched == [texts[:2], texts[2:6], texts[6:]]


@pytest.mark.parametrize(("fan_out", "legs"), [(1024, 1), (3, 3)])
def test_shuffle_routes_each_record_to_its_address(spark, fan_out, legs):
    schema = pa.schema(
        {
            "number": pa.int64(),
            "word": pa.large_binary(),
            "digits": pa.large_list(pa.int32()),
        }
    )
    channel = Channel(schema, 20, rising=("number",), fan_out=fan_out)

    def pack_blocks(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            words = [b"w" * (n % 3) for n in numbers]
            digits = [[*map(int, str(n))][1:] for n in numbers]
            yield channel.pack(
                {"number": -numbers, "word": words, "digits": digits},
                (numbers % 20) << 40,
            )

    def unpack_blocks(group_key, blocks):
        records = channel.unpack(blocks).to_pylist()
        return pa.table(
            {
                "record": [
                    str([*record.values(), group_key[0].as_py()]) for record in records
                ]
            }
        )

    blocks_df = map_batches(
        spark.range(500, numPartitions=3), pack_blocks, BLOCK_SCHEMA
    )
    records_df = channel.gather(blocks_df).applyInArrow(unpack_blocks, "record string")
    expected = [
        [-n, b"w" * (n % 3), [*map(int, str(n))][1:], (n % 20) << 40, (n % 20) << 40]
        for n in range(500)
    ]
    assert channel.legs == legs
    assert collect_sorted(records_df) == sorted((str(record),) for record in expected)


def test_udf_batches_of_long_texts_are_limited_to_a_few_megabytes(spark):
    texts_df = spark.range(40, numPartitions=1).select(
        F.repeat(F.lit("x"), 2**20).alias("text")
    )
    sizes_df = texts_df.select(
        apply_batch_udf(lambda batch: [len(batch)] * len(batch), "long", F.col("text"))
    )
    assert max(collect_sorted(sizes_df)) <= (5,)
    sizes_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert max(collect_sorted(sizes_df)) <= (5,)
