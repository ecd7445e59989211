"""Encode a corpus as word ids using a partitioned vocabulary that no task has to load in full.

The corpus is split into *chunks* of adjacent documents. Each chunk is dictionary-encoded, so only its
distinct words are shuffled, and very frequent words do not cause skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import lengths_to_offsets, hash_partition, hash_words
from smeltery.llm.batches import (
    Batches,
    rebatch_by_size,
    map_batches,
    split_words,
    encode_utf8,
)
from smeltery.llm.blocks import BLOCK_SCHEMA, Channel, Compressor

# Reserved ids for the document boundary and for out-of-vocabulary words.
EDGE, UNKNOWN = 0, 1

_CHUNK_SCHEMA = "doc_ids array<long>, tokens long, lengths binary, codes binary"

_WORD_COUNT_SCHEMA = pa.schema([("word", pa.large_binary()), ("count", pa.int64())])
_LOOKUP_REQUEST_SCHEMA = pa.schema(
    [("word", pa.large_binary()), ("chunk", pa.int64()), ("code", pa.int64())]
)
_LOOKUP_RESPONSE_SCHEMA = pa.schema(
    [("code", pa.int64()), ("word_id", pa.int64()), ("count", pa.int64())]
)


@dataclass(frozen=True)
class Chunk:
    """Executor-side view of an encoded chunk. Each document has one token per word plus an end token.

    Tokens index into ``word_ids`` and ``word_counts``, which are sorted by id and start with ``EDGE``.
    """

    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray
    word_ids: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def from_row(cls, rows: pa.RecordBatch | pa.Table, row_index: int) -> "Chunk":
        lengths, codes, ids, counts = (
            Compressor().expand(rows[name][row_index].as_py())
            for name in ("lengths", "codes", "word_ids", "word_counts")
        )
        word_ids, ranks = np.unique(np.append(ids, EDGE), return_inverse=True)
        word_counts = np.zeros(len(word_ids), np.int64)
        word_counts[ranks[:-1]] = counts
        tokens = np.insert(
            ranks.astype(np.int32)[codes], lengths_to_offsets(lengths)[1:], 0
        )
        chunk_id = rows["chunk"][row_index].as_py()
        doc_ids = rows["doc_ids"][row_index].values
        return cls(chunk_id, doc_ids, lengths + 1, tokens, word_ids, word_counts)

    def grams(self, order: int) -> np.ndarray:
        """Return one n-gram per token, with that token in second position, padded with ``EDGE`` outside its document."""
        grams = np.stack(
            [np.roll(self.tokens, 1 - position) for position in range(order)]
        )
        for position in range(2, order):
            grams[position, grams[position - 1] == 0] = 0
        return grams


def split_into_chunks(
    documents: DataFrame, key: str, text: str, chunk_bytes: int
) -> DataFrame:
    """Return one row per chunk. Chunk ids depend on the partitioning, so materialize the result before using it."""

    def build_chunks(batches: Batches) -> Batches:
        compressor = Compressor()
        for batch in rebatch_by_size(batches, "text", chunk_bytes):
            words, lengths = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "tokens": [len(words) + len(batch)],
                    "lengths": [compressor.compress(lengths)],
                    "codes": [compressor.compress(words.indices.to_numpy())],
                    "words": [b" ".join(words.dictionary.to_numpy(False))],
                    "distinct_words": [len(words.dictionary)],
                }
            )

    input_df = documents.select(
        F.col(key).cast("long").alias("doc_id"), encode_utf8(text).alias("text")
    )
    chunks = map_batches(
        input_df, build_chunks, f"{_CHUNK_SCHEMA}, words binary, distinct_words long"
    )
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def count_words(chunks: DataFrame, num_partitions: int) -> DataFrame:
    """Build the vocabulary: each ``word`` with its exact ``count``, ``word_id`` and hash partition (``share``).

    Ids are interleaved across partitions and assigned by descending frequency within each. Frequent
    words therefore get small ids, which compress well, without a global sort.
    """
    channel = Channel(_WORD_COUNT_SCHEMA, num_partitions)

    def count_per_chunk(batches: Batches) -> Batches:
        for batch in batches:
            for word_list, codes in zip(batch["words"], batch["codes"]):
                words = _split_word_lists(word_list)
                counts = np.bincount(Compressor().expand(codes.as_py()))
                yield channel.pack(
                    {"word": words, "count": counts},
                    hash_partition(hash_words(words), num_partitions),
                )

    def merge_counts(group_key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
        totals = (
            pa.table(channel.unpack(blocks))
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        totals = totals.sort_by([("count_sum", "descending"), ("word", "ascending")])
        ids = (
            UNKNOWN + 1 + group_key[0].as_py() + num_partitions * np.arange(len(totals))
        )
        columns = {
            "word": totals["word"].cast(pa.binary()),
            "count": totals["count_sum"],
            "word_id": ids,
        }
        return pa.table({**columns, "share": pa.repeat(group_key[0], len(totals))})

    grouped_counts = channel.gather(
        map_batches(chunks.select("words", "codes"), count_per_chunk, BLOCK_SCHEMA)
    )
    return grouped_counts.applyInArrow(
        merge_counts, "word binary, count long, word_id long, share long"
    )


def encode_chunks(
    chunks: DataFrame, vocabulary: DataFrame, num_partitions: int
) -> DataFrame:
    """Replace each chunk's distinct words with their ids and training counts, producing the rows ``Chunk`` reads."""
    requests = Channel(_LOOKUP_REQUEST_SCHEMA, num_partitions, rising=("chunk", "code"))
    responses = Channel(_LOOKUP_RESPONSE_SCHEMA, chunks.count(), rising=("code",))

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_id, word_list in zip(batch["chunk"], batch["words"]):
                words = _split_word_lists(word_list)
                columns = {
                    "word": words,
                    "chunk": pa.repeat(chunk_id, len(words)),
                    "code": np.arange(len(words)),
                }
                yield requests.pack(
                    columns, hash_partition(hash_words(words), num_partitions)
                )

    def look_up_words(blocks: pa.Table, vocab_partition: pa.Table) -> pa.Table:
        request_batch = requests.unpack(blocks)
        indices = pc.index_in(
            request_batch["word"],
            vocab_partition["word"].cast(pa.large_binary()).combine_chunks(),
        )
        ids, counts = (
            vocab_partition[name].combine_chunks().take(indices)
            for name in ("word_id", "count")
        )
        columns = {
            "code": request_batch["code"],
            "word_id": ids.fill_null(UNKNOWN),
            "count": counts.fill_null(0),
        }
        return pa.table(responses.pack(columns, request_batch["chunk"].to_numpy()))

    def append_lookup_results(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
        response_batch = responses.unpack(blocks)
        for output_col, source_col in (
            ("word_ids", "word_id"),
            ("word_counts", "count"),
        ):
            values_by_code = np.empty(len(response_batch), np.int64)
            values_by_code[response_batch["code"].to_numpy()] = response_batch[
                source_col
            ].to_numpy()
            chunk = chunk.append_column(
                output_col, pa.array([Compressor().compress(values_by_code)])
            )
        return chunk

    grouped_requests = requests.gather(
        map_batches(chunks.select("chunk", "words"), build_requests, BLOCK_SCHEMA)
    )
    grouped_responses = responses.gather(
        grouped_requests.cogroup(vocabulary.groupBy("share")).applyInArrow(
            look_up_words, BLOCK_SCHEMA
        )
    )
    grouped_chunks = chunks.drop("words", "distinct_words").groupBy("chunk")
    return grouped_chunks.cogroup(grouped_responses).applyInArrow(
        append_lookup_results,
        f"{_CHUNK_SCHEMA}, chunk long, word_ids binary, word_counts binary",
    )


def _split_word_lists(word_list: pa.Scalar) -> pa.Array:
    if not word_list.as_buffer().size:
        return pa.array([], pa.large_binary())
    return pc.split_pattern(word_list.cast(pa.large_binary()), " ").values
