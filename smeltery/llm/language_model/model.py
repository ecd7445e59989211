"""Train an n-gram model on a whole corpus, and score documents with it.

The model grows with the corpus, so it is never broadcast. The sorted n-grams are range-partitioned into
shards, each stored as its own trie, which spreads even the most frequent context over many shards. To score,
each chunk of documents sends its distinct n-grams to their shards and gets a few bytes back for each.
Every stage of those shuffles holds a copy of the n-grams, so both counting and scoring run in sequential
waves, each of which releases its shuffle files. This keeps disk usage proportional to the corpus size.

Probabilities are interpolated with absolute discounting, down to add-one smoothed unigrams. Each
order's discount is estimated from how many of its n-grams occur once and twice. Nothing is pruned.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.arrays import lengths_to_offsets, is_group_start, concat_ranges
from smeltery.llm.batches import Batches, map_batches, choose_partition_count
from smeltery.llm.blocks import BLOCK_SCHEMA, Channel, Compressor
from smeltery.llm.language_model.trie import (
    PROBABILITIES,
    distinct_grams,
    iter_levels,
    rank_grams,
    search_trie,
    count_grams,
    write_trie,
)
from smeltery.llm.language_model.vocabulary import (
    Chunk,
    count_words,
    split_into_chunks,
    encode_chunks,
)
from smeltery.runtime.paths import SharedPath, unique_name
from smeltery.runtime.scratch import materialize, materialized

# Beyond this count, shards grow in size instead. This limits the range bounds broadcast to every task.
_MOST_SHARDS = 2**18
_SAMPLED_GRAMS_PER_SHARD = 40

_BYTES_PER_TOKEN = 6
_DEFAULT_GRAMS_PER_TASK = 1_000_000

_SHARD_SCHEMA = """shard long, grams array<binary>, counts binary, once array<long>, twice array<long>,
    seams array<struct<path: array<long>, successors: long, total: long>>"""


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored in ``folder``, range-partitioned into ``shards`` at ``bounds``.

    ``documents``, ``tokens`` and ``distinct_tokens`` are counts from the training corpus.
    """

    folder: str
    order: int
    documents: int
    tokens: int
    distinct_tokens: int
    vocabulary_shares: int
    discounts: list[float]
    bounds: list[list[int]]
    shards: list[str]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that ``train_language_model`` saved in ``folder``."""
        model_dir = SharedPath(spark, folder).absolute()
        return cls(
            **{
                **json.loads((model_dir / "model.json").read_text()),
                "folder": str(model_dir),
            }
        )

    def score(
        self,
        documents: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        grams_per_task: int = _DEFAULT_GRAMS_PER_TASK,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the text, and
        ``base_score`` is the same under add-one smoothed unigrams alone. A null or empty text is a single
        end-of-document token. Document ids are only passed through, so they may be null or duplicated.
        """
        vocabulary = documents.sparkSession.read.parquet(f"{self.folder}/vocabulary")
        with ExitStack() as stack:
            with materialized(
                split_into_chunks(
                    documents, key, text, _BYTES_PER_TOKEN * grams_per_task
                )
            ) as raw_chunks:
                chunks = stack.enter_context(
                    materialized(
                        encode_chunks(raw_chunks, vocabulary, self.vocabulary_shares)
                    )
                )
            code_fields = [(f"code_{i}", pa.uint8()) for i in range(2 * self.order - 2)]
            responses = Channel(
                pa.schema([("column", pa.int64()), *code_fields]),
                chunks.count(),
                rising=("column",),
            )
            requests = _gram_channel(self.order, len(self.shards), "chunk", "column")
            # Use one more wave than counting does, to leave disk space for the stored model.
            num_waves = requests.legs + 1
            chunk_hash = F.xxhash64("chunk")
            wave_dfs = [
                chunks.filter(F.pmod(chunk_hash, F.lit(num_waves)) == wave)
                for wave in range(num_waves)
            ]
            return reduce(
                DataFrame.union,
                [self._score_chunks(df, requests, responses) for df in wave_dfs],
            )

    def _score_chunks(
        self, chunks: DataFrame, requests: Channel, responses: Channel
    ) -> DataFrame:
        unigram_model = _UnigramModel(
            self.order, self.documents, self.tokens + self.distinct_tokens + 1
        )
        with materialized(
            self._look_up(chunks, requests, responses)
        ) as response_blocks:
            return materialize(
                chunks.groupBy("chunk")
                .cogroup(responses.gather(response_blocks))
                .applyInArrow(
                    lambda rows, blocks: unigram_model.interpolate(
                        Chunk.from_row(rows, 0), responses.unpack(blocks)
                    ),
                    "doc_id long, n_tokens long, n_known long, base_score double, score double",
                )
            )

    def _look_up(
        self, chunks: DataFrame, requests: Channel, responses: Channel
    ) -> DataFrame:
        """Look up each chunk's distinct n-grams and return blocks of quantized probabilities, keyed by chunk."""
        order, folder = self.order, self.folder
        sc = chunks.sparkSession.sparkContext
        bounds = sc.broadcast(_paths_to_grams(self.bounds, order))
        shards = sc.broadcast(self.shards)

        def build_requests(batches: Batches) -> Batches:
            for chunk in _iter_chunks(batches):
                grams = chunk.word_ids.take(count_grams(chunk.grams(order))[0])
                columns = [
                    *grams,
                    np.full(grams.shape[1], chunk.number),
                    np.arange(grams.shape[1]),
                ]
                yield requests.pack(
                    dict(zip(requests.schema.names, columns)),
                    _assign_shards(grams, bounds.value),
                )

        def look_up_grams(batch: pa.RecordBatch) -> pa.RecordBatch:
            shard_ids, codes = batch["address"].to_numpy(), []
            starts = np.flatnonzero(is_group_start(shard_ids))
            for shard, shard_grams in zip(
                shard_ids[starts],
                np.split(_records_to_grams(batch, order), starts[1:], axis=1),
            ):
                grams, columns = distinct_grams(shard_grams)
                codes.append(
                    search_trie(f"{folder}/{shards.value[shard]}", grams).take(
                        columns, axis=1
                    )
                )
            columns = [batch["column"], *np.hstack(codes)]
            return responses.pack(
                dict(zip(responses.schema.names, columns)), batch["chunk"].to_numpy()
            )

        lookup_chunks = chunks.drop("tokens").filter(F.lit(bool(self.shards)))
        return requests.process(
            map_batches(lookup_chunks, build_requests, BLOCK_SCHEMA), look_up_grams
        )


def train_language_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    *,
    key: str = "doc_id",
    text: str = "text",
    grams_per_task: int = _DEFAULT_GRAMS_PER_TASK,
) -> LanguageModel:
    """Count all n-grams of ``documents`` up to ``order``, and store the model in the new, shared ``folder``.

    Text is split on ASCII whitespace, A-Z is lowercased, and each document gets an end token. Rows are not
    deduplicated, and null text is treated as empty. A model trained on an empty corpus has no known tokens
    and scores every text 0. ``grams_per_task`` controls memory per task and never affects scores.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = documents.sparkSession
    model_dir = SharedPath(spark, folder).absolute()
    with ExitStack() as stack:
        with materialized(
            split_into_chunks(documents, key, text, _BYTES_PER_TOKEN * grams_per_task)
        ) as raw_chunks:
            sizes = [F.size("doc_ids"), F.col("tokens"), F.col("distinct_words")]
            num_docs, tokens, num_word_entries = raw_chunks.agg(
                *(F.zeroifnull(F.sum(size)) for size in sizes)
            ).first()
            vocab_partitions = choose_partition_count(
                spark, num_word_entries, grams_per_task
            )
            with materialized(count_words(raw_chunks, vocab_partitions)) as vocabulary:
                vocabulary.write.parquet(str(model_dir / "vocabulary"))
                distinct_tokens = vocabulary.count() + bool(num_docs)
                chunks = stack.enter_context(
                    materialized(
                        encode_chunks(raw_chunks, vocabulary, vocab_partitions)
                    )
                )
        bounds = _sample_bounds(
            chunks,
            order,
            tokens,
            min(choose_partition_count(spark, tokens, grams_per_task), _MOST_SHARDS),
        )
        wave_dfs = [
            stack.enter_context(materialized(df)) for df in _count_grams(chunks, bounds)
        ]
        counts_df = reduce(DataFrame.union, wave_dfs)
        seams, discounts = _merge_shard_summaries(counts_df, order)
        shards = _write_shards(counts_df, str(model_dir), discounts, seams)
    model = LanguageModel(
        str(model_dir),
        order,
        num_docs,
        tokens,
        distinct_tokens,
        vocab_partitions,
        discounts,
        bounds.T.tolist(),
        shards,
    )
    (model_dir / "model.json").create_text(json.dumps(asdict(model)))
    return model


def _sample_bounds(
    chunks: DataFrame, order: int, tokens: int, num_shards: int
) -> np.ndarray:
    """Sample sorted bounds that partition the corpus's n-grams into at most ``num_shards`` balanced ranges."""
    if num_shards == 1:
        return _paths_to_grams([], order)
    fraction = _SAMPLED_GRAMS_PER_SHARD * num_shards / tokens
    names = [f"word_{i}" for i in range(order)]

    def sample_grams(batches: Batches) -> Batches:
        for chunk in _iter_chunks(batches):
            is_sampled = (
                np.random.default_rng(chunk.number).random(len(chunk.tokens)) < fraction
            )
            yield pa.record_batch(
                list(chunk.word_ids[chunk.grams(order).compress(is_sampled, axis=1)]),
                names,
            )

    sampled = _records_to_grams(
        map_batches(
            chunks, sample_grams, ", ".join(f"{name} long" for name in names)
        ).toArrow(),
        order,
    )
    grams, ranks = distinct_grams(sampled)
    return grams[
        :,
        np.unique(np.sort(ranks)[len(ranks) * np.arange(1, num_shards) // num_shards]),
    ]


def _count_grams(chunks: DataFrame, bounds: np.ndarray) -> Iterator[DataFrame]:
    """Yield a ``_SHARD_SCHEMA`` DataFrame per wave. Each row has one shard's distinct n-grams, counts and summary."""
    order = len(bounds)
    channel = _gram_channel(order, bounds.shape[1] + 1, "count")
    broadcast_bounds = chunks.sparkSession.sparkContext.broadcast(bounds)

    def count_per_chunk(batches: Batches, wave: int) -> Batches:
        for chunk in _iter_chunks(batches):
            grams, counts = count_grams(chunk.grams(order))
            grams = chunk.word_ids.take(grams)
            shard_ids = _assign_shards(grams, broadcast_bounds.value)
            in_wave = (
                shard_ids % channel.legs == wave if channel.legs > 1 else slice(None)
            )
            columns = [values[in_wave] for values in (*grams, counts)]
            yield channel.pack(
                dict(zip(channel.schema.names, columns)), shard_ids[in_wave]
            )

    def merge_counts(group_key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
        shard = group_key[0].as_py()
        partial_counts = channel.unpack(blocks)
        compressor = Compressor()
        # Include both bounds so that the shard has every trie path it shares with adjacent shards.
        shard_bounds = broadcast_bounds.value[:, max(shard - 1, 0) : shard + 1]
        grams, inverse = distinct_grams(
            np.hstack([_records_to_grams(partial_counts, order), shard_bounds])
        )
        counts = np.zeros(grams.shape[1], np.int64)
        np.add.at(
            counts, inverse[: len(partial_counts)], partial_counts["count"].to_numpy()
        )
        compressed = {
            "grams": [compressor.compress(words) for words in grams],
            "counts": compressor.compress(counts),
        }
        return pa.Table.from_pylist(
            [{"shard": shard, **compressed, **_summarize_shard(grams, counts)}]
        )

    for wave in range(channel.legs):
        blocks = map_batches(chunks, partial(count_per_chunk, wave=wave), BLOCK_SCHEMA)
        yield channel.gather(blocks).applyInArrow(merge_counts, _SHARD_SCHEMA)


def _summarize_shard(grams: np.ndarray, counts: np.ndarray) -> dict:
    """Return each level's boundary (first and last) nodes, and how many interior nodes occur once and twice."""
    summary = {"once": [], "twice": [], "seams": []}
    interior_parents = np.empty(0, np.int64)
    for depth, level in reversed(list(enumerate(iter_levels(grams, counts), start=1))):
        summary["once"].insert(0, int((level.counts[1:-1] == 1).sum()))
        summary["twice"].insert(0, int((level.counts[1:-1] == 2).sum()))
        for node in {0, len(level.heads) - 1}:
            path = grams[:depth, level.heads[node]].tolist()
            num_successors = int((interior_parents == node).sum())
            summary["seams"].append(
                {
                    "path": path,
                    "successors": num_successors,
                    "total": int(level.counts[node]),
                }
            )
        interior_parents = level.parents[1:-1]
    return summary


def _merge_shard_summaries(
    counts_df: DataFrame, order: int
) -> tuple[dict, list[float]]:
    """Collect the small shard summaries. Return each boundary path's total and successor count, and the discounts."""
    seams = defaultdict(lambda: [0, 0])
    singletons = Counter()
    doubletons = Counter()
    for summary in counts_df.select("once", "twice", "seams").collect():
        singletons.update(dict(enumerate(summary.once)))
        doubletons.update(dict(enumerate(summary.twice)))
        for path, num_successors, total in summary.seams:
            seams[tuple(path)][0] += total
            seams[tuple(path)][1] += num_successors
    for path, (total, _) in list(seams.items()):
        seams[path[:-1]][1] += 1
        singletons[len(path) - 1] += total == 1
        doubletons[len(path) - 1] += total == 2
    return dict(seams), [
        (singletons[depth] + 1) / (singletons[depth] + 2 * doubletons[depth] + 2)
        for depth in range(order)
    ]


def _write_shards(
    counts_df: DataFrame, folder: str, discounts: list[float], seams: dict
) -> list[str]:
    """Write the shards and return their file names. Task retries write new files; only complete ones are listed."""
    broadcast_seams = counts_df.sparkSession.sparkContext.broadcast(seams)

    def write_partition(batches: Batches) -> Batches:
        compressor = Compressor()
        for batch in batches:
            for shard, grams, counts in zip(*batch.columns):
                name = f"{unique_name(f'shard_{shard}')}.trie"
                grams = np.stack([compressor.expand(words) for words in grams.as_py()])
                write_trie(
                    f"{folder}/{name}",
                    grams,
                    compressor.expand(counts.as_py()),
                    discounts,
                    broadcast_seams.value,
                )
                yield pa.record_batch({"shard": [shard.as_py()], "name": [name]})

    names = dict(
        map_batches(
            counts_df.select("shard", "grams", "counts"),
            write_partition,
            "shard long, name string",
        ).collect()
    )
    # The first range is empty if its bound is the smallest n-gram. Its lookups then go to the next shard.
    return [
        names.get(shard) or names[shard + 1]
        for shard in range(max(names, default=-1) + 1)
    ]


@dataclass(frozen=True)
class _UnigramModel:
    """Add-one smoothed unigrams: a token seen ``count`` times has probability ``(count + 1) / total``."""

    order: int
    ends: int
    total: int

    def interpolate(self, chunk: Chunk, responses: pa.RecordBatch) -> pa.Table:
        """Score a chunk's documents using the trie lookup ``responses`` for its distinct n-grams."""
        counts = np.append(self.ends, chunk.word_counts[1:])
        tokens = chunk.tokens.astype(np.int64)
        probabilities = ((counts + 1) / self.total)[tokens]
        starts = lengths_to_offsets(chunk.lengths)[:-1]
        base_scores = np.add.reduceat(np.log10(probabilities), starts)
        if len(responses):
            response_indices = np.empty(len(responses), np.int32)
            response_indices[responses["column"].to_numpy()] = np.arange(
                len(responses), dtype=np.int32
            )
            codes = np.column_stack(
                [responses[f"code_{i}"].to_numpy() for i in range(2 * self.order - 2)]
            )
            codes = codes.take(response_indices, axis=0).take(
                rank_grams(chunk.grams(self.order))[1], axis=0
            )
            for lag in range(self.order - 1):
                # An earlier token's n-gram contains this token with a longer context.
                discounted, backoffs = (
                    PROBABILITIES.take(np.roll(codes[:, 2 * lag + i], lag))
                    for i in (0, 1)
                )
                short_context_indices = concat_ranges(
                    starts, np.minimum(chunk.lengths, lag)
                )
                discounted[short_context_indices], backoffs[short_context_indices] = (
                    0,
                    1,
                )
                probabilities *= backoffs
                probabilities += discounted
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_tokens": chunk.lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[tokens], starts, dtype=np.int64
                ),
                "base_score": base_scores,
                "score": np.add.reduceat(
                    np.log10(np.minimum(probabilities, 1)), starts
                ),
            }
        )


def _gram_channel(order: int, num_shards: int, *extra_fields: str) -> Channel:
    names = [*(f"word_{i}" for i in range(order)), *extra_fields]
    return Channel(
        pa.schema(dict.fromkeys(names, pa.int64())),
        num_shards,
        rising=("word_0", "word_1", "chunk", "column"),
    )


def _iter_chunks(batches: Batches) -> Iterator[Chunk]:
    return (
        Chunk.from_row(batch, row_index)
        for batch in batches
        for row_index in range(len(batch))
    )


def _records_to_grams(records: pa.RecordBatch | pa.Table, order: int) -> np.ndarray:
    return np.stack([column.to_numpy() for column in records.columns[:order]])


def _paths_to_grams(paths: list[list[int]], order: int) -> np.ndarray:
    return np.array(paths, np.int64).reshape(-1, order).T


def _assign_shards(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the shard id of each of the sorted ``grams``: the number of ``bounds`` less than or equal to it."""
    split_indices = np.searchsorted(np.rec.fromarrays(grams), np.rec.fromarrays(bounds))
    return np.repeat(
        np.arange(len(split_indices) + 1),
        np.diff(split_indices, prepend=0, append=grams.shape[1]),
    )
