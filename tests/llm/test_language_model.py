"""Tests that the sharded trie model produces the same scores as a dict-based reference model."""

import math
import zlib
from bisect import bisect_left
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.arrays import hash_words
from smeltery.llm.blocks import Channel, Compressor
from smeltery.llm.language_model import model as model_jobs
from smeltery.llm.language_model.elias_fano import EliasFano, encode
from smeltery.llm.language_model.model import LanguageModel, train_language_model
from smeltery.llm.language_model.trie import distinct_grams, count_grams
from smeltery.llm.queries import language_model_scores
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)

BOUNDARY_TOKEN = b""


class ReferenceModel:
    """N-gram model with interpolated absolute discounting; ``rounded`` simulates 8-bit probability quantization."""

    def __init__(self, texts, order, rounded=True):
        self.order, self.rounded = order, rounded
        self.words = Counter(token for text in texts for token in self.tokens(text))
        self.total = self.words.total() + len(self.words) + 1
        padded = [
            [BOUNDARY_TOKEN, *self.tokens(text), *[BOUNDARY_TOKEN] * order]
            for text in texts
        ]
        self.counts = Counter(
            tuple(tokens[start : start + n])
            for tokens in padded
            for start in range(len(tokens) - order - 1)
            for n in range(1, order + 1)
        )
        self.successors = Counter(ngram[:-1] for ngram in self.counts)
        self.rare = Counter((len(ngram), count) for ngram, count in self.counts.items())

    @staticmethod
    def tokens(text):
        return [*(text or "").encode().lower().split(), BOUNDARY_TOKEN]

    def stored(self, value):
        return (
            2 ** -((round(36 * math.sqrt(-math.log2(value))) / 36) ** 2)
            if self.rounded and value
            else value
        )

    def probability(self, history, token):
        prob = (self.words[token] + 1) / self.total
        for n in range(2, min(self.order, len(history) + 1) + 1):
            context = tuple(history[len(history) - n + 1 :])
            if count := self.counts[context]:
                discount = (self.rare[n, 1] + 1) / (
                    self.rare[n, 1] + 2 * self.rare[n, 2] + 2
                )
                discounted_prob = (
                    max(self.counts[(*context, token)] - discount, 0) / count
                )
                prob = (
                    self.stored(discounted_prob)
                    + self.stored(discount * self.successors[context] / count) * prob
                )
        return min(prob, 1)

    def score(self, doc_id, text):
        tokens = [BOUNDARY_TOKEN, *self.tokens(text)]
        probs = [
            self.probability(tokens[max(0, i - self.order) : i], tokens[i])
            for i in range(1, len(tokens))
        ]
        unigram_score = sum(
            math.log10((self.words[token] + 1) / self.total) for token in tokens[1:]
        )
        return (
            doc_id,
            len(probs),
            sum(token in self.words for token in tokens[1:]),
            unigram_score,
            sum(map(math.log10, probs)),
        )


def assert_same_scores(scores_df, reference_model, rows):
    actual = collect_sorted(scores_df)
    expected = sort_rows(reference_model.score(*row) for row in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.array([row[3:] for row in actual]) == pytest.approx(
        np.array([row[3:] for row in expected]), rel=1e-9
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), max_size=300),
    st.lists(st.integers(0, 2**50)),
)
def test_elias_fano_indexing_and_search_match_sorted_list(gaps, extra_targets):
    values = np.cumsum(np.array(gaps, np.int64))
    encoded = EliasFano(encode(values))
    value_list = values.tolist()
    assert encoded[np.arange(len(encoded))].tolist() == value_list
    targets = [*value_list, *(value + 1 for value in value_list), *extra_targets]
    indices, is_exact = encoded.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(value_list, target) for target in targets]
    assert is_exact.tolist() == [target in value_list for target in targets]


@pytest.mark.parametrize("gap", [2, 9, 3000, 2**40])
def test_bulk_lookups_use_single_pass_and_match_small_batches(monkeypatch, gap):
    values = np.cumsum(np.random.default_rng(0).integers(0, gap, 5_000))
    encoded = EliasFano(encode(values))
    targets = np.concatenate([values, values + 1, [0, 2**60]])
    expected = [
        np.searchsorted(values, targets).tolist(),
        np.isin(targets, values).tolist(),
    ]
    assert (
        np.hstack(
            [encoded.successor(batch) for batch in np.array_split(targets, 100)]
        ).tolist()
        == expected
    )
    assert encoded[np.arange(0, 5_000, 99)].tolist() == values[::99].tolist()
    monkeypatch.setattr(
        EliasFano, "_select", lambda *_, **__: pytest.fail("searched value by value")
    )
    assert np.array(encoded.successor(targets)).tolist() == expected
    assert encoded[np.arange(5_000)].tolist() == values.tolist()


def test_hash_words_matches_xxh64_across_word_lengths():
    words = [
        np.random.default_rng(length).bytes(length) for length in [5, *range(70), 0]
    ]
    assert hash_words(pa.array(words)[1:]).tolist() == [
        xxhash.xxh64_intdigest(word) for word in words[1:]
    ]
    assert hash_words(pa.array([], pa.binary())).tolist() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))),
    st.booleans(),
)
def test_parts_compressed_together_decompress_in_any_order(parts, delta_encode):
    compressor = Compressor()
    offsets = np.cumsum([0, *map(len, parts)])
    compressed = compressor.compress_parts(
        np.array(sum(parts, []), np.int64), offsets, delta_encode
    )
    assert [
        compressor.expand(part, steps=delta_encode).tolist() for part in compressed
    ] == parts
    assert compressor.expand_parts(
        compressed[::-1], steps=delta_encode
    ).tolist() == sum(parts[::-1], [])


@pytest.mark.parametrize("largest", [0, 2**21 - 1, 2**21])
def test_ngrams_are_counted_whether_or_not_they_pack_into_one_integer(largest):
    ngrams = (
        np.random.default_rng(0)
        .choice([0, largest // 2, largest], (3, 200))
        .astype(np.int32)
    )
    distinct, counts = count_grams(ngrams)
    assert [*zip(map(tuple, distinct.T.tolist()), counts)] == sorted(
        Counter(map(tuple, ngrams.T.tolist())).items()
    )


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 10_000))
    assert 64 * len(encode(values)) / len(values) < 2.1 + math.log2(1024)


def test_ngrams_wider_than_64_bits_are_sorted():
    ngrams = np.random.default_rng(0).choice([0, 5, 2**35, 2**36 + 1], (4, 500))
    distinct, inverse_indices = distinct_grams(ngrams)
    assert [*map(tuple, distinct.T.tolist())] == sorted(
        set(map(tuple, ngrams.T.tolist()))
    )
    assert (distinct[:, inverse_indices] == ngrams).all()


def test_smoothed_probabilities_sum_to_one():
    reference_model = ReferenceModel(
        [generate_text(seed, 40) for seed in range(30)], 3, rounded=False
    )
    for history in (
        [BOUNDARY_TOKEN],
        [BOUNDARY_TOKEN, b"ka"],
        [b"lo", b"mi"],
        [b"never", b"ka"],
        [b"ka", b"never"],
    ):
        assert sum(
            reference_model.probability(history, token)
            for token in [*reference_model.words, b"never"]
        ) == pytest.approx(1)


def test_reloaded_model_scores_edge_case_rows(spark, tmp_path):
    train_language_model(
        documents(spark, EDGE_CASE_TEXTS), str(tmp_path / "a model"), order=2
    )
    scores_df = LanguageModel.load(spark, str(tmp_path / "a model")).score(
        documents(spark, EDGE_CASE_TEXTS)
    )
    assert_same_scores(
        scores_df,
        ReferenceModel([text for _, text in EDGE_CASE_TEXTS], 2),
        EDGE_CASE_TEXTS,
    )


def test_scores_match_reference_when_context_spans_multiple_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(model_jobs, "Channel", partial(Channel, fan_out=6))
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 30).replace(" ", " of the ", doc_id % 20),
        )
        for doc_id in range(160)
    ]
    model = train_language_model(
        documents(spark, rows[:120]),
        str(tmp_path / "model"),
        order=4,
        grams_per_task=150,
    )
    assert max(Counter(tuple(bound[:2]) for bound in model.bounds).values()) >= 3
    reference_model = ReferenceModel([text for _, text in rows[:120]], 4)
    assert_same_scores(
        model.score(documents(spark, rows), grams_per_task=400), reference_model, rows
    )


def test_handles_empty_training_and_scoring_input(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path / "model"))
    assert collect_sorted(
        model.score(documents(spark, [(1, "two words"), (2, None)]))
    ) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert collect_sorted(model.score(documents(spark, []))) == []


def test_sample_scores_match_reference_and_beat_unigram_baseline_on_held_out_data(
    spark, sample_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    reference_model = ReferenceModel(
        [text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2], 3
    )
    scores_df = language_model_scores(spark, sample_dir)
    assert_same_scores(
        scores_df.drop("held_out", "train_tokens"), reference_model, rows
    )
    held_out = scores_df.filter("held_out").collect()
    assert {row.train_tokens for row in held_out} == {reference_model.words.total()}
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
