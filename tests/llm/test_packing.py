"""Tests that sequence packing preserves the tokenizer's ids exactly, with minimal padding."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smeltery.llm import tokenizing
from smeltery.llm.packing import balance_steps, pack_windows, pack_sequences
from smeltery.llm.queries import (
    TOKENIZER_FILE,
    TOKENIZER_FOLDER_VARIABLE,
    packed_pieces,
    build_piece_table,
)
from smeltery.runtime.scratch import materialize
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)


def tokenizer_file(name=TOKENIZER_FILE):
    return Path(os.environ[TOKENIZER_FOLDER_VARIABLE], name)


@cache
def plain_tokenizer(name):
    return Tokenizer.from_file(str(tokenizer_file(name)))


def reference_token_ids(text, name=TOKENIZER_FILE):
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_WORDS", 2000)
    rng = random.Random(0)
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0 ᠎  　'sé1!\x00中",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    tokenizer = tokenizing.BatchTokenizer(
        tokenizer_file(name).read_text(encoding="utf-8")
    )
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
        ]
        ids, offsets = tokenizer.encode(pa.array(texts).cast(pa.binary()))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
            reference_token_ids(t, name) for t in texts
        ]


def test_invalid_utf8_is_decoded_as_replacement_characters():
    # Synthetic text with deliberately invalid UTF-8.
    texts = [b"plain words here", b"torn \xff\xc3 words \xe2\x82 end"]
    ids, _ = tokenizing.BatchTokenizer(
        tokenizer_file().read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in reference_token_ids(text.decode(errors="replace"))
    ]


def test_gaps_are_filled_from_shorter_tiers_before_splitting_documents():
    assert pack_windows([20, 12, 5, 3, 3, 2], [4, 8, 16]) == [
        (16, [(16, 0, 0)]),
        (16, [(12, 1, 0), (4, 0, 16)]),
        (8, [(5, 2, 0), (3, 4, 0)]),
        (4, [(3, 3, 0), (1, 5, 0)]),
        (4, [(1, 5, 1)]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100)))
def test_each_token_is_packed_once_and_at_most_one_window_needs_padding(lengths):
    windows = pack_windows(lengths, [4, 16, 32])
    tokens = [
        (row, start + i)
        for _, pieces in windows
        for length, row, start in pieces
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]
    padding = [tier - sum(piece.length for piece in pieces) for tier, pieces in windows]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_edge_case_rows_round_trip_through_packing(spark):
    pieces_by_row = defaultdict(list)
    for sequence in pack_sequences(
        documents(spark, EDGE_CASE_TEXTS), tokenizer_file(), end_id=7, pool_bytes=900
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(ids) == sum(piece.length for piece in sequence.pieces) <= sequence.tier
        )
        for piece in sequence.pieces:
            pieces_by_row[piece.doc_id, piece.row_id].append(
                (piece.start, ids[piece.offset :][: piece.length])
            )
    unpacked = [
        (doc_id, [token_id for _, ids in sorted(pieces) for token_id in ids])
        for (doc_id, _), pieces in pieces_by_row.items()
    ]
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, [*reference_token_ids(text), 7]) for doc_id, text in EDGE_CASE_TEXTS
    )


def test_steps_use_one_tier_preserve_order_and_balance_worker_load(spark):
    corpus_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 40 if doc_id % 9 == 0 else 2 + doc_id % 7))
            for doc_id in range(1500)
        ],
    )
    sequences_df = materialize(
        pack_sequences(
            corpus_df, tokenizer_file(), (32, 64, 128), order=F.col("doc_id")
        )
    )
    rows_by_step = defaultdict(list)
    for row in sequences_df.join(
        balance_steps(sequences_df, workers=4, tokens_per_worker=1024), "sequence_id"
    ).collect():
        rows_by_step[row.step].append(row)
    assert sum(map(len, rows_by_step.values())) == sequences_df.count()
    start_positions = [
        min(row.place for row in rows_by_step[step])
        for step in range(len(rows_by_step))
    ]
    assert start_positions == sorted(start_positions)
    assert all(len({row.tier for row in rows}) == 1 for rows in rows_by_step.values())
    full_steps = [
        rows for rows in rows_by_step.values() if len(rows) * rows[0].tier == 4096
    ]
    assert (
        len(full_steps) >= len(rows_by_step) - 3
        and len({rows[0].tier for rows in full_steps}) > 1
    )
    for rows in full_steps:
        worker_costs = Counter()
        for row in rows:
            worker_costs[row.worker] += sum(piece.length**2 for piece in row.pieces)
        assert len(worker_costs) == 4 and max(worker_costs.values()) < 1.1 * min(
            worker_costs.values()
        )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(build_piece_table(documents(spark, []))) == []


def test_sample_pieces_are_contiguous_and_match_reference_token_ids(spark, sample_dir):
    token_ids = {
        row["doc_id"]: np.array([*reference_token_ids(row["text"]), 0], "<u4")
        for row in read_sample_rows(sample_dir)
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert (
        max(sequence_lengths.values()) == 1024
        and sum(size not in (256, 512, 1024) for size in sequence_lengths.values()) <= 1
    )
