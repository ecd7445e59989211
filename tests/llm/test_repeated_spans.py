"""Span deduplication by suffix sort matches a brute-force lookup of windows from earlier documents."""

import hashlib
import random
from functools import partial

import numpy as np
import pytest

from smeltery.llm import repeated_spans
from smeltery.llm.blocks import Channel
from smeltery.llm.queries import repeated_span_report
from smeltery.llm.repeated_spans import remove_repeated_spans
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[start : start + window], doc_id)
    results = []
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        cleaned_text = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (
                doc_id,
                len(text),
                list(zip(boundaries[::2], boundaries[1::2])),
                cleaned_text,
            )
        )
    return sort_rows(results)


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    rows = [
        (2, "xxabcdeyy-abcde"),
        (1, "abcde abcde"),
        (3, "abcd"),
        (4, "bcdex"),
        (5, "deyy-"),
    ]
    assert collect_sorted(remove_repeated_spans(documents(spark, rows), window=5)) == [
        (1, 11, [], b"abcde abcde"),
        (2, 15, [(2, 7), (10, 15)], b"xxyy-"),
        (3, 4, [], b"abcd"),
        (4, 5, [], b"bcdex"),
        (5, 5, [(0, 5)], b""),
    ]


def test_edge_case_texts_and_spans_near_window_size(spark):
    passage = generate_text(1009, 50_000)[200_000:].encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_TEXTS,
        (0, passage[:500]),
        *((length, f"<{passage[length:][:length]}>") for length in (49, 50, 51)),
    ]
    assert collect_sorted(remove_repeated_spans(documents(spark, rows))) == brute_force(
        rows, 50
    )


@pytest.mark.parametrize("window", [2, 13])
def test_two_letter_alphabet_with_small_sort_batches(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(150), "".join(rng.choices("aé", k=rng.randrange(90))))
        for _ in range(200)
    ]
    cleaned_df = remove_repeated_spans(
        documents(spark, rows), window, suffixes_per_sort=500
    )
    assert collect_sorted(cleaned_df) == brute_force(rows, window)


def test_hot_anchors_with_multi_round_shuffle(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "Channel", partial(Channel, fan_out=8))
    hot_anchors = []
    original_find = repeated_spans._find_hot_anchors
    monkeypatch.setattr(
        repeated_spans,
        "_find_hot_anchors",
        lambda *args: hot_anchors.append(original_find(*args)) or hot_anchors[0],
    )
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 4)}{generate_text(-1, 9) * (doc_id % 5 > 0)}{generate_text(doc_id + 500, 4)}",
        )
        for doc_id in range(400)
    ]
    assert collect_sorted(
        remove_repeated_spans(documents(spark, rows), suffixes_per_sort=1000)
    ) == brute_force(rows, 50)
    assert len(hot_anchors[0]) > 0


def test_removes_spans_across_batch_boundaries(spark):
    text = generate_text(1, 120_000).encode("ascii", "ignore").decode()
    rows = [(1, text), (2, f"<{text}>{'b' * 1_200_000}."), (0, "b" * 50)]
    _, original_row, duplicate_row = collect_sorted(
        remove_repeated_spans(documents(spark, rows))
    )
    assert original_row[2] == []
    assert duplicate_row[2:] == (
        [(1, len(text) + 1), (len(text) + 2, len(text) + 1_200_002)],
        b"<>.",
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted(remove_repeated_spans(documents(spark, []))) == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)], 50
    )
    assert collect_sorted(repeated_span_report(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(cleaned_text),
            len(spans),
            hashlib.sha256(cleaned_text).hexdigest(),
        )
        for doc_id, size, spans, cleaned_text in expected
    ]
