"""Tests that piecewise hashes change only around edits and that similarity tracks their edit distance."""

import pytest
from pyspark.sql import functions as F

from smeltery.llm import fingerprints
from smeltery.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    piecewise_hash,
)
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "ours string, theirs string")
    return [
        row[0] for row in df.select(fingerprint_similarity("ours", "theirs")).collect()
    ]


def test_edge_case_rows_produce_short_fingerprints(spark):
    actual = collect_sorted(
        documents(spark, EDGE_CASE_TEXTS).select("doc_id", fingerprint("text"))
    )
    assert actual == sort_rows(
        (doc_id, piecewise_hash((text or "").encode()))
        for doc_id, text in EDGE_CASE_TEXTS
    )
    assert dict(actual)[1000] == dict(actual)[1001] == "3::"
    assert max(len(value) for _, value in actual) < 300
    assert collect_sorted(documents(spark, []).select(fingerprint("text"))) == []


def test_insertion_changes_only_nearby_chunk_hashes():
    text = generate_text(1, 700).encode()
    before, after = (
        piecewise_hash(data).split(":")[1]
        for data in (text, text[:2000] + b"new" + text[2000:])
    )
    assert before != after
    assert before[:10] == after[:10] and before[-10:] == after[-10:]


def test_suffix_of_long_text_affects_hash():
    text = generate_text(2, 50_000).encode()
    assert len({piecewise_hash(text + suffix) for suffix in (b"", b"x", b"yz")}) == 3


def test_hash_is_independent_of_slab_size(monkeypatch):
    text = generate_text(3, 2000).encode()
    expected = piecewise_hash(text)
    monkeypatch.setattr(fingerprints, "_SLAB_BYTES", 97)
    assert piecewise_hash(text) == expected


def test_similarity_matches_hand_computed_values(spark):
    expected = {
        ("6:ABCDEFGH:xy", "6:ABCDEFzz:uv"): 0.75,
        ("6:ABCDEFGH:klmno", "12:klmnop:q"): 5 / 6,
        ("12:klmnop:q", "6:ABCDEFGH:klmno"): 5 / 6,
        ("6:ABCDEFGH:klmno", "24:ABCDEFGH:klmno"): 0.0,
        ("6:ABCxDEFy:k", "6:ABCzDEFw:k"): 0.0,
        ("3::", "3::"): 1.0,
        ("3::", "3:A:B"): 0.0,
        (None, "3::"): None,
    }
    assert compute_similarities(spark, list(expected)) == pytest.approx(
        list(expected.values())
    )


def test_similarity_decreases_with_edit_size(spark):
    text_pairs = [
        (
            generate_text(seed, 150 + 40 * seed),
            generate_text(-seed - 1000, 150 + 40 * seed),
        )
        for seed in range(40)
    ]
    edits = [
        (
            fraction,
            original,
            original[: int(len(original) * (1 - fraction))]
            + replacement[: int(len(original) * fraction)],
        )
        for original, replacement in text_pairs
        for fraction in (0.0, 0.1, 0.5, 1.0)
    ]
    df = spark.createDataFrame(edits, "share double, text string, edited string")
    similarity_df = df.select(
        "share",
        fingerprint_similarity(fingerprint("text"), fingerprint("edited")).alias(
            "alike"
        ),
    )
    means = [
        mean
        for _, mean in collect_sorted(
            similarity_df.groupBy("share").agg(F.avg("alike"))
        )
    ]
    assert means == pytest.approx([1.0, 0.9, 0.5, 0.0], abs=0.06)
