"""Tests for detecting credentials by format and classifying them by ownership. All keys here are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from smeltery.llm.credentials import scan_credentials, redact_credentials
from smeltery.llm.queries import credential_report
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    read_sample_rows,
)

ACCESS_KEY = "AKIA" + "Q7RW2ZP4K9XM3TNB"
OWN_TOKEN = "ghp_" + "r8Kq2VxN5tLw9BzC4hJm"
COPIED_TOKEN = "ghp_" + "Tz6Pd1YcW3nGs7FvQ0aE"


def brute_force(doc_id, text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    formats = [
        ("assign", assignment_pattern, 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(formats)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_report_matches_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "secret",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "\U0001f600",
        "ab.",
        "x",
    ]
    fragments += ["AKIA", "Q7RW2ZP4", "0123abcd", "0123456789abcdef"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(300)]
    rows += [
        *EDGE_CASE_TEXTS,
        *((row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)),
    ]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    report_df = credential_report(spark, str(tmp_path))
    assert collect_sorted(report_df.select(report_df.columns[:5])) == sort_rows(
        brute_force(*row) for row in rows
    )


def test_ownership_separates_examples_from_live_keys(any_size):
    tutorial_rows = [
        (doc_id, f"use {ACCESS_KEY} or {COPIED_TOKEN}", f"owner{doc_id % 4}")
        for doc_id in range(10, 50)
    ]
    rows = [
        (1, f"é {OWN_TOKEN}", "ada"),
        (1, f"é {OWN_TOKEN}", "ada"),
        (2, f"{OWN_TOKEN} password=changeme", "ada"),
        (3, "db://user:k3Xv9Qz1Lm@host token=w5Hn2Rb8Yc", None),
        (4, "token: 'w5Hn2Rb8Yc'", "bo"),
        *tutorial_rows,
    ]
    corpus_df = documents(any_size, rows).withColumn("secrets", F.lit("replaced"))
    scanned_df = scan_credentials(corpus_df)
    assert scanned_df.columns == corpus_df.columns
    assert collect_sorted(scanned_df.select("doc_id", "secrets")) == [
        (1, [(2, 26, "vendor", "live", 2, 1)]),
        (1, [(2, 26, "vendor", "live", 2, 1)]),
        (2, [(0, 24, "vendor", "live", 2, 1), (25, 42, "assign", "unclear", 1, 1)]),
        (3, [(10, 20, "url", "live", 1, 1), (26, 42, "assign", "unclear", 2, 2)]),
        (4, [(0, 18, "assign", "unclear", 2, 2)]),
        *(
            (doc_id, [(4, 24, "access", "example", 40, 4)])
            for doc_id, _, _ in tutorial_rows
        ),
    ]


def test_redaction_merges_overlapping_spans(spark):
    rows = [
        (1, f"é\U0001f600 token={'0f' * 15}, end"),
        (2, "clean"),
        (3, None),
        (4, ""),
    ]
    rows += [(doc_id, f"({ACCESS_KEY})", f"owner{doc_id}") for doc_id in (5, 6, 7)]
    redacted_df = scan_credentials(documents(spark, rows)).select(
        "doc_id", redact_credentials(F.col("text"), F.col("secrets"))
    )
    expected = [
        "é\U0001f600 [SECRET], end",
        "clean",
        None,
        "",
        *["([EXAMPLE_KEY])"] * 3,
    ]
    assert [text for _, text in collect_sorted(redacted_df)] == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(scan_credentials(documents(spark, []))) == []
