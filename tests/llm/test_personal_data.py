"""Tests for detecting seed PII by format and bootstrapping patterns that find new identifiers. All data is synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from smeltery.llm.personal_data import (
    BootstrapConfig,
    scan_personal_data,
    redact_personal_data,
)
from smeltery.llm.queries import personal_data_report
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    read_sample_rows,
)

# "call" precedes the seeds and three local numbers. Those numbers make "fax" a trusted cue, which finds a fourth.
BOOTSTRAP_CHAIN_TEXTS = [
    *(f"Please call: +1 202 555 01{number:02}." for number in range(12)),
    *(f"Or CALL 555-020{number} today" for number in range(3)),
    *(f"Our fax 555-020{number}" for number in range(3)),
    "Our fax 555-0999",
    "They wrote 555-0999 on a wall",
    "Invoice 555-0777 is due",
    *(f"{'the cat and ' * 20}the user{number}@example.org" for number in range(8)),
    "See the 555-0888 entry",
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    weighted_digits = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def brute_force(doc_id, text):
    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(d := extract_digits(value)) <= 19
            and passes_luhn(d),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in formats.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def learned_values(spark, config):
    scanned_rows = scan_personal_data(
        documents(spark, enumerate(BOOTSTRAP_CHAIN_TEXTS)), config
    ).collect()
    spans = [
        (row.text[span.start : span.end], span)
        for row in scanned_rows
        for span in row.personal_data
    ]
    return sorted(
        (value, span.resembles, span.cue)
        for value, span in spans
        if span.kind == "learned"
    )


def test_report_matches_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "1.2",
        "255.0",
        "256",
        "007",
        "+4",
        "(",
        " ",
        "-",
        "\n",
        "é\U0001f600",
        "٣",
    ]
    fragments += ["4111 1111", "1111-1111", "x"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=80))) for doc_id in range(400)]
    rows += [row for row in EDGE_CASE_TEXTS if row[0] != 1010]
    rows += [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    expected = sort_rows(brute_force(*row) for row in rows)
    assert all(any(row[col_index] for row in expected) for col_index in range(1, 5))
    assert (
        collect_sorted(personal_data_report(spark, str(tmp_path)).drop("spans"))
        == expected
    )


def test_bootstrap_learns_patterns_iteratively_and_ignores_common_words(spark):
    first_iteration = [
        (f"555-020{number}", "phone", "call") for number in (0, 0, 1, 1, 2, 2)
    ]
    assert (
        learned_values(spark, BootstrapConfig(min_confidence=0.4, max_steps=1))
        == first_iteration
    )
    second_iteration = [("555-0999", "phone", "our fax")] * 2
    assert (
        learned_values(spark, BootstrapConfig(min_confidence=0.4))
        == first_iteration + second_iteration
    )


def test_duplicates_of_one_seed_do_not_produce_a_pattern(spark):
    rows = [
        *((doc_id, "mail ann@example.org") for doc_id in range(30)),
        (30, "mail 555-0123"),
        (31, "a" * 2_000_000 + "@"),
    ]
    scanned_df = scan_personal_data(documents(spark, rows))
    redacted_df = scanned_df.select(
        F.left(redact_personal_data(F.col("text"), F.col("personal_data")), F.lit(15))
    )
    assert set(collect_sorted(redacted_df)) == {
        ("mail [EMAIL]",),
        ("mail 555-0123",),
        ("a" * 15,),
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(scan_personal_data(documents(spark, []))) == []
