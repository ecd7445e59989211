"""Detect credentials and distinguish leaks from published examples by counting owners across the corpus.

A tutorial key appears under many unrelated owners, while a real key has a single owner, however
many of their repositories contain it. Only the SHA-256 digest of each candidate is aggregated.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.mentions import Mentions, mask_spans, find_spans
from smeltery.operators.joins import Lookup, enrich
from smeltery.runtime.scratch import materialize

# Formats that are always reported, as (pattern, minimum length of the ``value`` group).
_HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
}
HIGH_CONFIDENCE_KINDS = tuple(_HIGH_CONFIDENCE_PATTERNS)

# Formats that are reported only if they look random and belong to one owner: well-known token
# prefixes, passwords in URLs, bearer tokens, and long mixed-case strings with digits.
_LOW_CONFIDENCE_PATTERNS = {
    "vendor": re.compile(
        r"(?a)\b(?P<value>(?:gh[opsu]_|glpat-|xox[abp]-|[sr]k_live_|sk-|AIza)[\w-]{16,})"
    ),
    "url": re.compile(r"://[^\s:/@]+:(?P<value>[^\s/@]{6,})@"),
    "bearer": re.compile(r"(?a)Bearer (?P<value>[\w.+/=-]{16,})"),
    "random": re.compile(
        r"(?a)\b(?=\w{24})(?=\w*\d)(?=\w*[a-z])(?=\w*[A-Z])(?P<value>\w+)"
    ),
}

_PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|AIza|Bearer|://|gh[opsu]_|glpat-|xox[abp]-|k_live_|sk-|\w{24}"

# Substrings commonly found in placeholder keys.
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxxx|123456"
)

_MIN_ENTROPY_BITS = 2.75


def scan_credentials(
    documents: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    text: str = "text",
    example_owners: int = 3,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each input row's ``keep`` columns and detected ``secrets``, replacing any column of that name.

    Each secret is a span with the number of distinct ``repositories`` and ``owners`` containing its value
    across the corpus, and a ``verdict``: ``example`` with at least ``example_owners`` owners, ``live``
    if it has one owner and looks random, and otherwise ``unclear``. Spans in ``HIGH_CONFIDENCE_KINDS`` are
    reported regardless of verdict, and all others only if they are live.

    Null or empty text has no secrets. A null owner counts as one owner, and a null repository as one
    repository per owner. Duplicate rows do not affect either count.
    """
    spans = find_spans(
        text,
        _find_candidates,
        _PREFILTER_PATTERN,
        "digest: string, looks_random: boolean",
    )
    mentions = Mentions(
        documents, spans, keep, owner=F.col(owner), repository=F.col(repository)
    )
    candidates_df = mentions.candidates()
    counts_lookup = Lookup(
        materialize(count_repositories_and_owners(candidates_df)),
        F.col("digest"),
        F.col("digest"),
        ["repositories", "owners"],
    )
    verdict = (
        F.when(F.col("owners") >= example_owners, "example")
        .when((F.col("owners") == 1) & F.col("looks_random"), "live")
        .otherwise("unclear")
    )
    classified_df = enrich(candidates_df, counts_lookup).withColumn("verdict", verdict)
    reported_df = classified_df.filter(
        F.col("kind").isin(*HIGH_CONFIDENCE_KINDS) | (F.col("verdict") == "live")
    )
    return mentions.listed(
        reported_df, ["verdict", "repositories", "owners"], "secrets"
    )


def count_repositories_and_owners(candidates_df: DataFrame) -> DataFrame:
    """Count distinct ``repositories`` and ``owners`` per ``digest``, with map-side aggregation before each shuffle."""
    per_owner_df = (
        candidates_df.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return per_owner_df.groupBy("digest").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def redact_credentials(text: Column, secrets: Column) -> Column:
    """Replace example ``secrets`` in ``text`` with ``[EXAMPLE_KEY]`` and all others with ``[SECRET]``."""
    return mask_spans(
        text,
        secrets,
        lambda span: F.when(span.verdict == "example", "[EXAMPLE_KEY]").otherwise(
            "[SECRET]"
        ),
    )


def _find_candidates(text: str) -> Iterator[dict]:
    """Yield each kind's matches left to right, skipping low-confidence matches that overlap an earlier candidate."""
    matched_mask = bytearray(len(text))

    def record_candidate(kind: str, start: int, end: int, value: str) -> dict:
        matched_mask[start:end] = b"\1" * (end - start)
        digest = hashlib.sha256(value.encode()).hexdigest()
        return {
            "start": start,
            "end": end,
            "kind": kind,
            "digest": digest,
            "looks_random": _looks_random(value),
        }

    for kind, (pattern, min_length) in _HIGH_CONFIDENCE_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match["value"]) >= min_length:
                yield record_candidate(kind, *match.span(), match["value"])
    for kind, pattern in _LOW_CONFIDENCE_PATTERNS.items():
        for match in pattern.finditer(text):
            if matched_mask.find(1, *match.span("value")) < 0:
                yield record_candidate(kind, *match.span("value"), match["value"])


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    is_plain_word = value.isalpha() and value[1:].islower()
    return (
        entropy >= _MIN_ENTROPY_BITS
        and not is_plain_word
        and not _PLACEHOLDER.search(value)
    )
