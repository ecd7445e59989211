"""Detect personal data (PII) by format, then bootstrap context patterns from the matches to find more.

Matches of validated formats are the *seeds*. Any other identifier-like string is a candidate. The
one or two words before a seed or candidate form a *pattern*, giving a bipartite graph of patterns and
distinct values. A pattern is trusted if enough of its values are labelled as PII, and the label then
propagates to all its values. These can in turn support patterns that never precede a seed.

A stop word such as "the" precedes many seeds only because it is frequent. Patterns are therefore also
counted over the whole corpus, and those that are rarely followed by an identifier are filtered out.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    hash_words,
)
from smeltery.llm.batches import (
    Batches,
    rebatch_by_size,
    map_batches,
    split_words,
    encode_utf8,
)
from smeltery.llm.mentions import Mentions, mask_spans, find_spans
from smeltery.operators.joins import Lookup, enrich
from smeltery.runtime.scratch import materialize

LEARNED = "learned"


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _digit_count(value: str) -> int:
    return sum(map(str.isdigit, value))


# Regex and validator for each seed kind. A suffix that is optional in the regex is required by the validator,
# so an invalid match still consumes its characters and the scan stays linear in the text length.
_SEED_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= _digit_count(value) <= 15,
    ),
}
SEED_KINDS = tuple(_SEED_PATTERNS)

# Identifier-like strings: an obfuscated email address, a handle, or a code or number with separators.
_IDENTIFIER = re.compile(r"""(?ax)(?<![\w.@-])(?:
        [\w.-]{1,64}\ ?[\[(]at[\])]\ ?[\w-]{1,63}(?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]{1,63})+
      | [\w.-]{0,64}@\w{3,}
      | (?P<code>[A-Za-z]{0,4}[-+(]?\d(?:(?:[ ./:-]|\)\ ?|\ \()?\d|[-:]?[A-Za-z])+)
    )""")
_MIN_CODE_DIGITS = 5

_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

# Context patterns consist of letters only. This table lowercases A-Z and maps ASCII non-letters to a space.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_LONGEST_CONTEXT, _LONGEST_GAP = 80, 4

# A bitmap filter avoids counting most words. It uses 64 bits per pattern, capped at 32 MiB.
_MAX_FILTER_WORDS = 2**22


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern needs ``min_support`` labelled values, a confidence of ``min_confidence``, and an identifier
    after at least ``min_specificity`` of its occurrences. Its confidence is ``sum(value confidences) /
    (number of values + 1)``. Seeds have confidence 1, and a newly labelled value inherits the confidence of
    its best pattern. Iteration stops at convergence or after ``max_steps``, which limits semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.1
    max_steps: int = 4


def scan_personal_data(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    *,
    text: str = "text",
    keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the ``keep`` columns of each input row, adding or replacing a ``personal_data`` column.

    The column lists spans of the ``SEED_KINDS`` (leftmost, non-overlapping within a kind) and ``learned``
    spans: every mention of a value that follows a trusted pattern anywhere in the corpus. Each span has a
    ``confidence``, the seed kind it ``resembles``, and the ``cue`` words that triggered the detection.

    Null and empty texts have no spans. Support counts distinct values, so duplicate documents do not raise it.
    """
    fields = "value: string, patterns: array<struct<pattern: long, cue: string>>"
    mentions = Mentions(
        documents, find_spans(text, _find_candidates, _PREFILTER_PATTERN, fields), keep
    )
    candidates = mentions.candidates()
    edges = _build_pattern_edges(
        candidates, documents.select(encode_utf8(text).alias("text")), config
    )
    belief_lookup = Lookup(
        _propagate_beliefs(edges, config), F.col("value"), F.col("value"), ["belief"]
    )
    is_seed = F.col("kind") != LEARNED
    accepted = (
        enrich(candidates.filter(~is_seed), belief_lookup)
        .dropna(subset=["belief"])
        .unionByName(
            candidates.filter(is_seed).withColumn("belief", _seed_belief(F.col("kind")))
        )
    )
    return mentions.listed(
        accepted.select("*", "belief.*"),
        ["confidence", "resembles", "cue"],
        "personal_data",
    )


def redact_personal_data(text: Column, personal_data: Column) -> Column:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``."""
    return mask_spans(
        text,
        personal_data,
        lambda span: F.format_string("[%s]", F.upper(span.resembles)),
    )


def _seed_belief(kind: Column) -> Column:
    return F.struct(
        F.lit(1.0).alias("confidence"),
        kind.alias("resembles"),
        F.lit(None).cast("string").alias("cue"),
    )


def _build_pattern_edges(
    candidates: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return one row per eligible ``pattern`` and ``value``, with ``belief`` set for seeds only."""
    seed_kind = F.min(F.nullif(F.col("kind"), F.lit(LEARNED)))
    edges = materialize(
        candidates.select("value", "kind", F.inline("patterns"))
        .groupBy("pattern", "cue", "value")
        .agg(
            F.count("*").alias("mentions"),
            F.when(seed_kind.isNotNull(), _seed_belief(seed_kind)).alias("belief"),
        )
    )
    supported_patterns = materialize(
        edges.groupBy("pattern")
        .agg(F.sum("mentions").alias("mentions"), F.count("*").alias("values"))
        .filter(F.col("values") >= config.min_support)
    )
    pattern_counts = supported_patterns.join(
        _count_occurrences(texts, supported_patterns), "pattern"
    )
    eligible = materialize(
        pattern_counts.filter(
            F.col("mentions") >= config.min_specificity * F.col("occurrences")
        )
    )
    enriched_edges = enrich(
        edges, Lookup(eligible, F.col("pattern"), F.col("pattern"), ["occurrences"])
    )
    return materialize(
        enriched_edges.dropna(subset=["occurrences"]).select(
            "pattern", "cue", "value", "belief"
        )
    )


def _propagate_beliefs(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``belief`` for each non-seed ``value`` reachable from the seeds through trusted patterns."""
    # Sum as decimal so the result does not depend on row order.
    confidence_sum = F.sum(F.col("belief.confidence").cast("decimal(20, 12)")).cast(
        "double"
    )
    pattern_trust = F.struct(
        (confidence_sum / (F.count("*") + 1)).alias("confidence"),
        F.mode("belief.resembles", deterministic=True).alias("resembles"),
        F.col("cue"),
    )
    for _ in range(config.max_steps):
        trusted_patterns = materialize(
            edges.groupBy("pattern", "cue")
            .agg(pattern_trust.alias("trust"), F.count("belief").alias("support"))
            .filter(F.col("support") >= config.min_support)
            .filter(F.col("trust.confidence") >= config.min_confidence)
        )
        unlabelled = edges.filter(F.isnull("belief"))
        scored = enrich(
            unlabelled,
            Lookup(trusted_patterns, F.col("pattern"), F.col("pattern"), ["trust"]),
        )
        new_beliefs = materialize(
            scored.dropna(subset=["trust"])
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )
        if new_beliefs.isEmpty():
            break
        enriched_edges = enrich(
            edges, Lookup(new_beliefs, F.col("value"), F.col("value"), ["trust"])
        )
        edges = materialize(
            enriched_edges.withColumn("belief", F.coalesce("belief", "trust")).drop(
                "trust"
            )
        )
    return materialize(
        edges.filter(F.isnotnull("belief.cue")).select("value", "belief").distinct()
    )


def _count_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the exact ``occurrences`` of ``patterns`` in ``texts``. May include a few filter false positives."""
    bitmap_size = min(_MAX_FILTER_WORDS, max(patterns.count(), 2**12))
    slots = patterns.select(F.pmod("pattern", F.lit(64 * bitmap_size)).alias("slot"))
    bitmasks = (
        slots.groupBy(F.expr("slot div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(bitmap_size, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count_patterns(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", 4 * 2**20):
            keys = _extract_pattern_keys(batch["text"])
            slots = keys % (64 * bitmap_size)
            keys, counts = np.unique(
                keys[bitmap_bc.value[slots >> 6] >> (slots & 63) & 1 == 1],
                return_counts=True,
            )
            yield pa.record_batch({"pattern": keys, "count": counts})

    partial_counts = map_batches(texts, count_patterns, "pattern long, count long")
    return partial_counts.groupBy("pattern").agg(F.sum("count").alias("occurrences"))


def _extract_pattern_keys(texts: pa.Array) -> np.ndarray:
    """Return the hash key of every unigram and bigram in ``texts``."""
    data, offsets = flatten_bytes(texts)
    words, counts = split_words(
        to_binary_array(data.tobytes().translate(_LETTERS_ONLY), offsets)
    )
    unigrams = hash_words(words.dictionary)[words.indices.to_numpy()]
    bigrams = _bigram_keys(unigrams)[concat_ranges(0, counts)[1:] > 0]
    return np.concatenate([unigrams, bigrams]).view(np.int64)


def _bigram_keys(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:]


def _find_candidates(text: str) -> Iterator[dict]:
    """Yield all seeds, then the identifiers that do not overlap a seed."""
    covered = bytearray(len(text))

    def record_candidate(kind: str, match: re.Match) -> dict:
        start, end = match.span()
        covered[start:end] = b"\1" * (end - start)
        digest = hashlib.blake2b(match[0].encode(), digest_size=16).hexdigest()
        return {
            "start": start,
            "end": end,
            "kind": kind,
            "value": digest,
            "patterns": _patterns_before(text, start),
        }

    for kind, (regex, is_valid) in _SEED_PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                record_candidate(kind, match)
                for match in regex.finditer(text)
                if is_valid(match[0])
            )
    for match in _IDENTIFIER.finditer(text):
        is_short_code = match["code"] and _digit_count(match[0]) < _MIN_CODE_DIGITS
        if not is_short_code and covered.find(1, *match.span()) < 0:
            yield record_candidate(LEARNED, match)


def _patterns_before(text: str, start: int) -> list[dict]:
    context = (
        text[max(0, start - _LONGEST_CONTEXT) : start].encode().translate(_LETTERS_ONLY)
    )
    may_start_mid_word = start > _LONGEST_CONTEXT
    words = context.split()[may_start_mid_word:][-2:]
    if not words or len(context) - len(context.rstrip()) > _LONGEST_GAP:
        return []
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    keys = np.concatenate([hashes[-1:], _bigram_keys(hashes)]).view(np.int64).tolist()
    return [
        {"pattern": key, "cue": cue.decode()}
        for key, cue in zip(keys, [words[-1], b" ".join(words)])
    ]
