"""Exact similarity self-joins on names, using equi-joins on signatures instead of all-pairs comparison."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.expressions import evaluate_once
from smeltery.functions.text import name_words
from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.shaping import union_all
from smeltery.operators.windows import with_group_totals
from smeltery.runtime.scratch import materialize
from smeltery.runtime.sizing import materialize_if_expensive

MAX_EDITS = 2
MIN_ABBREVIATION_LENGTH = 3

# Possible length changes at the two edit positions, limited to a non-negative net change.
_LENGTH_DELTAS = ((0, 0), (0, 1), (1, 0), (1, 1), (1, -1), (-1, 1))
_INITIAL_BLOCKS = 4


def find_fuzzy_matches(names_df: DataFrame, max_group_size: int = 32) -> DataFrame:
    """Return every pair ``name_a`` < ``name_b`` with an edit ``distance`` of 1 or 2.

    ``names_df`` has one column of distinct, non-empty strings. If the shorter name of a pair is split
    into blocks, two edits affect at most two blocks, and masking those makes both names identical.
    Names are therefore joined on their masked signatures before the edit distance is computed.

    Common wording can give thousands of names the same signature. Before joining, groups larger than
    ``max_group_size`` are re-masked with half the block size until they are small enough or the masks
    are single characters. ``max_group_size`` only affects performance; no pairs are missed.
    """
    num_blocks = _INITIAL_BLOCKS
    masks = _initial_masks(materialize_if_expensive(names_df.toDF("name")))
    candidates = []
    while True:
        groups = _filter_shared_masks(masks, num_blocks)
        needs_split = (F.col("originals") > max_group_size) & (
            F.col("length") > num_blocks
        )
        candidates.append(_join_on_signature(groups.filter(~needs_split)))
        if groups.filter(needs_split).isEmpty():
            break
        masks = _halve_masks(groups.filter(needs_split))
        num_blocks = num_blocks * 2
    return (
        union_all(candidates)
        .select(
            F.least("name", "partner").alias("name_a"),
            F.greatest("name", "partner").alias("name_b"),
            F.levenshtein("name", "partner", MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") > 0)
        .distinct()
    )


def find_abbreviation_pairs(names_df: DataFrame) -> DataFrame:
    """Return pairs of multi-word names that differ only by the truncation of one word.

    ``names_df`` has one column of distinct strings. Each word is hashed with its surrounding words
    into a signature and joined to the signatures of the proper prefixes of all other words. Only
    hashes are shuffled; the few candidates are then verified against the original strings.
    """
    names_df = materialize_if_expensive(names_df.toDF("name"))
    name_id = F.xxhash64("name")
    word = F.col("word")
    position = F.col("position")
    words = (
        names_df.select(
            name_id.alias("id"), evaluate_once(name_words("name")).alias("words")
        )
        .filter(F.size("words") > 1)
        .select("*", F.posexplode("words").alias("position", "word"))
        .filter(F.length(word) >= MIN_ABBREVIATION_LENGTH)
        .withColumn(
            "context", F.xxhash64(position, _remove_at(F.col("words"), position))
        )
    )
    prefixes = words.filter(F.length(word) > MIN_ABBREVIATION_LENGTH).select(
        "*",
        F.explode(F.sequence(F.lit(MIN_ABBREVIATION_LENGTH), F.length(word) - 1)).alias(
            "cut"
        ),
    )
    prefix_signatures = prefixes.select(
        "id", position, F.xxhash64("context", F.left(word, "cut")).alias("signature")
    )
    word_lookup = Lookup(
        words,
        F.xxhash64("context", word),
        F.col("signature"),
        [F.col("id").alias("short_id")],
    )
    candidates = enrich(
        enrich(prefix_signatures, word_lookup).dropna(subset=["short_id"]),
        Lookup(
            names_df, name_id, F.col("short_id"), [F.col("name").alias("short_name")]
        ),
        Lookup(names_df, name_id, F.col("id"), [F.col("name").alias("long_name")]),
    )
    short_words = name_words("short_name")
    long_words = name_words("long_name")
    short_word = F.get(short_words, position)
    long_word = F.get(long_words, position)
    return (
        candidates.filter(
            _remove_at(short_words, position) == _remove_at(long_words, position)
        )
        .filter(long_word.startswith(short_word) & (long_word != short_word))
        .select(
            "short_name",
            "long_name",
            short_word.alias("short_word"),
            long_word.alias("long_word"),
        )
        .distinct()
    )


def _remove_at(items: Column, index: Column) -> Column:
    return F.concat(F.slice(items, 1, index), F.slice(items, index + 2, F.size(items)))


def _initial_masks(names_df: DataFrame) -> DataFrame:
    """Explode each name into every combination of length deltas and two blocks to mask.

    ``length`` is the implied length of the original name before the edits.
    """

    def explode_pairs(pairs, *col_names: str) -> Column:
        return F.inline(
            F.array(*(F.struct(F.lit(a), F.lit(b)) for a, b in pairs))
        ).alias(*col_names)

    block_pairs = combinations_with_replacement(range(_INITIAL_BLOCKS), 2)
    return (
        names_df.select("name", explode_pairs(_LENGTH_DELTAS, "growth_1", "growth_2"))
        .withColumn("length", F.length("name") - F.col("growth_1") - F.col("growth_2"))
        .filter(F.col("length") > 0)
        .select("*", explode_pairs(block_pairs, "block_1", "block_2"))
    )


def _halve_masks(masks: DataFrame) -> DataFrame:
    for block_col in ("block_1", "block_2"):
        masks = masks.withColumn(
            block_col,
            F.explode(F.array(F.col(block_col) * 2, F.col(block_col) * 2 + 1)),
        )
    return masks.filter(F.col("block_1") <= F.col("block_2")).drop(
        "signature", "originals"
    )


def _filter_shared_masks(masks: DataFrame, num_blocks: int) -> DataFrame:
    """Hash the unmasked text and keep the signatures shared by an original (zero deltas) and another name."""

    def block_offset(block_index: Column) -> Column:
        return (block_index.cast("long") * F.col("length") / num_blocks).cast("int")

    start_1 = block_offset(F.col("block_1"))
    end_1 = block_offset(F.col("block_1") + 1)
    start_2 = block_offset(F.col("block_2"))
    end_2 = block_offset(F.col("block_2") + 1)
    signature = F.xxhash64(
        "length",
        "block_1",
        "block_2",
        F.left("name", start_1),
        F.substr(
            "name", end_1 + F.col("growth_1") + 1, F.greatest(start_2 - end_1, F.lit(0))
        ),
        F.right("name", F.col("length") - end_2),
    )
    with_signature = masks.filter((start_1 < end_1) & (start_2 < end_2)).withColumn(
        "signature", signature
    )
    groups = with_group_totals(
        with_signature,
        ["signature"],
        originals=F.count_if(_is_original()),
        lowest=F.min("name"),
        highest=F.max("name"),
    )
    is_shared = (F.col("originals") > 0) & (F.col("lowest") < F.col("highest"))
    return materialize(groups.filter(is_shared).drop("lowest", "highest"))


def _join_on_signature(groups: DataFrame) -> DataFrame:
    signature = F.col("signature")
    originals = groups.filter(_is_original())
    originals_lookup = Lookup(
        originals, signature, signature, [F.col("name").alias("partner")]
    )
    return enrich(groups.select("name", signature), originals_lookup)


def _is_original() -> Column:
    return (F.col("growth_1") == 0) & (F.col("growth_2") == 0)
