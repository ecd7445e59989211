"""Name standardization: find spelling variants, apply prefix rules and suggest new rules.

A rules table has the columns ``rule_no`` (unique), ``name_prefix`` (literal, case-sensitive)
and ``standard_name``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from smeltery.functions.text import (
    NAME_PUNCTUATION,
    full_match,
    is_blank,
    spacing_normal_form,
)
from smeltery.operators.clusters import connected_components
from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.shaping import count_by
from smeltery.operators.windows import with_group_totals
from smeltery.runtime.sizing import materialize_if_expensive

# Rule sets up to this size are inlined as a single expression; larger ones are applied with a join.
MAX_INLINE_RULES = 100

_HEAD_LENGTH = 64


def find_spelling_variants(df: DataFrame, name_col: str) -> DataFrame:
    """Return the trimmed names that differ from another name only in spacing.

    Each row includes the ``normal_form``, the ``row_count`` and the group's ``suggested_name``.
    """
    spellings = (
        count_by(df, F.trim(name_col).alias(name_col))
        .filter(F.col(name_col) != "")
        .select(
            name_col, spacing_normal_form(name_col).alias("normal_form"), "row_count"
        )
    )
    grouped = with_group_totals(
        spellings,
        ["normal_form"],
        suggested_name=_most_frequent(name_col),
        _size=F.count("*"),
    )
    return grouped.filter(F.col("_size") > 1).drop("_size")


def match_prefix_rules(df: DataFrame, name_col: str, rules: DataFrame) -> DataFrame:
    """Inner join each row to every rule whose prefix matches ``name_col``, adding the rule's columns.

    Names are truncated to each distinct prefix length, which turns the prefix match into an equi-join.
    """
    prefix_lengths = rules.agg(F.collect_set(F.length("name_prefix"))).scalar()
    candidates = (
        df.withColumn("_length", prefix_lengths)
        .withColumn("_length", F.explode("_length"))
        .filter(F.col("_length") <= F.length(name_col))
    )
    rule_lookup = Lookup(
        rules, F.col("name_prefix"), F.left(name_col, "_length"), rules.columns
    )
    return enrich(candidates, rule_lookup).dropna(subset=["rule_no"]).drop("_length")


def apply_prefix_rules(df: DataFrame, name_col: str, rules: DataFrame) -> DataFrame:
    """Apply each rule once, in ascending ``rule_no`` order, to the output of the earlier rules."""
    collected_rules = rules.orderBy("rule_no").take(MAX_INLINE_RULES + 1)
    if len(collected_rules) <= MAX_INLINE_RULES:
        return df.withColumn(
            name_col, _rules_as_expression(F.col(name_col), collected_rules)
        )
    first_matches = (
        match_prefix_rules(
            df.select(name_col).distinct(), name_col, _resolve_rule_chains(rules)
        )
        .groupBy(name_col)
        .agg(F.min_by("standard_name", "rule_no").alias("_standard"))
    )
    enriched = enrich(
        df, Lookup(first_matches, F.col(name_col), F.col(name_col), ["_standard"])
    )
    return enriched.withColumn(name_col, F.coalesce("_standard", name_col)).drop(
        "_standard"
    )


class RuleSuggestions(NamedTuple):
    """Suggested ``rules`` and the ``uncovered`` spellings for which no safe rule exists."""

    rules: DataFrame
    uncovered: DataFrame


def suggest_prefix_rules(
    df: DataFrame, name_col: str, owner_col: str
) -> RuleSuggestions:
    """Suggest prefix rules that give each owner its most frequent name without matching other owners.

    Owners with the same most frequent name, ignoring spacing, are merged under their smallest id.
    Every other spelling is covered by its shortest whole-word prefix that matches only that
    owner's names. Each rule reports how many ``spellings`` and rows it would change, the largest
    edit distance (``max_distance``), and whether it covers merged owners (``spans_owners``). An
    owner's former name counts as a spelling, so review the larger distances first.

    Every spelling without a rule is listed with its owner and a ``reason``: ``same_name`` if another
    owner uses it, or ``longer_name`` if it is a prefix of a name that is not exclusive to this owner.
    """
    name_counts = _count_names_by_owner(df, name_col, owner_col)
    main_owner = F.col("main_owner")
    totals = name_counts.groupBy(main_owner, name_col).agg(
        F.sum("row_count").alias("row_count")
    )
    standard_names = totals.groupBy(main_owner).agg(
        _most_frequent(name_col).alias("standard_name")
    )
    name_owners = materialize_if_expensive(
        name_counts.groupBy(name_col).agg(
            F.when(F.min(main_owner) == F.max(main_owner), F.min(main_owner)).alias(
                "sole_owner"
            )
        )
    )
    variants = materialize_if_expensive(
        enrich(
            name_counts,
            Lookup(standard_names, main_owner, main_owner, ["standard_name"]),
            Lookup(name_owners, F.col(name_col), F.col(name_col), ["sole_owner"]),
            Lookup(
                _find_exclusive_prefixes(name_owners, name_col, "sole_owner"),
                F.col(name_col),
                F.col(name_col),
                ["name_prefix"],
            ),
        ).filter(F.col(name_col) != F.col("standard_name"))
    )
    distance = F.levenshtein(name_col, "standard_name")
    rules = (
        variants.dropna(subset=["name_prefix"])
        .groupBy("name_prefix", "standard_name", main_owner.alias(owner_col))
        .agg(
            F.count_distinct(name_col).alias("spellings"),
            F.sum("row_count").alias("row_count"),
            F.max(distance).alias("max_distance"),
            (F.max(owner_col) != F.min(main_owner)).alias("spans_owners"),
        )
    )
    reason = (
        F.when(F.isnull("sole_owner"), "same_name")
        .otherwise("longer_name")
        .alias("reason")
    )
    uncovered = variants.filter(F.isnull("name_prefix")).select(
        "standard_name",
        owner_col,
        "row_count",
        distance.alias("max_distance"),
        F.col(name_col).alias("uncovered_name"),
        reason,
    )
    return RuleSuggestions(rules, uncovered)


def _count_names_by_owner(df: DataFrame, name_col: str, owner_col: str) -> DataFrame:
    """Return the ``row_count`` per owner and non-blank name.

    ``main_owner`` is the smallest id among the owners that share the same most frequent name.
    """
    name_counts = materialize_if_expensive(
        count_by(df.filter(~is_blank(name_col)), owner_col, name_col)
    )
    top_names = name_counts.groupBy(owner_col).agg(
        spacing_normal_form(_most_frequent(name_col)).alias("usual_name")
    )
    owner_mapping = with_group_totals(
        top_names, ["usual_name"], main_owner=F.min(owner_col)
    )
    return materialize_if_expensive(
        enrich(
            name_counts,
            Lookup(owner_mapping, F.col(owner_col), F.col(owner_col), ["main_owner"]),
        )
    )


def _most_frequent(name_col: str) -> Column:
    """Return the name with the highest ``row_count``, breaking ties by the smallest name."""
    return F.min_by(name_col, F.struct(-F.col("row_count"), name_col))


def _rules_as_expression(name_col: Column, rules: Sequence[Row]) -> Column:
    """Compile ``rules`` into a single expression.

    Rule outputs are literals, so chains are resolved up front and only the first match is needed.
    """
    resolved_rules = []
    for rule in reversed(rules):
        later_matches = (
            final_name
            for prefix, final_name in resolved_rules
            if rule.standard_name.startswith(prefix)
        )
        resolved_rules.insert(
            0, (rule.name_prefix, next(later_matches, rule.standard_name))
        )
    return F.coalesce(
        *(
            F.when(name_col.startswith(prefix), final_name)
            for prefix, final_name in resolved_rules
        ),
        name_col,
    )


def _resolve_rule_chains(rules: DataFrame) -> DataFrame:
    """Replace each rule's ``standard_name`` with the result of applying all later rules to it."""
    rule_outputs = rules.select(
        F.col("rule_no").alias("writer"), F.col("standard_name").alias("text")
    )
    # A chain ends at its highest rule number. Bitwise NOT makes that the smallest node in its component.
    edges = (
        match_prefix_rules(rule_outputs, "text", rules)
        .filter(F.col("rule_no") > F.col("writer"))
        .groupBy(F.bitwise_not("writer").alias("node"))
        .agg(F.bitwise_not(F.min("rule_no")).alias("other"))
    )
    node_id = F.bitwise_not("rule_no")
    last_rule_lookup = Lookup(
        rules, node_id, F.col("root"), [F.col("standard_name").alias("final")]
    )
    chain_outputs = enrich(connected_components(edges), last_rule_lookup)
    resolved_rules = enrich(
        rules, Lookup(chain_outputs, F.col("node"), node_id, ["final"])
    )
    final_name = F.coalesce("final", "standard_name").alias("standard_name")
    return materialize_if_expensive(
        resolved_rules.select("rule_no", "name_prefix", final_name)
    )


def _find_exclusive_prefixes(
    names_df: DataFrame, name_col: str, owner_col: str
) -> DataFrame:
    """Return each name's shortest whole-word ``name_prefix`` that matches only its owner's names.

    If a name's first ``_HEAD_LENGTH`` characters are unique, so is every longer prefix, and only the
    next word boundary is checked beyond that point.
    """
    prefix_length = F.col("cut")
    name_length = F.length(name_col)
    word_end_pattern = f"[^ {NAME_PUNCTUATION}][ {NAME_PUNCTUATION}]"
    is_word_end = full_match(
        F.substr(name_col, prefix_length, F.lit(2)), word_end_pattern
    )
    next_word_end = _HEAD_LENGTH + F.nullifzero(
        F.regexp_instr(
            F.substr(name_col, F.lit(_HEAD_LENGTH + 1)), F.lit(word_end_pattern)
        )
    )
    candidate_lengths = F.when(
        (name_length > _HEAD_LENGTH) & (F.col("namesakes") == 1),
        F.array_append(
            F.sequence(F.lit(1), F.lit(_HEAD_LENGTH)),
            F.coalesce(next_word_end, name_length),
        ),
    ).otherwise(F.sequence(F.lit(1), name_length))
    with_head = names_df.withColumn("head", F.left(name_col, F.lit(_HEAD_LENGTH)))
    with_head_counts = with_group_totals(with_head, ["head"], namesakes=F.count("*"))
    prefixes = with_head_counts.withColumn("cut", F.explode(candidate_lengths)).select(
        F.xxhash64(F.left(name_col, prefix_length)).alias("prefix"),
        owner_col,
        prefix_length,
        F.when(is_word_end | (prefix_length == name_length), F.col(name_col)).alias(
            name_col
        ),
    )
    prefix_owners = with_group_totals(
        prefixes,
        ["prefix"],
        lowest=F.min(owner_col),
        highest=F.max(owner_col),
        ownerless=F.count_if(F.isnull(owner_col)),
    )
    return (
        prefix_owners.filter(
            (F.col("lowest") == F.col("highest")) & (F.col("ownerless") == 0)
        )
        .dropna(subset=[name_col])
        .groupBy(name_col)
        .agg(F.left(name_col, F.min(prefix_length)).alias("name_prefix"))
    )
