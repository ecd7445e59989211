"""Entity resolution for facilities: match names and numbers, and suggest standardization rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.expressions import evaluate_once
from smeltery.functions.text import spacing_normal_form
from smeltery.operators.clusters import cluster_by_shared_value
from smeltery.operators.joins import Lookup, enrich, match_count
from smeltery.operators.names import (
    match_prefix_rules,
    find_spelling_variants,
    suggest_prefix_rules,
)
from smeltery.operators.similarity import find_abbreviation_pairs, find_fuzzy_matches
from smeltery.operators.windows import number_rows
from smeltery.plans.staffing.cleaning import standardize_names
from smeltery.runtime.scratch import materialize
from smeltery.runtime.sizing import materialize_if_expensive
from smeltery.schemas import NAME_RULES, STAFFING
from smeltery.sources.inputs import read_input


def preview_rules(filings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the trimmed names each rule matches in isolation, with a placeholder row for each unmatched rule."""
    name_stats = filings.groupBy(_trimmed_name()).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("facility_number").alias("facilities"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    would_change = (F.col("facility_name") != F.col("standard_name")).alias(
        "would_change"
    )
    matches = materialize_if_expensive(
        match_prefix_rules(name_stats, "facility_name", rules).select(
            "rule_no", *name_stats.columns, would_change
        )
    )
    unmatched_rules = rules.select("rule_no").subtract(
        matches.select("rule_no").distinct()
    )
    return matches.unionByName(unmatched_rules, allowMissingColumns=True).fillna(
        {"row_count": 0, "facilities": 0, "would_change": False}
    )


def with_same_facility(pairs: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add a ``same_facility`` flag indicating whether ``name_a`` and ``name_b`` share a facility number.

    ``mappings`` holds the distinct combinations of ``facility_name`` and ``facility_number``. Candidate
    numbers come only from each pair's less frequent name, so a widely shared name adds no join fan-out.
    """
    mappings = mappings.dropna()
    name = F.col("facility_name")
    name_a = F.col("name_a")
    name_b = F.col("name_b")
    a_is_rarer = F.col("uses_a") <= F.col("uses_b")
    ordered_pairs = enrich(
        pairs,
        match_count(mappings, name, name_a, "uses_a"),
        match_count(mappings, name, name_b, "uses_b"),
    ).select(
        *pairs.columns,
        F.when(a_is_rarer, name_a).otherwise(name_b).alias("rarer"),
        F.when(a_is_rarer, name_b).otherwise(name_a).alias("commoner"),
    )
    candidates = enrich(
        ordered_pairs, Lookup(mappings, name, F.col("rarer"), ["facility_number"])
    )

    def build_join_key(name_col: Column | str) -> Column:
        return F.concat(F.col("facility_number").cast("string"), F.lit(" "), name_col)

    match_counts = enrich(
        candidates,
        match_count(mappings, build_join_key(name), build_join_key("commoner"), "both"),
    )
    return match_counts.groupBy(*pairs.columns).agg(
        (F.count("both") > 0).alias("same_facility")
    )


def facility_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct trimmed facility names in sorted order, with line numbers for reference."""
    names = (
        read_input(spark, data_dir, STAFFING)
        .groupBy(_trimmed_name())
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("facility_name").alias("raw_spellings"),
        )
    )
    return number_rows(names, [F.asc_nulls_last("facility_name")], "line_no").orderBy(
        "line_no"
    )


def facility_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility names that differ only in spacing, and suggest a canonical spelling for each group."""
    return find_spelling_variants(
        read_input(spark, data_dir, STAFFING), "facility_name"
    )


def facility_rule_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the names and years each prefix rule would affect, without applying any updates."""
    filings, rules = (
        read_input(spark, data_dir, table) for table in (STAFFING, NAME_RULES)
    )
    return preview_rules(filings, rules)


def facility_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest prefix rules for variants the existing rules miss, without affecting other facilities.

    For rows with a ``rule_no``, the first three columns can be appended directly to the rules table;
    review any flagged by ``spans_numbers``. The remaining rows are variants that no rule can safely merge,
    each with a ``reason``.
    """
    filings, rules = (
        read_input(spark, data_dir, table) for table in (STAFFING, NAME_RULES)
    )
    suggestions, unresolved = suggest_prefix_rules(
        standardize_names(filings, rules), "facility_name", "facility_number"
    )
    max_rule_no = rules.agg(F.max("rule_no")).first()[0] or 0
    numbered = number_rows(
        suggestions, ["name_prefix"], "rule_no", start=max_rule_no + 1
    )
    return numbered.withColumnRenamed("spans_owners", "spans_numbers").unionByName(
        unresolved, allowMissingColumns=True
    )


def facility_abbreviation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of facility names in which one abbreviates a single word of the other."""
    names = (
        read_input(spark, data_dir, STAFFING)
        .select(_trimmed_name())
        .dropna()
        .distinct()
    )
    return find_abbreviation_pairs(names)


def facility_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name pairs within an edit distance of two, and flag those that share a facility number."""
    mappings = materialize(
        read_input(spark, data_dir, STAFFING)
        .select(_trimmed_name(), "facility_number")
        .filter(F.col("facility_name") != "")
        .distinct()
    )
    return with_same_facility(
        find_fuzzy_matches(mappings.select("facility_name").distinct()), mappings
    )


def facility_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facility numbers linked transitively by shared names, across name and number changes."""
    mappings = (
        read_input(spark, data_dir, STAFFING)
        .select("facility_number", "facility_name")
        .distinct()
    )
    normalized = mappings.withColumn(
        "form", evaluate_once(spacing_normal_form("facility_name"))
    )
    return cluster_by_shared_value(normalized, "facility_number", F.col("form"))


def _trimmed_name() -> Column:
    return F.trim("facility_name").alias("facility_name")
