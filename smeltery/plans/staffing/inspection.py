"""Explore the staffing filings and test individual cleaning steps on a working copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.dedup import keep_latest, number_duplicates
from smeltery.operators.names import match_prefix_rules, find_spelling_variants
from smeltery.operators.profiling import changed_values
from smeltery.operators.quality import reconcile_totals, unexpected_nulls
from smeltery.operators.windows import sort_rows
from smeltery.plans.staffing.cleaning import is_total, standardize_names
from smeltery.schemas import NAME_RULES, STAFFING
from smeltery.sources.inputs import read_input
from smeltery.sources.tables import create_working_copy


def staffing_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw staffing filings."""
    return read_input(spark, data_dir, STAFFING)


def distinct_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings with exact duplicates removed."""
    return staffing_filings(spark, data_dir).distinct()


def numbered_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every filing with a row number within its group of exact duplicates."""
    return number_duplicates(staffing_filings(spark, data_dir))


def filings_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List facility filings by productive hours in descending order, nulls first."""
    details = staffing_filings(spark, data_dir).filter(~is_total())
    return sort_rows(details, [F.desc_nulls_first("productive_hours")])


def facility_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each facility with the name, county and control type from its latest year."""
    details = staffing_filings(spark, data_dir).select(
        "facility_number", "year", "facility_name", "county_name", "type_of_control"
    )
    return keep_latest(
        details.dropna(subset=["facility_number"]), ["facility_number"], "year"
    )


# Control totals and missing values


def statewide_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the control totals, ordered by year."""
    return sort_rows(
        staffing_filings(spark, data_dir).filter(is_total()), [F.asc_nulls_last("year")]
    )


def facility_hours_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum productive hours across facility filings, excluding control totals."""
    details = staffing_filings(spark, data_dir).filter(~is_total())
    return details.agg(F.sum("productive_hours").alias("productive_hours"))


def yearly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile control totals against facility hours per year, across all hours types."""
    filings = distinct_filings(spark, data_dir)
    return reconcile_totals(filings, ["year"], "productive_hours", is_total())


def filings_without_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rows with a null ``type_of_control``, including control totals."""
    return staffing_filings(spark, data_dir).filter(F.isnull("type_of_control"))


def filings_without_facility_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with a null facility number that are known not to be control totals."""
    return unexpected_nulls(
        staffing_filings(spark, data_dir), "facility_number", is_total()
    )


# Facility names


def facility_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw facility names."""
    return staffing_filings(spark, data_dir).select("facility_name").distinct()


def filings_matching_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List filings whose raw name matches a prefix rule, with one row per filing and matching rule."""
    filings = staffing_filings(spark, data_dir)
    rules = read_input(spark, data_dir, NAME_RULES)
    return match_prefix_rules(filings, "facility_name", rules).select(
        "rule_no", *filings.columns
    )


def facility_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new value of each name changed by trimming and applying all prefix rules."""
    filings = staffing_filings(spark, data_dir).withColumn(
        "as_filed", F.col("facility_name")
    )
    cleaned = standardize_names(filings, read_input(spark, data_dir, NAME_RULES))
    return changed_values(cleaned, F.col("as_filed"), F.col("facility_name"))


def remaining_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that still differ only in spacing after the rules have been applied."""
    filings = staffing_filings(spark, data_dir)
    rules = read_input(spark, data_dir, NAME_RULES)
    return find_spelling_variants(standardize_names(filings, rules), "facility_name")


# Corrections on a working copy


def staffing_working_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an independent copy of the filings for testing corrections."""
    return create_working_copy(staffing_filings(spark, data_dir)).read()


def staffing_trimmed_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a working copy with all facility names trimmed."""
    working_copy = create_working_copy(staffing_filings(spark, data_dir))
    working_copy.update({"facility_name": F.trim("facility_name")})
    return working_copy.read()


def staffing_nulled_owners_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a working copy with blank control types set to null so they can be imputed."""
    working_copy = create_working_copy(staffing_filings(spark, data_dir))
    working_copy.update(
        {"type_of_control": F.lit(None)}, where=F.trim("type_of_control") == ""
    )
    return working_copy.read()
