"""Data quality checks on the staffing filings: duplicates, missing values, control totals and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import is_blank
from smeltery.operators.dedup import duplicate_rows
from smeltery.operators.outliers import z_score_outliers
from smeltery.operators.quality import reconcile_totals, unexpected_nulls
from smeltery.plans.staffing.cleaning import is_total, standardize_names
from smeltery.schemas import NAME_RULES, STAFFING
from smeltery.sources.inputs import read_input


def audit_by_year(filings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count rows and distinct names before and after cleaning, plus remaining blanks and nulls, per year.

    Each distinct row keeps its occurrence count and its raw and standardized names, so one scan is enough.
    """
    distinct_rows = filings.groupBy(*filings.columns).agg(F.count("*").alias("copies"))
    cleaned = standardize_names(
        distinct_rows.withColumn("raw_name", F.col("facility_name")), rules
    )
    is_ownership_null = F.isnull("type_of_control")
    return cleaned.groupBy("year").agg(
        F.sum("copies").alias("raw_rows"),
        F.count_distinct("raw_name").alias("raw_names"),
        F.count("*").alias("clean_rows"),
        F.count_distinct("facility_name").alias("clean_names"),
        F.count_if(F.coalesce("facility_name", F.lit("")) == "").alias(
            "blank_name_rows"
        ),
        F.count_if(is_total()).alias("statewide_rows"),
        F.count_if(is_ownership_null).alias("null_control_rows"),
        F.count_if(is_ownership_null & ~is_total()).alias("unexplained_null_rows"),
    )


def staffing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit staffing filings per year: duplicates, name variants, blank names, totals and ownership types."""
    filings, rules = (
        read_input(spark, data_dir, name) for name in (STAFFING, NAME_RULES)
    )
    return audit_by_year(filings, rules)


def staffing_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate rows that cleaning would remove. Rows from different years are not duplicates."""
    return duplicate_rows(read_input(spark, data_dir, STAFFING))


def staffing_blank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows without a facility name, flagging control totals to distinguish them from missing data."""
    blank_name_rows = read_input(spark, data_dir, STAFFING).filter(
        is_blank("facility_name")
    )
    return blank_name_rows.withColumn("is_total", is_total().eqNullSafe(True))


def staffing_unexplained_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with a null ownership type that are known not to be control totals."""
    return unexpected_nulls(
        read_input(spark, data_dir, STAFFING), "type_of_control", is_total()
    )


def staffing_reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the statewide totals with the sum of facility rows, per year and hours type."""
    filings = read_input(spark, data_dir, STAFFING).distinct()
    reconciled = reconcile_totals(
        filings, ["year", "hours_type"], "productive_hours", is_total()
    )
    total_cols = ("stated", "detail", "unassigned")
    return reconciled.withColumnsRenamed({name: f"{name}_hours" for name in total_cols})


def staffing_hours_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings whose hours per patient day are outliers for their year and hours type."""
    hours = F.col("productive_hours_per_adjusted_patient_day")
    # Spark orders NaN above infinity, so this comparison excludes both.
    is_finite = F.abs(hours) < float("inf")
    filings = (
        read_input(spark, data_dir, STAFFING)
        .filter(~is_total() & is_finite)
        .distinct()
        .select("facility_number", "year", "hours_type", hours.alias("hours_per_day"))
    )
    return z_score_outliers(filings, "hours_per_day", ["year", "hours_type"])
