"""Clean the staffing filings in a working copy, leaving the raw table unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import is_blank
from smeltery.operators.joins import Lookup, asof_join, enrich
from smeltery.operators.names import apply_prefix_rules
from smeltery.runtime.scratch import materialize
from smeltery.schemas import NAME_RULES, STAFFING
from smeltery.sources.inputs import read_input
from smeltery.sources.tables import Table, create_working_copy

# Sentinel county name that marks control total rows in the source data.
STATEWIDE = "Statewide"


def is_total() -> Column:
    """Return true for control totals, false for facility filings, and null if the county is null."""
    return F.col("county_name") == STATEWIDE


def standardize_names(filings: DataFrame, rules: DataFrame) -> DataFrame:
    """Trim the facility names, then apply the prefix rules."""
    trimmed = filings.withColumn("facility_name", F.trim("facility_name"))
    return apply_prefix_rules(trimmed, "facility_name", rules)


def clean_filings(working_copy: Table, rules: DataFrame) -> None:
    """Drop exact duplicates, then standardize names. Duplicates created by standardization are kept."""
    working_copy.replace(standardize_names(working_copy.read().distinct(), rules))


def find_control_type_fills(filings: DataFrame) -> DataFrame:
    """Find the nearest known control type for each facility and year with null control types.

    A value from the same year takes precedence. Ties are broken by the earlier year, then by the
    lexicographically smallest value.
    """
    control_type = F.col("type_of_control")
    facility_years = materialize(
        filings.filter(_belongs_to_facility())
        .groupBy("facility_number", "year")
        .agg(
            F.count_if(control_type.isNull()).alias("null_rows"),
            F.min(F.when(~is_blank(control_type), control_type)).alias("control"),
        )
    )
    donors = facility_years.dropna(subset=["control"]).drop("null_rows")
    gaps = facility_years.filter(F.col("null_rows") > 0).drop("control")
    gaps = asof_join(gaps, donors, "facility_number", "year", "earlier", bounded=True)
    gaps = asof_join(
        gaps, donors, "facility_number", "year", "later", forward=True, bounded=True
    )
    year = F.col("year").cast("long")
    later_is_nearer = F.col("later.year") - year < year - F.col("earlier.year")
    donor = F.when(later_is_nearer, F.col("later")).otherwise(
        F.coalesce("earlier", "later")
    )
    return gaps.select(
        "facility_number",
        "year",
        "null_rows",
        donor["control"].alias("filled_control"),
        donor["year"].alias("donor_year"),
    )


def with_filled_control_types(filings: DataFrame, fills: DataFrame) -> DataFrame:
    """Impute null control types in ``filings`` from ``fills``, joining only the rows that need a value."""
    needs_fill = _belongs_to_facility() & F.isnull("type_of_control")
    join_key = F.concat_ws("/", "facility_number", "year")
    fill_lookup = Lookup(
        fills, join_key, join_key, [F.col("filled_control").alias("type_of_control")]
    )
    filled = enrich(filings.filter(needs_fill).drop("type_of_control"), fill_lookup)
    return filings.filter(~needs_fill).unionByName(filled)


def staffing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a working copy of the filings, deduplicate it, and standardize its facility names."""
    working_copy = create_working_copy(read_input(spark, data_dir, STAFFING))
    clean_filings(working_copy, read_input(spark, data_dir, NAME_RULES))
    return working_copy.read()


def staffing_fill_control_type(
    spark: SparkSession, data_dir: str, copy_location: str | None = None
) -> DataFrame:
    """Write a copy with null control types imputed from each facility's other filings; return the fill values."""
    filings = read_input(spark, data_dir, STAFFING)
    fills = materialize(find_control_type_fills(filings))
    create_working_copy(with_filled_control_types(filings, fills), copy_location)
    return fills


def _belongs_to_facility() -> Column:
    return (
        F.isnotnull("facility_number")
        & F.isnotnull("year")
        & ~is_total().eqNullSafe(True)
    )
