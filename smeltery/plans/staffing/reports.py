"""Reports on staffing hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.operators.windows import with_group_totals
from smeltery.plans.staffing.cleaning import is_total
from smeltery.schemas import STAFFING
from smeltery.sources.inputs import read_input


def compute_county_trend(filings: DataFrame) -> DataFrame:
    """Aggregate hours by county, hours type and year, with year-over-year change and statewide share.

    Duplicate rows and control totals are dropped to avoid double counting.
    """
    hours = F.col("total_hours")
    totals = (
        filings.filter(~is_total() & F.isnotnull("year"))
        .distinct()
        .groupBy("county_name", "hours_type", "year")
        .agg(
            F.count_distinct("facility_number").alias("facilities"),
            F.sum("productive_hours").alias("total_hours"),
        )
    )
    # Each window partition has only one row per year.
    year_window = Window.partitionBy("county_name", "hours_type").orderBy("year")
    is_consecutive_year = F.lag("year").over(year_window) + 1 == F.col("year")
    return with_group_totals(totals, ["hours_type", "year"], state=F.sum(hours)).select(
        *totals.columns,
        F.when(is_consecutive_year, hours - F.lag(hours).over(year_window)).alias(
            "hours_change"
        ),
        F.try_divide(hours, "state").alias("state_share"),
    )


def staffing_county_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staffing hours by county, hours type and year, with year-over-year change and statewide share."""
    return compute_county_trend(read_input(spark, data_dir, STAFFING))
