"""Profile the admissions table for duplicates, missing values, unexpected values and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import is_blank, parse_reading
from smeltery.operators.dedup import label_duplicates
from smeltery.operators.outliers import (
    Z_SCORE_THRESHOLD,
    sigma_clipping,
    z_score_outliers,
)
from smeltery.operators.profiling import (
    missing_counts,
    ranked_value_counts,
    value_counts,
)
from smeltery.operators.shaping import count_by, create_labels_df
from smeltery.operators.windows import sort_rows, with_group_totals
from smeltery.schemas import ADMISSIONS, LAB_COLUMNS, STAY_KEY
from smeltery.sources.inputs import read_input

STAY_COLUMN = "duration_of_stay"
PROFILED_COLUMNS = ("age", "gender", STAY_COLUMN, "dm", "htn")


def profile_admissions(admissions: DataFrame) -> DataFrame:
    """Return the number of ``findings`` per ``check_name`` and ``column_name``.

    Uses two scans: one counts records per stay, the other computes value counts for the remaining checks.
    """
    duplicates = count_by(admissions, *STAY_KEY).agg(
        F.lit("duplicates").alias("check_name"),
        F.lit(",".join(STAY_KEY)).alias("column_name"),
        F.zeroifnull(F.sum(F.col("row_count") - 1)).alias("findings"),
    )
    is_stay_col = F.col("column_name") == STAY_COLUMN
    checks = {
        "nulls": _count_rows_where(F.isnull("value")),
        "distinct_values": F.count("row_count"),
        "outliers": F.when(is_stay_col, _count_rows_where(F.col("is_outlier"))),
    }
    stats = _reading_counts_with_stats(
        admissions,
        PROFILED_COLUMNS,
        F.when(is_stay_col, F.col("value").try_cast("double")),
    )
    per_column = stats.groupBy("column_name").agg(
        *(count.alias(name) for name, count in checks.items())
    )
    return duplicates.unionByName(
        per_column.unpivot(
            "column_name", list(checks), "check_name", "findings"
        ).dropna()
    )


def profile_lab_readings(df: DataFrame, lab_cols: Sequence[str]) -> DataFrame:
    """Return summary statistics and missing, unparseable and outlier counts for each string lab column.

    Values are counted first, so the table is scanned once and each distinct string is parsed once.
    """
    reading = F.col("reading")
    stats = _reading_counts_with_stats(df, lab_cols, parse_reading("value"))
    return stats.groupBy(F.col("column_name").alias("lab")).agg(
        _count_rows_where(is_blank("value")).alias("missing_count"),
        _count_rows_where(~is_blank("value") & reading.isNull()).alias(
            "unreadable_count"
        ),
        _count_rows_where(reading.isNotNull()).alias("numeric_count"),
        F.min(reading).alias("min_value"),
        F.max(reading).alias("max_value"),
        F.max("mean").alias("mean_value"),
        F.max("deviation").alias("stddev_value"),
        _count_rows_where(F.col("is_outlier")).alias("outlier_count"),
    )


def admissions_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate admissions, nulls, distinct values and length-of-stay outliers in one job."""
    return profile_admissions(read_input(spark, data_dir, ADMISSIONS))


def admissions_label_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row as the first record of its stay or a duplicate. Serial numbers sort lexicographically."""
    return label_duplicates(read_input(spark, data_dir, ADMISSIONS), STAY_KEY, "sno")


def admissions_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every column."""
    missing_count = F.col("null_count") + F.col("blank_count")
    counts = missing_counts(read_input(spark, data_dir, ADMISSIONS))
    return counts.withColumn("missing_share", F.try_divide(missing_count, "row_count"))


def admissions_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct values of the profiled columns, longest stays first, to reveal anomalies."""
    domains = ranked_value_counts(
        read_input(spark, data_dir, ADMISSIONS),
        PROFILED_COLUMNS,
        descending=[STAY_COLUMN],
    )
    return domains.select(
        "column_name", "value_rank", F.col("value").alias("value_text"), "row_count"
    )


def admissions_lab_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the string lab values as numbers and profile them."""
    return profile_lab_readings(read_input(spark, data_dir, ADMISSIONS), LAB_COLUMNS)


def stay_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays more than three standard deviations from the mean length, in ascending order."""
    stays = read_input(spark, data_dir, ADMISSIONS).select(STAY_COLUMN)
    return sort_rows(z_score_outliers(stays, STAY_COLUMN), ["z_score"])


def stay_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply iterative three-sigma clipping to length of stay to find outliers masked by extreme values."""
    iterations = sigma_clipping(read_input(spark, data_dir, ADMISSIONS), STAY_COLUMN)
    return iterations.toDF(
        "round_no",
        "rows_in",
        "min_stay",
        "max_stay",
        "mean_stay",
        "stddev_stay",
        "rows_removed",
    )


def _reading_counts_with_stats(
    df: DataFrame, column_names: Sequence[str], numeric_value: Column
) -> DataFrame:
    """Return ``value_counts`` with ``reading`` and ``is_outlier`` per value, ``mean`` and ``deviation`` per column.

    A null placeholder row is added per column so that every column is reported even if the table is empty.
    """
    reading = F.col("reading")
    weight = F.col("row_count")
    sample_size = F.col("size")
    stats = with_group_totals(
        value_counts(df, column_names).withColumn("reading", numeric_value),
        ["column_name"],
        size=F.sum(F.when(reading.isNotNull(), weight)),
        total=F.sum(weight * reading),
        lowest=F.min(reading),
        highest=F.max(reading),
    ).withColumn("mean", F.col("total") / sample_size)
    centered = reading - F.col("mean")
    # Force the standard deviation of a constant column to zero despite floating-point error in the mean.
    stddev = F.sqrt(F.try_divide("squares", sample_size - 1)) * F.sign(
        F.col("highest") - F.col("lowest")
    )
    return (
        with_group_totals(stats, ["column_name"], squares=F.sum(weight * centered**2))
        .withColumns(
            {
                "deviation": stddev,
                "is_outlier": F.abs(F.try_divide(centered, stddev)) > Z_SCORE_THRESHOLD,
            }
        )
        .unionByName(
            create_labels_df(df.sparkSession, "column_name", column_names),
            allowMissingColumns=True,
        )
    )


def _count_rows_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("row_count"))))
