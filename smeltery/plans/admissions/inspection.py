"""Row-level drill-downs into the admissions profile metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.expressions import any_of
from smeltery.operators.outliers import with_z_score, z_score_outliers
from smeltery.operators.windows import with_group_totals
from smeltery.plans.admissions.checks import PROFILED_COLUMNS, STAY_COLUMN
from smeltery.schemas import ADMISSIONS
from smeltery.sources.inputs import read_input


def incomplete_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the admissions with a null in any of the profiled columns."""
    admissions = read_input(spark, data_dir, ADMISSIONS).select(
        "sno", *PROFILED_COLUMNS
    )
    return admissions.filter(any_of([F.isnull(name) for name in PROFILED_COLUMNS]))


def stays_against_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stay's difference in days from the mean length of stay."""
    stays = read_input(spark, data_dir, ADMISSIONS).select("sno", STAY_COLUMN)
    stays_with_mean = with_group_totals(stays, [], mean_stay=F.avg(STAY_COLUMN))
    return stays_with_mean.withColumn(
        "excess_days", F.col(STAY_COLUMN) - F.col("mean_stay")
    )


def stay_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of every length of stay, to help choose an outlier threshold other than three sigma."""
    return with_z_score(
        read_input(spark, data_dir, ADMISSIONS).select("sno", STAY_COLUMN), STAY_COLUMN
    )


def age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admissions whose age is more than three standard deviations from the mean."""
    return z_score_outliers(
        read_input(spark, data_dir, ADMISSIONS).select("sno", "age"), "age"
    )
