"""Analyze hospital stays as date intervals parsed from manually entered dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import typed_in_date
from smeltery.operators.joins import asof_join
from smeltery.operators.windows import with_preceding_sum
from smeltery.runtime.scratch import materialize
from smeltery.schemas import ADMISSIONS
from smeltery.sources.inputs import read_input

# Placeholder medical record number shared by all unidentified patients.
UNKNOWN_PATIENT_ID = "0"
READMISSION_DAYS = 30


def with_stay_dates(admissions: DataFrame) -> DataFrame:
    """Add the ``admitted`` and ``discharged`` date columns; unparseable values become null."""
    return admissions.withColumns(
        {"admitted": typed_in_date("doa"), "discharged": typed_in_date("dod")}
    )


def find_inconsistent_stays(admissions: DataFrame) -> DataFrame:
    """Return rows with inconsistent dates or length of stay, with the first failed check in ``problem``."""
    recorded = F.col("duration_of_stay")
    computed = F.col("computed_stay")
    failed_check = (
        F.when(computed.isNull(), "unreadable_date")
        .when(computed < 1, "reversed_dates")
        .when(recorded.isNull(), "missing_stay")
        .when(recorded != computed, "stay_mismatch")
    )
    return (
        with_stay_dates(admissions)
        .withColumn("computed_stay", F.datediff("discharged", "admitted") + 1)
        .select("sno", "mrd_no", "admitted", "discharged", recorded, computed)
        .withColumn("problem", F.explode(F.array_compact(F.array(failed_check))))
    )


def get_valid_stays(admissions: DataFrame) -> DataFrame:
    """Return the distinct stays of identified patients whose dates are parseable and in chronological order."""
    return (
        with_stay_dates(admissions.filter(F.col("mrd_no") != UNKNOWN_PATIENT_ID))
        .filter(F.col("discharged") >= F.col("admitted"))
        .select("mrd_no", "admitted", "discharged")
        .distinct()
    )


def compute_daily_census(stays: DataFrame) -> DataFrame:
    """Count distinct ``patients``, ``arrivals`` and ``departures`` for each day in the date range of ``stays``.

    Each stay, regardless of length, becomes a +1 and a -1 delta to the patient's open stay count. Deltas are
    aggregated by day first, so each window partition has at most one row per calendar day.
    """
    deltas = F.create_map(
        F.unix_date("admitted"), F.lit(1), F.unix_date("discharged") + 1, F.lit(-1)
    )
    daily_deltas = (
        stays.select("mrd_no", F.explode(deltas).alias("day", "step"))
        .groupBy("mrd_no", "day")
        .sum("step")
    )
    open_stays = F.sum("sum(step)").over(Window.partitionBy("mrd_no").orderBy("day"))
    census_change = F.signum(open_stays) - F.signum(open_stays - F.col("sum(step)"))
    patient_flow = materialize(
        daily_deltas.withColumn("change", census_change)
        .groupBy(
            F.when(F.col("change") < 0, F.col("day") - 1)
            .otherwise(F.col("day"))
            .alias("day")
        )
        .agg(
            F.count_if(F.col("change") > 0).alias("arrivals"),
            F.count_if(F.col("change") < 0).alias("departures"),
        )
    )
    date_spine = patient_flow.agg(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")
    )
    daily_flow = date_spine.join(patient_flow, "day", "left").fillna(0)
    return with_preceding_sum(
        daily_flow, [], ["day"], staying=F.col("arrivals") - F.col("departures")
    ).select(
        F.date_from_unix_date("day").alias("census_date"),
        (F.col("staying") + F.col("arrivals")).alias("patients"),
        "arrivals",
        "departures",
    )


def find_readmissions(admissions: DataFrame) -> DataFrame:
    """Return each stay from ``get_valid_stays`` with the patient's first admission after discharge."""
    stays = get_valid_stays(admissions)
    discharges = stays.withColumn("day", F.col("discharged"))
    admission_dates = stays.select("mrd_no", F.col("admitted").alias("day"))
    joined = asof_join(
        discharges, admission_dates, "mrd_no", "day", "next", forward=True, strict=True
    )
    gap_days = F.datediff("next.day", "discharged")
    return joined.select(
        *stays.columns,
        F.col("next.day").alias("next_admitted"),
        gap_days.alias("gap_days"),
        (gap_days <= READMISSION_DAYS).eqNullSafe(True).alias("readmitted_30d"),
    )


def admissions_stay_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List admissions with unparseable or reversed dates, or a missing or mismatched length of stay."""
    return find_inconsistent_stays(read_input(spark, data_dir, ADMISSIONS))


def admissions_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next admission after each stay and flag 30-day readmissions."""
    return find_readmissions(read_input(spark, data_dir, ADMISSIONS))


def admissions_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily patient census with arrivals and departures; overlapping stays count once."""
    return compute_daily_census(
        get_valid_stays(read_input(spark, data_dir, ADMISSIONS))
    )
