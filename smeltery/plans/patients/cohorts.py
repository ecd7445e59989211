"""Readmission cohorts and rates by condition. Patient IDs and Yes/No values must match exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.windows import sort_rows
from smeltery.schemas import CONDITIONS, PATIENTS, SERVICES
from smeltery.sources.inputs import read_input

YES, NO = "Yes", "No"


def parse_yes_no(column_name: str) -> Column:
    """Parse a Yes/No column as a boolean; any other value becomes null."""
    return F.when(F.col(column_name).isin(YES, NO), F.col(column_name) == YES)


def readmitted(patients: DataFrame) -> DataFrame:
    """Filter to readmitted patients."""
    return patients.filter(F.col("readmis") == YES)


def filter_by_condition(services: DataFrame, condition: str) -> DataFrame:
    """Return the patient ID and condition column for patients who have ``condition``."""
    return services.filter(F.col(condition) == YES).select("patient_id", condition)


def join_services(patients: DataFrame, services: DataFrame) -> DataFrame:
    """Inner join ``patients`` to ``services`` on ``patient_id``."""
    join_key = F.col("patient_id")
    lookup_cols = [F.lit(True).alias("_found"), *services.drop("patient_id").columns]
    return (
        enrich(patients, Lookup(services, join_key, join_key, lookup_cols))
        .filter("_found")
        .drop("_found")
    )


def cohort(patients: DataFrame, services: DataFrame, condition: str) -> DataFrame:
    """Return readmitted patients with ``condition``, sorted by age ascending with nulls last."""
    cohort_patients = join_services(
        readmitted(patients), filter_by_condition(services, condition)
    )
    return sort_rows(cohort_patients, [F.asc_nulls_last("age")])


def compute_readmission_rates(patients: DataFrame, services: DataFrame) -> DataFrame:
    """Compute the readmission rate with and without each condition, per ten-year age band."""
    age = F.col("age")
    valid_patients = patients.filter(parse_yes_no("readmis").isNotNull()).distinct()
    return (
        join_services(valid_patients, services.select("patient_id", *CONDITIONS))
        .select(
            F.when(age >= 0, age - age % 10).alias("age_band"),
            *(parse_yes_no(name).alias(name) for name in ("readmis", *CONDITIONS)),
        )
        .unpivot(
            ["age_band", "readmis"], list(CONDITIONS), "condition_name", "has_condition"
        )
        .dropna(subset=["has_condition"])
        .groupBy("condition_name", "has_condition", "age_band")
        .agg(F.count("*").alias("patients"), F.count_if("readmis").alias("readmitted"))
        .withColumn("readmission_rate", F.col("readmitted") / F.col("patients"))
    )


def readmission_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readmitted patients with back pain, youngest first."""
    patients, services = (
        read_input(spark, data_dir, name) for name in (PATIENTS, SERVICES)
    )
    return cohort(patients, services, "back_pain")


def readmission_rates_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the readmission rates of patients with and without each condition, by age band."""
    patients, services = (
        read_input(spark, data_dir, name) for name in (PATIENTS, SERVICES)
    )
    return compute_readmission_rates(patients, services)
