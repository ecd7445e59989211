"""Data quality checks on the patient and services tables before they are joined for analysis."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.dedup import label_duplicates
from smeltery.operators.profiling import value_counts
from smeltery.plans.patients.cohorts import join_services
from smeltery.schemas import CONDITIONS, PATIENTS, SERVICES
from smeltery.sources.inputs import read_input


def patient_label_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label one row per patient ID as unique and the others as duplicates, keeping all rows."""
    return label_duplicates(
        read_input(spark, data_dir, PATIENTS), ["patient_id"], "age"
    )


def service_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the service and condition columns to reveal variants that reports ignore."""
    return value_counts(
        read_input(spark, data_dir, SERVICES), ["services", *CONDITIONS]
    )


def patient_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join patients to services, adding the service and all condition columns."""
    return join_services(
        *(read_input(spark, data_dir, name) for name in (PATIENTS, SERVICES))
    )
