"""Streaming jobs that incrementally update hospital stays and a patient cohort."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.plans.patients.cohorts import readmitted, filter_by_condition
from smeltery.schemas import (
    ADMISSIONS,
    HEALTHCARE_SCHEMAS,
    LONG,
    PATIENTS,
    SERVICES,
    STAY_KEY,
    TEXT,
    columns,
    extend_schema,
)
from smeltery.sources.journal import CommitLog
from smeltery.sources.tables import Table
from smeltery.streaming.backfill import Backfill
from smeltery.streaming.sinks import UpsertTable, append_once, for_each_batch

STAYS_SCHEMA = columns(
    **dict.fromkeys(STAY_KEY, TEXT), kept_sno=TEXT, duplicate_count=LONG
)
BACK_PAIN_COHORT_SCHEMA = extend_schema(HEALTHCARE_SCHEMAS[PATIENTS], back_pain=TEXT)


def stream_deduplicated_stays(
    admissions: DataFrame, stays: UpsertTable
) -> DataStreamWriter:
    """Deduplicate admissions to one record per stay, with its minimum serial number and duplicate count."""
    return stays.following(
        admissions.groupBy(*STAY_KEY).agg(
            F.min("sno").alias("kept_sno"), (F.count("*") - 1).alias("duplicate_count")
        )
    )


def stream_cohort(
    patients: DataFrame,
    services: DataFrame,
    condition: str,
    cohort: Table,
    spread: int = 16,
) -> DataStreamWriter:
    """Append readmitted patients with ``condition`` once their patient and service records both arrive.

    Only qualifying rows are kept in state. Any patient ID can become a hot key, so all IDs are salted into
    ``spread`` buckets and the services row is replicated to each. Streaming state cannot be repartitioned,
    so the ``spread`` from the first run applies for the lifetime of ``cohort``.
    """
    num_buckets = _get_or_init_salt_buckets(
        spread, CommitLog(cohort.location / "_spread")
    )
    salt = F.pmod(F.hash(F.spark_partition_id(), *patients.columns), F.lit(num_buckets))
    candidates = readmitted(patients).withColumn("_part", salt)
    affected = filter_by_condition(services, condition).withColumn(
        "_part", F.explode(F.lit(list(range(num_buckets))))
    )
    members = candidates.join(affected, ["patient_id", "_part"])
    return for_each_batch(members, partial(append_once, cohort))


def stream_admissions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the admissions into a table with one record per stay, and return that table."""
    backfill = Backfill(spark, data_dir)
    stays = UpsertTable(spark, backfill.folder / "stays", STAYS_SCHEMA, STAY_KEY)
    backfill.run(stream_deduplicated_stays(backfill.stream(ADMISSIONS), stays))
    return stays.read()


def stream_readmission_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the patient and service streams and return the back-pain readmission cohort."""
    backfill = Backfill(spark, data_dir)
    cohort = Table(spark, backfill.folder / "cohort", BACK_PAIN_COHORT_SCHEMA)
    patients = backfill.stream(PATIENTS)
    services = backfill.stream(SERVICES)
    backfill.run(stream_cohort(patients, services, "back_pain", cohort))
    return cohort.read()


def _get_or_init_salt_buckets(spread: int, commit_log: CommitLog) -> int:
    version, entry = commit_log.latest()
    if entry is None:
        commit_log.add(version, entry := {"spread": spread})
    return entry["spread"]
