"""Append incoming files to the services table while enforcing its constraints."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.expressions import any_of, explode_matching_labels
from smeltery.operators.joins import enrich, match_count, semi_join, anti_join
from smeltery.runtime.paths import SharedPath
from smeltery.runtime.scratch import materialize, create_scratch_folder
from smeltery.schemas import DELIVERY, HEALTHCARE_SCHEMAS, LONG, SERVICES, TEXT, columns
from smeltery.sources.csv_lines import (
    CsvLayout,
    is_rejected,
    filter_lines_for_table,
    parse_lines,
)
from smeltery.sources.inputs import read_input
from smeltery.sources.tables import Table

logger = logging.getLogger(__name__)

LAYOUT = CsvLayout(HEALTHCARE_SCHEMAS[SERVICES], header=False, quoted=True)
VIOLATIONS_SCHEMA = columns(
    file_name=TEXT, line_no=LONG, violation=TEXT, patient_id=TEXT
)


def services_table(spark: SparkSession, location: str | SharedPath) -> Table:
    """Return the services table, with primary key ``patient_id`` and all columns non-nullable."""
    schema = LAYOUT.schema
    return Table(
        spark, location, schema, required=schema.names, primary_key="patient_id"
    )


def parse_services(lines: DataFrame) -> DataFrame:
    """Parse and materialize the incoming service lines. ``patient_id`` is null for ``malformed`` lines."""
    parsed = parse_lines(filter_lines_for_table(lines, SERVICES), LAYOUT).withColumns(
        {
            "malformed": is_rejected(),
            "patient_id": F.when(~is_rejected(), F.col("patient_id")),
        }
    )
    return materialize(
        parsed.select("file_name", "line_no", "malformed", *LAYOUT.schema.names)
    )


def find_violations(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per parsed line and violated rule. Every occurrence of a duplicate ID is reported."""
    patient_id = F.col("patient_id")
    is_malformed = F.col("malformed")
    # Put the existing table on the left of the semi join so a small batch does not shuffle a large table.
    conflicting_keys = semi_join(
        existing.select(patient_id), parsed, patient_id, patient_id
    )
    with_counts = enrich(
        parsed,
        match_count(parsed, patient_id, patient_id, "delivered"),
        match_count(conflicting_keys, patient_id, patient_id, "stored"),
    )
    violation = explode_matching_labels(
        {
            "malformed": is_malformed,
            "null_value": ~is_malformed
            & any_of([F.isnull(name) for name in LAYOUT.schema.names]),
            "repeated_key": F.col("delivered") > 1,
            "existing_key": F.isnotnull("stored"),
        }
    )
    return with_counts.select(
        "file_name", "line_no", violation.alias("violation"), patient_id
    )


def append_services(lines: DataFrame, services: Table, violations: Table) -> None:
    """Append all valid files in a single write and record why the others were rejected in ``violations``."""
    parsed = parse_services(lines)
    file_name = F.col("file_name")
    violations.replace(find_violations(parsed, services.read()))
    services.append(anti_join(parsed, violations.read(), file_name, file_name))
    if rejected_count := violations.read().select(file_name).distinct().count():
        logger.warning(
            "%d service files refused; see %s", rejected_count, violations.location
        )


def medical_services_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input services into a new constrained table; any null or duplicate ID fails the whole load."""
    return _load_services_table(spark, data_dir).read()


def medical_services_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming files to the services table and return it; each file is accepted or rejected as a whole."""
    services = _load_services_table(spark, data_dir)
    violations = Table(
        spark, create_scratch_folder(spark, "violations"), VIOLATIONS_SCHEMA
    )
    append_services(read_input(spark, data_dir, DELIVERY), services, violations)
    return services.read()


def medical_services_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incoming service lines that are malformed or violate a not-null or primary key constraint."""
    parsed = parse_services(read_input(spark, data_dir, DELIVERY))
    return find_violations(parsed, read_input(spark, data_dir, SERVICES))


def _load_services_table(spark: SparkSession, data_dir: str) -> Table:
    services = services_table(spark, create_scratch_folder(spark, SERVICES))
    services.replace(read_input(spark, data_dir, SERVICES))
    return services
