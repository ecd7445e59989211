"""Import the healthcare tables from CSV files using each table's load strategy."""

from pyspark.sql import SparkSession

from smeltery.plans.admissions.importing import REJECTED_FILES_SCHEMA, import_admissions
from smeltery.plans.patients.services import (
    VIOLATIONS_SCHEMA,
    append_services,
    services_table,
)
from smeltery.runtime.paths import SharedPath
from smeltery.schemas import ADMISSIONS, HEALTHCARE_SCHEMAS, SERVICES
from smeltery.sources.csv_files import read_csv, read_lines
from smeltery.sources.csv_lines import CsvLayout
from smeltery.sources.tables import Table


def import_table(spark: SparkSession, name: str, source: str, data_dir: str) -> Table:
    """Load the CSV files at ``source`` into table ``name`` in ``data_dir`` for use as job input.

    Admissions are overwritten and services are appended. Both accept or reject each file as a whole
    and record rejection reasons in the ``<name>_refused`` table. Any other table is overwritten from
    quoted CSV files with a header, all of which must parse successfully.
    """
    location = SharedPath(spark, data_dir) / name
    rejects_path = f"{location}_refused"
    table = (
        services_table(spark, location)
        if name == SERVICES
        else Table(spark, location, HEALTHCARE_SCHEMAS[name])
    )
    if name == SERVICES:
        append_services(
            read_lines(spark, {name: source}),
            table,
            Table(spark, rejects_path, VIOLATIONS_SCHEMA),
        )
    elif name == ADMISSIONS:
        import_admissions(
            read_lines(spark, {name: source}),
            table,
            Table(spark, rejects_path, REJECTED_FILES_SCHEMA),
        )
    else:
        table.replace(read_csv(spark, source, CsvLayout(table.schema, quoted=True)))
    return table
