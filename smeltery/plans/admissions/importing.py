"""Import incoming admission files, accepting or rejecting each file as a whole."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import anti_join
from smeltery.runtime.scratch import materialize, create_scratch_folder
from smeltery.schemas import (
    ADMISSIONS,
    DELIVERY,
    HEALTHCARE_SCHEMAS,
    LONG,
    TEXT,
    columns,
)
from smeltery.sources.csv_lines import (
    CsvLayout,
    is_rejected,
    filter_lines_for_table,
    parse_lines,
)
from smeltery.sources.inputs import read_input
from smeltery.sources.tables import Table

logger = logging.getLogger(__name__)

LAYOUT = CsvLayout(HEALTHCARE_SCHEMAS[ADMISSIONS], header=True, quoted=True)
REJECTED_FILES_SCHEMA = columns(
    file_name=TEXT, line_no=LONG, reason=TEXT, column_name=TEXT
)


def find_invalid_files(parsed: DataFrame) -> DataFrame:
    """Return the first rejected line and its rejection reason for each invalid file in ``parsed``."""
    return (
        parsed.filter(is_rejected())
        .groupBy("file_name")
        .agg(F.min(F.struct("line_no", "reason", "column_name")).alias("first"))
        .select("file_name", "first.*")
    )


def import_admissions(
    lines: DataFrame, admissions: Table, rejected_files: Table
) -> None:
    """Overwrite ``admissions`` with the rows of all valid files and record the other files in ``rejected_files``."""
    parsed = materialize(
        parse_lines(filter_lines_for_table(lines, ADMISSIONS), LAYOUT).drop("line_text")
    )
    rejected_files.replace(find_invalid_files(parsed))
    admissions.replace(
        anti_join(parsed, rejected_files.read(), F.col("file_name"), F.col("file_name"))
    )
    if rejected_count := rejected_files.count():
        logger.warning(
            "%d admission files refused; see %s",
            rejected_count,
            rejected_files.location,
        )


def admissions_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the incoming admission files into a new typed table and return it."""
    scratch_dir = create_scratch_folder(spark, "admissions")
    admissions = Table(spark, scratch_dir / ADMISSIONS, LAYOUT.schema)
    rejected_files = Table(spark, scratch_dir / "refused_files", REJECTED_FILES_SCHEMA)
    import_admissions(read_input(spark, data_dir, DELIVERY), admissions, rejected_files)
    return admissions.read()
