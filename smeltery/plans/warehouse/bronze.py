"""Bronze layer: ingest delivered CSV lines into typed, uncleaned tables and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.profiling import column_counts
from smeltery.operators.shaping import union_all
from smeltery.plans.warehouse.layers import Warehouse
from smeltery.plans.warehouse.load_log import LoadRun, RowCounts
from smeltery.schemas import (
    BRONZE_SCHEMAS,
    DELIVERY,
    LONG,
    MAX_TEXT_LENGTH,
    REJECTED_LINES_SCHEMA,
    TEXT,
    columns,
)
from smeltery.sources.csv_files import partition_by_target_table
from smeltery.sources.csv_lines import (
    CsvLayout,
    is_data_line,
    is_rejected,
    filter_lines_for_table,
    parse_fields,
    parse_lines,
)
from smeltery.sources.inputs import read_input

LAYOUTS = {
    table: CsvLayout(schema, skip_empty_lines=True, max_text_length=MAX_TEXT_LENGTH)
    for table, schema in BRONZE_SCHEMAS.items()
}

FILE_REPORT_SCHEMA = columns(
    target_table=TEXT,
    file_name=TEXT,
    loaded_lines=LONG,
    rejected_lines=LONG,
    first_bad_line=LONG,
    status=TEXT,
)


def parse_delivery(lines: DataFrame, table: str) -> DataFrame:
    """Parse and validate the delivered data lines for one bronze table."""
    return parse_lines(filter_lines_for_table(lines, table), LAYOUTS[table])


def load_bronze(
    load_run: LoadRun, lines: DataFrame, *, one_by_one: bool = False
) -> None:
    """Overwrite each bronze table with its valid lines and its quarantine table with the rejected ones.

    Each line is parsed once, with no shuffle. Tables that ``load_run`` has already completed
    are skipped, so calling this again resumes an interrupted run.
    """
    warehouse = load_run.warehouse

    def load_table(name: str) -> RowCounts:
        table = warehouse.bronze[name]
        quarantine = warehouse.quarantine[name]
        table.load_or_divert(parse_delivery(lines, name), is_rejected(), quarantine)
        loaded_count = table.count()
        return RowCounts(
            rows_in=loaded_count + quarantine.count(), rows_out=loaded_count
        )

    load_run.run(
        "bronze",
        load_run.unfinished("bronze", BRONZE_SCHEMAS),
        load_table,
        one_by_one=one_by_one,
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines a load would quarantine, with their source location and rejection reason."""
    return union_all(
        parse_delivery(lines, table)
        .filter(is_rejected())
        .select(REJECTED_LINES_SCHEMA.names)
        for table in BRONZE_SCHEMAS
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Count valid and rejected lines per delivered file, including header-only files."""
    validation_results = union_all(
        parse_fields(filter_lines_for_table(lines, table), layout).select(
            "target_table",
            "file_name",
            "line_no",
            F.when(is_data_line(layout), is_rejected()).alias("rejected"),
        )
        for table, layout in LAYOUTS.items()
    )
    has_valid = F.col("loaded_lines") > 0
    has_rejected = F.col("rejected_lines") > 0
    status = (
        F.when(has_valid & has_rejected, "partial")
        .when(has_valid, "clean")
        .when(has_rejected, "rejected")
        .otherwise("empty")
    )
    return (
        validation_results.groupBy("target_table", "file_name")
        .agg(
            F.count_if(~F.col("rejected")).alias("loaded_lines"),
            F.count_if("rejected").alias("rejected_lines"),
            F.min(F.when(F.col("rejected"), F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("status", status)
    )


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six bronze tables from a delivery and profile each loaded column."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    load_bronze(
        LoadRun.begin(warehouse),
        partition_by_target_table(read_input(spark, data_dir, DELIVERY)),
    )
    return column_counts(
        {name: table.read() for name, table in warehouse.bronze.items()}
    )


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine a delivery's invalid lines so they can be fixed upstream before loading."""
    quarantine = Warehouse.temporary(spark).control_table(
        "rejected_lines", REJECTED_LINES_SCHEMA
    )
    quarantine.replace(rejected_lines(read_input(spark, data_dir, DELIVERY)))
    return quarantine.read()


def extract_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the status of each delivered warehouse file: clean, partial, rejected or empty."""
    report_table = Warehouse.temporary(spark).control_table(
        "file_report", FILE_REPORT_SCHEMA
    )
    report_table.replace(file_report(read_input(spark, data_dir, DELIVERY)))
    return report_table.read()
