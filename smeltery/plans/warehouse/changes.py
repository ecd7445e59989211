"""Detect changes between raw record versions, and data drift between bronze tables and a delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import match_key
from smeltery.operators.drift import column_drift
from smeltery.operators.history import changes_between_versions
from smeltery.plans.warehouse.bronze import parse_delivery
from smeltery.schemas import BRONZE_SCHEMAS, CUSTOMERS, DELIVERY, PRODUCTS
from smeltery.sources.csv_files import partition_by_target_table
from smeltery.sources.csv_lines import is_rejected
from smeltery.sources.inputs import read_input

TRACKED_COLUMNS = {
    CUSTOMERS: (
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gender",
    ),
    PRODUCTS: ("prd_nm", "prd_cost", "prd_line"),
}


def master_data_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column changes between consecutive raw customer or product versions, including changes to null."""

    def build_change_log(
        table: str, key_col: str, partition_key: Column, start_col: str
    ) -> DataFrame:
        versions = (
            read_input(spark, data_dir, table)
            .dropna(subset=[key_col])
            .distinct()
            .withColumn("history", partition_key)
        )
        return changes_between_versions(
            versions, "history", start_col, TRACKED_COLUMNS[table]
        ).select(
            F.lit(table).alias("table_name"),
            F.col(key_col).cast("string").alias("entity_key"),
            "version_no",
            "column_name",
            F.col(start_col).cast("date").alias("changed_on"),
            "old_value",
            "new_value",
        )

    customer_changes = build_change_log(
        CUSTOMERS, "cst_id", F.col("cst_id"), "cst_create_date"
    )
    return customer_changes.union(
        build_change_log(PRODUCTS, "prd_key", match_key("prd_key"), "prd_start_dt")
    )


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a delivery's valid lines with bronze to detect missing data, new values and drift before a merge."""
    lines = partition_by_target_table(read_input(spark, data_dir, DELIVERY))
    return column_drift(
        {table: read_input(spark, data_dir, table) for table in BRONZE_SCHEMAS},
        {
            table: parse_delivery(lines, table)
            .filter(~is_rejected())
            .select(BRONZE_SCHEMAS[table].names)
            for table in BRONZE_SCHEMAS
        },
    )
