"""Approximate profiling for large raw tables where exact profiling is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import match_key
from smeltery.operators.shaping import labelled_union
from smeltery.operators.sketches import (
    estimate_cardinalities,
    estimate_heavy_keys,
    estimate_overlaps,
    estimate_percentiles,
)
from smeltery.plans.warehouse.silver import cleaned_input_reader
from smeltery.schemas import (
    ADMISSIONS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    SALES,
    SALES_MEASURE_COLUMNS,
)
from smeltery.sources.inputs import read_input

HEAVY_HITTER_THRESHOLD = 0.01
PERCENTILES = (1, 25, 50, 75, 99)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinalities in the large tables, to distinguish keys from categorical codes."""
    estimates = {
        table: estimate_cardinalities(read_input(spark, data_dir, table))
        for table in (SALES, CUSTOMERS, ADMISSIONS)
    }
    return labelled_union("table_name", estimates)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that appear in at least 1% of sales lines."""
    sales = read_input(spark, data_dir, SALES)
    return estimate_heavy_keys(
        sales, ["sls_cust_id", "sls_prd_key"], HEAVY_HITTER_THRESHOLD
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer key overlap across the CRM and both ERP sources."""
    read_silver = cleaned_input_reader(spark, data_dir)
    return estimate_overlaps(
        {
            "crm": read_input(spark, data_dir, CUSTOMERS).select(match_key("cst_key")),
            "demographics": read_silver(DEMOGRAPHICS).select(match_key("cid")),
            "location": read_silver(LOCATIONS).select(match_key("cid")),
        }
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of the cleaned amounts, quantities and prices."""
    sales = cleaned_input_reader(spark, data_dir)(SALES).withColumn(
        "order_year", F.year("sls_order_dt")
    )
    return estimate_percentiles(
        sales, ["order_year"], SALES_MEASURE_COLUMNS, PERCENTILES
    )
