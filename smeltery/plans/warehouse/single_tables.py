"""Jobs that load, append to or publish a single warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.shaping import count_by
from smeltery.plans.warehouse.incremental import (
    append_delivery,
    get_delivery_time,
    ingest_delivery,
    silver_sales_append,
    bootstrap_warehouse,
)
from smeltery.plans.warehouse.layers import Warehouse
from smeltery.plans.warehouse.silver import refresh_table
from smeltery.schemas import DELIVERY, DEMOGRAPHICS, LOAD_TIME, LOCATIONS, PRODUCTS
from smeltery.sources.inputs import as_of, read_input


def publish_current_products(warehouse: Warehouse) -> str:
    """Create a SQL view of current product versions. It is not materialized, so it reflects each reload."""
    products_table, view = map(
        warehouse.silver.catalog_name, (PRODUCTS, "current_products")
    )
    view.define(
        warehouse.spark, f"SELECT * FROM {products_table} WHERE prd_end_dt IS NULL"
    )
    return str(view)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, ingest the delivered products into bronze, and read them through the catalog."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    warehouse.declare()
    products = warehouse.bronze[PRODUCTS]
    products.replace(
        ingest_delivery(
            warehouse, PRODUCTS, read_input(spark, data_dir, DELIVERY), DELIVERY
        )
    )
    return spark.table(str(products.catalog_name))


def silver_locations_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver locations, append the incremental delivery, and return the table."""
    warehouse = bootstrap_warehouse(spark, data_dir, LOCATIONS)
    lines = read_input(spark, data_dir, DELIVERY)
    append_delivery(warehouse, LOCATIONS, lines, DELIVERY, get_delivery_time(spark))
    return warehouse.silver.read(LOCATIONS)


def silver_demographics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver demographics, overwrite them with the new delivery, and return the table."""
    warehouse = bootstrap_warehouse(spark, data_dir, DEMOGRAPHICS)
    delivery_df = ingest_delivery(
        warehouse, DEMOGRAPHICS, read_input(spark, data_dir, DELIVERY), DELIVERY
    )
    return refresh_table(warehouse, DEMOGRAPHICS, delivery_df, get_delivery_time(spark))


def sales_lines_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver sales lines per load timestamp, for auditing."""
    return count_by(silver_sales_append(spark, data_dir), LOAD_TIME)


def current_products_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current products view, then load the products and query the view."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    warehouse.silver[PRODUCTS].declare()
    view = publish_current_products(warehouse)
    refresh_table(
        warehouse, PRODUCTS, read_input(spark, data_dir, PRODUCTS), as_of(spark)
    )
    return spark.table(view)
