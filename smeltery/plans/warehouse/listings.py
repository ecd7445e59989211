"""Operational reports on customers, products and orders that do not require the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import UNKNOWN
from smeltery.functions.text import match_key
from smeltery.operators.history import (
    current_versions,
    rank_versions,
    with_validity_ranges,
)
from smeltery.operators.shaping import count_by
from smeltery.operators.windows import (
    carry_forward,
    lead,
    number_rows,
    number_rows_by_group,
)
from smeltery.plans.warehouse.gold import join_customers_with_erp
from smeltery.plans.warehouse.silver import (
    clean_customer_versions,
    cleaned_input_reader,
    with_labels,
)
from smeltery.schemas import CUSTOMERS, PRODUCTS, SALES
from smeltery.sources.inputs import read_input


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cleaned customer version with the last day of its validity range."""
    versions = clean_customer_versions(read_input(spark, data_dir, CUSTOMERS))
    return with_validity_ranges(versions, ["cst_id"], "cst_create_date", "valid_until")


def customers_by_status_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers per marital status and gender, sorted by those columns."""
    counts = count_by(
        cleaned_input_reader(spark, data_dir)(CUSTOMERS),
        "cst_marital_status",
        "cst_gender",
    )
    return counts.orderBy(1, 2)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer rows per country; those without a location count as unknown."""
    customers = join_customers_with_erp(cleaned_input_reader(spark, data_dir))
    return count_by(customers, F.coalesce("cntry", F.lit(UNKNOWN)).alias("country"))


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current version of each product."""
    return current_versions(
        cleaned_input_reader(spark, data_dir)(PRODUCTS), "prd_end_dt"
    )


def ranked_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw versions of each product key, starting at 1 for the latest."""
    return rank_versions(
        read_input(spark, data_dir, PRODUCTS), "prd_key", "prd_start_dt"
    )


def product_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw product version's cost alongside the next cost for the same key.

    ``next_cost`` is the next version's cost, even if null; ``next_stated_cost`` is the next non-null
    cost. Versions are ordered by start time, then cost, nulls first. Null keys form one group.
    """
    versions = read_input(spark, data_dir, PRODUCTS).select(
        "prd_key", "prd_start_dt", "prd_cost"
    )
    order_by = ["prd_start_dt", "prd_cost"]
    cost = F.col("prd_cost")
    # The row number breaks ties between identical versions, so both steps use the same ordering.
    numbered = number_rows_by_group(versions, ["prd_key"], order_by, "version")
    with_next_cost = lead(numbered, ["prd_key"], ["version"], cost, "next_cost")
    return carry_forward(
        with_next_cost, ["prd_key"], [F.desc("version")], cost, "next_stated_cost"
    ).drop("version")


def versions_ending_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product versions by end date, which is the day before the next version starts."""
    return count_by(
        cleaned_input_reader(spark, data_dir)(PRODUCTS), "prd_end_dt"
    ).dropna()


def versions_per_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product versions in each product line."""
    return count_by(
        with_labels(read_input(spark, data_dir, PRODUCTS), PRODUCTS), "prd_line"
    )


def product_lines_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of category and product line."""
    return (
        cleaned_input_reader(spark, data_dir)(PRODUCTS)
        .select("cat_id", "prd_line")
        .distinct()
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sales line's customer and product source keys, order date and amount, using business names."""
    return cleaned_input_reader(spark, data_dir)(SALES).select(
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales"),
    )


def order_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order with its date, total amount and a gapless surrogate key, assigned oldest first."""
    orders = (
        cleaned_input_reader(spark, data_dir)(SALES)
        .dropna(subset=["sls_order_num"])
        .groupBy(match_key("sls_order_num").alias("order_number"))
        .agg(
            F.min("sls_order_dt").alias("order_date"), F.sum("sls_sales").alias("sales")
        )
    )
    return number_rows(
        orders, [F.asc_nulls_last("order_date"), "order_number"], "order_key"
    )


def lines_per_order_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales lines per order date, to detect days that a delivery omitted or duplicated."""
    return count_by(cleaned_input_reader(spark, data_dir)(SALES), "sls_order_dt")


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prices at which each product was sold, sorted by product and then by descending price."""
    sales = cleaned_input_reader(spark, data_dir)(SALES)
    prices = count_by(
        sales, match_key("sls_prd_key").alias("product_number"), "sls_price"
    )
    return prices.dropna().orderBy("product_number", F.desc("sls_price"))
