"""Customer purchase behaviour: cohort retention and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import month_start
from smeltery.functions.text import is_blank, match_key
from smeltery.operators.baskets import frequent_pairs
from smeltery.plans.warehouse.silver import clean_sales
from smeltery.schemas import CUSTOMERS, SALES
from smeltery.sources.inputs import read_input


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers and sales by first-order month and months elapsed, from cleaned sales lines.

    Only lines with an order date and a known ``cst_id`` are included. They are pre-aggregated by customer
    and month, so each window partition has at most one row per calendar month.
    """
    monthly_sales = (
        sales.dropna(subset=["sls_order_dt"])
        .groupBy(
            F.col("sls_cust_id").alias("cst_id"),
            month_start("sls_order_dt").alias("month"),
        )
        .agg(F.sum("sls_sales").alias("sales"))
        .join(customers.select("cst_id").distinct(), "cst_id")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("cst_id")))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = monthly_sales.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        F.zeroifnull(F.sum("sales")).alias("sales"),
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "sales",
        F.sum("sales").over(cohort_window).alias("cumulative_sales"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and sales for customer cohorts defined by first-order month."""
    return compute_cohort_retention(
        clean_sales(read_input(spark, data_dir, SALES)),
        read_input(spark, data_dir, CUSTOMERS),
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, and compute their lift."""
    order_lines = read_input(spark, data_dir, SALES).filter(
        ~is_blank("sls_order_num") & ~is_blank("sls_prd_key")
    )
    basket_items = order_lines.select(
        match_key("sls_order_num"), match_key("sls_prd_key"), "sls_prd_key"
    )
    pairs = frequent_pairs(basket_items.toDF("basket", "item", "label"), min_orders)
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
