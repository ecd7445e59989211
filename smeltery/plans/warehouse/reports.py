"""Sales reports, and reconciliations that show the impact of cleaning and modelling on the metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import int_date, month_start
from smeltery.functions.measures import (
    violates_measure_rule,
    repair_action,
    repair_amount,
    repair_price,
)
from smeltery.functions.text import match_key
from smeltery.operators.dedup import keep_latest
from smeltery.operators.joins import asof_join
from smeltery.operators.shaping import labelled_union
from smeltery.plans.warehouse.gold import StarSchema, build_star_from_inputs
from smeltery.plans.warehouse.silver import cleaned_input_reader
from smeltery.runtime.sizing import materialize_if_expensive
from smeltery.schemas import PRODUCTS, SALES, SALES_MEASURE_COLUMNS
from smeltery.sources.inputs import read_input


def rollup_by_year_country_category(star: StarSchema) -> DataFrame:
    """Roll up lines, orders, sales and quantity from ``depth`` 3 (finest grain) to 0 (grand total).

    A distinct count inside a rollup would shuffle every order once per level. Instead, each row is
    tagged with the minimum depth at which it is its order's first in a group, so all metrics are additive.
    """
    levels = ["order_year", "country", "category"]
    depths = range(len(levels) + 1)
    sum_exprs = [F.sum(name).alias(name) for name in ("sales", "quantity")]
    per_order = (
        star.facts(customer=["country"], product=["category"])
        .withColumns(
            {"order_year": F.year("order_date"), "order": match_key("order_number")}
        )
        .groupBy("order", *levels)
        .agg(F.count("*").alias("lines"), *sum_exprs)
    )
    # Regardless of order size, each window partition has at most one row per report group.
    order_window = Window.partitionBy("order").orderBy(*levels)
    # Lag columns individually: Spark would build a struct before the shuffle, increasing shuffle size.
    change_flags = [
        ~F.lag(name).over(order_window).eqNullSafe(F.col(name))
        for name in ("order", *levels)
    ]
    first_changed_depth = F.coalesce(
        *(F.when(changed, depth) for depth, changed in enumerate(change_flags))
    )
    group_totals = (
        per_order.withColumn(
            "opens_from", F.when(F.isnotnull("order"), first_changed_depth)
        )
        .groupBy(*levels, "opens_from")
        .agg(F.sum("lines").alias("lines"), *sum_exprs, F.count("*").alias("orders"))
    )
    order_counts = [
        F.sum(F.when(F.col("opens_from") <= depth, F.col("orders")).otherwise(0))
        for depth in depths
    ]
    depth = len(levels) - F.bit_count(F.grouping_id())
    totals = group_totals.rollup(*levels).agg(
        depth.alias("depth"),
        F.sum("lines").alias("line_count"),
        F.array(*order_counts)[depth].alias("order_count"),
        *sum_exprs,
    )
    return totals.select(
        "depth", *levels, "line_count", "order_count", "sales", "quantity"
    )


def summarize_customers(star: StarSchema) -> DataFrame:
    """Return each customer row with order and product counts, sales and the longest gap between orders."""
    lines = materialize_if_expensive(
        star.facts()
        .dropna(subset=["customer_key"])
        .select("customer_key", "order_number", "product_key", "order_date", "sales")
    )
    order_counts = lines.groupBy("customer_key").agg(
        F.count("*").alias("line_count"),
        F.count_distinct(match_key("order_number")).alias("order_count"),
    )
    # Aggregate separately, because two distinct counts in one aggregation would triple its input rows.
    purchase_totals = lines.groupBy("customer_key").agg(
        F.count_distinct("product_key").alias("product_count"),
        F.sum("sales").alias("sales"),
    )
    # Regardless of a customer's line count, each window partition has at most one row per calendar day.
    previous_date = F.lag("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")
    )
    order_date_stats = (
        lines.select("customer_key", "order_date")
        .dropna()
        .distinct()
        .withColumn("gap", F.datediff("order_date", previous_date))
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return (
        star.customers.select("customer_key", "customer_id", "country")
        .join(order_counts, "customer_key", "left")
        .join(purchase_totals, "customer_key", "left")
        .join(order_date_stats, "customer_key", "left")
        .fillna(0, subset=["line_count", "order_count", "product_count", "sales"])
    )


def rank_top_products(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales per customer country, breaking ties by lowest product key.

    Spark applies the rank limit within each task before the shuffle, so a large country does not
    shuffle all its products to a single partition.
    """
    rank_window = Window.partitionBy("country").orderBy(F.desc("sales"), "product_key")
    top_products = (
        star.facts(customer=["country"])
        .dropna(subset=["product_key", "sales"])
        .groupBy("country", "product_key")
        .agg(F.sum("sales").alias("sales"))
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
    )
    return top_products.join(star.products, "product_key").select(
        "country",
        "sales_rank",
        "product_key",
        "product_number",
        "product_name",
        "sales",
    )


def compute_monthly_margin(sales: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Compute sales, cost and margin per month and category, using the cost valid on each order date.

    Rebuilt validity ranges have no gaps and the last is open-ended. Among versions valid for at least
    a day, the most recently started is therefore always the effective one, so an as-of join can
    replace a range join. Both sides are first reduced to one row per product and day.
    """
    amount = F.col("sls_sales")
    quantity = F.col("sls_quantity")
    has_measures = amount.isNotNull() & quantity.isNotNull()
    daily_sales = sales.groupBy(
        match_key("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("day")
    ).agg(
        F.count("*").alias("lines"),
        F.sum(amount).alias("amount"),
        F.sum(quantity).alias("quantity"),
        F.sum(F.when(has_measures, amount)).alias("margin_amount"),
        F.sum(F.when(has_measures, quantity)).alias("margin_quantity"),
    )
    has_valid_range = F.isnull("prd_end_dt") | (
        F.col("prd_end_dt") >= F.col("prd_start_dt")
    )
    costs = product_versions.filter(has_valid_range).select(
        match_key("prd_key").alias("product"),
        F.col("prd_start_dt").alias("day"),
        "prd_id",
        "cat_id",
        "prd_cost",
    )
    daily_costs = keep_latest(costs, ["product", "day"], "prd_id")
    unit_cost = F.col("version.prd_cost")
    return (
        asof_join(daily_sales, daily_costs, "product", "day", "version", bounded=True)
        .groupBy(
            month_start("day").alias("order_month"),
            F.col("version.cat_id").alias("cat_id"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("sales"),
            F.sum(F.col("quantity") * unit_cost).alias("cost"),
            F.sum(F.col("margin_amount") - F.col("margin_quantity") * unit_cost).alias(
                "margin"
            ),
        )
    )


def summarize_monthly_shipping(sales: DataFrame) -> DataFrame:
    """Count lines shipped late or before their order date, with mean and median delay, per order month.

    The exact median is computed from a histogram of delays, so no task processes a whole month's lines.
    """
    order_date = F.col("sls_order_dt")
    ship_date = F.col("sls_ship_dt")
    due_date = F.col("sls_due_dt")
    delay_histogram = sales.groupBy(
        month_start(order_date).alias("order_month"),
        F.when(ship_date >= order_date, F.datediff(ship_date, order_date)).alias(
            "delay"
        ),
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(ship_date >= order_date).alias("timed"),
        F.count_if(ship_date < order_date).alias("early"),
        F.count_if(ship_date > due_date).alias("late"),
    )
    month_window = Window.partitionBy("order_month")
    # Positive once the cumulative count exceeds half of the month's valid delays.
    midpoint_offset = 2 * F.sum("timed").over(month_window.orderBy("delay")) - F.sum(
        "timed"
    ).over(month_window)

    def min_delay_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("delay")))

    middle_values_sum = min_delay_where(F.col("past_half") >= 0) + min_delay_where(
        F.col("past_half") > 0
    )
    return (
        delay_histogram.withColumn("past_half", midpoint_offset)
        .groupBy("order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("early").alias("shipped_before_order"),
            F.sum("late").alias("shipped_late"),
            F.try_divide(F.sum(F.col("delay") * F.col("timed")), F.sum("timed")).alias(
                "mean_delay"
            ),
            (middle_values_sum / 2).alias("median_delay"),
        )
    )


def reconcile_layers(
    bronze_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame
) -> DataFrame:
    """Compare monthly sales line counts and amounts across layers. Gold should match silver."""
    layers = {
        "bronze": bronze_df.select(int_date(F.col("sls_order_dt")), "sls_sales"),
        "silver": silver_df.select("sls_order_dt", "sls_sales"),
        "gold": gold_df.select("order_date", "sales"),
    }
    agg_exprs = []
    for layer in layers:
        in_layer = F.col("layer") == layer
        agg_exprs.append(F.count_if(in_layer).alias(f"{layer}_rows"))
        agg_exprs.append(
            F.sum(F.when(in_layer, F.col("amount"))).alias(f"{layer}_amount")
        )
    counts_match = F.col("gold_rows") == F.col("silver_rows")
    return (
        labelled_union(
            "layer", {name: df.toDF("day", "amount") for name, df in layers.items()}
        )
        .groupBy(month_start("day").alias("order_month"))
        .agg(*agg_exprs)
        .withColumn(
            "balanced",
            counts_match & F.col("gold_amount").eqNullSafe(F.col("silver_amount")),
        )
    )


def compute_repair_impact(raw_sales: DataFrame) -> DataFrame:
    """Summarize line counts, revenue and still-invalid lines per amount and price repair action."""
    amount, quantity, price = (F.col(name) for name in SALES_MEASURE_COLUMNS)
    new_amount = F.col("new_amount")
    new_price = F.col("new_price")
    repaired = raw_sales.withColumns(
        {
            "new_amount": repair_amount(amount, quantity, price),
            "new_price": repair_price(amount, quantity, price),
        }
    )
    return repaired.groupBy(
        repair_action(amount, new_amount).alias("sales_action"),
        repair_action(price, new_price).alias("price_action"),
    ).agg(
        F.count("*").alias("line_count"),
        F.sum(amount).alias("sales_before"),
        F.sum(new_amount).alias("sales_after"),
        F.count_if(violates_measure_rule(new_amount, quantity, new_price)).alias(
            "still_invalid"
        ),
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by year, country and category, with subtotals and a grand total."""
    return rollup_by_year_country_category(build_star_from_inputs(spark, data_dir))


def customer_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spending and gaps between orders."""
    return summarize_customers(build_star_from_inputs(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling products in each customer country."""
    return rank_top_products(build_star_from_inputs(spark, data_dir))


def sales_margin_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly margin per category, using the product cost as of each order date."""
    read_cleaned = cleaned_input_reader(spark, data_dir)
    return compute_monthly_margin(read_cleaned(SALES), read_cleaned(PRODUCTS))


def shipping_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sequence of order, ship and due dates and report shipping delays per month."""
    return summarize_monthly_shipping(cleaned_input_reader(spark, data_dir)(SALES))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales line counts and amounts across the bronze, silver and gold layers."""
    read_cleaned = cleaned_input_reader(spark, data_dir)
    raw_sales = read_input(spark, data_dir, SALES)
    return reconcile_layers(
        raw_sales, read_cleaned(SALES), StarSchema.derived(read_cleaned).facts()
    )


def sales_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify how many lines and how much revenue the repairs change."""
    return compute_repair_impact(read_input(spark, data_dir, SALES))
