"""Data profiling and quality queries for new warehouse data, before and after cleaning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import UNKNOWN
from smeltery.functions.measures import violates_measure_rule
from smeltery.functions.text import is_blank, match_key, unpadded_length
from smeltery.operators.dedup import duplicate_rows
from smeltery.operators.history import key_history, rank_versions, reversed_ranges
from smeltery.operators.joins import anti_join
from smeltery.operators.quality import (
    dates_out_of_range,
    key_violations,
    measure_violations,
)
from smeltery.operators.shaping import count_by, labelled_union
from smeltery.plans.warehouse.gold import (
    join_customers_with_erp,
    build_star_from_inputs,
    with_category,
)
from smeltery.plans.warehouse.silver import (
    COUNTRIES,
    category_id,
    cleaned_input_reader,
    product_number,
)
from smeltery.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_MEASURE_COLUMNS,
)
from smeltery.sources.inputs import as_of, read_input

# Sales dates before this are placeholders or typos.
EARLIEST_SALE = date(2000, 1, 1)


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each raw table, for reconciliation with the counts reported by the sources."""
    counts = {
        name: count_by(read_input(spark, data_dir, name)) for name in BRONZE_SCHEMAS
    }
    return labelled_union("table_name", counts)


# Customers


def newest_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row per customer id, treating null ids as one group."""
    ranked = rank_versions(
        read_input(spark, data_dir, CUSTOMERS), "cst_id", "cst_create_date"
    )
    return ranked.filter(F.col("flag_last") == 1)


def nameless_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw customer rows whose first or last name is missing or blank."""
    customers = read_input(spark, data_dir, CUSTOMERS)
    return customers.filter(is_blank("cst_firstname") | is_blank("cst_lastname"))


def shared_customer_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers shared by multiple cleaned customers, who would join to the same ERP rows."""
    customers = cleaned_input_reader(spark, data_dir)(CUSTOMERS).dropna(
        subset=["cst_key"]
    )
    counts = count_by(customers, match_key("cst_key").alias("customer_number"))
    return counts.filter(F.col("row_count") > 1)


def customer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer's attributes from the CRM and both ERP sources, without resolving conflicts."""
    return join_customers_with_erp(cleaned_input_reader(spark, data_dir))


def gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose CRM and ERP genders are both known but differ."""
    crm_gender = F.col("cst_gender")
    erp_gender = F.col("gen")
    has_conflict = (
        (crm_gender != erp_gender) & (crm_gender != UNKNOWN) & (erp_gender != UNKNOWN)
    )
    return (
        customer_sources(spark, data_dir)
        .filter(has_conflict)
        .select("cst_id", crm_gender, erp_gender)
        .distinct()
    )


def locations_with_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw location rows that have a known country code instead of a name."""
    locations = read_input(spark, data_dir, LOCATIONS)
    return locations.filter(F.upper(F.trim("cntry")).isin(list(COUNTRIES)))


def births_after_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw demographics rows whose birth date is after the current system date."""
    return read_input(spark, data_dir, DEMOGRAPHICS).filter(
        F.col("bdate") > F.current_date()
    )


# Products


def cleaned_product_id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product ids that are still duplicated or missing after cleaning."""
    return key_violations(cleaned_input_reader(spark, data_dir)(PRODUCTS), ["prd_id"])


def product_id_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw rows of each duplicated product id, latest first."""
    return key_history(read_input(spark, data_dir, PRODUCTS), "prd_id", "prd_start_dt")


def numbers_in_several_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product numbers in more than one category, which cause fan-out when joined to sales."""
    return (
        read_input(spark, data_dir, PRODUCTS)
        .groupBy(match_key(product_number("prd_key")).alias("product_number"))
        .agg(F.count_distinct(match_key(category_id("prd_key"))).alias("categories"))
        .filter(F.col("categories") > 1)
    )


def categorized_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show every cleaned product version, current or historical, with its category labels."""
    silver = cleaned_input_reader(spark, data_dir)
    return with_category(silver(PRODUCTS), silver(CATEGORIES))


# Sales


def surplus_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw sales lines that are exact duplicates of another and may have been sent twice."""
    return duplicate_rows(read_input(spark, data_dir, SALES))


def invalid_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw sales lines whose measures are missing, non-positive or inconsistent."""
    sales = read_input(spark, data_dir, SALES)
    return sales.filter(violates_measure_rule(*map(F.col, SALES_MEASURE_COLUMNS)))


def sales_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw sales lines by the first measure check they fail."""
    amount, quantity, price = map(F.col, SALES_MEASURE_COLUMNS)
    defect = (
        F.when(amount.isNull() | quantity.isNull() | price.isNull(), "missing")
        .when(F.least(amount, quantity, price) <= 0, "not_positive")
        .when(violates_measure_rule(amount, quantity, price), "inconsistent")
        .otherwise("none")
    )
    return count_by(read_input(spark, data_dir, SALES), defect.alias("defect"))


def amount_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the signed and relative difference where a raw amount does not equal quantity times price."""
    expected_amount = F.col("sls_quantity").cast("long") * F.col("sls_price")
    difference = F.col("sls_sales") - expected_amount
    mismatched_lines = read_input(spark, data_dir, SALES).filter(difference != 0)
    return mismatched_lines.select(
        "sls_order_num",
        difference.alias("excess"),
        F.try_divide(difference, expected_amount).alias("share"),
    )


def unrepaired_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measures that are still invalid after cleaning, with the result of a second repair pass."""
    return measure_violations(
        cleaned_input_reader(spark, data_dir)(SALES), *SALES_MEASURE_COLUMNS
    )


def order_date_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw order dates by length; only eight-character values can be valid dates."""
    date_length = unpadded_length(F.col("sls_order_dt")).alias("characters")
    return count_by(read_input(spark, data_dir, SALES), date_length)


def implausible_ship_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ship dates that are valid dates but fall before ``EARLIEST_SALE`` or after the as-of date."""
    sales = cleaned_input_reader(spark, data_dir)(SALES)
    return dates_out_of_range(sales, "sls_ship_dt", EARLIEST_SALE, as_of(spark).date())


def lines_shipped_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleaned sales lines whose ship date is before their order date."""
    return reversed_ranges(
        cleaned_input_reader(spark, data_dir)(SALES), "sls_order_dt", "sls_ship_dt"
    )


def lines_shipped_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleaned sales lines shipped after their due date and no later than the as-of date."""
    ship_date = F.col("sls_ship_dt")
    sales = cleaned_input_reader(spark, data_dir)(SALES)
    return sales.filter(
        (ship_date > F.col("sls_due_dt")) & (ship_date <= as_of(spark).date())
    )


def orders_with_several_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order numbers whose lines have inconsistent customer ids.

    These orders have either multiple ``customers``, or one customer and some ``lines_without_customer``.
    """
    lines = read_input(spark, data_dir, SALES).dropna(subset=["sls_order_num"])
    orders = lines.groupBy(match_key("sls_order_num").alias("order_number")).agg(
        F.count_distinct("sls_cust_id").alias("customers"),
        F.count_if(F.isnull("sls_cust_id")).alias("lines_without_customer"),
    )
    return orders.filter(
        (F.col("customers") > 1)
        | ((F.col("customers") == 1) & (F.col("lines_without_customer") > 0))
    )


def sales_of_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw sales lines whose customer id is null or has no match in the CRM."""
    sales, customers = (
        read_input(spark, data_dir, name) for name in (SALES, CUSTOMERS)
    )
    return anti_join(sales, customers, F.col("cst_id"), F.col("sls_cust_id"))


def fact_key_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each fact row's surrogate keys alongside the corresponding source ids."""
    facts = build_star_from_inputs(spark, data_dir).facts(
        customer=["customer_id"], product=["product_id"]
    )
    return facts.select(
        "order_number", "customer_key", "customer_id", "product_key", "product_id"
    )
