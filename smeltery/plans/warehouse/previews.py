"""Dry-run previews of each cleaning rule on the raw data, for sign-off before a load.

Every preview returns the ``old_value``, ``new_value`` and ``row_count`` of each change.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import UNKNOWN, coalesce_known
from smeltery.functions.dates import int_date, null_if_future
from smeltery.functions.measures import implied_price, repair_amount, repair_price
from smeltery.functions.text import match_key
from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.profiling import changed_values
from smeltery.operators.shaping import cells, labelled_union
from smeltery.plans.warehouse import silver
from smeltery.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)
from smeltery.sources.inputs import as_of, read_input


def preview_changes(
    df: DataFrame, column_name: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Return the changes that ``rule`` would make to ``column_name``."""
    return changed_values(df, F.col(column_name), rule(F.col(column_name)))


# Customers


def preview_name_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the trimming of customers' first and last names."""
    names = cells(read_input(spark, data_dir, CUSTOMERS), silver.CUSTOMER_NAME_COLUMNS)
    return preview_changes(names, "value", F.trim)


def preview_crm_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the decoding of CRM marital status and gender codes, per ``column_name``."""
    customers = read_input(spark, data_dir, CUSTOMERS)
    decoders = silver.COLUMN_DECODERS[CUSTOMERS]
    changes = {
        name: preview_changes(customers, name, decoder)
        for name, decoder in decoders.items()
    }
    return labelled_union("column_name", changes)


def preview_erp_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the standardization of ERP gender values."""
    demographics = read_input(spark, data_dir, DEMOGRAPHICS)
    return preview_changes(
        demographics, "gen", silver.COLUMN_DECODERS[DEMOGRAPHICS]["gen"]
    )


def preview_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the standardization of country names."""
    locations = read_input(spark, data_dir, LOCATIONS)
    return preview_changes(
        locations, "cntry", silver.COLUMN_DECODERS[LOCATIONS]["cntry"]
    )


def preview_demographic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview stripping the prefix from customer numbers in the ERP demographics table."""
    return preview_changes(
        read_input(spark, data_dir, DEMOGRAPHICS), "cid", silver.demographic_key
    )


def preview_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview stripping dashes from customer numbers in the ERP locations table."""
    return preview_changes(
        read_input(spark, data_dir, LOCATIONS), "cid", silver.location_key
    )


def preview_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the future birth dates that are set to null."""
    demographics = read_input(spark, data_dir, DEMOGRAPHICS)
    return preview_changes(
        demographics, "bdate", lambda birthdate: null_if_future(birthdate, as_of(spark))
    )


def preview_gender_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many unknown CRM genders are filled in from the ERP.

    Each customer is counted once. If their ERP rows conflict, the new value is ``Female or Male``.
    """
    read_cleaned = silver.cleaned_input_reader(spark, data_dir)
    erp_genders = (
        read_cleaned(DEMOGRAPHICS)
        .filter(F.col("gen") != UNKNOWN)
        .groupBy(match_key("cid").alias("number"))
        .agg(F.array_join(F.sort_array(F.collect_set("gen")), " or ").alias("gen"))
    )
    customers = enrich(
        read_cleaned(CUSTOMERS),
        Lookup(erp_genders, F.col("number"), match_key("cst_key"), ["gen"]),
    )
    return preview_changes(
        customers, "cst_gender", lambda crm_gender: coalesce_known(crm_gender, "gen")
    )


# Products


def preview_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview converting the category codes in product keys to the ERP format."""
    code = F.left("prd_key", F.lit(silver.CATEGORY_CODE_LENGTH))
    return changed_values(
        read_input(spark, data_dir, PRODUCTS), code, silver.category_id(code)
    )


def preview_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview splitting each product key into a product number and a ``cat_id``."""
    changes = preview_changes(
        read_input(spark, data_dir, PRODUCTS), "prd_key", silver.product_number
    )
    return changes.withColumn("cat_id", silver.category_id("old_value"))


def preview_default_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many product versions have a null cost defaulted to 0."""
    return preview_changes(
        read_input(spark, data_dir, PRODUCTS), "prd_cost", silver.known_cost
    )


def preview_start_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which product start timestamps lose their time component when cast to a date."""
    products = read_input(spark, data_dir, PRODUCTS)
    return preview_changes(products, "prd_start_dt", lambda start: start.cast("date"))


# Sales


def preview_sales_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview normalizing case and padding in the product join keys of sales lines."""
    return preview_changes(read_input(spark, data_dir, SALES), "sls_prd_key", match_key)


def preview_zero_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many sales dates hold the source's sentinel value 0 and are set to null."""
    dates = cells(read_input(spark, data_dir, SALES), SALES_DATE_COLUMNS)
    return preview_changes(
        dates, "value", lambda raw_date: F.nullif(raw_date, F.lit(0))
    )


def preview_lost_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview all sales dates that are set to null because they are not valid calendar dates."""
    dates = cells(read_input(spark, data_dir, SALES), SALES_DATE_COLUMNS)
    return preview_changes(
        dates,
        "value",
        lambda raw_date: F.when(int_date(raw_date).isNotNull(), raw_date),
    )


def preview_price_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the negative prices whose absolute value is used to repair amounts."""
    sales = read_input(spark, data_dir, SALES)
    return preview_changes(sales, "sls_price", lambda price: F.abs(price.cast("long")))


def preview_implied_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how prices would change if they were always derived from amount and quantity."""
    amount, quantity, price = map(F.col, SALES_MEASURE_COLUMNS)
    return changed_values(
        read_input(spark, data_dir, SALES), price, implied_price(amount, quantity)
    )


def preview_amount_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the repaired sales amounts."""
    repaired = repair_amount(*map(F.col, SALES_MEASURE_COLUMNS))
    return changed_values(
        read_input(spark, data_dir, SALES), F.col("sls_sales"), repaired
    )


def preview_price_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the repaired prices."""
    repaired = repair_price(*map(F.col, SALES_MEASURE_COLUMNS))
    return changed_values(
        read_input(spark, data_dir, SALES), F.col("sls_price"), repaired
    )
