"""Silver layer: one cleaning function per raw table, and the load that writes all six tables."""

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import decode, standardize
from smeltery.functions.dates import int_date, null_if_future
from smeltery.functions.expressions import timestamp_literal
from smeltery.functions.measures import repair_amount, repair_price
from smeltery.functions.text import match_key, strip_prefix, strip_separator
from smeltery.operators.dedup import keep_latest
from smeltery.operators.history import with_validity_ranges
from smeltery.operators.shaping import labelled_union
from smeltery.plans.warehouse.layers import Warehouse
from smeltery.plans.warehouse.load_log import LoadRun, RowCounts
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIME,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
    SILVER_SCHEMAS,
)
from smeltery.sources.inputs import as_of, read_input

# Returns a layer's table by name, either read from storage or computed on demand.
TableReader = Callable[[str], DataFrame]

# Mappings from source system codes to standard labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "Female": "Female", "M": "Male", "Male": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

CUSTOMER_NAME_COLUMNS = ("cst_firstname", "cst_lastname")

# Prefix that the ERP adds to some customer numbers.
ERP_CUSTOMER_PREFIX = "NAS"

# A raw product key is a category code of this length, a dash and the product number.
CATEGORY_CODE_LENGTH = 5

# Decoder for each coded column, keyed by raw table.
COLUMN_DECODERS: dict[str, dict[str, Callable[[Column | str], Column]]] = {
    CUSTOMERS: {
        "cst_marital_status": lambda code: decode(code, MARITAL_STATUSES),
        "cst_gender": lambda code: decode(code, CRM_GENDERS),
    },
    PRODUCTS: {"prd_line": lambda code: decode(code, PRODUCT_LINES)},
    DEMOGRAPHICS: {"gen": lambda code: decode(code, ERP_GENDERS)},
    LOCATIONS: {"cntry": lambda code: standardize(code, COUNTRIES)},
}


def with_labels(raw: DataFrame, table_name: str) -> DataFrame:
    """Replace the codes in ``raw`` with labels, using the decoders for ``table_name``."""
    return raw.withColumns(
        {name: decoder(name) for name, decoder in COLUMN_DECODERS[table_name].items()}
    )


def category_id(raw_key: Column | str) -> Column:
    """Extract the category ID from a raw product key, in the format of the ERP category table."""
    return F.translate(F.substring(raw_key, 1, CATEGORY_CODE_LENGTH), "-", "_")


def product_number(raw_key: Column | str) -> Column:
    """Extract the product number, which sales lines reference, from a raw product key."""
    return F.substr(raw_key, F.lit(CATEGORY_CODE_LENGTH + 2))


def known_cost(cost: Column | str) -> Column:
    """Default a null product cost to 0."""
    return F.coalesce(cost, F.lit(0))


def demographic_key(cid: Column) -> Column:
    """Normalize a customer number from the ERP demographics table to the CRM format."""
    return strip_prefix(cid, ERP_CUSTOMER_PREFIX)


def location_key(cid: Column) -> Column:
    """Normalize a customer number from the ERP locations table to the CRM format."""
    return strip_separator(cid, "-")


def clean_customer_versions(raw: DataFrame) -> DataFrame:
    """Drop customer versions with a null ID, decode coded columns and trim names."""
    trimmed_names = {name: F.trim(name) for name in CUSTOMER_NAME_COLUMNS}
    return with_labels(raw.dropna(subset=["cst_id"]), CUSTOMERS).withColumns(
        trimmed_names
    )


def get_latest_customers(versions: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the latest cleaned version of each customer."""
    return keep_latest(versions, ["cst_id"], "cst_create_date", **aggregations)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Clean customers and deduplicate to one row per customer ID.

    Cleaning runs before deduplication, so a stored row contains every value used for tie-breaking
    and later deliveries can be merged without the raw history.
    """
    return get_latest_customers(clean_customer_versions(raw))


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean product versions: split keys, default null costs and derive end dates from the next start.

    Source end dates mostly precede their start dates, so they are discarded. History is tracked by
    the full raw key, so a product number that appears in two categories has two histories.
    """
    versions = with_labels(raw, PRODUCTS).select(
        match_key("prd_key").alias("history"),
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        known_cost("prd_cost").alias("prd_cost"),
        "prd_line",
        "prd_start_dt",
    )
    history_df = with_validity_ranges(
        versions, ["history"], "prd_start_dt", "prd_end_dt"
    )
    return history_df.drop("history").withColumn(
        "prd_start_dt", F.col("prd_start_dt").cast("date")
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse integer dates and repair amount and price from their raw values, keeping all sales lines."""
    measures = [F.col(name) for name in SALES_MEASURE_COLUMNS]
    repairs = {
        "sls_sales": repair_amount(*measures),
        "sls_price": repair_price(*measures),
    }
    return raw.withColumns(
        {name: int_date(F.col(name)) for name in SALES_DATE_COLUMNS} | repairs
    )


def clean_demographics(raw: DataFrame, now: datetime) -> DataFrame:
    """Normalize keys to the CRM format, set birth dates after ``now`` to null and decode gender."""
    return with_labels(raw, DEMOGRAPHICS).withColumns(
        {
            "cid": demographic_key(F.col("cid")),
            "bdate": null_if_future(F.col("bdate"), now),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Normalize keys to the CRM format and standardize country names."""
    return with_labels(raw, LOCATIONS).withColumn("cid", location_key(F.col("cid")))


def clean(table_name: str, raw: DataFrame, now: datetime) -> DataFrame:
    """Apply the cleaning function for ``table_name``. Categories pass through unchanged."""
    cleaners = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: clean_sales,
        LOCATIONS: clean_locations,
        DEMOGRAPHICS: lambda df: clean_demographics(df, now),
        CATEGORIES: lambda df: df,
    }
    return cleaners[table_name](raw)


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load timestamp column to ``df``."""
    return df.withColumn(LOAD_TIME, timestamp_literal(load_time))


def refresh_table(
    warehouse: Warehouse, name: str, raw: DataFrame, load_time: datetime
) -> DataFrame:
    """Fully refresh one silver table and return its stored rows."""
    table = warehouse.silver[name]
    table.replace(with_load_time(clean(name, raw, load_time), load_time))
    return table.read()


def load_silver(load: LoadRun, raw: TableReader | None = None) -> None:
    """Fully refresh all six silver tables, reading from the bronze layer unless ``raw`` is given."""
    warehouse = load.warehouse

    def load_table(name: str) -> RowCounts:
        refresh_table(
            warehouse, name, (raw or warehouse.bronze.read)(name), load.load_time
        )
        source = raw(name) if raw else warehouse.bronze[name]
        return RowCounts(
            rows_in=source.count(), rows_out=warehouse.silver[name].count()
        )

    load.run("silver", load.unfinished("silver", SILVER_SCHEMAS), load_table)


def raw_input_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader for the raw tables in ``data_dir``."""
    return cache(lambda name: read_input(spark, data_dir, name))


def cleaned_input_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader that cleans the tables in ``data_dir`` on the fly without storing them."""
    return cache(
        lambda name: clean(name, read_input(spark, data_dir, name), as_of(spark))
    )


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all six silver tables and report row counts, load timestamp, status and duration for each."""
    load = LoadRun.begin(Warehouse.temporary(spark, in_catalog=True), as_of(spark))
    load_silver(load, raw_input_reader(spark, data_dir))
    load_time_dfs = {
        name: load.warehouse.silver.read(name).select(LOAD_TIME)
        for name in SILVER_SCHEMAS
    }
    grouped_load_times = labelled_union("table_name", load_time_dfs).groupBy(
        "table_name"
    )
    return (
        load.report()
        .join(
            grouped_load_times.agg(F.max(LOAD_TIME).alias(LOAD_TIME)),
            "table_name",
            "left",
        )
        .select("table_name", "rows_in", "rows_out", LOAD_TIME, "status", "seconds")
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each customer, with trimmed names and codes mapped to labels."""
    return _load_single_table(spark, data_dir, CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product versions with split keys, decoded product lines and rebuilt validity ranges."""
    return _load_single_table(spark, data_dir, PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales lines with parsed dates and repaired amounts and prices."""
    return _load_single_table(spark, data_dir, SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP demographics with normalized keys, decoded genders and future birth dates set to null."""
    return _load_single_table(spark, data_dir, DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP locations with normalized keys and standardized country names."""
    return _load_single_table(spark, data_dir, LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product categories into the silver layer unchanged, adding only the load timestamp."""
    return _load_single_table(spark, data_dir, CATEGORIES)


def _load_single_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return refresh_table(
        Warehouse.temporary(spark),
        name,
        read_input(spark, data_dir, name),
        as_of(spark),
    )
