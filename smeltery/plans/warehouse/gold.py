"""Build the gold star schema: the sales fact table and its customer and product dimensions.

Surrogate keys are dense and follow the sort order, so one new row can shift them all. The three
tables are therefore always built and published together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import coalesce_known
from smeltery.functions.text import match_key
from smeltery.operators.history import current_versions
from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.windows import number_rows
from smeltery.plans.warehouse.layers import SnapshotReader, Warehouse
from smeltery.plans.warehouse.load_log import LoadRun, RowCounts
from smeltery.plans.warehouse.silver import TableReader, cleaned_input_reader
from smeltery.runtime.parallel import run_in_parallel
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCT,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.sources.releases import TableGroup

CATEGORY_LABEL_COLUMNS = ("cat", "subcat", "maintenance")


def join_customers_with_erp(silver: TableReader) -> DataFrame:
    """Enrich each CRM customer with the birth date, gender and country of every matching ERP row."""
    erp_key = match_key("cid")
    crm_key = match_key("cst_key")
    return enrich(
        silver(CUSTOMERS),
        Lookup(silver(DEMOGRAPHICS), erp_key, crm_key, ["bdate", "gen"]),
        Lookup(silver(LOCATIONS), erp_key, crm_key, ["cntry"]),
    )


def with_category(versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category labels to product versions; the labels are null where no category matches."""
    category_lookup = Lookup(
        categories, match_key("id"), match_key("cat_id"), CATEGORY_LABEL_COLUMNS
    )
    return enrich(versions, category_lookup)


def dim_customers(silver: TableReader) -> DataFrame:
    """Build the customer dimension with ERP birth date and country, preferring the CRM gender if known.

    A customer listed twice in an ERP source gets two rows; ``checks.customer_fanout`` detects this.
    """
    customers = join_customers_with_erp(silver).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        coalesce_known("cst_gender", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return number_rows(
        customers, ["customer_id", "country", "gender", "birthdate"], "customer_key"
    )


def dim_product(silver: TableReader) -> DataFrame:
    """Build the product dimension from current versions and any matching category, keyed oldest first."""
    current_products = current_versions(silver(PRODUCTS), "prd_end_dt")
    products = with_category(current_products, silver(CATEGORIES)).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order_by = list(dict.fromkeys(["start_date", "product_number", *products.columns]))
    return number_rows(products, order_by, "product_key")


def fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_columns: Sequence[str] = (),
    product_columns: Sequence[str] = (),
    line_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the sales fact from cleaned lines, with each dimension's surrogate key (null if unmatched).

    Each line joins to the current product version, regardless of order date. The same two lookups also
    fetch ``customer_columns`` and ``product_columns``; ``line_columns`` are passed through unchanged.
    """
    product_lookup = Lookup(
        products,
        match_key("product_number"),
        match_key("sls_prd_key"),
        ["product_key", *product_columns],
    )
    customer_lookup = Lookup(
        customers,
        F.col("customer_id"),
        F.col("sls_cust_id"),
        ["customer_key", *customer_columns],
    )
    return enrich(sales, product_lookup, customer_lookup).select(
        F.col("sls_order_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *customer_columns,
        *product_columns,
        *line_columns,
    )


@dataclass(frozen=True)
class StarSchema:
    """The customer and product dimensions and their sales, as read by reports and checks.

    ``sales`` is either the stored fact table or cleaned lines without surrogate keys. In both cases
    reading the facts takes at most one lookup per dimension.
    """

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    keyed: bool

    @classmethod
    def published(cls, warehouse: Warehouse) -> StarSchema:
        """Read the star schema from the warehouse's current gold release."""
        read = warehouse.gold.current().read
        return cls(read(DIM_CUSTOMERS), read(DIM_PRODUCT), read(FACT_SALES), keyed=True)

    @classmethod
    def derived(cls, silver: TableReader) -> StarSchema:
        """Build the star schema from silver tables without storing the fact table."""
        sales = silver(SALES)
        builders = [lambda: dim_customers(silver), lambda: dim_product(silver)]
        return cls(*run_in_parallel(sales.sparkSession, builders), sales, keyed=False)

    def facts(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """Return the fact rows with the requested customer and product columns appended."""
        if not self.keyed:
            return fact_sales(
                self.sales, self.customers, self.products, customer, product
            )
        lookups = [
            Lookup(
                self.customers, F.col("customer_key"), F.col("customer_key"), customer
            ),
            Lookup(self.products, F.col("product_key"), F.col("product_key"), product),
        ]
        return enrich(self.sales, *(lookup for lookup in lookups if lookup.columns))


def load_gold(load: LoadRun, silver_snapshots: SnapshotReader | None = None) -> None:
    """Build the star schema from the silver layer and publish it once all three tables are written.

    A caller that has already read that layer passes its snapshots as ``silver_snapshots``.
    """
    silver_snapshots = silver_snapshots or load.warehouse.silver.snapshots()
    release = load.warehouse.gold.draft()

    def read_silver(name: str) -> DataFrame:
        return silver_snapshots(name).rows

    def build_fact_sales(silver: TableReader) -> DataFrame:
        return fact_sales(
            silver(SALES), release.read(DIM_CUSTOMERS), release.read(DIM_PRODUCT)
        )

    table_specs = {
        DIM_CUSTOMERS: (CUSTOMERS, dim_customers),
        DIM_PRODUCT: (PRODUCTS, dim_product),
        FACT_SALES: (SALES, build_fact_sales),
    }

    def load_table(name: str) -> RowCounts:
        source, build = table_specs[name]
        return RowCounts(
            rows_in=silver_snapshots(source).count(),
            rows_out=release.write(name, build(read_silver)),
        )

    load.run("gold", [DIM_CUSTOMERS, DIM_PRODUCT], load_table)
    load.run("gold", [FACT_SALES], load_table)
    load.warehouse.gold.publish(release)


def build_star_from_inputs(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build the star schema from the raw tables in an input folder."""
    return StarSchema.derived(cleaned_input_reader(spark, data_dir))


def publish_to_temp_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> TableGroup:
    """Publish ``tables`` as the only release in the gold layer of a temporary warehouse."""
    gold = Warehouse.temporary(spark, in_catalog=True).gold
    gold.replace(tables)
    return gold


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension, merged from the CRM and both ERP sources."""
    customers = dim_customers(cleaned_input_reader(spark, data_dir))
    return publish_to_temp_warehouse(spark, {DIM_CUSTOMERS: customers}).by_name(
        DIM_CUSTOMERS
    )


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension: the current versions and their categories."""
    products = dim_product(cleaned_input_reader(spark, data_dir))
    return publish_to_temp_warehouse(spark, {DIM_PRODUCT: products}).by_name(
        DIM_PRODUCT
    )


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table together with the two dimensions it references."""
    star = build_star_from_inputs(spark, data_dir)
    tables = {
        DIM_CUSTOMERS: star.customers,
        DIM_PRODUCT: star.products,
        FACT_SALES: star.facts(),
    }
    return publish_to_temp_warehouse(spark, tables).by_name(FACT_SALES)
