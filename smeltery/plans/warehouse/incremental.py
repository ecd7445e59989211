"""Load a delivery incrementally into the silver layer, without a full reload.

The same change is applied to the bronze table, so a full refresh of silver would lose nothing. Each
function is idempotent: rerunning it after an interruption neither loses nor duplicates rows.
``delivery`` is a caller-defined batch id used to detect a replayed delivery.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import match_key
from smeltery.operators.joins import semi_join
from smeltery.plans.warehouse.bronze import parse_delivery
from smeltery.plans.warehouse.layers import Warehouse
from smeltery.plans.warehouse.silver import (
    category_id,
    clean,
    clean_customer_versions,
    clean_products,
    clean_sales,
    demographic_key,
    get_latest_customers,
    location_key,
    product_number,
    refresh_table,
    with_load_time,
)
from smeltery.runtime.parallel import run_in_parallel
from smeltery.runtime.scratch import materialize, create_scratch_folder
from smeltery.runtime.sizing import materialize_if_expensive
from smeltery.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DELIVERY,
    DEMOGRAPHICS,
    LOAD_TIME,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.sources.csv_lines import is_rejected
from smeltery.sources.inputs import as_of, read_input
from smeltery.sources.tables import BatchId, Table

# Maps each ERP table to its key column and the function that cleans that key.
_ERP_KEYS = {
    LOCATIONS: ("cid", location_key),
    DEMOGRAPHICS: ("cid", demographic_key),
    CATEGORIES: ("id", lambda key: key),
}


def ingest_delivery(
    warehouse: Warehouse,
    table: str,
    lines: DataFrame,
    delivery: str,
    key: str | None = None,
) -> DataFrame:
    """Parse a delivery's lines for ``table``, quarantine the rejects, and return the valid raw rows.

    If a ``key`` column is given, lines where it is null are also quarantined, as ``missing_key``.
    """
    parsed = parse_delivery(lines, table)
    if key:
        is_key_missing = ~is_rejected() & F.isnull(key)
        parsed = parsed.withColumns(
            {
                "reason": F.when(is_key_missing, "missing_key").otherwise(
                    F.col("reason")
                ),
                "column_name": F.when(is_key_missing, key).otherwise(
                    F.col("column_name")
                ),
            }
        )
    staging_table = Table(
        warehouse.spark,
        create_scratch_folder(warehouse.spark, "received"),
        BRONZE_SCHEMAS[table],
    )
    staging_table.load_or_divert(
        parsed, is_rejected(), warehouse.quarantine[table], BatchId(delivery)
    )
    return staging_table.read()


def append_delivery(
    warehouse: Warehouse,
    table: str,
    lines: DataFrame,
    delivery: str,
    load_time: datetime,
) -> None:
    """Append the rows delivered for ``table`` exactly once. Existing rows and files are not modified."""
    if table in (CUSTOMERS, PRODUCTS):
        raise ValueError(
            f"rows of {table} depend on each other, so they must be merged"
        )
    raw = ingest_delivery(warehouse, table, lines, delivery)
    warehouse.bronze[table].append(raw, BatchId(delivery))
    warehouse.silver[table].append(
        with_load_time(clean(table, raw, load_time), load_time), BatchId(delivery)
    )


def merge_orders(
    warehouse: Warehouse, lines: DataFrame, delivery: str, load_time: datetime
) -> None:
    """Upsert the delivered orders. A redelivered order replaces all of its existing lines."""
    raw = ingest_delivery(warehouse, SALES, lines, delivery, key="sls_order_num")
    merge_key = match_key("sls_order_num")
    warehouse.bronze[SALES].merge(raw, merge_key)
    warehouse.silver[SALES].merge(
        with_load_time(clean_sales(raw), load_time), merge_key
    )


def upsert_customers(
    warehouse: Warehouse, lines: DataFrame, delivery: str, load_time: datetime
) -> DataFrame:
    """Keep each customer's latest version, existing or incoming. Only changed rows get a new load time.

    Returns the ``cst_id`` and ``merge_action`` (``inserted`` or ``updated``) of the changed rows.
    """
    silver_table = warehouse.silver[CUSTOMERS]
    customer_id = F.col("cst_id")
    raw = ingest_delivery(warehouse, CUSTOMERS, lines, delivery)
    warehouse.bronze[CUSTOMERS].append(raw, BatchId(delivery))
    incoming = clean_customer_versions(raw)
    existing = materialize_if_expensive(
        semi_join(
            silver_table.read().drop(LOAD_TIME), incoming, customer_id, customer_id
        )
    )
    before = existing.select(customer_id, F.struct(*incoming.columns).alias("before"))
    merge_action = F.when(F.isnull("before"), "inserted").when(
        F.col("before") != F.struct(*incoming.columns), "updated"
    )
    changes = materialize(
        get_latest_customers(existing.unionByName(incoming))
        .join(before, "cst_id", "left")
        .select(*incoming.columns, merge_action.alias("merge_action"))
        .dropna(subset=["merge_action"])
    )
    silver_table.merge(with_load_time(changes, load_time), customer_id)
    return changes.select(customer_id, "merge_action")


def merge_product_versions(
    warehouse: Warehouse, lines: DataFrame, delivery: str, load_time: datetime
) -> None:
    """Upsert new, backdated and corrected versions, and rebuild validity ranges for those products only.

    A version is identified by its full raw key and its start time to the second, neither of which is
    preserved by cleaning. The affected products are therefore reprocessed from the bronze table.
    """
    bronze_table = warehouse.bronze[PRODUCTS]
    incoming = ingest_delivery(warehouse, PRODUCTS, lines, delivery)
    bronze_table.merge(
        incoming, _composite_key(match_key("prd_key"), F.col("prd_start_dt"))
    )
    join_key = _product_key(category_id("prd_key"), product_number("prd_key"))
    affected_versions = semi_join(bronze_table.read(), incoming, join_key, join_key)
    warehouse.silver[PRODUCTS].merge(
        with_load_time(clean_products(affected_versions), load_time),
        _product_key("cat_id", "prd_key"),
    )


def merge_erp_rows(
    table: str,
    warehouse: Warehouse,
    lines: DataFrame,
    delivery: str,
    load_time: datetime,
) -> None:
    """Upsert the rows delivered for an ERP ``table``, replacing all rows with the same cleaned key."""
    key, clean_key = _ERP_KEYS[table]
    raw = ingest_delivery(warehouse, table, lines, delivery, key)
    warehouse.bronze[table].merge(raw, match_key(clean_key(F.col(key))))
    warehouse.silver[table].merge(
        with_load_time(clean(table, raw, load_time), load_time), match_key(key)
    )


MERGE_FUNCTIONS = {
    CUSTOMERS: upsert_customers,
    PRODUCTS: merge_product_versions,
    SALES: merge_orders,
    **{table: partial(merge_erp_rows, table) for table in _ERP_KEYS},
}


def silver_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sales, append the incremental delivery, and return the table."""
    warehouse = bootstrap_warehouse(spark, data_dir, SALES)
    append_delivery(
        warehouse,
        SALES,
        read_input(spark, data_dir, DELIVERY),
        DELIVERY,
        get_delivery_time(spark),
    )
    return warehouse.silver.read(SALES)


def sales_order_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sales, merge the incremental delivery by order number, and return the table."""
    warehouse = bootstrap_warehouse(spark, data_dir, SALES)
    merge_orders(
        warehouse,
        read_input(spark, data_dir, DELIVERY),
        DELIVERY,
        get_delivery_time(spark),
    )
    return warehouse.silver.read(SALES)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned customers, upsert the incremental delivery, and return each with its merge action."""
    warehouse = bootstrap_warehouse(spark, data_dir, CUSTOMERS)
    lines = read_input(spark, data_dir, DELIVERY)
    changes = upsert_customers(warehouse, lines, DELIVERY, get_delivery_time(spark))
    customers = warehouse.silver.read(CUSTOMERS).join(changes, "cst_id", "left")
    return customers.fillna("unchanged", subset=["merge_action"])


def product_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product history, merge the incremental delivery's versions, and return the history."""
    warehouse = Warehouse.temporary(spark)
    raw = read_input(spark, data_dir, PRODUCTS)
    initial_load_tasks = [
        lambda: warehouse.bronze[PRODUCTS].replace(raw),
        lambda: refresh_table(warehouse, PRODUCTS, raw, as_of(spark)),
    ]
    run_in_parallel(spark, initial_load_tasks)
    merge_product_versions(
        warehouse,
        read_input(spark, data_dir, DELIVERY),
        DELIVERY,
        get_delivery_time(spark),
    )
    return warehouse.silver.read(PRODUCTS).drop(LOAD_TIME)


def get_delivery_time(spark: SparkSession) -> datetime:
    """Return the assumed arrival time of an input folder's delivery: one day after the initial load."""
    return as_of(spark) + timedelta(days=1)


def bootstrap_warehouse(spark: SparkSession, data_dir: str, table: str) -> Warehouse:
    """Create a temporary warehouse with one silver table loaded from the input folder."""
    warehouse = Warehouse.temporary(spark)
    refresh_table(warehouse, table, read_input(spark, data_dir, table), as_of(spark))
    return warehouse


def _product_key(category: Column | str, number: Column | str) -> Column:
    return _composite_key(match_key(category), match_key(number))


def _composite_key(*parts: Column) -> Column:
    """Encode ``parts`` as one unambiguous, non-null string, so that key comparison is null-safe."""
    return F.to_json(F.array(*(part.cast("string") for part in parts)))
