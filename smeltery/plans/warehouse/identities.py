"""Customer identity across loads: stable surrogate keys, late-arriving customers and entity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import match_key
from smeltery.operators.clusters import cluster_by_shared_value
from smeltery.operators.joins import Lookup, enrich, semi_join
from smeltery.operators.windows import number_rows
from smeltery.plans.warehouse.incremental import ingest_delivery
from smeltery.plans.warehouse.layers import Warehouse
from smeltery.plans.warehouse.silver import clean_sales, with_load_time
from smeltery.schemas import (
    CUSTOMERS,
    DELIVERY,
    LONG,
    SALES,
    SILVER_SCHEMAS,
    columns,
    extend_schema,
)
from smeltery.sources.inputs import as_of, read_input
from smeltery.sources.tables import Table

KEY_MAP_SCHEMA = columns(customer_id=LONG, customer_key=LONG)
KEYED_SALES_SCHEMA = extend_schema(SILVER_SCHEMAS[SALES], customer_key=LONG)


class CustomerKeyMap:
    """A persistent, append-only mapping from customer id to surrogate key.

    Unlike the star schema's keys, these are stable across loads, so stored rows can safely reference them.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.control_table("customer_keys", KEY_MAP_SCHEMA)

    def read(self) -> DataFrame:
        """Return every known ``customer_id`` with its ``customer_key``."""
        return self._table.read()

    def extend(self, customers: DataFrame) -> int:
        """Assign the next available keys to new ``cst_id`` values, in ascending id order.

        Returns the previous maximum key; any greater key is new.
        """
        existing_keys = self.read()
        max_key = existing_keys.agg(F.max("customer_key")).first()[0] or 0
        ids = customers.select(F.col("cst_id").alias("customer_id")).dropna().distinct()
        new_ids = ids.join(existing_keys, "customer_id", "left_anti")
        self._table.append(
            number_rows(new_ids, ["customer_id"], "customer_key", start=max_key + 1)
        )
        return max_key

    def assign(self, sales: DataFrame) -> DataFrame:
        """Add ``customer_key`` to ``sales``; it is null for customers not yet in the key map."""
        key_lookup = Lookup(
            self.read(), F.col("customer_id"), F.col("sls_cust_id"), ["customer_key"]
        )
        return enrich(sales.drop("customer_key"), key_lookup)

    def repair(self, keyed_sales: Table) -> None:
        """Backfill the key on stored sales lines of late-arriving customers. Existing keys never change."""
        is_key_missing = F.isnull("customer_key")

        def find_resolvable_rows(sales: DataFrame) -> DataFrame:
            return semi_join(
                sales.filter(is_key_missing),
                self.read(),
                F.col("customer_id"),
                F.col("sls_cust_id"),
            )

        def backfill_keys(sales: DataFrame) -> DataFrame:
            return sales.filter(~is_key_missing).unionByName(
                self.assign(sales.filter(is_key_missing))
            )

        keyed_sales.rewrite(affected=find_resolvable_rows, change=backfill_keys)


def keyed_sales_table(warehouse: Warehouse) -> Table:
    """Return the table of cleaned sales with stable customer keys. Null-key rows are stored separately."""
    return warehouse.control_table(
        "keyed_sales", KEYED_SALES_SCHEMA, keep_apart="customer_key IS NULL"
    )


def customer_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable customer keys over two loads and show them alongside the keys of a full rebuild."""
    warehouse = Warehouse.temporary(spark)
    key_map = CustomerKeyMap(warehouse)
    key_map.extend(read_input(spark, data_dir, CUSTOMERS))
    previous_max_key = key_map.extend(_ingest_customers(warehouse, data_dir))
    is_new = F.col("customer_key") > previous_max_key
    return number_rows(key_map.read(), ["customer_id"], "rebuilt_key").select(
        *KEY_MAP_SCHEMA.names, is_new.alias("is_new"), "rebuilt_key"
    )


def late_customer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer keys to sales, backfill after a later delivery, and report initially missing customers."""
    warehouse = Warehouse.temporary(spark)
    key_map = CustomerKeyMap(warehouse)
    sales = keyed_sales_table(warehouse)
    key_map.extend(read_input(spark, data_dir, CUSTOMERS))
    sales.replace(
        key_map.assign(
            with_load_time(
                clean_sales(read_input(spark, data_dir, SALES)), as_of(spark)
            )
        )
    )

    previous_max_key = key_map.extend(_ingest_customers(warehouse, data_dir))
    key_map.repair(sales)

    was_missing = F.isnull("customer_key") | (F.col("customer_key") > previous_max_key)
    return (
        sales.read()
        .filter(was_missing & F.isnotnull("sls_cust_id"))
        .groupBy(F.col("sls_cust_id").alias("customer_id"), "customer_key")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sls_sales").alias("sales"),
            F.min("sls_order_dt").alias("first_order_date"),
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids whose versions share customer numbers, directly or transitively."""
    versions = read_input(spark, data_dir, CUSTOMERS)
    clusters = cluster_by_shared_value(versions, "cst_id", match_key("cst_key"))
    return clusters.withColumnRenamed("cluster_id", "master_id")


def _ingest_customers(warehouse: Warehouse, data_dir: str) -> DataFrame:
    return ingest_delivery(
        warehouse, CUSTOMERS, read_input(warehouse.spark, data_dir, DELIVERY), DELIVERY
    )
