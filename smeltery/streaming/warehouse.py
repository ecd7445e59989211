"""Streaming jobs that incrementally update warehouse tables from sales lines and customer versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.functions.expressions import any_of
from smeltery.functions.measures import violates_measure_rule
from smeltery.plans.warehouse.bronze import parse_delivery
from smeltery.plans.warehouse.gold import (
    fact_sales,
    publish_to_temp_warehouse,
    build_star_from_inputs,
)
from smeltery.plans.warehouse.silver import (
    clean_customer_versions,
    clean_sales,
    get_latest_customers,
)
from smeltery.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DATE,
    DELIVERY,
    DIM_CUSTOMERS,
    DIM_PRODUCT,
    FACT_SALES,
    GOLD_SCHEMAS,
    LONG,
    REJECTED_LINES_SCHEMA,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
    TEXT,
    columns,
    extend_schema,
)
from smeltery.sources.csv_files import number_lines, read_text_with_metadata
from smeltery.sources.csv_lines import is_rejected
from smeltery.sources.tables import BatchId, Table
from smeltery.streaming.backfill import Backfill
from smeltery.streaming.sinks import UpsertTable, for_each_batch

INGESTED_SALES_SCHEMA = columns(
    file_name=TEXT,
    line_no=LONG,
    **{column.name: column.dataType for column in BRONZE_SCHEMAS[SALES]}
)
LATEST_CUSTOMERS_SCHEMA = extend_schema(BRONZE_SCHEMAS[CUSTOMERS], versions_seen=LONG)
DAILY_QUALITY_SCHEMA = columns(
    order_date=DATE,
    line_count=LONG,
    sales=LONG,
    bad_measure_lines=LONG,
    bad_date_lines=LONG,
)


def ingest_sales(
    lines: DataFrame, bronze: Table, quarantine: Table
) -> DataStreamWriter:
    """Append valid sales lines to ``bronze`` with source metadata, and rejected lines to ``quarantine``."""

    def write_batch(parsed_df: DataFrame, batch: BatchId) -> None:
        bronze.load_or_divert(parsed_df, is_rejected(), quarantine, batch)

    return for_each_batch(parse_delivery(lines, SALES), write_batch)


def ingest_sales_files(path: str, bronze: Table, quarantine: Table) -> DataStreamWriter:
    """Like ``ingest_sales``, but read CSV files as they arrive in the folder or glob ``path``."""

    def write_batch(text_df: DataFrame, batch: BatchId) -> None:
        parsed_df = parse_delivery(number_lines(text_df, SALES), SALES)
        bronze.load_or_divert(parsed_df, is_rejected(), quarantine, batch)

    return for_each_batch(
        read_text_with_metadata(bronze.spark.readStream, path), write_batch
    )


def stream_sales_to_fact(
    raw_sales: DataFrame, customers: DataFrame, products: DataFrame, fact_table: Table
) -> DataStreamWriter:
    """Clean incoming sales lines, look up their dimension keys and append them to ``fact_table``.

    The lookups run per micro-batch, so salting adapts to the hot keys in each batch.
    """

    def write_batch(cleaned_df: DataFrame, batch: BatchId) -> None:
        fact_table.append(fact_sales(cleaned_df, customers, products), batch)

    return for_each_batch(clean_sales(raw_sales), write_batch)


def stream_customer_upserts(
    versions: DataFrame, target: UpsertTable
) -> DataStreamWriter:
    """Upsert the latest cleaned version of each customer, regardless of arrival order."""
    cleaned_df = clean_customer_versions(versions)
    return target.following(
        get_latest_customers(cleaned_df, versions_seen=F.count("*"))
    )


def stream_daily_quality_metrics(
    raw_sales: DataFrame, days: UpsertTable
) -> DataStreamWriter:
    """Maintain totals and invalid line counts per order date. The state is one row per calendar day."""
    flagged = raw_sales.withColumn(
        "bad_measures", violates_measure_rule(*map(F.col, SALES_MEASURE_COLUMNS))
    )
    return days.following(
        clean_sales(flagged)
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sls_sales").alias("sales"),
            F.count_if("bad_measures").alias("bad_measure_lines"),
            F.count_if(any_of([F.isnull(name) for name in SALES_DATE_COLUMNS])).alias(
                "bad_date_lines"
            ),
        )
    )


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered sales lines as a stream, and return the bronze table with source metadata."""
    backfill = Backfill(spark, data_dir)
    bronze = Table(spark, backfill.folder / "bronze" / SALES, INGESTED_SALES_SCHEMA)
    quarantine = Table(
        spark, backfill.folder / "quarantine" / SALES, REJECTED_LINES_SCHEMA
    )
    backfill.run(ingest_sales(backfill.stream(DELIVERY), bronze, quarantine))
    return bronze.read()


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both dimensions, stream the sales lines into the fact table, and return that table."""
    backfill = Backfill(spark, data_dir)
    star = build_star_from_inputs(spark, data_dir)
    dimensions = {DIM_CUSTOMERS: star.customers, DIM_PRODUCT: star.products}
    customers, products = map(
        publish_to_temp_warehouse(spark, dimensions).current().read, dimensions
    )
    fact_table = Table(spark, backfill.folder / FACT_SALES, GOLD_SCHEMAS[FACT_SALES])
    backfill.run(
        stream_sales_to_fact(backfill.stream(SALES), customers, products, fact_table)
    )
    return fact_table.read()


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer versions into a table of current customers, and return that table."""
    backfill = Backfill(spark, data_dir)
    target = UpsertTable(
        spark, backfill.folder / "customers", LATEST_CUSTOMERS_SCHEMA, ["cst_id"]
    )
    backfill.run(stream_customer_upserts(backfill.stream(CUSTOMERS), target))
    return target.read()


def stream_daily_sales_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw sales stream and return daily totals and invalid line counts."""
    backfill = Backfill(spark, data_dir)
    daily_metrics = UpsertTable(
        spark, backfill.folder / "days", DAILY_QUALITY_SCHEMA, ["order_date"]
    )
    backfill.run(stream_daily_quality_metrics(backfill.stream(SALES), daily_metrics))
    return daily_metrics.read()
