"""Publish the sales lines that pass the business rules and quarantine the rest with all their violations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.expressions import any_of
from smeltery.functions.measures import violates_measure_rule
from smeltery.functions.text import match_key
from smeltery.operators.shaping import count_by, labelled_union
from smeltery.plans.warehouse.gold import StarSchema, fact_sales
from smeltery.plans.warehouse.silver import TableReader, cleaned_input_reader
from smeltery.runtime.paths import SharedPath, unique_name
from smeltery.runtime.scratch import materialize, create_scratch_folder
from smeltery.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCT,
    FACT_SALES,
    GOLD_SCHEMAS,
    LONG,
    TEXT,
    columns,
    extend_schema,
)
from smeltery.sources.releases import Release, TableGroup

QUARANTINED_SALES = "quarantined_sales"
FAULT_COUNTS = "fault_counts"

_SALES_LINE_SCHEMA = extend_schema(
    GOLD_SCHEMAS[FACT_SALES], sls_prd_key=TEXT, sls_cust_id=LONG
)
_TABLE_SCHEMAS = GOLD_SCHEMAS | {
    FACT_SALES: _SALES_LINE_SCHEMA,
    QUARANTINED_SALES: extend_schema(_SALES_LINE_SCHEMA, faults=TEXT),
    FAULT_COUNTS: columns(fault=TEXT, row_count=LONG),
}


def validated_star_tables(
    spark: SparkSession, location: str | SharedPath, database: str | None = None
) -> TableGroup:
    """Return the table group for the validated star schema, quarantined sales and violation counts."""
    return TableGroup(spark, location, _TABLE_SCHEMAS, database)


def validate_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one fact row per cleaned sales line, with its source keys and ``faults`` (null if valid).

    The dimensions are first aggregated to one row per source key, so a duplicate key flags the line
    instead of causing join fan-out.
    """

    def aggregate_by_key(dimension: DataFrame, key: Column, entity: str) -> DataFrame:
        surrogate_key = F.when(F.count("*") == 1, F.min(f"{entity}_key")).alias(
            f"{entity}_key"
        )
        return materialize(
            dimension.groupBy(key).agg(
                surrogate_key, F.count("*").alias(f"{entity}_rows")
            )
        )

    violations = {
        "missing_date": any_of(
            [F.isnull(name) for name in ("order_date", "ship_date", "due_date")]
        ),
        "shipped_before_order": F.col("ship_date") < F.col("order_date"),
        "bad_measures": violates_measure_rule(
            F.col("sales"), F.col("quantity"), F.col("price")
        ),
    }
    for entity in ("customer", "product"):
        violations |= {
            f"unknown_{entity}": F.isnull(f"{entity}_rows"),
            f"ambiguous_{entity}": F.col(f"{entity}_rows") > 1,
        }
    facts = fact_sales(
        sales,
        aggregate_by_key(customers, F.col("customer_id"), "customer"),
        aggregate_by_key(
            products, match_key("product_number").alias("product_number"), "product"
        ),
        customer_columns=["customer_rows"],
        product_columns=["product_rows"],
        line_columns=["sls_prd_key", "sls_cust_id"],
    )
    failed_rules = F.concat_ws(
        ",", *(F.when(condition, rule) for rule, condition in violations.items())
    )
    return facts.select(
        *_SALES_LINE_SCHEMA.names, F.nullif(failed_rules, F.lit("")).alias("faults")
    )


def publish_valid_sales(silver: TableReader, target: TableGroup) -> Release:
    """Validate the sales, then atomically replace all ``validated_star_tables``; a failure changes none."""
    star = StarSchema.derived(silver)
    draft = target.draft()
    validated = validate_sales(star.sales, star.customers, star.products)
    draft.write_or_divert(
        FACT_SALES, validated, F.isnotnull("faults"), QUARANTINED_SALES
    )
    violations = draft.read(QUARANTINED_SALES).select(
        F.explode(F.split("faults", ",")).alias("fault")
    )
    return target.replace(
        {
            DIM_CUSTOMERS: star.customers,
            DIM_PRODUCT: star.products,
            FAULT_COUNTS: count_by(violations, "fault"),
        },
        draft,
    )


def sales_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid sales lines, quarantine the rest, and return all lines with their destination."""
    target = validated_star_tables(
        spark, create_scratch_folder(spark, "gate"), unique_name("trial") + "_gated"
    )
    publish_valid_sales(cleaned_input_reader(spark, data_dir), target)
    published = target.by_name(FACT_SALES).withColumn("faults", F.lit(None).cast(TEXT))
    lines = labelled_union(
        "destination",
        {"published": published, "quarantined": target.by_name(QUARANTINED_SALES)},
    )
    return lines.select(*published.columns, "destination")
