"""Data quality checks for the warehouse's bronze tables, silver tables and star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.codes import coalesce_known
from smeltery.functions.expressions import any_of
from smeltery.functions.measures import violates_measure_rule
from smeltery.functions.text import has_outer_space, match_key
from smeltery.operators.history import key_history, reversed_ranges
from smeltery.operators.joins import Lookup, enrich, match_count
from smeltery.operators.profiling import value_counts
from smeltery.operators.quality import (
    dangling_keys,
    dates_out_of_range,
    invalid_int_dates,
    key_overlap,
    key_violations,
    measure_violations,
    orphans,
    untrimmed_values,
)
from smeltery.operators.shaping import create_labels_df, labelled_union, union_all
from smeltery.operators.windows import sort_rows
from smeltery.plans.warehouse.gold import (
    CATEGORY_LABEL_COLUMNS,
    StarSchema,
    build_star_from_inputs,
)
from smeltery.plans.warehouse.silver import (
    CUSTOMER_NAME_COLUMNS,
    COLUMN_DECODERS,
    TableReader,
    cleaned_input_reader,
    raw_input_reader,
)
from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCT,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
    SALES_MEASURE_COLUMNS,
)
from smeltery.sources.inputs import as_of, read_input

# Customers born before this date would be over 100 years old.
EARLIEST_BIRTHDATE = date(1925, 1, 1)

PRIMARY_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id"}

# User-facing text columns, which should have no leading or trailing spaces.
DISPLAY_TEXT_COLUMNS = {
    CUSTOMERS: CUSTOMER_NAME_COLUMNS,
    CATEGORIES: CATEGORY_LABEL_COLUMNS,
}

# Joins between silver tables, as ((left table, left key), (right table, right key)).
SILVER_JOIN_KEYS = {
    "customer_demographics": ((CUSTOMERS, "cst_key"), (DEMOGRAPHICS, "cid")),
    "customer_location": ((CUSTOMERS, "cst_key"), (LOCATIONS, "cid")),
    "product_category": ((PRODUCTS, "cat_id"), (CATEGORIES, "id")),
    "sales_product": ((SALES, "sls_prd_key"), (PRODUCTS, "prd_key")),
    "sales_customer": ((SALES, "sls_cust_id"), (CUSTOMERS, "cst_id")),
}
BRONZE_JOIN_KEYS = SILVER_JOIN_KEYS | {
    "product_category": ((PRODUCTS, "prd_key"), (CATEGORIES, "id"))
}


def count_violations(read_table: TableReader, as_of_date: date) -> DataFrame:
    """Count the ``findings`` per ``check_name`` in one layer, bronze or silver."""

    def find_untrimmed_rows(table: str) -> DataFrame:
        return read_table(table).filter(
            any_of(
                [has_outer_space(col_name) for col_name in DISPLAY_TEXT_COLUMNS[table]]
            )
        )

    violations = {
        "customer_id": key_violations(read_table(CUSTOMERS), [PRIMARY_KEYS[CUSTOMERS]]),
        "product_id": key_violations(read_table(PRODUCTS), [PRIMARY_KEYS[PRODUCTS]]),
        "name_spaces": find_untrimmed_rows(CUSTOMERS),
        "category_spaces": find_untrimmed_rows(CATEGORIES),
        "product_dates": reversed_ranges(
            read_table(PRODUCTS), "prd_start_dt", "prd_end_dt"
        ),
        "measures": read_table(SALES).filter(
            violates_measure_rule(*map(F.col, SALES_MEASURE_COLUMNS))
        ),
        "birthdate": read_table(DEMOGRAPHICS).filter(
            ~F.col("bdate").between(EARLIEST_BIRTHDATE, as_of_date)
        ),
    }
    counts = {
        check_name: df.agg(F.count("*").alias("findings"))
        for check_name, df in violations.items()
    }
    return labelled_union("check_name", counts)


def build_quality_report(
    read_bronze: TableReader, read_silver: TableReader, as_of_date: date
) -> DataFrame:
    """Report violation counts per check for bronze and silver. A check is marked ``passed`` if silver has none."""
    layers = {
        "bronze": count_violations(read_bronze, as_of_date),
        "silver": count_violations(read_silver, as_of_date),
    }
    layer_aggs = [
        F.max(F.when(F.col("layer") == layer, F.col("findings"))).alias(
            f"{layer}_findings"
        )
        for layer in layers
    ]
    report = labelled_union("layer", layers).groupBy("check_name").agg(*layer_aggs)
    return report.withColumn("passed", F.col("silver_findings") == 0)


def compute_join_key_overlap(
    read_bronze: TableReader, read_silver: TableReader
) -> DataFrame:
    """Compute the key overlap for each join between source tables, before and after cleaning."""

    def select_keys(
        read_table: TableReader, table: str, key_col: str, is_left: bool
    ) -> DataFrame:
        normalized_key = match_key(F.col(key_col).cast("string"))
        return read_table(table).select(
            normalized_key.alias("key"), F.lit(is_left).alias("is_left")
        )

    def union_join_keys(read_table: TableReader, joins: dict) -> DataFrame:
        keys_by_join = {
            join_name: select_keys(read_table, *left, is_left=True).union(
                select_keys(read_table, *right, is_left=False)
            )
            for join_name, (left, right) in joins.items()
        }
        return labelled_union("link", keys_by_join)

    layers = {
        "bronze": union_join_keys(read_bronze, BRONZE_JOIN_KEYS),
        "silver": union_join_keys(read_silver, SILVER_JOIN_KEYS),
    }
    overlap = key_overlap(labelled_union("layer", layers), by=["layer", "link"])
    all_layers = create_labels_df(overlap.sparkSession, "layer", layers)
    all_joins = all_layers.withColumn("link", F.explode(F.lit(list(SILVER_JOIN_KEYS))))
    return all_joins.join(overlap, ["layer", "link"], "left").fillna(0)


def customer_fanout(read_silver: TableReader) -> DataFrame:
    """Find customers with join fan-out from duplicate ERP keys, counting matches without expanding the rows."""
    count_sources = {"demographic_matches": DEMOGRAPHICS, "location_matches": LOCATIONS}
    lookups = [
        match_count(
            read_silver(table), match_key("cid"), match_key("cst_key"), col_name
        )
        for col_name, table in count_sources.items()
    ]
    demographic_fanout, location_fanout = (
        F.coalesce(col_name, F.lit(1)) for col_name in count_sources
    )
    return (
        enrich(read_silver(CUSTOMERS).select("cst_id", "cst_key"), *lookups)
        .select(
            "cst_id",
            *count_sources,
            (demographic_fanout * location_fanout).alias("row_count"),
        )
        .filter(F.col("row_count") > 1)
        .fillna(0, subset=list(count_sources))
    )


def compare_gender_sources(read_silver: TableReader) -> DataFrame:
    """Return each combination of CRM and ERP gender with its resolved value and count."""
    erp_counts = (
        read_silver(DEMOGRAPHICS).groupBy(match_key("cid").alias("key"), "gen").count()
    )
    pairs = enrich(
        read_silver(CUSTOMERS).select("cst_key", "cst_gender"),
        Lookup(erp_counts, F.col("key"), match_key("cst_key"), ["gen", "count"]),
    )
    return (
        pairs.groupBy(
            F.col("cst_gender").alias("crm_gender"),
            F.col("gen").alias("erp_gender"),
            coalesce_known("cst_gender", "gen").alias("resolved_gender"),
        )
        .agg(F.sum(F.coalesce("count", F.lit(1))).alias("pair_count"))
        .orderBy(F.asc_nulls_first("crm_gender"), F.asc_nulls_first("erp_gender"))
    )


def find_orphan_facts(star: StarSchema) -> DataFrame:
    """Return fact rows with no matching customer or product. Rows missing both appear twice."""
    dimensions = {
        DIM_CUSTOMERS: (star.customers, "customer_key"),
        DIM_PRODUCT: (star.products, "product_key"),
    }
    return orphans(star.facts(), dimensions)


def star_findings(star: StarSchema) -> DataFrame:
    """Return natural keys that cause join fan-out and orphaned foreign keys, each with its ``row_count``."""
    facts = star.facts()
    violations = {
        "customer_fanout": key_violations(star.customers, ["customer_id"]),
        "product_fanout": key_violations(
            star.products.select(match_key("product_number").alias("number")).dropna(),
            ["number"],
        ),
        "fact_without_customer": dangling_keys(facts, star.customers, "customer_key"),
        "fact_without_product": dangling_keys(facts, star.products, "product_key"),
    }
    with_string_keys = {
        check_name: df.select(df[0].cast("string").alias("key_value"), "row_count")
        for check_name, df in violations.items()
    }
    return labelled_union("check_name", with_string_keys)


def summarize_star_schema(star: StarSchema) -> DataFrame:
    """Return a single row with the three tables' row counts, orphan fact counts and total sales."""
    facts, row_count = star.facts(), F.count("*")
    orphan_count = F.zeroifnull(F.sum("row_count"))
    counts = {
        "customer_rows": star.customers.agg(row_count),
        "product_rows": star.products.agg(row_count),
        "fact_rows": facts.agg(row_count),
        "facts_without_customer": dangling_keys(
            facts, star.customers, "customer_key"
        ).agg(orphan_count),
        "facts_without_product": dangling_keys(facts, star.products, "product_key").agg(
            orphan_count
        ),
    }
    total_sales = facts.agg(F.sum("sales").alias("total_sales"))
    return total_sales.select(
        *(count_df.scalar().alias(name) for name, count_df in counts.items()), "*"
    )


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven standard checks before and after cleaning, and report the remaining violations."""
    return build_quality_report(
        raw_input_reader(spark, data_dir),
        cleaned_input_reader(spark, data_dir),
        as_of(spark).date(),
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the raw customer and product tables."""
    violations = {
        table: key_violations(read_input(spark, data_dir, table), [key_col]).toDF(
            "key_value", "row_count"
        )
        for table, key_col in PRIMARY_KEYS.items()
    }
    return labelled_union("table_name", violations)


def customer_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw versions of each duplicate customer ID, latest first, to show what deduplication drops."""
    return key_history(
        read_input(spark, data_dir, CUSTOMERS), "cst_id", "cst_create_date"
    )


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer names and category labels with leading or trailing spaces."""
    violations = {
        table: untrimmed_values(read_input(spark, data_dir, table), col_names)
        for table, col_names in DISPLAY_TEXT_COLUMNS.items()
    }
    return labelled_union("table_name", violations)


def warehouse_code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of each coded column with their decoded labels, to reveal unmapped codes."""

    def profile_codes(table: str) -> DataFrame:
        labels = [
            F.when(F.col("column_name") == col_name, decoder("value"))
            for col_name, decoder in COLUMN_DECODERS[table].items()
        ]
        return value_counts(
            read_input(spark, data_dir, table), list(COLUMN_DECODERS[table])
        ).select(
            "column_name",
            F.col("value").alias("raw_value"),
            F.coalesce(*labels).alias("clean_value"),
            "row_count",
        )

    return union_all(map(profile_codes, COLUMN_DECODERS))


def check_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions whose end date precedes their start date, in both bronze and silver."""
    date_cols = ("prd_start_dt", "prd_end_dt")
    readers = {
        "bronze": raw_input_reader(spark, data_dir),
        "silver": cleaned_input_reader(spark, data_dir),
    }
    violations = {
        layer: reversed_ranges(read_table(PRODUCTS), *date_cols).select(
            "prd_id",
            "prd_key",
            *(F.col(col_name).cast("timestamp_ntz") for col_name in date_cols),
        )
        for layer, read_table in readers.items()
    }
    return labelled_union("layer", violations)


def check_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid integer-encoded sales dates, with the reason for each."""
    return invalid_int_dates(read_input(spark, data_dir, SALES), SALES_DATE_COLUMNS)


def check_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid amounts, quantities and prices with their corrected values, sorted by quantity and price."""
    violations = measure_violations(
        read_input(spark, data_dir, SALES), *SALES_MEASURE_COLUMNS
    )
    return sort_rows(
        violations, [F.asc_nulls_first("sls_quantity"), F.asc_nulls_first("sls_price")]
    )


def check_birthdate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find birth dates before ``EARLIEST_BIRTHDATE`` or in the future."""
    demographics = read_input(spark, data_dir, DEMOGRAPHICS)
    return dates_out_of_range(
        demographics, "bdate", EARLIEST_BIRTHDATE, as_of(spark).date()
    )


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that join fan-out would duplicate in the customer dimension."""
    return customer_fanout(cleaned_input_reader(spark, data_dir))


def check_gender_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where CRM and ERP agree or conflict on gender, along with the resolved value."""
    return compare_gender_sources(cleaned_input_reader(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows whose customer or product is missing from its dimension."""
    return find_orphan_facts(build_star_from_inputs(spark, data_dir))


def check_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join key overlap between source tables, before and after key cleaning."""
    return compute_join_key_overlap(
        raw_input_reader(spark, data_dir), cleaned_input_reader(spark, data_dir)
    )
