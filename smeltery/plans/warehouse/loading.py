"""Full and incremental load entry points, from delivered files to a validated star schema."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.shaping import labelled_union
from smeltery.plans.warehouse.bronze import load_bronze
from smeltery.plans.warehouse.checks import star_findings, summarize_star_schema
from smeltery.plans.warehouse.gold import StarSchema, load_gold
from smeltery.plans.warehouse.incremental import MERGE_FUNCTIONS, get_delivery_time
from smeltery.plans.warehouse.layers import Warehouse
from smeltery.plans.warehouse.load_log import LoadRun, RowCounts
from smeltery.plans.warehouse.silver import load_silver, raw_input_reader
from smeltery.runtime.parallel import run_in_parallel
from smeltery.runtime.scratch import materialize
from smeltery.schemas import BRONZE_SCHEMAS, DELIVERY, GOLD_SCHEMAS
from smeltery.sources.csv_files import (
    delivery_paths,
    read_lines,
    partition_by_target_table,
)
from smeltery.sources.inputs import as_of, read_input

logger = logging.getLogger(__name__)

VIOLATIONS_TABLE = "star_findings"

# A directory of <table>*.csv files; a file, directory or glob per bronze table; or a DataFrame of lines.
Source = str | Mapping[str, str] | DataFrame


def load_warehouse(
    source: Source,
    target: Warehouse,
    load_time: datetime | None = None,
    *,
    resume: bool = False,
) -> LoadRun:
    """Fully reload all three layers of ``target`` from a delivery and return the load run.

    A failed load is safe to rerun; with ``resume`` it keeps its load time and skips completed
    bronze and silver tables. Readers see the previous star schema until the new one is complete.
    Fan-out and foreign key violations are logged and written to ``control/star_findings``;
    they do not fail the load.
    """
    load = LoadRun.latest(target) if resume else LoadRun.begin(target, load_time)
    if load.has_reached("merge"):
        raise ValueError(
            "the latest load was a merge, which is finished by merging again"
        )
    unfinished_tables = load.unfinished("bronze", BRONZE_SCHEMAS)
    if unfinished_tables:
        load_bronze(load, _read_delivery_lines(target.spark, source, unfinished_tables))
    load_silver(load)
    load_gold(load)
    _report_violations(target)
    return load


def merge_delivery(
    source: Source,
    target: Warehouse,
    delivery_id: str,
    load_time: datetime | None = None,
    tables: Sequence[str] = tuple(MERGE_FUNCTIONS),
) -> LoadRun:
    """Merge a delivery's ``tables`` (default: all six) into ``target`` and rebuild the star schema.

    ``delivery_id`` must be unique across deliveries. A failed merge is safe to rerun.
    """
    load = LoadRun.begin(target, load_time)
    lines = _read_delivery_lines(target.spark, source, tables)
    read_snapshot = target.silver.snapshots()

    def merge_table(name: str) -> RowCounts:
        count_before = target.silver[name].count()
        MERGE_FUNCTIONS[name](target, lines, delivery_id, load.load_time)
        return RowCounts(rows_in=count_before, rows_out=read_snapshot(name).count())

    load.run("merge", tables, merge_table)
    load_gold(load, read_snapshot)
    _report_violations(target)
    return load


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load from delivered lines only; return the facts with their main dimension attributes."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    load_warehouse(read_input(spark, data_dir, DELIVERY), warehouse, as_of(spark))
    return StarSchema.published(warehouse).facts(
        customer=["customer_id", "country", "gender"],
        product=["product_number", "category"],
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from delivered lines and return each table's status and row counts.

    Each row also includes the duration in ``seconds`` and any ``error``. A failed load raises;
    use ``LoadRun.latest`` to get the same report, including the failed and pending tables.
    """
    load = load_warehouse(
        read_input(spark, data_dir, DELIVERY), Warehouse.temporary(spark), as_of(spark)
    )
    return load.report()


def warehouse_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six input tables, merge the incremental delivery into each, and return the new facts."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    read_raw = raw_input_reader(spark, data_dir)
    run_in_parallel(
        spark,
        [
            partial(table.replace, read_raw(name))
            for name, table in warehouse.bronze.items()
        ],
    )
    initial_load = LoadRun.begin(warehouse, as_of(spark))
    load_silver(initial_load)
    load_gold(initial_load)
    merge_delivery(read_raw(DELIVERY), warehouse, DELIVERY, get_delivery_time(spark))
    return StarSchema.published(warehouse).facts(
        customer=["customer_id", "country", "gender", "birthdate"],
        product=["product_number", "category"],
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the published star schema before and after a delivery replaces the raw input tables."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)

    def summarize_published_star() -> DataFrame:
        catalog_star = StarSchema(
            *map(warehouse.gold.by_name, GOLD_SCHEMAS), keyed=True
        )
        return materialize(summarize_star_schema(catalog_star))

    initial_load = LoadRun.begin(warehouse, as_of(spark))
    load_silver(initial_load, raw_input_reader(spark, data_dir))
    load_gold(initial_load)
    before_df = summarize_published_star()

    refresh_load = LoadRun.begin(warehouse, as_of(spark))
    load_bronze(refresh_load, read_input(spark, data_dir, DELIVERY))
    load_silver(refresh_load)
    load_gold(refresh_load)
    return labelled_union(
        "stage", {"before": before_df, "after": summarize_published_star()}
    )


def _read_delivery_lines(
    spark: SparkSession, source: Source, tables: Sequence[str]
) -> DataFrame:
    if isinstance(source, DataFrame):
        return partition_by_target_table(source)
    paths = delivery_paths(source, tables) if isinstance(source, str) else source
    if missing := [table for table in tables if table not in paths]:
        raise ValueError(f"no files are given for {', '.join(missing)}")
    return read_lines(spark, {table: paths[table] for table in tables})


def _report_violations(warehouse: Warehouse) -> None:
    violations = star_findings(StarSchema.published(warehouse))
    table = warehouse.control_table(VIOLATIONS_TABLE, violations.schema)
    table.replace(violations)
    for check_name, row_count in sorted(
        table.read().groupBy("check_name").sum("row_count").collect()
    ):
        logger.warning("%s: %d rows; see %s", check_name, row_count, table.location)
