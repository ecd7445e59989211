"""Test full and incremental loads for failure recovery, resumability and idempotency."""

from collections import Counter
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from smeltery.definitions import SqlDefinitions
from smeltery.plans.admissions import importing
from smeltery.plans.patients import services
from smeltery.plans.staffing.cleaning import staffing_fill_control_type
from smeltery.plans.warehouse import gate, gold, incremental, silver
from smeltery.plans.warehouse.bronze import load_bronze
from smeltery.plans.warehouse.checks import find_orphan_facts, star_findings
from smeltery.plans.warehouse.identities import CustomerKeyMap, keyed_sales_table
from smeltery.plans.warehouse.layers import Warehouse
from smeltery.plans.warehouse.load_log import LoadRun, LoadError
from smeltery.plans.warehouse.loading import load_report, load_warehouse, merge_delivery
from smeltery.runtime.paths import unique_name
from smeltery.schemas import (
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DELIVERY,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    FACT_SALES,
    GOLD_SCHEMAS,
    LINES_SCHEMA,
    LOAD_TIME,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SERVICES,
    STAFFING,
)
from smeltery.sources import tables as stored_tables
from smeltery.sources.inputs import DEFAULT_AS_OF, read_input
from smeltery.sources.journal import CommitLog
from smeltery.sources.tables import Table
from tests import awkward
from tests.awkward import inject_failure, make_df
from tests.comparison import assert_same_table, query_tables, collect_sorted
from tests.sessions import create_isolated_session

LATER_LOAD_TIME = datetime(2025, 1, 2)


@pytest.fixture
def raw(spark, awkward_dir):
    return silver.raw_input_reader(spark, awkward_dir)


@pytest.fixture
def assert_defined(awkward_dir):
    def assert_matches_sql(df, name: str) -> None:
        assert_same_table(
            df.toArrow(), query_tables(awkward_dir, SqlDefinitions().statement(name))
        )

    return assert_matches_sql


def get_load_statuses(warehouse: Warehouse) -> list[str]:
    reopened = Warehouse(warehouse.spark, warehouse.location, catalog_prefix=None)
    return [row.status for row in LoadRun.latest(reopened).report().collect()]


def test_resume_completes_failed_bronze_load(warehouse, raw):
    warehouse.bronze[LOCATIONS].replace(raw(LOCATIONS))
    failing_df = inject_failure(raw(DELIVERY), "line_text", when="line_text = 'K-9'")
    lines_df = raw(DELIVERY).union(failing_df.filter(f"target_table = '{LOCATIONS}'"))
    with pytest.raises(LoadError, match=LOCATIONS):
        load_bronze(
            LoadRun.begin(warehouse, LATER_LOAD_TIME), lines_df, one_by_one=True
        )
    assert get_load_statuses(warehouse) == ["loaded"] * 3 + ["failed"] + ["pending"] * 2
    assert collect_sorted(warehouse.bronze.read(LOCATIONS)) == collect_sorted(
        raw(LOCATIONS)
    )

    committed_files = warehouse.bronze.read(SALES).inputFiles()
    load_warehouse(raw(DELIVERY), warehouse, resume=True)
    assert get_load_statuses(warehouse) == ["loaded"] * 15
    assert warehouse.bronze.read(SALES).inputFiles() == committed_files
    assert (
        collect_sorted(warehouse.silver.read(LOCATIONS).select(LOAD_TIME))
        == [(LATER_LOAD_TIME,)] * 3
    )


def test_failed_merge_cannot_resume_as_full_load(warehouse, raw):
    with pytest.raises(LoadError, match=SALES):
        merge_delivery(
            inject_failure(raw(DELIVERY), "line_text"),
            warehouse,
            "october",
            tables=[SALES],
        )
    with pytest.raises(ValueError, match="was a merge"):
        load_warehouse(raw(DELIVERY), warehouse, resume=True)


def test_failed_silver_load_preserves_existing_rows(warehouse, raw):
    original_rows = collect_sorted(
        silver.refresh_table(warehouse, SALES, raw(SALES), DEFAULT_AS_OF)
    )
    start_time = datetime.now()
    with pytest.raises(LoadError, match=SALES):
        silver.load_silver(
            LoadRun.begin(warehouse),
            lambda name: (
                inject_failure(raw(name), "sls_price") if name == SALES else raw(name)
            ),
        )
    assert collect_sorted(warehouse.silver.read(SALES)) == original_rows
    (load_time,) = {
        warehouse.silver.read(name).first()[LOAD_TIME]
        for name in BRONZE_SCHEMAS
        if name != SALES
    }
    assert load_time >= start_time


def test_silver_load_reports_metrics(spark, awkward_dir):
    report = silver.silver_load(spark, awkward_dir).collect()
    input_counts = {name: len(awkward.TABLES[name]) for name in BRONZE_SCHEMAS}
    customer_ids = {row[0] for row in awkward.TABLES[CUSTOMERS]} - {None}
    assert {row.table_name: row.rows_in for row in report} == input_counts
    assert {row.table_name: row.rows_out for row in report} == input_counts | {
        CUSTOMERS: len(customer_ids)
    }
    assert {(row[LOAD_TIME], row.status, row.seconds > 0) for row in report} == {
        (DEFAULT_AS_OF, "loaded", True)
    }


def test_failed_fact_load_preserves_previous_gold_snapshot(warehouse, raw, monkeypatch):
    silver.load_silver(LoadRun.begin(warehouse), raw)
    gold.load_gold(LoadRun.begin(warehouse))
    snapshot = [collect_sorted(warehouse.gold.by_name(name)) for name in GOLD_SCHEMAS]

    silver.refresh_table(
        warehouse, CUSTOMERS, raw(CUSTOMERS).filter("cst_id > 3"), LATER_LOAD_TIME
    )
    original_fact_sales = gold.fact_sales
    monkeypatch.setattr(
        gold,
        "fact_sales",
        lambda *tables: inject_failure(original_fact_sales(*tables), "price"),
    )
    with pytest.raises(LoadError, match=FACT_SALES):
        gold.load_gold(LoadRun.begin(warehouse))
    assert [
        collect_sorted(warehouse.gold.by_name(name)) for name in GOLD_SCHEMAS
    ] == snapshot

    reopened = Warehouse(warehouse.spark, warehouse.location, unique_name("test") + "_")
    reopened.declare()
    assert [
        collect_sorted(reopened.gold.by_name(name)) for name in GOLD_SCHEMAS
    ] == snapshot


def test_detects_orphan_facts_and_dimension_fanout(any_size):
    star = gold.StarSchema(
        customers=make_df(
            any_size, "customer_key long, customer_id long", [(1, 7), (2, 7)]
        ),
        products=make_df(
            any_size, "product_key long, product_number string", [(1, "p "), (2, "P")]
        ),
        sales=make_df(
            any_size, "customer_key long, product_key long", [(1, 1), (9, None), (9, 2)]
        ),
        keyed=True,
    )
    assert collect_sorted(star_findings(star)) == [
        ("customer_fanout", "7", 2),
        ("fact_without_customer", "9", 2),
        ("fact_without_product", None, 1),
        ("product_fanout", "P", 2),
    ]
    assert collect_sorted(find_orphan_facts(star)) == [
        ("dim_customers", 9, None),
        ("dim_customers", 9, 2),
        ("dim_product", 9, None),
    ]


@pytest.mark.parametrize(
    "table, definition",
    [
        (SALES, "sales_order_merge"),
        (CUSTOMERS, "customer_upsert"),
        (PRODUCTS, "product_history_merge"),
    ],
)
def test_merge_is_recoverable_and_idempotent(
    warehouse, raw, awkward_dir, monkeypatch, table, definition
):
    warehouse.bronze[table].replace(raw(table))
    original_rows = collect_sorted(
        silver.refresh_table(warehouse, table, raw(table), DEFAULT_AS_OF)
    )
    original_add = CommitLog.add

    def fail_on_silver_commit(commit_log, after, content):
        if LOAD_TIME in str(content):
            raise OSError("outage")
        original_add(commit_log, after, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(CommitLog, "add", fail_on_silver_commit)
        incremental.MERGE_FUNCTIONS[table](
            warehouse, raw(DELIVERY), "october", LATER_LOAD_TIME
        )
    assert collect_sorted(warehouse.silver.read(table)) == original_rows
    quarantined_rows = collect_sorted(warehouse.quarantine.read(table))

    expected = query_tables(awkward_dir, SqlDefinitions().statement(definition))
    for _ in range(2):
        incremental.MERGE_FUNCTIONS[table](
            warehouse, raw(DELIVERY), "october", LATER_LOAD_TIME
        )
        catalog_df = warehouse.spark.table(str(warehouse.silver.catalog_name(table)))
        common_columns = [
            name for name in catalog_df.columns if name in expected.column_names
        ]
        assert_same_table(
            catalog_df.select(common_columns).toArrow(), expected.select(common_columns)
        )
    recomputed_df = silver.clean(table, warehouse.bronze.read(table), LATER_LOAD_TIME)
    assert collect_sorted(recomputed_df) == collect_sorted(
        warehouse.silver.read(table).drop(LOAD_TIME)
    )
    assert collect_sorted(warehouse.quarantine.read(table)) == quarantined_rows
    assert ("missing_key" in {row[3] for row in quarantined_rows}) == (table == SALES)


def test_append_delivery_is_idempotent_and_preserves_existing_files(
    warehouse, raw, assert_defined
):
    original_files = silver.refresh_table(
        warehouse, SALES, raw(SALES), DEFAULT_AS_OF
    ).inputFiles()
    for _ in range(2):
        incremental.append_delivery(
            warehouse, SALES, raw(DELIVERY), "october", LATER_LOAD_TIME
        )
    assert_defined(warehouse.silver.read(SALES), "silver_sales_append")
    assert set(original_files) < set(warehouse.silver.read(SALES).inputFiles())


def test_key_repair_is_idempotent_and_does_not_rewrite_resolved_rows(warehouse, raw):
    key_map = CustomerKeyMap(warehouse)
    sales_table = keyed_sales_table(warehouse)
    cleaned_df = silver.with_load_time(silver.clean_sales(raw(SALES)), DEFAULT_AS_OF)
    key_map.extend(raw(CUSTOMERS).filter("cst_id = 3"))
    sales_table.replace(key_map.assign(cleaned_df))
    original_paths_df = (
        sales_table.read().filter("customer_key = 1").select("_metadata.file_path")
    )
    for _ in range(2):
        key_map.extend(raw(CUSTOMERS).filter("cst_id IN (1, 2, 3)"))
        key_map.repair(sales_table)
        assert collect_sorted(key_map.read()) == [(1, 2), (2, 3), (3, 1)]
        assert collect_sorted(sales_table.read()) == collect_sorted(
            key_map.assign(cleaned_df)
        )
    assert collect_sorted(
        sales_table.read().filter("customer_key = 1").select("_metadata.file_path")
    ) == collect_sorted(original_paths_df)


def test_rejected_admission_files_are_reported(spark, tmp_path, raw):
    table = Table(spark, str(tmp_path / "admissions"), importing.LAYOUT.schema)
    rejected_files_table = Table(
        spark, str(tmp_path / "refusals"), importing.REJECTED_FILES_SCHEMA
    )
    for _ in range(2):
        importing.import_admissions(raw(DELIVERY), table, rejected_files_table)
    assert table.read().count() == 2
    assert collect_sorted(rejected_files_table.read()) == [
        ("age.csv", 3, "bad_integer", "age"),
        ("gap.csv", 3, "field_count", None),
        ("quotes.csv", 2, "bad_quotes", None),
    ]


def test_append_services_is_idempotent(spark, tmp_path, raw, assert_defined):
    table = services.services_table(spark, str(tmp_path / "services"))
    violations_table = Table(
        spark, str(tmp_path / "violations"), services.VIOLATIONS_SCHEMA
    )
    table.replace(raw(SERVICES))
    for _ in range(2):
        services.append_services(raw(DELIVERY), table, violations_table)
    assert_defined(table.read(), "medical_services_load")
    assert ("new.csv", 1, "existing_key", "N1") in collect_sorted(
        violations_table.read()
    )


def test_fill_control_type_updates_only_nulls(spark, tmp_path, awkward_dir):
    report_df = staffing_fill_control_type(spark, awkward_dir, str(tmp_path)).dropna()
    filings_df = read_input(spark, awkward_dir, STAFFING)
    filled_df = Table.open(spark, str(tmp_path)).read()
    assert filled_df.count() == filings_df.count()
    assert filings_df.exceptAll(filled_df).dropna(subset=["type_of_control"]).isEmpty()
    fill_counts_df = (
        filled_df.exceptAll(filings_df)
        .groupBy("facility_number", "year", "type_of_control")
        .count()
    )
    assert collect_sorted(fill_counts_df) == collect_sorted(
        report_df.select("facility_number", "year", "filled_control", "null_rows")
    )


def test_full_load_reports_row_counts_and_durations(spark, awkward_dir, assert_defined):
    report_df = load_report(spark, awkward_dir)
    assert_defined(report_df.drop("seconds", "error"), "loaded_row_counts")
    assert {(row.seconds > 0, row.error) for row in report_df.collect()} == {
        (True, None)
    }


def test_repeated_merge_assigns_delivered_country_to_new_customer(spark, warehouse):
    existing_df = make_df(
        spark,
        BRONZE_SCHEMAS[LOCATIONS],
        [("K-1", "US"), ("k1 ", "FR"), ("K-2", "US"), (None, "US")],
    )
    warehouse.bronze[LOCATIONS].replace(existing_df)
    silver.refresh_table(warehouse, LOCATIONS, existing_df, DEFAULT_AS_OF)
    files = {
        CUSTOMERS: ["1,K1,Al,Bo,S,,2024-12-01"],
        LOCATIONS: ["K-1,DE", ",DE"],
        DEMOGRAPHICS: ["NASK1,1990-05-06,F"],
    }
    lines = [
        line
        for table, records in files.items()
        for line in awkward.make_file_lines(table, table, ["header", *records])
    ]
    for _ in range(2):
        report_df = merge_delivery(
            make_df(spark, LINES_SCHEMA, lines), warehouse, "october", LATER_LOAD_TIME
        ).report()
        customers_df = warehouse.gold.by_name(DIM_CUSTOMERS).select(
            "customer_id", "country", "gender", "birthdate"
        )
        assert collect_sorted(customers_df) == [
            (1, "Germany", "Female", date(1990, 5, 6))
        ]
    assert collect_sorted(warehouse.bronze.read(LOCATIONS)) == [
        (None, "US"),
        ("K-1", "DE"),
        ("K-2", "US"),
    ]
    assert collect_sorted(warehouse.quarantine.read(LOCATIONS).select("reason")) == [
        ("missing_key",)
    ]
    output_counts = dict(
        report_df.filter("layer = 'merge' AND status = 'loaded'")
        .select("table_name", "rows_out")
        .collect()
    )
    assert output_counts == dict.fromkeys(BRONZE_SCHEMAS, 0) | {
        CUSTOMERS: 1,
        LOCATIONS: 3,
        DEMOGRAPHICS: 1,
    }


def test_large_merge_looks_up_matching_rows_once(
    spark, tmp_path, awkward_dir, monkeypatch
):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    warehouse = Warehouse(session, str(tmp_path), catalog_prefix=None)
    read_raw = silver.raw_input_reader(session, awkward_dir)
    silver.refresh_table(warehouse, SALES, read_raw(SALES), DEFAULT_AS_OF)
    lookup_spy = Mock(wraps=stored_tables.may_occur_in)
    monkeypatch.setattr(stored_tables, "may_occur_in", lookup_spy)

    report_df = merge_delivery(
        read_raw(DELIVERY), warehouse, "october", LATER_LOAD_TIME, tables=[SALES]
    ).report()
    assert lookup_spy.call_count == 1
    expected_count = query_tables(
        awkward_dir, SqlDefinitions().statement("sales_order_merge")
    ).num_rows
    row_counts = {
        row.table_name: (row.rows_in, row.rows_out) for row in report_df.collect()
    }
    assert row_counts[SALES] == (len(awkward.TABLES[SALES]), expected_count)
    assert row_counts[FACT_SALES] == (expected_count, expected_count)


def test_quality_gate_counts_faults_and_preserves_tables_on_failure(
    spark, tmp_path, awkward_dir
):
    target = gate.validated_star_tables(spark, str(tmp_path), unique_name("test"))
    read_cleaned = silver.cleaned_input_reader(spark, awkward_dir)
    gate.publish_valid_sales(read_cleaned, target)
    with pytest.raises(Exception, match="outage"):
        gate.publish_valid_sales(
            lambda name: (
                inject_failure(read_cleaned(name), "sls_price")
                if name == SALES
                else read_cleaned(name)
            ),
            target,
        )
    quarantined_rows = target.by_name(gate.QUARANTINED_SALES).collect()
    assert target.by_name(FACT_SALES).count() + len(quarantined_rows) == len(
        awkward.TABLES[SALES]
    )
    fault_counts = Counter(
        fault for row in quarantined_rows for fault in row.faults.split(",")
    )
    assert dict(target.by_name(gate.FAULT_COUNTS).collect()) == fault_counts


def test_quality_gate_writes_each_sales_line_once(
    spark, awkward_dir, assert_defined, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    written_counts = []

    def write_and_count(writer, path, **options):
        original_parquet(writer, path, **options)
        if "order_number" in (written_df := spark.read.parquet(path)).columns:
            written_counts.append(written_df.count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert_defined(gate.sales_quality_gate(spark, awkward_dir), "sales_quality_gate")
    assert sum(written_counts) == len(awkward.TABLES[SALES])
