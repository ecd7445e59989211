"""Test result ordering and physical query plans, which row comparisons do not cover."""

import re

import pytest

from smeltery.jobs import all_jobs
from smeltery.plans.warehouse import bronze, gold, reports, silver
from smeltery.schemas import DELIVERY, SALES
from smeltery.sources.inputs import read_input

JOBS = all_jobs()


def nulls_first(value) -> tuple:
    return value is not None, value


def nulls_last(value) -> tuple:
    return value is None, value


SORT_KEYS = {
    "readmission_cohort": lambda row: nulls_last(row.age),
    "stay_zscore_outliers": lambda row: row.z_score,
    "facility_name_list": lambda row: nulls_last(row.facility_name),
    "check_gender_sources": lambda row: (row.crm_gender, nulls_first(row.erp_gender)),
    "check_sales_measures": lambda row: (
        nulls_first(row.sls_quantity),
        nulls_first(row.sls_price),
    ),
    "statewide_totals": lambda row: nulls_last(row.year),
    "filings_by_hours": lambda row: nulls_first(
        row.productive_hours and -row.productive_hours
    ),
    "price_list": lambda row: (row.product_number, -row.sls_price),
    "customers_by_status_and_gender": lambda row: row[:2],
}

# Jobs that match rows on conditions other than key equality.
NON_EQUI_JOIN_JOBS = [
    "stay_zscore_outliers",
    "facility_rule_preview",
    "sales_margin_by_version",
    "facility_abbreviation_pairs",
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", SORT_KEYS)
def test_job_output_is_sorted(spark, data_root, name):
    keys = [
        SORT_KEYS[name](row)
        for row in JOBS[name](spark, str(data_root / "sf0.01")).collect()
    ]
    assert len(set(keys)) > 1
    assert keys == sorted(keys)


def test_sales_are_parsed_and_cleaned_without_shuffle_or_python_udfs(
    spark, sample_dir, plan_of
):
    parsed_df = bronze.parse_delivery(read_input(spark, sample_dir, DELIVERY), SALES)
    plan = plan_of(silver.clean_sales(parsed_df.filter("reason IS NULL")))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert f"EqualTo(target_table,{SALES})" in plan
    assert plan.count("split(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["readmission_cohort"](spark, sample_dir))
    assert "EqualTo(readmis,Yes)" in plan
    assert "EqualTo(back_pain,Yes)" in plan
    assert "struct<patient_id:string,back_pain:string>" in plan


def test_only_small_dimensions_are_broadcast(spark, as_if_large, sample_dir, plan_of):
    assert "hashpartitioning" not in plan_of(
        gold.build_star_from_inputs(spark, sample_dir).facts()
    )
    assert "Broadcast" not in plan_of(
        gold.build_star_from_inputs(as_if_large, sample_dir).facts()
    )


def test_salting_preserves_column_pruning(as_if_large, sample_dir, plan_of):
    plan = plan_of(
        gold.build_star_from_inputs(as_if_large, sample_dir)
        .facts()
        .select("customer_key")
    )
    assert "SPARK_PARTITION_ID" in plan
    assert "struct<sls_prd_key:string,sls_cust_id:bigint>" in plan


def test_top_products_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        reports.rank_top_products(gold.build_star_from_inputs(spark, sample_dir))
    )
    assert "row_number(), 10, Partial" in plan


def test_rollup_shuffles_required_order_columns_once(spark, sample_dir, plan_of):
    plan = plan_of(reports.sales_rollup(spark, sample_dir))
    (shuffle_input,) = re.findall(
        r"Exchange\nInput .*: (.*)\nArguments: hashpartitioning\(order#\d+, \d+\)", plan
    )
    required_columns = [
        "order",
        "order_year",
        "country",
        "category",
        "lines",
        "sales",
        "quantity",
    ]
    assert sorted(re.findall(r"(\w+)#", shuffle_input)) == sorted(required_columns)


@pytest.mark.parametrize("name", NON_EQUI_JOIN_JOBS)
def test_job_avoids_cartesian_and_nested_loop_joins(
    any_size, sample_dir, plan_of, name
):
    plan = plan_of(JOBS[name](any_size, sample_dir))
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan
