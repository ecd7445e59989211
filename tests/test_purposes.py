"""Test jobs against results computed by hand from their intended behavior. All people and records are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from smeltery import schemas
from smeltery.jobs import all_jobs
from smeltery.plans.admissions import cleaning
from smeltery.sources.inputs import read_input
from tests import awkward
from tests.comparison import sort_rows, collect_sorted

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
NOON = datetime(2024, 2, 1, 12)
FAR_OFF = date(9000, 1, 1)
FIRST_LOAD = datetime(2025, 1, 1)
SECOND_LOAD = datetime(2025, 1, 2)


def make_admission_row(**overrides) -> tuple:
    defaults = {"age": 50, "gender": "F", "dm": "0", "htn": "0"}
    return tuple(
        (defaults | overrides).get(name)
        for name in schemas.HEALTHCARE_SCHEMAS[schemas.ADMISSIONS].names
    )


def make_staffing_row(
    year, facility_number, facility_name, county, control_type, hours
) -> tuple:
    return (
        year,
        facility_number,
        facility_name,
        None,
        None,
        county,
        control_type,
        "Nursing",
        hours,
        1.0,
    )


INPUT_TABLES = {
    schemas.CUSTOMERS: [
        (1, "K1", "Ann", "Old", "S", None, JAN),
        (1, "K1", " Ann", "Lee", "M", None, FEB),
        (2, "k1 ", "Bo", "Ek", "M", "M", JAN),
        (3, None, " ", "Ng", "M", "M", JAN),
        (4, None, "Di", "Oz", "M", None, JAN),
    ],
    schemas.DEMOGRAPHICS: [("NASK1", JAN, "F"), ("K1", FAR_OFF, "Female")],
    schemas.LOCATIONS: [("K-1", "DE"), ("K-1", "Germany")],
    schemas.CATEGORIES: [("AA_BB", "Bikes", "Road", "No")],
    schemas.PRODUCTS: [
        (1, "AA-BB-P1", "Old", 5, "R", datetime(2024, 1, 1), None),
        (2, "AA-BB-P1", "Old", None, "R", NOON, None),
        (2, "AA-BB-P1", "New", 7, "R", datetime(2024, 3, 1), None),
        (3, "AA-BB-P2", "Twin", 1, "M", None, None),
        (4, "CC-DD-P2", "Twin", 1, "M", None, None),
        (None, None, "Lost", 9, None, None, None),
    ],
    schemas.SALES: [
        ("O1", "P1", 3, 20240101, 20240301, 20240201, 20, 2, 10),
        ("O1", "P1", 3, 20240101, 20240301, 20240201, 20, 2, 10),
        ("o1 ", "p2", None, 20240101, 20240101, 20240101, 9, 2, 3),
        ("O2", "P1", 3, 20240301, 20240301, 20240301, 12, 1, -12),
        ("O2", "P9", 8, 20240301, 19990101, 0, None, 1, None),
        ("O3", "P1", None, 2024, 20240230, 20240301, 10, 1, 10),
    ],
    schemas.ADMISSIONS: [
        make_admission_row(
            sno="1",
            mrd_no="7",
            doa="1/1/2024",
            dod="1/2/2024",
            duration_of_stay=2,
            hb="9,5",
            gender=" m",
        ),
        make_admission_row(
            sno="2", mrd_no="7", doa="1/1/2024", dod="1/2/2024", duration_of_stay=2
        ),
        make_admission_row(
            sno="3",
            mrd_no="7",
            doa="1/2/2024",
            dod="2024-01-03",
            duration_of_stay=2,
            age=999,
            hb=" 9.5",
        ),
        make_admission_row(
            sno="4",
            mrd_no="8",
            doa="1/5/2024",
            dod="1/5/2024",
            duration_of_stay=6,
            dm=None,
        ),
    ],
    schemas.STAFFING: [
        make_staffing_row(2020, 1, "OAK CARE", "North", "Public", 10),
        make_staffing_row(2020, 1, "OAK CARE", "North", "Public", 10),
        make_staffing_row(2021, 1, " ELM - A", "North", " ", 5),
        make_staffing_row(2021, None, "ELM-A", "North", None, None),
        make_staffing_row(2020, None, None, "Statewide", None, 11),
    ],
    schemas.NAME_RULES: [(1, "OAK", "OAK UNITED")],
    schemas.PATIENTS: [("P1", 30, "Yes"), ("P1", 20, "No"), ("P2", 40, "No")],
    schemas.SERVICES: [("P1", "Lab", *["Yes"] * 9)],
    schemas.DELIVERY: [
        *awkward.make_file_lines(
            schemas.LOCATIONS,
            "locations",
            ["header", "K-1,US", "K-5,DE", "K-6,", "torn"],
        ),
        *awkward.make_file_lines(
            schemas.DEMOGRAPHICS, "people", ["header", "NASK5,2025-01-02,M"]
        ),
        *awkward.make_file_lines(
            schemas.PRODUCTS, "products", ["header", "5,AA-BB-P5,Five,1,R,2024-12-01,"]
        ),
        *awkward.make_file_lines(
            schemas.SALES,
            "sales",
            ["header", "O2,P1,1,20241201,20241201,20241201,1,1,1"],
        ),
    ],
}

# Maps each job name to the columns to select and the expected rows.
EXPECTED_RESULTS = {
    "product_cost_changes": (
        "prd_cost next_cost next_stated_cost",
        [
            (5, None, 7),
            (None, 7, 7),
            (7, None, None),
            (1, None, None),
            (1, None, None),
            (9, None, None),
        ],
    ),
    "preview_gender_fallback": ("*", [("n/a", "Female", 1)]),
    "shared_customer_numbers": ("*", [("K1", 2)]),
    "orders_with_several_customers": ("*", [("O1", 1, 1), ("O2", 2, 0)]),
    "raw_row_counts": ("row_count", [5, 6, 6, 2, 2, 1]),
    "newest_raw_customers": ("cst_lastname", ["Lee", "Ek", "Ng", "Oz"]),
    "nameless_customers": ("cst_id", [3]),
    "customer_sources": ("cst_id", [1, 1, 1, 1, 2, 2, 2, 2, 3, 4]),
    "customer_history": ("valid_until", [date(2024, 1, 31), None, None, None, None]),
    "customers_by_status_and_gender": (
        "*",
        [("Married", "Male", 2), ("Married", "n/a", 2)],
    ),
    "customers_by_country": ("*", [("Germany", 8), ("n/a", 2)]),
    "gender_conflicts": ("*", [(2, "Male", "Female")]),
    "locations_with_country_code": ("*", [("K-1", "DE")]),
    "births_after_today": ("bdate", [FAR_OFF]),
    "cleaned_product_id_violations": ("prd_id row_count", [(None, 1), (2, 2)]),
    "product_id_history": ("prd_nm flag_last", [("New", 1), ("Old", 2)]),
    "ranked_product_versions": (
        "prd_cost flag_last",
        [(7, 1), (None, 2), (5, 3), (1, 1), (1, 1), (9, 1)],
    ),
    "numbers_in_several_categories": ("*", [("P2", 2)]),
    "categorized_versions": ("cat", ["Bikes"] * 4 + [None] * 2),
    "current_products": ("prd_nm", ["New", "Twin", "Twin", "Lost"]),
    "current_products_view": ("prd_nm", ["New", "Twin", "Twin", "Lost"]),
    "versions_ending_per_day": ("*", [(date(2024, 1, 31), 1), (date(2024, 2, 29), 1)]),
    "versions_per_product_line": ("*", [("Road", 3), ("Mountain", 2), ("n/a", 1)]),
    "product_lines_by_category": ("prd_line", ["Road", "Mountain", "Mountain", "n/a"]),
    "surplus_sales_lines": ("sls_order_num row_num", [("O1", 2)]),
    "invalid_sales_lines": ("sls_price", [3, -12, None]),
    "sales_defects": (
        "*",
        [("none", 3), ("inconsistent", 1), ("not_positive", 1), ("missing", 1)],
    ),
    "amount_discrepancies": ("*", [("o1 ", 3, 0.5), ("O2", 24, -2.0)]),
    "unrepaired_measures": ("sls_quantity", [1]),
    "order_date_lengths": ("*", [(8, 5), (4, 1)]),
    "implausible_ship_dates": ("sls_ship_dt", [date(1999, 1, 1)]),
    "lines_shipped_before_order": ("sls_prd_key", ["P9"]),
    "lines_shipped_late": ("sls_order_num", ["O1", "O1"]),
    "sales_of_unknown_customers": ("sls_cust_id", [None, None, 8]),
    "fact_key_trail": (
        "customer_id product_id",
        [*[(3, 2)] * 3, (None, 2), (None, 3), (None, 4), (None, None)],
    ),
    "order_lines": ("sales", [20, 20, 6, 12, None, 10]),
    "order_register": (
        "*",
        [(1, "O1", JAN, 46), (2, "O2", MAR, 12), (3, "O3", None, 10)],
    ),
    "lines_per_order_day": ("*", [(JAN, 3), (MAR, 2), (None, 1)]),
    "price_list": ("*", [("P1", 12, 1), ("P1", 10, 3), ("P2", 3, 1)]),
    "preview_name_trimming": ("*", [(" Ann", "Ann", 1), (" ", "", 1)]),
    "preview_crm_codes": (
        "new_value row_count",
        [("Single", 1), ("Married", 4), ("Male", 2), ("n/a", 3)],
    ),
    "preview_erp_genders": ("*", [("F", "Female", 1)]),
    "preview_countries": ("*", [("DE", "Germany", 1)]),
    "preview_demographic_keys": ("*", [("NASK1", "K1", 1)]),
    "preview_location_keys": ("*", [("K-1", "K1", 2)]),
    "preview_birthdates": ("*", [(FAR_OFF, None, 1)]),
    "preview_category_ids": ("*", [("AA-BB", "AA_BB", 4), ("CC-DD", "CC_DD", 1)]),
    "preview_product_keys": (
        "cat_id new_value row_count",
        [("AA_BB", "P1", 3), ("AA_BB", "P2", 1), ("CC_DD", "P2", 1)],
    ),
    "preview_default_costs": ("*", [(None, 0, 1)]),
    "preview_start_days": ("*", [(NOON, FEB, 1)]),
    "preview_sales_product_keys": ("*", [("p2", "P2", 1)]),
    "preview_zero_dates": ("*", [(0, None, 1)]),
    "preview_lost_dates": ("old_value", [0, 2024, 20240230]),
    "preview_price_signs": ("*", [(-12, 12, 1)]),
    "preview_implied_prices": ("*", [(3, 4, 1), (-12, 12, 1)]),
    "preview_amount_repairs": ("*", [(9, 6, 1)]),
    "preview_price_repairs": ("*", [(-12, 12, 1)]),
    "bronze_products": ("prd_nm", ["Five"]),
    "silver_locations_append": ("cntry", ["Germany"] * 3 + ["United States", "n/a"]),
    "silver_demographics_refresh": (
        "*",
        [("K5", SECOND_LOAD.date(), "Male", SECOND_LOAD)],
    ),
    "sales_lines_per_load": ("*", [(FIRST_LOAD, 6), (SECOND_LOAD, 1)]),
    "sales_quality_gate": (
        "faults",
        [
            *[None] * 3,
            "unknown_customer,ambiguous_product",
            "missing_date,shipped_before_order,bad_measures,unknown_customer,unknown_product",
            "missing_date,unknown_customer",
        ],
    ),
    "customer_cohort_retention": (
        "*",
        [(JAN, 0, 1, 1, 1.0, 40, 40), (JAN, 2, 1, 1, 1.0, 12, 52)],
    ),
    "master_data_change_log": (
        "version_no old_value new_value",
        [
            (2, "Ann", " Ann"),
            (2, "Old", "Lee"),
            (2, "S", "M"),
            (2, "5", None),
            (3, None, "7"),
            (3, "Old", "New"),
        ],
    ),
    "staffing_filings": ("productive_hours", [10, 10, 5, None, 11]),
    "staffing_working_copy": ("productive_hours", [10, 10, 5, None, 11]),
    "distinct_filings": ("productive_hours", [10, 5, None, 11]),
    "numbered_filings": ("row_num", [1, 2, 1, 1, 1]),
    "filings_by_hours": ("productive_hours", [None, 10, 10, 5]),
    "facility_directory": ("*", [(1, 2021, " ELM - A", "North", " ")]),
    "statewide_totals": ("productive_hours", [11]),
    "facility_hours_total": ("*", [25]),
    "yearly_control_totals": (
        "year stated detail status",
        [(2020, 11, 10, "mismatch"), (2021, None, 5, "incomplete")],
    ),
    "filings_without_owner": ("county_name", ["North", "Statewide"]),
    "filings_without_facility_number": ("facility_name", ["ELM-A"]),
    "facility_spellings": ("*", ["OAK CARE", " ELM - A", "ELM-A", None]),
    "filings_matching_rules": ("rule_no facility_name", [(1, "OAK CARE")] * 2),
    "facility_name_changes": (
        "*",
        [("OAK CARE", "OAK UNITED", 2), (" ELM - A", "ELM - A", 1)],
    ),
    "remaining_name_variants": ("facility_name", ["ELM - A", "ELM-A"]),
    "staffing_trimmed_copy": (
        "facility_name",
        ["OAK CARE", "OAK CARE", "ELM - A", "ELM-A", None],
    ),
    "staffing_nulled_owners_copy": ("type_of_control", ["Public"] * 2 + [None] * 3),
    "incomplete_admissions": ("sno", ["4"]),
    "stays_against_mean": ("excess_days", [-1, -1, -1, 3]),
    "stay_z_scores": ("round(z_score,9)", [-0.5, -0.5, -0.5, 1.5]),
    "age_outliers": ("sno", []),
    "admissions_daily_census": (
        "day(census_date) patients arrivals departures",
        [(1, 1, 1, 0), (2, 1, 0, 0), (3, 1, 0, 1), (4, 0, 0, 0), (5, 1, 1, 1)],
    ),
    "patient_label_duplicates": (
        "age duplicate_status",
        [(20, "Unique"), (30, "Duplicate"), (40, "Unique")],
    ),
    "patient_services": ("age services", [(20, "Lab"), (30, "Lab")]),
    "service_value_domains": ("value", ["Lab"] + ["Yes"] * 9),
    "medical_services_first_load": ("patient_id", ["P1"]),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("by_hand"), INPUT_TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the jobs concurrently, since Spark is mostly idle on inputs this small."""
    jobs, pool = all_jobs(), ThreadPoolExecutor(6)

    def run_job(name: str) -> list[tuple]:
        return collect_sorted(
            jobs[name](spark, data_dir).selectExpr(EXPECTED_RESULTS[name][0].split())
        )

    yield {name: pool.submit(run_job, name) for name in EXPECTED_RESULTS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == sort_rows(
        row if isinstance(row, tuple) else (row,) for row in EXPECTED_RESULTS[name][1]
    )


def test_drift_report_for_string_and_numeric_columns(spark, data_dir):
    report = (
        all_jobs()["delivery_drift_report"](spark, data_dir)
        .drop("table_name")
        .collect()
    )
    metrics_by_column = {row[0]: row[1:] for row in report}
    assert metrics_by_column["cntry"] == (2, 3, 0, 1, 1, 0.5)
    assert metrics_by_column["prd_cost"] == (6, 1, 1, 0, 0, pytest.approx(0.6))
    assert metrics_by_column["cst_key"] == (5, 0, 2, 0, 0, None)


def test_clean_admissions_records_duplicates_and_discarded_values(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        tables = cleaning.clean_admissions(
            read_input(spark, data_dir, schemas.ADMISSIONS), str(tmp_path)
        )
    assert collect_sorted(
        tables.read(cleaning.CLEAN).select(
            "sno", "age", "gender", "dm", "hb", "discarded_values"
        )
    ) == [
        ("1", 50, "M", False, None, 1),
        ("3", None, "F", False, 9.5, 1),
        ("4", 50, "F", None, None, 0),
    ]
    assert collect_sorted(tables.read(cleaning.DUPLICATES)) == [
        INPUT_TABLES[schemas.ADMISSIONS][1]
    ]
    discarded_df = tables.read(cleaning.DISCARDS).select(
        "sno", "column_name", "raw_value"
    )
    assert collect_sorted(discarded_df) == [("1", "hb", "9,5"), ("3", "age", "999")]
