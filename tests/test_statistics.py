"""Tests for outlier detection edge cases and sketch accuracy against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from smeltery.definitions import SqlDefinitions
from smeltery.operators.outliers import sigma_clipping, z_score_outliers
from smeltery.plans.warehouse import estimates
from smeltery.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    SALES,
    SALES_MEASURE_COLUMNS,
)
from tests.awkward import make_df
from tests.comparison import query_tables, collect_sorted
from tests.sessions import create_isolated_session


@pytest.fixture(params=["large", "awkward_dir", "empty_dir"])
def data_dir(request, data_root) -> str:
    is_large = request.param == "large"
    return (
        str(data_root / "sf0.1") if is_large else request.getfixturevalue(request.param)
    )


@pytest.fixture(scope="module")
def unmerged(spark):
    """Return a session with AQE coalescing disabled, so sketches merge across many partitions, some empty."""
    return create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def column(data_dir: str, table_name: str, column_name: str) -> list:
    values = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[column_name])[
        column_name
    ]
    return values.drop_null().to_pylist()


def make_values_df(spark, values, data_type="int"):
    return make_df(spark, f"value {data_type}", [(value,) for value in values])


def test_z_score_uses_sample_stddev(spark):
    outliers = collect_sorted(
        z_score_outliers(make_values_df(spark, [1] * 19 + [101, None]), "value")
    )
    assert outliers == [(101, pytest.approx(4.248529))]


@pytest.mark.parametrize("values", [[], [5.0], [0.1] * 1001])
def test_z_score_finds_no_outliers_without_variance(spark, values):
    assert z_score_outliers(make_values_df(spark, values, "double"), "value").isEmpty()


def test_sigma_clipping_detects_masked_outliers(spark):
    passes_df = sigma_clipping(
        make_values_df(spark, [4, 5, 6] * 20 + [40, 10**9, None]), "value"
    )
    assert collect_sorted(
        passes_df.select("pass_no", "rows_in", "highest", "rows_removed")
    ) == [
        (1, 62, 10**9, 1),
        (2, 61, 40, 1),
        (3, 60, 6, 0),
    ]


def test_sigma_clipping_keeps_values_at_threshold(spark):
    passes_df = sigma_clipping(make_values_df(spark, [-3, 3] + [0] * 17), "value")
    assert collect_sorted(passes_df) == [(1, 19, -3, 3, 0.0, 1.0, 0)]


def test_approx_cardinality_is_within_tolerance(unmerged, data_dir):
    results = estimates.approx_column_cardinality(unmerged, data_dir).collect()
    assert len(results) == 72
    for row in results:
        values = column(data_dir, row.table_name, row.column_name)
        assert row.non_null_count == len(values)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_approx_heavy_keys_are_within_tolerance(unmerged, data_dir):
    total_rows = pq.read_metadata(f"{data_dir}/{SALES}.parquet").num_rows
    results = estimates.approx_heavy_keys(unmerged, data_dir).collect()
    assert all(row.total_rows == total_rows for row in results)
    for column_name in ("sls_cust_id", "sls_prd_key"):
        exact_counts = Counter(map(str, column(data_dir, SALES, column_name)))
        approx_counts = {
            row.key_value: row.approx_rows
            for row in results
            if row.column_name == column_name
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * total_rows
        } <= set(approx_counts)
        for key, estimate in approx_counts.items():
            assert exact_counts[key] >= 0.005 * total_rows
            assert abs(estimate - exact_counts[key]) <= 0.002 * total_rows


def test_approx_key_overlap_is_within_tolerance(unmerged, data_dir):
    def read_uppercase_keys(table_name: str, column_name: str) -> set[str]:
        return {key.upper() for key in column(data_dir, table_name, column_name)}

    keys_by_source = {
        "crm": {key.rstrip(" ") for key in read_uppercase_keys(CUSTOMERS, "cst_key")},
        "demographics": {
            key.removeprefix("NAS").rstrip(" ")
            for key in read_uppercase_keys(DEMOGRAPHICS, "cid")
        },
        "location": {
            key.replace("-", "").rstrip(" ")
            for key in read_uppercase_keys(LOCATIONS, "cid")
        },
    }
    results = estimates.approx_key_overlap(unmerged, data_dir).collect()
    assert len(results) == 3
    for row in results:
        left = keys_by_source[row.left_source]
        right = keys_by_source[row.right_source]
        assert (row.approx_left, row.approx_right) == pytest.approx(
            (len(left), len(right)), rel=0.03
        )
        assert abs(row.approx_both - len(left & right)) <= 0.03 * len(left | right)
        assert 0 <= row.approx_both <= min(row.approx_left, row.approx_right)


def test_approx_percentiles_are_within_rank_tolerance(unmerged, data_dir):
    sales = query_tables(data_dir, SqlDefinitions().statement("silver_sales"))
    years = [
        order_date and order_date.year
        for order_date in sales["sls_order_dt"].to_pylist()
    ]
    values_by_group = {}
    for measure in SALES_MEASURE_COLUMNS:
        for year, value in zip(years, sales[measure].to_pylist()):
            if value is not None:
                values_by_group.setdefault((year, measure), []).append(value)
    results = estimates.approx_measure_quantiles(unmerged, data_dir).collect()
    assert len(results) == len(values_by_group) * len(estimates.PERCENTILES)
    for row in results:
        values = sorted(values_by_group[row.order_year, row.measure_name])
        min_rank = bisect_left(values, row.approx_value) + 1
        max_rank = bisect_right(values, row.approx_value)
        rank_tolerance = 0.002 * len(values) + 1
        assert row.value_count == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= len(values) * row.pct / 100
            <= max_rank + rank_tolerance
        )
