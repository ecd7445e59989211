"""Compare Spark results with DuckDB reference results computed from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.schemas import INPUT_SCHEMAS


def query_tables(data_dir: str | Path, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return pa.table(conn.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert _columns(actual) == _columns(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (value is not None, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
