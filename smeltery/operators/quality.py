"""Data quality checks. Each returns its findings as a DataFrame without modifying the input."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from smeltery.functions.dates import int_date_error
from smeltery.functions.expressions import any_of, explode_matching_labels
from smeltery.functions.measures import (
    violates_measure_rule,
    repair_amount,
    repair_price,
)
from smeltery.functions.text import has_outer_space
from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.shaping import cells, count_by
from smeltery.runtime.sizing import limit_groups_per_task


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count``."""
    return count_by(df, *keys).filter(
        (F.col("row_count") > 1) | any_of([F.isnull(key) for key in keys])
    )


def untrimmed_values(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return each column's distinct untrimmed values, with leading/trailing space flags and row counts."""
    value = F.col("value")
    return count_by(
        cells(df, col_names).filter(has_outer_space(value)),
        "column_name",
        value.alias("raw_value"),
        value.startswith(" ").alias("leading_space"),
        value.endswith(" ").alias("trailing_space"),
    )


def unexpected_nulls(
    df: DataFrame, col_name: str, is_null_expected: Column
) -> DataFrame:
    """Return the rows where ``col_name`` is null and ``is_null_expected`` is false (not null)."""
    return df.filter(F.isnull(col_name) & ~is_null_expected)


def invalid_int_dates(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return each column's invalid ``yyyyMMdd`` integers. The placeholder 0 is reported as null."""
    value = F.col("value")
    value_counts = count_by(cells(df, col_names), "column_name", "value")
    return value_counts.select(
        "column_name",
        F.nullif(value, F.lit(0)).alias("bad_value"),
        int_date_error(value).alias("reason"),
        "row_count",
    ).dropna(subset=["reason"])


def dates_out_of_range(
    df: DataFrame, col_name: str, min_date: date, today: date
) -> DataFrame:
    """Return the distinct dates that are ``too_old`` or in the ``future``. The valid range is inclusive."""
    reason = F.when(F.col(col_name) < min_date, "too_old").otherwise("future")
    return count_by(
        df.filter(~F.col(col_name).between(min_date, today)),
        col_name,
        reason.alias("reason"),
    )


def measure_violations(
    df: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return the distinct combinations that violate the measure rule, with their repaired values."""
    measures = [F.col(col_name) for col_name in (amount_col, quantity_col, price_col)]
    return (
        df.filter(violates_measure_rule(*measures))
        .select(*measures)
        .distinct()
        .select(
            F.col(amount_col).alias(f"old_{amount_col}"),
            quantity_col,
            F.col(price_col).alias(f"old_{price_col}"),
            repair_amount(*measures).alias(amount_col),
            repair_price(*measures).alias(price_col),
        )
    )


def dangling_keys(fact_df: DataFrame, dim_df: DataFrame, join_key: str) -> DataFrame:
    """Return the foreign keys, including null, that match no dimension row, with their ``row_count``."""
    return count_by(fact_df, join_key).join(
        dim_df.select(join_key).distinct(), join_key, "left_anti"
    )


def orphans(
    fact_df: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return one row per fact row and ``missing_dimension`` for which its key is null or unmatched.

    ``dimensions`` maps each dimension name to its DataFrame and join key. The fact table is joined
    only to the unmatched keys, which are usually few enough to avoid a shuffle.
    """
    lookups, orphan_conditions = [], {}
    for dim_name, (dim_df, join_key) in dimensions.items():
        unmatched_keys = dangling_keys(fact_df, dim_df, join_key)
        lookups.append(
            Lookup(
                unmatched_keys,
                F.col(join_key),
                F.col(join_key),
                [F.lit(True).alias(f"_not_in_{dim_name}")],
            )
        )
        orphan_conditions[dim_name] = F.isnull(join_key) | F.col(f"_not_in_{dim_name}")
    return (
        enrich(fact_df, *lookups)
        .filter(any_of(list(orphan_conditions.values())))
        .select(
            explode_matching_labels(orphan_conditions).alias("missing_dimension"),
            *fact_df.columns,
        )
    )


def key_overlap(keys_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct non-null keys that are ``in_both`` sources, ``left_only`` or ``right_only``.

    ``keys_df`` is the union of both sources, with the columns ``key`` and ``is_left``. The ``by``
    columns identify separate comparisons, allowing them to share one shuffle.
    """
    in_left, in_right = F.col("left"), F.col("right")
    overlap = (
        keys_df.dropna(subset=["key"])
        .groupBy(*by, "key")
        .agg(
            F.bool_or("is_left").alias("left"),
            F.bool_or(~F.col("is_left")).alias("right"),
        )
        .groupBy(*by)
        .agg(
            F.count_if(in_left & in_right).alias("in_both"),
            F.count_if(~in_right).alias("left_only"),
            F.count_if(~in_left).alias("right_only"),
        )
    )
    return limit_groups_per_task(overlap, keys_df)


def reconcile_totals(
    df: DataFrame, keys: Sequence[str], measure_col: str, is_total: Column
) -> DataFrame:
    """Compare the total rows embedded in a table with the sum of its detail rows, per group.

    Rows where ``is_total`` is null are summed separately as ``unassigned``.
    """

    def sum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(measure_col)))

    difference = F.col("stated") - F.col("detail")
    status = F.when(difference == 0, "match").when(difference != 0, "mismatch")
    return (
        df.groupBy(*keys)
        .agg(
            F.count_if(is_total).alias("total_rows"),
            sum_if(is_total).alias("stated"),
            sum_if(~is_total).alias("detail"),
            sum_if(is_total.isNull()).alias("unassigned"),
        )
        .withColumns(
            {"difference": difference, "status": status.otherwise("incomplete")}
        )
    )


def enforce_max_length(
    df: DataFrame, schema: StructType, max_length: int | None
) -> DataFrame:
    """Add a lazy check that fails the job if a string column in ``schema`` exceeds ``max_length``."""
    if max_length is None:
        return df

    def check_length(col_name: str) -> Column:
        length_error = F.raise_error(
            f"{col_name} holds text of more than {max_length} characters"
        )
        return F.when(F.length(col_name) > max_length, length_error).otherwise(
            F.col(col_name)
        )

    return df.withColumns(
        {
            field.name: check_length(field.name)
            for field in schema
            if field.dataType == StringType()
        }
    )
