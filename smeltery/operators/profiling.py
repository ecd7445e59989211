"""Exact column profiling. Each column is read once, regardless of how many are profiled."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from smeltery.operators.shaping import cells, count_by, labelled_union, union_all
from smeltery.operators.windows import number_rows_by_group

_COLUMNS_PER_GROUP = 16


def value_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per column and ``value``, including null. Values are cast to string."""
    string_df = df.select([F.col(col_name).cast("string") for col_name in col_names])
    return count_by(cells(string_df, col_names), "column_name", "value")


def changed_values(df: DataFrame, before: Column, after: Column) -> DataFrame:
    """Preview a rule by returning each ``old_value`` it changes, its ``new_value`` and the ``row_count``."""
    changed = df.filter(~before.eqNullSafe(after))
    return count_by(changed, before.alias("old_value"), after.alias("new_value"))


def ranked_value_counts(
    df: DataFrame, col_names: Sequence[str], descending: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_counts`` with a per-column ``value_rank``, treating null as the largest value.

    Integer columns are sorted numerically and are the only ones allowed in ``descending``.
    """
    integer_cols = [
        col_name
        for col_name in col_names
        if isinstance(df.schema[col_name].dataType, IntegralType)
    ]
    if not set(descending) <= set(integer_cols):
        raise ValueError("only integer columns can be ranked in descending order")
    column = F.col("column_name")
    value = F.col("value")
    direction = F.when(column.isin(list(descending)), -1).otherwise(1)
    numeric_value = F.when(column.isin(integer_cols), value.try_cast("decimal(20, 0)"))
    sort_keys = [
        value.isNull().cast("int") * direction,
        numeric_value * direction,
        value,
    ]
    return number_rows_by_group(
        value_counts(df, col_names), ["column_name"], sort_keys, "value_rank"
    )


def profile_columns(
    df: DataFrame, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per ``column_name``, using ``profile_fn`` to aggregate each column into a struct.

    Spark skips code generation for very wide aggregations, so wide tables are profiled in batches
    of columns. With a columnar file format, each value is still read only once.
    """
    col_names = df.columns
    batches = [
        col_names[i : i + _COLUMNS_PER_GROUP]
        for i in range(0, len(col_names), _COLUMNS_PER_GROUP)
    ]
    profiles = (
        profile_fn(df.select(batch)).unpivot([], batch, "column_name", "figures")
        for batch in batches
    )
    return union_all(profiles).select("column_name", "figures.*")


def missing_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``row_count``, ``null_count`` and ``blank_count`` (empty or only spaces)."""
    row_count = F.count("*").alias("row_count")

    def build_metrics(col_name: str) -> Column:
        is_string = isinstance(df.schema[col_name].dataType, StringType)
        blank_count = F.count_if(F.trim(col_name) == "" if is_string else F.lit(False))
        return F.struct(
            row_count,
            F.count(col_name).alias("filled"),
            blank_count.alias("blank_count"),
        ).alias(col_name)

    counts = profile_columns(
        df, lambda batch_df: batch_df.agg(*map(build_metrics, batch_df.columns))
    )
    null_count = (F.col("row_count") - F.col("filled")).alias("null_count")
    return counts.select("column_name", "row_count", null_count, "blank_count")


def column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count``, ``null_count`` and exact ``distinct_count`` per table and column."""

    def unpivot_with_weights(df: DataFrame) -> DataFrame:
        string_df = df.select(
            *(F.col(col_name).cast("string") for col_name in df.columns)
        )
        # Add a zero-weight row so that an empty table's columns still appear in the report.
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            F.lit(0).alias("_weight")
        )
        return (
            string_df.withColumn("_weight", F.lit(1))
            .unionByName(placeholder, allowMissingColumns=True)
            .unpivot("_weight", df.columns, "column_name", "value")
        )

    return (
        labelled_union(
            "table_name",
            {table_name: unpivot_with_weights(df) for table_name, df in tables.items()},
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("_weight").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("_weight")).otherwise(0)).alias(
                "null_count"
            ),
            F.count_distinct("value").alias("distinct_count"),
        )
    )
