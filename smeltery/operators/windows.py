"""Skew-tolerant window functions that stay distributed when one group dominates the table.

Spark evaluates each window partition in a single task. Non-skewed groups use a standard window.
Hot groups (or the whole table, when there are no keys) are range-partitioned into sorted slices,
processed in parallel and combined using one summary row per group and slice. Null keys form a
group, as they do in a standard window.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.functions.expressions import collection_literal
from smeltery.operators.skew import find_hot_keys
from smeltery.runtime.scratch import materialize
from smeltery.runtime.sizing import materialize_if_expensive

Ordering = Sequence[Column | str]

# Number of low bits monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def sort_rows(rows: DataFrame, order: Ordering) -> DataFrame:
    """Sort by ``order``, breaking ties by input partition so equal keys can spread across tasks."""
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def number_rows(
    rows: DataFrame, order: Ordering, output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive row number, ordered by ``order``, as the first column."""
    sliced = _sorted_slices(rows, order)
    slice_sizes = dict(sliced.groupBy("_slice").count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))),
        initial=start,
    )
    slice_offset = collection_literal(list(offsets), "array<bigint>")[F.col("_slice")]
    row_number = slice_offset + F.col("_position").bitwiseAND(2**_ROW_BITS - 1)
    return sliced.select(row_number.alias(output_col), *rows.columns)


def number_rows_by_group(
    rows: DataFrame, keys: Sequence[str], order: Ordering, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, ordered by ``order``."""

    def apply_unskewed(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(output_col, F.row_number().over(window).cast("long"))

    def apply_skewed(df: DataFrame) -> DataFrame:
        sliced = _sorted_slices(df, [*keys, *order])
        preceding_count = F.coalesce(
            F.sum("size").over(_before(keys, ["_slice"])), F.lit(0)
        )
        offsets = (
            sliced.groupBy(*keys, "_slice")
            .agg(F.count("*").alias("size"), F.min("_position").alias("first"))
            .select(
                *keys, "_slice", (preceding_count + 1 - F.col("first")).alias("_shift")
            )
        )
        return _join_summary(sliced, offsets, [*keys, "_slice"]).select(
            *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
        )

    return _dispatch_by_group_size(rows, keys, apply_unskewed, apply_skewed)


def with_preceding_sum(
    rows: DataFrame, keys: Sequence[str], order: Ordering, **values: Column
) -> DataFrame:
    """Add a per-group running sum of each of ``values``, excluding the current row and starting at 0.

    Every group is split into slices, so this is best suited to tables with a few large groups.
    """
    sliced = _sorted_slices(rows, [*keys, *order])
    offset_cols = {name: f"_inherited_{name}" for name in values}
    summary = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            "_slice",
            *(
                F.sum(name).over(_before(keys, ["_slice"])).alias(offset_cols[name])
                for name in values
            ),
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    slice_window = _before([*keys, "_slice"], ["_position"])
    totals = {
        name: F.zeroifnull(F.sum(value).over(slice_window))
        + F.zeroifnull(offset_cols[name])
        for name, value in values.items()
    }
    joined = _join_summary(sliced, summary, [*keys, "_slice"])
    return joined.select(
        *rows.columns, *(total.alias(name) for name, total in totals.items())
    )


def last_preceding_value(value: Column, keys: Sequence[str], order: Ordering) -> Column:
    """Return the window expression equivalent to ``carry_forward``, for groups that fit in one task."""
    return F.last(value, ignorenulls=True).over(_before(keys, order))


def carry_forward(
    rows: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` among the preceding rows in the group."""

    def apply_unskewed(df: DataFrame) -> DataFrame:
        return df.withColumn(output_col, last_preceding_value(value, keys, order))

    def apply_skewed(df: DataFrame) -> DataFrame:
        sliced = _sorted_slices(df, [*keys, *order])
        last_before_slice = last_preceding_value(F.col("last"), keys, ["_slice"])
        summary = (
            sliced.groupBy(*keys, "_slice")
            .agg(
                F.max_by(value, F.when(value.isNotNull(), F.col("_position"))).alias(
                    "last"
                )
            )
            .select(*keys, "_slice", last_before_slice.alias("_inherited"))
        )
        last_in_slice = last_preceding_value(value, [*keys, "_slice"], ["_position"])
        return _join_summary(sliced, summary, [*keys, "_slice"]).select(
            *df.columns, F.coalesce(last_in_slice, "_inherited").alias(output_col)
        )

    return _dispatch_by_group_size(rows, keys, apply_unskewed, apply_skewed)


def lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``value`` of the previous row in the group, even if it is null.

    Rows are sorted by the columns in ``order``, ascending with nulls first.
    """
    return _with_adjacent_value(
        rows, keys, [F.asc_nulls_first(column) for column in order], value, output_col
    )


def lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``value`` of the next row in the group; otherwise like ``lag``."""
    return _with_adjacent_value(
        rows, keys, [F.desc_nulls_last(column) for column in order], value, output_col
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add the aggregates in ``totals`` to each row, computed per group or globally if there are no keys."""
    aggregates = [total.alias(name) for name, total in totals.items()]
    if not keys:
        global_totals = rows.agg(F.struct(*aggregates)).scalar()
        return rows.withColumn("_totals", global_totals).select(
            *rows.columns, "_totals.*"
        )

    def apply_unskewed(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )

    def apply_skewed(df: DataFrame) -> DataFrame:
        return _join_summary(df, df.groupBy(*keys).agg(*aggregates), keys)

    return _dispatch_by_group_size(rows, keys, apply_unskewed, apply_skewed)


def _with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value``. Wrapping it in a struct stops ``carry_forward`` from skipping nulls."""
    shifted = carry_forward(
        rows, keys, order, F.struct(value.alias("value")), output_col
    )
    return shifted.withColumn(output_col, F.col(output_col)["value"])


def _dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    apply_unskewed: Callable[[DataFrame], DataFrame],
    apply_skewed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route all rows of each group to one of two equivalent transforms, based on whether its key is hot."""
    rows = materialize_if_expensive(rows)
    key_hash = F.xxhash64(*keys)
    hot_keys = find_hot_keys(rows, key_hash)
    if not hot_keys:
        return apply_unskewed(rows)
    is_hot = hot_keys.include(key_hash)
    return apply_unskewed(rows.filter(~is_hot)).unionByName(
        apply_skewed(rows.filter(is_hot))
    )


def _sorted_slices(rows: DataFrame, order: Ordering) -> DataFrame:
    """Sort ``rows`` and add the range partition ID ``_slice`` and a monotonically increasing ``_position``.

    The result is materialized because range bounds are sampled and would differ on recomputation.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(sort_rows(rows, order).withColumns(position_cols))


def _join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join ``summary``, whose size is bounded by the number of hot keys plus the number of slices."""
    keyed_summary = summary.withColumn("_group", F.struct(*keys)).drop(*keys)
    return rows.join(
        F.broadcast(keyed_summary), F.struct(*keys) == F.col("_group"), "left"
    ).drop("_group")


def _before(keys: Sequence[str], order: Ordering) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
