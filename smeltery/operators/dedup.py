"""Find, label and remove duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.windows import number_rows_by_group
from smeltery.runtime.sizing import rows_per_task, get_shuffle_partitions


def keep_latest(
    rows: DataFrame, keys: Sequence[str], version: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, treating null as lowest.

    Ties are broken by the highest values of the other columns from left to right, so the result is
    independent of input order. ``aggregates`` are computed over all rows of the key. Using an
    aggregation reduces hot keys before the shuffle and also supports streaming DataFrames.
    """
    sort_cols = [
        version,
        *(name for name in rows.columns if name not in (*keys, version)),
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*sort_cols)).alias("_latest"), *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
        .select(*rows.columns, *aggregates)
    )


def label_duplicates(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``duplicate_status``: ``Unique`` on one row per key and ``Duplicate`` on the others.

    The row with the lowest ``order_col`` is ``Unique``. The other columns break ties; nulls sort last.
    """
    sort_cols = [
        order_col,
        *(name for name in rows.columns if name not in (*keys, order_col)),
    ]
    numbered = number_rows_by_group(
        rows, keys, [F.asc_nulls_last(name) for name in sort_cols], "_entry"
    )
    status = F.when(F.col("_entry") == 1, "Unique").otherwise("Duplicate")
    return numbered.withColumn("duplicate_status", status).drop("_entry")


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that ``distinct`` would remove, with ``row_num`` from 2 to their number of copies."""
    return number_duplicates(rows, skip=1)


def number_duplicates(rows: DataFrame, skip: int = 0) -> DataFrame:
    """Number the exact copies of each row in ``row_num``, omitting the first ``skip``.

    Copies are counted rather than shuffled. The counts are then exploded in chunks distributed
    across all partitions, since a single row may have billions of copies.
    """
    spark = rows.sparkSession
    chunk_size = rows_per_task(spark)
    copies, start = F.col("_copies"), F.col("_first")
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .filter(copies > skip)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(skip + 1), copies, F.lit(chunk_size)))
        )
        .repartition(get_shuffle_partitions(spark), *rows.columns, "_first")
        .withColumn(
            "row_num",
            F.explode(F.sequence(start, F.least(start + chunk_size - 1, copies))),
        )
        .drop("_copies", "_first")
    )
