"""DataFrame reshaping helpers shared by checks and reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def labelled_union(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def create_labels_df(
    spark: SparkSession, col_name: str, labels: Iterable[str]
) -> DataFrame:
    """Create one row per label, so that reports can include labels with no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(col_name)
    )


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the ``row_count`` grouped by ``keys``, or for the whole table if no keys are given."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def cells(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Unpivot ``col_names`` into rows of ``column_name`` and ``value``, keeping nulls."""
    return df.unpivot([], list(col_names), "column_name", "value")
