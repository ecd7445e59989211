"""Input size estimates and per-task limits, used to choose between equivalent query plans."""

import math
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from smeltery.runtime.scratch import materialize
from smeltery.runtime.session import overriding

ROWS_PER_TASK_SETTING = "spark.smeltery.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

SMALL_INPUT_SETTING = "spark.smeltery.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 10 * 2**20

# Minimum in-memory size of a broadcast row, regardless of file compression.
_MIN_ROW_BYTES = 8

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_SHUFFLE_PLAN_PATTERNS = (
    "AGGREGATE",
    "JOIN",
    "WINDOW",
    "SORT",
    "REPARTITION_OPERATION",
)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to assign to a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: compressed size for file scans, an overestimate after joins."""
    return int(str(_get_optimized_plan(df).stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough, in bytes and row count, to ignore skew and recomputation."""
    spark = df.sparkSession
    max_bytes = int(spark.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)))
    return estimate_size_bytes(df) <= max_bytes and _count_rows_from_footers(
        df
    ) <= rows_per_task(spark)


def check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``df``, with a join hint if needed, and whether Spark will broadcast it.

    Spark only considers compressed size. If the row count implies an in-memory size above the
    broadcast threshold, a sort-merge hint is added to prevent the broadcast.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(df) > threshold:
        return df, False
    if _count_rows_from_footers(df) * _MIN_ROW_BYTES > threshold:
        return df.hint("merge"), False
    return df, True


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse if it is large and its plan requires a shuffle.

    Intended for operators that accept arbitrary input. Callers that know their input should use
    ``materialize`` directly.
    """
    return df if is_small(df) or not _requires_shuffle(df) else materialize(df)


def limit_groups_per_task(aggregated_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Compute an aggregation of a narrow ``source_df`` with about ``rows_per_task`` groups per task.

    Spark sizes tasks by compressed bytes, but short keys take many times more space in a hash table.
    """
    if is_small(source_df):
        return aggregated_df
    spark = source_df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(source_df.count() / rows_per_task(spark)),
    )
    task_bytes = rows_per_task(spark) * _MIN_ROW_BYTES
    with overriding(
        spark, _INITIAL_PARTITIONS_SETTING, str(num_partitions)
    ), overriding(spark, _ADVISORY_PARTITION_SIZE_SETTING, str(task_bytes)):
        return materialize(aggregated_df)


def _requires_shuffle(df: DataFrame) -> bool:
    tree_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    plan = _get_optimized_plan(df)
    return any(
        plan.containsPattern(tree_pattern.withName(name))
        for name in _SHUFFLE_PLAN_PATTERNS
    )


def _count_rows_from_footers(df: DataFrame) -> float:
    """Count the rows in a small input's files from their Parquet footers. Return infinity for other formats."""
    files = df.inputFiles()
    if not all(file.endswith(".parquet") for file in files):
        return math.inf
    if all(file.startswith("file:") for file in files):
        return sum(
            pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in files
        )
    return df.sparkSession.read.schema("_ int").parquet(*map(unquote, files)).count()


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
