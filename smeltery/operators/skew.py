"""Hot-key detection and salting, shared by the operators that split a group across tasks.

The detected keys only affect how rows are partitioned, never the results.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.runtime.sizing import is_small, rows_per_task, get_shuffle_partitions

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# Expected sample count for a key that exactly fills one task, giving a sampling error of about 10%.
_SAMPLED_ROWS_PER_TASK = 100

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows for one task, each mapped to its number of salt buckets."""

    parts: Mapping[object, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.parts)

    def include(self, key: Column) -> Column:
        """Return whether ``key`` is hot. The result is never null, and null itself can be a hot key."""
        return _is_one_of(key, self.parts)

    def own_part(self, key: Column, salt_cols: Sequence[str] = ()) -> Column:
        """Return the salt for a row on the skewed side, based on its input partition and ``salt_cols``.

        Unlike a random salt, this is deterministic across task retries. Unlike a row hash, it
        distributes exact duplicates and does not prevent column pruning.
        """
        partition_id = F.spark_partition_id()
        return F.pmod(
            F.hash(partition_id, *salt_cols) if salt_cols else partition_id,
            self._parts_of(key),
        )

    def every_part(self, key: Column) -> Column:
        """Replicate a row to every salt bucket, so that it can be matched with all rows of its key."""
        return F.explode(F.sequence(F.lit(0), self._parts_of(key) - 1))

    def _parts_of(self, key: Column) -> Column:
        keys_by_bucket_count: dict[int, list] = {}
        for value, bucket_count in self.parts.items():
            keys_by_bucket_count.setdefault(bucket_count, []).append(value)
        cases = [
            F.when(_is_one_of(key, values), bucket_count)
            for bucket_count, values in keys_by_bucket_count.items()
        ]
        return F.coalesce(*cases, F.lit(1))


def find_hot_keys(df: DataFrame, key: Column) -> HotKeys:
    """Return the values of ``key`` with too many rows for one task, estimated from a small sample."""
    return find_hot_keys_per_column(df, [key])[0]


def find_hot_keys_per_column(df: DataFrame, keys: Sequence[Column]) -> list[HotKeys]:
    """Find the hot keys of each column in ``keys`` in a single pass over ``df``."""
    if not keys or is_small(df):
        return [HotKeys() for _ in keys]
    task_capacity = rows_per_task(df.sparkSession)
    max_tasks = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / task_capacity)
    col_names = [f"key_{i}" for i in range(len(keys))]
    grouping_col_name = F.coalesce(
        *(F.when(F.grouping(col_name) == 0, col_name) for col_name in col_names)
    )
    hot_key_rows = (
        df.select(*(key.alias(col_name) for key, col_name in zip(keys, col_names)))
        .sample(fraction=fraction, seed=0)
        .groupingSets([[col_name] for col_name in col_names], *col_names)
        .agg(
            grouping_col_name.alias("name"),
            (F.count("*") / (fraction * task_capacity)).alias("tasks"),
        )
        .filter(F.col("tasks") > 1)
        .orderBy(F.desc("tasks"))
        .take(MAX_HOT_KEYS * len(keys))
    )
    return [
        HotKeys(
            {
                row[col_name]: _salt_bucket_count(min(row.tasks, max_tasks))
                for row in hot_key_rows
                if row.name == col_name
            }
        )
        for col_name in col_names
    ]


def _salt_bucket_count(num_tasks: float) -> int:
    """Return a power-of-two bucket count, so that even a thousand keys have only a few distinct counts."""
    return _PARTS_PER_TASK * 2 ** math.floor(math.log2(num_tasks))


def _is_one_of(key: Column, values: Collection) -> Column:
    matches_non_null = key.isin([value for value in values if value is not None])
    return F.when(key.isNull(), None in values).otherwise(matches_non_null)
