"""Task retries after a mid-task failure, such as executor loss, do not change results."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.windows import number_rows
from smeltery.sources.tables import Table
from tests.comparison import collect_sorted


def inject_task_failures(df):
    """Wrap ``df`` so that tasks for odd-numbered partitions fail at the end of their first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_salted_join_numbering_and_append_survive_retries(as_if_large, tmp_path):
    key = F.col("key")
    skewed_df = as_if_large.range(300, numPartitions=4).select(
        F.least("id", F.lit(100)).alias("key")
    )
    labels_df = as_if_large.range(101).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    enriched_df = enrich(
        inject_task_failures(skewed_df), Lookup(labels_df, key, key, ["label"])
    )
    numbered_df = number_rows(inject_task_failures(enriched_df), ["key"], "number")
    table = Table(as_if_large, str(tmp_path), numbered_df.schema)
    table.append(inject_task_failures(numbered_df))
    assert collect_sorted(table.read()) == [
        (n + 1, min(n, 100), -min(n, 100)) for n in range(300)
    ]
