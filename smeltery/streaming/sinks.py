"""Streaming table sinks with exactly-once semantics.

Spark may replay the last micro-batch after a restart. Tables track the committed batches of each
query, which makes replays idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smeltery.operators.dedup import keep_latest
from smeltery.runtime.paths import SharedPath
from smeltery.runtime.scratch import scratch_scope
from smeltery.schemas import LONG, extend_schema
from smeltery.sources.tables import BatchId, Table


def for_each_batch(
    stream: DataFrame, write_batch: Callable[[DataFrame, BatchId], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch and an ID stable across restarts.

    A batch's intermediate results are cleaned up once it is written.
    """

    def process_batch(rows: DataFrame, batch_number: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(rows.sparkSession):
            write_batch(rows, BatchId(query_id, batch_number))

    return stream.writeStream.foreachBatch(process_batch)


def append_once(table: Table, rows: DataFrame, batch: BatchId) -> None:
    """Append a micro-batch idempotently. Replayed batches are still evaluated to update the state store."""
    if table.holds(batch):
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, batch)


class UpsertTable:
    """A merge-on-read table with one current row per key. Write cost depends only on the changed rows.

    Changes are appended, and readers select the latest row per key. The table is compacted once more
    than ``most_batches`` batches have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | SharedPath,
        schema: StructType,
        keys: Sequence[str],
        most_batches: int = 64,
    ):
        self._changes = Table(spark, location, extend_schema(schema, batch_no=LONG))
        self._keys = list(keys)
        self._most_batches = most_batches

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest().drop("batch_no")

    def upsert(self, rows: DataFrame, batch: BatchId) -> None:
        """Insert or replace ``rows``, which must be unique by key."""
        append_once(
            self._changes, rows.withColumn("batch_no", F.lit(batch.number)), batch
        )
        if self._changes.pieces() > self._most_batches:
            self._changes.replace(self._newest())

    def following(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the results of a streaming aggregation grouped by this table's keys."""
        return for_each_batch(aggregated_df, self.upsert).outputMode("update")

    def _newest(self) -> DataFrame:
        return keep_latest(self._changes.read(), self._keys, "batch_no")
