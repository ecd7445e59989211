"""Run streaming queries. The checkpoint must be on shared storage; reuse it to restart a query."""

from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smeltery.runtime.paths import SharedPath
from smeltery.runtime.session import overriding

# State grows with key cardinality, so store it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str | SharedPath,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``writer``, using ``STATE_SETTINGS`` as defaults for settings the session has not configured.

    ``state_partitions`` defaults to the session's shuffle partitions and is fixed on the first run.
    The query keeps its own copy of the config, so the session config is restored immediately.
    """
    overrides = {
        key: spark.conf.get(key, None) or value for key, value in STATE_SETTINGS.items()
    }
    if state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.enter_context(overriding(spark, key, value))
        return writer.option("checkpointLocation", str(checkpoint)).start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str | SharedPath,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Process all new input since ``checkpoint`` in micro-batches, then stop. Raises if a batch fails."""
    query = start(
        spark, writer.trigger(availableNow=True), checkpoint, state_partitions
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
