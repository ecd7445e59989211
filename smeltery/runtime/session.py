"""SparkSession helpers and recommended configuration. Jobs also run in any other session."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the fact table when all dimension partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single load generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to (reference count, original value).
_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("smeltery").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting and restore its original value on exit.

    Overrides are reference-counted across threads. The value is restored only when the last block
    exits, so that it is not reset between planning and execution of another thread's query.
    """
    with _overrides_lock:
        ref_count, original = _overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        spark.conf.set(key, value)
        _overrides[spark, key] = ref_count + 1, original
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original = _overrides.pop((spark, key))
            if ref_count > 1:
                _overrides[spark, key] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
