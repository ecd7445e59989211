"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from smeltery.runtime.paths import SharedPath, unique_name
from smeltery.runtime.session import overriding

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writer options for tabular data. Parquet v2 delta-encodes consecutive keys.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[SharedPath | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Create an empty folder under ``spark.checkpoint.dir`` that is kept until the application exits."""
    return _shared_folder(spark).new_temporary_folder(f"smeltery_{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage, fixes partition-dependent values, cleans up upstream shuffle files,
    and gives downstream joins an actual size instead of an estimate. The files are kept until the
    enclosing ``scratch_scope`` exits or, if there is none, until the application exits.
    """
    return _store(
        rows, _scope.get() or create_scratch_folder(rows.sparkSession, "step")
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large result for the duration of the block and delete it on exit."""
    with _shared_folder(rows.sparkSession).short_lived_folder(
        "smeltery_step"
    ) as folder:
        yield _store(rows, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote within the block."""
    with _shared_folder(spark).short_lived_folder("smeltery_scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _store(rows: DataFrame, folder: SharedPath) -> DataFrame:
    spark = rows.sparkSession
    path = str(folder / unique_name("rows"))
    with overriding(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> SharedPath:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if sc.master.partition("[")[0] == "local":
        return SharedPath(spark, tempfile.gettempdir())
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )
