"""Backfill a streaming job by replaying existing tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smeltery.runtime.paths import SharedPath
from smeltery.runtime.scratch import create_scratch_folder
from smeltery.runtime.sizing import estimate_size_bytes, get_shuffle_partitions
from smeltery.sources.inputs import read_input
from smeltery.streaming.running import run_available_now

_BYTES_PER_TASK = 32 << 20
_TASKS_PER_CORE = 8


class Backfill:
    """Streams the tables in ``data_dir`` in at least ``batches`` micro-batches, with output under ``folder``.

    Each micro-batch reads at most ``batch_bytes`` of files, by default enough for a few tasks per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        batches: int = 3,
        batch_bytes: int | None = None,
    ):
        self.folder = create_scratch_folder(spark, "backfill")
        self._spark = spark
        self._data_dir = data_dir
        self._batches = batches
        self._tasks = spark.sparkContext.defaultParallelism
        self._batch_bytes = (
            batch_bytes or _TASKS_PER_CORE * _BYTES_PER_TASK * self._tasks
        )

    def stream(self, table_name: str) -> DataFrame:
        """Return an input table as a stream, reading it in place if it has enough files."""
        df = read_input(self._spark, self._data_dir, table_name)
        self._tasks = max(self._tasks, estimate_size_bytes(df) // _BYTES_PER_TASK)
        source_path = SharedPath(self._spark, self._data_dir) / f"{table_name}.parquet"
        if len(df.inputFiles()) < self._batches or not source_path.exists():
            source_path = self.folder / "arrivals" / table_name
            rows_per_file = math.ceil(df.count() / self._batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                str(source_path)
            )
            df = self._spark.read.schema(df.schema).parquet(str(source_path))
        batch_bytes = max(
            1, min(self._batch_bytes, estimate_size_bytes(df) // self._batches)
        )
        reader = self._spark.readStream.schema(df.schema)
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            str(source_path)
        )

    def run(self, writer: DataStreamWriter) -> StreamingQuery:
        """Run ``writer`` until all available input has been processed."""
        state_partitions = min(self._tasks, get_shuffle_partitions(self._spark))
        return run_available_now(
            self._spark, writer, self.folder / "checkpoint", state_partitions
        )
