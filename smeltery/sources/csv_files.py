"""Read source CSV files, either as typed rows in fail-fast mode or as numbered raw lines."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from smeltery.operators.quality import enforce_max_length
from smeltery.operators.shaping import union_all
from smeltery.runtime.parallel import run_in_parallel
from smeltery.runtime.scratch import (
    PARQUET_WRITE_OPTIONS,
    materialize,
    create_scratch_folder,
)
from smeltery.runtime.sizing import is_small
from smeltery.schemas import LINES_SCHEMA
from smeltery.sources.csv_lines import CsvLayout

# Spark reads strings equal to nullValue as null, and nullValue defaults to the empty string.
_NO_NULL_MARKER = "\x00"

# Broadcast line offsets to avoid a shuffle for up to this many splits (over 100 TB at typical split sizes).
_MAX_BROADCAST_SPLITS = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    columns: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Read CSV files with the layout's schema, failing on the first malformed row or overlong string.

    Pass ``columns`` if the files have a different column order or only a subset of the columns;
    missing columns are filled with null. This uses Spark's built-in CSV reader and its parsing
    rules. Additional ``options``, such as ``multiLine``, are forwarded to the reader.
    """
    file_schema = StructType(
        [layout.schema[name] for name in columns or layout.schema.names]
    )
    quote = '"' if layout.quoted else ""
    df = spark.read.csv(
        path,
        schema=file_schema,
        header=layout.header,
        quote=quote,
        escape=quote,
        nullValue=_NO_NULL_MARKER,
        mode="FAILFAST",
        **options,
    )
    return enforce_max_length(
        df.to(layout.schema), layout.schema, layout.max_text_length
    )


def delivery_paths(folder: str, tables: Iterable[str]) -> dict[str, str]:
    """Map each table to its default source file glob, ``<folder>/<table>*.csv``."""
    return {table: f"{folder.rstrip('/')}/{table}*.csv" for table in tables}


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each table's file, folder or glob into one DataFrame of raw lines (``schemas.LINES_SCHEMA``).

    Fails if a table has no files, so that an incomplete delivery cannot truncate the table.
    """
    text_dfs = {
        table: read_text_with_metadata(spark.read, path)
        for table, path in paths.items()
    }
    tasks = [partial(number_lines, text, table) for table, text in text_dfs.items()]
    return union_all(run_in_parallel(spark, tasks))


def partition_by_target_table(lines_df: DataFrame) -> DataFrame:
    """Materialize a large ``lines_df`` partitioned by target table, so that each load can prune partitions."""
    if is_small(lines_df):
        return lines_df
    path = str(create_scratch_folder(lines_df.sparkSession, "lines") / "by_target")
    lines_df.write.options(**PARQUET_WRITE_OPTIONS).parquet(
        path, partitionBy="target_table"
    )
    return (
        lines_df.sparkSession.read.schema(lines_df.schema)
        .parquet(path)
        .select(lines_df.columns)
    )


def read_text_with_metadata(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read text lines from ``path``, with the source file path and split start offset of each."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(text: DataFrame, table: str) -> DataFrame:
    """Add per-file line numbers and the target ``table`` to the output of ``read_text_with_metadata``.

    To avoid processing a whole file in one task, lines are numbered within each split and offset
    by the line counts of the preceding splits. The input is materialized first so that both steps
    see the same splits.
    """
    split_keys = ["file_name", "split_start"]
    indexed_df = materialize(
        text.withColumn("position", F.monotonically_increasing_id())
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = materialize(
        indexed_df.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .select(*split_keys, (cumulative_count - F.col("last")).alias("shift"))
    )
    if offsets_df.count() <= _MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    numbered_df = indexed_df.join(offsets_df, split_keys).withColumns(
        {"line_no": F.col("position") + F.col("shift"), "target_table": F.lit(table)}
    )
    return numbered_df.select(LINES_SCHEMA.names)
