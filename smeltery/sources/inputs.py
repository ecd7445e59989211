"""Read a job's input tables and as-of timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.runtime.paths import SharedPath
from smeltery.schemas import INPUT_SCHEMAS
from smeltery.sources.tables import COMMIT_LOG_FOLDER, Table

AS_OF_SETTING = "spark.smeltery.asOf"
DEFAULT_AS_OF = datetime(2025, 1, 1)


def as_of(spark: SparkSession) -> datetime:
    """Return the as-of timestamp for jobs that read an input folder.

    It comes from configuration rather than the system clock, so reruns are reproducible.
    """
    return datetime.fromisoformat(
        spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF.isoformat())
    )


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema.

    ``data_dir`` contains either ``<table_name>.parquet`` (a file or a folder) or a stored table
    ``<table_name>``, so the bronze layer of a loaded warehouse can also be used as input.
    """
    folder = SharedPath(spark, data_dir)
    if (folder / table_name / COMMIT_LOG_FOLDER).exists():
        return Table(spark, folder / table_name, INPUT_SCHEMAS[table_name]).read()
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        str(folder / f"{table_name}.parquet")
    )
