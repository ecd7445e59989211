"""Spark sessions for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from smeltery.runtime.scratch import SHARED_FOLDER_SETTING
from smeltery.runtime.session import build_session
from smeltery.runtime.sizing import ROWS_PER_TASK_SETTING, SMALL_INPUT_SETTING

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    ROWS_PER_TASK_SETTING: "10",
    SMALL_INPUT_SETTING: "0",
}


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local session that uses all cores and retries a failed task once to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext and apply ``settings`` without affecting ``spark``."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
