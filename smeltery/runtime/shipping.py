"""Make the library importable on executors that do not have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from smeltery.runtime.paths import unique_name
from smeltery.runtime.scratch import create_scratch_folder

_PACKAGE = Path(__file__).parents[1]

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to Python workers as a zip archive, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _shipped_app_ids:
            archive = (
                create_scratch_folder(spark, "code").absolute()
                / f"{unique_name(_PACKAGE.name)}.zip"
            )
            archive.create_bytes(_zip_modules())
            sc.addPyFile(str(archive))
            _shipped_app_ids.add(sc.applicationId)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    return buffer.getvalue()
