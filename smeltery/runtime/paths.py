"""Utilities for small files and directories on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid as both a directory and an SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class SharedPath:
    """A path on a Hadoop-compatible file system.

    Never overwrites existing data, and only deletes the temporary directories it creates.
    """

    def __init__(self, spark: SparkSession, location: object):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> SharedPath:
        return self._nearby(f"{self._location}/{child}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _nearby(self, location: str) -> SharedPath:
        path = SharedPath(self._spark, location)
        path._file_system = self._file_system
        return path

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including its scheme and independent of the working directory."""
        return self._nearby(self._file_system.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of entries under this directory that match ``pattern``."""
        statuses = self._file_system.globStatus((self / pattern)._path) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create this file, which must not exist, so readers never see a partial write."""
        temp_file = self._nearby(unique_name(f"{self._location}.draft"))
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(self._location)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def new_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / unique_name(prefix)
        self._file_system.mkdirs(temp_dir._path)
        self._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def short_lived_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Create a temporary subdirectory and delete it when the context exits."""
        temp_dir = self.new_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._path, True)
            self._file_system.cancelDeleteOnExit(temp_dir._path)
