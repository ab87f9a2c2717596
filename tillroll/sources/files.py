"""Access to small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_head(self, byte_count: int) -> bytes:
        """Read up to ``byte_count`` bytes from the start of this file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(byte_count))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite this file with ``text``."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite this file with ``content``."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a new file by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when Spark exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(self) -> Iterator[Location]:
        """Yield a new, uniquely named subdirectory. Only that subdirectory is deleted on context exit."""
        work_dir = self / f"work-{uuid.uuid4().hex}"
        self._files.mkdirs(work_dir._path)
        try:
            yield work_dir
        finally:
            self._files.delete(work_dir._path, True)
