"""Path operations on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, for path operations and small metadata files. Use Spark for row data."""

    def __init__(self, spark: SparkSession, uri: str | PathLike[str]):
        self.spark = spark
        self.uri = str(uri)

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{child}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.path)

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.path)
        )

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self.file_system.rename(self.path, target.path):
            raise OSError(f"could not move {self} to {target}")

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this file, which must not already exist."""
        stream = self.file_system.create(self.path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the file as UTF-8, stripping the byte-order mark that some editors add."""
        return self.read_bytes().decode("utf-8-sig")

    @property
    def qualified(self) -> str:
        """The fully qualified URI, including its scheme, which resolves the same on every node."""
        return self.file_system.makeQualified(self.path).toString()

    @cached_property
    def path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self) -> Any:
        return self.path.getFileSystem(self.spark._jsc.hadoopConfiguration())
