"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._text}/{name}")

    def __str__(self) -> str:
        return self._text

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically in every session."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create a file containing ``text``; never overwrite an existing file."""
        temp_file = Location(self._spark, f"{self._text}.{uuid.uuid4().hex}.unfinished")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(str(target))
