"""File utilities for any file system configured in Spark (HDFS, object store, local disk)."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    @staticmethod
    def of_url(spark: SparkSession, url: str) -> Location:
        """Create a location from a percent-encoded URL, as returned by ``inputFiles``."""
        return Location(spark, unquote(url))

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the maximum number of input splits: the row group count for Parquet, else 1."""
        if not self.uri.endswith(".parquet"):
            return 1
        reader = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        return reader.readFooter(self._fs.getConf(), self._path).getBlocks().size()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically by renaming a temporary file. It must not already exist."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.uri)


class ScratchLocation(Location):
    """A uniquely named temporary directory, and the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
