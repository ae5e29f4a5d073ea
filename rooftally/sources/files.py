"""Lightweight metadata operations on any file system accessible to the Spark session."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_path(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the absolute ``path`` and ``size`` of each file Spark would read."""
    files_df = spark.read.format("binaryFile").load(
        literal_path(path), recursiveFileLookup=True
    )
    return files_df.select("path", F.col("length").alias("size"))


class Location:
    """A file or folder accessed via Hadoop's FileSystem API, supporting HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy_to(self, target: "Location") -> None:
        """Copy this file to ``target``, overwriting it. Fails if ``target`` is a folder."""
        io_utils = getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils")
        output = target._system.create(target._path)
        io_utils.copyBytes(
            self._system.open(self._path), output, self._system.getConf(), True
        )
