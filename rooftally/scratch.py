"""Temporary tables scoped to a single job step."""

import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rooftally.session import make_unique_path, get_shared_folder
from rooftally.sources.files import Location, literal_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchFolder(Location):
    """A uniquely named temporary folder, the only kind of path the library itself deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, f"{parent_dir}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


class Scratch:
    """Context manager for a temporary folder under the shared folder, deleted on exit.

    Tables stored here survive executor loss. A table's shuffle files are cleaned up as soon as it
    is written, so a job only needs disk space for its largest step rather than all steps combined.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ScratchFolder(
            spark, f"{get_shared_folder(spark)}/rooftally", "scratch"
        )
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for use within the ``with`` block."""
        return self._write(df, f"{self._folder.path}/{next(self._numbers)}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a separate folder for use after the ``with`` block exits."""
        return self._write(df, make_unique_path(self._spark, "result"))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with _enable_shuffle_cleanup(df.sparkSession):
            df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
