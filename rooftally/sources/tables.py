"""Store tables, saved as plain partitioned Parquet directories that any reader can open::

    listings/date=2026-02-27/part-....parquet
    solds/date=2026-02-27/load_id=3f2a.../part-....parquet

Writes use Spark's partition overwrite. Appended rows get their own ``load_id`` partition, which
makes loads idempotent. An overwrite that fails midway can lose a partition, so rows derived from
the table itself are first staged in its sidecar directory ``_<name>``, from which the next writer
can complete the overwrite. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rooftally.scratch import ScratchFolder
from rooftally.session import default_setting
from rooftally.sources.files import Location, list_files, literal_path
from rooftally.sources.literals import create_empty_df

LOAD_ID = "load_id"

_METADATA_FILE = "declaration.json"
_STAGED = "staged"
_READY = "ready"
_FINISHED = "finished"

# A task keeps one file open per partition up to this limit, then falls back to sorting its rows.
# Each open file buffers a row group in memory, so row groups are kept small.
CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "32")
_FILE_OPTIONS = {"parquet.block.size": str(8 * 2**20), "compression": "zstd"}


class UnfinishedOverwriteError(OSError):
    """A table overwrite is in progress or was left incomplete by a failed job."""


@dataclass(frozen=True)
class Table:
    """A Parquet table and its metadata. "Partitions" are values of the first partition column."""

    spark: SparkSession
    store_dir: str
    name: str
    schema: StructType
    partition_by: Sequence[str] = ()

    @staticmethod
    def exists(spark: SparkSession, store_dir: str, name: str) -> bool:
        return Location(spark, f"{store_dir}/_{name}/{_METADATA_FILE}").exists()

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str, name: str) -> "Table":
        if not cls.exists(spark, store_dir, name):
            raise FileNotFoundError(f"There is no table {name} in {store_dir}")
        metadata = json.loads(
            Location(spark, f"{store_dir}/_{name}/{_METADATA_FILE}").read_text()
        )
        schema = StructType.fromJson(metadata["schema"])
        return cls(spark, store_dir, name, schema, metadata["partition_by"])

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        store_dir: str,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> "Table":
        """Open or create a table for writing. Fail if a new table's directory is not empty."""
        if cls.exists(spark, store_dir, name):
            return cls.open(spark, store_dir, name).recovered()
        if LOAD_ID in partition_by and LOAD_ID not in schema.names:
            schema = StructType([*schema, StructField(LOAD_ID, StringType())])
        table = cls(spark, store_dir, name, schema.toNullable(), partition_by)
        if table._folder.names():
            raise FileExistsError(
                f"{table.path} holds files but is no table of the store"
            )
        table._folder.make_folder()
        return table._declared()

    @property
    def path(self) -> str:
        return f"{self.store_dir}/{self.name}"

    @property
    def side_path(self) -> str:
        """The sidecar directory for the table's metadata, staged data and ledgers."""
        return f"{self.store_dir}/_{self.name}"

    @property
    def partitions(self) -> set[str]:
        return set(_list_partition_folders(self._folder))

    def files(self) -> DataFrame:
        """Return each data file's ``path`` and ``size``. Rewritten partitions get new paths."""
        return list_files(self.spark, self.path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        if self._unfinished():
            raise UnfinishedOverwriteError(
                f"{self.path} is being overwritten; if that job has died, run it again"
            )
        return self._scan(self._folder, partitions).select(self.schema.names)

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the leaf partitions in ``df``, which is not staged and must be reproducible.

        Missing columns become null. Disable ``rebalance`` to avoid a shuffle when each task holds
        rows from only a few partitions, or many rows per partition.
        """
        self._write(df, self.path, "dynamic", rebalance)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replace the given partitions, or the whole table, with ``df`` via a staging directory.

        A new table is written directly, with an empty dataset staged for rollback.
        """
        staging_dir = ScratchFolder(self.spark, self.side_path, _STAGED)
        write_directly = partitions is None and not self._folder.names()
        if write_directly:
            (staging_dir / "rows").make_folder()
        else:
            self._write(df, (staging_dir / "rows").path, "static", rebalance)
        if partitions is not None:
            if unexpected := sorted(
                _list_partition_folders(staging_dir / "rows").keys() - set(partitions)
            ):
                staging_dir.remove()
                raise ValueError(
                    f"Rows lie outside the partitions to replace: {unexpected}"
                )
            partitions = sorted(partitions)
        (staging_dir / "partitions.json").write_text(json.dumps(partitions))
        (staging_dir / _READY).write_text("")
        if write_directly:
            self._write(df, self.path, "static", rebalance)
        else:
            self._publish(staging_dir)
        staging_dir.remove()

    def recovered(self) -> "Table":
        """Complete any overwrite left unfinished by a previous writer and return the table."""
        for staging_dir in self._unfinished():
            self._publish(staging_dir)
        return self

    def drop(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions by overwriting each with an empty DataFrame."""
        existing_partitions = sorted(self.partitions & set(partitions))
        if not existing_partitions:
            return
        view, (partition_col, *subpartition_cols) = (
            f"table_{uuid.uuid4().hex}",
            self.partition_by,
        )
        partition_spec = ", ".join([f"{partition_col} = {{value}}", *subpartition_cols])
        statement = f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}"
        empty_df = create_empty_df(self.spark, self.schema).drop(partition_col)
        self._scan(self._folder).createTempView(view)
        try:
            for value in existing_partitions:
                self.spark.sql(statement, value=value, nothing=empty_df)
        finally:
            self.spark.catalog.dropTempView(view)

    def clear(self) -> None:
        """Truncate the table."""
        self._write(
            create_empty_df(self.spark, self.schema),
            self.path,
            "static",
            rebalance=False,
        )

    def add_column_if_missing(self, column: StructField) -> "Table":
        """Return the table with ``column`` added if missing. It reads as null in existing files."""
        if column.name in self.schema.names:
            return self
        return replace(
            self, schema=StructType([*self.schema, column]).toNullable()
        )._declared()

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    def _declared(self) -> "Table":
        metadata = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
        }
        Location(self.spark, f"{self.side_path}/{_METADATA_FILE}").write_text(
            json.dumps(metadata)
        )
        return self

    def _scan(
        self, folder: Location, partitions: Collection[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "partitionOverwriteMode", "static"
        )
        if partitions is None:
            return reader.parquet(literal_path(folder.path))
        partition_dirs = _list_partition_folders(folder)
        paths = [
            literal_path(partition_dirs[value])
            for value in sorted(partition_dirs.keys() & set(partitions))
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return reader.option("basePath", folder.path).parquet(*paths)

    def _write(self, df: DataFrame, path: str, mode: str, rebalance: bool) -> None:
        if LOAD_ID in self.partition_by and LOAD_ID not in df.columns:
            df = df.withColumn(LOAD_ID, F.lit("history"))
        df = df.to(self.schema)
        if rebalance:
            # Split large weekly partitions across tasks and write small ones as a single file.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.option("partitionOverwriteMode", mode).options(
            **_FILE_OPTIONS
        )
        # Pin this setting for every write, as it must not change between planning and execution.
        with default_setting(df.sparkSession, *CONCURRENT_WRITERS_CONF):
            writer.parquet(path, "overwrite", list(self.partition_by))

    def _unfinished(self) -> list[Location]:
        sidecar_dir = Location(self.spark, self.side_path)
        staging_dirs = [
            sidecar_dir / name
            for name in sidecar_dir.names()
            if name.startswith(_STAGED)
        ]
        return [
            d
            for d in staging_dirs
            if (d / _READY).exists() and not (d / _FINISHED).exists()
        ]

    def _publish(self, staging_dir: Location) -> None:
        partitions = json.loads((staging_dir / "partitions.json").read_text())
        mode = "static" if partitions is None else "dynamic"
        self._write(self._scan(staging_dir / "rows"), self.path, mode, rebalance=False)
        if partitions:
            self.drop(
                set(partitions) - _list_partition_folders(staging_dir / "rows").keys()
            )
        (staging_dir / _FINISHED).write_text("")


def _list_partition_folders(folder: Location) -> dict[str, str]:
    names = [name for name in folder.names() if "=" in name]
    return {unquote(name.partition("=")[2]): f"{folder.path}/{name}" for name in names}
