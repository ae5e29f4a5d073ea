"""Streaming file sources and ``foreachBatch`` sinks that write to stored tables.

On restart, Spark replays the unfinished batch with the same batch ID. Every write in this module
is idempotent, so a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from rooftally.operators.joins import union_by_name, union_with_source
from rooftally.schemas import SCHEMAS
from rooftally.scratch import Scratch
from rooftally.session import run_concurrently
from rooftally.sources.feeds import scan_text
from rooftally.sources.files import literal_path
from rooftally.sources.tables import LOAD_ID, Table


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a file stream.

    Without an ``interval`` such as ``"10 minutes"``, the stream processes the available files and
    stops, which suits scheduled runs. ``files_per_batch`` splits a backlog into several batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class FileStream:
    """A named stream from ``<inbox>/<table>`` directories to a store that holds its checkpoint."""

    spark: SparkSession
    store_dir: str
    inbox: str
    name: str
    pace: Pace

    def csv_lines(self, table: str) -> DataFrame:
        """Stream the lines of a table's incoming CSV files, for ``extract_feed_records``."""
        return scan_text(self._reader(), f"{self.inbox}/{table}")

    def parquet_rows(self, table: str) -> DataFrame:
        """Stream a table's incoming Parquet files using its declared schema."""
        reader = self._reader().schema(SCHEMAS[table])
        return reader.parquet(
            literal_path(f"{self.inbox}/{table}"), recursiveFileLookup=True
        )

    def result(self, schema: StructType, partition_by: Sequence[str] = ()) -> Table:
        """Open or create the output table, which is named after the stream."""
        return Table.create(self.spark, self.store_dir, self.name, schema, partition_by)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int, Scratch], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch's new or updated rows, ID and scratch space."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.spark) as scratch:
                process_batch(batch_df, batch_id, scratch)

        interval = self.pace.interval
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._own_dir}/checkpoint")
            .trigger(
                **{"processingTime": interval} if interval else {"availableNow": True}
            )
            .foreachBatch(run_batch)
            .start()
        )

    def add_up(
        self,
        stream_df: DataFrame,
        aggregate_batch: Callable[[DataFrame, Scratch], DataFrame],
        keys: list[str],
        **derived_cols: Column,
    ) -> StreamingQuery:
        """Add each batch's aggregates to a small table of totals and recompute its derived columns.

        Even and odd batches write separate state tables, so a replay sees the prior totals intact.
        """

        def update_totals(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
            batch_sums = aggregate_batch(batch_df, scratch)
            previous_state, current_state = (
                Table.create(
                    self.spark, self._own_dir, f"sums_{version % 2}", batch_sums.schema
                )
                for version in (batch_id - 1, batch_id)
            )
            sum_exprs = [
                F.sum(name).alias(name)
                for name in batch_sums.columns
                if name not in keys
            ]
            combined_df = union_by_name([batch_sums, previous_state.read()])
            current_state.overwrite(
                combined_df.groupBy(keys).agg(*sum_exprs), rebalance=False
            )
            totals = current_state.read().withColumns(derived_cols)
            self.result(totals.schema).overwrite(totals, rebalance=False)

        return self.for_each_batch(stream_df, update_totals)

    def keep_current(
        self, aggregate_df: DataFrame, key: str, num_buckets: int
    ) -> StreamingQuery:
        """Upsert a large aggregate by ``key``, rewriting only the affected hash buckets."""
        bucket_col = f"bucket_of_{num_buckets}"
        bucketed_df = aggregate_df.withColumn(
            bucket_col, F.pmod(F.xxhash64(key), F.lit(num_buckets))
        )
        table = self.result(bucketed_df.schema, [bucket_col])
        if bucket_col not in table.partition_by:
            raise ValueError(
                f"{self.name} is already partitioned by {table.partition_by[0]}"
            )

        def upsert_batch(batch_df: DataFrame, _: int, scratch: Scratch) -> None:
            updates_df = scratch.store(batch_df)
            affected_buckets = {
                str(value)
                for (value,) in updates_df.select(bucket_col).distinct().collect()
            }
            unchanged_df = table.read(affected_buckets).join(
                updates_df, key, "left_anti"
            )
            table.replace(unchanged_df.unionByName(updates_df), affected_buckets)

        return self.for_each_batch(bucketed_df, upsert_batch)

    def accumulate(
        self,
        inputs: Mapping[str, DataFrame],
        partition_by: str,
        compute: Callable[..., DataFrame],
        refresh: Callable[..., None],
    ) -> StreamingQuery:
        """Append each input to its own table, then ``refresh(result, *tables, batch_df, compute)``.

        ``compute`` builds the result DataFrame from the input DataFrames.
        """
        tables = [
            Table.create(
                self.spark, self._own_dir, name, df.schema, [partition_by, LOAD_ID]
            )
            for name, df in inputs.items()
        ]
        result = self.result(
            compute(*[table.read([]) for table in tables]).schema, [partition_by]
        )

        def process_batch(batch_df: DataFrame, batch_id: int, _: Scratch) -> None:
            def append_input(table: Table) -> None:
                input_df = batch_df.filter(F.col("table_name") == table.name)
                table.overwrite(
                    input_df.withColumn(LOAD_ID, F.lit(f"batch-{batch_id}"))
                )

            run_concurrently(self.spark, append_input, tables)
            refresh(result, *tables, batch_df, compute)

        return self.for_each_batch(union_with_source(inputs), process_batch)

    @property
    def _own_dir(self) -> str:
        return f"{self.store_dir}/_streams/{self.name}"

    def _reader(self) -> DataStreamReader:
        # By default Spark ignores a file whose timestamp is a week older than the newest one seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        max_files = self.pace.files_per_batch
        return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
