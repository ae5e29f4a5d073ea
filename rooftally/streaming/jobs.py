"""Streaming jobs that read from an inbox, with one directory per table, and write to a store.

The load and monitor jobs read the supplier's CSV files. The other jobs read Parquet files with
the same schemas as the stored tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rooftally.functions.dates import DateLike
from rooftally.plans.loading.ingest import Loader
from rooftally.plans.loading.refresh import refresh_weeks
from rooftally.plans.withdrawals.history import find_all_withdrawals
from rooftally.schemas import FACT_TABLES, LISTINGS, get_table_spec
from rooftally.scratch import Scratch
from rooftally.sources.feeds import extract_feed_records
from rooftally.sources.store import read_table
from rooftally.sources.tables import Table
from rooftally.streaming import aggregates, closings
from rooftally.streaming.runner import Pace, FileStream


def stream_load(
    spark: SparkSession,
    store_dir: str,
    *,
    inbox: str,
    table: str,
    load_date: DateLike | None = None,
    date_formats: Sequence[str] = (),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Ingest a table's incoming CSV files: upsert listings or pendings, or append solds once.

    If the files include ``feed_seq``, the highest value per key wins regardless of arrival order.
    Records from a file with an invalid header are rejected so that it cannot block the stream.
    """
    spec = get_table_spec(table, FACT_TABLES)
    stream = FileStream(spark, store_dir, inbox, table, pace)
    loader = Loader(spark, store_dir, spec, load_date, date_formats)

    def load_batch(lines: DataFrame, batch_id: int, scratch: Scratch) -> None:
        # The query ID is tied to the checkpoint, so a new stream cannot overwrite earlier sales.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        loader.load(
            extract_feed_records(lines, spec, scratch.store), f"{query_id}-{batch_id}"
        )

    return stream.for_each_batch(stream.csv_lines(table), load_batch)


def stream_snapshot_monitor(
    spark: SparkSession, store_dir: str, *, inbox: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain ``snapshot_monitor``: row and data quality counts per listings file and day."""
    stream = FileStream(spark, store_dir, inbox, "snapshot_monitor", pace)

    def count_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
        return aggregates.count_snapshot_records(
            extract_feed_records(lines, LISTINGS, scratch.store)
        )

    return stream.add_up(
        stream.csv_lines(LISTINGS.name), count_records, ["file_name", "day"]
    )


def stream_withdrawals(
    spark: SparkSession, store_dir: str, *, inbox: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain ``withdrawals``: the withdrawn single-family listings for each week.

    A late row can invalidate a withdrawal, and a stream-stream join cannot retract results,
    so each batch recomputes the weeks that its rows can affect.
    """
    stream = FileStream(spark, store_dir, inbox, "withdrawals", pace)
    output_cols = ["date", "listing_id", "property_id", "state", "price"]
    inputs = {
        "listings": stream.parquet_rows("listings").select(*output_cols, "type"),
        "pendings": stream.parquet_rows("pendings").select(
            "date", "property_id", "type"
        ),
    }

    def compute_withdrawals(listings: DataFrame, pendings: DataFrame) -> DataFrame:
        return find_all_withdrawals(listings, pendings).select(output_cols)

    return stream.accumulate(inputs, "date", compute_withdrawals, refresh_weeks)


def stream_contract_closings(
    spark: SparkSession, store_dir: str, *, inbox: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain ``contract_closings``: contracts matched to sales, regardless of arrival order."""
    stream = FileStream(spark, store_dir, inbox, "contract_closings", pace)
    inputs = {
        "contracts": closings.explode_contracts_by_month(
            stream.parquet_rows("pendings")
        ),
        "reports": closings.key_reports_by_month(stream.parquet_rows("solds")),
    }
    return stream.accumulate(
        inputs, "sold_month", closings.closings, closings.refresh_months
    )


def stream_monthly_sales(
    spark: SparkSession, store_dir: str, *, inbox: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain ``monthly_sales``: counts and means of deduplicated sales per month and metro.

    Sales are assigned to metros using the store's ZIP map as of the start of the stream.
    """
    stream = FileStream(spark, store_dir, inbox, "monthly_sales", pace)
    zip_map = read_table(spark, store_dir, "zip_to_metro")
    sales = aggregates.deduplicate_sale_reports(stream.parquet_rows("solds"))

    def aggregate_batch(batch_df: DataFrame, _: Scratch) -> DataFrame:
        return aggregates.aggregate_monthly_sums(batch_df, zip_map)

    return stream.add_up(
        sales,
        aggregate_batch,
        ["sold_month", "metro"],
        **aggregates.build_monthly_mean_columns(),
    )


def stream_property_status(
    spark: SparkSession,
    store_dir: str,
    *,
    inbox: str,
    buckets: int = 32,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain ``property_status``: one row per property with its latest status and price.

    The table is hash-partitioned by property ID. The number of ``buckets`` cannot change later.
    """
    stream = FileStream(spark, store_dir, inbox, "property_status", pace)
    status_df = aggregates.property_status(
        {name: stream.parquet_rows(name) for name in FACT_TABLES}
    )
    return stream.keep_current(status_df, "property_id", buckets)


def property_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each property's status and price as of the status stream's last batch."""
    table = Table.open(spark, store_dir, "property_status")
    return table.read().drop(*table.partition_by)
