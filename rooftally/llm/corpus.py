"""Helpers to read a corpus, assign unique row keys and join per-document results back to it."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.scratch import Scratch
from rooftally.sources.files import literal_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_LIMIT_ROWS = 1_000_000


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(literal_path(f"{data_dir}/{table}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Return a ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold`` by the CRC32 of ``doc_id``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def assign_row_keys(
    docs: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``key, doc_id, text, row``, where ``row`` is a struct of the original columns.

    Keys are unique and follow document order. If ``doc_id`` is unique and non-null, it is used as
    the key. Otherwise, surrogate keys are assigned after a global sort and materialized so that
    recomputing a partition cannot change them.
    """
    df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text(), F.struct("*").alias("row")
    )
    if df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return df.select(F.col("doc_id").alias("key"), "*")
    ordered = df.withColumn("arrival", F.monotonically_increasing_id()).orderBy(
        F.asc_nulls_last("doc_id"),
        F.xxhash64("text"),
        F.xxhash64(F.to_json("row")),
        "arrival",
    )
    return materialize(
        ordered.select(F.monotonically_increasing_id().alias("key"), *df.columns)
    )


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if within the row limit."""
    return F.broadcast(df) if df.count() <= BROADCAST_LIMIT_ROWS else df


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_running_total(
    df: DataFrame, order_by: Sequence[Column | str], scratch: Scratch
) -> DataFrame:
    """Add ``total``, the cumulative sum of ``size``. ``order_by`` must define a total order.

    Rows are range-partitioned and materialized, so the partitions stay consistent with their
    subtotals even if an executor is lost.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    partitioned = scratch.store(partitioned.withColumn("range", F.spark_partition_id()))
    subtotals = partitioned.groupBy("range").agg(F.sum("size").alias("size"))
    preceding_total = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    offsets = F.broadcast(subtotals.select("range", preceding_total.alias("before")))
    local_running_total = F.sum("size").over(
        Window.partitionBy("range").orderBy(*order_by)
    )
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "range"
    )
    return repartitioned.join(offsets, "range").select(
        *df.columns, (F.col("before") + local_running_total).alias("total")
    )
