"""Deduplication, top-N and row numbering per group, without sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.operators.joins import null_safe_join
from rooftally.session import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key, dropping that column."""
    value_cols = [c for c in df.columns if c not in keys and c != order_col]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_row")
    )
    return latest.select(*keys, "_row.*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies a row number limit before the shuffle, so a group's task receives
    at most ``limit`` rows from each input partition.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, using null-safe equality."""
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    return null_safe_join(df, duplicate_keys, keys, "left_semi")


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in a 64-bit column.

    A range sort splits a large group across partitions. A row's number is its position in the group
    within its partition plus the group's row count in earlier partitions. The sorted rows are
    materialized, so executor loss cannot make the counts and positions inconsistent.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("_size")
    offsets = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_size"), F.min("_place").alias("_start"))
        .select(*keys, "_slice", (rows_before - F.col("_start") + 1).alias("_shift"))
    )
    with_offsets = null_safe_join(sorted_df, offsets, [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def sample_rows(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` as a repeatable sample.

    The sort columns must be non-null. The leading column is scanned first on its own to find a
    cutoff, so full rows are read only up to that value.
    """
    leading_col = order_by[0]
    cutoff = (
        df.select(leading_col)
        .orderBy(leading_col)
        .limit(limit)
        .agg(F.max(leading_col))
        .first()[0]
    )
    return (
        df.filter(F.col(leading_col) <= F.lit(cutoff)).orderBy(*order_by).limit(limit)
    )
