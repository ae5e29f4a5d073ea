"""Deterministic, bounded-size sampling for training the classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.corpus import broadcast_if_few_rows
from rooftally.operators.ranking import top_per_group
from rooftally.scratch import Scratch


def sampling_hash(column: str) -> Column:
    """Return a non-negative hash of the column, aliased as ``pick``."""
    return F.shiftrightunsigned(F.xxhash64(column), 1).alias("pick")


def bottom_k_sample(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, scratch: Scratch
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``pick`` per group, or overall if ungrouped.

    A log-scale histogram of ``pick`` prunes the input first, so little more than ``sample_size``
    rows per group need to be ranked.
    """
    df = scratch.store(df.withColumn("magnitude", F.floor(F.log1p("pick") * 2)))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("magnitude")
    ) - F.col("count")
    histogram_df = (
        df.groupBy(*group_cols, "magnitude")
        .count()
        .withColumn("lower", preceding_count)
    )
    needed_buckets_df = broadcast_if_few_rows(
        scratch.store(histogram_df.filter(F.col("lower") < sample_size))
    )
    candidates_df = df.join(
        needed_buckets_df, [*group_cols, "magnitude"], "left_semi"
    ).drop("magnitude")
    return scratch.store(
        top_per_group(candidates_df, group_cols, ["pick"], sample_size, "rank").drop(
            "rank"
        )
    )
