"""Exact medians for groups of any size.

Spark's ``median`` buffers a whole group in one task's memory. Here groups are counted first and
collected into arrays only if all are small. Otherwise each group is reduced to its value counts.
A histogram of those counts locates the one or two buckets that contain the median ranks, and only
their values are sorted. Every step aggregates map-side, so no large group is shuffled in full.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.text import as_column
from rooftally.operators.joins import broadcast_if_small, null_safe_join
from rooftally.session import materialize

# Maximum number of rows per group that a task may collect in memory.
GATHER_LIMIT = 50_000

# Buckets per factor of e. All 64-bit prices fit in 180,000 buckets, and the bucket around a price
# of one million holds at most 250 distinct prices.
BUCKETS_PER_LOG_UNIT = 4096


def log_bucket(value: Column) -> Column:
    """Return the logarithmic bucket index, which is monotonically non-decreasing in ``value``."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def sorted_array_median(values: Column | str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    count = F.size(values)
    lower, upper = (F.get(values, F.shiftright(rank, 1)) for rank in (count - 1, count))
    return (lower + upper) / 2


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, Column | str],
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(aggregates)`` plus one column per entry in ``medians``.

    Medians ignore nulls, average the two middle values, and are null for groups with no values.
    ``df`` is scanned twice.
    """
    agg_df = materialize(
        df.groupBy(*keys).agg(*aggregates, F.count("*").alias("_rows"))
    )
    measures = [
        as_column(value).cast("double").alias(name) for name, value in medians.items()
    ]
    all_groups_small = agg_df.filter(F.col("_rows") > GATHER_LIMIT).isEmpty()
    compute_medians = _medians_from_arrays if all_groups_small else _medians_from_counts
    medians_df = compute_medians(df.select(*keys, *measures), keys, list(medians))
    return null_safe_join(agg_df.drop("_rows"), medians_df, keys, "left")


def weighted_median(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's ``median`` of ``value``, weighted by ``count``, in two scans."""
    value_col = F.col(value).cast("double")
    bucketed = counts.filter(value_col.isNotNull()).select(
        *keys, log_bucket(value_col).alias("_band"), value_col.alias("_value"), "count"
    )
    group_window = Window.partitionBy(*keys)
    total_count = F.sum("count").alias("count")
    median_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(total_count)
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy("_band")) - F.col("count"),
        )
        .withColumn("_total", F.sum("count").over(group_window))
        .filter(_contains_median_rank())
        .drop("count")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    return (
        null_safe_join(bucketed, broadcast_if_small(median_buckets), ["_band", *keys])
        .groupBy(*median_buckets.columns, "_value")
        .agg(total_count)
        .withColumn(
            "_before",
            F.col("_before") + F.sum("count").over(bucket_window) - F.col("count"),
        )
        .filter(_contains_median_rank())
        .groupBy(*keys)
        .agg(F.avg("_value").alias("median"))
    )


def _medians_from_arrays(
    values: DataFrame, keys: Sequence[str], names: list[str]
) -> DataFrame:
    # Spark sorts by the grouping key to collect lists; a leading hash avoids string comparisons.
    collected = values.groupBy(F.xxhash64(*keys), *keys).agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in names]
    )
    return collected.select(
        *keys, *[sorted_array_median(name).alias(name) for name in names]
    )


def _medians_from_counts(
    values: DataFrame, keys: Sequence[str], names: list[str]
) -> DataFrame:
    unpivoted = values.select(
        *keys, F.posexplode(F.array(*names)).alias("_measure", "_value")
    )
    counts = materialize(
        unpivoted.filter("_value IS NOT NULL").groupBy(unpivoted.columns).count()
    )
    median_cols = [
        F.max(F.when(F.col("_measure") == index, F.col("median"))).alias(name)
        for index, name in enumerate(names)
    ]
    return (
        weighted_median(counts, [*keys, "_measure"], "_value")
        .groupBy(*keys)
        .agg(*median_cols)
    )


def _contains_median_rank() -> Column:
    """Check that at most half of the group's values lie on each side of this bucket or value."""
    before, total = F.col("_before"), F.col("_total")
    return (2 * before <= total) & (2 * (total - before - F.col("count")) <= total)
