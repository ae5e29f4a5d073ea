"""Skew-tolerant joins and unions that let Spark split a hot key across many tasks.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
shuffle, and never on the null-padded side of an outer join. These joins meet those constraints.
"""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.session import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
MAX_ROWS_PER_TASK = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Like ``union_by_name``, with each DataFrame's name in a leading ``label`` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs_by_name.items()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input and add a broadcast hint if it fits in ``BROADCAST_LIMIT_BYTES``.

    Spark would also discover the size at runtime, but only after it has started to shuffle the
    large side. An input over the limit falls back to a regular shuffle join.
    """
    df = materialize(df)
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if size_bytes is None:
        return df.limit(0)
    return F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df


def shuffle_partition_count(df: DataFrame, row_count: int) -> int:
    """Return the session's shuffle partition count, raised if needed to meet ``MAX_ROWS_PER_TASK``."""
    configured_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(configured_partitions, -(-row_count // MAX_ROWS_PER_TASK))


def repartition_for_sort(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by key so that each partition can be sorted in memory.

    The count is explicit because AQE would coalesce partitions by compressed size, not sort cost.
    """
    return df.repartition(shuffle_partition_count(df, row_count), *keys)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *extra_conditions: Column,
) -> DataFrame:
    """Perform an inner or left-sided join in which null keys match, as they do in ``groupBy``.

    List the most selective key first: Spark sorts are fast only when the first key decides the order.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    condition = functools.reduce(operator.and_, [*key_conditions, *extra_conditions])
    joined_df = left.join(right.withColumnsRenamed(right_keys), condition, how)
    return joined_df.drop(*right_keys.values())


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table aggregated by ``keys``. Null keys never match.

    With plain equality, Spark would fuse the table's aggregation into the join stage and could not
    split a hot key in ``df``. The null-safe condition forces a separate shuffle.
    """
    return null_safe_join(
        df, table, keys, how, *[F.col(key).isNotNull() for key in keys]
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching keys in ``right``, using null-safe equality."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def skew_safe_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe ``left`` or ``full`` join that tolerates a hot key on either side.

    It runs as the union of an inner join and anti joins, since AQE can split only those parts.
    Each side is read more than once, so materialize any input that is expensive to compute.
    """
    if how not in ("left", "full"):
        raise ValueError(f"Expected a 'left' or 'full' join, not {how!r}")
    result_dfs = [
        null_safe_join(left, right, keys),
        null_safe_anti_join(left, right, keys),
    ]
    if how == "full":
        result_dfs.append(null_safe_anti_join(right, left, keys))
    return union_by_name(result_dfs)
