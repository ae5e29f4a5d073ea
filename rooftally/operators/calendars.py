"""Helpers for table snapshot dates and property observation dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import as_column
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import union_with_source


def snapshot_dates(df: DataFrame) -> DataFrame:
    """Return the distinct ``date`` values. Their low cardinality makes them safe to broadcast."""
    return df.select("date").distinct()


def collect_distinct_dates(df: DataFrame, column: Column | str = "date") -> set[str]:
    """Collect a column's distinct non-null days or months as strings, for partition pruning."""
    dates_df = (
        df.select(as_column(column).alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    return {row.day for row in dates_df.select(F.col("day").cast("string")).collect()}


def filter_to_snapshot_dates(df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Keep rows whose ``date`` also occurs in ``snapshots_df``."""
    return df.join(F.broadcast(snapshot_dates(snapshots_df)), "date", "left_semi")


def earliest_date(df: DataFrame) -> Column:
    """Return the minimum ``date`` as a scalar subquery."""
    return df.agg(F.min("date")).scalar()


def latest_date(df: DataFrame) -> Column:
    """Return the maximum ``date`` as a scalar subquery."""
    return df.agg(F.max("date")).scalar()


def property_calendar(
    listings: DataFrame | None = None,
    pendings: DataFrame | None = None,
    solds: DataFrame | None = None,
) -> DataFrame:
    """Collect ``listed_days``, ``pending_days`` and ``sold_days`` per non-null ``property_id``.

    The result has one array for each table provided. Each is a set of dates, partially aggregated
    before the shuffle, so its size is bounded by the number of calendar days however many rows a
    property has. Lookups such as "the first sale after this date" then need no range join.
    """
    sources = {
        "listed_days": (listings, "date"),
        "pending_days": (pendings, "date"),
        "sold_days": (solds, "sold_date"),
    }
    observation_dfs = {
        name: where_not_null(df, "property_id", date_col).select(
            "property_id", F.col(date_col).alias("day")
        )
        for name, (df, date_col) in sources.items()
        if df is not None
    }
    agg_exprs = [
        F.collect_set(F.when(F.col("kind") == name, F.col("day"))).alias(name)
        for name in observation_dfs
    ]
    return (
        union_with_source(observation_dfs, "kind")
        .groupBy("property_id")
        .agg(*agg_exprs)
    )
