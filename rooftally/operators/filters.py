"""Row filters shared across reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import DateLike, date_literal
from rooftally.functions.text import contains_like, is_blank
from rooftally.schemas import SINGLE_FAMILY


def for_week(df: DataFrame, week: DateLike) -> DataFrame:
    """Filter to one weekly snapshot. On a stored table, only that week's files are read."""
    return df.filter(F.col("date") == date_literal(week))


def for_weeks(df: DataFrame, weeks: Iterable[DateLike]) -> DataFrame:
    """Filter to the given weekly snapshots."""
    return df.filter(F.col("date").isin([date_literal(week) for week in weeks]))


def filter_single_family(df: DataFrame, single_family: bool = True) -> DataFrame:
    """Keep rows whose ``type`` is exactly ``single_family``, or all rows if the flag is false."""
    return df.filter(F.col("type") == SINGLE_FAMILY) if single_family else df


def where_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def where_blank(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where the column is null, empty or only whitespace."""
    return df.filter(is_blank(column))


def where_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where the column contains ``pattern``, ignoring case; ``%`` and ``_`` are wildcards."""
    return df.filter(contains_like(column, F.lit(pattern)))


def where_matches(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where the column contains a match for a Java regex, ignoring case."""
    return df.filter(F.col(column).rlike(f"(?iu){pattern}"))


def in_state(df: DataFrame, state_code: str) -> DataFrame:
    """Filter to one state, ignoring case."""
    return df.filter(F.upper("state") == state_code.upper())


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projection's expressions, once per
    use. It does not push filters through a generator, so the expression is wrapped in one.
    """
    return F.explode(F.array(expr))
