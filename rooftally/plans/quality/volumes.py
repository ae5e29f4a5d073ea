"""Table row counts and low-volume alerts for incomplete weekly snapshots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import DAYS_PER_WEEK
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import union_with_source
from rooftally.operators.medians import sorted_array_median
from rooftally.schemas import SINGLE_FAMILY


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return total and single-family row counts and the latest ``date`` per table, even if empty."""
    agg_exprs = [
        F.count("*").alias("total_rows"),
        _single_family_count().alias("single_family_rows"),
        F.max("date").alias("most_recent_date"),
    ]
    return union_with_source({name: df.agg(*agg_exprs) for name, df in tables.items()})


def compute_daily_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return total and single-family row counts per table and snapshot date."""
    return (
        union_with_source(
            {name: df.select("date", "type") for name, df in tables.items()}
        )
        .groupBy("table_name", F.col("date").alias("day"))
        .agg(
            F.count("*").alias("total_day"),
            _single_family_count().alias("single_family_day"),
        )
    )


def compute_volume_alerts(
    tables: Mapping[str, DataFrame], baseline_weeks: int = 4, alert_below: float = 0.5
) -> DataFrame:
    """Compare weekly row counts per table and state to the rolling median of prior weeks.

    The date spine runs in seven-day steps from each table's first date, so missing weeks count as
    zero. No baseline or alert is produced until ``baseline_weeks`` weeks of history exist.
    """
    counts = (
        union_with_source(
            {name: df.select("date", "state") for name, df in tables.items()}
        )
        .groupBy("table_name", "date", F.upper("state").alias("state"))
        .agg(F.count("*").alias("row_count"))
    )
    week_interval = F.make_interval(days=F.lit(DAYS_PER_WEEK))
    calendars = counts.groupBy("table_name").agg(
        F.sequence(F.min("date"), F.max("date"), week_interval).alias("calendar")
    )
    date_spine = (
        where_not_null(counts, "state")
        .select("table_name", "state")
        .distinct()
        .join(calendars, "table_name")
        .select("table_name", F.explode("calendar").alias("date"), "state")
    )
    state_window = Window.partitionBy("table_name", "state").orderBy("date")
    baseline_window = state_window.rowsBetween(-baseline_weeks, -1)
    is_low_volume = F.col("row_count") < alert_below * F.col("baseline")
    return (
        date_spine.join(counts, date_spine.columns, "left")
        .fillna({"row_count": 0})
        .withColumn(
            "earlier", F.sort_array(F.collect_list("row_count").over(baseline_window))
        )
        .withColumn(
            "baseline",
            F.when(F.size("earlier") == baseline_weeks, sorted_array_median("earlier")),
        )
        .withColumn("alert", F.coalesce(is_low_volume, F.lit(False)))
        .drop("earlier")
    )


def _single_family_count() -> Column:
    return F.count_if(F.col("type") == SINGLE_FAMILY)
