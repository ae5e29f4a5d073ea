"""Weekly inventory forecasts and nowcasts of closed sales that are not yet reported."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import (
    DAYS_PER_WEEK,
    DateLike,
    date_literal,
    month_label,
    week_offset_window,
)
from rooftally.operators.calendars import latest_date
from rooftally.operators.filters import where_not_null
from rooftally.plans.sales.timing import get_first_reports
from rooftally.session import materialize

# Snapshots below this fraction of a state's recent median count are excluded as partial loads.
_PARTIAL_SNAPSHOT_THRESHOLD = 0.7

# Weekly exponential decay factor for snapshot weights when estimating a state's level.
_WEEKLY_DECAY = 0.3

# Inclusive age range, in days since closing, of sales old enough for their reports to have arrived.
_MATURE_FROM, _MATURE_THROUGH = 182, 546


def forecast_inventory(
    listings: DataFrame,
    train_through: DateLike,
    weeks_ahead: int = 4,
    look_back: int = 7,
) -> DataFrame:
    """Return forecast and actual listing counts per state for the weeks after ``train_through``.

    The forecast extrapolates the state's recent level, excluding partial snapshots, at the median
    weekly growth pooled across all states. The median is robust to one-off drops such as year-end
    expiries, and pooling keeps the noise of small states out of the trend. Level and growth are
    estimated from the last ``look_back`` snapshots up to ``train_through``.
    """
    origin = date_literal(train_through)
    counts = materialize(
        where_not_null(listings, "state")
        .groupBy(F.upper("state").alias("state"), "date")
        .count()
    )
    complete_counts = materialize(
        _get_recent_complete_counts(counts.filter(F.col("date") <= origin), look_back)
    )
    growth = F.coalesce(_estimate_weekly_growth(complete_counts).scalar(), F.lit(1.0))

    weeks_old = F.datediff(origin, "date") / DAYS_PER_WEEK
    weight = F.pow(F.lit(_WEEKLY_DECAY), F.col("recency"))
    levels = (
        complete_counts.withColumn("growth", growth)
        .groupBy("state", "growth")
        .agg(
            (F.sum(weight * F.col("count")) / F.sum(weight)).alias("level"),
            (F.sum(weight * weeks_old) / F.sum(weight)).alias("weeks_old"),
        )
    )
    # The trend is damped by half and extrapolated for at most 13 weeks (one quarter).
    trend_weeks = F.least(F.col("weeks_old") + F.col("ahead"), F.lit(13.0)) / 2
    horizon = F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead)))
    forecasts = levels.withColumn("ahead", horizon).select(
        "state",
        F.date_add(origin, DAYS_PER_WEEK * F.col("ahead")).alias("date"),
        (F.col("level") * F.pow("growth", trend_weeks)).alias("forecast_count"),
    )
    return forecasts.join(counts, ["state", "date"], "left").select(
        "state",
        "date",
        F.coalesce("count", F.lit(0)).alias("actual_count"),
        "forecast_count",
    )


def nowcast_sales(solds: DataFrame) -> DataFrame:
    """Return reported and expected sale counts for months that are still receiving late reports.

    Each recent sale is weighted by 1 / completeness. Completeness is the share of mature sales,
    closed on the same weekday, that had been reported at this sale's age. If that share is unknown
    or 0, the weight is 1.
    """
    age = F.datediff(latest_date(solds), "sold_date")
    is_mature = F.col("age") >= _MATURE_FROM
    # The "days" column holds the reporting lag of mature sales and the age of recent ones, so
    # a running sum ordered by it gives the completeness.
    counts = (
        get_first_reports(solds)
        .withColumn("age", age)
        .filter(F.col("age").between(0, _MATURE_THROUGH))
        .groupBy(
            F.weekday("sold_date").alias("weekday"),
            F.when(is_mature, F.col("lag_days")).otherwise(F.col("age")).alias("days"),
            F.when(~is_mature, month_label("sold_date")).alias("sold_month"),
        )
        .agg(
            F.count_if(is_mature).alias("mature"),
            F.count_if(~is_mature).alias("recent"),
        )
    )
    weekday_window = Window.partitionBy("weekday")
    cumulative_reported = F.sum("mature").over(weekday_window.orderBy("days"))
    weight = F.try_divide(F.sum("mature").over(weekday_window), cumulative_reported)
    weighted = counts.withColumn(
        "expected", F.col("recent") * F.coalesce(weight, F.lit(1.0))
    )
    return (
        where_not_null(weighted, "sold_month")
        .groupBy("sold_month")
        .agg(
            F.sum("recent").alias("reported_count"),
            F.sum("expected").alias("expected_count"),
        )
    )


def _get_recent_complete_counts(counts: DataFrame, look_back: int) -> DataFrame:
    """Return zero-filled counts per state for the latest dates, excluding partial snapshots."""
    latest_dates = F.slice(F.sort_array(F.collect_set("date"), asc=False), 1, look_back)
    date_spine = (
        counts.select("state")
        .distinct()
        .withColumn("dates", counts.agg(latest_dates).scalar())
        .select("state", F.posexplode("dates").alias("recency", "date"))
    )
    median_count = F.median("count").over(Window.partitionBy("state"))
    return (
        date_spine.join(counts, ["state", "date"], "left")
        .fillna({"count": 0})
        .withColumn("usual", median_count)
        .filter(F.col("count") >= _PARTIAL_SNAPSHOT_THRESHOLD * F.col("usual"))
    )


def _estimate_weekly_growth(complete_counts: DataFrame) -> DataFrame:
    """Return the median week-over-week growth factor, pooled across states, as a single row."""
    prev_week_window = week_offset_window(["state"], -1)
    paired = where_not_null(
        complete_counts.withColumn("earlier", F.max("count").over(prev_week_window)),
        "earlier",
    )
    growth = F.try_divide(F.sum("count"), F.sum("earlier")).alias("growth")
    return paired.groupBy("date").agg(growth).agg(F.median("growth"))
