"""Sale timing metrics: milestone dates and durations, reporting lag and repeat sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import DAYS_PER_WEEK, month_label
from rooftally.operators.filters import where_not_null
from rooftally.operators.medians import aggregate_with_medians

MILESTONES = ["listed_on", "pending_on"]

# Natural key of a sale, used to deduplicate repeated reports.
SALE_KEY = ["property_id", "sold_date"]


def build_milestone_histograms(solds: DataFrame) -> DataFrame:
    """Count sales per listing date and per contract date in a single scan."""
    milestone_dates = solds.unpivot([], MILESTONES, "milestone", "day")
    return where_not_null(milestone_dates, "day").groupBy("milestone", "day").count()


def count_milestones(solds: DataFrame) -> DataFrame:
    """Count the non-null values of each milestone column per reporting week."""
    return solds.groupBy("date").agg(
        *[F.count(column).alias(f"{column}_count") for column in MILESTONES]
    )


def compute_milestone_durations(solds: DataFrame) -> DataFrame:
    """Compute median days between listing, contract and closing, per closing month and state.

    A sale with any negative duration is counted as out of order and excluded from all medians.
    """
    durations = {
        "median_days_to_contract": F.datediff("pending_on", "listed_on"),
        "median_days_to_close": F.datediff("sold_date", "pending_on"),
        "median_days_total": F.datediff("sold_date", "listed_on"),
    }
    is_out_of_order = F.least(*durations.values()) < 0
    return aggregate_with_medians(
        where_not_null(solds, "sold_date").withColumn(
            "sold_month", month_label("sold_date")
        ),
        ["sold_month", "state"],
        [
            F.count("*").alias("sold_count"),
            F.count_if(is_out_of_order).alias("out_of_order_count"),
        ],
        {
            name: F.when(~is_out_of_order, duration)
            for name, duration in durations.items()
        },
    )


def get_first_reports(solds: DataFrame) -> DataFrame:
    """Return one row per sale with ``lag_days`` from closing to its first report.

    Sales with a negative lag are dropped.
    """
    return (
        where_not_null(solds, *SALE_KEY)
        .groupBy(*SALE_KEY)
        .agg(F.datediff(F.min("date"), "sold_date").alias("lag_days"))
        .filter(F.col("lag_days") >= 0)
    )


def compute_reporting_lag(solds: DataFrame) -> DataFrame:
    """Count sales by closing month and lag in whole weeks, with the cumulative share reported."""
    counts = (
        get_first_reports(solds)
        .groupBy(
            month_label("sold_date").alias("sold_month"),
            F.floor(F.col("lag_days") / DAYS_PER_WEEK).cast("int").alias("lag_weeks"),
        )
        .agg(F.count("*").alias("sale_count"))
    )
    month_window = Window.partitionBy("sold_month")
    running_total = F.sum("sale_count").over(month_window.orderBy("lag_weeks"))
    return counts.withColumn(
        "cumulative_share", running_total / F.sum("sale_count").over(month_window)
    )


def find_repeat_sale_pairs(solds: DataFrame) -> DataFrame:
    """Pair each sale with the property's previous sale, ignoring sales without a positive price.

    Repeated reports of a sale are deduplicated by keeping the latest, breaking ties by highest
    price. This leaves at most one row per property and day before the window is applied.
    """
    sales = (
        where_not_null(solds, *SALE_KEY)
        .filter(F.col("sold_price") > 0)
        .groupBy(*SALE_KEY)
        .agg(F.max(F.struct("date", "sold_price"))["sold_price"].alias("sold_price"))
    )
    property_window = Window.partitionBy("property_id").orderBy("sold_date")
    pairs = sales.withColumns(
        {
            "previous_sold_date": F.lag("sold_date").over(property_window),
            "previous_price": F.lag("sold_price").over(property_window),
        }
    )
    return where_not_null(pairs, "previous_sold_date").withColumns(
        {
            "days_held": F.datediff("sold_date", "previous_sold_date"),
            "price_ratio": F.col("sold_price") / F.col("previous_price"),
        }
    )
