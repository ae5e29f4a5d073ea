"""Weekly inventory, contract, closing and withdrawal counts for markets with a display name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import DAYS_PER_WEEK
from rooftally.functions.text import is_blank
from rooftally.operators.calendars import filter_to_snapshot_dates, snapshot_dates
from rooftally.operators.filters import filter_single_family
from rooftally.operators.joins import union_by_name
from rooftally.operators.markets import attach_metro
from rooftally.plans.withdrawals.history import count_weekly_withdrawals

GROUP_KEYS = ["date", "market_name"]


def build_weekly_report(
    listings: DataFrame,
    pendings: DataFrame,
    solds: DataFrame,
    zip_map: DataFrame,
    single_family: bool = True,
) -> DataFrame:
    """Return one row per listings date and named market, zero-filled where there is no activity.

    Sales are counted over the seven days ending on the date. A count is null if a required snapshot
    is missing: that date's pendings or, for withdrawals, the previous week's listings. Rows are
    pre-aggregated by ZIP before the join to the mapping.
    """

    def count_by_zip(df: DataFrame, date_col: str, count_col: str) -> DataFrame:
        grouped = filter_single_family(df, single_family).groupBy(
            F.col(date_col).alias("date"), "zip"
        )
        return grouped.agg(F.count("*").alias(count_col))

    closings = (
        count_by_zip(solds, "sold_date", "sold_count")
        .withColumn("days_ago", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .withColumn("date", F.date_add("date", "days_ago"))
    )
    zip_counts = union_by_name(
        [
            count_by_zip(listings, "date", "listing_count"),
            count_by_zip(pendings, "date", "pending_count"),
            filter_to_snapshot_dates(closings, listings),
            count_weekly_withdrawals(listings, pendings, "zip", single_family),
        ]
    )
    metric_availability = {
        "listing_count": F.lit(True),
        "pending_count": F.array_contains(
            _snapshot_dates_subquery(pendings), F.col("date")
        ),
        "sold_count": F.lit(True),
        "withdrawn_count": F.array_contains(
            _snapshot_dates_subquery(listings), F.date_sub("date", DAYS_PER_WEEK)
        ),
    }
    named_zip_map = zip_map.filter(~is_blank("display_name"))
    market_col = F.col("display_name").alias("market_name")
    totals = (
        attach_metro(zip_counts, named_zip_map, keep_unmapped=False)
        .groupBy("date", market_col)
        .agg(*[F.sum(name).alias(name) for name in metric_availability])
    )
    markets = (
        named_zip_map.select(market_col)
        .distinct()
        .withColumn("dates", _snapshot_dates_subquery(listings))
    )
    date_spine = markets.select(F.explode("dates").alias("date"), "market_name")
    metric_cols = [
        F.when(is_available, F.zeroifnull(name)).alias(name)
        for name, is_available in metric_availability.items()
    ]
    return date_spine.join(totals, GROUP_KEYS, "left").select(*GROUP_KEYS, *metric_cols)


def _snapshot_dates_subquery(snapshots: DataFrame) -> Column:
    return snapshot_dates(snapshots).agg(F.collect_list("date")).scalar()
