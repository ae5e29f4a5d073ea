"""Withdrawal history for all stored weeks, with query plans that do not grow with the week count.

Target weeks are the snapshot dates in the listings table, regardless of property type. No
withdrawals are reported for a missing week, the week after it, or the week after the latest
snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import (
    DAYS_PER_WEEK,
    earliest_event,
    first_date_after,
    first_date_on_or_after,
    week_offset_window,
)
from rooftally.operators.calendars import filter_to_snapshot_dates, property_calendar
from rooftally.operators.filters import filter_single_family, where_not_null
from rooftally.operators.joins import lookup_join, union_by_name
from rooftally.operators.markets import attach_metro
from rooftally.plans.withdrawals.single_week import compute_withdrawal_rates


def compute_weekly_state_rates(
    listings: DataFrame, pendings: DataFrame, single_family: bool = True
) -> DataFrame:
    """Compute withdrawal rates per target week (``date``) and raw state value, including null."""
    return compute_withdrawal_rates(
        count_weekly_withdrawals(listings, pendings, "state", single_family),
        "date",
        "state",
    )


def compute_weekly_metro_rates(
    listings: DataFrame,
    pendings: DataFrame,
    zip_map: DataFrame,
    single_family: bool = True,
) -> DataFrame:
    """Compute withdrawal rates per target week and metro, aggregating by ZIP before the join."""
    zip_counts = count_weekly_withdrawals(listings, pendings, "zip", single_family)
    return compute_withdrawal_rates(attach_metro(zip_counts, zip_map), "date", "metro")


def find_all_withdrawals(
    listings: DataFrame, pendings: DataFrame, single_family: bool = True
) -> DataFrame:
    """Return all withdrawn listing rows, with ``date`` shifted to the withdrawal week."""
    join_keys = ["property_id", "date"]
    active = union_by_name(
        filter_single_family(df, single_family).select(join_keys)
        for df in (listings, pendings)
    )
    shifted_listings = where_not_null(
        filter_single_family(listings, single_family), "property_id"
    ).withColumn("date", F.date_add("date", DAYS_PER_WEEK))
    return lookup_join(
        filter_to_snapshot_dates(shifted_listings, listings),
        active.distinct(),
        join_keys,
        "left_anti",
    )


def classify_withdrawal_outcomes(
    listings: DataFrame, pendings: DataFrame, solds: DataFrame
) -> DataFrame:
    """Classify withdrawals by their next event, per property (of any type) and withdrawal week.

    The outcome is the earliest of a sale closed on or after the last listed date (``sold``), a
    later contract (``pending``) or a later listing (``relisted``), with ties broken in that order.
    It defaults to ``off_market`` if there is no such event.
    """
    active_dates = F.array_union("listed_days", "pending_days")
    next_week_dates = F.transform(
        "listed_days", lambda day: F.date_add(day, DAYS_PER_WEEK)
    )
    candidate_withdrawals = property_calendar(listings, pendings, solds).withColumn(
        "date", F.explode(F.array_except(next_week_dates, active_dates))
    )
    next_event = earliest_event(
        sold=first_date_on_or_after("sold_days", F.date_sub("date", DAYS_PER_WEEK)),
        pending=first_date_after("pending_days", "date"),
        relisted=first_date_after("listed_days", "date"),
    )
    return (
        filter_to_snapshot_dates(candidate_withdrawals, listings)
        .withColumn("event", next_event)
        .select(
            "date",
            "property_id",
            F.coalesce("event.name", F.lit("off_market")).alias("outcome"),
            F.col("event.day").alias("outcome_date"),
            F.datediff("event.day", "date").alias("days_to_outcome"),
        )
    )


def count_weekly_withdrawals(
    listings: DataFrame, pendings: DataFrame, region_col: str, single_family: bool
) -> DataFrame:
    """Count prior-week and withdrawn listings per target week and ``region_col``.

    Rows are pre-aggregated by property, week and region to limit shuffle skew from properties with
    many listings. A window that looks seven days ahead avoids a self-join of the history.
    """
    listed = filter_single_family(listings, single_family).select(
        "property_id", "date", region_col, F.lit(1).alias("listed")
    )
    pending = where_not_null(
        filter_single_family(pendings, single_family), "property_id"
    )
    weekly_activity = (
        union_by_name([listed, pending.select("property_id", "date")])
        .groupBy("property_id", "date", region_col)
        .agg(F.count("listed").alias("listed"))
    )
    is_missing_id = F.col("property_id").isNull()
    next_week_window = week_offset_window(
        ["property_id", F.when(is_missing_id, F.col(region_col))], 1
    )
    counts = (
        weekly_activity.withColumn(
            "gone", ~is_missing_id & (F.count("*").over(next_week_window) == 0)
        )
        .filter(F.col("listed") > 0)
        .groupBy(F.date_add("date", DAYS_PER_WEEK).alias("date"), region_col)
        .agg(
            F.sum("listed").alias("prior_week_listings"),
            F.sum(F.when(F.col("gone"), F.col("listed"))).alias("withdrawn_count"),
        )
    )
    return filter_to_snapshot_dates(counts, listings)
