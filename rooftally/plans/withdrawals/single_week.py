"""Withdrawn listings and withdrawal rates by state and metro for a single week.

A listing is withdrawn in a given week if it was listed exactly seven days earlier and its property
is now neither listed nor under contract. The join key is ``property_id``, so relisting under a new
listing ID is not a withdrawal. A direct sale does count as a withdrawal, as does a change of
property type when the type filter is enabled. A listing with a null ``property_id`` counts as
listed but never as withdrawn.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import DateLike, prior_week
from rooftally.functions.measures import percentage
from rooftally.operators.filters import (
    for_week,
    in_state,
    filter_single_family,
    where_matches,
    where_not_null,
)
from rooftally.operators.joins import lookup_join, null_safe_join, union_by_name
from rooftally.operators.markets import (
    attach_display_name,
    attach_metro,
    top_market_map,
)


@dataclass(frozen=True)
class Market:
    """Market filter for withdrawal reports. Matches all withdrawals when no field is set."""

    state: str | None = None
    metro_pattern: str | None = None
    top50: bool = False

    @classmethod
    def parse(cls, selector: str) -> "Market":
        """Parse ``top50`` (case-insensitive), a two-letter state, a metro regex or ``""`` (all)."""
        if selector.lower() == "top50":
            return cls(top50=True)
        return (
            cls(state=selector)
            if len(selector) == 2
            else cls(metro_pattern=selector or None)
        )


def filter_to_market(df: DataFrame, zip_map: DataFrame, market: Market) -> DataFrame:
    """Filter to ``market`` and add ``metro`` and ``display_name``, one row per ZIP map match."""
    if market.top50:
        return attach_metro(df, top_market_map(zip_map), keep_unmapped=False)
    df = attach_metro(in_state(df, market.state) if market.state else df, zip_map)
    return (
        where_matches(df, "metro", market.metro_pattern) if market.metro_pattern else df
    )


def withdrawn_listings(
    listings: DataFrame, pendings: DataFrame, week: DateLike, single_family: bool = True
) -> DataFrame:
    """Return the listings withdrawn in ``week``, keeping their original prior-week ``date``."""
    listings, pendings = filter_single_family(
        listings, single_family
    ), filter_single_family(pendings, single_family)
    active_ids = union_by_name(
        for_week(df, week).select("property_id") for df in (listings, pendings)
    )
    prior_listings = where_not_null(for_week(listings, prior_week(week)), "property_id")
    return lookup_join(
        prior_listings, active_ids.distinct(), ["property_id"], "left_anti"
    )


def count_withdrawals_by_zip(
    listings: DataFrame,
    withdrawn: DataFrame,
    week: DateLike,
    single_family: bool = True,
) -> DataFrame:
    """Count prior-week and withdrawn listings per state and ZIP, as input to the rate reports."""
    prior_listings = for_week(
        filter_single_family(listings, single_family), prior_week(week)
    )
    flagged_listings = union_by_name(
        df.select("state", "zip", F.lit(is_withdrawn).alias("withdrawn"))
        for df, is_withdrawn in ((prior_listings, False), (withdrawn, True))
    )
    return flagged_listings.groupBy("state", "zip").agg(
        F.count_if(~F.col("withdrawn")).alias("prior_week_listings"),
        F.count_if("withdrawn").alias("withdrawn_count"),
    )


def compute_withdrawal_rates(counts: DataFrame, *group_keys: str) -> DataFrame:
    """Sum partial counts per group and add ``withdrawal_percentage``."""
    totals = counts.groupBy(*group_keys).agg(
        F.sum("prior_week_listings").alias("prior_week_listings"),
        F.coalesce(F.sum("withdrawn_count"), F.lit(0)).alias("withdrawn_count"),
    )
    withdrawal_pct = percentage("withdrawn_count", "prior_week_listings")
    return totals.withColumn("withdrawal_percentage", withdrawal_pct)


def rates_by_state(
    zip_counts: DataFrame, zip_map: DataFrame, market: Market
) -> DataFrame:
    """Compute the market's withdrawals as a percentage of all prior-week listings per state.

    Each withdrawal is counted once. A state selector returns only that state, a metro pattern
    returns every state, and ``top50`` returns states with a withdrawal in a top-50 market.
    """
    if not (market.top50 or market.metro_pattern):
        return compute_withdrawal_rates(
            in_state(zip_counts, market.state) if market.state else zip_counts, "state"
        )
    market_zips = filter_to_market(zip_counts.select("zip"), zip_map, market).select(
        "zip"
    )
    market_counts = null_safe_join(zip_counts, market_zips, ["zip"], "left_semi")
    report = compute_withdrawal_rates(
        _with_all_zip_denominator(market_counts, zip_counts), "state"
    )
    return report.filter(F.col("withdrawn_count") > 0) if market.top50 else report


def rates_by_metro(
    zip_counts: DataFrame, zip_map: DataFrame, market: Market
) -> DataFrame:
    """Compute the market's withdrawals as a percentage of all prior-week listings per metro.

    A state selector returns every metro but counts only that state's withdrawals. A metro pattern
    or ``top50`` returns only the matching metros; ``top50`` also adds display names.
    """
    if market.state:
        counts = _with_all_zip_denominator(
            in_state(zip_counts, market.state), zip_counts
        )
        return compute_withdrawal_rates(attach_metro(counts, zip_map), "metro")
    report = compute_withdrawal_rates(
        filter_to_market(zip_counts, zip_map, market), "metro"
    )
    return attach_display_name(report, zip_map) if market.top50 else report


def _with_all_zip_denominator(
    market_counts: DataFrame, zip_counts: DataFrame
) -> DataFrame:
    """Union withdrawal counts from ``market_counts`` with listing counts from every ZIP."""
    return union_by_name(
        [zip_counts.drop("withdrawn_count"), market_counts.drop("prior_week_listings")]
    )
