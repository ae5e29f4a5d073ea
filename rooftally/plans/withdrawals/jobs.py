"""Withdrawal report jobs that read from a data directory.

A market selector is an empty string (all markets), a two-letter state code, ``top50``, or a
regular expression matching metro names.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.dates import DateLike
from rooftally.operators.joins import union_with_source
from rooftally.plans.withdrawals import history, single_week
from rooftally.plans.withdrawals.single_week import Market
from rooftally.session import materialize
from rooftally.sources.exports import export_report, make_report_name, write_reports
from rooftally.sources.store import read_tables

DEFAULT_WEEK = "2026-01-02"


def withdrawn_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    week: DateLike = DEFAULT_WEEK,
    single_family: bool = True,
    market: str = "",
    output_dir: str | None = None,
) -> DataFrame:
    """Export prior-week listings whose property is neither listed nor pending in ``week``."""
    listings, pendings, zip_map = _read_inputs(spark, data_dir)
    withdrawn = single_week.withdrawn_listings(listings, pendings, week, single_family)
    report = single_week.filter_to_market(withdrawn, zip_map, Market.parse(market))
    return export_report(report, output_dir, "withdrawn_listings")


def withdrawals_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    week: DateLike = DEFAULT_WEEK,
    single_family: bool = True,
    markets: Sequence[str] = ("", "ve", "harbor|falls", "top50"),
    output_dir: str | None = None,
) -> DataFrame:
    """Export one week's withdrawal rate per state, one report for each market selector."""
    report = _compute_rates_per_market(
        spark, data_dir, single_week.rates_by_state, week, single_family, markets
    )
    return _export_per_market(report, "state", markets, output_dir)


def withdrawals_by_metro(
    spark: SparkSession,
    data_dir: str,
    *,
    week: DateLike = DEFAULT_WEEK,
    single_family: bool = True,
    markets: Sequence[str] = ("", "ve", "harbor|falls"),
    output_dir: str | None = None,
) -> DataFrame:
    """Export one week's withdrawal rate per metro, one report for each market selector."""
    report = _compute_rates_per_market(
        spark, data_dir, single_week.rates_by_metro, week, single_family, markets
    )
    return _export_per_market(report, "metro", markets, output_dir)


def withdrawal_report(
    spark: SparkSession,
    data_dir: str,
    *,
    week: DateLike = DEFAULT_WEEK,
    single_family: bool = False,
    market: str = "top50",
    output_dir: str | None = None,
) -> DataFrame:
    """Export one market's withdrawn listings, state rates and metro rates for one week.

    Withdrawals are computed once and reused across all three reports. Returns the metro rates.
    """
    listings, pendings, zip_map = _read_inputs(spark, data_dir)
    market_filter = Market.parse(market)
    withdrawn = materialize(
        single_week.withdrawn_listings(listings, pendings, week, single_family)
    )
    counts = materialize(
        single_week.count_withdrawals_by_zip(listings, withdrawn, week, single_family)
    )
    state_rates = single_week.rates_by_state(counts, zip_map, market_filter)
    metro_rates = materialize(
        single_week.rates_by_metro(counts, zip_map, market_filter).orderBy("metro")
    )
    reports = {
        "withdrawn_listings": single_week.filter_to_market(
            withdrawn, zip_map, market_filter
        ),
        "withdrawals_by_state": state_rates.orderBy("state"),
        "withdrawals_by_metro": metro_rates,
    }
    write_reports(spark, output_dir, reports)
    return metro_rates


def withdrawal_history(
    spark: SparkSession,
    data_dir: str,
    *,
    single_family: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Export withdrawal counts and rates per state for every stored week."""
    listings, pendings = read_tables(spark, data_dir, "listings", "pendings")
    report = history.compute_weekly_state_rates(listings, pendings, single_family)
    return export_report(report, output_dir, "withdrawal_history", ["date", "state"])


def withdrawal_history_by_metro(
    spark: SparkSession, data_dir: str, *, single_family: bool = True
) -> DataFrame:
    """Compute withdrawal counts and rates per metro for every stored week."""
    return history.compute_weekly_metro_rates(
        *_read_inputs(spark, data_dir), single_family
    )


def withdrawal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each withdrawn property's outcome as sold, pending, relisted or off-market."""
    return history.classify_withdrawal_outcomes(
        *read_tables(spark, data_dir, "listings", "pendings", "solds")
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "listings", "pendings", "zip_to_metro")


def _compute_rates_per_market(
    spark: SparkSession,
    data_dir: str,
    rates: Callable[[DataFrame, DataFrame, Market], DataFrame],
    week: DateLike,
    single_family: bool,
    markets: Sequence[str],
) -> DataFrame:
    """Union the rate reports for all market selectors, reusing counts from the two snapshots."""
    listings, pendings, zip_map = _read_inputs(spark, data_dir)
    withdrawn = single_week.withdrawn_listings(listings, pendings, week, single_family)
    counts = materialize(
        single_week.count_withdrawals_by_zip(listings, withdrawn, week, single_family)
    )
    reports = {
        market: rates(counts, zip_map, Market.parse(market)) for market in markets
    }
    return union_with_source(reports, "market")


def _export_per_market(
    report: DataFrame, place: str, markets: Sequence[str], output_dir: str | None
) -> DataFrame:
    sorted_report = materialize(report.orderBy("market", place))
    reports = {
        f"withdrawals_by_{place}/{make_report_name('market', market)}": sorted_report.filter(
            F.col("market") == market
        ).drop(
            "market"
        )
        for market in markets
    }
    write_reports(report.sparkSession, output_dir, reports)
    return sorted_report
