"""Jobs that build property-level reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.dates import DateLike
from rooftally.operators.filters import for_week, filter_single_family
from rooftally.plans.properties import comparables, lifecycle, stages
from rooftally.sources.exports import export_report
from rooftally.sources.store import read_facts, read_tables


def common_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    week: DateLike | None = "2025-12-12",
    single_family: bool = False,
    sold_only: bool = False,
    both_only: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Export one week's listed and pending properties side by side, joined to all their sales.

    If ``week`` is None, all weeks are included. ``sold_only`` keeps properties that have a sale,
    and ``both_only`` keeps those that are listed and pending at the same time.
    """
    listings, pendings, solds = read_facts(spark, data_dir).values()
    snapshots = [filter_single_family(df, single_family) for df in (listings, pendings)]
    if week is not None:
        snapshots = [for_week(df, week) for df in snapshots]
    report = stages.join_sales(
        stages.join_listings_to_pendings(*snapshots, both_only), solds, sold_only
    )
    return export_report(report, output_dir, "common_properties")


def common_properties_sold(
    spark: SparkSession,
    data_dir: str,
    *,
    week: DateLike = "2025-11-14",
    output_dir: str | None = None,
) -> DataFrame:
    """Export one week's listed or pending single-family homes that have a recorded sale."""
    return common_properties(
        spark,
        data_dir,
        week=week,
        single_family=True,
        sold_only=True,
        output_dir=output_dir,
    )


def common_properties_both(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export homes that are listed while under contract, with their sales, for all weeks."""
    return common_properties(
        spark, data_dir, week=None, both_only=True, output_dir=output_dir
    )


def address_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "oak%r",
    output_dir: str | None = None,
) -> DataFrame:
    """Export all listings, contracts and sales whose street address contains the pattern ``text``.

    Matching is case-insensitive; ``%`` matches any string and ``_`` matches any single character.
    """
    report = stages.search_addresses(read_facts(spark, data_dir), text)
    return export_report(report, output_dir, "address_search")


def property_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per property with when and how often it was listed, under contract and sold."""
    return lifecycle.summarize_lifecycle(**read_facts(spark, data_dir))


def listing_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each week's newly listed properties reach contract and sale, and how soon."""
    return lifecycle.build_cohort_funnel(**read_facts(spark, data_dir))


def pending_fallthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contract as closed, fallen through, still open or ended with unknown outcome."""
    return lifecycle.classify_contract_outcomes(**read_facts(spark, data_dir))


def time_to_contract_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a survival curve per property type: the share of new listings not yet under contract."""
    return lifecycle.estimate_time_to_contract_curve(
        *read_tables(spark, data_dir, "listings", "pendings")
    )


def sale_last_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its last list price in the snapshots, to validate the reported list price."""
    return stages.join_last_list_price(
        *read_tables(spark, data_dir, "solds", "listings")
    )


def comparable_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    week: DateLike = "2026-02-27",
    count: int = 5,
    radius_m: int = 5000,
    months_back: int = 12,
) -> DataFrame:
    """Find the nearest recent sales of the same property type for every listing in one week."""
    listings, solds = read_tables(spark, data_dir, "listings", "solds")
    return comparables.find_comparable_sales(
        listings, solds, week, count, radius_m, months_back
    )
