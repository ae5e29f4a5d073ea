"""Job entry points that build inventory reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.plans.inventory import stock, timelines
from rooftally.sources.store import read_table, read_tables


def active_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's active properties, flagged as listed, under contract or both."""
    return stock.get_active_properties(
        *read_tables(spark, data_dir, "listings", "pendings")
    )


def approx_active_properties(
    spark: SparkSession, data_dir: str, *, trailing_days: int = 91
) -> DataFrame:
    """Estimate distinct active properties per state for each week and trailing quarter."""
    listings, pendings = read_tables(spark, data_dir, "listings", "pendings")
    return stock.estimate_active_counts(listings, pendings, trailing_days)


def inventory_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week property transitions between absent, listed and pending."""
    return stock.count_status_transitions(
        *read_tables(spark, data_dir, "listings", "pendings")
    )


def weekly_market_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listings, properties and median asking prices by week, market and property type."""
    return stock.summarize_market_inventory(
        *read_tables(spark, data_dir, "listings", "zip_to_metro")
    )


def weekly_market_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending contracts by week and market, a demand signal that leads sales by weeks."""
    tables = read_tables(spark, data_dir, "pendings", "listings", "zip_to_metro")
    return stock.summarize_market_contracts(*tables)


def months_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months of single-family supply per metro at each month's sales rate."""
    tables = read_tables(spark, data_dir, "listings", "solds", "zip_to_metro")
    return stock.compute_months_of_supply(*tables)


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous period a property was listed, even across listing id changes."""
    return timelines.build_listing_spells(read_table(spark, data_dir, "listings"))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each listing's weekly rows into date ranges with a constant asking price."""
    return timelines.build_price_history(read_table(spark, data_dir, "listings"))


def price_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of asking price reductions by week and state."""
    return timelines.summarize_price_reductions(read_table(spark, data_dir, "listings"))
