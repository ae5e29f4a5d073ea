"""Jobs that run the statistical models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.dates import DateLike
from rooftally.plans.models import (
    forecasts,
    outliers,
    price_index,
    valuation,
    withdrawal_risk,
)
from rooftally.plans.models.segments import segment_zips, build_zip_profiles
from rooftally.sources.store import read_table, read_tables


def sale_price_outlier_bounds(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0
) -> DataFrame:
    """Compute the sale price range per state and type after sigma clipping removes all outliers."""
    return outliers.compute_outlier_bounds(read_table(spark, data_dir, "solds"), sigmas)


def repeat_sales_index(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: DateLike = "2024-03-01",
    last_day: DateLike = "2026-02-28",
) -> DataFrame:
    """Compute a monthly repeat-sales price index, which controls for the mix of homes sold."""
    return price_index.compute_repeat_sales_index(
        read_table(spark, data_dir, "solds"), first_day, last_day
    )


def sale_price_model(
    spark: SparkSession, data_dir: str, *, train_before: DateLike = "2025-12-01"
) -> DataFrame:
    """Train on the location and property features of earlier sales and predict later sale prices."""
    return valuation.predict_sale_prices(
        read_table(spark, data_dir, "solds"), train_before
    )


def withdrawal_risk_model(
    spark: SparkSession, data_dir: str, *, train_before: DateLike = "2026-02-06"
) -> DataFrame:
    """Train a withdrawal risk model on earlier weeks and score the listings of later weeks."""
    listings, pendings = read_tables(spark, data_dir, "listings", "pendings")
    return withdrawal_risk.score_recent_listings(listings, pendings, train_before)


def zip_market_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, min_sales: int = 3
) -> DataFrame:
    """Cluster ZIP codes into market segments, numbered by ascending price level."""
    return segment_zips(
        build_zip_profiles(read_table(spark, data_dir, "solds"), min_sales), segments
    )


def inventory_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_through: DateLike = "2026-01-30",
    weeks_ahead: int = 4,
    look_back: int = 7,
) -> DataFrame:
    """Forecast weekly listing counts per state and return them alongside the actual counts.

    The forecast uses the last ``look_back`` snapshots up to ``train_through``.
    """
    listings = read_table(spark, data_dir, "listings")
    return forecasts.forecast_inventory(listings, train_through, weeks_ahead, look_back)


def sales_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final sale counts of recent months, adjusting for late-arriving reports."""
    return forecasts.nowcast_sales(read_table(spark, data_dir, "solds"))
