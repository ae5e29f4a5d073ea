"""Sales report jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.plans.sales import prices, timing
from rooftally.plans.sales.prices import SUMMARY_KEYS
from rooftally.session import materialize, run_concurrently
from rooftally.sources.exports import export_report, write_reports
from rooftally.sources.store import read_table, read_tables


def solds_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    top50: bool = False,
    with_ratio: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Export monthly sale count, median price and mean sale-to-list ratio per market and type.

    Outlier ratios are excluded from the mean. Sales with no metro mapping are grouped under the
    ``UNKNOWN`` market. Monthly sale counts are written to a second report.
    """
    solds, zip_map = _read_solds_and_zip_map(spark, data_dir)
    summary = prices.monthly_summary(
        prices.market_sales(solds, zip_map, top50), with_ratio
    )
    counts = prices.monthly_counts(solds, zip_map, top50)
    sorted_reports = [summary.orderBy(SUMMARY_KEYS), counts.orderBy("sold_month")]
    summary, counts = run_concurrently(spark, materialize, sorted_reports)
    write_reports(
        spark, output_dir, {"solds_summary": summary, "sold_counts_by_month": counts}
    )
    return summary


def solds_summary_top50(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export monthly count and median price per type for the markets with a display name."""
    return solds_summary(
        spark, data_dir, top50=True, with_ratio=False, output_dir=output_dir
    )


def solds_summary_unbounded(
    spark: SparkSession,
    data_dir: str,
    *,
    top50: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the monthly summary for mapped markets, including outlier ratios in the mean."""
    sales = prices.market_sales(
        *_read_solds_and_zip_map(spark, data_dir), top50, keep_unmapped=False
    )
    report = prices.monthly_summary(sales, with_ratio=True, bounded=False).select(
        *SUMMARY_KEYS, "sold_count", "median_sold_price", "average_sale_to_list_ratio"
    )
    return export_report(report, output_dir, "solds_summary_unbounded", SUMMARY_KEYS)


def sold_counts_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    top50: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the number of sales closed per month, counting each sale once per matching metro."""
    report = prices.monthly_counts(*_read_solds_and_zip_map(spark, data_dir), top50)
    return export_report(report, output_dir, "sold_counts_by_month", ["sold_month"])


def solds_by_metro(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "harbor",
    output_dir: str | None = None,
) -> DataFrame:
    """Export sales and their sale-to-list ratios for metros whose name contains ``text``."""
    report = prices.sales_in_metros(*_read_solds_and_zip_map(spark, data_dir), text)
    return export_report(report, output_dir, "solds_by_metro")


def solds_date_histograms(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export separate histograms of sales by listing and contract date, and return their union."""
    histograms = timing.build_milestone_histograms(read_table(spark, data_dir, "solds"))
    histograms = materialize(histograms.orderBy("milestone", "day"))
    reports = {
        f"{milestone}_histogram": histograms.filter(
            F.col("milestone") == milestone
        ).select(F.col("day").alias(milestone), "count")
        for milestone in timing.MILESTONES
    }
    write_reports(spark, output_dir, reports)
    return histograms


def sold_milestone_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export counts of non-null listing and contract dates for each reporting week's sales."""
    report = timing.count_milestones(read_table(spark, data_dir, "solds"))
    return export_report(report, output_dir, "sold_milestone_counts", ["date"])


def market_price_trend(
    spark: SparkSession, data_dir: str, *, window_months: int = 3
) -> DataFrame:
    """Compute the rolling median single-family price and its YoY ratio per metro and month."""
    return prices.price_trend(*_read_solds_and_zip_map(spark, data_dir), window_months)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, volume and exact median price by month, state and type, with all subtotals."""
    return prices.rollup(read_table(spark, data_dir, "solds"))


def approx_sold_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 10th, 50th and 90th price percentiles per metro and type in one pass."""
    return prices.approximate_percentiles(*_read_solds_and_zip_map(spark, data_dir))


def valuation_accuracy(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.1
) -> DataFrame:
    """Measure the accuracy of the supplier's estimates as a proxy for closing prices."""
    return prices.valuation_accuracy(read_table(spark, data_dir, "solds"), tolerance)


def top_offices_by_metro(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top brokerage offices by sale count in each metro, with their market share."""
    return prices.top_offices(*_read_solds_and_zip_map(spark, data_dir), count)


def sale_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median days between listing, contract and closing, per month and state."""
    return timing.compute_milestone_durations(read_table(spark, data_dir, "solds"))


def sale_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's reporting lag distribution in weeks, to assess data completeness."""
    return timing.compute_reporting_lag(read_table(spark, data_dir, "solds"))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each resale with the previous sale, adding the days held and the price ratio."""
    return timing.find_repeat_sale_pairs(read_table(spark, data_dir, "solds"))


def _read_solds_and_zip_map(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "solds", "zip_to_metro")
