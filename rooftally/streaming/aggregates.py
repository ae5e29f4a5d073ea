"""Aggregates that can be maintained incrementally."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import month_label
from rooftally.functions.measures import bounded_ratio
from rooftally.functions.parsing import snapshot_day
from rooftally.functions.text import is_blank, repair_code
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import union_by_name
from rooftally.operators.markets import attach_metro
from rooftally.schemas import SINGLE_FAMILY

# (table, status, price column) for each lifecycle stage, from earliest to latest.
_STAGES = [
    ("listings", "listed", "price"),
    ("pendings", "pending", "price"),
    ("solds", "sold", "sold_price"),
]


def count_snapshot_records(records: DataFrame) -> DataFrame:
    """Count delivered listings per file and day. Unparseable dates are grouped under null."""
    return records.groupBy("file_name", snapshot_day("date").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("type") == SINGLE_FAMILY).alias("single_family_count"),
        F.count_if(is_blank("parcel_number")).alias("missing_parcel_count"),
    )


def deduplicate_sale_reports(solds: DataFrame) -> DataFrame:
    """Emit each sale once, in the batch that first reports it, keeping one state entry per sale.

    Reports are deduplicated on property, sale date, normalized ZIP and both prices. Unlike
    ``dropDuplicates``, an aggregation combines any number of duplicates before the shuffle.
    """
    # A batch emits every sale it contains. A sale is new if all its reports share one batch time.
    return (
        where_not_null(solds, "property_id", "sold_date")
        .withColumns({"zip": repair_code("zip"), "batch_time": F.current_timestamp()})
        .groupBy("property_id", "sold_date", "zip", "sold_price", "list_price_final")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )


def aggregate_monthly_sums(sales: DataFrame, zip_map: DataFrame) -> DataFrame:
    """Count and sum deduplicated sales per month and metro, for ``build_monthly_mean_columns``."""
    ratio = bounded_ratio("sold_price", "list_price_final")
    return (
        attach_metro(sales, zip_map, repaired=True)
        .groupBy(month_label("sold_date").alias("sold_month"), "metro")
        .agg(
            F.count("*").alias("sold_count"),
            F.count("sold_price").alias("price_count"),
            F.sum(F.col("sold_price").cast("double")).alias("price_sum"),
            F.count(ratio).alias("ratio_count"),
            F.sum(ratio).alias("ratio_sum"),
        )
    )


def build_monthly_mean_columns() -> dict[str, Column]:
    """Build columns for the mean price and mean in-range sale-to-list ratio (null if no values)."""
    return {
        "average_sold_price": F.try_divide("price_sum", "price_count"),
        "average_sale_to_list_ratio": F.try_divide("ratio_sum", "ratio_count"),
    }


def property_status(fact_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each property's latest status, breaking date ties by later stage, then higher price."""
    observations = union_by_name(
        where_not_null(fact_tables[table], "property_id").select(
            "property_id",
            "date",
            F.lit(stage).alias("stage"),
            F.col(price_col).alias("price"),
            F.lit(status).alias("status"),
        )
        for stage, (table, status, price_col) in enumerate(_STAGES)
    )
    latest = F.max(F.struct("date", "stage", "price", "status"))
    return observations.groupBy("property_id").agg(
        latest["status"].alias("status"),
        latest["date"].alias("last_seen"),
        latest["price"].alias("price"),
        F.min("date").alias("first_seen"),
        F.count("*").alias("sighting_count"),
    )
