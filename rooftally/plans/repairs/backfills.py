"""Backfill missing values from other records of the same property. Ambiguous matches stay null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.addresses import address_key_columns
from rooftally.functions.dates import first_date_on_or_after
from rooftally.functions.text import clean_text
from rooftally.operators.calendars import property_calendar
from rooftally.operators.filters import where_blank, where_not_null
from rooftally.operators.joins import lookup_join, union_by_name, union_with_source
from rooftally.schemas import SNAPSHOT_TABLES


def fill_parcel_numbers(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return listings missing a parcel number, with a backfilled value looked up by property ID."""
    lookup_df = union_by_name(
        df.select("property_id", clean_text("parcel_number").alias("value"))
        for df in facts.values()
    )
    blank_parcel_df = where_blank(facts["listings"], "parcel_number")
    missing_df = blank_parcel_df.select("date", "listing_id", "property_id")
    return _fill_if_unambiguous(missing_df, lookup_df, ["property_id"], "filled_parcel")


def recover_property_ids(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return listings and pendings missing a property ID, with the ID looked up by address."""
    address_keys = address_key_columns()
    lookup_df = union_by_name(
        df.withColumns(address_keys).select(
            *address_keys, F.col("property_id").alias("value")
        )
        for df in facts.values()
    )
    missing_by_table = {
        name: facts[name]
        .filter(F.col("property_id").isNull())
        .withColumns(address_keys)
        .select("date", F.col(spec.row_id).alias("row_id"), *address_keys)
        for name, spec in SNAPSHOT_TABLES.items()
    }
    filled_df = _fill_if_unambiguous(
        union_with_source(missing_by_table),
        lookup_df,
        list(address_keys),
        "recovered_property_id",
    )
    return filled_df.drop(*address_keys)


def fill_sale_milestones(
    solds: DataFrame, listings: DataFrame, pendings: DataFrame, days_back: int = 365
) -> DataFrame:
    """Return each sale's listing and contract dates, along with the source of each date.

    Use the earliest date in the sale's records (``reported``), falling back to the property's first
    snapshot in the ``days_back`` days up to closing (``snapshot``), or null (``missing``).
    """
    sales = (
        where_not_null(solds, "property_id", "sold_date")
        .groupBy("property_id", "sold_date")
        .agg(
            F.min("listed_on").alias("listed_on"),
            F.min("pending_on").alias("pending_on"),
        )
    )

    def fill_milestone(milestone_col: str, dates_col: str) -> list[Column]:
        first_seen = first_date_on_or_after(
            dates_col, F.date_sub("sold_date", days_back)
        )
        snapshot_date = F.when(first_seen <= F.col("sold_date"), first_seen)
        source = (
            F.when(F.col(milestone_col).isNotNull(), "reported")
            .when(snapshot_date.isNotNull(), "snapshot")
            .otherwise("missing")
        )
        return [
            F.coalesce(milestone_col, snapshot_date).alias(milestone_col),
            source.alias(f"{milestone_col}_source"),
        ]

    return sales.join(
        property_calendar(listings, pendings), "property_id", "left"
    ).select(
        "property_id",
        "sold_date",
        *fill_milestone("listed_on", "listed_days"),
        *fill_milestone("pending_on", "pending_days"),
    )


def _fill_if_unambiguous(
    missing_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], output_col: str
) -> DataFrame:
    """Add ``candidate_count`` (distinct values per key) and set ``output_col`` if there is only one."""
    candidates = (
        lookup_df.distinct()
        .groupBy(*join_keys)
        .agg(F.count("value").alias("candidate_count"), F.max("value").alias("value"))
    )
    return lookup_join(missing_df, candidates, join_keys).select(
        *missing_df.columns,
        F.coalesce("candidate_count", F.lit(0)).alias("candidate_count"),
        F.when(F.col("candidate_count") == 1, F.col("value")).alias(output_col),
    )
