"""Match property records across listings, pendings and solds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.measures import sale_to_list_ratio
from rooftally.functions.parsing import LOCATION_CODES
from rooftally.functions.text import repair_code
from rooftally.operators.filters import where_like, where_not_null
from rooftally.operators.joins import (
    lookup_join,
    null_safe_join,
    skew_safe_outer_join,
    union_with_source,
)
from rooftally.session import materialize, run_concurrently

_ADDRESS_COLUMNS = ["county_fips_code", "street_address", "city", "state", "zip"]


def join_listings_to_pendings(
    listings: DataFrame, pendings: DataFrame, both_only: bool = False
) -> DataFrame:
    """Join listings to pendings on snapshot date, property ID and address.

    The join is null-safe, and ZIP and county codes are repaired in both the keys and the output.
    Uses a full outer join by default, or an inner join if ``both_only`` is set.
    """
    join_keys = ["property_id", "date", *_ADDRESS_COLUMNS]
    repaired_codes = {code_col: repair_code(code_col) for code_col in LOCATION_CODES}
    listed_df = listings.withColumns(repaired_codes).select(
        *join_keys, "listing_id", F.col("price").alias("listing_price")
    )
    pending_df = pendings.withColumns(repaired_codes).select(
        *join_keys,
        "pending_id",
        F.col("price").alias("pending_price"),
        "days_in_contract"
    )
    if both_only:
        joined_df = null_safe_join(listed_df, pending_df, join_keys)
    else:
        join_inputs = run_concurrently(
            listed_df.sparkSession, materialize, [listed_df, pending_df]
        )
        joined_df = skew_safe_outer_join(*join_inputs, join_keys, "full")
    value_cols = ["listing_price", "pending_price", "days_in_contract"]
    return joined_df.select(
        "date",
        "property_id",
        "listing_id",
        "pending_id",
        *_ADDRESS_COLUMNS,
        *value_cols
    )


def join_sales(df: DataFrame, solds: DataFrame, sold_only: bool = False) -> DataFrame:
    """Join each row to all sale records for its property, regardless of date.

    Unmatched rows are kept with a null ``sold_date`` and ``sold_price`` unless ``sold_only`` is
    set. Null property IDs never match.
    """
    sales = where_not_null(solds, "property_id").select(
        "property_id", "sold_date", "sold_price"
    )
    if sold_only:
        return lookup_join(df, sales, ["property_id"], "inner")
    df = materialize(df)
    matched_sales = lookup_join(
        sales, df.select("property_id").distinct(), ["property_id"], "left_semi"
    )
    return skew_safe_outer_join(df, materialize(matched_sales), ["property_id"], "left")


def search_addresses(tables: Mapping[str, DataFrame], text: str) -> DataFrame:
    """Return rows from all tables whose street address contains ``text``, tagged by ``source``."""
    matches = {
        name: where_like(df, "street_address", text) for name, df in tables.items()
    }
    return union_with_source(matches, "source")


def join_last_list_price(solds: DataFrame, listings: DataFrame) -> DataFrame:
    """As-of join each sale record to the latest positive list price on or before its closing date.

    Ties on the same date are broken by the lowest listing ID. This leaves one price per property
    and week, few enough to search in an array instead of joining every sale-listing pair.
    """
    price_history = (
        where_not_null(listings, "property_id")
        .filter(F.col("price") > 0)
        .groupBy("property_id", "date")
        .agg(
            F.min("listing_id").alias("id"),
            F.min_by("price", "listing_id").alias("price"),
        )
        .groupBy("property_id")
        .agg(F.collect_list(F.struct("date", "id", "price")).alias("asks"))
    )
    latest_listing = F.array_max(
        F.filter("asks", lambda listing: listing["date"] <= F.col("sold_date"))
    )
    return (
        lookup_join(solds, price_history, ["property_id"])
        .withColumn("ask", latest_listing)
        .select(
            "date",
            "property_id",
            "sold_date",
            "sold_price",
            "list_price_final",
            F.col("ask.date").alias("last_listed"),
            F.col("ask.id").alias("listing_id"),
            F.col("ask.price").alias("last_list_price"),
            sale_to_list_ratio("sold_price", "ask.price").alias("sale_to_list_ratio"),
        )
    )
