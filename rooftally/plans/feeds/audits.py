"""Pre-load audits of raw feed records, whose fields are all still strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import month_label
from rooftally.functions.parsing import parse_field, parse_supplier_date
from rooftally.functions.text import clean_text, is_blank
from rooftally.operators.calendars import collect_distinct_dates
from rooftally.operators.filters import for_weeks, where_not_null
from rooftally.operators.joins import union_with_source
from rooftally.operators.ranking import find_duplicate_rows, add_group_row_number
from rooftally.schemas import FACT_TABLES, LISTINGS, TableSpec
from rooftally.session import materialize
from rooftally.sources.feeds import parse_records

SALE_DATE_COLUMNS = ["date", "sold_date", "listed_on", "pending_on"]

AUDITED_NUMERIC_COLUMNS = [
    "floor_size",
    "lot_size",
    "baths",
    "geo_lat",
    "geo_long",
    "price",
    "sold_price",
    "listed_price",
    "pending_price",
]


def find_duplicate_listings(df: DataFrame) -> DataFrame:
    """Return all rows with a duplicate week, property id and listing id, numbered in ``dupe``.

    Keys are compared null-safely and returned as trimmed strings, so ``7`` and ``7.0`` differ.
    Feed rows are ordered by ``feed_seq`` and stored rows by their non-key columns.
    """
    keys = ["date", "property_id", "listing_id"]
    value_cols = [column for column in df.columns if column not in keys]
    duplicates = find_duplicate_rows(
        df.withColumns({key: clean_text(key) for key in keys}), keys
    )
    return add_group_row_number(
        duplicates,
        keys,
        ["feed_seq"] if "feed_seq" in value_cols else value_cols,
        "dupe",
    )


def audit_sale_dates(feed: DataFrame) -> DataFrame:
    """Parse each sale's dates in any of the supplier's formats and count the unparseable ones."""
    parsed = feed.withColumns(
        {f"parsed_{name}": parse_supplier_date(name) for name in SALE_DATE_COLUMNS}
    )
    invalid_flags = [
        (F.col(f"parsed_{name}").isNull() & ~is_blank(name)).cast("int")
        for name in SALE_DATE_COLUMNS
    ]
    return parsed.select(
        "feed_seq",
        *[F.col(f"parsed_{name}").alias(name) for name in SALE_DATE_COLUMNS],
        month_label("parsed_sold_date").alias("sold_month"),
        sum(invalid_flags).alias("unreadable_count"),
    )


def audit_numeric_columns(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report missing, valid and unparseable counts and the range per table and numeric column."""
    return union_with_source(
        {
            name: _audit_feed_numbers(feed, FACT_TABLES[name])
            for name, feed in feeds.items()
        }
    )


def classify_listing_changes(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify each feed key as ``insert``, ``update`` or ``unchanged`` against ``listings``.

    The record with the highest ``feed_seq`` is compared on property id, price and type. Only the
    stored weeks that appear in the feed are read.
    """
    compared_fields = F.struct("property_id", "price", "type")
    incoming = materialize(
        where_not_null(parse_records(feed, LISTINGS), *LISTINGS.key)
        .groupBy(*LISTINGS.key)
        .agg(
            F.count("*").alias("feed_rows"),
            F.max_by(compared_fields, "feed_seq").alias("new"),
        )
    )
    affected_listings = for_weeks(listings, collect_distinct_dates(incoming))
    existing = affected_listings.select(*LISTINGS.key, compared_fields.alias("old"))
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("update")
    )
    return incoming.join(existing, LISTINGS.key, "left").select(
        "date",
        "listing_id",
        action.alias("action"),
        "feed_rows",
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )


def _audit_feed_numbers(feed: DataFrame, spec: TableSpec) -> DataFrame:
    names = [name for name in AUDITED_NUMERIC_COLUMNS if name in feed.columns]
    schema_fields = {name: spec.schema[spec.aliases.get(name, name)] for name in names}
    parsed = feed.withColumns(
        {f"parsed_{n}": parse_field(n, schema_fields[n]) for n in names}
    )

    def build_stats(name: str) -> Column:
        missing_count = F.count_if(is_blank(name))
        value = F.col(f"parsed_{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            missing_count.alias("missing_count"),
            F.count(value).alias("readable_count"),
            (F.count("*") - missing_count - F.count(value)).alias("unreadable_count"),
            F.min(value).cast("double").alias("min_value"),
            F.max(value).cast("double").alias("max_value"),
        )

    return parsed.agg(F.array(*map(build_stats, names)).alias("columns")).select(
        F.inline("columns")
    )
