"""Checks for missing values, unmapped ZIP codes and conflicting records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.measures import valid_price_or_null
from rooftally.functions.text import repair_code
from rooftally.operators.filters import where_blank, where_not_null
from rooftally.operators.joins import union_with_source
from rooftally.operators.markets import attach_metro
from rooftally.schemas import TableSpec

HOME_ATTRIBUTES = ["beds", "baths", "floor_size", "lot_size", "built_in"]


def build_stage_count_columns() -> list[Column]:
    """Build aggregate expressions that count the rows of unioned fact tables by ``table_name``."""
    aliases = {
        "listings": "listing_rows",
        "pendings": "pending_rows",
        "solds": "sold_rows",
    }
    return [
        F.count_if(F.col("table_name") == table).alias(alias)
        for table, alias in aliases.items()
    ]


def describe_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return metadata and null counts for a table's declared columns in a single scan.

    Parquet does not enforce ``notnull``, so the null count shows whether the constraint holds.
    """
    column_profiles = [
        F.struct(
            F.lit(position).alias("cid"),
            F.lit(column.name).alias("name"),
            F.lit(column.dataType.simpleString()).alias("type"),
            F.lit(int(column.name in spec.required)).alias("notnull"),
            F.lit(None).cast("string").alias("default_value"),
            F.lit(0).alias("primary_key"),
            (F.count("*") - F.count(column.name)).alias("null_count"),
        )
        for position, column in enumerate(spec.schema)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def count_missing_parcels(listings: DataFrame, zip_map: DataFrame) -> DataFrame:
    """Count listings with a blank parcel number by week and metro, omitting zero counts."""
    by_zip = where_blank(listings, "parcel_number").groupBy("date", "zip").count()
    by_metro = attach_metro(by_zip, zip_map).groupBy("date", "metro")
    return by_metro.agg(F.sum("count").alias("missing_parcel_count"))


def find_simultaneous_listings(listings: DataFrame) -> DataFrame:
    """Return the count and valid price range for each week and property with multiple listings."""
    return (
        where_not_null(listings, "property_id")
        .groupBy("date", "property_id")
        .agg(
            F.count("*").alias("listing_count"),
            F.min(valid_price_or_null("price")).alias("lowest_price"),
            F.max(valid_price_or_null("price")).alias("highest_price"),
        )
        .filter(F.col("listing_count") > 1)
    )


def find_unmapped_zips(facts: Mapping[str, DataFrame], zip_map: DataFrame) -> DataFrame:
    """Return row counts for repaired ZIP codes with no metro mapping. Null ZIPs form one group."""
    zip_stats = (
        union_with_source(
            {name: df.select("date", "zip") for name, df in facts.items()}
        )
        .groupBy(repair_code("zip").alias("zip"))
        .agg(
            *build_stage_count_columns(),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date")
        )
    )
    mapped_zips = zip_map.select(repair_code("zipcode").alias("zip"))
    is_well_formed = F.coalesce(F.col("zip").rlike(r"^[0-9]{5}\z"), F.lit(False))
    return zip_stats.join(mapped_zips, "zip", "left_anti").withColumn(
        "well_formed", is_well_formed
    )


def find_attribute_conflicts(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Find attributes with multiple distinct values per property, ignoring null, NaN and 0.

    A property's attributes repeat across weekly snapshots, so rows are deduplicated before
    unpivoting.
    """
    attributes_df = union_with_source(
        {name: df.select("property_id", *HOME_ATTRIBUTES) for name, df in facts.items()}
    )
    # The bigint field distinguishes large sizes that lose precision when cast to double.
    attribute_structs = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(name).cast("double").alias("value"),
            F.col(name).try_cast("bigint").alias("whole"),
        )
        for name in HOME_ATTRIBUTES
    ]
    table_bitmask = F.pow(
        2, F.array_position(F.lit(list(facts)), F.col("table_name"))
    ).cast("int")
    return (
        where_not_null(attributes_df, "property_id")
        .groupBy("property_id", *HOME_ATTRIBUTES)
        .agg(F.bit_or(table_bitmask).alias("tables"))
        .select("property_id", "tables", F.inline(F.array(*attribute_structs)))
        .filter((F.col("value") != 0) & ~F.isnan("value"))
        .groupBy("property_id", "attribute", "value", "whole")
        .agg(F.bit_or("tables").alias("tables"))
        .groupBy("property_id", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.bit_count(F.bit_or("tables")).alias("table_count"),
        )
        .filter(F.col("value_count") > 1)
    )
