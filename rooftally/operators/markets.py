"""Map rows to metro markets by ZIP code.

The mapping has no unique key: a ZIP may belong to several metros, and a row then counts once in
each. The "top 50" are not ranked; they are the metros that have a display name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import empty_to_null, repair_code
from rooftally.operators.filters import where_like

UNKNOWN_METRO = "UNKNOWN"


def attach_metro(
    df: DataFrame,
    zip_map: DataFrame,
    keep_unmapped: bool = True,
    repaired: bool = False,
) -> DataFrame:
    """Add ``metro`` and ``display_name``, producing one row per match in ``zip_map``.

    ZIP codes are normalized for the join; set ``repaired`` if ``zip`` is already normalized. The
    ``zip`` column itself is unchanged. Unmatched rows get the metro ``UNKNOWN``, or are dropped if
    ``keep_unmapped`` is false. Spark broadcasts the mapping if it is under the session's broadcast
    threshold; otherwise it uses a shuffle join and splits skewed ZIPs.
    """
    lookup_df = zip_map.select(
        repair_code("zipcode").alias("_zipcode"), "metro", "display_name"
    )
    keyed_df = df.withColumn(
        "_zipcode", F.col("zip") if repaired else repair_code("zip")
    )
    joined_df = keyed_df.join(
        lookup_df, "_zipcode", "left" if keep_unmapped else "inner"
    )
    metro = F.coalesce("metro", F.lit(UNKNOWN_METRO))
    return joined_df.select(*df.columns, metro.alias("metro"), "display_name")


def market_name() -> Column:
    """Return the market name for reports: ``display_name``, or ``metro`` if it is null or empty."""
    return F.coalesce(empty_to_null("display_name"), F.col("metro"))


def top_markets_only(df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty ``display_name``."""
    return df.filter(F.col("display_name") != "")


def top_market_map(zip_map: DataFrame) -> DataFrame:
    """Return all mapping rows for metros that have a display name on at least one row."""
    return zip_map.join(top_markets_only(zip_map).select("metro"), "metro", "left_semi")


def attach_display_name(report_df: DataFrame, zip_map: DataFrame) -> DataFrame:
    """Add ``display_name`` after ``metro`` in a metro-level report, one row per distinct name."""
    display_names_df = (
        top_markets_only(zip_map).select("metro", "display_name").distinct()
    )
    other_cols = [c for c in report_df.columns if c != "metro"]
    return report_df.join(display_names_df, "metro", "left").select(
        "metro", "display_name", *other_cols
    )


def in_metros_like(df: DataFrame, zip_map: DataFrame, pattern: str) -> DataFrame:
    """Keep rows in metros whose name contains ``pattern``, and add the ``metro`` column."""
    matching_zip_map = where_like(zip_map, "metro", pattern)
    return attach_metro(df, matching_zip_map, keep_unmapped=False).drop("display_name")
