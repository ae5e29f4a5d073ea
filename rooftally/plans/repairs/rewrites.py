"""Repair transformations for full-table rewrites."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.parsing import LOCATION_CODES
from rooftally.functions.text import repair_code
from rooftally.operators.joins import union_with_source


def repair_location_codes(df: DataFrame) -> DataFrame:
    """Return the DataFrame with its ZIP and county codes repaired."""
    return df.withColumns(
        {code_col: repair_code(code_col) for code_col in LOCATION_CODES}
    )


def summarize_code_changes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the old value, new value and row count for each location code changed by repair."""
    return (
        union_with_source(
            {name: df.select(*LOCATION_CODES) for name, df in tables.items()}
        )
        .unpivot("table_name", list(LOCATION_CODES), "column_name", "old_value")
        .withColumn("new_value", repair_code("old_value"))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .groupBy("table_name", "column_name", "old_value", "new_value")
        .agg(F.count("*").alias("row_count"))
    )


def deduplicate_sales(solds: DataFrame) -> DataFrame:
    """Return one full record per sale, adding ``first_reported`` and ``report_count``.

    Deduplicate by property ID and closing date, preferring the latest ``date``, then the latest
    ``load_date``, then the highest price. Records with a null in either key column are merged
    only with exact duplicates.
    """
    sort_cols = ["date", "load_date", "sold_price"]
    record = F.struct(*sort_cols, *[c for c in solds.columns if c not in sort_cols])
    has_null_key = F.col("property_id").isNull() | F.col("sold_date").isNull()
    sales = solds.groupBy("property_id", "sold_date", F.when(has_null_key, record)).agg(
        F.max(record).alias("kept"),
        F.min("date").alias("first_reported"),
        F.count("*").alias("report_count"),
    )
    return sales.select(
        *[f"kept.{c}" for c in solds.columns], "first_reported", "report_count"
    )
