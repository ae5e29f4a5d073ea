"""Match contracts to the sales that close them, one closing month at a time.

Both sides of the join are partitioned by the months in which they could match. A late row
therefore affects at most two partitions, regardless of how much history there is.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import month_label
from rooftally.operators.calendars import collect_distinct_dates
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import lookup_join
from rooftally.sources.tables import Table

# A sale closes a contract if it follows one of the contract's snapshots within this many days.
# No month is shorter than this, so the window never spans more than two months.
CLOSING_DAYS = 28


def explode_contracts_by_month(pendings: DataFrame) -> DataFrame:
    """Explode pending rows that have a property ID into one row per possible ``sold_month``."""
    candidate_months = [
        month_label(F.date_add("date", days)) for days in (0, CLOSING_DAYS)
    ]
    return (
        where_not_null(pendings, "property_id")
        .select("property_id", "pending_id", "date", "price")
        .withColumn(
            "sold_month", F.explode(F.array_distinct(F.array(*candidate_months)))
        )
    )


def key_reports_by_month(solds: DataFrame) -> DataFrame:
    """Return the sale reports that have a property ID and sale date, with ``sold_month`` added."""
    return (
        where_not_null(solds, "property_id", "sold_date")
        .select("property_id", "sold_date", "date", "sold_price")
        .withColumn("sold_month", month_label("sold_date"))
    )


def closings(contracts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per contract and closing sale, with the last matching snapshot and its price.

    Reports are deduplicated before the join, so a pending row joins at most one sale per day.
    """
    sales = reports.groupBy("property_id", "sold_month", "sold_date").agg(
        F.min("date").alias("first_reported"), F.max("sold_price").alias("sold_price")
    )
    return (
        lookup_join(contracts, sales, ["property_id", "sold_month"], "inner")
        .filter(F.datediff("sold_date", "date").between(0, CLOSING_DAYS))
        .groupBy("pending_id", "property_id", "sold_date")
        .agg(
            F.max("date").alias("last_pending"),
            F.max_by("price", "date").alias("pending_price"),
            F.min("first_reported").alias("first_reported"),
            F.max("sold_price").alias("sold_price"),
        )
        .withColumn("sold_month", month_label("sold_date"))
    )


def refresh_months(
    result: Table,
    contracts: Table,
    reports: Table,
    new_rows: DataFrame,
    match: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Recompute the months in which either input has new rows. Closings are never retracted."""
    months = (
        collect_distinct_dates(new_rows, "sold_month")
        & contracts.partitions
        & reports.partitions
    )
    if months:
        result.overwrite(match(contracts.read(months), reports.read(months)))
