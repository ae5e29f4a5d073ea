"""Measure how a sales load restates previously published monthly metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import month_label
from rooftally.functions.parsing import parse_date
from rooftally.operators.calendars import collect_distinct_dates
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import broadcast_if_small, null_safe_join
from rooftally.operators.medians import aggregate_with_medians
from rooftally.plans.loading.refresh import sold_in
from rooftally.sources.tables import LOAD_ID

GROUP_KEYS = ["sold_month", "state"]


def compute_restatement(
    solds: DataFrame, load_id: str, records: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    """Return the sale count and exact median price without and with a load, for affected groups.

    ``records`` are the load's raw records. ``rescued_count`` counts those that needed a fallback
    format from ``date_formats`` to parse ``date`` or ``sold_date``.
    """
    month = month_label(parse_date("sold_date", date_formats)).alias("sold_month")
    needs_fallback = parse_date("date").isNull() | parse_date("sold_date").isNull()
    loaded = records.filter(parse_date("date", date_formats).isNotNull())
    affected = loaded.groupBy(month, "state").agg(
        F.count_if(needs_fallback).alias("rescued_count")
    )
    affected = broadcast_if_small(where_not_null(affected, "sold_month"))

    sales = sold_in(solds, collect_distinct_dates(affected, "sold_month"))
    sales = null_safe_join(
        sales.withColumn("sold_month", month_label("sold_date")), affected, GROUP_KEYS
    )
    from_other_load = F.col(LOAD_ID) != load_id
    metrics = aggregate_with_medians(
        sales,
        [*GROUP_KEYS, "rescued_count"],
        [
            F.count_if(from_other_load).alias("count_before"),
            F.count("*").alias("count_after"),
        ],
        {
            "median_before": F.when(from_other_load, F.col("sold_price")),
            "median_after": "sold_price",
        },
    )
    return metrics.select(*metrics.drop("rescued_count").columns, "rescued_count")
