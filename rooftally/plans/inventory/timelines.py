"""Collapse weekly listing rows into spells (continuous time on market) and constant-price periods.

A listing has at most one row per week, so its window partition is bounded by the number of weeks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import week_offset_window
from rooftally.functions.measures import positive_or_null
from rooftally.operators.calendars import snapshot_dates
from rooftally.operators.filters import where_not_null
from rooftally.operators.medians import aggregate_with_medians
from rooftally.session import materialize


def build_price_history(listings: DataFrame) -> DataFrame:
    """Return one row per run of a listing's successive snapshots at the same price (null-safe)."""
    window = Window.partitionBy("listing_id").orderBy("date")
    is_first = F.row_number().over(window) == 1
    starts_period = is_first | ~F.col("price").eqNullSafe(F.lag("price").over(window))
    periods = (
        listings.withColumn("starts_period", starts_period)
        .withColumn("period_no", F.count_if("starts_period").over(window).cast("int"))
        .groupBy("listing_id", "period_no")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("snapshot_count"),
            F.max("price").alias("price"),
        )
    )
    prev_price = F.lag("price").over(
        Window.partitionBy("listing_id").orderBy("period_no")
    )
    return periods.withColumn("price_change", F.try_subtract("price", prev_price))


def summarize_price_reductions(listings: DataFrame) -> DataFrame:
    """Aggregate price cuts and increases versus exactly one week earlier, by week and state.

    Only positive prices are compared. Cuts are measured as a fraction of the earlier price.
    """
    prev_week = week_offset_window(["listing_id"], -1)
    priced = listings.filter(F.col("price") > 0)
    pairs = where_not_null(
        priced.withColumn("earlier", F.max("price").over(prev_week)), "earlier"
    )
    cut_fraction = (F.col("earlier") - F.col("price")) / F.col("earlier")
    was_cut = F.col("cut") > 0
    return aggregate_with_medians(
        materialize(pairs.select("date", "state", cut_fraction.alias("cut"))),
        ["date", "state"],
        [
            F.count("*").alias("compared_count"),
            F.count_if(was_cut).alias("cut_count"),
            F.count_if(F.col("cut") < 0).alias("raised_count"),
            (F.count_if(was_cut) / F.count("*")).alias("cut_share"),
        ],
        {"median_cut_fraction": positive_or_null("cut")},
    )


def build_listing_spells(listings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a property is listed under any id.

    A week missing from the whole table does not end a spell. Each listing is first reduced to its
    own runs and identical runs are aggregated, which bounds the number of intervals to merge even
    for a property with very many listings.
    """
    window = Window.partitionBy("property_id").orderBy(
        "first_no", "last_no", "seen_before"
    )
    max_prev_end = F.max("last_no").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spell_columns = {
        "spell_no": F.count("opens_at").over(window).cast("int"),
        "spell_start": F.max("opens_at").over(window),
    }
    start_no = F.when(
        max_prev_end.isNull() | (F.col("first_no") > max_prev_end + 1),
        F.col("first_no"),
    )
    runs = (
        _count_listing_runs(listings)
        .withColumn("opens_at", start_no)
        .withColumns(spell_columns)
    )
    is_new_to_spell = F.col("seen_before") < F.col("spell_start")
    return runs.groupBy("property_id", "spell_no").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (F.max("last_no") - F.min("first_no") + 1)
        .cast("bigint")
        .alias("snapshot_count"),
        F.sum(F.when(is_new_to_spell, F.col("count"))).alias("listing_count"),
        F.bool_or("is_latest").alias("still_listed"),
    )


def _count_listing_runs(listings: DataFrame) -> DataFrame:
    """Count listings per property and run of consecutive snapshot numbers (gaps and islands).

    ``seen_before`` is the last snapshot number of the listing's previous run, or 0 for its first.
    """
    # There are few enough snapshot dates to sort in a single array and broadcast.
    snapshots = (
        snapshot_dates(listings)
        .agg(F.sort_array(F.collect_list("date")).alias("dates"))
        .select(
            F.size("dates").alias("total"),
            F.posexplode("dates").alias("position", "date"),
        )
        .withColumn("no", F.col("position") + 1)
        .select("date", "no", (F.col("no") == F.col("total")).alias("is_latest"))
    )
    listing_window = Window.partitionBy("property_id", "listing_id")
    runs = (
        where_not_null(listings, "property_id")
        .join(F.broadcast(snapshots), "date")
        .withColumn(
            "run", F.col("no") - F.row_number().over(listing_window.orderBy("no"))
        )
        .groupBy("property_id", "listing_id", "run")
        .agg(
            F.min("no").alias("first_no"),
            F.max("no").alias("last_no"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.bool_or("is_latest").alias("is_latest"),
        )
        .withColumn(
            "seen_before",
            F.lag("last_no", default=0).over(listing_window.orderBy("run")),
        )
        .drop("listing_id", "run")
    )
    return runs.groupBy(*runs.columns).count()
