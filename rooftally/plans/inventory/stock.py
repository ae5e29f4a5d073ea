"""Active inventory metrics by week and region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import DAYS_PER_WEEK, month_label
from rooftally.functions.measures import positive_or_null, valid_price_or_null
from rooftally.operators.calendars import filter_to_snapshot_dates, snapshot_dates
from rooftally.operators.filters import filter_single_family, where_not_null
from rooftally.operators.joins import union_by_name, union_with_source
from rooftally.operators.markets import attach_metro, market_name
from rooftally.operators.medians import aggregate_with_medians

# In ascending precedence: a property that is both listed and under contract counts as pending.
_STATUSES = ["absent", "listed", "pending"]

# 2 ** 14 registers give a standard error of 0.8 % in at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14


def get_active_properties(listings: DataFrame, pendings: DataFrame) -> DataFrame:
    """Return one row per week and non-null property id that is listed (``in_list``) or pending."""
    return (
        _union_observations(listings, pendings)
        .groupBy("date", "property_id")
        .agg(
            F.bool_or(F.col("status") == "listed").alias("in_list"),
            F.bool_or(F.col("status") == "pending").alias("in_pen"),
        )
    )


def estimate_active_counts(
    listings: DataFrame, pendings: DataFrame, trailing_days: int = 91
) -> DataFrame:
    """Estimate distinct properties per state for each week and its trailing window.

    Only one HyperLogLog sketch per week and state is shuffled; the trailing count merges them.
    """
    weekly_sketches = (
        _union_observations(listings, pendings, "state")
        .groupBy("date", "state")
        .agg(F.hll_sketch_agg("property_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("state")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return weekly_sketches.select(
        "date",
        "state",
        F.hll_sketch_estimate("sketch").alias("week_properties"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "quarter_properties"
        ),
    )


def count_status_transitions(listings: DataFrame, pendings: DataFrame) -> DataFrame:
    """Count properties per status transition between listing snapshots seven days apart.

    Each observation is emitted as the new status for its own week and the old status for the next,
    so a single aggregation aligns the two weeks without a self-join.
    """
    precedence = F.array_position(F.lit(_STATUSES), F.col("status")).cast("int") - 1
    status_structs = [
        F.struct(date.alias("date"), old.alias("old"), new.alias("new"))
        for date, old, new in (
            (F.col("date"), F.lit(0), precedence),
            (F.date_add("date", DAYS_PER_WEEK), precedence, F.lit(0)),
        )
    ]
    transitions = (
        _union_observations(listings, pendings)
        .select("property_id", F.inline(F.array(*status_structs)))
        .groupBy("date", "property_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .groupBy(
            "date",
            F.get(F.lit(_STATUSES), "old").alias("from_status"),
            F.get(F.lit(_STATUSES), "new").alias("to_status"),
        )
        .agg(F.count("*").alias("property_count"))
    )
    next_week_dates = snapshot_dates(listings).select(
        F.date_add("date", DAYS_PER_WEEK).alias("date")
    )
    return filter_to_snapshot_dates(
        filter_to_snapshot_dates(transitions, listings), next_week_dates
    )


def summarize_market_inventory(listings: DataFrame, zip_map: DataFrame) -> DataFrame:
    """Aggregate listing and property counts and median prices by week, market and non-null type."""
    with_metro = attach_metro(where_not_null(listings, "type"), zip_map)
    return aggregate_with_medians(
        with_metro.withColumn("market_name", market_name()),
        ["date", "market_name", "type"],
        [
            F.count("*").alias("listing_count"),
            F.count_distinct("property_id").alias("property_count"),
        ],
        {
            "median_price": positive_or_null("price"),
            "median_price_per_sqft": positive_or_null("price")
            / positive_or_null("floor_size"),
        },
    )


def summarize_market_contracts(
    pendings: DataFrame, listings: DataFrame, zip_map: DataFrame
) -> DataFrame:
    """Aggregate total and new contracts, median price and days on market by week and market.

    A contract is new in its first seven days. ``pendings_per_listing`` is the demand-to-supply
    ratio, null in a week without listings. Medians exclude placeholder prices and negative days.
    """
    keys = ["date", "market_name"]
    is_new = F.col("days_in_contract").between(0, DAYS_PER_WEEK - 1)
    contracts = aggregate_with_medians(
        attach_metro(pendings, zip_map).withColumn("market_name", market_name()),
        keys,
        [F.count("*").alias("pending_count"), F.count_if(is_new).alias("new_count")],
        {
            "median_price": valid_price_or_null("price"),
            "median_days_on_market": F.when(
                F.col("days_on_market") >= 0, F.col("days_on_market")
            ),
        },
    )
    listing_counts = (
        attach_metro(listings.groupBy("date", "zip").count(), zip_map)
        .groupBy("date", market_name().alias("market_name"))
        .agg(F.sum("count").alias("listed"))
    )
    pending_ratio = (F.col("pending_count") / F.col("listed")).alias(
        "pendings_per_listing"
    )
    return contracts.join(listing_counts, keys, "left").select(
        *contracts.columns, pending_ratio
    )


def compute_months_of_supply(
    listings: DataFrame, solds: DataFrame, zip_map: DataFrame
) -> DataFrame:
    """Divide each metro's average monthly single-family inventory by that month's sales.

    The average covers only the available snapshots, so a missing week does not lower it.
    """
    snapshot_counts = (
        snapshot_dates(listings)
        .groupBy(month_label("date").alias("month"))
        .agg(F.count("*").alias("snapshots"))
    )
    zip_counts = union_by_name(
        filter_single_family(df)
        .groupBy(F.trunc(date_col, "month").alias("month"), "zip")
        .agg(F.count("*").alias(count_col))
        for df, date_col, count_col in (
            (listings, "date", "listed"),
            (solds, "sold_date", "sold"),
        )
    )
    metro_counts = (
        attach_metro(zip_counts.fillna(0), zip_map)
        .groupBy(month_label("month").alias("month"), "metro")
        .agg(F.sum("listed").alias("listed"), F.sum("sold").alias("sold_count"))
        .filter(F.col("listed") > 0)
    )
    avg_inventory = F.col("listed") / F.col("snapshots")
    return metro_counts.join(snapshot_counts, "month").select(
        "month",
        "metro",
        avg_inventory.alias("average_inventory"),
        "sold_count",
        F.try_divide(avg_inventory, "sold_count").alias("months_of_supply"),
    )


def _union_observations(
    listings: DataFrame, pendings: DataFrame, *columns: str
) -> DataFrame:
    stages = {"listed": listings, "pending": pendings}
    projected = {
        name: df.select("date", "property_id", *columns) for name, df in stages.items()
    }
    return where_not_null(union_with_source(projected, "status"), "property_id")
