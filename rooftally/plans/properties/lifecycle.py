"""Property lifecycle metrics from listing to sale. Per-property metrics exclude null property IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import (
    earliest_event,
    first_date_after,
    first_date_on_or_after,
)
from rooftally.operators.calendars import earliest_date, latest_date, property_calendar
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import lookup_join, union_by_name
from rooftally.operators.medians import aggregate_with_medians
from rooftally.session import materialize


def summarize_lifecycle(
    listings: DataFrame, pendings: DataFrame, solds: DataFrame
) -> DataFrame:
    """Return one row per property with dates and counts for its listings, contracts and sales.

    Sales are deduplicated by closing date. The last sale's price comes from its latest record
    with a non-null price, with ties broken by the highest price.
    """
    priced_record = F.when(
        F.col("sold_price").isNotNull(), F.struct("date", "sold_price")
    )
    sales = (
        where_not_null(solds, "property_id")
        .groupBy("property_id", "sold_date")
        .agg(F.max(priced_record)["sold_price"].alias("sold_price"))
    )
    listing_ranges = _get_date_ranges(
        listings, "listing_id", "first_listed", "last_listed"
    )
    pending_ranges = _get_date_ranges(
        pendings, "pending_id", "first_pending", "last_pending"
    )
    return (
        union_by_name([listing_ranges, pending_ranges, sales])
        .groupBy("property_id")
        .agg(
            F.min("first_listed").alias("first_listed"),
            F.max("last_listed").alias("last_listed"),
            F.count("listing_id").alias("listing_count"),
            F.min("first_pending").alias("first_pending"),
            F.max("last_pending").alias("last_pending"),
            F.count("pending_id").alias("contract_count"),
            F.count("sold_date").alias("sale_count"),
            F.max("sold_date").alias("last_sold"),
            F.max_by("sold_price", "sold_date").alias("last_sold_price"),
        )
    )


def build_cohort_funnel(
    listings: DataFrame, pendings: DataFrame, solds: DataFrame
) -> DataFrame:
    """Compute pending and sold counts, and median days to each stage, by first listing week."""

    def days_until(dates_col: str) -> Column:
        return F.datediff(
            first_date_on_or_after(dates_col, "cohort_date"), "cohort_date"
        )

    properties = property_calendar(listings, pendings, solds).withColumn(
        "cohort_date", F.array_min("listed_days")
    )
    durations = where_not_null(properties, "cohort_date").select(
        "cohort_date",
        days_until("pending_days").alias("to_pending"),
        days_until("sold_days").alias("to_sale"),
    )
    return aggregate_with_medians(
        materialize(durations),
        ["cohort_date"],
        [
            F.count("*").alias("property_count"),
            F.count("to_pending").alias("pending_count"),
            F.count("to_sale").alias("sold_count"),
        ],
        {"median_days_to_pending": "to_pending", "median_days_to_sale": "to_sale"},
    )


def classify_contract_outcomes(
    pendings: DataFrame, listings: DataFrame, solds: DataFrame
) -> DataFrame:
    """Return one row per contract with its outcome.

    Contracts in the latest snapshot are ``open``. Otherwise the property's next event sets the
    outcome: a sale on or after the last pending date (``closed``, which wins ties) or a later
    listing (``fell_through``). If neither exists, the outcome is ``unknown``.
    """
    contracts = pendings.groupBy("pending_id").agg(
        F.max_by("property_id", "date").alias("property_id"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    is_open = F.col("last_date") == latest_date(pendings)
    next_event = earliest_event(
        closed=first_date_on_or_after("sold_days", "last_date"),
        fell_through=first_date_after("listed_days", "last_date"),
    )
    default_outcome = F.when(is_open, "open").otherwise("unknown")
    return (
        lookup_join(
            contracts, property_calendar(listings, solds=solds), ["property_id"]
        )
        .withColumn("event", F.when(~is_open, next_event))
        .select(
            *contracts.columns,
            F.coalesce("event.name", default_outcome).alias("outcome"),
            F.col("event.day").alias("outcome_date"),
        )
    )


def estimate_time_to_contract_curve(
    listings: DataFrame, pendings: DataFrame
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for time to contract by property type.

    A property that never goes pending is right-censored at its last listed date. Properties in
    the first snapshot are excluded because their true start date is unknown.
    """
    new_listings = (
        where_not_null(listings, "property_id")
        .groupBy("property_id")
        .agg(
            F.min(F.struct("date", "listing_id", "type")).alias("start"),
            F.max("date").alias("last_listed"),
        )
        .filter(F.col("start.date") > earliest_date(listings))
    )
    duration_days = F.datediff(F.coalesce("contract_day", "last_listed"), "start.date")
    exit_counts = (
        new_listings.join(property_calendar(pendings=pendings), "property_id", "left")
        .withColumn(
            "contract_day", first_date_on_or_after("pending_days", "start.date")
        )
        .groupBy(F.col("start.type").alias("type"), duration_days.alias("days"))
        .agg(
            F.count("*").alias("ended"), F.count("contract_day").alias("contract_count")
        )
    )
    type_window = Window.partitionBy("type")
    conditional_survival = 1 - F.col("contract_count") / F.col("at_risk")
    return exit_counts.withColumn(
        "at_risk", F.sum("ended").over(type_window.orderBy(F.desc("days")))
    ).select(
        "type",
        "days",
        "at_risk",
        "contract_count",
        (F.col("ended") - F.col("contract_count")).alias("censored_count"),
        F.product(conditional_survival)
        .over(type_window.orderBy("days"))
        .alias("survival"),
    )


def _get_date_ranges(
    df: DataFrame, id_col: str, first_date_col: str, last_date_col: str
) -> DataFrame:
    return (
        where_not_null(df, "property_id")
        .groupBy("property_id", id_col)
        .agg(F.min("date").alias(first_date_col), F.max("date").alias(last_date_col))
    )
