"""A weekly logistic hazard model of the probability that a listing is withdrawn within a week.

Features use only what was known on each row's date: property type, weeks on the market and whether
the price has been cut. Year-end expiries and partial snapshots inflate withdrawals across an entire
week, so training controls for each week's overall rate, and scoring assumes a typical week.
"""

import math
import statistics

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import DAYS_PER_WEEK, DateLike, date_literal
from rooftally.functions.text import fold_text
from rooftally.operators.calendars import earliest_date, snapshot_dates
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import lookup_join, union_by_name
from rooftally.session import materialize

_FEATURE_COLUMNS = ["type", "weeks_listed", "start_unknown", "price_cut"]


def score_recent_listings(
    listings: DataFrame, pendings: DataFrame, train_before: DateLike
) -> DataFrame:
    """Return the outcome and ``risk`` of each listing row with a property ID from ``train_before`` on."""
    labeled_df = materialize(
        _add_withdrawn_label(_add_features(listings), listings, pendings)
    )
    is_recent = F.col("date") >= date_literal(train_before)
    scoring_df = labeled_df.filter(is_recent)
    output_cols = ["date", "listing_id", "withdrawn"]

    # Aggregate identical examples into one weighted row to keep the optimiser's passes cheap.
    train_df = materialize(
        where_not_null(labeled_df.filter(~is_recent), "withdrawn")
        .groupBy(
            "date", *_FEATURE_COLUMNS, F.col("withdrawn").cast("double").alias("label")
        )
        .count()
    )
    rate = (F.sum(F.col("label") * F.col("count")) + 0.5) / (F.sum("count") + 1)
    weekly_log_odds = train_df.groupBy("date").agg(
        F.log(rate / (1 - rate)).alias("week_odds")
    )
    median_log_odds = statistics.median(
        [row.week_odds for row in weekly_log_odds.collect()] or [0.0]
    )
    if train_df.isEmpty():
        return scoring_df.select(
            *output_cols, F.lit(1 / (1 + math.exp(-median_log_odds))).alias("risk")
        )

    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=50, tol=1e-5
    )
    model = estimator.fit(
        _vectorize(train_df.join(F.broadcast(weekly_log_odds), "date"))
    )
    predictions = model.transform(
        _vectorize(scoring_df.withColumn("week_odds", F.lit(median_log_odds)))
    )
    return predictions.select(
        *output_cols, F.round(vector_to_array("probability")[1], 8).alias("risk")
    )


def _add_features(listings: DataFrame) -> DataFrame:
    history_window = Window.partitionBy("listing_id").orderBy("date")
    start_date = F.min("date").over(history_window)
    return (
        where_not_null(listings, "property_id")
        .withColumns(
            {"start": start_date, "highest_price": F.max("price").over(history_window)}
        )
        .select(
            "date",
            "listing_id",
            "property_id",
            "type",
            F.floor(F.datediff("date", "start") / DAYS_PER_WEEK).alias("weeks_listed"),
            (F.col("start") == earliest_date(listings)).alias("start_unknown"),
            F.coalesce(F.col("price") < F.col("highest_price"), F.lit(False)).alias(
                "price_cut"
            ),
        )
    )


def _add_withdrawn_label(
    df: DataFrame, listings: DataFrame, pendings: DataFrame
) -> DataFrame:
    """Add the ``withdrawn`` label, which is null if there is no listings snapshot a week later."""
    prev_week = F.date_sub("date", DAYS_PER_WEEK).alias("date")
    active_next_week = union_by_name(
        table.select(prev_week, "property_id") for table in (listings, pendings)
    )
    dates_with_followup = snapshot_dates(listings).select(
        prev_week, F.lit(True).alias("followed")
    )
    return (
        lookup_join(
            df,
            active_next_week.distinct().withColumn("stays", F.lit(True)),
            ["property_id", "date"],
        )
        .join(F.broadcast(dates_with_followup), "date", "left")
        .withColumn("withdrawn", F.when(F.col("followed"), F.col("stays").isNull()))
        .drop("followed", "stays", "property_id")
    )


def _vectorize(df: DataFrame) -> DataFrame:
    log_age = F.log1p("weeks_listed")
    start_unknown = F.col("start_unknown").cast("double")
    feature_exprs = {
        "kind": fold_text("type"),
        "age": log_age,
        "inherited": start_unknown,
        "inherited_age": start_unknown * log_age,
        "cut": F.col("price_cut").cast("double"),
    }
    hasher = FeatureHasher(
        numFeatures=512, inputCols=[*feature_exprs, "week_odds"], outputCol="features"
    )
    return hasher.transform(df.withColumns(feature_exprs))
