"""A hedonic sale price model combining a regression on property features with location effects.

The log price is a linear function of type, size, rooms, age and time of sale, plus state, city and
ZIP effects. Each effect is the mean residual after the coarser levels, shrunk towards zero where
sales are few, so an unseen location falls back to its parent area. The two components are fitted
alternately. Fitting uses only aggregations, and the effects stay in DataFrames applied by joins.
"""

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import DateLike, date_literal
from rooftally.functions.measures import clamp
from rooftally.functions.text import fold_text, repair_code
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import broadcast_if_small, null_safe_join
from rooftally.session import materialize

_AREA_LEVELS = ["state", "city", "zip"]

# Values outside these ranges are placeholders or data entry errors and are treated as missing.
_VALID_RANGES = {
    "floor_size": (100, 50_000),
    "lot_size": (100, 100_000_000),
    "beds": (1, 30),
    "baths": (0.5, 30),
    "built_in": (1600, 2200),
}
_NUMERIC_FEATURES = [
    "years",
    *_VALID_RANGES,
    *[f"lacks_{name}" for name in _VALID_RANGES],
]

# Pseudo-count of zero-effect sales that shrinks each area's effect towards zero.
_SHRINKAGE = 3.0

# An absolute log-price residual above this indicates a nominal price or a data entry error.
_MAX_RESIDUAL = 1.5


@dataclass(frozen=True)
class PriceModel:
    """The fitted regression and one table of effects per area level, coarsest first."""

    build: LinearRegressionModel
    effects: list[DataFrame]

    def apply(self, features_df: DataFrame) -> DataFrame:
        """Add the ``build`` and ``location`` columns, whose sum is the predicted log price."""
        return _add_location_effects(
            self.build.transform(_vectorize(features_df)), self.effects
        )


def predict_sale_prices(solds: DataFrame, train_before: DateLike) -> DataFrame:
    """Predict the price of each priced sale from ``train_before`` on, training on earlier sales only.

    Predictions are rounded to whole dollars, or null if there is no training data.
    """
    sales = where_not_null(solds, "sold_date").filter(F.col("sold_price") > 0)
    output_cols = ["date", "property_id", "sold_date", "sold_price"]
    feature_cols = _build_feature_columns(train_before)
    is_recent = F.col("sold_date") >= date_literal(train_before)
    actual = F.log("sold_price").alias("actual")
    train_df = materialize(sales.filter(~is_recent).select(*feature_cols, actual))
    scoring_df = sales.filter(is_recent).select(*output_cols, *feature_cols)
    if train_df.isEmpty():
        return scoring_df.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_price")
        )
    log_price = clamp(F.col("build") + F.col("location"), 0.0, 44.0)
    predictions = fit(train_df).apply(scoring_df)
    return predictions.select(
        *output_cols, F.rint(F.exp(log_price)).alias("predicted_price")
    )


def fit(train_df: DataFrame) -> PriceModel:
    """Fit on all rows, then refit without outliers, starting from the initial location effects."""
    initial_model = _fit_iteration(train_df.withColumn("location", F.lit(0.0)))
    residual = F.col("actual") - F.col("build") - F.col("location")
    inliers = initial_model.apply(train_df).filter(F.abs(residual) <= _MAX_RESIDUAL)
    inliers = materialize(inliers.select(*train_df.columns, "location"))
    return initial_model if inliers.isEmpty() else _fit_iteration(inliers)


def _build_feature_columns(reference_date: DateLike) -> list[Column]:
    # Clamp the time trend so that implausible closing dates do not extrapolate far beyond the data.
    years = clamp(
        F.datediff("sold_date", date_literal(reference_date)) / 365.25, -5.0, 1.0
    )
    feature_cols = [
        years.alias("years"),
        repair_code("zip").alias("zip"),
        *[fold_text(name).alias(name) for name in ("state", "city", "type")],
    ]
    for name, (low, high) in _VALID_RANGES.items():
        is_valid = F.coalesce(F.col(name).between(low, high), F.lit(False))
        scaled = (F.col(name) - 1980) / 50 if name == "built_in" else F.log(name)
        feature_cols.append(F.when(is_valid, scaled).otherwise(0.0).alias(name))
        feature_cols.append((~is_valid).cast("double").alias(f"lacks_{name}"))
    return feature_cols


def _vectorize(features_df: DataFrame) -> DataFrame:
    """Hash features into a fixed-width vector, encoding any property type without a fitting pass."""
    input_cols = ["type", *_NUMERIC_FEATURES]
    hasher = FeatureHasher(numFeatures=512, inputCols=input_cols, outputCol="features")
    return hasher.transform(features_df)


def _fit_iteration(train_df: DataFrame) -> PriceModel:
    """Fit the regression net of the given ``location``, then fit new area effects to the residuals."""
    vectorized = _vectorize(train_df).withColumn(
        "label", F.col("actual") - F.col("location")
    )
    regression = LinearRegression(
        solver="normal", regParam=1e-5, predictionCol="build"
    ).fit(vectorized)
    residual = clamp(F.col("actual") - F.col("build"), -_MAX_RESIDUAL, _MAX_RESIDUAL)
    area_residuals = materialize(
        regression.transform(vectorized)
        .groupBy(*_AREA_LEVELS)
        .agg(F.count("*").alias("sales"), F.sum(residual).alias("errors"))
    )
    effects = []
    for depth in range(1, len(_AREA_LEVELS) + 1):
        residual_sum = F.sum(F.col("errors") - F.col("sales") * F.col("location"))
        effect = (residual_sum / (F.sum("sales") + _SHRINKAGE)).alias("effect")
        level_effects = (
            _add_location_effects(area_residuals, effects)
            .groupBy(*_AREA_LEVELS[:depth])
            .agg(effect)
        )
        effects.append(broadcast_if_small(level_effects))
    return PriceModel(regression, effects)


def _add_location_effects(df: DataFrame, effects: list[DataFrame]) -> DataFrame:
    df = df.withColumn("location", F.lit(0.0))
    for depth, level_effects in enumerate(effects, start=1):
        total_effect = F.col("location") + F.coalesce("effect", F.lit(0.0))
        joined = null_safe_join(df, level_effects, _AREA_LEVELS[:depth], "left")
        df = joined.withColumn("location", total_effect).drop("effect")
    return df
