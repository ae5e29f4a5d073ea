"""Market segmentation by clustering ZIP codes on price, days to sell and sale-to-list ratio."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.measures import (
    MAX_SALE_TO_LIST_RATIO,
    MIN_SALE_TO_LIST_RATIO,
    positive_or_null,
)
from rooftally.functions.text import repair_code
from rooftally.operators.filters import where_not_null
from rooftally.operators.medians import aggregate_with_medians
from rooftally.session import materialize


def build_zip_profiles(solds: DataFrame, min_sales: int = 3) -> DataFrame:
    """Compute median price, days to sell and sale-to-list ratio for ZIPs with enough valid sales."""
    days_to_sell = F.datediff("sold_date", "listed_on")
    ratio = F.col("sold_price") / positive_or_null("list_price_final")
    valid_sales = solds.filter(
        (days_to_sell >= 0)
        & ratio.between(MIN_SALE_TO_LIST_RATIO, MAX_SALE_TO_LIST_RATIO)
    )
    profiles = aggregate_with_medians(
        where_not_null(valid_sales.withColumn("zip", repair_code("zip")), "zip"),
        ["zip"],
        [F.count("*").alias("sales")],
        {
            "median_price": "sold_price",
            "median_days": days_to_sell,
            "median_ratio": ratio,
        },
    )
    return profiles.filter(F.col("sales") >= min_sales).drop("sales")


def segment_zips(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a 1-based ``segment`` column using k-means on the standardised log price, days and ratio.

    Segments are numbered by ascending price level so that labels are comparable across runs.
    """
    profiles = materialize(profiles)
    feature_cols = [F.log("median_price"), F.col("median_days"), F.col("median_ratio")]
    stat_exprs = [
        F.struct(F.avg(c), F.when(F.min(c) < F.max(c), F.stddev_pop(c)))
        for c in feature_cols
    ]
    feature_stats = profiles.agg(*stat_exprs).first()
    if all(stddev is None for _, stddev in feature_stats):
        return profiles.withColumn("segment", F.lit(1))

    z_scores = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(feature_cols, feature_stats)
    ]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_price = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = F.array_position(F.lit(clusters_by_price), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )
