"""Sale price outlier bounds from iterative sigma clipping of log prices.

Each iteration removes prices too many standard deviations from the mean of the remaining ones, so
the inliers always form a contiguous range. To limit passes over the sales, Spark aggregates each
group's prices into narrow bands, and one task per group iterates on the band aggregates as long as
no bound splits a band. If one does, the next pass applies it to the individual prices. The result
is exact, and a task never holds more than one row per band.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.joins import null_safe_join, union_by_name
from rooftally.operators.medians import BUCKETS_PER_LOG_UNIT, log_bucket
from rooftally.session import materialize

GROUP_KEYS = ["state", "type"]

# Keeps a price that lies exactly on a bound despite floating-point rounding error.
_TOLERANCE = 1e-9

_CLIP_STATE_SCHEMA = """
    state string, type string, sold_count bigint, kept_count bigint, lowest_kept bigint,
    highest_kept bigint, round_count int, floor double, ceiling double, settled boolean
"""


def compute_outlier_bounds(solds: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Sigma-clip positive prices until convergence and return the inlier range per state and type."""
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation can remove every price"
        )
    sales = solds.where(F.col("sold_price") > 0)
    price_counts = materialize(sales.groupBy(*GROUP_KEYS, "sold_price").count())
    inliers = price_counts.withColumns(
        {"sold_count": F.lit(0).cast("bigint"), "round_count": F.lit(0)}
    )
    sigma_clip = _make_sigma_clip_func(sigmas)
    converged_dfs = []
    while True:
        clip_state = materialize(
            _aggregate_price_bands(inliers)
            .groupBy(*GROUP_KEYS)
            .applyInPandas(sigma_clip, _CLIP_STATE_SCHEMA)
        )
        converged_dfs.append(
            clip_state.where("settled").drop("floor", "ceiling", "settled")
        )
        unconverged = clip_state.where(~F.col("settled"))
        if unconverged.isEmpty():
            return union_by_name(converged_dfs)
        within_bounds = F.log("sold_price").between(F.col("floor"), F.col("ceiling"))
        inliers = null_safe_join(price_counts, unconverged, GROUP_KEYS).where(
            within_bounds
        )


def _aggregate_price_bands(price_counts: DataFrame) -> DataFrame:
    """Compute each band's count, min, max and moments about a nearby anchor for numerical stability."""
    log_price = F.log("sold_price")
    weight = F.col("count")
    offset = log_price - F.col("anchor")
    return (
        price_counts.withColumn(
            "anchor", log_bucket(F.col("sold_price") - 1) / BUCKETS_PER_LOG_UNIT
        )
        .groupBy(*GROUP_KEYS, "sold_count", "round_count", "anchor")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * offset).alias("offsets"),
            F.sum(weight * offset * offset).alias("squares"),
            F.min("sold_price").alias("lowest"),
            F.max("sold_price").alias("highest"),
            F.min(log_price).alias("low"),
            F.max(log_price).alias("high"),
        )
    )


def _make_sigma_clip_func(sigmas: float):
    """Build the grouped-map function. Closures are pickled by value, so executors need only pandas."""

    def sigma_clip(bands: pd.DataFrame) -> pd.DataFrame:
        clip_state = bands[[*GROUP_KEYS, "sold_count", "round_count"]].head(1)
        weight, anchor, offset_sum, offset_sq_sum, band_min, band_max = (
            bands[name].to_numpy()
            for name in ("weight", "anchor", "offsets", "squares", "low", "high")
        )
        inlier_mask = np.ones(len(bands), dtype=bool)
        iterations = 0
        lower_bound = band_min.min()
        upper_bound = band_max.max()
        while True:
            count = weight[inlier_mask].sum()
            mean = (weight * anchor + offset_sum)[inlier_mask].sum() / count
            shift = anchor - mean
            variance = (offset_sq_sum + shift * (2 * offset_sum + weight * shift))[
                inlier_mask
            ].sum() / count
            threshold = sigmas * np.sqrt(max(variance, 0.0)) + _TOLERANCE
            lower_bound = max(lower_bound, mean - threshold)
            upper_bound = min(upper_bound, mean + threshold)
            within_bounds = (band_min >= lower_bound) & (band_max <= upper_bound)
            converged = bool((within_bounds == inlier_mask).all())
            iterations += not converged
            if (
                converged
                or (
                    ~within_bounds
                    & (band_max >= lower_bound)
                    & (band_min <= upper_bound)
                ).any()
            ):
                break
            inlier_mask = within_bounds
        return clip_state.assign(
            sold_count=np.maximum(clip_state["sold_count"], weight.sum()),
            kept_count=count,
            lowest_kept=bands["lowest"][inlier_mask].min(),
            highest_kept=bands["highest"][inlier_mask].max(),
            round_count=clip_state["round_count"] + iterations,
            floor=lower_bound,
            ceiling=upper_bound,
            settled=converged,
        )

    return sigma_clip
