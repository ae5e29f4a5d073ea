"""Test models and approximate aggregates against exact results, brute force or holdout data."""

import collections
import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftally.plans.inventory.jobs import approx_active_properties
from rooftally.plans.models import forecasts, jobs, valuation, withdrawal_risk
from rooftally.plans.sales.jobs import approx_sold_price_quantiles
from rooftally.plans.sales.sql import REPEAT_SALE_PAIRS
from rooftally.plans.sql_fragments import join_metros_sql, repaired
from rooftally.sources.store import read_table, read_tables
from tests.comparison import assert_same_rows, query, collect_sorted_rows
from tests.tables import day, make_listing, make_sale


def test_approximate_percentiles_are_within_rank_tolerance(spark, data):
    rng = random.Random(1)
    prices = [int(rng.lognormvariate(12, 1)) for _ in range(60_000)]
    data_dir = data(solds=[make_sale(None, 1, price) for price in [*prices, None]])
    [(_, _, count, *estimates)] = collect_sorted_rows(
        approx_sold_price_quantiles(spark, data_dir)
    )
    ranks = [sorted(prices).index(estimate) / count for estimate in estimates]
    assert count == len(prices) and ranks == pytest.approx([0.1, 0.5, 0.9], abs=0.002)


def test_approximate_percentiles_cover_every_group(spark, awkward_dir):
    group_counts_sql = f"""
        SELECT metro, type, count(*) FROM {join_metros_sql("solds")}
        WHERE type IS NOT NULL AND sold_price IS NOT NULL GROUP BY 1, 2
    """
    result_df = approx_sold_price_quantiles(spark, awkward_dir)
    assert_same_rows(
        collect_sorted_rows(result_df, "metro", "type", "price_count"),
        query(awkward_dir, group_counts_sql),
    )


def test_approximate_property_counts_are_within_five_percent(spark, data):
    weeks = [day("2025-10-03") + dt.timedelta(days=days) for days in (0, 1, 90, 91, 92)]
    rows = [
        make_listing(week, n, 3000 * w + n)
        for w, week in enumerate(weeks)
        for n in range(6000)
    ]
    estimates = collect_sorted_rows(
        approx_active_properties(spark, data(listings=rows))
    )
    assert [row[2] for row in estimates] == pytest.approx([6000] * 5, rel=0.05)
    assert [row[3] for row in estimates] == pytest.approx(
        [6000, 9000, *[12000] * 3], rel=0.05
    )


def test_outlier_bounds_with_nearly_equal_prices(spark, data):
    rng = random.Random(1)
    groups = {
        "dense": [
            int(1e9 * math.exp(rng.gauss(0, 0.001) ** 3 * 1e6)) for _ in range(300)
        ],
        "on the limit": [*[100_000] * 9, 100_001],
        "equal": [250_000] * 7,
    }
    expected = []
    for name, prices in groups.items():
        inliers, iterations = prices, 0
        while True:
            log_prices = np.log(inliers)
            next_inliers = np.array(inliers)[
                abs(log_prices - log_prices.mean()) <= 3 * log_prices.std() + 1e-9
            ].tolist()
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        expected.append(
            (
                None,
                name,
                len(prices),
                len(inliers),
                min(inliers),
                max(inliers),
                iterations,
            )
        )
    solds = [
        make_sale(None, 1, price, type=name)
        for name, prices in groups.items()
        for price in prices
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.sale_price_outlier_bounds(spark, data(solds=solds))),
        expected,
    )


def test_price_index_matches_ordinary_least_squares(spark, sample_dir):
    resales_sql = f"""
        SELECT datediff('month', DATE '2024-03-01', previous_sold_date) AS earlier,
               datediff('month', DATE '2024-03-01', sold_date) AS later, ln(price_ratio)
        FROM ({REPEAT_SALE_PAIRS})
        WHERE price_ratio BETWEEN 0.5 AND 2 AND 0 <= earlier AND earlier < later AND later < 24
    """
    pairs = query(sample_dir, resales_sql)
    earlier, later, log_ratios = zip(
        *pairs, *[(month, month + 1, 0.0) for month in range(23)]
    )
    design_matrix = np.eye(24)[list(later)] - np.eye(24)[list(earlier)]
    coefficients = np.linalg.lstsq(design_matrix[:, 1:], log_ratios)[0]

    months, index, counts = zip(
        *collect_sorted_rows(jobs.repeat_sales_index(spark, sample_dir))
    )
    assert (months[0], months[-1]) == ("2024-03", "2026-02")
    assert index == pytest.approx([100, *100 * np.exp(coefficients)], rel=1e-9)
    assert (
        list(counts) == np.bincount([pair[1] for pair in pairs], minlength=24).tolist()
    )


def test_price_model_beats_median_baseline_without_target_leakage(spark, sample_dir):
    training_median_sql = """
        SELECT median(sold_price) FROM solds WHERE sold_price > 0 AND sold_date < '2025-12-01'
    """
    [(median,)] = query(sample_dir, training_median_sql)
    predictions = collect_sorted_rows(
        jobs.sale_price_model(spark, sample_dir), "predicted_price", "sold_price"
    )
    error = statistics.median(
        abs(math.log(predicted / price)) for predicted, price in predictions
    )
    assert error <= 0.5 * statistics.median(
        abs(math.log(median / price)) for _, price in predictions
    )

    masked_price = F.when(
        F.col("sold_date") >= "2025-12-01", F.signum("sold_price").cast("bigint")
    )
    solds_df = read_table(spark, sample_dir, "solds")
    solds_df = solds_df.withColumn("sold_price", F.coalesce(masked_price, "sold_price"))
    masked_df = solds_df.drop(
        "estimated_value", "list_price_initial", "list_price_final"
    )
    masked_predictions = collect_sorted_rows(
        valuation.predict_sale_prices(masked_df, "2025-12-01"), "predicted_price"
    )
    assert [predicted for (predicted,) in masked_predictions] == sorted(
        predicted for predicted, _ in predictions
    )


@pytest.mark.parametrize(
    "history, prediction", [([], None), ([make_sale("2025-01-01", 1, 500)], 500.0)]
)
def test_price_model_with_minimal_training_data(spark, data, history, prediction):
    data_dir = data(
        solds=[*history, make_sale("2036-01-01", None, 9, type=None, baths=math.nan)]
    )
    assert collect_sorted_rows(
        jobs.sale_price_model(spark, data_dir), "predicted_price"
    ) == [(prediction,)]


def test_withdrawal_risk_ranks_holdout_listings_without_lookahead(spark, sample_dir):
    scored_df = jobs.withdrawal_risk_model(spark, sample_dir)
    labels_sql = """
        SELECT date, listing_id,
               if(date + 7 IN (SELECT date FROM listings), (date + 7, property_id) NOT IN (
            SELECT (date, property_id) FROM listings WHERE property_id IS NOT NULL
            UNION SELECT (date, property_id) FROM pendings WHERE property_id IS NOT NULL
        ), NULL)
        FROM listings WHERE property_id IS NOT NULL AND date >= '2026-02-06'
    """
    rows = collect_sorted_rows(scored_df)
    assert_same_rows([row[:3] for row in rows], query(sample_dir, labels_sql))
    positive_scores = np.array([risk for *_, withdrawn, risk in rows if withdrawn])
    negative_scores = np.array(
        [risk for *_, withdrawn, risk in rows if withdrawn is False]
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.55

    tables = read_tables(spark, sample_dir, "listings", "pendings")
    history_dfs = [df.filter(F.col("date") <= "2026-02-06") for df in tables]
    as_of_scores_df = withdrawal_risk.score_recent_listings(*history_dfs, "2026-02-06")
    first_week_scores = {row[1]: row[3] for row in rows if row[0] == day("2026-02-06")}
    assert dict(
        collect_sorted_rows(as_of_scores_df, "listing_id", "risk")
    ) == pytest.approx(first_week_scores, abs=1e-7)


@pytest.mark.parametrize("weeks", [["2026-02-06"], ["2026-01-30", "2026-02-06"]])
def test_withdrawal_risk_with_minimal_training_data(spark, data, weeks):
    data_dir = data(listings=[make_listing(week, 1, 1) for week in weeks])
    [(_, _, withdrawn, risk)] = collect_sorted_rows(
        jobs.withdrawal_risk_model(spark, data_dir)
    )
    assert withdrawn is None and 0 <= risk <= 0.5


def test_market_segments_have_exact_profiles_and_compact_clusters(spark, sample_dir):
    profiles_sql = f"""
        SELECT {repaired("zip")} AS code, median(sold_price), median(sold_date - listed_on),
               median(sold_price / list_price_final)
        FROM solds
        WHERE code IS NOT NULL AND listed_on <= sold_date AND list_price_final > 0
          AND sold_price / list_price_final BETWEEN 0.5 AND 2
        GROUP BY 1 HAVING count(*) >= 3
    """
    rows = collect_sorted_rows(jobs.zip_market_segments(spark, sample_dir))
    assert_same_rows([row[:4] for row in rows], query(sample_dir, profiles_sql))

    features = np.array(
        [(math.log(price), days, ratio) for _, price, days, ratio, _ in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows]) - 1
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (features**2).sum()
    assert sorted(centroids[:, 0]) == list(centroids[:, 0])


def test_forecast_is_no_worse_than_four_week_mean(spark, sample_dir):
    baseline_sql = """
        SELECT upper(state), count(*) / 4 FROM listings
        WHERE date BETWEEN '2026-01-09' AND '2026-01-30' GROUP BY 1
    """
    baseline = collections.defaultdict(float, query(sample_dir, baseline_sql))
    rows = collect_sorted_rows(jobs.inventory_forecast(spark, sample_dir))
    error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert error <= sum(abs(baseline[state] - actual) for state, _, actual, _ in rows)

    history_df = read_table(spark, sample_dir, "listings").filter(
        F.col("date") <= "2026-01-30"
    )
    as_of_rows = collect_sorted_rows(
        forecasts.forecast_inventory(history_df, "2026-01-30")
    )
    assert_same_rows(
        as_of_rows, [(state, date, 0, forecast) for state, date, _, forecast in rows]
    )


def test_forecast_ignores_partially_loaded_last_week(spark, data):
    weekly_counts = {
        "2026-01-02": 10,
        "2026-01-16": 10,
        "2026-01-23": 10,
        "2026-01-30": 2,
    }
    rows = [
        make_listing(week, n, n, state="ve")
        for week, count in weekly_counts.items()
        for n in range(count)
    ]
    forecast_df = jobs.inventory_forecast(spark, data(listings=rows), weeks_ahead=1)
    assert collect_sorted_rows(forecast_df) == [
        ("VE", day("2026-02-06"), 0, pytest.approx(10))
    ]


@pytest.mark.parametrize(
    "job, estimate",
    [
        (jobs.sale_price_model, "predicted_price"),
        (jobs.withdrawal_risk_model, "risk"),
        (jobs.zip_market_segments, "segment"),
        (jobs.inventory_forecast, "forecast_count"),
        (jobs.repeat_sales_index, "price_index"),
    ],
)
def test_estimates_are_finite_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, job, estimate
):
    values = collect_sorted_rows(
        job(spark, awkward_dir), estimate
    ) + collect_sorted_rows(job(spark, empty_dir), estimate)
    assert values and all(0 <= value < math.inf for (value,) in values)
