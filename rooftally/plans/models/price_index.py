"""A repeat-sales price index based on Bailey, Muth and Nourse (1963), with a smoothness penalty."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import DateLike, date_literal, parse_date
from rooftally.functions.measures import MAX_SALE_TO_LIST_RATIO, MIN_SALE_TO_LIST_RATIO
from rooftally.plans.sales.timing import find_repeat_sale_pairs
from rooftally.sources.literals import create_literal_df


def compute_repeat_sales_index(
    solds: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Compute the index for every month of the period, with the first month set to 100.

    The log index minimises the squared errors in the log price ratios of plausible resales, plus
    the squared differences between adjacent months, which interpolates months without resales.
    Spark aggregates the resales per pair of months. Only those aggregates, fewer than the number of
    months squared, are collected to the driver to solve the normal equations.
    """
    first_month, last_month = (
        np.datetime64(parse_date(day), "M") for day in (first_day, last_day)
    )
    months = np.arange(first_month, last_month + 1)

    def to_month_offset(date_col: str) -> Column:
        start = parse_date(first_day)
        return 12 * (F.year(date_col) - start.year) + F.month(date_col) - start.month

    in_period = F.col("sold_date").between(
        date_literal(first_day), date_literal(last_day)
    )
    pair_stats = (
        find_repeat_sale_pairs(solds.filter(in_period))
        .filter(
            F.col("price_ratio").between(MIN_SALE_TO_LIST_RATIO, MAX_SALE_TO_LIST_RATIO)
        )
        .groupBy(
            to_month_offset("previous_sold_date").alias("earlier"),
            to_month_offset("sold_date").alias("later"),
        )
        .agg(F.count("*"), F.sum(F.log("price_ratio")))
        .filter(F.col("earlier") < F.col("later"))
        .collect()
    )
    # The penalty is equivalent to one resale at an unchanged price between each month and the next.
    penalty_terms = [(month - 1, month, 1, 0.0) for month in range(1, len(months))]
    log_index = _solve_least_squares([*sorted(pair_stats), *penalty_terms], len(months))

    pair_counts = [0] * len(months)
    for _, later_month, count, _ in pair_stats:
        pair_counts[later_month] += count
    rows = list(zip(map(str, months), (100 * np.exp(log_index)).tolist(), pair_counts))
    schema = "sold_month string, price_index double, pair_count bigint"
    return create_literal_df(solds.sparkSession, rows, schema)


def _solve_least_squares(
    pair_stats: list[tuple[int, int, int, float]], num_months: int
) -> np.ndarray:
    gram = np.zeros((num_months, num_months))
    rhs = np.zeros(num_months)
    solution = np.zeros(num_months)
    for earlier_month, later_month, count, log_ratio_sum in pair_stats:
        indices = [earlier_month, later_month]
        gram[np.ix_(indices, indices)] += [[count, -count], [-count, count]]
        rhs[indices] += [-log_ratio_sum, log_ratio_sum]
    solution[1:] = np.linalg.solve(gram[1:, 1:], rhs[1:])
    return solution
