"""Ratios and rates used in the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.text import as_column

# Price ratios outside these inclusive bounds are assumed to come from nominal prices or typos.
MIN_SALE_TO_LIST_RATIO = 0.5
MAX_SALE_TO_LIST_RATIO = 2.0

# The supplier uses these sentinel values, or 0, for an unknown list price.
LOW_PLACEHOLDER = 1
HIGH_PLACEHOLDER = 9_999_999_999


def sale_to_list_ratio(sale_price: Column | str, list_price: Column | str) -> Column:
    """Return 1 plus the premium over list price; null if a price is null or the list price is 0."""
    sale_price = as_column(sale_price).cast("double")
    list_price = as_column(list_price).cast("double")
    return 1 + F.try_divide(sale_price - list_price, list_price)


def bounded_ratio(
    sale_price: Column | str,
    list_price: Column | str,
    low: float = MIN_SALE_TO_LIST_RATIO,
    high: float = MAX_SALE_TO_LIST_RATIO,
) -> Column:
    """Return the sale-to-list ratio if it is within ``[low, high]``, otherwise null."""
    ratio = sale_to_list_ratio(sale_price, list_price)
    return F.when(ratio.between(low, high), ratio)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total`` in percent, rounded half-even to two decimals; 0 for a zero total."""
    return F.coalesce(F.rint(F.try_divide(part, total) * 100 * 100) / 100, F.lit(0.0))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if positive, otherwise null; prices and sizes use 0 for "unknown"."""
    return F.when(as_column(value) > 0, as_column(value))


def valid_price_or_null(price: Column | str) -> Column:
    """Return the list price if it is strictly between the sentinel values, otherwise null."""
    price = as_column(price)
    return F.when((price > LOW_PLACEHOLDER) & (price < HIGH_PLACEHOLDER), price)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
