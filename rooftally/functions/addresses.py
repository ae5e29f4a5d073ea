"""Normalisation of street addresses and parcel numbers for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.text import empty_to_null, fold_text, repair_code


def address_key_columns() -> dict[str, Column]:
    """Return the normalised ``zip`` and ``address`` that form a location's composite key."""
    return {"zip": repair_code("zip"), "address": fold_text("street_address")}


def bare_parcel(parcel: Column | str) -> Column:
    """Strip punctuation and leading zeros from a parcel number, as suppliers often drop them."""
    alphanumeric = F.regexp_replace(F.upper(parcel), r"[^\p{L}\p{N}]", "")
    return empty_to_null(F.regexp_replace(alphanumeric, "^0+", ""))
