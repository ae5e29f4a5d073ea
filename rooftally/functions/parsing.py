"""Strict conversions between raw strings and typed values.

Surrounding whitespace is ignored. Malformed values become null, so a bad field never fails a load
and is never coerced to a guessed value.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StructField

from rooftally.functions.text import (
    SPACE_PATTERN,
    as_column,
    clean_text,
    empty_to_null,
    repair_code,
)

LOCATION_CODES = ("zip", "county_fips_code")

# Additional date formats used by the supplier, as Spark datetime patterns.
SUPPLIER_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "MM/dd/yyyy")

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _extract_full_match(
    text: Column | str, pattern: str, ignored_suffix: str = ""
) -> Column:
    """Extract ``pattern`` if the whole string matches, allowing an optional suffix; else null."""
    padding = f"{SPACE_PATTERN}*+"
    anchored_pattern = rf"(?s)^{padding}({pattern})(?:{ignored_suffix})?{padding}\z"
    return empty_to_null(F.regexp_extract(text, anchored_pattern, 1))


def parse_date(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a date as ``YYYY-MM-DD``, falling back to the Spark patterns in ``formats``."""
    iso_date = _extract_full_match(text, _ISO_DATE_PATTERN).try_cast("date")
    return F.coalesce(
        iso_date,
        *[_parse_date_strict(clean_text(text), pattern) for pattern in formats],
    )


def _parse_date_strict(text: Column, pattern: str) -> Column:
    """Parse a date, enforcing years 1-9999 and the case of quoted literals, which Spark doesn't."""
    date = F.try_to_date(text, pattern)
    is_valid = F.year(date).between(1, 9999)
    for literal in re.findall("'(.*?)'", pattern):
        is_valid &= text.contains(literal)
    return F.when(is_valid, date)


def parse_supplier_date(text: Column | str) -> Column:
    """Parse a date as ``YYYY-MM-DD`` (optionally with a valid time) or ``MM/DD/YYYY``."""
    return parse_date(text, SUPPLIER_DATE_FORMATS)


def snapshot_day(text: Column | str) -> Column:
    """Parse the leading ``YYYY-MM-DD`` date, ignoring anything after a space or ``T``."""
    return _extract_full_match(text, _ISO_DATE_PATTERN, "[ T].*").try_cast("date")


def parse_integer(text: Column | str, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer such as ``-7``, ``3.`` or ``3.0`` that fits in ``data_type``.

    The value is never cast to double, so 64-bit ids stay exact. Ids that have already lost
    precision that way (``6.25e+17``) are rejected.
    """
    return _extract_full_match(text, "[+-]?[0-9]++", r"\.0*+").try_cast(data_type)


def parse_double(text: Column | str) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    number = _extract_full_match(text, _DECIMAL_PATTERN).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_field(
    text: Column | str, field: StructField, date_formats: Sequence[str] = ()
) -> Column:
    """Parse a raw string according to its schema field; free text is left unchanged."""
    if isinstance(field.dataType, DateType):
        return parse_date(text, date_formats)
    if isinstance(field.dataType, IntegralType):
        return parse_integer(text, field.dataType)
    if isinstance(field.dataType, DoubleType):
        return parse_double(text)
    return repair_code(text) if field.name in LOCATION_CODES else empty_to_null(text)


def format_plain_decimal(number: Column | str) -> Column:
    """Format a double losslessly without scientific notation: 1.25E7 becomes ``12500000.0``."""
    text = as_column(number).cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.btrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), F.lit("0"))
    decimal_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    fraction = F.coalesce(empty_to_null(F.substr(digits, decimal_pos + 1)), F.lit("0"))
    large = F.concat(
        sign, F.rpad(digits, decimal_pos, F.lit("0")), F.lit("."), fraction
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    return (
        F.when(text.contains("E-"), small)
        .when(text.contains("E"), large)
        .otherwise(text)
    )
