"""Text cleaning and matching."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's trim only strips ASCII spaces.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
SPACE_PATTERN = r"\p{IsWhite_Space}"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; an existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, preserving whitespace."""
    return F.nullif(as_column(text), F.lit(""))


def clean_text(value: Column | str) -> Column:
    """Cast to string and trim whitespace, returning null if the result is empty."""
    return empty_to_null(F.btrim(as_column(value).cast("string"), F.lit(WHITE_SPACE)))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return F.coalesce(F.btrim(text, F.lit(WHITE_SPACE)) == "", F.lit(True))


def blank_to_null(text: Column | str) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return F.when(~is_blank(text), as_column(text))


def fold_text(text: Column | str) -> Column:
    """Normalise text for comparison: lowercase, trim and collapse whitespace; null if blank."""
    return empty_to_null(
        F.trim(F.regexp_replace(F.lower(text), f"{SPACE_PATTERN}+", " "))
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array of single-line strings from one Spark literal instead of one per element."""
    values = list(values)
    return F.slice(F.split(F.lit("\n".join(values)), "\n"), 1, len(values))


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving others unchanged."""
    if not replacements:
        return text
    lookup = F.map_from_arrays(
        string_array_literal(replacements), string_array_literal(replacements.values())
    )
    return F.coalesce(F.try_element_at(lookup, text), text)


def contains_like(text: Column | str, pattern: Column) -> Column:
    """Check whether ``text`` contains the SQL LIKE ``pattern``, ignoring case.

    ``%`` matches any string and ``_`` any single character. Backslashes are matched literally.
    """
    escaped_pattern = F.replace(F.lower(pattern), F.lit("\\"), F.lit("\\\\"))
    return F.like(F.lower(text), F.concat(F.lit("%"), escaped_pattern, F.lit("%")))


def repair_code(code: Column | str) -> Column:
    """Restore a ZIP or county code that was corrupted by a numeric cast.

    ``' 3105'`` and ``'3105.0'`` both become ``'03105'``. Blank codes become null, and anything
    else, such as ``'03105-4105'``, is only trimmed.
    """
    code = as_column(code)
    stripped = F.regexp_replace(F.btrim(code, F.lit(WHITE_SPACE)), r"\.0\z", "")
    return (
        F.when(code.rlike(r"^[0-9]{5}\z"), code)
        .when(stripped.rlike(r"^[0-9]{1,4}\z"), F.lpad(stripped, 5, "0"))
        .when(stripped != "", stripped)
    )
