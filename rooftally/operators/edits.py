"""Find all pairs of strings at edit distance 1 without an all-pairs comparison.

If two strings differ by an edit inside a span, they match before and after that span. Each string
is therefore hashed with one span excluded: first wide spans, then single characters, but only
within spans whose hash another string shares. Strings that match with a single character excluded
are true pairs, so the join is no larger than its result, and a string of n characters needs about
2 * sqrt(n) hashes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.joins import lookup_join
from rooftally.session import materialize

_SPAN = ["_length", "_start", "_end"]
_NARROWEST_SPAN = 8


def one_edit_pairs(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Return pairs with equal ``keys`` that differ by one insertion, deletion or substitution.

    ``df`` must be deduplicated. Each pair appears once, with ``<text_col>_a`` < ``<text_col>_b``.
    """
    # Consider each string both as the longer side of a pair and as the side missing a character.
    pair_lengths = F.array_remove(
        F.array(F.length(text_col), F.length(text_col) + 1), 0
    )
    span_width = F.greatest(F.lit(_NARROWEST_SPAN), F.sqrt("_length").cast("int"))
    fingerprint = F.xxhash64(*keys, *_SPAN, _text_outside_span(text_col))
    spans_df = (
        df.select(*keys, text_col, F.explode(pair_lengths).alias("_length"))
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), F.col("_length") - 1, span_width))
        )
        .withColumn("_end", F.least(F.col("_start") + span_width, F.col("_length")))
        .withColumn("_rest", fingerprint)
    )
    duplicate_hashes_df = spans_df.groupBy("_rest").count().filter(F.col("count") > 1)
    candidates_df = materialize(
        lookup_join(spans_df, duplicate_hashes_df, ["_rest"], "left_semi")
    )

    char_spans_df = (
        candidates_df.withColumn(
            "_start", F.explode(F.sequence("_start", F.col("_end") - 1))
        )
        .withColumn("_end", F.col("_start") + 1)
        .withColumn("_rest", fingerprint)
    )
    left_col = f"{text_col}_a"
    right_col = f"{text_col}_b"
    return (
        char_spans_df.withColumnRenamed(text_col, left_col)
        .join(
            char_spans_df.withColumnRenamed(text_col, right_col).hint("merge"),
            ["_rest", *keys, *_SPAN],
        )
        .filter(
            (F.col(left_col) < F.col(right_col))
            & (_text_outside_span(left_col) == _text_outside_span(right_col))
        )
        .select(*keys, left_col, right_col)
        .distinct()
    )


def _text_outside_span(text_col: str) -> Column:
    """Return the prefix and suffix around the span, treating the string's length as ``_length``."""
    prefix = F.left(text_col, "_start")
    suffix = F.right(text_col, F.col("_length") - F.col("_end"))
    return F.struct(prefix.alias("before"), suffix.alias("after"))
