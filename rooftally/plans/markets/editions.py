"""Build a new version of the ZIP-to-metro mapping from the map file and the display-name rules.

A rule has a position ``rule_no``, a pattern ``msa_name`` to find in a metro's name and the
``display_name`` to assign. Matching is case-insensitive, and ``%`` and ``_`` are wildcards. Rules
with a blank pattern are skipped because they would match everything.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import (
    blank_to_null,
    clean_text,
    contains_like,
    is_blank,
    repair_code,
)
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import lookup_join, union_with_source
from rooftally.operators.markets import attach_metro, market_name

_ANCHOR_LENGTH = 3


def clean_zip_map(records: DataFrame) -> DataFrame:
    """Trim metro names, repair ZIP codes and drop incomplete rows. ``display_name`` is set to null."""
    cleaned = records.select(
        clean_text("metro").alias("metro"),
        repair_code("zipcode").alias("zipcode"),
        F.lit(None).cast("string").alias("display_name"),
    )
    return where_not_null(cleaned, "metro", "zipcode")


def apply_display_names(zip_map: DataFrame, rules: DataFrame) -> DataFrame:
    """Set each metro's display name from its last matching rule.

    A blank name in that rule clears the display name. Unmatched metros keep their existing one.
    """
    last_matching_rules = (
        _match_metros_to_rules(
            zip_map.select("metro").distinct(), _filter_valid_rules(rules)
        )
        .groupBy("metro")
        .agg(F.max(F.struct("rule_no", "display_name")).alias("rule"))
    )
    is_unmatched = F.col("rule").isNull()
    display_name = F.when(is_unmatched, F.col("display_name")).otherwise(
        F.col("rule.display_name")
    )
    return (
        lookup_join(zip_map, last_matching_rules, ["metro"])
        .withColumn("display_name", display_name)
        .drop("rule")
    )


def count_rule_matches(zip_map: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the mapping rows each rule matches, including those a later rule overrides."""
    valid_rules = _filter_valid_rules(rules)
    match_counts = (
        _match_metros_to_rules(zip_map.groupBy("metro").count(), valid_rules)
        .groupBy("rule_no")
        .agg(F.sum("count").alias("rows_updated"))
    )
    return valid_rules.join(match_counts, "rule_no", "left").fillna({"rows_updated": 0})


def compare_market_sales(
    solds: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Count sales per market under the old and new versions of the mapping."""
    sales_by_zip = solds.groupBy("zip").count()
    map_versions = {"sales_before": old_map, "sales_after": new_map}
    sales_by_version = {
        name: attach_metro(sales_by_zip, zip_map)
        for name, zip_map in map_versions.items()
    }
    mapped_sales = union_with_source(sales_by_version, "edition")
    agg_exprs = [
        F.sum(F.when(F.col("edition") == name, F.col("count")).otherwise(0)).alias(name)
        for name in map_versions
    ]
    return mapped_sales.groupBy(market_name().alias("market_name")).agg(*agg_exprs)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(~is_blank("msa_name")).select(
        "rule_no", "msa_name", blank_to_null("display_name").alias("display_name")
    )


def _match_metros_to_rules(metros: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per matching metro and rule.

    A name can only match if it contains the prefix of the pattern's longest literal segment.
    Using that prefix (the anchor) as the join key avoids a cross join of rules and metros.
    """
    literal_segments = F.transform(
        F.split(F.lower("msa_name"), "[%_]"),
        lambda s: F.struct(F.length(s), s.alias("text")),
    )
    anchor = F.left(F.array_max(literal_segments)["text"], F.lit(_ANCHOR_LENGTH))

    def extract_ngrams(start: Column) -> Column:
        return F.array(
            *[F.substring("folded", start, n) for n in range(_ANCHOR_LENGTH + 1)]
        )

    ngrams = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length("folded") + 1), extract_ngrams)
    )
    return (
        metros.withColumn("folded", F.lower("metro"))
        .withColumn("anchor", F.explode(F.array_distinct(ngrams)))
        .join(rules.withColumn("anchor", anchor), "anchor")
        .filter(contains_like("metro", F.col("msa_name")))
    )
