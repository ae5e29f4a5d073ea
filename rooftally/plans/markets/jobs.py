"""Jobs that update or audit the stored ZIP-to-metro mapping.

A map file has the columns ``market_area`` (or ``metro``) and ``zipcode``. A rules file has
``MSA name`` and ``display name``; its other columns are ignored, and later lines override earlier
ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.ranking import add_group_row_number
from rooftally.plans.markets import editions, weekly_report
from rooftally.schemas import DISPLAY_RULES, ZIP_TO_METRO, TableSpec
from rooftally.session import materialize
from rooftally.sources.exports import publish_report
from rooftally.sources.feeds import RejectedFileError, read_feed, split_rejects
from rooftally.sources.store import open_table, read_facts, read_table, write_table


def import_zip_map(spark: SparkSession, store_dir: str, *, map_file: str) -> DataFrame:
    """Overwrite the stored mapping from a map file and return it. Display names must be reapplied."""
    new_map = editions.clean_zip_map(
        _read_records_strict(spark, map_file, ZIP_TO_METRO)
    )
    return _write_zip_map(new_map, store_dir)


def update_metro_display(
    spark: SparkSession, store_dir: str, *, rules_file: str
) -> DataFrame:
    """Update the stored mapping's display names from a rules file and return the mapping.

    The ``display_name`` column is added if it is missing.
    """
    table = open_table(spark, store_dir, ZIP_TO_METRO.name)
    zip_map = table.add_column_if_missing(ZIP_TO_METRO.schema["display_name"]).read()
    return _write_zip_map(
        editions.apply_display_names(zip_map, _read_rules(spark, rules_file)), store_dir
    )


def market_map_refresh(
    spark: SparkSession, store_dir: str, *, map_file: str, rules_file: str
) -> DataFrame:
    """Replace the mapping and display names in one write; return sales per market before and after."""
    solds = read_table(spark, store_dir, "solds")
    old_map = materialize(open_table(spark, store_dir, ZIP_TO_METRO.name).read())
    cleaned_map = editions.clean_zip_map(
        _read_records_strict(spark, map_file, ZIP_TO_METRO)
    )
    new_map = editions.apply_display_names(cleaned_map, _read_rules(spark, rules_file))
    return editions.compare_market_sales(
        solds, old_map, _write_zip_map(new_map, store_dir)
    )


def display_rule_matches(
    spark: SparkSession, data_dir: str, *, rules_file: str | None = None
) -> DataFrame:
    """Count the mapping rows each display rule matches, to reveal unused and overlapping rules.

    Rules are read from ``rules_file`` if given, otherwise from the ``metro_display_rules`` table.
    """
    if rules_file:
        records = _read_rules(spark, rules_file).drop("rule_no")
        rules = add_group_row_number(records, [], ["arrival"], "rule_no")
    else:
        rules = read_table(spark, data_dir, DISPLAY_RULES.name)
    return editions.count_rule_matches(
        read_table(spark, data_dir, ZIP_TO_METRO.name), rules
    )


def weekly_market_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rules_file: str | None = None,
    single_family: bool = True,
    report_file: str | None = None,
) -> DataFrame:
    """Publish listings, contracts, closings and withdrawals per week and named market as one file.

    ``rules_file`` sets display names for this report only; the stored mapping is not modified.
    """
    zip_map = read_table(spark, data_dir, ZIP_TO_METRO.name)
    if rules_file:
        zip_map = materialize(
            editions.apply_display_names(zip_map, _read_rules(spark, rules_file))
        )
    facts = read_facts(spark, data_dir)
    report = weekly_report.build_weekly_report(
        **facts, zip_map=zip_map, single_family=single_family
    )
    return publish_report(report, report_file, weekly_report.GROUP_KEYS)


def _read_records_strict(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a file, rejecting it if any line is malformed, since skipping one would alter a market."""
    records, rejects = split_rejects(read_feed(spark, path, spec, materialize))
    reject = rejects.first()
    if reject:
        raise RejectedFileError(
            f"{reject.file_name}, line {reject.line_no}: {reject.reason}"
        )
    return records


def _read_rules(spark: SparkSession, rules_file: str) -> DataFrame:
    """Read the rules and add ``rule_no``, a sort key in file order that need not be consecutive."""
    return _read_records_strict(spark, rules_file, DISPLAY_RULES).withColumn(
        "rule_no", F.col("arrival")
    )


def _write_zip_map(zip_map: DataFrame, store_dir: str) -> DataFrame:
    write_table(zip_map, store_dir, ZIP_TO_METRO)
    return read_table(zip_map.sparkSession, store_dir, ZIP_TO_METRO.name)
