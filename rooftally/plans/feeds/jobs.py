"""Feed validation jobs over a data directory.

The jobs read the staging tables ``<table>_csv_lines`` (unparsed CSV records) or ``<table>_feed``
(records with string fields). ``receive_delivery`` populates both from CSV files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import broadcast_if_small, union_with_source
from rooftally.operators.ranking import add_group_row_number
from rooftally.plans.feeds import audits
from rooftally.schemas import FACT_TABLES, SCHEMAS, TableSpec, get_table_spec
from rooftally.scratch import Scratch
from rooftally.session import materialize, run_concurrently
from rooftally.sources import csv_lines
from rooftally.sources.exports import (
    export_report,
    resolve_output_folder,
    write_reports,
)
from rooftally.sources.feeds import (
    Paths,
    read_feed,
    scan_text,
    split_rejects,
    assemble_raw_records,
    with_reject_reason,
)
from rooftally.sources.store import read_table, read_tables
from rooftally.sources.tables import Table


def receive_delivery(
    spark: SparkSession, store_dir: str, *, table: str, path: str
) -> DataFrame:
    """Stage a CSV file or directory for a table and validate its headers.

    Overwrites the previously staged delivery. Records are numbered by file name and line.
    """
    spec = get_table_spec(table, FACT_TABLES)

    def create_staging_table(name: str) -> Table:
        return Table.create(spark, store_dir, name, SCHEMAS[name])

    with Scratch(spark) as scratch:
        lines = assemble_raw_records(scan_text(spark.read, path), spec, scratch.store)
        create_staging_table(f"{table}_csv_lines").overwrite(
            lines.withColumn("file_name", F.col("file.path"))
        )

    _, records = _read_headers_and_records(spark, store_dir, spec)
    valid_records, _ = split_rejects(records)
    numbered = add_group_row_number(
        valid_records, [], ["file_name", "line_no"], "feed_seq"
    )
    supplier_names = dict(zip(spec.delivered_columns, spec.supplier_header))
    feed_tables = {name: create_staging_table(f"{name}_feed") for name in FACT_TABLES}
    feed_tables[table].overwrite(numbered.withColumnsRenamed(supplier_names))
    return csv_header_check(spark, store_dir, table=table)


def csv_header_check(
    spark: SparkSession, data_dir: str, *, table: str = "pendings"
) -> DataFrame:
    """Validate each staged file's header against its table to catch schema drift before a load."""
    return _check_feed_headers(
        spark, data_dir, get_table_spec(table, FACT_TABLES)
    ).select(
        F.col("file").alias("file_name"),
        "record_count",
        F.array_join("unknown", ",").alias("unknown_columns"),
        F.array_join("omitted", ",").alias("omitted_columns"),
        F.col("problem").isNull().alias("accepted"),
    )


def read_weekly_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "pendings",
    output_dir: str | None = None,
) -> DataFrame:
    """Read staged files with differing headers into a common schema of string columns.

    Rejected files and skipped records are exported with their reasons and do not fail the job.
    """
    headers, records = _read_headers_and_records(
        spark, data_dir, get_table_spec(table, FACT_TABLES)
    )
    valid_records, skipped = split_rejects(records)
    rejected_files = where_not_null(headers, "problem").select(
        F.col("file").alias("file_name"),
        "record_count",
        F.col("problem").alias("reason"),
    )
    skipped = skipped.select("file_name", "line_no", "reason", "line_text")
    write_reports(
        spark, output_dir, {"refused_files": rejected_files, "skipped_records": skipped}
    )
    return valid_records.drop("reason", "line_text")


def salvage_damaged_csv(
    spark: SparkSession, output_dir: str, *, table: str, files: Paths
) -> DataFrame:
    """Recover every intact record from CSV files with truncated or incorrectly quoted lines.

    Returns intact records with their raw fields, and malformed lines flagged as ``damaged`` with
    null fields. Also exports the malformed lines with their text and reason, and per-file counts.
    """
    spec = get_table_spec(table, FACT_TABLES)
    records = read_feed(spark, files, spec).withColumn("damaged", F.isnotnull("reason"))
    counts = records.groupBy("file_name").agg(
        F.count("*").alias("records_read"),
        F.count_if(~F.col("damaged")).alias("records_kept"),
        F.count_if("damaged").alias("records_rejected"),
    )
    malformed = records.filter("damaged").select(
        "file_name", "line_no", "line_text", "reason"
    )
    write_reports(
        spark, output_dir, {"damaged_lines": malformed, "records_per_file": counts}
    )
    return records.select(
        "file_name", "line_no", "damaged", "feed_seq", *spec.delivered_columns
    )


def ingest_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export staged records with a missing or unparseable week or row id, in full, for correction.

    Returns each record's reject reason and the raw values of those two fields.
    """
    report_dir = resolve_output_folder(spark, output_dir)

    def quarantine(spec: TableSpec) -> DataFrame:
        feed = read_table(spark, data_dir, f"{spec.name}_feed")
        _, rejects = split_rejects(with_reject_reason(feed, spec))
        row_id = F.col(spec.row_id) if spec.row_id else F.lit(None).cast("string")
        return export_report(rejects, report_dir, f"{spec.name}_rejects").select(
            "feed_seq",
            "file_name",
            "reason",
            F.col("date").alias("raw_date"),
            row_id.alias("raw_id"),
        )

    quarantined = run_concurrently(spark, quarantine, FACT_TABLES.values())
    return union_with_source(dict(zip(FACT_TABLES, quarantined)))


def listing_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "listings_feed",
    output_dir: str | None = None,
) -> DataFrame:
    """Export listing rows with a duplicate week, property id and listing id, numbered per group.

    ``table`` is ``listings_feed`` for the staged records or ``listings`` for the stored rows.
    """
    report = audits.find_duplicate_listings(read_table(spark, data_dir, table))
    return export_report(report, output_dir, "listing_duplicates")


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged sale's dates in any supplier format and count the unparseable ones."""
    return audits.audit_sale_dates(read_table(spark, data_dir, "solds_feed"))


def feed_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable staged prices, sizes and coordinates, and report the valid values' range."""
    feeds = {name: read_table(spark, data_dir, f"{name}_feed") for name in FACT_TABLES}
    return audits.audit_numeric_columns(feeds)


def feed_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the listings load and report what it would insert, update or leave unchanged."""
    return audits.classify_listing_changes(
        *read_tables(spark, data_dir, "listings_feed", "listings")
    )


def _read_feed_lines(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    lines = read_table(spark, data_dir, f"{spec.name}_csv_lines")
    return lines.withColumnRenamed("file_name", "file")


def _check_feed_headers(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return csv_lines.validate_headers(
        csv_lines.summarize_files(_read_feed_lines(spark, data_dir, spec)), spec
    )


def _read_headers_and_records(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the staged files' validated headers and the records parsed with those headers."""
    headers = materialize(_check_feed_headers(spark, data_dir, spec))
    layouts = broadcast_if_small(headers.select("file", *csv_lines.LAYOUT_COLUMNS))
    lines = _read_feed_lines(spark, data_dir, spec).join(layouts, "file")
    records = csv_lines.extract_named_fields(lines, spec.delivered_columns)
    return headers, records.withColumnRenamed("file", "file_name")
