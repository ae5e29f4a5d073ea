"""Data quality report and export jobs for a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.joins import union_with_source
from rooftally.operators.ranking import sample_rows
from rooftally.plans.quality import values, volumes
from rooftally.schemas import SNAPSHOT_TABLES, STORED_TABLES, TableSpec, get_table_spec
from rooftally.session import materialize
from rooftally.sources.exports import (
    export_report,
    resolve_output_folder,
    read_export,
    write_csv,
    write_reports,
)
from rooftally.sources.store import read_facts, read_table, read_tables


def table_totals_and_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and the latest snapshot date for listings, pendings and solds."""
    return volumes.compute_table_totals(read_facts(spark, data_dir))


def table_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and single-family row counts for each stored snapshot."""
    return volumes.compute_daily_counts(read_facts(spark, data_dir))


def snapshot_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_weeks: int = 4,
    alert_below: float = 0.5,
) -> DataFrame:
    """Flag abnormally low weekly row counts by state, which could be mistaken for withdrawals."""
    tables = {name: read_table(spark, data_dir, name) for name in SNAPSHOT_TABLES}
    return volumes.compute_volume_alerts(tables, baseline_weeks, alert_below)


def missing_parcel_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the number of listings without a parcel number per week and metro."""
    report = values.count_missing_parcels(
        *read_tables(spark, data_dir, "listings", "zip_to_metro")
    )
    return export_report(report, output_dir, "missing_parcel_counts", ["date", "metro"])


def simultaneous_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties with multiple listing IDs in a week, which inflate inventory and withdrawals."""
    return values.find_simultaneous_listings(read_table(spark, data_dir, "listings"))


def unmapped_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped ZIP codes with counts of the rows that default to the ``UNKNOWN`` metro."""
    zip_map = read_table(spark, data_dir, "zip_to_metro")
    return values.find_unmapped_zips(read_facts(spark, data_dir), zip_map)


def stage_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties with conflicting values for room counts, sizes or year built."""
    return values.find_attribute_conflicts(read_facts(spark, data_dir))


def schema_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = tuple(SNAPSHOT_TABLES),
    output_dir: str | None = None,
) -> DataFrame:
    """Export each table's declared schema with per-column null counts."""
    specs = [get_table_spec(name, STORED_TABLES) for name in tables]
    column_profiles = {
        spec.name: values.describe_columns(read_table(spark, data_dir, spec.name), spec)
        for spec in specs
    }
    return _export_per_table(spark, column_profiles, "table_name", "schema", output_dir)


def sample_export(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = tuple(SNAPSHOT_TABLES),
    count: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a preview of each table's first ``count`` rows, ordered by date and ID if available."""

    def sample_table(spec: TableSpec) -> DataFrame:
        sort_cols = spec.required if spec.row_id else spec.columns
        return sample_rows(read_table(spark, data_dir, spec.name), sort_cols, count)

    samples = {
        name: sample_table(get_table_spec(name, STORED_TABLES)) for name in tables
    }
    return _export_per_table(spark, samples, "source", "sample", output_dir)


def export_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "solds",
    output_dir: str | None = None,
) -> DataFrame:
    """Export a full table as CSV and return the data read back from the export.

    The result matches the source table, except that empty strings become null.
    """
    df = read_table(spark, data_dir, table)
    path = f"{resolve_output_folder(spark, output_dir)}/{table}"
    write_csv(df, path)
    return read_export(spark, path, df.schema)


def _export_per_table(
    spark: SparkSession,
    parts: dict[str, DataFrame],
    label: str,
    kind: str,
    output_dir: str | None,
) -> DataFrame:
    """Write each small DataFrame to a single file with its own columns and return their union."""
    combined_df = materialize(union_with_source(parts, label))
    reports = {
        f"{name}_{kind}": combined_df.filter(F.col(label) == name)
        .select(df.columns)
        .coalesce(1)
        for name, df in parts.items()
    }
    write_reports(spark, output_dir, reports)
    return combined_df
