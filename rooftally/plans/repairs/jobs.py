"""Repair jobs for a data directory.

Jobs that rewrite tables write to the store at ``output_dir``, or to a new store if it is omitted.
Set ``output_dir`` to the source store to repair it in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.joins import union_with_source
from rooftally.plans.repairs import backfills, gaps, rewrites
from rooftally.schemas import FACT_TABLES, SNAPSHOT_TABLES, SOLDS, TableSpec
from rooftally.session import materialize, run_concurrently
from rooftally.sources.exports import resolve_output_folder
from rooftally.sources.store import read_raw_table, read_facts, read_table, write_table
from rooftally.sources.tables import Table


def repair_location_codes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact tables with repaired ZIP and county codes and return a change summary."""
    store_dir = _prepare_target_store(spark, output_dir)
    raw_tables = {name: read_raw_table(spark, data_dir, name) for name in FACT_TABLES}
    changes = materialize(rewrites.summarize_code_changes(raw_tables))

    def repair_table(spec: TableSpec) -> None:
        repaired_df = rewrites.repair_location_codes(raw_tables[spec.name])
        is_partitioned_by_week = Table.exists(spark, data_dir, spec.name)
        write_table(repaired_df, store_dir, spec, rebalance=not is_partitioned_by_week)

    run_concurrently(spark, repair_table, FACT_TABLES.values())
    return changes


def restore_missing_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_missing_weeks: int = 2
) -> DataFrame:
    """Rewrite listings and pendings, forward-filling gaps of up to ``max_missing_weeks`` weeks.

    Missing or partially loaded weeks would otherwise be mistaken for withdrawals. Returns the main
    columns of both repaired tables; ``restored_from`` is the source snapshot date of a filled row.
    """
    store_dir = _prepare_target_store(spark, output_dir)

    def restore_table(spec: TableSpec) -> DataFrame:
        df = read_raw_table(spark, data_dir, spec.name)
        df = gaps.fill_snapshot_gaps(df, spec.row_id, max_missing_weeks)
        table = write_table(df, store_dir, spec, rebalance=False)
        output_cols = ["property_id", "state", "price", "load_date", "restored_from"]
        return table.read().select(
            "date", F.col(spec.row_id).alias("row_id"), *output_cols
        )

    restored_tables = run_concurrently(spark, restore_table, SNAPSHOT_TABLES.values())
    return union_with_source(dict(zip(SNAPSHOT_TABLES, restored_tables)))


def solds_deduplicate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite solds with one row per sale and return those rows with their source record counts."""
    store_dir = _prepare_target_store(spark, output_dir)
    sales = materialize(
        rewrites.deduplicate_sales(read_table(spark, data_dir, "solds"))
    )
    write_table(sales.select(SOLDS.columns), store_dir, SOLDS)
    output_cols = ["property_id", "sold_date", "date", "load_date", "sold_price"]
    return sales.select(*output_cols, "first_reported", "report_count")


def backfill_parcel_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up missing listing parcel numbers from other records of the same property."""
    return backfills.fill_parcel_numbers(read_facts(spark, data_dir))


def backfill_sale_milestones(
    spark: SparkSession, data_dir: str, *, days_back: int = 365
) -> DataFrame:
    """Return listing and contract dates for each sale, backfilling missing dates from snapshots."""
    return backfills.fill_sale_milestones(
        **read_facts(spark, data_dir), days_back=days_back
    )


def recover_property_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up missing property IDs for listings and contracts by address."""
    return backfills.recover_property_ids(read_facts(spark, data_dir))


def _prepare_target_store(spark: SparkSession, output_dir: str | None) -> str:
    """Return the target store path, completing any interrupted in-place repair before it is read."""
    store_dir = resolve_output_folder(spark, output_dir)
    for name in FACT_TABLES:
        if Table.exists(spark, store_dir, name):
            Table.open(spark, store_dir, name).recovered()
    return store_dir
