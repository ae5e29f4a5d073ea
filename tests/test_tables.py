import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField
from rooftally.scratch import Scratch
from rooftally.sources.files import Location, literal_path
from rooftally.sources.literals import create_literal_df
from rooftally.sources.store import open_table, read_table
from rooftally.sources.tables import LOAD_ID, Table, UnfinishedOverwriteError
from tests.comparison import collect_sorted_rows
from tests.faults import crash_when_writing
from tests.tables import list_data_files


def create_monthly_df(spark, *rows):
    return create_literal_df(spark, rows, "month string, value bigint")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table.create(
        spark,
        f"{tmp_path}/odd [1]",
        "numbers",
        create_monthly_df(spark).schema,
        ["month"],
    )
    table.overwrite(create_monthly_df(spark, ("2026-01", 1), ("2026-02", 2)))
    return table


def read_stored_rows(table: Table) -> list[tuple]:
    """Read the table's rows in a new session, asserting that a direct Parquet read matches."""
    new_session = table.spark.newSession()
    table_df = read_table(new_session, table.store_dir, table.name)
    parquet_df = new_session.read.parquet(literal_path(table.path))
    assert collect_sorted_rows(parquet_df, "month", "value") == collect_sorted_rows(
        table_df, "month", "value"
    )
    return collect_sorted_rows(table_df)


def test_replace_preserves_other_partitions_and_removes_stale_files(spark, table):
    untouched_files = list_data_files(table.path, "month=2026-01")
    for _ in range(2):
        table.replace(
            table.read(["2026-02"]).withColumn("value", F.col("value") * 10),
            ["2026-02"],
        )
    assert read_stored_rows(table) == [("2026-01", 1), ("2026-02", 200)]
    assert (
        untouched_files < list_data_files(table.store_dir)
        and len(list_data_files(table.store_dir)) == 2
    )


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_clears_partition_without_new_rows_in_any_overwrite_mode(
    spark, table, settings, mode
):
    settings({"spark.sql.sources.partitionOverwriteMode": mode})
    table.replace(create_monthly_df(spark, ("2026-03", 3)), ["2026-02", "2026-03"])
    assert read_stored_rows(table) == [("2026-01", 1), ("2026-03", 3)]


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="2026-01"):
        table.replace(create_monthly_df(spark, ("2026-01", 9)), ["2026-02"])
    assert read_stored_rows(table) == [("2026-01", 1), ("2026-02", 2)]


def test_repeated_load_overwrites_only_its_own_rows(spark, tmp_path):
    table = Table.create(
        spark,
        str(tmp_path),
        "added",
        create_monthly_df(spark).schema,
        ["month", LOAD_ID],
    )
    for load_id in "aba":
        table.overwrite(
            create_monthly_df(spark, ("m", 1), ("n", 2)).withColumn(
                LOAD_ID, F.lit(load_id)
            )
        )
    table.drop(["n"])
    assert read_stored_rows(table) == [("m", 1, "a"), ("m", 1, "b")]


def test_crash_during_staging_leaves_table_unchanged(spark, table):
    with crash_when_writing("numbers", "staging"):
        table.replace(create_monthly_df(spark, ("2026-03", 3)))
    assert read_stored_rows(table.recovered()) == [("2026-01", 1), ("2026-02", 2)]


@pytest.mark.parametrize("moment", ["before", "midway", "after"])
def test_interrupted_overwrite_fails_reads_until_next_writer_completes_it(
    spark, table, moment
):
    with crash_when_writing("numbers", moment):
        table.replace(
            table.read().withColumn("value", F.col("value") + 10), table.partitions
        )
    with pytest.raises(UnfinishedOverwriteError):
        table.read()
    open_table(spark, table.store_dir, table.name).drop(["2026-01"])
    assert read_stored_rows(table.recovered()) == [("2026-02", 12)]


def test_scratch_cleanup_deletes_temporary_tables_and_preserves_kept_tables(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        retained_df = scratch.keep(temp_df)
    assert retained_df.count() == 3
    assert not any(Location(spark, file).exists() for file in temp_df.inputFiles())


def test_add_column_if_missing_is_idempotent(table):
    for _ in range(2):
        table = table.add_column_if_missing(StructField("note", StringType()))
    assert read_stored_rows(table) == [("2026-01", 1, None), ("2026-02", 2, None)]
