"""Look up tables by name in a data folder.

A data folder is either a store, with one folder per table, or a plain export that contains
``<table>.parquet`` for each table. Reports can read either; load jobs require a store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftally.schemas import (
    FACT_TABLES,
    SCHEMAS,
    STORED_TABLES,
    TableSpec,
    typed_schema,
)
from rooftally.sources.files import literal_path
from rooftally.sources.tables import LOAD_ID, Table

# Auxiliary tables of a fact table: the ledger of loaded files, and staged rows awaiting merge.
LOADED_FILES = "loaded_files"
RECEIVED_ROWS = "received_rows"


def open_table(spark: SparkSession, store_dir: str, name: str) -> Table:
    """Open an existing table in the store for writing, running recovery first."""
    return Table.open(spark, store_dir, name).recovered()


def create_table(spark: SparkSession, store_dir: str, spec: TableSpec) -> Table:
    """Return the table for ``spec``, creating it if it does not exist.

    Snapshot tables are partitioned by week and store each row's ``feed_seq`` to order it against
    late-arriving records. Sales are partitioned by week and load ID.
    """
    if spec.row_id:
        schema = typed_schema([*spec.columns, "feed_seq"])
        partition_by = ["date"]
    else:
        schema = spec.schema
        partition_by = ["date", LOAD_ID] if spec.name in FACT_TABLES else []
    return Table.create(spark, store_dir, spec.name, schema, partition_by)


def create_tables(spark: SparkSession, store_dir: str, *, reset: bool = False) -> None:
    """Create the store's four tables. Existing tables keep their rows unless ``reset`` is set."""
    for spec in STORED_TABLES.values():
        table = create_table(spark, store_dir, spec)
        if reset:
            reset_load_ledger(table)
            table.clear()


def get_load_ledger(table: Table) -> Table:
    """Get or create the file ledger used for exactly-once loading, partitioned by ``turn``."""
    schema = StructType.fromDDL("path string, size bigint, turn int")
    return Table.create(table.spark, table.side_path, LOADED_FILES, schema, ["turn"])


def reset_load_ledger(table: Table) -> None:
    """Clear the load ledger and staged rows so that all files can be reloaded."""
    for name in (LOADED_FILES, RECEIVED_ROWS):
        if Table.exists(table.spark, table.side_path, name):
            open_table(table.spark, table.side_path, name).clear()


def write_table(
    df: DataFrame, store_dir: str, spec: TableSpec, rebalance: bool = True
) -> Table:
    """Overwrite the table for ``spec`` with ``df``, adding any new columns to its schema."""
    table = create_table(df.sparkSession, store_dir, spec)
    for field in df.schema:
        table = table.add_column_if_missing(field)
    table.replace(df, rebalance=rebalance)
    return table


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all stored columns, including load metadata."""
    if Table.exists(spark, data_dir, name):
        return Table.open(spark, data_dir, name).read()
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(f"{data_dir}/{name}.parquet")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table conformed to its declared schema, filling missing columns with null."""
    df = read_raw_table(spark, data_dir, name)
    schema = SCHEMAS.get(name)
    return df if schema is None or df.columns == schema.names else df.to(schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_facts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the listings, pendings and solds fact tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in FACT_TABLES}


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the current state of each of the four tables as a temp view of the same name."""
    for name in STORED_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
