"""Helpers for creating small test tables and CSV files."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.schemas import SCHEMAS


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def create_df(spark: SparkSession, rows: list, schema_ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL-formatted schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet.

    Omitted tables are empty, omitted columns are null, and dates may be ISO strings.
    """
    assert tables.keys() <= SCHEMAS.keys()
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, spark_schema in SCHEMAS.items():
        schema = to_arrow_schema(spark_schema)
        date_columns = [column.name for column in schema if column.type == pa.date32()]
        rows = [
            row
            | {
                column: day(str(row[column]))
                for column in date_columns
                if row.get(column)
            }
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def write_file(path: Path, *lines: str, ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def read_exported_lines(folder: Path) -> list[str]:
    """Return an exported report's header followed by all its records, in part-file order."""
    parts = [
        part.read_text().splitlines() for part in sorted(folder.glob("part-*.csv"))
    ]
    assert len({lines[0] for lines in parts}) == 1
    return [parts[0][0], *[line for lines in parts for line in lines[1:]]]


def list_data_files(folder: str, pattern: str = "*") -> set[Path]:
    """Return the Parquet files under the subdirectories of ``folder`` that match ``pattern``.

    Rewritten files get new names, so comparing listings detects rewrites.
    """
    return {
        file
        for entry in Path(folder).glob(pattern)
        for file in entry.rglob("*.parquet")
    }


def make_listing(
    date: str, listing_id: int, property_id: int | None, **overrides
) -> dict:
    row = {"date": date, "listing_id": listing_id, "property_id": property_id}
    return {**row, "type": "single_family", **overrides}


def make_pending(
    date: str, pending_id: int, property_id: int | None, **overrides
) -> dict:
    row = {"date": date, "pending_id": pending_id, "property_id": property_id}
    return {**row, "type": "single_family", **overrides}


def make_sale(
    sold_date: str | None, property_id: int | None, sold_price: int | None, **overrides
) -> dict:
    row = {"sold_date": sold_date, "property_id": property_id, "sold_price": sold_price}
    return {**row, "date": "2026-02-27", "type": "single_family", **overrides}


def make_zip_mapping(zipcode: str, metro: str, display_name: str | None = None) -> dict:
    return {"zipcode": zipcode, "metro": metro, "display_name": display_name}
