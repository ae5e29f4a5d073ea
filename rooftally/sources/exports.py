"""Export reports as CSV that other tools can read losslessly."""

import logging
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from rooftally.functions.parsing import format_plain_decimal
from rooftally.scratch import ScratchFolder
from rooftally.session import (
    make_unique_path,
    materialize,
    run_concurrently,
    get_shared_folder,
)
from rooftally.sources.files import Location, literal_path

log = logging.getLogger(__name__)

# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 part files, each with a header, to a folder that must not exist yet.

    Nulls and empty strings both become empty fields, numbers never use scientific notation, and
    an empty DataFrame still produces a header. Sort order is kept across part files in name order.
    """
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    formatted_df = df.withColumns(
        {name: format_plain_decimal(name) for name in double_columns}
    )
    formatted_df.write.options(**CSV_OPTIONS, emptyValue="", lineSep="\n").csv(path)
    log.info("Exported %s", path)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write a single CSV file with a header, keeping row order and overwriting any existing file.

    A single task writes all rows, so use this for summaries rather than row-level extracts.
    """
    staging_dir = ScratchFolder(
        df.sparkSession, get_shared_folder(df.sparkSession), "report"
    )
    try:
        write_csv(df.coalesce(1), staging_dir.path)
        [part_file] = [name for name in staging_dir.names() if name.startswith("part-")]
        (staging_dir / part_file).copy_to(Location(df.sparkSession, path))
    finally:
        staging_dir.remove()
    log.info("Published %s", path)


def publish_report(
    report_df: DataFrame, path: str | None, order_by: Sequence[str]
) -> DataFrame:
    """Materialize a summary, write it as a single sorted file and return the written rows."""
    result_df = materialize(report_df.orderBy(*order_by))
    write_csv_file(
        result_df,
        path or f"{make_unique_path(report_df.sparkSession, 'output')}/report.csv",
    )
    return result_df


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with one task per part file, failing fast on malformed data."""
    strict_options = {
        "multiLine": True,
        "lineSep": "\n",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **strict_options)
        .csv(literal_path(path))
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared folder."""
    return output_dir or make_unique_path(spark, "output")


def make_report_name(parameter: str, value: str) -> str:
    """Build a ``parameter=value`` folder name, URL-encoding the value to make it path-safe."""
    return f"{parameter}={quote(value, safe='')}"


def export_report(
    report_df: DataFrame,
    output_dir: str | None,
    name: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Materialize a report, write it to ``<output_dir>/<name>`` and return the written rows."""
    result_df = materialize(report_df.orderBy(*order_by) if order_by else report_df)
    write_csv(
        result_df, f"{resolve_output_folder(report_df.sparkSession, output_dir)}/{name}"
    )
    return result_df


def write_reports(
    spark: SparkSession, output_dir: str | None, reports: Mapping[str, DataFrame]
) -> None:
    """Write a run's reports concurrently, each to ``<output_dir>/<name>``."""
    base_dir = resolve_output_folder(spark, output_dir)
    run_concurrently(
        spark, lambda name: write_csv(reports[name], f"{base_dir}/{name}"), reports
    )
