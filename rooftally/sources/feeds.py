"""Read CSV feed files, validate their records and cast them to the table schema."""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rooftally.functions.parsing import parse_date, parse_field, parse_integer
from rooftally.functions.text import is_blank
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import union_by_name
from rooftally.schemas import PROVENANCE_COLUMNS, TableSpec
from rooftally.session import materialize, materialize_as_table
from rooftally.sources import csv_lines
from rooftally.sources.files import Location, literal_path

# One or more file or folder paths, in arrival order.
Paths = str | Sequence[str]

Materializer = Callable[[DataFrame], DataFrame]

# Broadcast threshold for block layouts, which take under 1 KB each.
MAX_BROADCAST_BLOCKS = 50_000

_MAX_REJECTIONS_SHOWN = 10


class RejectedFileError(ValueError):
    """Raised when a feed file fails validation and cannot be loaded."""


def validate_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Normalize one or more paths to a list and check that each exists."""
    path_list = (
        [str(paths)]
        if isinstance(paths, str | os.PathLike)
        else [str(p) for p in paths]
    )
    for path in path_list:
        if not Location(spark, path).exists():
            raise FileNotFoundError(f"There is no delivery at {path}")
    return path_list


def scan_text(
    reader: DataFrameReader | DataStreamReader, paths: Paths, rank: int = 0
) -> DataFrame:
    """Recursively read the files at ``paths`` as lines. Files sort by ``rank``, then by path."""
    escaped_paths = (
        literal_path(paths)
        if isinstance(paths, str)
        else list(map(literal_path, paths))
    )
    lines_df = reader.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    file_metadata = F.struct(
        F.lit(rank).alias("rank"),
        F.col("_metadata.file_path").alias("path"),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
    )
    return lines_df.select(
        file_metadata.alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def read_feed(
    spark: SparkSession,
    paths: Paths,
    spec: TableSpec,
    materializer: Materializer = materialize_as_table,
) -> DataFrame:
    """Read CSV files using ``extract_feed_records``, raising an error on an invalid header."""
    ranked_paths = enumerate(validate_paths(spark, paths))
    scan_dfs = [scan_text(spark.read, path, rank) for rank, path in ranked_paths]
    return extract_feed_records(
        union_by_name(scan_dfs), spec, materializer, refuse_loudly=True
    )


def assemble_raw_records(
    scan_df: DataFrame,
    spec: TableSpec,
    materializer: Materializer,
    refuse_loudly: bool = False,
) -> DataFrame:
    """Assemble a text scan into unparsed records, including headers, each with its file's layout.

    The lines are materialized because their positions within a partition can change if the files
    are split again. A single pass then computes line numbers, extracts headers and detects
    possible multiline records.
    """
    lines_df = materializer(csv_lines.add_line_metadata(scan_df))
    blocks_df = csv_lines.validate_headers(
        csv_lines.build_block_metadata(lines_df), spec, PROVENANCE_COLUMNS
    )
    blocks_df = materialize(blocks_df)
    block_count, rejected_count, unclosed_quote_count = blocks_df.agg(
        F.count("*"), F.count("problem"), F.sum("open_lines")
    ).first()
    if rejected_count and refuse_loudly:
        raise _build_rejection_error(blocks_df, spec)
    layouts_df = blocks_df.drop("names", "unknown", "omitted")
    lines_df = lines_df.join(
        F.broadcast(layouts_df) if block_count <= MAX_BROADCAST_BLOCKS else layouts_df,
        csv_lines.BLOCK_KEYS,
    )
    records_df = lines_df.withColumn("line_no", F.col("place") + F.col("line_shift"))
    if unclosed_quote_count:
        records_df = csv_lines.merge_multiline_records(records_df)
    text = csv_lines.strip_carriage_return(F.col("line_text"))
    return records_df.select(
        "file", "line_no", text.alias("line_text"), *csv_lines.LAYOUT_COLUMNS
    )


def extract_feed_records(
    scan_df: DataFrame,
    spec: TableSpec,
    materializer: Materializer,
    refuse_loudly: bool = False,
) -> DataFrame:
    """Return one row per feed record, with the table's columns as strings, matched by header name.

    ``arrival`` orders records by file and line. A file may also include ``feed_seq`` (a feed-wide
    sequence number) and ``file_name`` (if it was repacked from other files). Unparseable records
    have a ``reason`` and keep their ``line_text``.
    """
    records_df = csv_lines.extract_named_fields(
        assemble_raw_records(scan_df, spec, materializer, refuse_loudly),
        [*PROVENANCE_COLUMNS, *spec.delivered_columns],
    )
    return records_df.withColumns(
        {
            "feed_seq": parse_integer("feed_seq"),
            "file_name": F.coalesce("file_name", "file.path"),
            "arrival": F.struct("file", "line_no"),
        }
    ).drop("file")


def reject_reason(spec: TableSpec, date_formats: Sequence[str] = ()) -> Column:
    """Return a record's rejection reason, or null. Only its week and row ID are validated."""
    date_error = F.when(is_blank("date"), "missing_date").otherwise("bad_date")
    reason = F.when(parse_date("date", date_formats).isNull(), date_error)
    if spec.row_id:
        id_error = F.when(is_blank(spec.row_id), "missing_id").otherwise("bad_id")
        reason = reason.when(parse_integer(spec.row_id).isNull(), id_error)
    return reason


def with_reject_reason(
    records_df: DataFrame, spec: TableSpec, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Add the ``reason`` column; a reason already set by the reader takes precedence."""
    existing_reason = [F.col("reason")] if "reason" in records_df.columns else []
    return records_df.withColumn(
        "reason", F.coalesce(*existing_reason, reject_reason(spec, date_formats))
    )


def split_rejects(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid (null ``reason``) and rejected DataFrames."""
    return records_df.filter(F.col("reason").isNull()), where_not_null(
        records_df, "reason"
    )


def parse_records(
    records_df: DataFrame, spec: TableSpec, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast the delivered columns to the table schema; other columns pass through."""
    delivered_fields = [
        field for field in spec.schema if field.name in spec.delivered_columns
    ]
    return records_df.withColumnsRenamed(dict(spec.aliases)).withColumns(
        {
            field.name: parse_field(field.name, field, date_formats)
            for field in delivered_fields
        }
    )


def _build_rejection_error(blocks_df: DataFrame, spec: TableSpec) -> RejectedFileError:
    details = "; ".join(
        f"{row.file.path}: {row.problem} "
        f"{row.unknown + [name for name in row.omitted if name in spec.required]}"
        for row in where_not_null(blocks_df, "problem")
        .filter("block_start = 0")
        .take(_MAX_REJECTIONS_SHOWN)
    )
    return RejectedFileError(f"Files do not fit the table {spec.name}: {details}")
