"""Parse CSV files into records with named fields, in parallel within each file.

Spark's CSV reader applies one header to all files, and reads each multiline file in a single
task. Feed files each have their own header, and one file may contain most of a week's data. Files
are therefore scanned as text in regular input splits (blocks). One join attaches line numbers and
file headers, and another merges the few records that span multiple lines.

DataFrames in this module have the columns ``file`` (any file identifier), ``line_no`` (1 is the
header) and ``line_text``. A field that starts with a quote may contain commas, line breaks and
doubled quotes, and must end at its closing quote. Other quotes and backslashes are literal text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.text import empty_to_null, string_array_literal, replace_values
from rooftally.operators.filters import pushdown_barrier
from rooftally.operators.joins import broadcast_if_small
from rooftally.schemas import TableSpec

BLOCK_KEYS = ["file", "block_start"]
LAYOUT_COLUMNS = ["problem", "width", "places"]

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'


def add_line_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each line's position (``place``) and quoting metadata to an unshuffled text scan.

    Treating the line as the start of a record, ``opens`` counts the separators before an unclosed
    quote, if any. Treating it as the continuation of a quoted field, ``stops`` is true if it ends
    the record, and ``adds`` counts its separators (null if it is not a valid continuation).
    """
    text = F.col("line_text")
    has_quote = text.contains('"')
    continuation = F.concat(F.lit('"'), text)
    is_unclosed = continuation.rlike(_UNCLOSED_QUOTE_PATTERN)
    stripped = strip_carriage_return(continuation)
    added_separators = (
        F.when(~has_quote, 0)
        .when(is_unclosed, _count_separators(F.concat(continuation, F.lit('"'))))
        .when(stripped.rlike(_COMPLETE_RECORD_PATTERN), _count_separators(stripped))
    )
    leading_separators = F.when(
        has_quote & text.rlike(_UNCLOSED_QUOTE_PATTERN),
        _count_separators(F.concat(text, F.lit('"'))),
    )
    position = F.monotonically_increasing_id()
    return scan_df.withColumns(
        {
            "place": position,
            "opens": leading_separators,
            "stops": has_quote & ~is_unclosed,
            "adds": added_separators,
        }
    )


def build_block_metadata(lines_df: DataFrame) -> DataFrame:
    """Compute each block's file ``header`` and cumulative offsets from ``add_line_metadata`` output.

    A line's number is its ``place`` plus the block's ``line_shift``.
    """
    file_window = Window.partitionBy("file").orderBy("block_start")
    stop_count = F.count_if("stops")
    separator_count = F.sum(F.coalesce("adds", F.lit(0)))
    header = F.first(F.min_by("line_text", "place")).over(file_window)
    return lines_df.groupBy(*BLOCK_KEYS).agg(
        strip_carriage_return(header).alias("header"),
        (F.sum(F.count("*")).over(file_window) - F.max("place")).alias("line_shift"),
        (F.sum(stop_count).over(file_window) - stop_count).alias("stops_before"),
        (F.sum(separator_count).over(file_window) - separator_count).alias(
            "separators_before"
        ),
        F.count("opens").alias("open_lines"),
    )


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return one row per record, with its first line number and its file's layout.

    ``lines_df`` must be joined to its block metadata and include the header's ``width``. Any number
    of lines are merged if together they are correctly quoted and have exactly that many fields.
    Otherwise the line with the unclosed quote is its own record, and later lines parse as usual.
    """
    records_df = lines_df.select("file", "line_no", "line_text", *LAYOUT_COLUMNS)
    span_lines_df = broadcast_if_small(
        _resolve_overlapping_spans(_find_candidate_spans(lines_df)).select(
            "file", "start", F.explode(F.sequence("start", "end")).alias("line_no")
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    merged_df = (
        records_df.join(span_lines_df, ["file", "line_no"])
        .groupBy("start", "file", *LAYOUT_COLUMNS)
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .withColumnRenamed("start", "line_no")
    )
    return records_df.join(span_lines_df, ["file", "line_no"], "left_anti").unionByName(
        merged_df
    )


def strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` (null if missing) and ``record_count``."""
    is_header = F.col("line_no") == 1
    text = F.col("line_text")
    return (
        lines_df.groupBy("file", F.when(is_header, text).alias("header"))
        .agg(F.count_if(~is_header & (text != "")).alias("records"))
        .groupBy("file")
        .agg(F.max("header").alias("header"), F.sum("records").alias("record_count"))
    )


def validate_headers(
    files_df: DataFrame, spec: TableSpec, optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Validate each ``header``, replacing it with ``unknown``, ``omitted`` and the file's layout.

    The layout consists of ``problem`` (the rejection reason, or null), ``width`` (the field count)
    and ``places`` (the field indexes of the optional and delivered columns). Names must match
    exactly after the table's aliases are applied.
    """
    is_parseable = (F.col("header") != "") & F.col("header").rlike(
        _COMPLETE_RECORD_PATTERN
    )
    header_names = F.transform(
        _parse_fields("header"), lambda name: replace_values(name, spec.aliases)
    )
    expected_names = string_array_literal([*optional_columns, *spec.delivered_columns])
    field_indexes = F.transform(
        expected_names, lambda name: F.array_position("names", name) - 1
    )
    header_metadata = {
        "unknown": F.array_sort(
            F.array_except(
                "names", string_array_literal([*spec.columns, *optional_columns])
            )
        ),
        "omitted": F.array_sort(
            F.array_except(string_array_literal(spec.delivered_columns), "names")
        ),
        "width": F.size("names"),
        "places": field_indexes.cast("array<int>"),
    }
    names_to_check = F.col("names")
    if spec.ignores_other_columns:
        names_to_check = F.filter(
            "names", lambda name: ~F.array_contains("unknown", name)
        )
    header_error = (
        F.when(empty_to_null("header").isNull(), "missing_header")
        .when(~is_parseable, "badly_quoted_header")
        .when(
            F.size(F.array_distinct(names_to_check)) < F.size(names_to_check),
            "repeated_column",
        )
        .when(F.arrays_overlap("unknown", names_to_check), "unknown_column")
        .when(
            F.arrays_overlap("omitted", string_array_literal(spec.required)),
            "missing_column",
        )
    )
    return (
        files_df.withColumn(
            "names",
            F.when(is_parseable, header_names).otherwise(string_array_literal([])),
        )
        .withColumns(header_metadata)
        .withColumn("problem", header_error)
        .drop("header")
    )


def extract_named_fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the named fields of each non-empty data record as unquoted, untrimmed strings.

    The records must include their file's layout. Empty, omitted and missing trailing fields are
    null. ``reason`` holds the file- or record-level error for an unparseable record, which has
    null fields but keeps its ``line_text``.
    """
    text = F.col("line_text")
    reason = F.coalesce(
        "problem",
        F.when(
            text.contains('"') & ~text.rlike(_COMPLETE_RECORD_PATTERN), "badly_quoted"
        ),
        F.when(F.size("fields") > F.col("width"), "too_many_fields"),
    )
    is_parseable = F.col("reason").isNull()
    field_exprs = [
        f"nullif(get(fields, places[{i}]), '') AS {name}"
        for i, name in enumerate(columns)
    ]
    return (
        records_df.filter((F.col("line_no") != 1) & (text != ""))
        .withColumn("fields", pushdown_barrier(_parse_fields("line_text")))
        .withColumn("reason", reason)
        .withColumn("fields", F.when(is_parseable, F.col("fields")))
        .withColumn("line_text", F.when(~is_parseable, text))
        .selectExpr("file", "line_no", *field_exprs, "reason", "line_text")
    )


def _find_candidate_spans(lines_df: DataFrame) -> DataFrame:
    """Find each candidate ``end`` line of a multiline record and its earliest start (``first``).

    A record extends from its start line to the next line flagged ``stops``. Running counts of stops
    and separators let a single equi-join find that line and check the record's field count.
    """
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("line_no")
    running_counts_df = lines_df.filter(
        "opens IS NOT NULL OR stops OR adds > 0"
    ).withColumns(
        {
            "stop": F.col("stops_before") + F.count_if("stops").over(block_window),
            "separators": F.col("separators_before")
            + F.sum(F.zeroifnull("adds")).over(block_window),
        }
    )
    starts_df = running_counts_df.filter(
        "opens IS NOT NULL AND line_no > 1"
    ).selectExpr(
        "file",
        "stop + 1 AS stop",
        "separators + width - 1 - opens AS separators",
        "line_no",
        "stops",
    )
    ends_df = running_counts_df.filter("stops AND adds IS NOT NULL").selectExpr(
        "file", "stop", "separators", "line_no AS end"
    )
    return (
        starts_df.join(ends_df, ["stop", "separators", "file"])
        .groupBy("stop", "file", "end")
        .agg(
            F.min("line_no").alias("first"),
            F.min(F.when(~F.col("stops"), F.col("line_no"))).alias("first_after_stop"),
        )
    )


def _resolve_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Assign a line that could both end one record and start the next to the earlier record.

    The later span falls back to another start line or is dropped, which frees its last line for
    the next span. Only overlapping spans share a per-file window partition.
    """
    is_shared_line = F.count("*").over(Window.partitionBy("line_no", "file")) > 1
    flagged_df = (
        spans_df.withColumn("line_no", F.explode(F.array("first", "end")))
        .withColumn("touches", is_shared_line)
        .groupBy(spans_df.columns)
        .agg(F.when(~F.bool_or("touches"), F.col("stop")).alias("loner"))
    )
    span_window = Window.partitionBy("loner", "file").orderBy("stop")
    overlaps_previous = F.lag("end").over(span_window).eqNullSafe(F.col("first"))
    confirmed_stop = F.when(
        ~F.col("contested") | F.isnotnull("first_after_stop"), F.col("stop")
    )
    needs_fallback = F.col("contested") & F.lag("taken").over(span_window)
    return (
        flagged_df.withColumn("contested", overlaps_previous)
        .withColumn(
            "taken", (F.col("stop") - F.max(confirmed_stop).over(span_window)) % 2 == 0
        )
        .withColumn(
            "start",
            F.when(needs_fallback, F.col("first_after_stop")).otherwise(F.col("first")),
        )
        .filter("taken")
    )


def _split_raw_fields(record: Column | str) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _count_separators(record: Column) -> Column:
    return F.size(_split_raw_fields(record)) - 1


def _parse_fields(column: str) -> Column:
    """Split a correctly quoted record into an array of unquoted fields."""
    unquoted_fields = F.transform(_split_raw_fields(column), _unquote)
    return F.when(F.col(column).contains('"'), unquoted_fields).otherwise(
        F.split(column, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
