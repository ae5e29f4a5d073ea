"""Tests for CSV ingestion and report exports, using synthetic and deliberately malformed files."""

import csv
import gzip
import random

import pytest

from rooftally.plans.feeds import jobs as feed_jobs
from rooftally.plans.quality import jobs as quality_jobs
from rooftally.schemas import LISTINGS, PENDINGS, SOLDS, STORED_TABLES
from rooftally.sources.exports import write_csv, write_csv_file
from rooftally.sources.feeds import RejectedFileError, read_feed
from rooftally.sources.literals import create_literal_df
from tests.comparison import collect_sorted_rows
from tests.tables import read_exported_lines, make_listing, make_sale, write_file


def collect_in_arrival_order(df, *columns):
    return [tuple(row) for row in df.orderBy("arrival").select(*columns).collect()]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_feed_preserves_records_and_order_across_splits(
    spark, settings, tmp_path, quoting
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(1)

    def random_text() -> str | None:
        tokens = ["a", "é", " ", ",", '"', "\\", "\n", "\n", "\r\n", "\r"]
        return "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None

    columns = ["city", "pending_id", "date", "agent_office"]
    records = [
        (random_text(), str(pending_id), random_text(), random_text())
        for pending_id in range(400)
    ]
    records[200] = ("line\n" * 300, "200", None, None)
    with open(tmp_path / "pendings.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=quoting).writerows([columns, *records])

    assert spark.read.text(file.name).rdd.getNumPartitions() > 20
    assert (
        collect_in_arrival_order(read_feed(spark, file.name, PENDINGS), *columns)
        == records
    )


def test_malformed_record_does_not_affect_other_records(spark, tmp_path):
    lines = [
        '1,d,6" pipe',
        '2,d,"never closed',
        '3,d,"two',
        'lines"',
        "",
        "4,d,a,b",
        "5",
        '6,"d"x',
    ]
    path = write_file(tmp_path / "listings.csv", "listing_id,date,city", *lines)
    records_df = read_feed(spark, path, LISTINGS)
    assert collect_in_arrival_order(
        records_df, "line_no", "listing_id", "city", "reason", "line_text"
    ) == [
        (2, "1", '6" pipe', None, None),
        (3, None, None, "badly_quoted", lines[1]),
        (4, "3", "two\nlines", None, None),
        (7, None, None, "too_many_fields", "4,d,a,b"),
        (8, "5", None, None, None),
        (9, None, None, "badly_quoted", lines[-1]),
    ]


def read_line_by_line(lines: list[str], width: int) -> list[tuple]:
    """Return each record's starting line number and fields, as parsed by ``csv.reader``.

    All fields of a malformed line are None.
    """
    records, start = [], 0
    while start < len(lines):
        reader = csv.reader((f"{line}\n" for line in lines[start:]), strict=True)
        try:
            fields, lines_consumed = next(reader), reader.line_num
        except csv.Error:
            fields, lines_consumed = [], 1
        if len(fields) > width or (lines_consumed > 1 and len(fields) < width):
            fields, lines_consumed = [], 1
        if lines[start]:
            fields += [""] * (width - len(fields))
            records.append((start + 2, *[field or None for field in fields]))
        start += lines_consumed
    return records


def test_record_boundaries_match_sequential_reader_with_random_quotes(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('a,"', [1, 2, 2], k=rng.randint(0, 5))) for _ in range(6000)
    ]
    lines += ['",a', '"'] * 20 + ['a,"'] * 5 + ['"', '",'] * 20
    records_df = read_feed(
        spark, write_file(tmp_path / "solds.csv", "date,city", *lines), SOLDS
    )
    assert collect_in_arrival_order(
        records_df, "line_no", "date", "city"
    ) == read_line_by_line(lines, 2)


def test_quoted_field_can_span_many_record_like_lines(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "300k"})
    city = "first\n" + "7,2026-02-27,Tarn\n" * 200_000 + "last"
    path = write_file(
        tmp_path / "a.csv", "listing_id,date,city", f'1,d,"{city}"', "2,d,x"
    )
    records_df = read_feed(spark, path, LISTINGS)
    assert collect_in_arrival_order(records_df, "line_no", "city") == [
        (2, city),
        (200_004, "x"),
    ]


def test_salvage_reports_truncated_line_and_recovers_later_records(spark, tmp_path):
    lines = ['1,"cut', "2,d,Tarn,VE", '3,d,pipe 12",VE', '4,d,"a', 'b",']
    path = write_file(tmp_path / "pendings.csv", "pending_id,date,city,state", *lines)
    records_df = feed_jobs.salvage_damaged_csv(
        spark, f"{tmp_path}/out", table="pendings", files=path
    )
    assert collect_sorted_rows(records_df, "line_no", "damaged", "city") == [
        (2, True, None),
        (3, False, "Tarn"),
        (4, False, 'pipe 12"'),
        (5, False, "a\nb"),
    ]
    [malformed_row] = csv.reader(
        read_exported_lines(tmp_path / "out" / "damaged_lines")[1:]
    )
    assert malformed_row == [f"file:{path}", "2", '1,"cut', "badly_quoted"]
    assert read_exported_lines(tmp_path / "out" / "records_per_file")[1:] == [
        f"file:{path},4,3,1"
    ]


def test_read_feed_maps_columns_per_file_header_and_preserves_file_order(
    spark, tmp_path
):
    first_path = write_file(
        tmp_path / "z [1] 100%.csv", "listed_price,date,pending_price", "1,a,2"
    )
    write_file(tmp_path / "more" / "b.csv", "date,list_price_final", "c,4")
    (tmp_path / "more" / "a.csv.gz").write_bytes(
        gzip.compress(b"list_price_initial,date\n3,b")
    )
    records_df = read_feed(spark, [first_path, tmp_path / "more"], SOLDS)
    assert collect_in_arrival_order(
        records_df, "date", "list_price_initial", "list_price_final"
    ) == [
        ("a", "1", "2"),
        ("b", "3", None),
        ("c", None, "4"),
    ]


@pytest.mark.parametrize(
    "header, problem",
    [
        ("date,hoa_fee", "unknown_column.*hoa_fee"),
        ("sold_price", "missing_column.*date"),
        ("date,listed_price,list_price_initial", "repeated_column"),
    ],
)
def test_read_feed_rejects_invalid_header(spark, tmp_path, header, problem):
    with pytest.raises(RejectedFileError, match=problem):
        read_feed(spark, write_file(tmp_path / "solds.csv", header), SOLDS)


def test_export_format(spark, tmp_path):
    rows = [
        (-9000000000000000001, 1.25e7, "2026-03-06", ' a,"b" \\'),
        (None, None, None, ""),
    ]
    write_csv(
        create_literal_df(spark, rows, "id long, n double, day date, note string"),
        f"{tmp_path}/out",
    )
    assert read_exported_lines(tmp_path / "out") == [
        "id,n,day,note",
        '-9000000000000000001,12500000.0,2026-03-06," a,""b"" \\"',
        ",,,",
    ]


def test_export_round_trips_arbitrary_text(spark, data):
    rng = random.Random(1)
    tokens = [*'a ,"\\\n\r\0\t#\x85', chr(0xFEFF), chr(0x2028), "null"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(2000)]
    texts.append("long " * 200_000)
    solds = [
        make_sale(None, n, 1, city=text, agent_office=text)
        for n, text in enumerate(texts)
    ]
    exported_df = quality_jobs.export_table(spark, data(solds=solds))
    expected = [(n, text, text) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(exported_df, "property_id", "city", "agent_office")
        == expected
    )


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    write_file(tmp_path / "keep.txt", "precious")
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="directory"):
        write_csv_file(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_empty_duplicate_report_for_stored_table_has_header(spark, data, tmp_path):
    data_dir = data(
        listings=[make_listing("2026-02-27", 1, 1), make_listing("2026-02-27", 2, 1)]
    )
    feed_jobs.listing_duplicates(
        spark, data_dir, table="listings", output_dir=str(tmp_path)
    )
    header = ",".join([*LISTINGS.columns, "dupe"])
    assert read_exported_lines(tmp_path / "listing_duplicates") == [header]


def test_sample_export_writes_one_file_per_table_with_its_schema(
    spark, sample_dir, tmp_path
):
    tables = list(STORED_TABLES)
    quality_jobs.sample_export(
        spark, sample_dir, tables=tables, count=2, output_dir=str(tmp_path)
    )
    for spec in STORED_TABLES.values():
        header, *records = csv.reader(
            read_exported_lines(tmp_path / f"{spec.name}_sample")
        )
        assert (header, len(records)) == (spec.columns, 2)
        assert len(list(tmp_path.glob(f"{spec.name}_sample/part-*"))) == 1


def test_rejected_files_and_skipped_records_are_reported(spark, data, tmp_path):
    files = {"a.csv": ["pending_id,date", "1,x", "1,x,y"], "b.csv": ["date", "x"]}
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    data_dir = data(pendings_csv_lines=lines)
    parsed_df = feed_jobs.read_weekly_csv(spark, data_dir, output_dir=str(tmp_path))
    assert collect_sorted_rows(
        parsed_df, "file_name", "line_no", "pending_id", "date"
    ) == [("a.csv", 2, "1", "x")]
    assert read_exported_lines(tmp_path / "refused_files")[1:] == [
        "b.csv,1,missing_column"
    ]
    assert sorted(read_exported_lines(tmp_path / "skipped_records")[1:]) == [
        'a.csv,3,too_many_fields,"1,x,y"',
        "b.csv,2,missing_column,x",
    ]


def test_received_delivery_can_be_validated_before_loading(spark, store, tmp_path):
    store_dir = store()
    lines = [
        "date,city,list_price_final",
        '2026-03-06,"Two',
        'Lines",7',
        "03/06/2026,,$8",
    ]
    accepted_path = write_file(tmp_path / "week" / "a.csv", *lines)
    rejected_path = write_file(
        tmp_path / "week" / "b.csv", "date,hoa_fee", "2026-03-06,1"
    )
    headers_df = feed_jobs.receive_delivery(
        spark, store_dir, table="solds", path=f"{tmp_path}/week"
    )
    assert collect_sorted_rows(headers_df, "file_name", "record_count", "accepted") == [
        (f"file:{accepted_path}", 2, True),
        (f"file:{rejected_path}", 1, False),
    ]
    rejects_df = feed_jobs.ingest_rejects(spark, store_dir)
    assert collect_sorted_rows(rejects_df, "table_name", "feed_seq", "reason") == [
        ("solds", 2, "bad_date")
    ]
    audit_df = feed_jobs.feed_number_audit(spark, store_dir).filter(
        "readable_count > 0"
    )
    assert collect_sorted_rows(audit_df) == [
        ("solds", "pending_price", 0, 1, 1, 7.0, 7.0)
    ]
