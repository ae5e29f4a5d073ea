import pytest

from rooftally.plans.markets import jobs
from rooftally.sources.feeds import RejectedFileError
from rooftally.sources.literals import create_literal_df
from rooftally.sources.store import read_table
from rooftally.sources.tables import Table
from tests.comparison import collect_sorted_rows
from tests.faults import crash_when_writing
from tests.tables import (
    make_listing,
    make_pending,
    make_zip_mapping,
    make_sale,
    write_file,
)

RULES_HEADER = "MSA name,display name"


def test_import_zip_map_overwrites_existing_map_and_keeps_duplicates(
    spark, store, tmp_path
):
    store_dir = store(zip_to_metro=[make_zip_mapping("99999", "Old", "Old Name")])
    lines = ['" Tarn, VE ",501.0', '"Tarn, VE",00501', "Mill,n/a", ",1", "Lost, "]
    map_file = write_file(tmp_path / "map.csv", "market_area,zipcode", *lines)
    assert collect_sorted_rows(
        jobs.import_zip_map(spark, store_dir, map_file=map_file)
    ) == [
        ("Mill", "n/a", None),
        *[("Tarn, VE", "00501", None)] * 2,
    ]


def test_import_zip_map_rejects_file_with_malformed_line(spark, store, tmp_path):
    map_file = write_file(
        tmp_path / "map.csv", "metro,zipcode", "Mill,1", "Tarn, VE,501"
    )
    with pytest.raises(RejectedFileError, match="line 3: too_many_fields"):
        jobs.import_zip_map(spark, store(), map_file=map_file)


def test_last_matching_rule_sets_or_clears_display_name(spark, store, tmp_path):
    metros = ["New Velmouth", "Velmouth", "St. Ombry", "Tarn\\Harbor", "Untouched"]
    store_dir = store(
        zip_to_metro=[make_zip_mapping("1", metro, "Before") for metro in metros]
    )
    rules = [
        "velmouth,Greater",
        "NEW VELMOUTH,New",
        "st_ o%y,Saint",
        "Ombry, ",
        "n\\h,Tarn",
        " ,X",
    ]
    rules_file = write_file(tmp_path / "rules.csv", RULES_HEADER, *rules)
    for _ in range(2):
        updated_df = jobs.update_metro_display(spark, store_dir, rules_file=rules_file)
        assert dict(collect_sorted_rows(updated_df, "metro", "display_name")) == dict(
            zip(metros, ["New", "Greater", None, "Tarn", "Before"])
        )
    matches_df = jobs.display_rule_matches(spark, store_dir, rules_file=rules_file)
    assert collect_sorted_rows(matches_df, "rule_no", "rows_updated") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_update_metro_display_adds_missing_display_name_column(spark, tmp_path):
    zip_map_df = create_literal_df(
        spark, [("Tarn", "501")], "metro string, zipcode string"
    )
    Table.create(spark, str(tmp_path), "zip_to_metro", zip_map_df.schema).overwrite(
        zip_map_df
    )
    rules_file = write_file(tmp_path / "rules.csv", RULES_HEADER, "tarn,Greater Tarn")
    jobs.update_metro_display(spark, str(tmp_path), rules_file=rules_file)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/zip_to_metro")) == [
        ("Tarn", "501", "Greater Tarn")
    ]


def test_refresh_updates_map_and_display_names_atomically(spark, store, tmp_path):
    sales = [make_sale(None, 1, 1, zip=code) for code in ("1", "1", "2")]
    store_dir = store(
        solds=sales, zip_to_metro=[make_zip_mapping("1", "Tarn", "Old Tarn")]
    )
    files = {
        "map_file": write_file(tmp_path / "map.csv", "zipcode,metro", "2,Tarn"),
        "rules_file": write_file(tmp_path / "rules.csv", RULES_HEADER, "tarn,New Tarn"),
    }
    with crash_when_writing("zip_to_metro", "staging"):
        jobs.market_map_refresh(spark, store_dir, **files)
    assert collect_sorted_rows(read_table(spark, store_dir, "zip_to_metro")) == [
        ("Tarn", "1", "Old Tarn")
    ]
    empty_rules_file = write_file(tmp_path / "none.csv", RULES_HEADER)
    with crash_when_writing("zip_to_metro", "midway"):
        jobs.update_metro_display(spark, store_dir, rules_file=empty_rules_file)

    changes_df = jobs.market_map_refresh(spark, store_dir, **files)
    assert collect_sorted_rows(changes_df) == [
        ("New Tarn", 0, 1),
        ("Old Tarn", 2, 0),
        ("UNKNOWN", 1, 2),
    ]
    assert collect_sorted_rows(read_table(spark, store_dir, "zip_to_metro")) == [
        ("Tarn", "00002", "New Tarn")
    ]


def test_weekly_report_writes_single_file_and_overwrites_on_rerun(
    spark, data, tmp_path
):
    week_1, week_2 = "2026-02-20", "2026-02-27"
    listing_keys = [(week_1, 1), (week_1, 2), (week_1, 3), (week_2, 1)]
    types = {2: "single_family", 3: "land_lot"}
    data_dir = data(
        listings=[make_listing(week, n, n, zip="1") for week, n in listing_keys],
        pendings=[
            make_pending(week_2, n, n, zip="1.0", type=property_type)
            for n, property_type in types.items()
        ],
        solds=[
            make_sale(sold_date, 9, 1, zip="1")
            for sold_date in (week_1, "2026-02-21", week_2, "2026-02-28")
        ],
        zip_to_metro=[
            make_zip_mapping("1", "Tarn"),
            make_zip_mapping("2", "Mill", "Quiet"),
            make_zip_mapping("1", "Unnamed", " "),
        ],
    )
    rules_file = write_file(
        tmp_path / "rules.csv", "rank,MSA name,,display name,", "1,tarn,a,Busy,b"
    )
    report_path = tmp_path / "out" / "markets.csv"
    for single_family, week_2_counts in [(True, "1,1,2,1"), (False, "1,2,2,0")]:
        jobs.weekly_market_report(
            spark,
            data_dir,
            rules_file=rules_file,
            single_family=single_family,
            report_file=str(report_path),
        )
        assert report_path.read_text().splitlines() == [
            "date,market_name,listing_count,pending_count,sold_count,withdrawn_count",
            f"{week_1},Busy,3,,1,",
            f"{week_1},Quiet,0,,0,",
            f"{week_2},Busy,{week_2_counts}",
            f"{week_2},Quiet,0,0,0,0",
        ]
