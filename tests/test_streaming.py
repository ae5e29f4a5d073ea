"""Test streaming jobs with incremental file deliveries and failures injected during writes."""

import itertools
import re
from pathlib import Path

import pytest

from rooftally.sources.store import read_table
from rooftally.streaming import jobs
from rooftally.streaming.runner import Pace
from tests.comparison import collect_sorted_rows
from tests.faults import crash_when_writing
from tests.tables import (
    list_data_files,
    day,
    make_listing,
    make_pending,
    make_zip_mapping,
    make_sale,
    write_file,
)

WEEK_1, WEEK_2 = "2026-01-23", "2026-01-30"


@pytest.fixture
def inbox(tmp_path) -> Path:
    for table in ("listings", "pendings", "solds"):
        (tmp_path / "inbox" / table).mkdir(parents=True)
    return tmp_path / "inbox"


@pytest.fixture
def deliver(data, inbox):
    """Return a function that adds test rows to the inbox, creating each Parquet file atomically."""
    file_counter = itertools.count()

    def write_to_inbox(**tables) -> None:
        source_dir = Path(data(**tables))
        for name in tables:
            (inbox / name / f"{next(file_counter)}.parquet").hardlink_to(
                source_dir / f"{name}.parquet"
            )

    return write_to_inbox


@pytest.fixture
def run(spark, store, inbox):
    """Return a function that streams all available inbox files and reads a table from the store."""
    store_dir = store(zip_to_metro=[make_zip_mapping("00501", "Tarn")])

    def run_and_collect(
        job, result_table: str, *columns: str, **options
    ) -> list[tuple]:
        job(spark, store_dir, inbox=str(inbox), **options).awaitTermination()
        return collect_sorted_rows(read_table(spark, store_dir, result_table), *columns)

    return run_and_collect


def test_upsert_keeps_highest_sequence_number_regardless_of_arrival_order(run, inbox):
    header = "feed_seq,date,listing_id,price"
    write_file(
        inbox / "listings" / "a.csv", header, f"9,{WEEK_1},1,900", f"1,{WEEK_1},2,100"
    )
    run(jobs.stream_load, "listings", table="listings")
    write_file(
        inbox / "listings" / "b.csv", header, f"5,{WEEK_1},1,500", f"6,{WEEK_1},2,600"
    )
    prices = run(jobs.stream_load, "listings", "listing_id", "price", table="listings")
    assert prices == [(1, 900), (2, 600)]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_replayed_batch_appends_sales_and_rejects_exactly_once(run, inbox, moment):
    write_file(
        inbox / "solds" / "a.csv",
        "date,sold_price",
        f"{WEEK_1},5",
        f"{WEEK_1},5",
        "x,6",
    )
    write_file(inbox / "solds" / "b.csv", "date,hoa_fee", f"{WEEK_1},7")
    with crash_when_writing("solds", moment):
        run(jobs.stream_load, "solds", table="solds")
    assert run(jobs.stream_load, "solds", "sold_price", table="solds") == [(5,), (5,)]
    [load_partition] = {
        file.parent.name for file in list_data_files(inbox.parent, "store/solds")
    }
    assert re.fullmatch("load_id=[0-9a-f-]{36}-0", load_partition)
    reasons = run(jobs.stream_load, "solds_rejects", "reason", table="solds")
    assert reasons == [("bad_date",), ("unknown_column",)]


def test_snapshot_monitor_accumulates_per_file_counts_across_batches(run, inbox):
    header = "file_name,date,type,parcel_number,listing_id"
    write_file(
        inbox / "listings" / "1.csv",
        header,
        f"a,{WEEK_1} 09:30,single_family,P",
        "a,?,,P",
    )
    write_file(inbox / "listings" / "2.csv", header, f"a,{WEEK_1},land_lot, ")
    single_file_trigger = Pace(files_per_batch=1)
    with crash_when_writing("snapshot_monitor", "after"):
        run(jobs.stream_snapshot_monitor, "snapshot_monitor", pace=single_file_trigger)
    assert run(
        jobs.stream_snapshot_monitor, "snapshot_monitor", pace=single_file_trigger
    ) == [
        ("a", None, 1, 0, 0),
        ("a", day(WEEK_1), 2, 1, 1),
    ]


def test_late_arriving_rows_retract_withdrawals(run, deliver):
    def run_withdrawals() -> list[tuple]:
        return run(jobs.stream_withdrawals, "withdrawals", "date", "listing_id")

    deliver(listings=[make_listing(WEEK_1, n, n) for n in (1, 2, 3)])
    assert run_withdrawals() == []
    deliver(listings=[make_listing(WEEK_2, 9, 9, type="land_lot")])
    assert run_withdrawals() == [(day(WEEK_2), n) for n in (1, 2, 3)]
    late_listings = [make_listing(WEEK_2, 1, 1), make_listing(WEEK_1, 4, 4)]
    deliver(listings=late_listings, pendings=[make_pending(WEEK_2, 2, 2)])
    with crash_when_writing("withdrawals"):
        run_withdrawals()
    assert run_withdrawals() == [(day(WEEK_2), 3), (day(WEEK_2), 4)]


def test_contracts_and_closings_match_in_either_order(run, deliver):
    closing_date = "2026-02-27"
    out_of_range_date = "2026-02-28"
    deliver(
        pendings=[make_pending(WEEK_2, 10, 1, price=5)],
        solds=[make_sale(closing_date, 2, 200)],
    )
    assert run(jobs.stream_contract_closings, "contract_closings") == []
    deliver(
        pendings=[
            make_pending(WEEK_2, 20, 2, price=7),
            make_pending("2026-02-06", 20, 2),
        ],
        solds=[
            make_sale(closing_date, 1, 100, date="2026-09-04"),
            make_sale(out_of_range_date, 1, 1),
            make_sale(closing_date, 2, 150),
        ],
    )
    assert run(jobs.stream_contract_closings, "contract_closings") == [
        (10, 1, day(closing_date), day(WEEK_2), 5, day("2026-09-04"), 100, "2026-02"),
        (
            20,
            2,
            day(closing_date),
            day("2026-02-06"),
            None,
            day(closing_date),
            200,
            "2026-02",
        ),
    ]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_sales_are_deduplicated_across_restarts(run, deliver, moment):
    def run_monthly_sales() -> list[tuple]:
        average_columns = ["average_sold_price", "average_sale_to_list_ratio"]
        columns = ["sold_month", "metro", "sold_count", *average_columns]
        return run(jobs.stream_monthly_sales, "monthly_sales", *columns)

    sale = make_sale(WEEK_1, 1, 100, zip="501", list_price_final=100)
    deliver(solds=[sale])
    assert run_monthly_sales() == [("2026-01", "Tarn", 1, 100.0, 1.0)]
    deliver(solds=[sale | {"zip": "00501.0"}, sale | {"sold_price": 300}])
    with crash_when_writing("monthly_sales", moment):
        run_monthly_sales()
    assert run_monthly_sales() == [("2026-01", "Tarn", 2, 200.0, 1.0)]


def test_stale_event_does_not_overwrite_latest_status(spark, store, inbox, deliver):
    store_dir = store()
    query = jobs.stream_property_status(
        spark, store_dir, inbox=str(inbox), pace=Pace("1 second")
    )
    try:
        deliver(solds=[make_sale(None, 1, None, date=WEEK_2)])
        query.processAllAvailable()
        late_listings = [
            make_listing(week, 1, 1, price=10) for week in (WEEK_1, WEEK_2)
        ]
        deliver(listings=[*late_listings, make_listing(WEEK_1, 2, None)])
        query.processAllAvailable()
    finally:
        query.stop()
    status = collect_sorted_rows(jobs.property_status(spark, store_dir))
    assert status == [(1, "sold", day(WEEK_2), None, day(WEEK_1), 3)]


@pytest.mark.parametrize("moment", ["midway", "after"])
def test_each_property_has_one_stored_status_after_crash_recovery(
    run, deliver, tmp_path, moment
):
    def run_property_status() -> list[tuple]:
        columns = ["property_id", "status", "sighting_count"]
        return run(jobs.stream_property_status, "property_status", *columns, buckets=3)

    deliver(listings=[make_listing(WEEK_1, n, n) for n in range(20)])
    assert run_property_status() == [(n, "listed", 1) for n in range(20)]
    initial_files = list_data_files(tmp_path, "store/property_status")
    deliver(pendings=[make_pending(WEEK_2, 1, 0)])
    with crash_when_writing("property_status", moment):
        run_property_status()
    assert run_property_status() == [
        (0, "pending", 2),
        *[(n, "listed", 1) for n in range(1, 20)],
    ]
    assert (
        len(
            {
                file.parent
                for file in initial_files
                - list_data_files(tmp_path, "store/property_status")
            }
        )
        == 1
    )
