"""Test the business rules of the main reports on cases small enough to verify by hand."""

import pytest

from rooftally.operators import medians
from rooftally.plans.inventory import jobs as inventory
from rooftally.plans.inventory.sql import MARKET_INVENTORY
from rooftally.plans.properties import jobs as properties
from rooftally.plans.sales import jobs as sales
from rooftally.plans.sales.sql import SALES_ROLLUP
from rooftally.plans.withdrawals import jobs as withdrawals
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.tables import (
    day,
    read_exported_lines,
    make_listing,
    make_pending,
    make_zip_mapping,
    make_sale,
)

BEFORE, WEEK = "2025-03-07", "2025-03-14"


@pytest.fixture
def seven_homes(data) -> str:
    """Create homes: still listed, relisted, pending, delisted, sold directly, reclassified, null ID."""
    prior_listings = [
        make_listing(BEFORE, n, n if n < 7 else None) for n in range(1, 8)
    ]
    current_listings = [
        make_listing(WEEK, 1, 1),
        make_listing(WEEK, 20, 2),
        make_listing(WEEK, 8, None),
    ]
    return data(
        listings=[
            *prior_listings,
            *current_listings,
            make_listing(WEEK, 6, 6, type="land_lot"),
        ],
        pendings=[make_pending(WEEK, 3, 3)],
        solds=[make_sale("2025-03-10", 5, 100)],
    )


@pytest.fixture
def three_metros(data) -> str:
    """Create data with a named metro in two states, a ZIP in two metros, and an unmapped ZIP."""
    homes = [("VE", "1"), ("VE", "1"), ("KO", "1"), ("KO", "2"), ("BR", "9")]
    prior_listings = [
        make_listing(BEFORE, n, n, state=home[0], zip=home[1])
        for n, home in enumerate(homes)
    ]
    return data(
        listings=[*prior_listings, make_listing(WEEK, 1, 1), make_listing(WEEK, 2, 2)],
        zip_to_metro=[
            make_zip_mapping("1", "Tarn", "Big Tarn"),
            make_zip_mapping("2", "Mill A"),
            make_zip_mapping("2", "Mill B"),
        ],
    )


@pytest.mark.parametrize(
    "single_family, withdrawn", [(True, [4, 5, 6]), (False, [4, 5])]
)
def test_identifies_withdrawn_listings(spark, seven_homes, single_family, withdrawn):
    withdrawn_df = withdrawals.withdrawn_listings(
        spark, seven_homes, week=WEEK, single_family=single_family
    )
    expected = [(n, day(BEFORE), "UNKNOWN") for n in withdrawn]
    assert collect_sorted_rows(withdrawn_df, "listing_id", "date", "metro") == expected


def test_history_includes_null_property_ids_and_null_state(
    spark, seven_homes, tmp_path
):
    withdrawals.withdrawal_history(spark, seven_homes, output_dir=str(tmp_path))
    assert read_exported_lines(tmp_path / "withdrawal_history") == [
        "date,state,prior_week_listings,withdrawn_count,withdrawal_percentage",
        f"{WEEK},,7,3,42.86",
    ]


def test_history_is_empty_for_snapshots_two_weeks_apart(spark, data):
    data_dir = data(
        listings=[make_listing(BEFORE, 1, 1), make_listing("2025-03-21", 2, 2)]
    )
    assert collect_sorted_rows(withdrawals.withdrawal_history(spark, data_dir)) == []


def test_state_rates_for_each_market_selector(spark, three_metros, tmp_path):
    markets = ["", "ko", "^mill", "TOP50"]
    withdrawals.withdrawals_by_state(
        spark, three_metros, week=WEEK, markets=markets, output_dir=str(tmp_path)
    )
    reports = (tmp_path / "withdrawals_by_state").iterdir()
    assert {report.name: read_exported_lines(report)[1:] for report in reports} == {
        "market=": ["BR,1,1,100.0", "KO,2,1,50.0", "VE,2,1,50.0"],
        "market=ko": ["KO,2,1,50.0"],
        "market=%5Emill": ["BR,1,0,0.0", "KO,2,1,50.0", "VE,2,0,0.0"],
        "market=TOP50": ["VE,2,1,50.0"],
    }


def test_metro_rates_for_each_market_selector(spark, three_metros):
    markets = ["ko", "^mill"]
    report_df = withdrawals.withdrawals_by_metro(
        spark, three_metros, week=WEEK, markets=markets
    )
    assert collect_sorted_rows(
        report_df, "market", "metro", "prior_week_listings", "withdrawn_count"
    ) == [
        ("^mill", "Mill A", 1, 1),
        ("^mill", "Mill B", 1, 1),
        ("ko", "Mill A", 1, 1),
        ("ko", "Mill B", 1, 1),
        ("ko", "Tarn", 3, 0),
        ("ko", "UNKNOWN", 1, 0),
    ]


def test_withdrawal_report_exports_three_reports_for_top_markets(
    spark, three_metros, tmp_path
):
    withdrawals.withdrawal_report(
        spark, three_metros, week=WEEK, output_dir=str(tmp_path)
    )
    _, withdrawn_line = read_exported_lines(tmp_path / "withdrawn_listings")
    assert withdrawn_line.startswith(f"{BEFORE},0,0,") and withdrawn_line.endswith(
        ",Tarn,Big Tarn"
    )
    assert read_exported_lines(tmp_path / "withdrawals_by_state")[1:] == ["VE,2,1,50.0"]
    assert read_exported_lines(tmp_path / "withdrawals_by_metro")[1:] == [
        "Tarn,Big Tarn,3,1,33.33"
    ]


@pytest.fixture
def six_sales(data) -> str:
    mapped_sales = [
        make_sale(WEEK, 1, price, list_price_final=100, zip="1")
        for price in (100, 201, None)
    ]
    edge_cases = [
        make_sale(WEEK, 2, 7, zip="9"),
        make_sale(WEEK, 3, 7, zip="1", type=None),
        make_sale(None, 4, 7),
    ]
    return data(
        solds=[*mapped_sales, *edge_cases],
        zip_to_metro=[make_zip_mapping("00001", "Tarn", "Big Tarn")],
    )


def test_summary_bounds_only_the_ratio_and_keeps_unmapped_sales(
    spark, six_sales, tmp_path
):
    sales.solds_summary(spark, six_sales, output_dir=str(tmp_path))
    assert read_exported_lines(tmp_path / "solds_summary") == [
        "sold_month,market_name,type,median_sold_price,sold_count,average_sale_to_list_ratio",
        "2025-03,Big Tarn,single_family,150.5,3,1.0",
        "2025-03,UNKNOWN,single_family,7.0,1,",
    ]
    assert read_exported_lines(tmp_path / "sold_counts_by_month")[1:] == ["2025-03,5"]


def test_unbounded_summary_keeps_all_ratios_and_drops_unmapped_sales(spark, six_sales):
    assert collect_sorted_rows(sales.solds_summary_unbounded(spark, six_sales)) == [
        ("2025-03", "Big Tarn", "single_family", 3, 150.5, pytest.approx(1.505))
    ]


def test_monthly_sold_counts_for_top_markets(spark, six_sales):
    assert collect_sorted_rows(
        sales.sold_counts_by_month(spark, six_sales, top50=True)
    ) == [("2025-03", 4)]


def test_solds_by_metro_rejects_blank_search_text(spark, six_sales):
    with pytest.raises(ValueError):
        sales.solds_by_metro(spark, six_sales, text=" ")


def test_each_histogram_is_exported_with_its_own_header(spark, data, tmp_path):
    rows = [
        make_sale(None, 1, 1, listed_on=listed_on)
        for listed_on in (WEEK, BEFORE, WEEK, None)
    ]
    sales.solds_date_histograms(spark, data(solds=rows), output_dir=str(tmp_path))
    listed_on_lines = read_exported_lines(tmp_path / "listed_on_histogram")
    assert listed_on_lines == ["listed_on,count", f"{BEFORE},1", f"{WEEK},2"]
    assert read_exported_lines(tmp_path / "pending_on_histogram") == [
        "pending_on,count"
    ]


def test_common_properties_matches_null_keys_for_pendings_but_not_sales(spark, data):
    data_dir = data(
        listings=[make_listing(WEEK, 1, 1, zip="501.0"), make_listing(WEEK, 2, None)],
        pendings=[
            make_pending(WEEK, 10, 1, zip="00501"),
            make_pending(WEEK, 20, None),
            make_pending(WEEK, 30, 3),
        ],
        solds=[
            make_sale("2020-01-01", 1, 100),
            make_sale("2026-01-01", 1, 200),
            make_sale(WEEK, None, 300),
        ],
    )
    common_df = properties.common_properties(spark, data_dir, week=WEEK)
    assert collect_sorted_rows(common_df, "listing_id", "pending_id", "sold_price") == [
        (None, 30, None),
        (1, 10, 100),
        (1, 10, 200),
        (2, 20, None),
    ]


def test_empty_search_matches_all_non_null_addresses(spark, data):
    data_dir = data(
        listings=[make_listing(WEEK, 1, 1, street_address=""), make_listing(WEEK, 2, 2)]
    )
    matches_df = properties.address_search(spark, data_dir, text="")
    assert collect_sorted_rows(matches_df, "source", "listing_id") == [("listings", 1)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (sales.sales_rollup, SALES_ROLLUP),
        (inventory.weekly_market_inventory, MARKET_INVENTORY),
    ],
    ids=["sales_rollup", "weekly_market_inventory"],
)
def test_reports_stay_exact_with_large_groups(spark, sample_dir, monkeypatch, job, sql):
    monkeypatch.setattr(medians, "GATHER_LIMIT", 20)
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql)
