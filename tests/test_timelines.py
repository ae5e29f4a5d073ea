"""Test reports that track properties over time on cases small enough to verify by hand."""

import datetime as dt

from rooftally.plans.inventory import jobs as inventory
from rooftally.plans.models import jobs as models
from rooftally.plans.properties import jobs as properties
from rooftally.plans.quality import jobs as quality
from rooftally.plans.repairs import jobs as repairs
from rooftally.plans.sales import jobs as sales
from rooftally.plans.withdrawals import jobs as withdrawals
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.tables import make_listing, make_pending, make_zip_mapping, make_sale


def get_week_date(week_offset: int, day_offset: int = 0) -> dt.date:
    return dt.date(2026, 1, 2) + dt.timedelta(weeks=week_offset, days=day_offset)


def test_listing_spell_spans_missing_snapshot_and_new_id_but_ends_on_delisting(
    spark, data
):
    property_listings = [
        make_listing(get_week_date(0), 1, 1),
        make_listing(get_week_date(2), 2, 1),
        make_listing(get_week_date(4), 2, 1),
    ]
    data_dir = data(
        listings=[*property_listings, make_listing(get_week_date(3), 9, None)]
    )
    assert collect_sorted_rows(inventory.listing_spells(spark, data_dir)) == [
        (1, 1, get_week_date(0), get_week_date(2), 2, 2, False),
        (1, 2, get_week_date(4), get_week_date(4), 1, 1, True),
    ]


def test_withdrawal_outcome_uses_earliest_event_and_prefers_sale_on_tie(spark, data):
    initial_listings = [make_listing(get_week_date(0), n, n) for n in range(1, 6)]
    data_dir = data(
        listings=[
            *initial_listings,
            make_listing(get_week_date(1), 9, None),
            *[make_listing(get_week_date(3), n, n) for n in (2, 3)],
        ],
        pendings=[make_pending(get_week_date(3), n, n) for n in (2, 5)],
        solds=[
            make_sale(get_week_date(0), 1, 1),
            make_sale(get_week_date(0, -1), 4, 1),
            make_sale(get_week_date(3), 5, 1),
        ],
    )
    assert collect_sorted_rows(withdrawals.withdrawal_outcomes(spark, data_dir)) == [
        (get_week_date(1), 1, "sold", get_week_date(0), -7),
        (get_week_date(1), 2, "pending", get_week_date(3), 14),
        (get_week_date(1), 3, "relisted", get_week_date(3), 14),
        (get_week_date(1), 4, "off_market", None, None),
        (get_week_date(1), 5, "sold", get_week_date(3), 14),
    ]


def test_pending_fallthrough_classifies_contract_outcomes(spark, data):
    ended_contracts = [make_pending(get_week_date(1), n, n) for n in (1, 2, 3)]
    data_dir = data(
        pendings=[
            make_pending(get_week_date(0), 1, None),
            *ended_contracts,
            make_pending(get_week_date(2), 4, 4),
        ],
        listings=[
            make_listing(get_week_date(2), 1, 1),
            make_listing(get_week_date(2), 2, 2),
            make_listing(get_week_date(1), 3, 3),
        ],
        solds=[
            make_sale(get_week_date(2), 1, 1),
            make_sale(get_week_date(2, 1), 2, 1),
            make_sale(get_week_date(2), 4, 1),
        ],
    )
    assert collect_sorted_rows(properties.pending_fallthrough(spark, data_dir)) == [
        (1, 1, get_week_date(0), get_week_date(1), "closed", get_week_date(2)),
        (2, 2, get_week_date(1), get_week_date(1), "fell_through", get_week_date(2)),
        (3, 3, get_week_date(1), get_week_date(1), "unknown", None),
        (4, 4, get_week_date(2), get_week_date(2), "open", None),
    ]


def test_censored_homes_leave_risk_set_without_lowering_survival_estimate(spark, data):
    new_listings = [make_listing(get_week_date(1), n, n) for n in (1, 2, 3, 4)]
    data_dir = data(
        listings=[
            make_listing(get_week_date(0), 9, 9),
            *new_listings,
            make_listing(get_week_date(2), 2, 2),
            make_listing(get_week_date(4), 4, 4),
        ],
        pendings=[
            make_pending(get_week_date(2), 1, 1),
            make_pending(get_week_date(3), 3, 3),
            make_pending(get_week_date(1), 9, 9),
        ],
    )
    assert_same_rows(
        collect_sorted_rows(
            properties.time_to_contract_curve(spark, data_dir).drop("type")
        ),
        [(7, 4, 1, 1, 0.75), (14, 2, 1, 0, 0.375), (21, 1, 0, 1, 0.375)],
    )


def test_nowcast_adjusts_recent_sales_for_reporting_lag(spark, data):
    mature_sales = [
        make_sale(get_week_date(-40), n, 1, date=get_week_date(lag - 40))
        for n, lag in enumerate([1, 2, 2, 9])
    ]
    recent_sales = [make_sale(get_week_date(1), 10, 1, date=get_week_date(2))] * 2 + [
        make_sale(get_week_date(-1), 11, 1, date=get_week_date(0))
    ]
    other_weekday_sale = make_sale(get_week_date(1, 1), 12, 1, date=get_week_date(2))
    nowcast_df = models.sales_nowcast(
        spark, data(solds=[*mature_sales, *recent_sales, other_weekday_sale])
    )
    assert_same_rows(
        collect_sorted_rows(nowcast_df), [("2025-12", 1, 4 / 3), ("2026-01", 2, 5.0)]
    )


def test_placeholder_prices_are_excluded_from_ranges_and_medians(spark, data):
    prices = [1, 9_999_999_999, 0, None, 100_000, 300_000]
    common_fields = {"zip": "1", "days_on_market": 20}
    data_dir = data(
        listings=[
            make_listing(get_week_date(0), n, 7, price=p, zip="1")
            for n, p in enumerate(prices * 2)
        ],
        pendings=[
            make_pending(
                get_week_date(0),
                n,
                n,
                price=price,
                days_in_contract=3 * n,
                **common_fields,
            )
            for n, price in enumerate([1, 1, *prices[2:]])
        ],
        zip_to_metro=[make_zip_mapping("1", "Tarn")],
    )
    simultaneous_df = quality.simultaneous_listings(spark, data_dir)
    assert collect_sorted_rows(simultaneous_df) == [
        (get_week_date(0), 7, 12, 100_000, 300_000)
    ]
    contracts_df = inventory.weekly_market_contracts(spark, data_dir)
    assert collect_sorted_rows(contracts_df) == [
        (get_week_date(0), "Tarn", 6, 3, 200_000.0, 20.0, 0.5)
    ]


def test_valuation_errors_are_relative_to_the_closing_price(spark, data):
    pairs = [(100, 105.0), (100, 50.0), (200, 240.0), (0, 10.0), (100, None)]
    solds = [
        make_sale(get_week_date(0), 1, price, estimated_value=value, state="VE")
        for price, value in pairs
    ]
    accuracy_df = sales.valuation_accuracy(spark, data(solds=solds))
    assert_same_rows(
        collect_sorted_rows(accuracy_df), [("2026-01", "VE", 3, 1 / 3, 0.05, 0.2)]
    )


def test_gaps_of_one_or_two_weeks_are_forward_filled_idempotently(spark, store):
    snapshot_dates = [
        get_week_date(0),
        get_week_date(2),
        get_week_date(5),
        get_week_date(9),
        get_week_date(11, 1),
    ]
    rows = [
        make_listing(date, 1, 1, price=n, load_date=date)
        for n, date in enumerate(snapshot_dates)
    ]
    store_dir = store(listings=rows)
    for _ in range(2):
        repaired_df = repairs.restore_missing_snapshots(
            spark, store_dir, output_dir=store_dir
        )
        assert collect_sorted_rows(
            repaired_df.filter("load_date IS NULL"), "date", "price", "restored_from"
        ) == [
            (get_week_date(1), 0, get_week_date(0)),
            (get_week_date(3), 1, get_week_date(2)),
            (get_week_date(4), 1, get_week_date(2)),
        ]
        assert repaired_df.count() == len(snapshot_dates) + 3
