"""Tests for loading data into a store, using synthetic deliveries with some deliberately malformed values."""

import pytest
from rooftally.plans.markets.jobs import import_zip_map
from rooftally.plans.repairs import jobs as repairs
from rooftally.sources.store import read_table
from rooftally.sources.tables import Table
from tests.comparison import collect_sorted_rows
from tests.tables import day, make_sale

WEEK_1 = "2026-02-06"
WEEK_2 = "2026-02-13"
WEEK_3 = "2026-02-20"
WEEK_4 = "2026-02-27"
LOAD_DATE = "2026-03-14"


def read_stored_rows(spark, store_dir, table, *columns):
    return collect_sorted_rows(
        read_table(spark.newSession(), store_dir, table), *columns
    )


def test_repairs_can_rewrite_a_store_in_place(spark, store):
    sale = make_sale(
        "2026-01-05", 1, 100, zip="501.0", parcel_number="12", agent_office="Ash"
    )
    store_dir = store(
        solds=[sale, sale, sale | {"date": WEEK_1, "agent_office": "Old"}]
    )
    changes_df = repairs.repair_location_codes(spark, store_dir, output_dir=store_dir)
    assert collect_sorted_rows(changes_df) == [("solds", "zip", "501.0", "00501", 3)]
    for expected_count in (3, 1):
        deduplicated_df = repairs.solds_deduplicate(
            spark, store_dir, output_dir=store_dir
        )
        assert collect_sorted_rows(deduplicated_df, "report_count") == [
            (expected_count,)
        ]
    columns = ["zip", "parcel_number", "agent_office"]
    assert read_stored_rows(spark, store_dir, "solds", *columns) == [
        ("00501", "12", "Ash")
    ]
