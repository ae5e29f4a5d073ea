"""Tests for address standardization and record linkage. All addresses are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from rooftally.operators import pairs
from rooftally.plans.identity import jobs
from rooftally.plans.identity.linkage import link_records
from rooftally.plans.identity.postal import standardize
from rooftally.sources.store import read_facts
from tests.comparison import get_physical_plan, query, collect_sorted_rows
from tests.tables import create_df, make_listing, make_pending, make_sale

WEEK = "2026-02-27"

ADDRESS_CASES = {
    " 12  north Oak street ": ("12", "N", "OAK", "ST", None, None),
    "12 N. Oak St., Apt. #4b": ("12", "N", "OAK", "ST", None, "4B"),
    "12 North St": ("12", None, "NORTH", "ST", None, None),
    "12 E St NW": ("12", None, "E", "ST", "NW", None),
    '35 E Peña Alta Road, Units "A", "B"': ("35", "E", "PENA ALTA", "RD", None, "A B"),
    "1056 King's Ford Trail#7": ("1056", None, "KINGS FORD", "TRL", None, "7"),
    "70 14th Avenue Bldg 2 Suite 300": ("70", None, "14TH", "AVE", None, "2 300"),
    "7 Lot Rd": ("7", None, "LOT", "RD", None, None),
    "9 1/2 Court Street": ("9 1/2", None, "COURT", "ST", None, None),
    "2nd Ave": (None, None, "2ND", "AVE", None, None),
    "685 Ruskisholt L": ("685", None, "RUSKISHOLT L", None, None, None),
    "22 Larch Dr - tract 4, east of the mill": ("22", None, "LARCH", "DR", None, None),
    "12 Oak St - Apt 4": ("12", None, "OAK", "ST", None, "4"),
    "12 Oak St - 5": ("12", None, "OAK", "ST", None, "5"),
    "12 Oak St - Rear": ("12", None, "OAK", "ST", None, "REAR"),
    "12 - 14 Oak St": ("12-14", None, "OAK", "ST", None, None),
    "8 Mill - Creek Road": ("8", None, "MILL CREEK", "RD", None, None),
    "4410 County Road 12": ("4410", None, "COUNTY RD 12", None, None, None),
    "4410 County Rd. 12": ("4410", None, "COUNTY RD 12", None, None, None),
    "77 Highway 9 North": ("77", None, "HWY 9", None, "N", None),
    "Hwy 9": (None, None, "HWY 9", None, None, None),
    "Tbd S Ninth Avenue": ("0", "S", "NINTH", "AVE", None, None),
    "0000 S Ninth Ave": ("0", "S", "NINTH", "AVE", None, None),
    " ": (None,) * 6,
}


def test_addresses_are_parsed_into_postal_components(spark):
    components = [
        "house_number",
        "direction",
        "street",
        "suffix",
        "post_direction",
        "unit",
    ]
    parsed_df = standardize(
        create_df(
            spark, [[address] for address in ADDRESS_CASES], "street_address string"
        )
    )
    rows = {row.street_address: row for row in parsed_df.collect()}
    assert {
        address: tuple(row[name] for name in components)
        for address, row in rows.items()
    } == ADDRESS_CASES
    assert rows["12 N. Oak St., Apt. #4b"].standard_address == "12 N OAK ST # 4B"
    assert [row.remark for row in rows.values() if row.remark] == [
        "TRACT 4, EAST OF THE MILL"
    ]


def test_different_units_have_distinct_standard_addresses(spark):
    templates = [
        "- Apt {}",
        "- {}",
        "- Apt {} - near the mill",
        "- near the mill - {}",
        "Apt - {}",
    ]
    templates += ["- unit {} of the annex", "- Wing{}", "- {} - near the mill"]
    rows = [
        [template, f"12 Oak St {template.format(unit)}"]
        for template in templates
        for unit in ("4", "5", "B")
    ]
    parsed_df = standardize(
        create_df(spark, rows, "form string, street_address string")
    )
    assert len(set(collect_sorted_rows(parsed_df, "form", "standard_address"))) == len(
        rows
    )


def test_address_standardization_is_idempotent(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        first_pass_df = jobs.standardize_addresses(spark, data_dir).select(
            "standard_address"
        )
        second_pass_df = standardize(first_pass_df.toDF("street_address"))
        assert (
            collect_sorted_rows(
                second_pass_df.filter("NOT street_address <=> standard_address")
            )
            == []
        )


def test_standardization_improves_sale_to_listing_match_rate(spark, sample_dir):
    lookup_df = jobs.standardize_addresses(spark, sample_dir)
    standardized = dict(
        collect_sorted_rows(lookup_df, "street_address", "standard_address")
    )
    mismatches_sql = """
        SELECT DISTINCT l.street_address, s.street_address
        FROM listings l JOIN solds s USING (property_id) WHERE l.street_address <> s.street_address
    """
    address_pairs = query(sample_dir, mismatches_sql)
    assert (
        sum(standardized[a] == standardized[b] for a, b in address_pairs)
        >= 0.7 * len(address_pairs)
        > 0
    )


def test_linkage_tolerates_data_entry_errors_without_linking_neighbors(spark, data):
    def make_home(n: int, **overrides) -> dict:
        attributes = {
            "floor_size": 1000 + n,
            "lot_size": 5000 + 7 * n,
            "built_in": 1950 + n % 60,
        }
        location = {"zip": "501", "geo_lat": 40 + n / 1000, "geo_long": -100.0}
        identifiers = {"street_address": f"{n} Oak St", "parcel_number": f"0-{n}"}
        return identifiers | attributes | location | overrides

    other_unit = {
        "street_address": "3 Oak St #2",
        "parcel_number": "X",
        "floor_size": 600,
    }
    data_dir = data(
        listings=[make_listing(WEEK, n, n, **make_home(n)) for n in range(1, 300)],
        solds=[make_sale(WEEK, n, 1, **make_home(n)) for n in range(1, 300)],
        pendings=[
            make_pending(
                WEEK,
                1,
                None,
                **make_home(1, street_address="1 Oka Street", parcel_number=None),
            ),
            make_pending(
                WEEK,
                2,
                None,
                **make_home(2, floor_size=1, zip="00501.0", street_address=None),
            ),
            make_pending(WEEK, 3, 1000, **make_home(3, lot_size=None, **other_unit)),
            make_pending(WEEK, 4, 4, **make_home(900)),
        ],
    )
    links_df = jobs.probabilistic_property_linkage(spark, data_dir)
    pending_links_df = links_df.filter("'pendings' IN (table_name_a, table_name_b)")
    assert set(collect_sorted_rows(pending_links_df, "row_id_b", "property_id_a")) == {
        (1, 1),
        (2, 2),
    }


def test_linkage_precision_and_recall_against_ground_truth(spark, data):
    rng = random.Random(1)

    def make_building(n: int) -> dict:
        return {
            "street_address": f"{n // 3 + 1} {['Oak St', 'Mill Rd', 'Quarry Ln'][n % 3]}",
            "geo_lat": 40 + n / 5000,
            "geo_long": -100.0,
            "floor_size": rng.choice([900, 1400, rng.randrange(800, 4000)]),
            "lot_size": rng.choice([5000, rng.randrange(3000, 20_000)]),
            "built_in": rng.choice([1998, rng.randrange(1900, 2020)]),
        }

    homes = [make_building(n) for n in range(900)]
    for building in map(make_building, range(900, 925)):
        homes += [
            building | {"street_address": f"{building['street_address']} #{n}"}
            for n in range(4)
        ]

    def make_noisy_record(n: int) -> dict:
        home = homes[n] | {"zip": "00501", "parcel_number": f"P{n}"}
        if rng.random() < 0.1:
            home["street_address"] = (
                home["street_address"].replace("a", "", 1).replace("l", "", 1)
            )
        if rng.random() < 0.1:
            home["floor_size"] += 10
        return {name: value for name, value in home.items() if rng.random() > 0.05}

    data_dir = data(
        listings=[
            make_listing(WEEK, n, None, **make_noisy_record(n))
            for n in range(len(homes))
        ],
        pendings=[
            make_pending(WEEK, n, None, **make_noisy_record(n))
            for n in range(len(homes))
        ],
    )
    links = collect_sorted_rows(
        jobs.probabilistic_property_linkage(spark, data_dir), "row_id_a", "row_id_b"
    )
    true_positives = sum(a == b for a, b in links)
    assert true_positives >= 0.99 * len(links)
    assert true_positives >= 0.98 * len(homes)


@pytest.mark.parametrize("other_homes", [0, 500])
def test_linkage_scores_all_similar_homes_without_false_matches(
    spark, data, monkeypatch, other_homes
):
    monkeypatch.setattr(pairs, "SLICE_MEMBERS", 7)
    rng = random.Random(1)
    streets = ["".join(rng.choices("abcdefghiklmnoprstu", k=8)) for _ in range(20)]
    shared_fields = {
        "zip": "501",
        "floor_size": 1500,
        "lot_size": 6000,
        "built_in": 2004,
    }
    listings, pendings = [], []
    for n, name in enumerate(streets):
        listings.append(
            make_listing(WEEK, n, None, street_address=f"5 {name} St", **shared_fields)
        )
        pendings.append(
            make_pending(
                WEEK, n, None, street_address=f"5 {name[1:]} St", **shared_fields
            )
        )
    for n in range(100, 100 + other_homes):
        home = {
            "street_address": f"{n} Oak St",
            "zip": "502",
            "floor_size": n,
            "lot_size": n,
        }
        listings.append(make_listing(WEEK, n, n, built_in=n, **home))
        pendings.append(make_pending(WEEK, n, n, built_in=n, **home))

    data_dir = data(listings=listings, pendings=pendings)
    scored_pairs = jobs.probabilistic_property_linkage(
        spark, data_dir, min_probability=0
    )
    scored_pairs = collect_sorted_rows(
        scored_pairs, "row_id_a", "row_id_b", "match_probability"
    )
    assert len(scored_pairs) == 40 * 39 // 2 + other_homes
    assert [(a, b) for a, b, probability in scored_pairs if probability >= 0.5] == [
        (home["listing_id"],) * 2 for home in listings
    ]


def test_tiled_join_generates_all_pairs_for_skewed_block(spark, monkeypatch):
    monkeypatch.setattr(pairs, "SLICE_MEMBERS", 10)
    members = [(n, "hot") for n in range(90)] + [
        (n, str(n // 3)) for n in range(80, 120)
    ]
    pairs_df = pairs.pairs_within_blocks(
        create_df(spark, members, "node long, block string"), "node", "block"
    )
    expected = {
        (a, b)
        for a, block_a in members
        for b, block_b in members
        if block_a == block_b and a <= b
    }
    assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_block_self_join_reuses_shuffle_exchange(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    members_df = spark.range(1500).selectExpr(
        "id AS node", "least(id div 2, 100) AS block"
    )
    pair_count_df = (
        pairs.pairs_within_blocks(members_df, "node", "block", with_itself=False)
        .groupBy()
        .count()
    )
    assert pair_count_df.collect() == [(100 + 1300 * 1299 // 2,)]
    plan_lines = (
        get_physical_plan(pair_count_df).split("== Initial Plan ==")[0].splitlines()
    )
    block_exchanges = [
        line for line in plan_lines if "Exchange hashpartitioning(block" in line
    ]
    assert sorted("ReusedExchange" in line for line in block_exchanges) == [False, True]


def test_linkage_matches_sample_records_with_masked_property_ids(spark, sample_dir):
    masked_tables = {
        name: df.withColumn("property_id", F.lit(None).cast("bigint"))
        for name, df in read_facts(spark, sample_dir).items()
    }
    links_df = link_records(masked_tables | {"solds": masked_tables["solds"].limit(0)})
    pending_id_expr = "if(table_name_a = 'pendings', row_id_a, row_id_b)"
    linked_ids = set(
        collect_sorted_rows(
            links_df.filter("table_name_a != table_name_b").selectExpr(pending_id_expr)
        )
    )
    listed_pendings_sql = (
        "SELECT property_id, pending_id FROM pendings JOIN listings USING (property_id)"
    )
    listed_pendings = query(sample_dir, listed_pendings_sql)
    recovered_ids = {
        property_id
        for property_id, pending_id in listed_pendings
        if (pending_id,) in linked_ids
    }
    assert (
        len(recovered_ids)
        >= 0.98 * len({property_id for property_id, _ in listed_pendings})
        > 0
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_link_probabilities_stay_in_range(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    links_df = jobs.probabilistic_property_linkage(spark, data_dir, min_probability=0)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(links_df, "match_probability")
    )
