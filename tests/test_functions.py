import datetime as dt
import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from rooftally.functions import dates, measures, parsing, text
from rooftally.functions.addresses import bare_parcel
from rooftally.functions.geo import great_circle_m
from rooftally.sources.literals import create_literal_df
from tests.awkward_data import NO_BREAK, WIDE_SPACE
from tests.tables import day

MARCH_6 = day("2026-03-06")

# The inputs are synthetic, and most are deliberately malformed.
CONVERSIONS = {
    text.repair_code: {
        **{
            "3811": "03811",
            "1081.0": "01081",
            f"{NO_BREAK}501\t": "00501",
            "47100": "47100",
        },
        **{
            "03105-4105": "03105-4105",
            "123456.0": "123456",
            "1.0.0": "1.0",
            "n/a": "n/a",
        },
        **dict.fromkeys([None, "", " ", ".0"]),
    },
    text.fold_text: {
        f" 1{WIDE_SPACE}\n PEÑA  Rd ": "1 peña rd",
        "\t": None,
        None: None,
    },
    text.is_blank: {
        None: True,
        "": True,
        text.WHITE_SPACE: True,
        " x": False,
        "\x1f": False,
    },
    parsing.parse_date: {
        " 2026-03-06\n": MARCH_6,
        **dict.fromkeys(
            ["2026-02-30", "2026-3-6", "2026", "2026-03-06 00:00:00", "0000-01-01"]
        ),
    },
    parsing.parse_supplier_date: {
        **dict.fromkeys(["2026-03-06", "2026-03-06T23:59:59", " 03/06/2026 "], MARCH_6),
        **dict.fromkeys(
            ["2026-03-06 24:00:00", "2026-03-06 09:30", "3/6/2026", "02/30/2026"]
        ),
    },
    parsing.snapshot_day: {
        "2026-03-06 noon": MARCH_6,
        "2026-03-06T": MARCH_6,
        "2026-03-061": None,
    },
    parsing.parse_integer: {
        **{
            "-9000000000000000001": -9000000000000000001,
            "+007.00 ": 7,
            str(2**63 - 1): 2**63 - 1,
        },
        **dict.fromkeys([str(2**63), "6.25e+17", "3.5", "$1,000", "NaN", "١٢", ""]),
    },
    parsing.parse_double: {
        **{" 2.5": 2.5, "-.5": -0.5, "3.": 3.0, "1E3": 1000.0},
        **dict.fromkeys(["NaN", "inf", "Infinity", "1e999", "1d", "0x1p3", "."]),
    },
    bare_parcel: {
        " 051-00825502 ": "5100825502",
        "5100825502": "5100825502",
        "0-0": None,
    },
}


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("convert", CONVERSIONS, ids=lambda convert: convert.__name__)
def test_string_conversions(spark, convert):
    expected = CONVERSIONS[convert]
    results = evaluate(
        spark, convert("value"), [[value] for value in expected], "value string"
    )
    assert dict(zip(expected, results)) == expected


def test_whitespace_pattern_matches_trim_character_set(spark):
    code_point_hex = F.lpad(F.hex("id"), 4, "0")
    characters_df = spark.range(0xD800).select(
        F.decode(F.unhex(code_point_hex), "UTF-16BE").alias("c")
    )
    matched = characters_df.filter(F.col("c").rlike(text.SPACE_PATTERN)).collect()
    assert {row.c for row in matched} == set(text.WHITE_SPACE)


def test_contains_like_supports_wildcards_and_literal_backslashes(spark):
    expected = {
        "oak": True,
        "o_k": True,
        "1%lane": True,
        "": True,
        "a\\b": False,
        "\\": False,
    }
    matches = text.contains_like(F.lit("1 OAK\nLane"), F.col("fragment"))
    rows = [[fragment] for fragment in expected]
    assert evaluate(spark, matches, rows, "fragment string") == list(expected.values())


def test_percentage_rounds_half_to_even_after_scaling(spark):
    rows = [(1, 32), (23, 4000), (3, 7), (0, 0)]
    percentages = evaluate(
        spark, measures.percentage("part", "total"), rows, "part long, total long"
    )
    assert percentages == [3.12, 0.57, 42.86, 0.0]


def test_bounded_ratio_is_inclusive_and_null_for_zero_list_price(spark):
    rows = [(49, 100), (50, 100), (200, 100), (201, 100), (5, 0), (None, 100)]
    ratios = evaluate(
        spark, measures.bounded_ratio("sold", "ask"), rows, "sold long, ask long"
    )
    assert ratios == [None, 0.5, 2.0, None, None, None]


def test_format_plain_decimal_round_trips_without_exponent(spark):
    rng = random.Random(1)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(150)]
    numbers = [
        1.25e7,
        -1e-5,
        12345678.9,
        0.0,
        5e-324,
        *filter(math.isfinite, random_doubles),
    ]
    formatted = evaluate(
        spark, parsing.format_plain_decimal("n"), [[n] for n in numbers], "n double"
    )
    assert formatted[:4] == ["12500000.0", "-0.00001", "12345678.9", "0.0"]
    assert [float(value) for value in formatted] == numbers
    assert "E" not in "".join(formatted)


def test_distance_across_the_date_line(spark):
    schema = "a double, b double, c double, d double"
    distances = evaluate(
        spark, great_circle_m(*"abcd"), [(0, 179.5, 0, -179.5)], schema
    )
    assert distances == pytest.approx([111_194.93], abs=0.01)


@pytest.mark.parametrize(
    "value", ["2026-02-30", "20260306", "2026-3-6", dt.datetime(2026, 3, 6)]
)
def test_date_argument_must_be_valid_iso_date(value):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        dates.parse_date(value)


def test_shift_dates_drops_out_of_range_results():
    assert dates.shift_dates({"2026-02-27", "9999-12-31"}, 7) == {"2026-03-06"}
