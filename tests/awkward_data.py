"""Small synthetic tables of edge cases, including deliberately corrupted values.

One skewed property ID covers several homes and about a third of the rows, some snapshots fall
outside the weekly schedule, and ``feed_seq`` values are interleaved across feed files.
"""

import csv
import datetime as dt
import io
import random

from rooftally.schemas import FACT_TABLES, PENDINGS, SCHEMAS

_FRIDAYS = [dt.date(2025, 10, 10) + dt.timedelta(weeks=n) for n in range(21)]
WEEKS = [day for day in _FRIDAYS if day != dt.date(2025, 11, 28)]
WEEKS += [dt.date(2025, 12, 29), dt.date(2026, 1, 5)]

NO_BREAK = chr(0xA0)
WIDE_SPACE = chr(0x3000)
HOUSE_SIGN = chr(0x1F3E0)
SKEWED_PROPERTY_ID = 7
PROPERTY_IDS = [-(2**63), 2**63 - 1, 0, -9000000000000000001, *range(10, 110)]

_LONG_ADDRESS = "9 " + " ".join(f"parcel {n} east of the oak" for n in range(40))
ADDRESSES = [
    *[
        None,
        "",
        " ",
        "1",
        "12",
        "0 Oak Rd",
        "0 Oak Rd ",
        "1 Oak Rd",
        "1 OAK  RD",
        "1 Oak Rdd",
    ],
    *[
        "1 Oak Dr",
        "1 Oak\nRd",
        "1 Ok Rd",
        "1 Oaak Rd",
        f"1 Oak R{HOUSE_SIGN}",
        "1 Oäk Rd",
    ],
    *[
        f"1{NO_BREAK}Oak Rd{WIDE_SPACE}",
        '2 Elm St, Units "A", "B"',
        "2 Elm\\St",
        "3 Cloak Ln",
    ],
    *[
        _LONG_ADDRESS,
        _LONG_ADDRESS[:-1],
        _LONG_ADDRESS[:700] + "x" + _LONG_ADDRESS[701:],
    ],
]
ZIPS = [
    None,
    "",
    " ",
    "03105",
    "3105",
    "3105.0",
    f"{NO_BREAK}03105\t",
    "03105-4105",
    "47100",
]
ZIPS += ["47100", "47100.0", "501", "77777", "88888", "3105.0.0", "n/a", "١٢٣"]
OFFICES = [
    None,
    "",
    " ",
    "Ash Homes",
    "ASH  HOMES ",
    'The "Birch" Group',
    "Cedar \\ Co",
    "Élan",
]
OFFICES += [
    "Fir\nBranch 2",
    "Gum\r\nEast\r\n",
    "\nHazel\n",
    "Ivy,\n\n,Inc",
    "Juniper\r",
    '"',
    "#1",
]
COORDINATES = [
    (40.0, -100.0),
    (40.0, -100.0),
    (10.0, 179.99),
    (10.0, -179.99),
    (89.99, 0.0),
]
PRICES = [None, 0, -5, 1, 9_999_999_999, *range(100_000, 400_000, 20_001)]

_VALUES_BY_COLUMN = {
    "state": [None, "", "VE", "VE", "ve", " VE", "KO", "BR"],
    "city": [None, "TARN", "TARN", "Tarn"],
    "county": [None, "", "Tarn County"],
    "county_fips_code": [None, "", "07001", "7001", "7001.0", "07003"],
    "type": [*["single_family"] * 9, None, "", "Single_Family", "land_lot"],
    "beds": [None, 0, 3, 3, 3, 4, 99],
    "baths": [None, 0.0, 2.0, 2.0, 2.5, float("nan")],
    "floor_size": [None, 0, -1, 1200, 1851, 2400],
    "lot_size": [None, 0, 7000, 5_000_000_000],
    "built_in": [None, 0, 1985, 9999],
    "estimated_value": [
        None,
        1.25e7,
        1.5e-7,
        1e300,
        -3.5e21,
        float("inf"),
        float("-inf"),
        0.1,
    ],
    "days_on_market": [None, -1, 12],
    "days_in_contract": [None, 0, 7],
    "load_date": [None, dt.date(2026, 2, 28), dt.date(2026, 3, 1)],
    "zip": ZIPS,
    **dict.fromkeys(
        ["agent_name", "agent_email", "agent_phone", "agent_office"], OFFICES
    ),
    **dict.fromkeys(
        ["price", "sold_price", "list_price_initial", "list_price_final"], PRICES
    ),
}
_MALFORMED_DATES = [
    None,
    "",
    " ",
    "2026-02-30",
    "03/06/2026",
    "3/6/2026",
    "13/01/2026",
    "unknown",
]
_MALFORMED_DATES += [
    "2026-03-06 09:30:00",
    "2026-03-06T24:00:00",
    "2026-3-6",
    "0000-01-01",
    "2026-03-06x",
]
_MALFORMED_NUMBERS = [
    None,
    "",
    "\t",
    "3.5",
    "3.",
    ".5",
    "1e3",
    "1e999",
    "$334,900",
    "NaN",
    "inf",
    "0x1F",
]
_MALFORMED_NUMBERS += [
    "9223372036854775808",
    "2147483648",
    "1d",
    "- 1",
    "1_000",
    "+7",
    "-0",
    "007",
]
_FILE_NAMES = ["week one.csv", "_late [fix] 100%.csv", "größe*.csv"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _DataGenerator(random.Random(seed))
    tables = {
        "listings": generator.snapshots("listings", 170),
        "pendings": generator.snapshots("pendings", 90),
        "solds": generator.sales(400),
    }
    return {
        **tables,
        **{f"{name}_feed": generator.feed(name, rows) for name, rows in tables.items()},
        "pendings_csv_lines": generator.csv_lines(
            generator.feed("pendings", tables["pendings"])
        ),
        "zip_to_metro": _build_rows("zip_to_metro", _ZIP_MAP_ROWS),
        "zip_map_feed": _build_rows("zip_map_feed", _NEW_ZIP_MAP_ROWS),
        "metro_display_rules": _build_rows("metro_display_rules", _DISPLAY_RULE_ROWS),
    }


class _DataGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.homes = {
            property_id: self._description() for property_id in [None, *PROPERTY_IDS]
        }

    def snapshots(self, table: str, count: int) -> list[dict]:
        rows = []
        for row_id in [-(2**63), 2**63 - 1, *range(count)]:
            row = self._row(table)
            start = self.chance.randrange(-3, len(WEEKS))
            for week in sorted(WEEKS)[
                max(start, 0) : start + self.chance.randint(4, 10)
            ]:
                if self.chance.random() < 0.25:
                    changed_col = self.chance.choice(
                        ["price", "price", "type", "property_id", "state"]
                    )
                    row = {**row, changed_col: self._row(table)[changed_col]}
                if self.chance.random() < 0.9:
                    rows.append(
                        {**row, "date": week, FACT_TABLES[table].row_id: row_id}
                    )
        return self.chance.sample(rows, len(rows))

    def sales(self, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            sold_date = dt.date(2026, 2, 27) - self._days(
                0, self.chance.choice([120, 720])
            )
            row = self._row("solds") | {
                "date": min(sold_date + self._days(-3, 60), dt.date(2026, 2, 27)),
                "sold_date": self.chance.choice(
                    [*[sold_date] * 20, None, dt.date(1970, 1, 1)]
                ),
                "listed_on": self.chance.choice([None, sold_date - self._days(-5, 90)]),
                "pending_on": self.chance.choice(
                    [None, sold_date - self._days(-5, 40)]
                ),
            }
            row["date"] -= dt.timedelta(days=row["date"].toordinal() % 28)
            price = self.chance.choice(PRICES)
            week = self.chance.choice(WEEKS)
            revised_row = row | {"sold_price": price, "date": week}
            rows += self.chance.choice([[row], [row], [row, row], [row, revised_row]])
        return rows

    def feed(self, table: str, stored_rows: list[dict]) -> list[dict]:
        spec, rows = FACT_TABLES[table], []
        for index, row in enumerate(self.chance.choices(stored_rows[:40], k=160)):
            week = self.chance.choice(
                [row["date"], dt.date(2026, 2, 27), dt.date(2026, 3, 6)]
            )
            row = row | {
                "date": week,
                "price": self.chance.choice([row.get("price"), 5]),
            }
            fields = [self._as_text(row[column]) for column in spec.delivered_columns]
            file_name = self.chance.choice(_FILE_NAMES)
            metadata = {"feed_seq": 3**30 * (index - 20), "file_name": file_name}
            rows.append(metadata | dict(zip(spec.supplier_header, fields)))
        return self.chance.sample(rows, len(rows))

    def csv_lines(self, records: list[dict]) -> list[dict]:
        all_cols = PENDINGS.delivered_columns
        headers = [
            all_cols,
            all_cols[::-1],
            ["pending_id", "load_date", "date"],
            [*all_cols, "hoa_fee", "Zip"],
        ]
        headers += [
            ["date", "price"],
            ["date", "pending_id", "date"],
            ["date", "pending_id", ""],
        ]
        files = {}
        for index, header in enumerate(headers):
            quoting = csv.QUOTE_ALL if index % 2 else csv.QUOTE_MINIMAL
            body = [
                [row.get(name) for name in header]
                for row in self.chance.sample(records, 15)
            ]
            body += [body[0], body[1][:2], [*body[2], None], [*body[3], "extra"]]
            lines = [_format_csv_line(fields, quoting) for fields in [header, *body]]
            files[f"{index}.csv"] = [*lines, "", ",", '"open,1', '"a"b,1', '""', " "]
        files |= {
            "only header.csv": [",".join(all_cols)],
            "bad.csv": ['"date,pending_id', "1,2"],
        }
        files |= {"blank header.csv": ["", "1,2"], "no header.csv": [None, "1,2"]}
        return [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
            if text is not None
        ]

    def _description(self) -> dict:
        latitude, longitude = self.chance.choice(COORDINATES)
        jitter = self.chance.choice([0, 0.00002, 0.009, 0.04])
        position = [
            value + self.chance.uniform(-jitter, jitter)
            for value in (latitude, longitude)
        ]
        invalid_positions = [(None, None), (0.0, 0.0), (float("nan"), 1.0)]
        latitude, longitude = self.chance.choice([*[position] * 20, *invalid_positions])
        parcel = self.chance.randrange(150)
        house_number = self.chance.randrange(4, 300)
        parcels = [None, "", NO_BREAK, f"R{parcel}", f" R{parcel}\t"]
        addresses = [self.chance.choice(ADDRESSES), f"{house_number} Elm St"]
        return {
            column: self.chance.choice(values)
            for column, values in _VALUES_BY_COLUMN.items()
        } | {
            "geo_lat": latitude,
            "geo_long": longitude,
            "parcel_number": self.chance.choice(parcels),
            "street_address": self.chance.choice(addresses),
        }

    def _row(self, table: str) -> dict:
        property_id = self.chance.choice(
            [None, *[SKEWED_PROPERTY_ID] * 5, *self.chance.sample(PROPERTY_IDS, 9)]
        )
        noisy_fields = {
            k: v for k, v in self._description().items() if self.chance.random() < 0.06
        }
        template_id = (
            self.chance.choice(PROPERTY_IDS[:8])
            if property_id == SKEWED_PROPERTY_ID
            else property_id
        )
        row = self.homes[template_id] | noisy_fields | {"property_id": property_id}
        row |= {name: self.chance.choice(PRICES) for name in ("price", "sold_price")}
        return {column: row.get(column) for column in FACT_TABLES[table].columns}

    def _days(self, min_days: int, max_days: int) -> dt.timedelta:
        return dt.timedelta(days=self.chance.randint(min_days, max_days))

    def _as_text(self, value) -> str | None:
        if value is None or isinstance(value, str):
            return value
        malformed = self.chance.choice(
            _MALFORMED_DATES if isinstance(value, dt.date) else _MALFORMED_NUMBERS
        )
        formatted = f"{value}.00" if isinstance(value, int) else str(value)
        return self.chance.choice(
            [*[str(value)] * 5, formatted, f"{WIDE_SPACE}{value}\n", malformed]
        )


def _format_csv_line(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _build_rows(table: str, values: list[tuple]) -> list[dict]:
    return [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in values]


_ZIP_MAP_ROWS = [
    ("Tarn Harbor, VE-KO", "3105", "Tarn"),
    ("Tarn Harbor, VE-KO", "03105", None),
    ("Tarn Harbor, VE-KO", "501", "Greater Tarn"),
    ("Mill FALLS, VE", "47100", ""),
    ("Mill FALLS, VE", "47100", ""),
    ("St. Ombry, DU", " 47100.0", " "),
    ("Élan\\Hills", "77777", None),
    ("Nowhere", "", "Tarn"),
    ("Oddtown", "n/a", "Tarn"),
]
_NEW_ZIP_MAP_ROWS = [
    (f" Tarn Harbor, VE-KO{NO_BREAK}", "3105.0"),
    ("Tarn Harbor, VE-KO", "3105.0"),
    ('Mill\n"FALLS"', "47100"),
    ("St. Ombry, DU", "88888"),
    ("Élan\\Hills", "n/a"),
    *[(None, None), (None, "501"), (" ", "501"), ("Lost", ""), ("Lost", ".0")],
]
_DISPLAY_RULE_ROWS = [
    (-1, "_", "Anything"),
    (2, "tarn", "First Tarn"),
    (30, "TARN HARBOR", 'Tarn, "Inner"\nand Outer'),
    (4, "st_ ombry%du", " Saint Ombry "),
    (5, "mill%falls", " "),
    (6, "élan\\h", "Elan"),
    (7, "n\\", None),
    (8, "Absent", "Unused"),
    *[
        (41, None, "No Key"),
        (42, NO_BREAK, "Blank Key"),
        (43, "", None),
        (44, None, None),
    ],
]
