"""Schemas and keys for the stored tables and their source files."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SINGLE_FAMILY = "single_family"

# A column has the same type in every table. Unlisted columns default to string, which
# preserves the leading zeros of ZIP, county and parcel codes.
_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys(
        ["date", "load_date", "sold_date", "listed_on", "pending_on"], DateType()
    ),
    **dict.fromkeys(["property_id", "listing_id", "pending_id"], LongType()),
    **dict.fromkeys(
        ["price", "sold_price", "list_price_initial", "list_price_final"], LongType()
    ),
    **dict.fromkeys(
        ["floor_size", "lot_size", "feed_seq", "line_no", "rule_no"], LongType()
    ),
    **dict.fromkeys(
        ["beds", "built_in", "days_on_market", "days_in_contract"], IntegerType()
    ),
    **dict.fromkeys(["baths", "geo_lat", "geo_long", "estimated_value"], DoubleType()),
}

# Optional source columns: a record's sequence number across all files of its feed, and the
# name of its original file.
PROVENANCE_COLUMNS = ("feed_seq", "file_name")


def typed_schema(columns: Iterable[str]) -> StructType:
    """Build a schema for the given columns using their declared types."""
    return StructType(
        [StructField(c, _COLUMN_TYPES.get(c, StringType())) for c in columns]
    )


def text_schema(columns: Iterable[str]) -> StructType:
    """Build an all-string schema for the given columns."""
    return StructType([StructField(c, StringType()) for c in columns])


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and the header rules for its CSV files.

    ``required`` columns are never null and must be in every file. ``row_id`` identifies a row
    within its week. ``aliases`` maps the supplier's header names to column names. A file with an
    unknown column in its header is rejected unless ``ignores_other_columns`` is set.
    """

    name: str
    columns: list[str]
    required: tuple[str, ...]
    row_id: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    ignores_other_columns: bool = False

    @property
    def schema(self) -> StructType:
        return typed_schema(self.columns)

    @property
    def key(self) -> list[str]:
        return [self.row_id, "date"] if self.row_id else []

    @property
    def delivered_columns(self) -> list[str]:
        """The columns provided by the supplier; ``load_date`` is added at ingestion."""
        return [c for c in self.columns if c != "load_date"]

    @property
    def supplier_header(self) -> list[str]:
        """The delivered columns as named in the supplier's CSV header."""
        supplier_names = {column: alias for alias, column in self.aliases.items()}
        return [supplier_names.get(c, c) for c in self.delivered_columns]

    @property
    def feed_schema(self) -> StructType:
        """The schema of the staging table that holds raw records before they are loaded."""
        return StructType(
            [*typed_schema(PROVENANCE_COLUMNS), *text_schema(self.supplier_header)]
        )


def get_table_spec(name: str, allowed_specs: Mapping[str, TableSpec]) -> TableSpec:
    """Return the spec for a table name, raising ``ValueError`` if it is not allowed."""
    if name not in allowed_specs:
        raise ValueError(
            f"Expected one of the tables {', '.join(allowed_specs)}, not {name!r}"
        )
    return allowed_specs[name]


LISTINGS = TableSpec(
    name="listings",
    columns="""
        date property_id listing_id parcel_number county_fips_code street_address city state zip
        price type beds baths floor_size lot_size built_in geo_lat geo_long load_date
    """.split(),
    required=("date", "listing_id"),
    row_id="listing_id",
)

PENDINGS = TableSpec(
    name="pendings",
    columns="""
        date property_id pending_id parcel_number county_fips_code street_address city state zip
        price type beds baths floor_size lot_size built_in geo_lat geo_long days_on_market
        agent_name agent_email agent_phone agent_office days_in_contract load_date
    """.split(),
    required=("date", "pending_id"),
    row_id="pending_id",
)

SOLDS = TableSpec(
    name="solds",
    columns="""
        date property_id county_fips_code parcel_number street_address city state zip county type
        beds baths floor_size lot_size built_in geo_lat geo_long estimated_value sold_date
        sold_price list_price_initial list_price_final listed_on pending_on agent_name agent_email
        agent_phone agent_office load_date
    """.split(),
    required=("date",),
    aliases={"listed_price": "list_price_initial", "pending_price": "list_price_final"},
)

ZIP_TO_METRO = TableSpec(
    name="zip_to_metro",
    columns=["metro", "zipcode", "display_name"],
    required=("metro", "zipcode"),
    aliases={"market_area": "metro"},
)

DISPLAY_RULES = TableSpec(
    name="metro_display_rules",
    columns=["rule_no", "msa_name", "display_name"],
    required=("msa_name", "display_name"),
    aliases={"MSA name": "msa_name", "display name": "display_name"},
    ignores_other_columns=True,
)

FACT_TABLES = {spec.name: spec for spec in (LISTINGS, PENDINGS, SOLDS)}
SNAPSHOT_TABLES = {spec.name: spec for spec in (LISTINGS, PENDINGS)}
STORED_TABLES = {**FACT_TABLES, ZIP_TO_METRO.name: ZIP_TO_METRO}

SCHEMAS: dict[str, StructType] = {
    **{name: spec.schema for name, spec in STORED_TABLES.items()},
    **{f"{name}_feed": spec.feed_schema for name, spec in FACT_TABLES.items()},
    **{
        f"{name}_csv_lines": typed_schema(["file_name", "line_no", "line_text"])
        for name in FACT_TABLES
    },
    DISPLAY_RULES.name: DISPLAY_RULES.schema,
    "zip_map_feed": text_schema(["market_area", "zipcode"]),
}
