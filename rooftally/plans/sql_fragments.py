"""SQL fragments shared by the DuckDB reference queries used to cross-check results."""

from rooftally.schemas import TableSpec

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_sql(text: str) -> str:
    """Build SQL that trims surrounding whitespace and converts empty results to null."""
    return f"nullif(regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), '')"


def normalize_text_sql(text: str) -> str:
    """Build SQL that trims and lowercases text and collapses whitespace to single spaces."""
    return f"regexp_replace(lower({trim_sql(text)}), '{WHITESPACE_PATTERN}+', ' ', 'g')"


def repaired(code: str) -> str:
    """Build SQL that repairs a ZIP or county code: trim, strip a trailing ``.0`` and zero-pad."""
    stripped = rf"nullif(regexp_replace({trim_sql(code)}, '\.0$', ''), '')"
    return f"if(regexp_full_match({stripped}, '[0-9]{{1,4}}'), lpad({stripped}, 5, '0'), {stripped})"


def day(text: str) -> str:
    """Build SQL that parses text as a ``YYYY-MM-DD`` date, or null if invalid."""
    trimmed = trim_sql(text)
    matches_format = (
        rf"regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d') AND {trimmed} >= '0001'"
    )
    return f"if({matches_format}, try_cast({trimmed} AS DATE), NULL)"


def integer(text: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that parses text as a ``sql_type`` integer, or null if invalid or out of range."""
    return rf"try_cast(regexp_extract({trim_sql(text)}, '^([+-]?\d+)(\.0*)?$', 1) AS {sql_type})"


def double(text: str) -> str:
    """Build SQL that parses text as a double, or null if invalid or non-finite."""
    numeric_text = (
        rf"regexp_extract({trim_sql(text)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return f"if(isfinite(try_cast({numeric_text} AS DOUBLE)), try_cast({numeric_text} AS DOUBLE), NULL)"


def month(date: str) -> str:
    """Build SQL that formats a date as ``YYYY-MM``."""
    return f"strftime({date}, '%Y-%m')"


def sale_to_list_ratio_sql(
    sold_price: str = "sold_price", list_price: str = "list_price_final"
) -> str:
    """Build SQL that computes the sale-to-list ratio."""
    return f"(1 + ({sold_price}::DOUBLE - {list_price}) / nullif({list_price}, 0))"


def join_metros_sql(table: str, zip_map: str = "zip_to_metro") -> str:
    """Build a subquery that adds ``metro``, ``display_name``, ``market_name`` and ``mapped``."""
    return f"""(
        SELECT t.*, coalesce(m.metro, 'UNKNOWN') AS metro, m.display_name,
               coalesce(nullif(m.display_name, ''), m.metro, 'UNKNOWN') AS market_name,
               m.metro IS NOT NULL AS mapped
        FROM {table} t LEFT JOIN {zip_map} m ON {repaired("t.zip")} = {repaired("m.zipcode")}
    )"""


def union_facts_sql(columns: str) -> str:
    """Build a subquery that unions ``columns`` from all three fact tables, with ``table_name``."""
    tables = ("listings", "pendings", "solds")
    selects = [
        f"SELECT '{name}' AS table_name, {columns} FROM {name}" for name in tables
    ]
    return "(" + " UNION ALL ".join(selects) + ")"


def parse_feed_sql(spec: TableSpec) -> str:
    """Build a subquery that parses a table's feed into valid, typed records with ``feed_seq``."""
    parsers = {
        "date": day,
        "bigint": integer,
        "int": lambda text: integer(text, "INTEGER"),
        "double": double,
        "string": lambda text: f"nullif({text}, '')",
    }
    select_exprs = []
    for header, name in zip(spec.supplier_header, spec.delivered_columns):
        is_code = name in ("zip", "county_fips_code")
        parser = (
            repaired if is_code else parsers[spec.schema[name].dataType.simpleString()]
        )
        select_exprs.append(f"{parser(f'f.{header}')} AS {name}")
    return f"""(
        SELECT * FROM (SELECT feed_seq, {", ".join(select_exprs)} FROM {spec.name}_feed f)
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in spec.required)}
    )"""
