"""DuckDB SQL equivalents of the feed validation jobs with their default parameters."""

from rooftally.plans.sql_fragments import (
    day,
    double,
    integer,
    month,
    parse_feed_sql,
    trim_sql,
)
from rooftally.schemas import LISTINGS, PENDINGS

_FIELD = '("([^"]|"")*"|[^",][^,]*|)'

_FILES = f"""
    lines AS (
        SELECT file_name, line_no, line_text,
               if(line_text <> '' AND regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*'),
                  [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)],
                  NULL) AS fields
        FROM pendings_csv_lines
    ),
    headers AS (
        SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
               count(*) FILTER (line_no <> 1 AND line_text <> '') AS record_count
        FROM lines GROUP BY 1
    ),
    files AS (
        SELECT *, list_has_all({PENDINGS.columns}, names) AND list_unique(names) = len(names)
                  AND list_has_all(names, ['date', 'pending_id']) AS accepted
        FROM headers
    )
"""

HEADER_CHECK = f"""
    WITH {_FILES}
    SELECT file_name, record_count,
           coalesce(array_to_string(list_sort(list_distinct(
               [n FOR n IN names IF NOT list_contains({PENDINGS.columns}, n)]
           )), ','), '') AS unknown_columns,
           coalesce(array_to_string(list_sort(
               [c FOR c IN {PENDINGS.delivered_columns} IF NOT list_contains(names, c)]
           ), ','), '') AS omitted_columns,
           accepted
    FROM files
"""

_NAMED_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in PENDINGS.delivered_columns
)

NAMED_RECORDS = f"""
    WITH {_FILES}
    SELECT file_name, line_no, {_NAMED_FIELDS} FROM lines JOIN files USING (file_name)
    WHERE accepted AND line_no <> 1 AND len(fields) <= len(names)
"""


def _rejects_query(table: str, row_id: str | None) -> str:
    id_checks = ""
    if row_id:
        id_checks = f"""
            WHEN {trim_sql(row_id)} IS NULL THEN 'missing_id'
            WHEN {integer(row_id)} IS NULL THEN 'bad_id'
        """
    return f"""
        SELECT '{table}' AS table_name, feed_seq, file_name,
               CASE WHEN {trim_sql("date")} IS NULL THEN 'missing_date'
                    WHEN {day("date")} IS NULL THEN 'bad_date' {id_checks} END AS reason,
               date AS raw_date, {row_id or "NULL"} AS raw_id
        FROM {table}_feed WHERE reason IS NOT NULL
    """


REJECTS = " UNION ALL ".join(
    map(
        _rejects_query,
        ["listings", "pendings", "solds"],
        ["listing_id", "pending_id", None],
    )
)

LISTING_DUPLICATES = f"""
    SELECT *, row_number() OVER (same_key ORDER BY feed_seq) AS dupe
    FROM (
        SELECT * REPLACE (
            {trim_sql("date")} AS date, {trim_sql("property_id")} AS property_id,
            {trim_sql("listing_id")} AS listing_id
        ) FROM listings_feed
    )
    WINDOW same_key AS (PARTITION BY date, property_id, listing_id)
    QUALIFY count(*) OVER same_key > 1
"""


def _supplier_date_sql(column: str) -> str:
    text = trim_sql(f"f.{column}")
    time_of_day = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    without_time = rf"regexp_replace({text}, '^(....-..-..)[ T]{time_of_day}$', '\1')"
    return day(
        rf"regexp_replace({without_time}, '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\1-\2')"
    )


_SALE_DATES = ("date", "sold_date", "listed_on", "pending_on")
_INVALID_DATE_COUNT = " + ".join(
    f"({trim_sql(f'f.{name}')} IS NOT NULL AND {_supplier_date_sql(name)} IS NULL)::INTEGER"
    for name in _SALE_DATES
)

SALE_DATES = f"""
    SELECT feed_seq, {", ".join(f"{_supplier_date_sql(name)} AS {name}" for name in _SALE_DATES)},
           {month(_supplier_date_sql("sold_date"))} AS sold_month, {_INVALID_DATE_COUNT} AS unreadable_count
    FROM solds_feed f
"""

_PRICES = {
    "listings": ["price"],
    "pendings": ["price"],
    "solds": ["sold_price", "listed_price", "pending_price"],
}
_DOUBLES = ["baths", "geo_lat", "geo_long"]

NUMBER_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
           count(*) - count(text) AS missing_count, count(value) AS readable_count,
           count(text) - count(value) AS unreadable_count,
           min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value
    FROM (
        SELECT {trim_sql(name)} AS text,
               {double(name) if name in _DOUBLES else integer(name)} AS value
        FROM {table}_feed
    )
    """
    for table, price_cols in _PRICES.items()
    for name in ["floor_size", "lot_size", *_DOUBLES, *price_cols]
)

LISTING_CHANGES = f"""
    WITH delivered AS (
        SELECT *, count(*) OVER same_key AS feed_rows FROM {parse_feed_sql(LISTINGS)}
        WINDOW same_key AS (PARTITION BY date, listing_id)
        QUALIFY feed_seq = max(feed_seq) OVER same_key
    )
    SELECT date, listing_id,
           CASE WHEN l.listing_id IS NULL THEN 'insert'
                WHEN l.property_id IS DISTINCT FROM d.property_id OR l.type IS DISTINCT FROM d.type
                     OR l.price IS DISTINCT FROM d.price THEN 'update'
                ELSE 'unchanged' END AS action,
           feed_rows, l.price AS old_price, d.price AS new_price
    FROM delivered d LEFT JOIN listings l USING (date, listing_id)
"""
