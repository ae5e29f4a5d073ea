"""DuckDB SQL equivalents of the data quality reports with default parameters."""

from pyspark.sql.types import StringType

from rooftally.plans.sql_fragments import (
    union_facts_sql,
    join_metros_sql,
    repaired,
    trim_sql,
)
from rooftally.schemas import FACT_TABLES, SNAPSHOT_TABLES, SOLDS

TABLE_TOTALS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS total_rows,
           count(*) FILTER (type = 'single_family') AS single_family_rows,
           max(date) AS most_recent_date
    FROM {name}
    """ for name in FACT_TABLES)

DAILY_COUNTS = f"""
    SELECT table_name, date AS day, count(*) AS total_day,
           count(*) FILTER (type = 'single_family') AS single_family_day
    FROM {union_facts_sql("date, type")} GROUP BY 1, 2
"""

VOLUME_ALERTS = f"""
    WITH seen AS (
        SELECT * FROM {union_facts_sql("date, upper(state) AS state")} WHERE table_name <> 'solds'
    ),
    calendar AS (
        SELECT table_name,
               unnest(generate_series(min(date), max(date), INTERVAL 7 DAY))::DATE AS date
        FROM seen GROUP BY 1
    ),
    counts AS (
        SELECT table_name, date, state, count(seen.date) AS row_count
        FROM calendar
        JOIN (SELECT DISTINCT table_name, state FROM seen WHERE state IS NOT NULL)
            USING (table_name)
        LEFT JOIN seen USING (table_name, date, state)
        GROUP BY 1, 2, 3
    ),
    baselines AS (
        SELECT *, if(count(*) OVER w = 4, median(row_count::DOUBLE) OVER w, NULL) AS baseline
        FROM counts
        WINDOW w AS (
            PARTITION BY table_name, state ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        )
    )
    SELECT *, coalesce(row_count < baseline / 2, false) AS alert FROM baselines
"""

MISSING_PARCEL_COUNTS = f"""
    SELECT date, metro, count(*) AS missing_parcel_count FROM {join_metros_sql("listings")}
    WHERE {trim_sql("parcel_number")} IS NULL GROUP BY 1, 2
"""

SIMULTANEOUS_LISTINGS = """
    SELECT date, property_id, count(*) AS listing_count,
           min(price) FILTER (price > 1 AND price < 9999999999) AS lowest_price,
           max(price) FILTER (price > 1 AND price < 9999999999) AS highest_price
    FROM listings WHERE property_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

UNMAPPED_ZIPS = f"""
    SELECT zip, count(*) FILTER (table_name = 'listings') AS listing_rows,
           count(*) FILTER (table_name = 'pendings') AS pending_rows,
           count(*) FILTER (table_name = 'solds') AS sold_rows,
           min(date) AS first_date, max(date) AS last_date,
           coalesce(regexp_full_match(zip, '[0-9]{{5}}'), false) AS well_formed
    FROM {union_facts_sql(f"date, {repaired('zip')} AS zip")} t
    WHERE NOT EXISTS (SELECT 1 FROM zip_to_metro WHERE {repaired("zipcode")} = t.zip)
    GROUP BY 1
"""

_ATTRIBUTE_VALUES = " UNION ALL ".join(
    union_facts_sql(f"property_id, '{name}' AS attribute, {name}::DOUBLE AS value")
    for name in ("beds", "baths", "floor_size", "lot_size", "built_in")
)

ATTRIBUTE_CONFLICTS = f"""
    SELECT property_id, attribute, count(DISTINCT value) AS value_count, min(value) AS min_value,
           max(value) AS max_value, count(DISTINCT table_name)::INTEGER AS table_count
    FROM ({_ATTRIBUTE_VALUES})
    WHERE property_id IS NOT NULL AND value <> 0 AND NOT isnan(value)
    GROUP BY 1, 2 HAVING value_count > 1
"""

SCHEMA_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {position} AS cid, '{column.name}' AS name,
           '{column.dataType.simpleString()}' AS type,
           {int(column.name in ("date", "listing_id", "pending_id"))} AS "notnull",
           NULL::VARCHAR AS default_value, 0 AS primary_key,
           count(*) FILTER (t.{column.name} IS NULL) AS null_count
    FROM {name} t
    """
    for name, spec in SNAPSHOT_TABLES.items()
    for position, column in enumerate(spec.schema)
)

FIRST_ROWS = """
    (SELECT 'listings' AS source, * FROM listings ORDER BY date, listing_id LIMIT 5)
    UNION ALL BY NAME
    (SELECT 'pendings' AS source, * FROM pendings ORDER BY date, pending_id LIMIT 5)
"""

_EMPTY_TEXT_AS_NULL = ", ".join(
    f"nullif({c.name}, '') AS {c.name}"
    for c in SOLDS.schema
    if isinstance(c.dataType, StringType)
)

SOLDS_AS_EXPORTED = f"SELECT * REPLACE ({_EMPTY_TEXT_AS_NULL}) FROM solds"
