"""DuckDB reference queries for the repair jobs."""

from rooftally.plans.sql_fragments import (
    union_facts_sql,
    normalize_text_sql,
    repaired,
    trim_sql,
)

CODE_CHANGES = f"""
    SELECT table_name, column_name, old_value, {repaired("old_value")} AS new_value,
           count(*) AS row_count
    FROM (
        {union_facts_sql("'zip' AS column_name, zip AS old_value")}
        UNION ALL {union_facts_sql("'county_fips_code' AS column_name, county_fips_code AS old_value")}
    )
    GROUP BY 1, 2, 3 HAVING new_value IS DISTINCT FROM old_value
"""

DEDUPLICATED_SALES = """
    SELECT property_id, sold_date, date, load_date, sold_price,
           min(date) OVER sale AS first_reported, count(*) OVER sale AS report_count
    FROM solds WHERE property_id IS NOT NULL AND sold_date IS NOT NULL
    WINDOW sale AS (PARTITION BY property_id, sold_date)
    QUALIFY row_number() OVER (
        sale ORDER BY date DESC, load_date DESC NULLS LAST, sold_price DESC NULLS LAST
    ) = 1
    UNION ALL
    SELECT property_id, sold_date, date, load_date, sold_price, date, copies
    FROM (SELECT *, count(*) AS copies FROM solds GROUP BY ALL)
    WHERE property_id IS NULL OR sold_date IS NULL
"""

FILLED_PARCELS = f"""
    WITH known AS (
        SELECT DISTINCT property_id, parcel
        FROM {union_facts_sql(f"property_id, {trim_sql('parcel_number')} AS parcel")}
    )
    SELECT date, listing_id, property_id, count(parcel) AS candidate_count,
           if(count(parcel) = 1, min(parcel), NULL) AS filled_parcel
    FROM listings LEFT JOIN known USING (property_id)
    WHERE {trim_sql("parcel_number")} IS NULL GROUP BY 1, 2, 3
"""

FILLED_MILESTONES = """
    WITH sales AS (
        SELECT property_id, sold_date, min(listed_on) AS listed, min(pending_on) AS pending
        FROM solds WHERE property_id IS NOT NULL AND sold_date IS NOT NULL GROUP BY 1, 2
    ),
    seen AS (
        SELECT *,
               (SELECT min(date) FROM listings t WHERE t.property_id = s.property_id
                AND date BETWEEN sold_date - 365 AND sold_date) AS seen_listed,
               (SELECT min(date) FROM pendings t WHERE t.property_id = s.property_id
                AND date BETWEEN sold_date - 365 AND sold_date) AS seen_pending
        FROM sales s
    )
    SELECT property_id, sold_date, coalesce(listed, seen_listed) AS listed_on,
           CASE WHEN listed IS NOT NULL THEN 'reported' WHEN seen_listed IS NOT NULL THEN 'snapshot'
                ELSE 'missing' END AS listed_on_source,
           coalesce(pending, seen_pending) AS pending_on,
           CASE WHEN pending IS NOT NULL THEN 'reported'
                WHEN seen_pending IS NOT NULL THEN 'snapshot'
                ELSE 'missing' END AS pending_on_source
    FROM seen
"""

_ADDRESS_KEY = (
    f"{repaired('zip')} AS zip, {normalize_text_sql('street_address')} AS address"
)

RECOVERED_PROPERTY_IDS = f"""
    WITH known AS (
        SELECT DISTINCT zip, address, property_id FROM {union_facts_sql(f"{_ADDRESS_KEY}, property_id")}
    ),
    gaps AS (
        SELECT 'listings' AS table_name, date, listing_id AS row_id, {_ADDRESS_KEY}
        FROM listings WHERE property_id IS NULL
        UNION ALL
        SELECT 'pendings', date, pending_id, {_ADDRESS_KEY} FROM pendings WHERE property_id IS NULL
    )
    SELECT table_name, date, row_id, count(property_id) AS candidate_count,
           if(count(property_id) = 1, min(property_id), NULL) AS recovered_property_id
    FROM gaps LEFT JOIN known USING (zip, address) GROUP BY 1, 2, 3
"""

RESTORED_SNAPSHOTS = """
    WITH given AS (
        SELECT 'listings' AS table_name, date, listing_id AS row_id, property_id, state, price,
               load_date
        FROM listings
        UNION ALL
        SELECT 'pendings', date, pending_id, property_id, state, price, load_date FROM pendings
    ),
    gaps AS (
        SELECT *, lead(date) OVER (PARTITION BY table_name, row_id ORDER BY date) - date AS days
        FROM given
    )
    SELECT *, NULL::DATE AS restored_from FROM given
    UNION ALL
    SELECT table_name, date + later, row_id, property_id, state, price, NULL, date
    FROM gaps JOIN (VALUES (14, 7), (21, 7), (21, 14)) filled(days, later) USING (days)
"""
