"""Brute-force DuckDB SQL versions of the deterministic identity reports."""

from rooftally.plans.sql_fragments import (
    union_facts_sql,
    normalize_text_sql,
    repaired,
    trim_sql,
)

_ADDRESS_KEY = (
    f"{repaired('zip')} AS zip, {normalize_text_sql('street_address')} AS address"
)

# DuckDB's levenshtein counts bytes, so check for a single edit at each code point instead.
NEAR_DUPLICATE_ADDRESSES = f"""
    WITH addresses AS (
        SELECT DISTINCT zip, address, split_part(address, ' ', 1) AS house_number
        FROM {union_facts_sql(_ADDRESS_KEY)}
    )
    SELECT DISTINCT zip, least(a.address, b.address) AS address_a,
           greatest(a.address, b.address) AS address_b
    FROM addresses a JOIN addresses b USING (zip, house_number)
    WHERE a.address <> b.address AND length(a.address) - length(b.address) IN (0, 1)
      AND list_bool_or([
          left(a.address, i) = left(b.address, i)
          AND right(a.address, length(a.address) - i - 1)
              = right(b.address, length(a.address) - i - 1)
          FOR i IN range(length(a.address))
      ])
"""

_PARCEL_KEY = (
    f"{repaired('county_fips_code')} AS county, {trim_sql('parcel_number')} AS parcel"
)

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE places AS (
        SELECT DISTINCT * EXCLUDE (table_name)
        FROM {union_facts_sql(f"property_id AS id, {_ADDRESS_KEY}, {_PARCEL_KEY}")}
        WHERE id IS NOT NULL
    ),
    links AS MATERIALIZED (
        SELECT a.id, b.id AS other FROM places a JOIN places b USING (county, parcel)
        UNION
        SELECT a.id, b.id FROM places a JOIN places b USING (zip, address)
        WHERE address NOT LIKE '0 %'
    ),
    reach AS (
        SELECT id, id AS other FROM places
        UNION
        SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
    )
    SELECT id AS property_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY 1
"""
