"""DuckDB SQL equivalents of the property reports with default parameters."""

from rooftally.plans.sql_fragments import repaired


def _build_common_properties_sql(
    predicate: str, stage_join_type: str, sale_join_type: str
) -> str:
    join_keys = [
        "date",
        "property_id",
        "county_fips_code",
        "street_address",
        "city",
        "state",
        "zip",
    ]
    coalesced_keys = [f"coalesce(l.{key}, p.{key}) AS {key}" for key in join_keys]
    repaired_codes = (
        f"{repaired('zip')} AS zip, {repaired('county_fips_code')} AS county_fips_code"
    )
    return f"""
        WITH l AS (SELECT * REPLACE ({repaired_codes}) FROM listings WHERE {predicate}),
        p AS (SELECT * REPLACE ({repaired_codes}) FROM pendings WHERE {predicate}),
        pairs AS (
            SELECT {", ".join(coalesced_keys[:2])}, listing_id, pending_id, {", ".join(coalesced_keys[2:])},
                   l.price AS listing_price, p.price AS pending_price, days_in_contract
            FROM l {stage_join_type} JOIN p
            ON {" AND ".join(f"l.{key} IS NOT DISTINCT FROM p.{key}" for key in join_keys)}
        )
        SELECT pairs.*, sold_date, sold_price
        FROM pairs {sale_join_type} JOIN solds ON solds.property_id = pairs.property_id
    """


COMMON_PROPERTIES = _build_common_properties_sql(
    "date = DATE '2025-12-12'", "FULL", "LEFT"
)

COMMON_PROPERTIES_SOLD = _build_common_properties_sql(
    "date = DATE '2025-11-14' AND type = 'single_family'", "FULL", "INNER"
)

LISTED_WHILE_PENDING = _build_common_properties_sql("true", "INNER", "LEFT")

ADDRESS_SEARCH = """
    SELECT * FROM (
        SELECT 'listings' AS source, * FROM listings
        UNION ALL BY NAME SELECT 'pendings' AS source, * FROM pendings
        UNION ALL BY NAME SELECT 'solds' AS source, * FROM solds
    ) WHERE street_address ILIKE '%oak%r%'
"""

PROPERTY_LIFECYCLE = """
    WITH l AS (
        SELECT property_id, min(date) AS first_listed, max(date) AS last_listed,
               count(DISTINCT listing_id) AS n
        FROM listings WHERE property_id IS NOT NULL GROUP BY 1
    ),
    p AS (
        SELECT property_id, min(date) AS first_pending, max(date) AS last_pending,
               count(DISTINCT pending_id) AS n
        FROM pendings WHERE property_id IS NOT NULL GROUP BY 1
    ),
    s AS (
        SELECT property_id, count(DISTINCT sold_date) AS n, max(sold_date) AS last_sold
        FROM solds WHERE property_id IS NOT NULL GROUP BY 1
    )
    SELECT property_id, first_listed, last_listed, coalesce(l.n, 0) AS listing_count,
           first_pending, last_pending, coalesce(p.n, 0) AS contract_count,
           coalesce(s.n, 0) AS sale_count, last_sold,
           (SELECT first(r.sold_price ORDER BY r.date DESC, r.sold_price DESC) FROM solds r
            WHERE r.property_id = s.property_id AND r.sold_date = last_sold
              AND r.sold_price IS NOT NULL) AS last_sold_price
    FROM l FULL JOIN p USING (property_id) FULL JOIN s USING (property_id)
"""

COHORT_FUNNEL = """
    WITH cohorts AS (
        SELECT property_id, min(date) AS cohort_date FROM listings
        WHERE property_id IS NOT NULL GROUP BY 1
    ),
    waits AS (
        SELECT cohort_date,
               (SELECT min(date) FROM pendings p WHERE p.property_id = c.property_id
                AND date >= cohort_date) - cohort_date AS to_pending,
               (SELECT min(sold_date) FROM solds s WHERE s.property_id = c.property_id
                AND sold_date >= cohort_date) - cohort_date AS to_sale
        FROM cohorts c
    )
    SELECT cohort_date, count(*) AS property_count, count(to_pending) AS pending_count,
           count(to_sale) AS sold_count, median(to_pending::DOUBLE) AS median_days_to_pending,
           median(to_sale::DOUBLE) AS median_days_to_sale
    FROM waits GROUP BY 1
"""

CONTRACT_OUTCOMES = """
    WITH contracts AS (
        SELECT pending_id, arg_max_null(property_id, date) AS property_id,
               min(date) AS first_date, max(date) AS last_date
        FROM pendings GROUP BY 1
    ),
    events AS (
        SELECT *,
               (SELECT min(sold_date) FROM solds s
                WHERE s.property_id = c.property_id AND sold_date >= last_date) AS closed,
               (SELECT min(date) FROM listings l
                WHERE l.property_id = c.property_id AND date > last_date) AS relisted
        FROM contracts c
    )
    SELECT pending_id, property_id, first_date, last_date,
           CASE WHEN last_date = (SELECT max(date) FROM pendings) THEN 'open'
                WHEN closed IS NULL AND relisted IS NULL THEN 'unknown'
                WHEN relisted IS NULL OR closed <= relisted THEN 'closed'
                ELSE 'fell_through' END AS outcome,
           if(last_date < (SELECT max(date) FROM pendings), least(closed, relisted), NULL)
               AS outcome_date
    FROM events
"""

TIME_TO_CONTRACT = """
    WITH starts AS (
        SELECT property_id, min(date) AS start, max(date) AS last_listed,
               first(type ORDER BY date, listing_id) AS type
        FROM listings WHERE property_id IS NOT NULL GROUP BY 1
        HAVING min(date) > (SELECT min(date) FROM listings)
    ),
    contracts AS (
        SELECT *, (SELECT min(date) FROM pendings p
                   WHERE p.property_id = s.property_id AND date >= start) AS contract
        FROM starts s
    ),
    endings AS (
        SELECT type, (coalesce(contract, last_listed) - start)::INTEGER AS days,
               count(contract) AS contract_count, count(*) - count(contract) AS censored_count
        FROM contracts GROUP BY 1, 2
    ),
    risks AS (
        SELECT type, days,
               sum(contract_count + censored_count)
                   OVER (PARTITION BY type ORDER BY days DESC)::BIGINT AS at_risk,
               contract_count, censored_count
        FROM endings
    )
    SELECT *, product(1 - contract_count / at_risk) OVER (PARTITION BY type ORDER BY days)
              AS survival
    FROM risks
"""

LAST_LIST_PRICE = """
    SELECT s.date, s.property_id, sold_date, sold_price, list_price_final, l.date AS last_listed,
           listing_id, price AS last_list_price,
           1 + (sold_price::DOUBLE - price) / price AS sale_to_list_ratio
    FROM (SELECT *, row_number() OVER () AS report FROM solds) s
    LEFT JOIN listings l ON l.property_id = s.property_id AND price > 0 AND l.date <= sold_date
    QUALIFY row_number() OVER (PARTITION BY report ORDER BY l.date DESC, listing_id) = 1
"""

_HAS_VALID_COORDINATES = """
    geo_lat BETWEEN -90 AND 90 AND geo_long BETWEEN -180 AND 180
    AND NOT (geo_lat = 0 AND geo_long = 0)
"""

COMPARABLE_SALES = f"""
    WITH subjects AS (SELECT * FROM listings WHERE date = DATE '2026-02-27' AND {_HAS_VALID_COORDINATES}),
    candidates AS (
        SELECT DISTINCT property_id, sold_date, sold_price, type, geo_lat, geo_long FROM solds
        WHERE property_id IS NOT NULL AND sold_price > 0 AND {_HAS_VALID_COORDINATES}
          AND sold_date BETWEEN DATE '2025-02-27' AND DATE '2026-02-27'
    ),
    pairs AS (
        SELECT listing_id, c.property_id AS comp_property_id, sold_date, sold_price,
               round(2 * 6371000 * asin(sqrt(least(1,
                   pow(sin(radians(c.geo_lat - s.geo_lat) / 2), 2)
                   + cos(radians(s.geo_lat)) * cos(radians(c.geo_lat))
                     * pow(sin(radians(c.geo_long - s.geo_long) / 2), 2)
               ))))::INTEGER AS distance_m
        FROM subjects s JOIN candidates c
        ON c.type = s.type AND c.property_id IS DISTINCT FROM s.property_id
           AND abs(c.geo_lat - s.geo_lat) < 0.05
    )
    SELECT listing_id,
           row_number() OVER (
               PARTITION BY listing_id
               ORDER BY distance_m, sold_date DESC, comp_property_id, sold_price
           )::INTEGER AS comp_rank,
           comp_property_id, sold_date, sold_price, distance_m
    FROM pairs WHERE distance_m <= 5000 QUALIFY comp_rank <= 5
"""
