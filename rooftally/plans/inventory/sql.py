"""DuckDB SQL versions of the inventory reports."""

from rooftally.plans.sql_fragments import join_metros_sql, month

ACTIVE_PROPERTIES = """
    SELECT date, property_id, bool_or(listed) AS in_list, bool_or(NOT listed) AS in_pen
    FROM (
        SELECT date, property_id, true AS listed FROM listings
        UNION ALL SELECT date, property_id, false FROM pendings
    )
    WHERE property_id IS NOT NULL GROUP BY 1, 2
"""

INVENTORY_FLOW = f"""
    WITH status AS (
        SELECT date, property_id, if(in_pen, 'pending', 'listed') AS status
        FROM ({ACTIVE_PROPERTIES})
    ),
    moves AS (
        SELECT coalesce(n.date, o.date + 7) AS date, coalesce(o.status, 'absent') AS from_status,
               coalesce(n.status, 'absent') AS to_status
        FROM status o FULL JOIN status n ON n.property_id = o.property_id AND n.date = o.date + 7
    )
    SELECT *, count(*) AS property_count FROM moves
    WHERE date IN (SELECT date FROM listings) AND date IN (SELECT date + 7 FROM listings)
    GROUP BY 1, 2, 3
"""

MARKET_INVENTORY = f"""
    SELECT date, market_name, type, count(*) AS listing_count,
           count(DISTINCT property_id) AS property_count,
           median(price::DOUBLE) FILTER (price > 0) AS median_price,
           median(price / nullif(floor_size, 0)) FILTER (price > 0 AND floor_size > 0)
               AS median_price_per_sqft
    FROM {join_metros_sql("listings")} WHERE type IS NOT NULL GROUP BY 1, 2, 3
"""

MARKET_CONTRACTS = f"""
    SELECT date, market_name, count(*) AS pending_count,
           count(*) FILTER (days_in_contract BETWEEN 0 AND 6) AS new_count,
           median(price::DOUBLE) FILTER (price > 1 AND price < 9999999999) AS median_price,
           median(days_on_market::DOUBLE) FILTER (days_on_market >= 0) AS median_days_on_market,
           count(*) / any_value(listed) AS pendings_per_listing
    FROM {join_metros_sql("pendings")}
    LEFT JOIN (
        SELECT date, market_name, count(*) AS listed FROM {join_metros_sql("listings")} GROUP BY 1, 2
    ) USING (date, market_name)
    GROUP BY 1, 2
"""

MONTHS_OF_SUPPLY = f"""
    WITH listed AS (
        SELECT {month("date")} AS month, metro, count(*) AS listed FROM {join_metros_sql("listings")}
        WHERE type = 'single_family' GROUP BY 1, 2
    ),
    sold AS (
        SELECT {month("sold_date")} AS month, metro, count(*) AS sold FROM {join_metros_sql("solds")}
        WHERE type = 'single_family' GROUP BY 1, 2
    ),
    weeks AS (
        SELECT {month("date")} AS month, count(DISTINCT date) AS weeks FROM listings GROUP BY 1
    )
    SELECT month, metro, listed / weeks AS average_inventory, coalesce(sold, 0) AS sold_count,
           listed / weeks / sold AS months_of_supply
    FROM listed JOIN weeks USING (month) LEFT JOIN sold USING (month, metro)
"""

LISTING_SPELLS = """
    WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY date) AS snapshot FROM listings),
    islands AS (
        SELECT *, snapshot - dense_rank() OVER (PARTITION BY property_id ORDER BY date) AS island
        FROM numbered WHERE property_id IS NOT NULL
    )
    SELECT property_id,
           row_number() OVER (PARTITION BY property_id ORDER BY island)::INTEGER AS spell_no,
           min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS snapshot_count,
           count(DISTINCT listing_id) AS listing_count,
           max(date) = (SELECT max(date) FROM listings) AS still_listed
    FROM islands GROUP BY property_id, island
"""

PRICE_HISTORY = """
    WITH islands AS (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY date)
                  - row_number() OVER (PARTITION BY listing_id, price ORDER BY date) AS island
        FROM listings
    ),
    periods AS (
        SELECT listing_id, min(date) AS first_date, max(date) AS last_date,
               count(*) AS snapshot_count, price
        FROM islands GROUP BY listing_id, price, island
    )
    SELECT listing_id, (row_number() OVER w)::INTEGER AS period_no, first_date, last_date,
           snapshot_count, price, price - lag(price) OVER w AS price_change
    FROM periods WINDOW w AS (PARTITION BY listing_id ORDER BY first_date)
"""

PRICE_REDUCTIONS = """
    SELECT n.date, n.state, count(*) AS compared_count,
           count(*) FILTER (n.price < o.price) AS cut_count,
           count(*) FILTER (n.price > o.price) AS raised_count,
           cut_count / compared_count AS cut_share,
           median((o.price - n.price) / o.price) FILTER (n.price < o.price) AS median_cut_fraction
    FROM listings n JOIN listings o ON o.listing_id = n.listing_id AND o.date = n.date - 7
    WHERE n.price > 0 AND o.price > 0 GROUP BY 1, 2
"""
