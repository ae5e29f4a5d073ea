"""DuckDB reference queries for the withdrawal reports with default parameters."""

from rooftally.plans.sql_fragments import join_metros_sql

_SINGLE_FAMILY = "type = 'single_family'"

_RATE_AGGREGATES = """
    count(*) AS prior_week_listings,
    count(*) FILTER (withdrawn) AS withdrawn_count,
    round_even(count(*) FILTER (withdrawn) / count(*) * 100 * 100, 0) / 100
        AS withdrawal_percentage
"""

_TOP_METROS = "(SELECT metro FROM zip_to_metro WHERE display_name <> '')"


def flag_withdrawals_sql(
    type_filter: str = _SINGLE_FAMILY,
    listings: str = "listings",
    pendings: str = "pendings",
) -> str:
    """Build a subquery flagging listings as ``withdrawn`` if not listed or pending a week later."""
    next_week_condition = (
        f"{type_filter} AND n.date = l.date + 7 AND n.property_id = l.property_id"
    )
    return f"""(
        SELECT l.*, l.property_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM {listings} n WHERE {next_week_condition})
               AND NOT EXISTS (SELECT 1 FROM {pendings} n WHERE {next_week_condition}) AS withdrawn
        FROM {listings} l WHERE {type_filter}
    )"""


def withdrawal_history_sql(listings: str, pendings: str) -> str:
    """Build the per-state withdrawal history query for the given listings and pendings tables."""
    return f"""
        SELECT w.date + 7 AS date, state, {_RATE_AGGREGATES}
        FROM {flag_withdrawals_sql(_SINGLE_FAMILY, listings, pendings)} w
        WHERE w.date + 7 IN (SELECT date FROM {listings})
        GROUP BY 1, 2
    """


WITHDRAWN_LISTINGS = f"""
    SELECT * EXCLUDE (withdrawn, market_name, mapped) FROM {join_metros_sql(flag_withdrawals_sql())}
    WHERE date = DATE '2025-12-26' AND withdrawn
"""

WITHDRAWALS_BY_STATE = f"""
    WITH prior AS (SELECT * FROM {flag_withdrawals_sql()} WHERE date = DATE '2025-12-26'),
    placed AS {join_metros_sql("prior")},
    selected AS (
        SELECT '' AS market, state, withdrawn FROM prior
        UNION ALL
        SELECT 've', state, withdrawn FROM prior WHERE upper(state) = 'VE'
        UNION ALL
        SELECT 'harbor|falls', state, withdrawn AND listing_id IN (
            SELECT listing_id FROM placed WHERE regexp_matches(metro, 'harbor|falls', 'i')
        ) FROM prior
        UNION ALL
        SELECT 'top50', state, withdrawn AND listing_id IN (
            SELECT listing_id FROM placed WHERE mapped AND metro IN {_TOP_METROS}
        ) FROM prior
    )
    SELECT market, state, {_RATE_AGGREGATES} FROM selected
    GROUP BY 1, 2 HAVING market <> 'top50' OR bool_or(withdrawn)
"""

WITHDRAWALS_BY_METRO = f"""
    WITH placed AS (SELECT * FROM {join_metros_sql(flag_withdrawals_sql())} WHERE date = DATE '2025-12-26'),
    selected AS (
        SELECT '' AS market, metro, withdrawn FROM placed
        UNION ALL
        SELECT 've', metro, withdrawn AND upper(state) = 'VE' FROM placed
        UNION ALL
        SELECT 'harbor|falls', metro, withdrawn FROM placed
        WHERE regexp_matches(metro, 'harbor|falls', 'i')
    )
    SELECT market, metro, {_RATE_AGGREGATES} FROM selected GROUP BY 1, 2
"""

TOP_MARKET_WITHDRAWALS = f"""
    WITH by_metro AS (
        SELECT metro, {_RATE_AGGREGATES} FROM {join_metros_sql(flag_withdrawals_sql("true"))}
        WHERE date = DATE '2025-12-26' AND mapped GROUP BY 1
    )
    SELECT metro, display_name, prior_week_listings, withdrawn_count, withdrawal_percentage
    FROM by_metro
    JOIN (SELECT DISTINCT metro, display_name FROM zip_to_metro WHERE display_name <> '')
    USING (metro)
"""

WITHDRAWAL_HISTORY = withdrawal_history_sql("listings", "pendings")

WITHDRAWAL_HISTORY_BY_METRO = f"""
    SELECT w.date + 7 AS date, metro, {_RATE_AGGREGATES} FROM {join_metros_sql(flag_withdrawals_sql())} w
    WHERE w.date + 7 IN (SELECT date FROM listings)
    GROUP BY 1, 2
"""

WITHDRAWAL_OUTCOMES = f"""
    WITH gone AS (
        SELECT DISTINCT w.date + 7 AS date, property_id FROM {flag_withdrawals_sql("true")} w
        WHERE withdrawn AND w.date + 7 IN (SELECT date FROM listings)
    ),
    events AS (
        SELECT property_id, sold_date AS day, 1 AS rank, 'sold' AS name, -7 AS earliest FROM solds
        UNION ALL SELECT property_id, date, 2, 'pending', 1 FROM pendings
        UNION ALL SELECT property_id, date, 3, 'relisted', 1 FROM listings
    )
    SELECT g.date, g.property_id, coalesce(e.name, 'off_market') AS outcome,
           e.day AS outcome_date, (e.day - g.date)::INTEGER AS days_to_outcome
    FROM gone g LEFT JOIN events e ON e.property_id = g.property_id AND e.day - e.earliest >= g.date
    QUALIFY row_number() OVER (PARTITION BY g.date, g.property_id ORDER BY e.day, e.rank) = 1
"""
