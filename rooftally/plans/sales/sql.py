"""DuckDB reference queries for the sales reports with default parameters."""

from rooftally.plans.sql_fragments import (
    normalize_text_sql,
    join_metros_sql,
    month,
    sale_to_list_ratio_sql,
)

_SOLD_MONTH = month("sold_date") + " AS sold_month"
_TYPED_SALES = (
    f"{join_metros_sql('solds')} WHERE sold_date IS NOT NULL AND type IS NOT NULL"
)

SOLDS_SUMMARY = f"""
    SELECT {_SOLD_MONTH}, market_name, type, median(sold_price::DOUBLE) AS median_sold_price,
           count(*) AS sold_count,
           avg({sale_to_list_ratio_sql()}) FILTER ({sale_to_list_ratio_sql()} BETWEEN 0.5 AND 2.0) AS average_sale_to_list_ratio
    FROM {_TYPED_SALES} GROUP BY 1, 2, 3
"""

TOP_MARKET_SUMMARY = f"""
    SELECT {_SOLD_MONTH}, market_name, type, median(sold_price::DOUBLE) AS median_sold_price,
           count(*) AS sold_count
    FROM {_TYPED_SALES} AND display_name <> '' GROUP BY 1, 2, 3
"""

UNBOUNDED_SUMMARY = f"""
    SELECT {_SOLD_MONTH}, market_name, type, count(*) AS sold_count,
           median(sold_price::DOUBLE) AS median_sold_price,
           avg({sale_to_list_ratio_sql()}) AS average_sale_to_list_ratio
    FROM {_TYPED_SALES} AND mapped GROUP BY 1, 2, 3
"""

SOLD_COUNTS_BY_MONTH = f"""
    SELECT {_SOLD_MONTH}, count(*) AS sold_count FROM {join_metros_sql("solds")}
    WHERE sold_date IS NOT NULL GROUP BY 1
"""

SOLDS_BY_METRO = f"""
    SELECT * EXCLUDE (display_name, market_name, mapped), {sale_to_list_ratio_sql()} AS sale_to_list_price_ratio
    FROM {join_metros_sql("solds")} WHERE metro ILIKE '%harbor%'
"""

DATE_HISTOGRAMS = """
    SELECT 'listed_on' AS milestone, listed_on AS day, count(*) AS count FROM solds
    WHERE listed_on IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'pending_on', pending_on, count(*) FROM solds WHERE pending_on IS NOT NULL GROUP BY 2
"""

MILESTONE_COUNTS = """
    SELECT date, count(listed_on) AS listed_on_count, count(pending_on) AS pending_on_count
    FROM solds GROUP BY 1
"""

MARKET_PRICE_TREND = f"""
    WITH sales AS (
        SELECT metro, date_trunc('month', sold_date) AS month, sold_price FROM {join_metros_sql("solds")}
        WHERE type = 'single_family' AND sold_date IS NOT NULL AND sold_price > 0
    ),
    rolling AS (
        SELECT m.metro, m.month, count(*) FILTER (s.month = m.month) AS sold_count,
               median(s.sold_price::DOUBLE) AS price
        FROM (SELECT DISTINCT metro, month FROM sales) m
        JOIN sales s ON s.metro = m.metro AND s.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month
        GROUP BY 1, 2
    )
    SELECT r.metro, {month("r.month")} AS sold_month, r.sold_count,
           r.price AS rolling_median_price, r.price / y.price AS year_over_year_ratio
    FROM rolling r LEFT JOIN rolling y ON y.metro = r.metro AND y.month = r.month - INTERVAL 1 YEAR
"""

SALES_ROLLUP = f"""
    SELECT grouping(sold_month, state, type)::INTEGER AS level, sold_month, state, type,
           count(*) AS sold_count, sum(sold_price)::BIGINT AS total_sold_price,
           median(sold_price::DOUBLE) AS median_sold_price
    FROM (SELECT *, {_SOLD_MONTH} FROM solds WHERE sold_date IS NOT NULL)
    GROUP BY CUBE (sold_month, state, type) HAVING count(*) > 0
"""

VALUATION_ACCURACY = f"""
    SELECT {_SOLD_MONTH}, state, count(*) AS sold_count,
           count(*) FILTER (abs(error) <= 0.1) / count(*) AS share_within_tolerance,
           median(error) AS median_error, median(abs(error)) AS median_absolute_error
    FROM (SELECT *, (estimated_value - sold_price) / sold_price AS error FROM solds)
    WHERE sold_date IS NOT NULL AND sold_price > 0
      AND estimated_value > 0 AND isfinite(estimated_value)
    GROUP BY 1, 2
"""

TOP_OFFICES = f"""
    WITH offices AS (
        SELECT metro, {normalize_text_sql("agent_office")} AS office, count(*) AS sold_count,
               sum(sold_price)::BIGINT AS total_sold_price
        FROM {join_metros_sql("solds")} WHERE office IS NOT NULL GROUP BY 1, 2
    )
    SELECT metro,
           row_number() OVER (PARTITION BY metro ORDER BY sold_count DESC, office)::INTEGER
               AS office_rank,
           office, sold_count, total_sold_price,
           sold_count / sum(sold_count) OVER (PARTITION BY metro) AS market_share
    FROM offices QUALIFY office_rank <= 5
"""

SALE_TIMING = f"""
    WITH spans AS (
        SELECT {_SOLD_MONTH}, state, pending_on - listed_on AS to_contract,
               sold_date - pending_on AS to_close, sold_date - listed_on AS total,
               coalesce(to_contract < 0 OR to_close < 0 OR total < 0, false) AS out_of_order
        FROM solds WHERE sold_date IS NOT NULL
    )
    SELECT sold_month, state, count(*) AS sold_count,
           count(*) FILTER (out_of_order) AS out_of_order_count,
           median(to_contract::DOUBLE) FILTER (NOT out_of_order) AS median_days_to_contract,
           median(to_close::DOUBLE) FILTER (NOT out_of_order) AS median_days_to_close,
           median(total::DOUBLE) FILTER (NOT out_of_order) AS median_days_total
    FROM spans GROUP BY 1, 2
"""

REPORTING_LAG = f"""
    WITH sales AS (
        SELECT sold_date, min(date) - sold_date AS lag FROM solds
        WHERE property_id IS NOT NULL AND sold_date IS NOT NULL GROUP BY property_id, sold_date
    ),
    counts AS (
        SELECT {_SOLD_MONTH}, (lag // 7)::INTEGER AS lag_weeks, count(*) AS sale_count
        FROM sales WHERE lag >= 0 GROUP BY 1, 2
    )
    SELECT *, sum(sale_count) OVER (PARTITION BY sold_month ORDER BY lag_weeks)
              / sum(sale_count) OVER (PARTITION BY sold_month) AS cumulative_share
    FROM counts
"""

REPEAT_SALE_PAIRS = """
    WITH sales AS (
        SELECT property_id, sold_date, sold_price FROM solds
        WHERE property_id IS NOT NULL AND sold_date IS NOT NULL AND sold_price > 0
        QUALIFY row_number() OVER (
            PARTITION BY property_id, sold_date ORDER BY date DESC, sold_price DESC
        ) = 1
    )
    SELECT s.*, p.sold_date AS previous_sold_date, p.sold_price AS previous_price,
           (s.sold_date - p.sold_date)::INTEGER AS days_held,
           s.sold_price / p.sold_price AS price_ratio
    FROM sales s ASOF JOIN sales p ON s.property_id = p.property_id AND s.sold_date > p.sold_date
"""
