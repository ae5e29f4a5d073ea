"""DuckDB SQL for the models that have an exact, deterministic result."""

from rooftally.plans.sql_fragments import month

OUTLIER_BOUNDS = """
    WITH RECURSIVE clipped AS (
        SELECT state, type, count(*) AS sold_count, list(sold_price) AS kept, 0 AS round_count
        FROM solds WHERE sold_price > 0 GROUP BY 1, 2
        UNION ALL
        SELECT state, type, sold_count, remaining, round_count + 1
        FROM (
            SELECT *, [p FOR p IN kept IF abs(ln(p) - mean) <= 3 * deviation + 1e-9] AS remaining
            FROM (
                SELECT *, list_avg([ln(p) FOR p IN kept]) AS mean,
                       list_stddev_pop([ln(p) FOR p IN kept]) AS deviation
                FROM clipped
            )
        )
        WHERE len(remaining) < len(kept)
    )
    SELECT state, type, sold_count, len(kept) AS kept_count, list_min(kept) AS lowest_kept,
           list_max(kept) AS highest_kept, round_count
    FROM clipped QUALIFY round_count = max(round_count) OVER (PARTITION BY state, type)
"""

SALES_NOWCAST = f"""
    WITH sales AS (
        SELECT sold_date, min(date) - sold_date AS lag,
               (SELECT max(date) FROM solds) - sold_date AS age
        FROM solds WHERE property_id IS NOT NULL GROUP BY property_id, sold_date HAVING lag >= 0
    ),
    recent AS (
        SELECT sold_date,
               (SELECT avg((m.lag <= r.age)::INTEGER) FROM sales m
                WHERE m.age BETWEEN 182 AND 546 AND dayofweek(m.sold_date) = dayofweek(r.sold_date)
               ) AS completeness
        FROM sales r WHERE age BETWEEN 0 AND 181
    )
    SELECT {month("sold_date")} AS sold_month, count(*) AS reported_count,
           sum(coalesce(1 / nullif(completeness, 0), 1)) AS expected_count
    FROM recent GROUP BY 1
"""
