"""DuckDB SQL for the display-rule report."""

from rooftally.plans.sql_fragments import trim_sql

RULE_MATCHES_METRO = f"""
    {trim_sql("r.msa_name")} IS NOT NULL AND lower(m.metro) LIKE '%' || lower(r.msa_name) || '%'
"""

RULE_DISPLAY_NAME = f"if({trim_sql('r.display_name')} IS NULL, NULL, r.display_name)"

DISPLAY_RULE_MATCHES = f"""
    SELECT rule_no, msa_name, {RULE_DISPLAY_NAME} AS display_name,
           (SELECT count(*) FROM zip_to_metro m WHERE {RULE_MATCHES_METRO}) AS rows_updated
    FROM metro_display_rules r WHERE {trim_sql("r.msa_name")} IS NOT NULL
"""
