"""DuckDB SQL for the expected contents of a newly loaded store."""

from rooftally.schemas import FACT_TABLES, STORED_TABLES

STORE_CONTENTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, *,
           (SELECT count(*) FROM (DESCRIBE {name}))::INTEGER AS column_count
    FROM (
        SELECT {"date" if name in FACT_TABLES else "NULL::DATE"} AS date, count(*) AS row_count
        FROM {name} GROUP BY 1
        UNION ALL SELECT NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM {name})
    )
    """ for name in STORED_TABLES)
