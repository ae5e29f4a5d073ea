"""Data quality checks for stored tables: volume, freshness, completeness and consistency."""
