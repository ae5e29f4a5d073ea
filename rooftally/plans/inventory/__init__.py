"""Housing inventory reports: counts, asking prices and week-over-week changes."""
