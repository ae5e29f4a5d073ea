"""Repair historical data: fix malformed codes, deduplicate sales and backfill missing data."""
