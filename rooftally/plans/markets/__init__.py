"""Maintain the ZIP-to-metro mapping and the display names that define the top markets."""
