"""Readers and writers for stored tables, CSV feeds and exported reports."""
