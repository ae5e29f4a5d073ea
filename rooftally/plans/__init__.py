"""Job definitions, one package per domain.

In each package ``jobs`` holds the entry points, which take a session and a data directory, and the
other modules hold the DataFrame transformations. ``sql`` computes the same results independently
in DuckDB SQL, for cross-checking.
"""
