"""Weekly housing-market analytics on Spark: listings, pending contracts and completed sales."""

__version__ = "0.1.0"
