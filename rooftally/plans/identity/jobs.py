"""Entity resolution jobs over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.plans.identity import linkage, matching
from rooftally.sources.store import read_facts


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored street address into components and normalize it to standard postal form.

    Join the result to any table on ``street_address`` and match on ``standard_address`` instead.
    """
    return matching.address_dictionary(read_facts(spark, data_dir))


def near_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses in the same ZIP that differ by a single typo, which exact matching misses."""
    return matching.near_duplicate_addresses(read_facts(spark, data_dir))


def property_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster property ids into physical homes by shared parcels and addresses."""
    return matching.identity_clusters(read_facts(spark, data_dir))


def probabilistic_property_linkage(
    spark: SparkSession, data_dir: str, *, min_probability: float = 0.5
) -> DataFrame:
    """Link listings, contracts and sales of the same home, with a match probability per link.

    Missing ids, address typos and conflicting sizes lower the probability but do not prevent a link.
    """
    return linkage.link_records(read_facts(spark, data_dir), min_probability)
