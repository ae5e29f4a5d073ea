"""Deterministic rules for matching a property across address variants and ids."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.addresses import address_key_columns
from rooftally.functions.text import clean_text, repair_code
from rooftally.operators.components import connected_components, build_star_edges
from rooftally.operators.edits import one_edit_pairs
from rooftally.operators.filters import where_not_null
from rooftally.operators.joins import lookup_join, union_by_name, union_with_source
from rooftally.plans.identity.postal import standardize
from rooftally.plans.quality.values import build_stage_count_columns
from rooftally.session import materialize


def address_dictionary(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw address with its row count per stage and its postal components."""
    raw_addresses = union_with_source(
        {name: df.select("street_address") for name, df in facts.items()}
    )
    grouped = where_not_null(raw_addresses, "street_address").groupBy("street_address")
    return standardize(grouped.agg(*build_stage_count_columns()))


def near_duplicate_addresses(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return pairs of normalized addresses with the same ZIP and house number at edit distance 1."""
    raw_addresses = union_by_name(
        df.select("zip", "street_address") for df in facts.values()
    ).distinct()
    normalized = raw_addresses.withColumns(address_key_columns()).select(
        "zip", "address"
    )
    addresses = materialize(normalized.distinct())
    candidates = where_not_null(addresses, "zip", "address").withColumn(
        "house_number", F.substring_index("address", " ", 1)
    )
    return one_edit_pairs(candidates, ["zip", "house_number"], "address").drop(
        "house_number"
    )


def identity_clusters(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return every property id with its cluster id (the smallest member id) and cluster size.

    Ids are linked transitively by a shared parcel within a county or a shared address within a
    ZIP. Addresses with the placeholder house number 0 are not used as match keys.
    """
    match_keys = materialize(_property_match_keys(facts))
    components = connected_components(
        build_star_edges(match_keys, "property_id", "key")
    )
    components = components.toDF("property_id", "cluster_id")
    sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = (
        match_keys.select("property_id")
        .distinct()
        .join(components, "property_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "property_id"))
    )
    return lookup_join(members, sizes, ["cluster_id"]).fillna({"cluster_size": 1})


def _property_match_keys(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the parcel and address match keys of each property id; incomplete keys are null."""
    columns = [
        "property_id",
        "county_fips_code",
        "parcel_number",
        "zip",
        "street_address",
    ]
    locations = (
        union_by_name(
            where_not_null(df, "property_id").select(columns) for df in facts.values()
        )
        .distinct()
        .withColumns(address_key_columns())
        .withColumn("county", repair_code("county_fips_code"))
        .withColumn("parcel", clean_text("parcel_number"))
    )

    def build_key(area_col: str, value_col: str) -> Column:
        # The length prefix disambiguates the two parts; the column name distinguishes key types.
        key = F.concat_ws(
            " ", F.length(value_col), value_col, area_col, F.lit(value_col)
        )
        return F.when(F.col(area_col).isNotNull() & F.col(value_col).isNotNull(), key)

    has_house_number = ~F.col("address").startswith("0 ")
    keys = F.array(
        build_key("county", "parcel"),
        F.when(has_house_number, build_key("zip", "address")),
    )
    return locations.select("property_id", F.explode(keys).alias("key"))
