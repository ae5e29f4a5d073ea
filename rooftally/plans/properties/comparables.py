"""Comparable sales: recent nearby sales used to price a listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import DateLike, date_literal
from rooftally.functions.geo import has_valid_coordinates
from rooftally.operators.filters import for_week, where_not_null
from rooftally.operators.nearest import NeighbourSearch


def find_comparable_sales(
    listings: DataFrame,
    solds: DataFrame,
    week: DateLike,
    count: int = 5,
    radius_m: int = 5000,
    months_back: int = 12,
) -> DataFrame:
    """For each listing in a week, find the nearest priced sales of other properties of the same type.

    Distances are whole metres. Ties are broken by latest sale, lowest property ID, then lowest
    price. Repeated reports are deduplicated. Listings with no sale within the radius are omitted.
    """
    property_cols = ["property_id", "type", "geo_lat", "geo_long"]
    subjects = where_not_null(for_week(listings, week), "type").filter(
        has_valid_coordinates()
    )
    last_day = date_literal(week)
    candidates = (
        where_not_null(solds, "type", "property_id")
        .filter(has_valid_coordinates() & (F.col("sold_price") > 0))
        .filter(
            F.col("sold_date").between(F.add_months(last_day, -months_back), last_day)
        )
        .select(*property_cols, "sold_date", "sold_price")
        .withColumnRenamed("property_id", "comp_property_id")
        .distinct()
    )
    search = NeighbourSearch(
        subject_id="listing_id",
        subject_owner="property_id",
        candidate_owner="comp_property_id",
        same="type",
        tie_order=[F.desc("sold_date"), F.asc("comp_property_id"), F.asc("sold_price")],
        count=count,
        radius_m=radius_m,
    )
    return search.run(subjects.select("listing_id", *property_cols), candidates).select(
        "listing_id",
        F.col("rank").alias("comp_rank"),
        "comp_property_id",
        "sold_date",
        "sold_price",
        "distance_m",
    )
