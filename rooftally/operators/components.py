"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
takes a polylogarithmic number of iterations regardless of graph diameter, and the edge count never
grows. Each step is a min aggregation and a join, so no adjacency list is collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.joins import lookup_join
from rooftally.session import materialize_as_table


def build_star_edges(
    memberships_df: DataFrame, node_col: str, key_col: str
) -> DataFrame:
    """Connect each node to the smallest node with the same key: n - 1 edges instead of all pairs."""
    roots_df = (
        memberships_df.groupBy(key_col)
        .agg(F.min(node_col).alias("root"), F.max(node_col).alias("largest"))
        .filter(F.col("root") < F.col("largest"))
    )
    return lookup_join(memberships_df, roots_df, [key_col], "inner").select(
        F.col(node_col).alias("node"), "root"
    )


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    larger_node = F.greatest(*input_edges_df.columns)
    smaller_node = F.least(*input_edges_df.columns)
    edges_df = materialize_as_table(
        input_edges_df.select(larger_node.alias("node"), smaller_node.alias("root"))
        .filter("node > root")
        .distinct()
    )
    while True:
        next_edges_df = _small_star(_large_star(edges_df))
        deduplicated_df = next_edges_df.groupBy("node", "root").agg(
            F.bool_or("moved").alias("moved")
        )
        next_edges_df = materialize_as_table(deduplicated_df)
        edges_df = next_edges_df.drop("moved")
        if next_edges_df.filter("moved").isEmpty():
            return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    parents_df = _smallest_neighbours(edges_df).withColumnRenamed("node", "root")
    return lookup_join(edges_df, parents_df, ["root"]).select(
        "node",
        F.coalesce("smallest", "root").alias("root"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reattach other smaller neighbours there."""
    needs_reattach = F.col("root") != F.col("smallest")
    return lookup_join(
        edges_df, _smallest_neighbours(edges_df), ["node"], "inner"
    ).select(
        F.when(needs_reattach, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("smallest").alias("root"),
        (F.col("moved") | needs_reattach).alias("moved"),
    )


def _smallest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
