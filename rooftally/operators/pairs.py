"""Pair generation within blocks, salting large blocks to spread their pairs across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.joins import broadcast_if_small, repartition_for_sort

SLICE_MEMBERS = 500

# Approximate number of members sampled per slice to estimate block sizes.
_COUNTED_PER_SLICE = 16


def pairs_within_blocks(
    members: DataFrame, node: str, block: str, with_itself: bool = True
) -> DataFrame:
    """Return distinct node pairs that share a block: ``a <= b`` if ``with_itself``, else ``a < b``.

    Each block is hashed into slices of about ``SLICE_MEMBERS`` nodes, and each pair of slices forms
    a tile that is joined independently. Block sizes are estimates and affect only partitioning.
    Both sides of the self-join reuse one shuffle, and members of small blocks are not replicated.
    """
    sample_stride = max(SLICE_MEMBERS // _COUNTED_PER_SLICE, 1)
    sampled = members.filter(F.pmod(F.xxhash64(block, node), sample_stride) == 0)
    estimated_slices = F.ceil(F.count("*") * sample_stride / SLICE_MEMBERS)
    slice_counts = sampled.groupBy(block).agg(estimated_slices.alias("slices"))
    num_slices = F.coalesce("slices", F.lit(1))
    # A tile's two slices are sides -1 and 1; a slice paired with itself is side 0.
    tile = F.least("own", "other") * num_slices + F.greatest("own", "other")
    side = F.signum(F.col("own") - F.col("other")).cast("byte")
    salted = (
        members.join(
            broadcast_if_small(slice_counts.filter("slices > 1")), block, "left"
        )
        .withColumn("own", F.pmod(F.xxhash64(node), num_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .select(
            block,
            F.zeroifnull(tile).alias("tile"),
            F.zeroifnull(side).alias("side"),
            node,
        )
    )
    salted = repartition_for_sort(salted, members.count(), block, "tile")
    left, right = (salted.toDF(block, "tile", f"side_{name}", name) for name in "ab")
    pairs = left.join(right.hint("merge"), [block, "tile"]).filter(
        "side_a + side_b = 0"
    )
    return (
        pairs.filter("a <= b" if with_itself else "a < b").select("a", "b").distinct()
    )
