"""Pairwise search within groups, tiled to handle groups that are too large for one task."""

import itertools
import operator
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rooftally.operators.joins import lookup_join

TILE_SIDE_BYTES = 4 * 2**20
SIDE_ROWS = 1024


def search_groups(
    members_df: DataFrame,
    contents_df: DataFrame,
    search_fn: Callable[[list[dict], list[dict]], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Split each group into tiles and return the results of ``search_fn(queries, targets)`` on each.

    ``members_df`` has ``group``, ``key``, ``seeks`` (true for query rows) and ``bytes`` (content
    size). Content is joined from ``contents_df`` on their common columns. Each query is paired with
    each member of its group, including itself, in exactly one tile. Each side of a tile is limited
    to about ``SIDE_ROWS`` rows or ``TILE_SIDE_BYTES`` bytes, so a small group fits in one tile and
    a hot group is spread over many.
    """
    tile_fraction = F.greatest(F.col("bytes") / TILE_SIDE_BYTES, F.lit(1 / SIDE_ROWS))
    grid_sizes_df = members_df.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("seeks"), tile_fraction))).alias("height"),
        F.ceil(F.sum(tile_fraction)).alias("width"),
    )
    bucketed_df = lookup_join(
        members_df, grid_sizes_df.where("height > 0"), ["group"], "inner"
    ).withColumns(
        {
            "own_row": F.when(
                F.col("seeks"), F.pmod(F.xxhash64("key"), F.col("height"))
            ),
            "own_column": F.pmod(F.xxhash64("key"), F.col("width")),
        }
    )
    tiled_df = bucketed_df.withColumn("tile", F.explode(_tile_ids())).select(
        *members_df.drop("seeks", "bytes").columns,
        "tile",
        F.expr("tile div width <=> own_row").alias("seeks"),
        F.expr("tile % width = own_column").alias("sought"),
    )
    joined_df = tiled_df.join(
        contents_df, [name for name in contents_df.columns if name in tiled_df.columns]
    )
    result_type = to_arrow_type(StructType.fromDDL(columns))

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile_rows in itertools.groupby(
            rows, operator.itemgetter("group", "tile")
        ):
            tile_rows = list(tile_rows)
            queries, targets = (
                [row for row in tile_rows if row[role]] for role in ("seeks", "sought")
            )
            if queries and targets:
                yield from search_fn(queries, targets)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in itertools.batched(search_tiles(batches), 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(matches, result_type))

    partitioned_df = joined_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "key"
    )
    return partitioned_df.mapInArrow(search_partition, columns)


def _tile_ids() -> Column:
    """Return the tile IDs in a member's grid column, plus its grid row if it is a query."""
    width = F.col("width")
    row = F.col("own_row")
    column = F.col("own_column")
    column_tiles = F.sequence(column, column + (F.col("height") - 1) * width, width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    return F.when(F.col("seeks"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
