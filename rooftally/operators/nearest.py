"""Exact k-nearest-neighbour search on the globe, with a radius that adapts to candidate density.

Space is recursively subdivided into cubes, as in an octree. A fixed grid would compare all pairs
of points within a city; instead the search takes three steps per subject:

1. Bound the search radius using the adjacent candidates on a Z-order curve.
2. Enumerate the cubes of about that size that intersect the radius.
3. Replace each cube that still has too many candidates with its child cubes within the radius.

Distances are computed only for candidates in the remaining cubes, and only those within the radius
are ranked, which is about the same number at any density. Cubes are three-dimensional, so the
poles and the date line need no special handling.
"""

import functools
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.geo import EARTH_RADIUS_M, cartesian_m, great_circle_m
from rooftally.operators.joins import (
    broadcast_if_small,
    union_by_name,
    shuffle_partition_count,
)
from rooftally.operators.ranking import top_per_group
from rooftally.session import materialize, materialize_as_table

_AXES = "xyz"
_CUBE_KEYS = ["_cube_x", "_cube_y", "_cube_z", "_level"]

# Distances are ranked in whole metres, so a candidate up to a metre further away may still tie.
_TIE_MARGIN_M = 1.01

# Shifts and masks, applied in order, that spread a 21-bit integer over every third bit.
_MORTON_SHIFT_MASKS = [
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
]


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each subject's ``count`` nearest candidates within ``radius_m``.

    Both inputs have ``geo_lat``, ``geo_long`` and the join key named by ``same``. A candidate never
    matches a subject with the same owner. ``tie_order`` breaks ties between distances rounded to
    whole metres. A cube with more than ``crowd`` candidates counts as dense and is subdivided.
    """

    subject_id: str
    subject_owner: str
    candidate_owner: str
    same: str
    tie_order: Sequence[Column]
    count: int
    radius_m: int
    crowd: int = 512

    def run(self, subjects: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each match's subject id, candidate columns, ``distance_m`` and 1-based ``rank``."""
        pruned = materialize(self._contenders(candidates))
        subjects = subjects.select(
            self.subject_id,
            self.subject_owner,
            self.same,
            F.col("geo_lat").alias("_lat"),
            F.col("geo_long").alias("_long"),
        )
        joined = self._visit(self._with_reach(materialize(subjects), pruned), pruned)

        # The difference in latitude alone rules out most candidates, without any trigonometry.
        lat_distance = EARTH_RADIUS_M * F.radians(
            F.abs(F.col("geo_lat") - F.col("_lat"))
        )
        distance = great_circle_m("_lat", "_long", "geo_lat", "geo_long")
        pairs = (
            joined.filter(
                (lat_distance <= F.col("_reach")) & (distance <= F.col("_reach"))
            )
            .filter(~F.col(self.subject_owner).eqNullSafe(F.col(self.candidate_owner)))
            .withColumn("distance_m", F.round(distance).cast("int"))
            .select(self.subject_id, *candidates.columns, "distance_m")
        )
        order_by = ["distance_m", *self.tie_order]
        nearest = top_per_group(pairs, [self.subject_id], order_by, self.count, "rank")
        return nearest.filter(F.col("distance_m") <= self.radius_m)

    @property
    def _widest_reach(self) -> float:
        return self.radius_m + _TIE_MARGIN_M

    @property
    def _deepest_level(self) -> int:
        """The level whose cubes are between one and two metres wide."""
        return math.floor(math.log2(2 * self._widest_reach))

    def _side(self) -> Column:
        return 2 * self._widest_reach / F.expr("shiftleft(1, _level)")

    def _contenders(self, candidates: DataFrame) -> DataFrame:
        """Prune candidates that cannot be among any subject's nearest neighbours.

        Candidates at the same location are ranked by ``tie_order`` alone. Keeping ``count`` per
        owner and ``2 * count`` per location is enough, because a subject excludes only one owner.
        """
        location_keys = ["geo_lat", "geo_long", self.same]
        owner_keys = [*location_keys, self.candidate_owner]
        top_per_owner = top_per_group(
            candidates, owner_keys, self.tie_order, self.count, "_rank"
        )
        return top_per_group(
            top_per_owner, location_keys, self.tie_order, 2 * self.count, "_rank"
        ).drop("_rank")

    def _placed(self, candidates: DataFrame, level: Column) -> DataFrame:
        """Add ``_level`` and each candidate's cube coordinates at that level."""
        cube_cols = {
            f"_cube_{a}": F.floor(F.col(f"_at_{a}") / self._side()) for a in _AXES
        }
        with_coords = candidates.withColumns(
            _cartesian_columns("_at", "geo_lat", "geo_long")
        )
        return with_coords.withColumn("_level", level).withColumns(cube_cols)

    def _describe_cubes(self, indexed: DataFrame) -> DataFrame:
        """Compute each cube's candidate count, bounding box and ``_enough`` flag.

        A cube with more than ``count`` distinct owners has enough candidates for any subject.
        Hashing owners into a bitmap can only undercount, and saves a shuffle over an exact count.
        """
        owner_hash = F.hash(self.candidate_owner)
        num_words = self.count // 32 + 1
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(owner_hash, 64)
        )
        word_index = F.pmod(F.shiftright(owner_hash, 6), num_words)
        owner_count = sum(
            F.bit_count(F.bit_or(F.when(word_index == i, mask).otherwise(0)))
            for i in range(num_words)
        )
        return indexed.groupBy(*_CUBE_KEYS, self.same).agg(
            F.count("*").alias("_size"),
            (owner_count > self.count).alias("_enough"),
            *[F.min(f"_at_{a}").alias(f"_low_{a}") for a in _AXES],
            *[F.max(f"_at_{a}").alias(f"_high_{a}") for a in _AXES],
        )

    def _with_reach(self, subjects: DataFrame, candidates: DataFrame) -> DataFrame:
        """Add ``_reach``, a search radius guaranteed to contain all of the subject's results.

        Any ``count`` eligible candidates give an upper bound, and nearby ones give a tight one. The
        Z-order curve is therefore split into small chunks twice, offset by half a chunk.
        """
        fields = {"owner": self.candidate_owner, **{a: f"_at_{a}" for a in _AXES}}
        candidate_struct = F.struct(
            *[F.col(column).alias(name) for name, column in fields.items()]
        )
        subject_points = subjects.withColumnsRenamed(
            {"_lat": "geo_lat", "_long": "geo_long"}
        )
        candidate_points = candidates.select(
            self.same, self.candidate_owner, "geo_lat", "geo_long"
        )
        df = union_by_name(
            [subject_points.withColumn("_asks", F.lit(True)), candidate_points]
        )
        df = _partition_by_z_order(df, self.same).withColumn(
            "_offer", F.when(F.isnull("_asks"), candidate_struct)
        )

        partition_keys = ["_stretch", self.same]
        chunk_size = 4 * (self.count + 1)
        running_window = Window.partitionBy(*partition_keys).orderBy(
            "_curve", "geo_lat", "geo_long"
        )
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = df.withColumn("_passed", F.count("_offer").over(running_window))

        def distance_to(candidate: Column) -> Column:
            chord_m = _euclidean_norm([candidate[a] - F.col(f"_at_{a}") for a in _AXES])
            same_owner = candidate["owner"].eqNullSafe(F.col(self.subject_owner))
            return F.coalesce(F.when(~same_owner, chord_m), F.lit(math.inf))

        upper_bounds = []
        for offset in (0, chunk_size // 2):
            chunk_window = Window.partitionBy(
                *partition_keys, F.floor((F.col("_passed") + offset) / chunk_size)
            )
            df = df.withColumn("_run", F.collect_list("_offer").over(chunk_window))
            kth_distance = F.get(
                F.sort_array(F.transform("_run", distance_to)), self.count - 1
            )
            df = df.withColumn(
                f"_proof_{offset}", F.when(F.col("_asks"), kth_distance)
            ).drop("_run")
            upper_bounds.append(_search_radius_with_ties(F.col(f"_proof_{offset}")))
        df = df.filter("_asks").withColumnsRenamed(
            {"geo_lat": "_lat", "geo_long": "_long"}
        )
        radius = F.least(*upper_bounds, F.lit(self._widest_reach)).alias("_reach")
        return materialize_as_table(df.select(*subjects.columns, radius))

    def _visit(self, subjects: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join each subject to the candidates in every cube it needs to search.

        Subjects start only at even levels, because every candidate is replicated at each starting
        level. Below that, only the candidates in dense cubes are indexed again.
        """
        radius_level = F.floor(
            F.log2(2 * self._widest_reach / F.col("_reach")) - 0.5
        ).cast("int")
        start_level = F.least(radius_level, F.lit(self._deepest_level)).bitwiseAND(-2)
        subject_coords = _cartesian_columns("_from", "_lat", "_long")
        probes = subjects.withColumn("_level", start_level).withColumns(subject_coords)
        indexed = self._placed(
            candidates, F.explode(F.lit(_collect_levels(probes)).cast("array<int>"))
        )
        for axis in _AXES:
            centre, radius = F.col(f"_from_{axis}"), F.col("_reach")
            first, last = (
                F.floor(end / self._side())
                for end in (centre - radius, centre + radius)
            )
            probes = probes.withColumn(
                f"_cube_{axis}", F.explode(F.sequence(first, last))
            )

        join_keys, pair_dfs = [*_CUBE_KEYS, self.same], []
        while True:
            sizes = (
                indexed.filter(F.col("_level") < self._deepest_level)
                .groupBy(join_keys)
                .count()
            )
            dense_cubes = broadcast_if_small(
                sizes.filter(F.col("count") > self.crowd).select(join_keys)
            )
            leaf_probes, leaf_candidates = (
                df.join(dense_cubes, join_keys, "anti") for df in (probes, indexed)
            )
            pair_dfs.append(leaf_probes.join(leaf_candidates, join_keys))
            dense_probes = probes.join(dense_cubes, join_keys, "semi").select(
                *subjects.columns, *_CUBE_KEYS
            )
            dense_probes = materialize_as_table(dense_probes)
            if dense_probes.isEmpty():
                return union_by_name(pair_dfs)
            cubes_to_split = broadcast_if_small(
                dense_probes.select(join_keys).distinct()
            )
            dense_candidates = indexed.join(cubes_to_split, join_keys, "semi").select(
                *candidates.columns, "_level"
            )
            indexed = self._placed(
                materialize_as_table(dense_candidates), F.col("_level") + 1
            )
            child_probes = (
                _explode_child_cubes(dense_probes)
                .join(self._describe_cubes(indexed), join_keys)
                .withColumns(subject_coords)
            )
            child_probes = self._with_closer_reach(child_probes).filter(
                _min_distance_to_box() <= F.col("_reach")
            )
            probes = materialize_as_table(child_probes.select(dense_probes.columns))

    def _with_closer_reach(self, child_probes: DataFrame) -> DataFrame:
        """Tighten the search radius where one child cube has enough candidates for the subject."""
        upper_bound = F.when(
            F.col("_enough"), _search_radius_with_ties(_max_distance_to_box())
        )
        tightest_bound = F.min(upper_bound).over(Window.partitionBy(self.subject_id))
        return child_probes.withColumn("_reach", F.least("_reach", tightest_bound))


def _cartesian_columns(prefix: str, latitude: str, longitude: str) -> dict[str, Column]:
    return dict(zip((f"{prefix}_{a}" for a in _AXES), cartesian_m(latitude, longitude)))


def _search_radius_with_ties(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance and add the tie margin."""
    return 2 * EARTH_RADIUS_M * F.asin(chord_m / (2 * EARTH_RADIUS_M)) + _TIE_MARGIN_M


def _partition_by_z_order(df: DataFrame, join_key: str) -> DataFrame:
    """Range-partition by ``join_key`` and Z-order, adding the partition id as ``_stretch``.

    Rows at the same location may span several partitions.
    """
    num_partitions = shuffle_partition_count(df, df.count())
    partitioned = _add_z_order(df).repartitionByRange(
        num_partitions, join_key, "_curve", F.hash(*df.columns)
    )
    with_partition_id = partitioned.select(
        *df.columns, F.spark_partition_id().alias("_stretch")
    )
    return _add_z_order(with_partition_id.repartitionById(num_partitions, "_stretch"))


def _add_z_order(df: DataFrame) -> DataFrame:
    """Add Cartesian coordinates and ``_curve``, the Z-order index of the row's six-metre cube."""
    df = df.withColumns(_cartesian_columns("_at", "geo_lat", "geo_long"))
    bits = {
        f"_bits_{a}": F.floor((F.col(f"_at_{a}") / EARTH_RADIUS_M + 1) * 2**20)
        for a in _AXES
    }
    df = df.withColumns(bits)
    for shift, mask in _MORTON_SHIFT_MASKS:
        df = df.withColumns(
            {n: F.expr(f"({n} | ({n} << {shift})) & {mask}") for n in bits}
        )
    morton_code = F.expr("_bits_x | shiftleft(_bits_y, 1) | shiftleft(_bits_z, 2)")
    return df.withColumn("_curve", morton_code).drop(*bits)


def _collect_levels(df: DataFrame) -> list[int]:
    return sorted(level for (level,) in df.select("_level").distinct().collect())


def _explode_child_cubes(df: DataFrame) -> DataFrame:
    """Explode each row into eight, one per child cube at the next level."""
    for axis in _AXES:
        first_child = 2 * F.col(f"_cube_{axis}")
        df = df.withColumn(
            f"_cube_{axis}", F.explode(F.array(first_child, first_child + 1))
        )
    return df.withColumn("_level", F.col("_level") + 1)


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(functools.reduce(operator.add, [x * x for x in components]))


def _box_offsets() -> list[tuple[Column, Column]]:
    """Return the subject's signed offsets below the box minimum and above its maximum, per axis."""
    return [
        (
            F.col(f"_low_{a}") - F.col(f"_from_{a}"),
            F.col(f"_from_{a}") - F.col(f"_high_{a}"),
        )
        for a in _AXES
    ]


def _min_distance_to_box() -> Column:
    return _euclidean_norm(
        [F.greatest(below, above, F.lit(0.0)) for below, above in _box_offsets()]
    )


def _max_distance_to_box() -> Column:
    return _euclidean_norm([F.least(below, above) for below, above in _box_offsets()])
