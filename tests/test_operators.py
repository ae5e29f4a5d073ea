"""Compare distributed operators with brute force on inputs that exercise large-scale code paths."""

import collections
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from rooftally.operators import joins, medians
from rooftally.operators.components import connected_components
from rooftally.operators.edits import one_edit_pairs
from rooftally.operators.nearest import NeighbourSearch
from rooftally.operators.ranking import add_group_row_number, top_per_group
from tests.awkward_data import HOUSE_SIGN
from tests.comparison import (
    assert_same_rows,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.tables import create_df


@pytest.mark.parametrize("gather_limit", [0, 100, 10_000])
def test_medians_are_exact_for_any_gather_limit(spark, monkeypatch, gather_limit):
    monkeypatch.setattr(medians, "GATHER_LIMIT", gather_limit)
    rng = random.Random(1)
    groups = {
        "narrow": [1 + rng.random() / 1000 for _ in range(1000)],
        "signed": [rng.uniform(-1e12, 1e12) for _ in range(501)],
        "repeats": [float(rng.randint(-1, 2)) for _ in range(400)],
        "far apart": [0.0, 0.0, 1e18, 1e18, None],
        "no values": [None],
        None: [100.0, 201.0, None],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    summary_df = medians.aggregate_with_medians(
        create_df(spark, rows, "key string, value double"),
        ["key"],
        [F.count("*").alias("rows")],
        {"plain": "value", "absolute": F.abs("value")},
    )

    def median(values, transform):
        non_null = [transform(value) for value in values if value is not None]
        return statistics.median(non_null) if non_null else None

    expected = [
        (key, len(v), median(v, float), median(v, abs)) for key, v in groups.items()
    ]
    assert collect_sorted_rows(summary_df) == sort_rows(expected)


def test_group_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, "a", f"k{n % 50}"]), n**3) for n in range(-1000, 1000)
    ]
    shuffled_df = create_df(spark, rng.sample(rows, len(rows)), "key string, seq long")
    counters = collections.defaultdict(lambda: itertools.count(1))
    expected = [(key, seq, next(counters[key])) for key, seq in rows]
    assert collect_sorted_rows(
        add_group_row_number(shuffled_df, ["key"], ["seq"], "number")
    ) == sort_rows(expected)


@pytest.mark.parametrize("how", ["left", "full"])
def test_outer_join_matches_native_null_safe_join(spark, how):
    left = create_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "key long, l string"
    )
    right = create_df(
        spark, [(1, "x"), (1, "x"), (None, "y"), (3, "z")], "key long, r string"
    )
    native_df = left.join(right, left.key.eqNullSafe(right.key), how)
    expected_df = native_df.select(F.coalesce(left.key, right.key), "l", "r")
    assert collect_sorted_rows(
        joins.skew_safe_outer_join(left, right, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_lookup_join_never_matches_null_keys(spark):
    df = create_df(spark, [(1,), (None,)], "key long")
    lookup_df = create_df(spark, [(1, "one"), (None, "none")], "key long, name string")
    assert collect_sorted_rows(joins.lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
    ]


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (100, False)])
def test_broadcast_if_small_respects_size_limit(
    spark, settings, monkeypatch, limit, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    joined_df = spark.range(500).join(joins.broadcast_if_small(spark.range(100)), "id")
    assert len(joined_df.collect()) == 100
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(-500, 0), 300)
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *itertools.pairwise(range(200)),
        (5000, 5000),
    ]
    edges += [(2000, n) for n in range(1900, 2100)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, edges, "a long, b long"))
        )
        == expected
    )


def test_connected_components_converges_on_long_chain(spark):
    roots_df = connected_components(
        spark.range(10_000).select("id", F.col("id") + 1).toDF("a", "b")
    )
    assert collect_sorted_rows(roots_df.groupBy("root").count()) == [(0, 10_000)]


def test_one_edit_pairs_on_short_repetitive_and_long_strings(spark):
    rng = random.Random(1)
    alphabet = f"ab{HOUSE_SIGN}"
    texts = {"".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(150)}
    for length in (7, 8, 9, 16, 80, 81, 5000):
        base = "".join(rng.choices(alphabet, k=length))
        for index in (0, length // 2, length - 1, rng.randrange(length)):
            head, tail = base[:index], base[index + 1 :]
            texts |= {
                base,
                head + tail,
                f"{head}x{tail}",
                f"{head}xy{tail}",
                "a" * length,
            }

    def is_one_edit_apart(a: str, b: str) -> bool:
        prefix_len = sum(
            1 for _ in itertools.takewhile(lambda pair: pair[0] == pair[1], zip(a, b))
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] in (b, b[1:]) or a == b[1:]

    expected = [
        (1, a, b)
        for a, b in itertools.combinations(sorted(texts), 2)
        if is_one_edit_apart(a, b)
    ]
    df = create_df(
        spark, [*[(1, text) for text in texts], (2, "ab")], "key long, text string"
    )
    assert collect_sorted_rows(one_edit_pairs(df, ["key"], "text")) == expected


def test_one_edit_pairs_on_very_long_strings(spark):
    base = "".join(random.Random(1).choices("abcé ", k=100_000))
    texts = [[base], [base + "x"], [f"{base[:9]}x{base[10:]}"]]
    assert (
        one_edit_pairs(create_df(spark, texts, "text string"), [], "text").count() == 2
    )


@pytest.mark.parametrize("crowd", [12, 512])
def test_nearest_neighbours_in_dense_and_sparse_areas(spark, crowd):
    rng = random.Random(1)

    def random_coordinates() -> tuple[float, float]:
        centre = rng.choice(
            [(40, -100), (40, -100), (40.02, -100), (5, 180), (89.9, 10)]
        )
        spread = rng.choice([0, 1e-5, 1e-3, 0.08])
        latitude, longitude = (value + rng.uniform(-spread, spread) for value in centre)
        return latitude, (longitude + 180) % 360 - 180

    def distance_m(a, b) -> int:
        def to_unit_vector(latitude, longitude):
            lat = math.radians(latitude)
            lon = math.radians(longitude)
            return (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )

        return round(
            2
            * 6_371_000
            * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
        )

    owners = [*[0] * 100, *range(200)]
    choice = rng.choice
    candidates = [
        (n, choice(owners), choice("aab"), *random_coordinates()) for n in range(900)
    ]
    subjects = [
        (n, choice([None, 0, n]), choice("abc"), *random_coordinates())
        for n in range(150)
    ]
    expected = []
    for subject_id, owner, kind, *position in subjects:
        eligible = [c for c in candidates if c[2] == kind and c[1] != owner]
        nearest = sorted((distance_m(position, c[3:]), c[0]) for c in eligible)[:3]
        expected += [
            (subject_id, rank, *hit)
            for rank, hit in enumerate(nearest, 1)
            if hit[0] <= 5000
        ]

    common_schema = "kind string, geo_lat double, geo_long double"
    search = NeighbourSearch(
        "id", "owner", "seller", "kind", [F.asc("sale")], 3, 5000, crowd
    )
    neighbours_df = search.run(
        create_df(spark, subjects, f"id long, owner long, {common_schema}"),
        create_df(spark, candidates, f"sale long, seller long, {common_schema}"),
    )
    assert_same_rows(
        collect_sorted_rows(neighbours_df, "id", "rank", "distance_m", "sale"), expected
    )


@pytest.mark.parametrize("sales", [400, 4000])
def test_ranked_row_count_is_bounded_at_any_candidate_density(
    spark, monkeypatch, sales
):
    rng, ranked_counts = random.Random(1), []

    def top_per_group_spy(df, keys, *args):
        if keys == ["id"]:
            ranked_counts.append(df.count())
        return top_per_group(df, keys, *args)

    def create_dense_points_df(count: int, id_schema: str):
        points = [(40 + rng.random() / 1000, rng.random() / 1000) for _ in range(count)]
        rows = [(n, n, "a", *point) for n, point in enumerate(points)]
        return create_df(
            spark, rows, f"{id_schema}, kind string, geo_lat double, geo_long double"
        )

    monkeypatch.setattr("rooftally.operators.nearest.top_per_group", top_per_group_spy)
    search = NeighbourSearch("id", "owner", "seller", "kind", [F.asc("sale")], 3, 5000)
    subjects_df = create_dense_points_df(100, "id long, owner long")
    search.run(subjects_df, create_dense_points_df(sales, "sale long, seller long"))
    assert 3 * 100 <= ranked_counts[0] <= 20 * 100
