import itertools
import random
from fractions import Fraction

import pytest

from rooftally.llm import jaccard_join, tiles
from rooftally.llm.jaccard_join import cluster_near_duplicates, find_similar_pairs
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
    words_of,
)


def build_shingle_sets(texts: list, width: int) -> list[set]:
    shingle_sets = []
    for words in (words_of(text, lower=True) for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    return shingle_sets


def all_links(shingle_sets: list[set], threshold: Fraction) -> list[tuple]:
    pairs = []
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        intersection_size = len(left_set & right_set)
        union_size = len(left_set) + len(right_set) - intersection_size
        if intersection_size and intersection_size >= threshold * union_size:
            pairs.append((left_id, right_id, intersection_size / union_size))
    return pairs


def brute_force(texts: list, width: int, threshold: Fraction) -> list[tuple]:
    shingle_sets, cluster_ids = build_shingle_sets(texts, width), list(
        range(len(texts))
    )
    for left_id, right_id, _ in all_links(shingle_sets, threshold):
        min_id, max_id = sorted([cluster_ids[left_id], cluster_ids[right_id]])
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    return [
        (n, len(shingle_sets[n]), cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(texts))
    ]


def generate_near_duplicates(rng: random.Random) -> list[str | None]:
    """Generate near-duplicates of varying length, a large cluster, shared-prefix texts and an edit chain."""
    texts = generate_edge_case_texts(rng)
    texts.append(apply_random_edits(rng, texts[-1], 400))
    for length in [*range(1, 45), 60, 66, 70, 130, 140, 260, 300]:
        base = generate_text(rng, length)
        texts += [base.upper(), f"{base} tail", f"{base} longer tail"]
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 25))
            for _ in range(5)
        ]
    cluster_base = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 100)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 4)) for _ in range(200)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(6, 40))}" for _ in range(80)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, least", [(5, Fraction(4, 5)), (2, Fraction(1, 2))])
def test_clusters_match_brute_force(spark, monkeypatch, width, least):
    monkeypatch.setattr(tiles, "SIDE_ROWS", 16)
    monkeypatch.setattr(jaccard_join, "FIRST_QUOTA", 3)
    texts = generate_near_duplicates(random.Random(width))
    result_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), width, float(least)
    )
    assert collect_sorted_rows(result_df) == brute_force(texts, width, least)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SIDE_ROWS", 16)
    texts = generate_near_duplicates(random.Random(0))
    shingle_sets = build_shingle_sets(texts, 5)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    expected_pairs = [
        pair
        for pair in all_links(shingle_sets, Fraction(4, 5))
        if {*pair[:2]} <= {*canonical_ids}
    ]

    result = find_similar_pairs(documents(spark, list(enumerate(texts))))
    assert (
        len(expected_pairs) > 1000
        and sorted(map(tuple, result.links.collect())) == expected_pairs
    )
    assert collect_sorted_rows(result.membership) == [
        (n, len(shingles), canonical_ids[n]) for n, shingles in enumerate(shingle_sets)
    ]


def test_similar_pairs_handle_duplicate_rows_and_null_ids(spark):
    base_text = "a b c d e f g h"
    rows = [
        (2, base_text),
        (2, base_text),
        (None, f"{base_text} i"),
        (3, None),
        (4, " "),
    ]
    result = find_similar_pairs(documents(spark, rows))
    assert collect_sorted_rows(result.links) == [(2, None, 0.8)]
    expected_membership = [(None, 5, None), (2, 4, 2), (2, 4, 2), (3, 0, 3), (4, 0, 4)]
    assert collect_sorted_rows(result.membership) == expected_membership


def test_clustering_uses_inclusive_threshold_and_handles_duplicate_and_null_ids(spark):
    base_text = "a b c d e f g h"
    other_text = "p q r s t u v"
    rows = [
        (2, base_text),
        (2, base_text),
        (None, f"{base_text} i"),
        (2, other_text),
        (1, f"{other_text} w"),
        (3, None),
    ]
    assert collect_sorted_rows(cluster_near_duplicates(documents(spark, rows))) == [
        (None, 5, 2, False),
        (1, 4, 1, True),
        (2, 3, 2, True),
        (2, 4, 2, False),
        (2, 4, 2, True),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_clusters_or_pairs(spark):
    assert collect_sorted_rows(cluster_near_duplicates(documents(spark, []))) == []
    result = find_similar_pairs(documents(spark, []))
    assert (
        collect_sorted_rows(result.links)
        == collect_sorted_rows(result.membership)
        == []
    )
