import random
from collections import Counter

import pytest

from rooftally.llm.mixing import cyclic_weights, mix_sources
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, generate_text
from tests.tables import create_df


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = documents(
        spark,
        [(1, "", source) for source in ("é", None, "a", "Z", "a")],
        "source string",
    )
    assert dict(cyclic_weights(docs_df).collect()) == {"Z": 1, "a": 2, "é": 3, None: 1}


def test_sources_are_interleaved_by_weight_until_exhausted(spark):
    rng = random.Random(1)
    sources = ["a"] * 900 + ["b"] * 300 + ["c"] * 20 + [None] * 200
    rows = [
        (n, generate_text(rng, rng.randint(1, 20)), source)
        for n, source in enumerate(sources)
    ]
    rows += [rows[0], (None, "no id", "a"), (-1, None, "b"), (-2, " ", "b")]
    docs_df = documents(spark, rows, "source string")
    weights_df = cyclic_weights(docs_df)
    mixed = mix_sources(docs_df, weights_df)
    assert collect_sorted_rows(mixed) == collect_sorted_rows(
        mix_sources(docs_df.repartition(5), weights_df)
    )

    mixed = mixed.collect()
    target_by_source_size = {row.source_size: row.target for row in mixed}
    size_c, size_null, size_b, size_a = sorted(target_by_source_size)
    share = (size_a + size_b + size_c + size_null - 3 * size_c) / 4
    assert (
        len(mixed) == len(rows)
        and sum(row.size for row in mixed) == size_a + size_b + size_c + size_null
    )
    assert target_by_source_size == pytest.approx(
        {size_a: share, size_b: 2 * share, size_c: 3 * size_c, size_null: share}
    )
    assert all(
        row.taken == row.size * len(row.offsets) <= 3 * row.size for row in mixed
    )

    emitted = Counter()
    for offset, row in sorted((offset, row) for row in mixed for offset in row.offsets):
        assert offset == emitted.total()
        emitted[row.source_size] += row.size
        assert abs(emitted[size_b] / 2 - emitted[size_a]) <= 20
    assert (
        dict(emitted) == pytest.approx(target_by_source_size, abs=40)
        and emitted.total() <= size_a + size_b + size_c + size_null
    )
    repeat_counts = {
        len(row.offsets) for row in mixed if row.source_size == size_b and row.size
    }
    assert max(repeat_counts) - min(repeat_counts) <= 1


def test_unused_budget_is_redistributed_as_sources_are_exhausted(spark):
    source_sizes = {f"s{n:03}": int(1.02**n) for n in range(400)}
    rows = [
        (n, "w " * size, source)
        for n, (source, size) in enumerate(source_sizes.items())
    ]
    docs_df = documents(spark, rows, "source string")
    actual = dict(
        collect_sorted_rows(
            mix_sources(docs_df, cyclic_weights(docs_df), 2.5), "doc_id", "target"
        )
    )

    active_sources = {
        n: (n % 3 + 1, 3 * size) for n, size in enumerate(source_sizes.values())
    }
    expected = {}
    remaining_budget = 2.5 * sum(source_sizes.values())
    for n, (weight, capacity) in sorted(
        active_sources.items(), key=lambda item: item[1][1] / item[1][0]
    ):
        expected[n] = min(
            capacity,
            remaining_budget * weight / sum(w for w, _ in active_sources.values()),
        )
        remaining_budget -= expected[n]
        del active_sources[n]
    assert actual == pytest.approx(expected)


def test_sources_with_zero_or_missing_weight_are_not_sampled_despite_unused_budget(
    spark,
):
    rows = [(1, "long " * 50_000, "unlisted"), (2, "x", "zero"), (3, "x y", "wanted")]
    weights_df = create_df(
        spark, [("zero", 0), ("wanted", 1), ("absent", 5)], "source string, weight int"
    )
    mixed_df = mix_sources(documents(spark, rows, "source string"), weights_df)
    assert collect_sorted_rows(mixed_df, "size", "target", "taken") == [
        (1, 0, 0),
        (2, 6, 6),
        (50_000, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [], "source string")
    assert collect_sorted_rows(mix_sources(docs_df, cyclic_weights(docs_df))) == []
