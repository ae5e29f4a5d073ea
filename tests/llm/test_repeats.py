import collections
import random

import numpy as np
import pytest

from rooftally.llm import repeats
from tests.comparison import collect_sorted_rows
from tests.tables import create_df


@pytest.mark.parametrize("fan_out, shuffles", [(64, 1), (5, 2), (3, 3)])
@pytest.mark.parametrize("with_first", [True, False])
def test_finds_same_duplicates_for_any_number_of_shuffle_stages(
    spark, monkeypatch, fan_out, shuffles, with_first
):
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    monkeypatch.setattr(repeats, "CHUNK_ENTRIES", 100)
    rng = random.Random(1)
    hash_pool = [
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(1500)),
    ]
    hashes = [
        *hash_pool[:2] * 2,
        *(rng.choice(hash_pool) if n % 3 else 7 for n in range(2600)),
    ]
    rng.shuffle(hashes)

    def generate_entries(batches):
        for batch in batches:
            for start in range(0, len(batch), 50):
                yield [
                    batch[name].to_numpy()[start : start + 50]
                    for name in ("hash", "key")
                ]

    input_df = create_df(spark, list(enumerate(hashes)), "key long, hash long")
    result_df = repeats.find_duplicate_entries(
        input_df, generate_entries, ["hash"], ["key"], len(hashes), with_first
    )
    hash_counts = collections.Counter(hashes)
    entries = [
        (hash_value, key, key == hashes.index(hash_value))
        for key, hash_value in enumerate(hashes)
    ]
    expected = [
        entry
        for entry in entries
        if hash_counts[entry[0]] > 1 and (with_first or not entry[2])
    ]
    assert len(repeats._shuffle_spans(len(hashes) // 200)) == shuffles
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_packed_blocks_stay_large_and_deterministic_with_millions_of_partitions():
    rng = np.random.default_rng(0)
    num_partitions = 10_000_000
    hashes = rng.integers(-(2**63), 2**63, 60_000).repeat(2)
    entries = repeats._to_entry_matrix([hashes, np.arange(len(hashes))])
    blocks, blocks_from_permuted = (
        repeats._pack_entries(
            repeats._sort_and_mark_duplicates(input_entries, 1),
            num_partitions,
            repeats._shuffle_spans(num_partitions)[0],
        )
        for input_entries in (entries, rng.permutation(entries, axis=1))
    )
    assert blocks.equals(blocks_from_permuted)
    assert len(blocks) <= 2 * repeats.FAN_OUT and sum(
        blocks["count"].to_pylist()
    ) == len(hashes)
    assert all(
        0 <= partition_id < num_partitions
        for partition_id in blocks["owner"].to_pylist()
    )
