import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rooftally.llm.exact_dedup import build_directory, find_exact_duplicates
from rooftally.scratch import Scratch
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_edge_case_texts,
    generate_text,
    words_of,
)


@pytest.mark.parametrize(
    "bucket_bytes, hash_bits", [(2**22, 64), (2000, 64), (2000, 5)]
)
def test_groups_exact_duplicates_despite_hash_collisions(
    spark, bucket_bytes, hash_bits
):
    rng = random.Random(1)
    texts = [
        *generate_edge_case_texts(rng),
        *["hot text"] * 150,
        "hottext",
        "hot \n text",
        "HOT TEXT",
    ]
    texts += [
        generate_text(rng, 2, 30).replace(" ", rng.choice(["", "\t\t"]))
        for _ in range(300)
    ]
    rng.shuffle(texts)
    normalized_texts = ["".join(words_of(text)) for text in texts]
    ids_by_priority = sorted(range(len(texts)), key=lambda n: (len(texts[n] or ""), -n))
    canonical_ids = {normalized_texts[n]: n for n in ids_by_priority}
    group_sizes = Counter(normalized_texts)

    result_df = find_exact_duplicates(
        documents(spark, list(enumerate(texts))), bucket_bytes, hash_bits
    )
    assert collect_sorted_rows(result_df) == [
        (
            n,
            canonical_ids[text],
            group_sizes[text],
            canonical_ids[text] == n,
            sha256(text.encode()).hexdigest(),
        )
        for n, text in enumerate(normalized_texts)
    ]


def test_keeps_one_duplicate_row_and_prefers_non_null_id_on_tie(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(None, "a"), (5, "a"), (5, "a"), (5, "b")])
    )
    assert collect_sorted_rows(result_df.drop("text_sha256")) == [
        (None, 5, 3, False),
        (5, 5, 1, True),
        (5, 5, 3, False),
        (5, 5, 3, True),
    ]


def test_directory_splits_only_oversized_buckets_and_others_span_multiple_slots(spark):
    size_col = F.lit([60, 60, 30, 30, 10, 10, 10, 10])[F.col("id")]
    sizes_df = spark.range(8).select(
        F.shiftleft("id", 61).alias("hash"), size_col.alias("bytes")
    )
    with Scratch(spark) as scratch:
        directory_df, depth = build_directory(sizes_df, 100, scratch)
        assert (depth, collect_sorted_rows(directory_df)) == (
            3,
            list(enumerate([0, 1, 2, 2, 4, 4, 4, 4])),
        )


def test_empty_input_returns_no_duplicates(spark):
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, []))) == []
