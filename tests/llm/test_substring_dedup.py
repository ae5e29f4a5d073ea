import random

import numpy as np
import pytest

from rooftally.llm import repeats
from rooftally.llm.arrays import mix64
from rooftally.llm.recompression import recompress
from rooftally.llm.substring_dedup import remove_repeated_passages
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
    words_of,
)


def brute_force_removals(texts: list, width: int) -> list[list[int]]:
    seen, removals = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        removals.append(sorted(removed_positions))
    return removals


@pytest.mark.parametrize("width", [1, 7, 20])
def test_removes_exactly_the_words_in_repeated_ngrams(spark, monkeypatch, width):
    monkeypatch.setattr(repeats, "CHUNK_ENTRIES", 20_000)
    rng = random.Random(width)
    texts = [
        *generate_edge_case_texts(rng),
        "la " * 500,
        "ho hum " * 300,
        "la " * 19,
        "a b c d e f g " * 40,
    ]
    texts += [generate_text(rng, 600, vocab_size) for vocab_size in (3, 3, 3, 4, 5)]
    for length in [*range(15, 30), 60, 200, 1500] * 3:
        passage = generate_text(rng, length)
        texts += [passage, passage.upper(), apply_random_edits(rng, passage, 2)]
        texts += [
            f"{generate_text(rng, prefix_length)}\n{passage}\t{generate_text(rng, 9)}"
            for prefix_length in (1, 30)
        ]
    rng.shuffle(texts)

    result = remove_repeated_passages(documents(spark, list(enumerate(texts))), width)
    result = sorted(result.collect())
    for row, text, removed_positions in zip(
        result, texts, brute_force_removals(texts, width), strict=True
    ):
        assert [
            pos for start, end in row.removed for pos in range(start, end)
        ] == removed_positions
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            len(removed_positions),
        )
        assert words_of(row.text) == list(
            np.delete(np.array(words_of(text), object), removed_positions)
        )


def test_recompression_produces_same_symbols_for_same_context():
    rng = np.random.default_rng(1)

    def get_passage_symbols(prefix_length: int, passage: np.ndarray) -> set[tuple]:
        words = np.concatenate(
            [rng.integers(0, 4, prefix_length), passage, rng.integers(0, 4, 9)]
        )
        levels = recompress(mix64(words.astype(np.uint64)), [0, len(words)])
        return {
            (height, symbol_id, start - prefix_length)
            for height, level in enumerate(levels)
            for symbol_id, start, context_start, context_end in zip(
                level.names, level.cuts, level.context_starts, level.context_ends
            )
            if prefix_length <= context_start
            and context_end <= prefix_length + len(passage)
        }

    for _ in range(50):
        passage = rng.integers(0, 4, 200)
        assert get_passage_symbols(0, passage) == get_passage_symbols(13, passage)
        assert max(get_passage_symbols(5, passage))[0] >= 6


def test_keeps_text_and_whitespace_in_one_duplicate_row(spark):
    rows = [(4, "a\nb  c"), (4, "a\nb  c"), (None, "z a b")]
    result_df = remove_repeated_passages(documents(spark, rows), 2)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (None, "z "),
        (4, ""),
        (4, "a\nb  c"),
    ]


def test_empty_input_returns_no_passages(spark):
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, []))) == []
