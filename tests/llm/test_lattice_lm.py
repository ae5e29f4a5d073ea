import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftally.llm.jobs import PIECE_VOCABULARY
from rooftally.llm.lattice_lm import (
    END,
    PRIOR_PIECES,
    WORD_START,
    Pieces,
    score_documents,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents, generate_edge_case_texts, words_of

PIECE_TEXTS = [" ", "a", "b", " a", "ab", "ba", " ab", "aba", "é", "éa", END]
PIECES = Pieces.from_scores(
    {text.encode(): -1 - n / 3 for n, text in enumerate(PIECE_TEXTS)}
)


def enumerate_segmentations(
    token: bytes, piece_probs: dict
) -> Iterator[tuple[list[bytes], float]]:
    if not token:
        yield [], 1.0
    for end in range(1, len(token) + 1):
        if token[:end] in piece_probs:
            for suffix_pieces, prob in enumerate_segmentations(
                token[end:], piece_probs
            ):
                yield [token[:end], *suffix_pieces], prob * piece_probs[token[:end]]


def brute_force(rows: list, em_iterations: int) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        words = [WORD_START + word for word in words_of(text, lower=True)]
        return [token.encode() for token in [*words, END]]

    def marginal_prob(token: bytes) -> float:
        return sum(prob for _, prob in enumerate_segmentations(token, piece_probs))

    token_counts = Counter(
        token for doc_id, text in rows if doc_id != 0 for token in tokenize(text)
    )
    prior = piece_probs = dict(zip(PIECES.spellings, np.exp(PIECES.log_probs)))
    for _ in range(em_iterations):
        expected_counts = Counter(
            {piece: PRIOR_PIECES * prob for piece, prob in prior.items()}
        )
        for token, count in token_counts.items():
            for pieces, prob in enumerate_segmentations(token, piece_probs):
                for piece in pieces:
                    expected_counts[piece] += count * prob / marginal_prob(token)
        piece_probs = {
            piece: piece_count / expected_counts.total()
            for piece, piece_count in expected_counts.items()
        }
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    return [
        (
            *(doc_id, doc_id == 0, len(tokenize(text))),
            *(
                sum(token in token_counts for token in tokenize(text)),
                token_counts.total(),
            ),
            sum(
                math.log10((token_counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
            sum(math.log10(marginal_prob(token)) for token in tokenize(text)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("passes, frequent_words", [(0, 1000), (2, 3)])
def test_scores_sum_over_every_segmentation(spark, passes, frequent_words):
    rng = random.Random(1)
    rows = [(n % 9, "".join(rng.choices("aaAbbéz  \n", k=14))) for n in range(40)]
    rows += [(None, "ab"), (1, None), (0, ""), rows[1], (0, "unseen")]
    is_held_out = F.col("doc_id") == 0
    scored_df = score_documents(
        documents(spark, rows), PIECES, is_held_out, passes, frequent_words
    )
    assert_same_rows(collect_sorted_rows(scored_df), brute_force(rows, passes))


def test_pretrained_vocabulary_scores_any_text_and_ranks_words_above_gibberish(spark):
    texts = ["the house is near the river", "eht esuoh si raen eht revir"]
    docs_df = documents(
        spark, list(enumerate(texts + generate_edge_case_texts(random.Random(1))))
    )
    scored_df = score_documents(
        docs_df, Pieces.load(PIECE_VOCABULARY, ranked=True), F.lit(True)
    )
    scores = dict(collect_sorted_rows(scored_df, "doc_id", "score"))
    assert len(scores) == docs_df.count() and all(
        -math.inf < score < 0 for score in scores.values()
    )
    assert scores[0] > scores[1] + 5


def test_empty_input_returns_no_scores(spark):
    assert (
        collect_sorted_rows(score_documents(documents(spark, []), PIECES, F.lit(False)))
        == []
    )
