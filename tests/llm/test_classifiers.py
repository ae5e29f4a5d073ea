"""Tests for language identification and k-NN quality scoring, using synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rooftally.llm.language_id import fit_language_model
from rooftally.llm.quality import fit_quality_model
from rooftally.llm.tfidf import l2_normalize_rows
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, generate_edge_case_texts
from tests.tables import create_df

# The second language uses two scripts, so a single centroid cannot represent it.
SYLLABLES = [
    ("aa", "ka lo mi tu ren sha".split()),
    ("bb", "zyg ox qui bre dée vo".split()),
    ("bb", "да ро ми жу ле ты".split()),
]


def generate_language_text(
    rng: random.Random, syllables: list[str], num_words: int
) -> str:
    lengths = (rng.randint(1, 3) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def collect_predictions(spark, model, texts: list) -> list[tuple]:
    docs_df = documents(spark, list(enumerate(texts)))
    return [
        tuple(prediction)
        for _, prediction in sorted(docs_df.select("doc_id", model.predict()).collect())
    ]


def test_identifies_languages_at_any_length_and_rejects_unknown_languages(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_language_text(rng, syllables, 2 ** rng.randint(2, 8)), lang)
        for lang, syllables in SYLLABLES * 40
    ]
    rows += [rows[0]] * 60 + [
        (1, None, "cc"),
        (2, "12 34", "cc"),
        (3, "unlabelled", None),
    ]
    model = fit_language_model(
        documents(spark, rows, "lang string"), sample_per_language=30
    )
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1

    cases = [
        (lang, generate_language_text(rng, s, n).upper())
        for lang, s in SYLLABLES
        for n in (4, 50, 30_000)
    ]
    predictions = collect_predictions(spark, model, [text for _, text in cases])
    assert [(lang, rejected) for lang, _, rejected in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert (
        collect_predictions(spark, model, [None, "", "1 + 2 — 🙂"])
        == [("und", 0.0, True)] * 3
    )
    [(lang, score, rejected)] = collect_predictions(
        spark, model, ["αυτό είναι ένα άλλο κείμενο " * 5]
    )
    assert lang in ("aa", "bb") and 0 <= score < 0.2 and rejected


def test_empty_training_set_predicts_undetermined_language_and_neutral_quality(spark):
    empty_df = documents(spark, [], "lang string")
    assert collect_predictions(spark, fit_language_model(empty_df), ["text"]) == [
        ("und", 0.0, True)
    ]
    quality_model = fit_quality_model(
        empty_df, create_df(spark, [(1, 1)], "doc_id long, label int")
    )
    assert collect_sorted_rows(
        documents(spark, [(1, "text")]).select(quality_model.score())
    ) == [(0.5,)]
    assert collect_sorted_rows(empty_df.select(quality_model.score())) == []


def test_quality_scores_match_exact_knn(spark):
    rng = random.Random(1)
    texts = [
        generate_language_text(rng, SYLLABLES[0][1], 40).replace(" ", "## ", n % 30)
        for n in range(150)
    ]
    texts += [texts[0]] * 20 + generate_edge_case_texts(rng)
    labels = [(n, int(n % 30 < rng.randint(5, 25))) for n in range(len(texts)) if n % 4]
    labels += [(1, 0), (4, None), (None, 1), (999, 1)]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    docs_df = documents(spark, rows)
    model = fit_quality_model(
        docs_df, create_df(spark, labels, "doc_id long, label int"), 8, 100
    )
    projection, train_vectors, train_labels = model.examples.value
    assert train_vectors.shape == (100, 8)

    def expected_score(text: str | None) -> float:
        cosines = (
            train_vectors
            @ l2_normalize_rows(
                model.tfidf.vectors(pa.array([text or ""])) @ projection
            )[0]
        )
        knn_mask = (cosines >= sorted(cosines)[-5] - 1e-9) & (cosines > 0)
        return (
            np.average(train_labels[knn_mask], weights=cosines[knn_mask])
            if knn_mask.any()
            else train_labels.mean()
        )

    scored_rows = docs_df.select("text", model.score(neighbours=5)).collect()
    assert len(scored_rows) == len(rows)
    assert [score for _, score in scored_rows] == pytest.approx(
        [expected_score(text) for text, _ in scored_rows]
    )
