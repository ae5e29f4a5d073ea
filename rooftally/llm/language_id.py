"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of the byte bigrams and trigrams of its lowercased
words. Spherical k-means fits several centroids per language to cover different styles or scripts.
Short texts naturally have low similarity to every centroid, so a text is rejected only if its
cosine similarity is far below the mean for training texts of similar length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import to_raw_bytes, rebatch_by_size
from rooftally.llm.corpus import broadcast_if_few_rows, sanitize_text
from rooftally.llm.sampling import bottom_k_sample, sampling_hash
from rooftally.llm.tfidf import TfIdf, score_text_column, l2_normalize_rows
from rooftally.scratch import Scratch

UNDETERMINED = "und"

_FEATURE_BITS = 13
_SPACE = ord(" ")
# Keep lowercase letters and non-ASCII bytes; treat every other byte as a word separator.
_LETTERS = np.array(
    [byte if byte >= 0x80 or chr(byte).islower() else _SPACE for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, their languages, and the expected cosine similarity by log text length."""

    tfidf: TfIdf
    languages: list[str]
    centroids: np.ndarray
    log_lengths: tuple[float, ...] = (0.0,)
    usual_cosines: tuple[float, ...] = (1.0,)

    def predict(self, column: str = "text", rejection_threshold: float = 0.4) -> Column:
        """Predict the language of each text as a ``lang, score, rejected`` struct.

        ``score`` is the cosine similarity to the nearest centroid; ties go to the first language
        by name. A text is ``rejected`` if its score is below ``rejection_threshold`` times the
        squared expected similarity, but still reports the nearest language. Squaring relaxes the
        threshold for short texts, whose scores vary more. Null texts and texts without letters
        are rejected as ``und`` with score 0, as is every text if the model had no training data.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> dict:
            nearest, cosines = self.nearest(texts)
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            expected = np.interp(
                _log_lengths(texts), self.log_lengths, self.usual_cosines
            )
            return {
                "lang": labels.take(np.where(has_letter, nearest, len(self.languages))),
                "score": cosines * has_letter,
                "rejected": ~has_letter | (cosines < rejection_threshold * expected**2),
            }

        return score_text_column(
            predict_batch, "lang string, score double, rejected boolean", column
        )

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and cosine similarity of each text's nearest centroid."""
        cosines = np.round(self.tfidf.vectors(texts) @ self.centroids.T, 9)
        return cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1)


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies and expected similarities use all of these rows. Centroids are fitted on
    a hash-based sample of at most ``sample_per_language`` distinct texts per language.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    tfidf = TfIdf.fit(labelled, _count_ngrams, 2**_FEATURE_BITS)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        vectors = tfidf.all_vectors(texts.sort_by("pick").to_batches())
        centroids = _spherical_k_means(vectors, centroids_per_language).astype(
            np.float64
        )
        return pa.table(
            {"lang": texts["lang"][: len(centroids)], "centroid": list(centroids)}
        )

    with Scratch(docs.sparkSession) as scratch:
        by_language = _sample(labelled, sample_per_language, scratch).groupBy("lang")
        centroid_rows = by_language.applyInArrow(
            fit_centroids, "lang string, centroid array<double>"
        ).collect()
    if not centroid_rows:
        return LanguageModel(tfidf, [UNDETERMINED], np.zeros((1, 2**_FEATURE_BITS)))
    languages, centroids = zip(*sorted(centroid_rows))
    return _calibrate_model(
        LanguageModel(tfidf, list(languages), np.array(centroids)), labelled
    )


def _sample(labelled: DataFrame, sample_size: int, scratch: Scratch) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking the lowest hashes."""
    hashed = labelled.select("*", sampling_hash("text"))
    sampled_keys = bottom_k_sample(
        hashed.select("lang", "pick").distinct(), ["lang"], sample_size, scratch
    )
    return hashed.join(
        broadcast_if_few_rows(sampled_keys), ["pick", "lang"], "left_semi"
    ).distinct()


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count hashed byte bigrams and trigrams, skipping those whose second byte is a separator."""
    data, offsets = to_raw_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    letters = _LETTERS[data]
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    in_word = letters[1:-1] != _SPACE
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[in_word]
    row_offsets = row_offsets[1:-1][in_word]
    flat_indices = [
        row_offsets | ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        for ngrams in (trigrams >> 8, trigrams)
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) << _FEATURE_BITS
    )
    return counts.reshape(len(texts), -1)


def _log_lengths(texts: pa.Array) -> np.ndarray:
    return np.log2(1.0 + pc.binary_length(texts).to_numpy())


def _spherical_k_means(
    vectors: np.ndarray, n_clusters: int, max_iter: int = 20
) -> np.ndarray:
    """Run Lloyd's algorithm by cosine from a round-robin assignment, dropping empty clusters."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(max_iter):
        membership = (np.unique(assignments)[:, None] == assignments).astype(
            vectors.dtype
        )
        centroids = l2_normalize_rows(membership @ vectors)
        previous = assignments
        assignments = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(previous, assignments):
            break
    return centroids


def _calibrate_model(model: LanguageModel, labelled: DataFrame) -> LanguageModel:
    """Return a copy of the model with the mean training similarity per log2 length bucket."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            _, cosines = model.nearest(batch["text"])
            yield pa.record_batch(
                {"length": _log_lengths(batch["text"]), "cosine": cosines}
            )

    scored = labelled.select("text").mapInArrow(
        score_batches, "length double, cosine double"
    )
    bucket_means = scored.groupBy(F.floor("length")).avg("length", "cosine").collect()
    _, log_lengths, cosines = zip(*sorted(bucket_means))
    return replace(model, log_lengths=log_lengths, usual_cosines=cosines)
