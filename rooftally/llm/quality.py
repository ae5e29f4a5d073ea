"""Document quality scoring by k-nearest-neighbour regression in a latent semantic space.

Features are words, word shapes, and counts of repeated words and phrases. The latent space comes
from a truncated SVD of the training examples' TF-IDF vectors. The examples are broadcast and each
batch of documents is compared against all of them, so the neighbour search is exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    TokenizedTexts,
    combine_hashes,
    mix64,
    rebatch_by_size,
    make_span_hasher,
)
from rooftally.llm.corpus import sanitize_text
from rooftally.llm.sampling import bottom_k_sample, sampling_hash
from rooftally.llm.tfidf import TfIdf, score_text_column, l2_normalize_rows
from rooftally.scratch import Scratch

_WORD_FEATURES, _SHAPE_FEATURES = 256, 766
_NUM_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES + 2
# Upweight the two repetition features so the hundreds of other features do not dominate them.
_REPETITION_WEIGHT = 8

# Word shapes keep punctuation as is and map digits, letters and non-ASCII bytes to a class.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """k-NN model. ``examples`` broadcasts the SVD components, unit example vectors and labels."""

    tfidf: TfIdf
    examples: Broadcast

    def score(self, column: str = "text", neighbours: int = 5) -> Column:
        """Score each text as the mean label of its nearest examples, weighted by cosine similarity.

        Examples tied with the k-th neighbour are included. A text with no similar example, such
        as a null or blank one, gets the mean of all labels, or 0.5 if there are no examples.
        """
        if neighbours < 1:
            raise ValueError("Expected at least one neighbour")

        def score_batch(texts: pa.Array) -> dict:
            components, vectors, labels = self.examples.value
            if not len(labels):
                return {"score": np.full(len(texts), 0.5)}
            cosines = (
                l2_normalize_rows(self.tfidf.vectors(texts) @ components) @ vectors.T
            )
            kth = max(len(labels) - neighbours, 0)
            thresholds = np.maximum(
                np.partition(cosines, kth, axis=1)[:, kth] - 1e-9, 1e-9
            )
            text_idx, example_idx = np.nonzero(cosines >= thresholds[:, None])
            weights = np.bincount(text_idx, cosines[text_idx, example_idx], len(texts))
            weighted_sums = np.bincount(
                text_idx,
                cosines[text_idx, example_idx] * labels[example_idx],
                len(texts),
            )
            scores = np.full(len(texts), labels.mean())
            return {
                "score": np.divide(
                    weighted_sums, weights, out=scores, where=weights > 0
                ).round(9)
            }

        return score_text_column(score_batch, "score double", column)["score"]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, n_components: int = 48, max_examples: int = 8192
) -> QualityModel:
    """Fit a model on ``labels``, which has a ``doc_id`` and a ``label`` between 0 and 1.

    Document frequencies use all of ``docs``. At most ``max_examples`` labelled documents are
    sampled by id hash, which bounds the training cost and broadcast size. Null labels and ids are
    ignored. For duplicate ids, labels are averaged and the lexicographically largest text is used.
    """
    clean_docs = docs.select("doc_id", sanitize_text())
    tfidf = TfIdf.fit(clean_docs, _count_terms, _NUM_FEATURES)
    sample = _collect_training_examples(clean_docs, labels, tfidf, max_examples)
    features = (
        sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    )
    components = _fit_svd_components(features, n_components)
    model_data = (
        components,
        l2_normalize_rows(features @ components),
        sample["label"].to_numpy(),
    )
    return QualityModel(tfidf, docs.sparkSession.sparkContext.broadcast(model_data))


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, tfidf: TfIdf, max_examples: int
) -> pa.Table:
    """Collect the ``label`` and TF-IDF vector (``terms``) of up to ``max_examples`` documents."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            vectors = list(tfidf.vectors(batch["text"]))
            yield batch.drop_columns("text").append_column("terms", vectors)

    valid_labels = labels.groupBy("doc_id").agg(F.avg("label").alias("label")).dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with Scratch(docs.sparkSession) as scratch:
        sampled_labels = bottom_k_sample(
            valid_labels.select("*", sampling_hash("doc_id")), [], max_examples, scratch
        )
        examples = docs.join(F.broadcast(sampled_labels), "doc_id").groupBy(
            "doc_id", "label"
        )
        examples = examples.agg(F.max("text").alias("text"))
        schema = f"{examples.drop('text').schema.toDDL()}, terms array<float>"
        return examples.mapInArrow(vectorize, schema).toArrow().sort_by("doc_id")


def _fit_svd_components(features: np.ndarray, n_components: int) -> np.ndarray:
    """Return the leading right singular vectors as columns, up to the rank of ``features``."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        (features.T @ features).astype(np.float64)
    )
    return eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][:, -n_components:]


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    row_offsets = words.owners * _NUM_FEATURES
    first, last = words.starts, words.ends - 1
    shapes = np.zeros(len(words), np.uint64)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | _SHAPES[words.data[positions]]
    flat_indices = [
        row_offsets + (hashes % _WORD_FEATURES).astype(np.int64),
        row_offsets
        + _WORD_FEATURES
        + (mix64(shapes) % _SHAPE_FEATURES).astype(np.int64),
        row_offsets[_consecutive_duplicate_words(words, hashes)] + _NUM_FEATURES - 2,
        row_offsets[_repeated_phrases(words, hashes)] + _NUM_FEATURES - 1,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES
    )
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    counts[:, -2:] *= _REPETITION_WEIGHT
    return counts


def _consecutive_duplicate_words(
    words: TokenizedTexts, hashes: np.ndarray
) -> np.ndarray:
    """Return the indices of words that are immediately repeated."""
    bigram_starts = words.windows(2)
    return bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]


def _repeated_phrases(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return start indices for all but one occurrence of each word trigram repeated in a text."""
    starts = words.windows(3)
    trigram_hashes = combine_hashes(
        make_span_hasher(hashes)(starts, starts + 3), words.owners[starts]
    )
    order = np.argsort(trigram_hashes)
    return starts[order[1:][np.diff(trigram_hashes[order]) == 0]]
