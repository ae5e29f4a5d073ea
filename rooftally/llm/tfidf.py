"""TF-IDF vectorization over hashed features, and text column scoring with a fitted model."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import rebatch_by_size
from rooftally.llm.corpus import sanitize_text

TermCounter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF vectorizer: ``count`` returns term counts per text; ``idf`` holds feature weights."""

    count: TermCounter
    idf: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, count_terms: TermCounter, num_features: int
    ) -> "TfIdf":
        """Fit IDF weights using document frequencies from all of ``docs_df``."""

        def count_doc_freqs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = np.zeros(num_features + 1, np.int64)
            for batch in rebatch_by_size(batches):
                doc_freqs[:-1] += np.count_nonzero(count_terms(batch["text"]), axis=0)
                doc_freqs[-1] += len(batch)
            nonzero_idx = np.flatnonzero(doc_freqs)
            yield pa.record_batch(
                {"feature": nonzero_idx, "holders": doc_freqs[nonzero_idx]}
            )

        partial_counts_df = docs_df.select(sanitize_text()).mapInArrow(
            count_doc_freqs, "feature long, holders long"
        )
        doc_freqs = np.zeros(num_features + 1)
        for feature, total in (
            partial_counts_df.groupBy("feature").sum("holders").collect()
        ):
            doc_freqs[feature] = total
        return cls(
            count_terms,
            (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32),
        )

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Return L2-normalized TF-IDF vectors using square-root term frequencies.

        A text with no features gets a zero vector.
        """
        return l2_normalize_rows(
            np.sqrt(self.count(texts), dtype=np.float32) * self.idf
        )

    def all_vectors(self, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        """Vectorize all batches into one in-memory matrix. The input size must be bounded."""
        return np.vstack(
            [self.vectors(batch["text"]) for batch in rebatch_by_size(batches)]
        )


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def score_text_column(
    score_fn: Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]],
    output_schema: str,
    column: str,
) -> Column:
    """Score a text column in bounded-size batches, returning a struct with ``output_schema``."""

    @F.arrow_udf(output_schema)
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                pa.record_batch(score_fn(batch["text"])).to_struct_array()
                for batch in batches
            ]
        )

    return score_texts(sanitize_text(column))
