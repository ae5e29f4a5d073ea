"""An inverted index stored as two tables, reusable across searches without rescanning the texts.

Each task builds self-contained segments from a few megabytes of text at a time, so postings are
never shuffled and even very common terms have short posting lists per segment. Only per-segment
document frequencies are shuffled, to aggregate them into corpus-wide statistics.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    TokenizedTexts,
    compress_matrix,
    batch_by_weight,
    run_starts,
    rebatch_by_size,
)
from rooftally.llm.corpus import assign_row_keys
from rooftally.session import materialize_as_table

_SEGMENT_BYTES, _SEGMENT_DOCS = 2**22, 2**14
_LOOKUP_TERMS = 2**20
_SEGMENT_SCHEMA = (
    "keys array<long>, doc_ids array<long>, lengths array<long>, "
    "terms array<string>, holders array<long>, postings binary"
)


@dataclass(frozen=True)
class InvertedIndex:
    """Index segments (one per row) and the document frequency (``holders``) of each ``term``."""

    segments: DataFrame
    terms: DataFrame
    documents: int
    words: int

    def ids(self) -> DataFrame:
        """Return the ``key`` and ``doc_id`` of each document."""
        return self.segments.select(F.inline(F.arrays_zip("keys", "doc_ids"))).toDF(
            "key", "doc_id"
        )


@dataclass(frozen=True)
class Postings:
    """Keys, lengths and term frequencies for a batch of documents."""

    keys: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray


def build_index(
    docs: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = materialize_as_table,
) -> InvertedIndex:
    """Build an inverted index of ASCII-lowercased words in one pass over the texts.

    Null or blank text is indexed as a document with no terms. Duplicate rows and rows with a null
    id are indexed too. ``materialize`` writes a table and reads it back, by default in the shared
    directory.
    """
    keyed_docs = assign_row_keys(docs.select("doc_id", "text"), materialize).drop("row")
    segments = materialize(keyed_docs.mapInArrow(_build_segments, _SEGMENT_SCHEMA))
    doc_freqs = segments.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    terms = materialize(
        doc_freqs.groupBy("term").agg(F.sum("holders").alias("holders"))
    )
    lengths = segments.select(F.explode("lengths").alias("length"))
    num_docs, num_words = lengths.agg(F.count("*"), F.sum("length")).first()
    return InvertedIndex(segments, terms, num_docs, num_words or 0)


def read_postings(
    segments: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[Postings]:
    """Yield each segment's postings for terms in ``vocabulary``, using its indices as term ids.

    Each lookup hashes the entire vocabulary, so segments are batched to amortize that cost.
    """
    rows = (segment for batch in segments for segment in batch.to_struct_array())
    for group in batch_by_weight(
        rows, lambda row: len(row["terms"]) + len(row["keys"]), _LOOKUP_TERMS
    ):
        group_terms = pa.chunked_array([segment["terms"].values for segment in group])
        group_term_ids = pc.index_in(group_terms, vocabulary).fill_null(-1).to_numpy()
        ends = np.cumsum([len(segment["terms"]) for segment in group])
        for segment, segment_term_ids in zip(group, np.split(group_term_ids, ends)):
            keys, lengths, doc_freqs = (
                np.array(segment[name].values)
                for name in ("keys", "lengths", "holders")
            )
            term_ids = np.repeat(segment_term_ids, doc_freqs)
            postings = _decompress_postings(segment["postings"].as_py(), len(term_ids))
            yield Postings(
                keys,
                lengths,
                term_ids[term_ids >= 0],
                *postings.compress(term_ids >= 0, axis=1)
            )


def _decompress_postings(postings: bytes, count: int) -> np.ndarray:
    """Decode two int32 rows from the four lowest byte planes of ``compress_matrix`` output."""
    planes = np.frombuffer(pa.decompress(postings, 16 * count, "zstd"), np.uint8)
    return (
        np.stack(planes.reshape(8, 2, count)[:4], axis=2)
        .view(np.int32)
        .reshape(2, count)
    )


def _build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build segments whose ``postings`` hold document indices and frequencies, grouped by term."""
    for batch in rebatch_by_size(batches, _SEGMENT_BYTES, _SEGMENT_DOCS):
        words = TokenizedTexts(batch["text"], lower=True)
        encoded = words.strings().dictionary_encode()
        term_doc_pairs = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32 | words.owners
        )
        starts = run_starts(term_doc_pairs)
        postings = np.stack(
            [
                term_doc_pairs[starts] & 0xFFFFFFFF,
                np.diff(starts, append=len(term_doc_pairs)),
            ]
        )
        list_columns = {
            "keys": batch["key"],
            "doc_ids": batch["doc_id"],
            "lengths": words.counts,
            "terms": encoded.dictionary,
            "holders": np.bincount(term_doc_pairs[starts] >> 32),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        yield pa.record_batch(row | {"postings": [compress_matrix(postings)]})
