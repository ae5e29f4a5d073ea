"""Exact top-k BM25 search with per-shard block-max WAND pruning.

The corpus is indexed once, and weights use global index statistics, so a document's score does not
depend on its shard. Queries are processed in blocks of bounded size. Each task merges its segments
into shards and tracks every query's top-k hits, whose lowest score is the threshold that later
documents must reach. The hits from all tasks are then merged.

WAND's list-max and block-max checks are vectorised over many queries and all of a shard's
documents, instead of advancing a cursor per posting list. Where both pass, one matrix product sums
the impacts of the long posting lists. Impacts are slightly inflated float32 weights, so they give
an upper bound on the score. Only documents whose bound reaches the threshold are scored exactly.
"""

import functools
import itertools
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    batch_by_weight,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from rooftally.llm.corpus import WORD_PATTERN, assign_row_keys, add_running_total
from rooftally.llm.inverted_index import (
    InvertedIndex,
    Postings,
    build_index,
    read_postings,
)
from rooftally.operators.joins import union_by_name
from rooftally.operators.ranking import top_per_group
from rooftally.scratch import Scratch

SHARD_POSTINGS = 4_000_000
BLOCK_DOCS = 16
# Posting lists covering this fraction of a shard get block maxima; shorter ones are fully scanned.
LONG_LIST_SHARE = 1 / 32

# Weights are quantised to multiples of this, so sums and ties are exact in any summation order.
_SCORE_RESOLUTION = 2.0**-30
_HIT_BYTES = 16
# Impacts are inflated by twice the worst-case relative rounding error of summing this many lists.
_MOST_LONG_LISTS, _RAISE = 2**11, 2.0**-12
# Maximum number of impacts per shard, and of scores per query batch.
_MOST_IMPACTS, _MOST_SCORES = 2**24, 2**22
# Number of documents per matrix product.
_TILE_DOCS = 256
# Short lists are fetched in chunks of this many postings; the last is padded with zero weights.
_CHUNK = 8


@dataclass(frozen=True)
class _QueryBlock:
    """Queries in CSR layout: ``bounds`` are offsets into ``terms`` (``vocabulary`` indices)."""

    keys: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array


@dataclass(frozen=True)
class _Bm25:
    """BM25 scorer using corpus-wide statistics."""

    idf: np.ndarray
    mean_length: float
    k1: float
    b: float

    @classmethod
    def over(
        cls, index: InvertedIndex, holders: np.ndarray, k1: float, b: float
    ) -> "_Bm25":
        idf = np.log1p((index.documents - holders + 0.5) / (holders + 0.5))
        return cls(idf, index.words / index.documents if index.words else 1.0, k1, b)

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        return self.k1 * (1 - self.b + self.b * lengths / self.mean_length)

    def weights(
        self, terms: np.ndarray, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        saturated_tf = term_freqs / (np.maximum(term_freqs, 1) + length_norms)
        return (
            np.ceil(
                self.idf[terms] * saturated_tf * ((self.k1 + 1) / _SCORE_RESOLUTION)
            )
            * _SCORE_RESOLUTION
        )


def search(docs: DataFrame, queries: DataFrame, **options) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``search_index`` on it."""
    with Scratch(docs.sparkSession) as scratch:
        return search_index(build_index(docs, scratch.store), queries, **options)


def search_index(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``query_id, rank, doc_id, score``.

    ``queries`` has ``query_id`` and ``text``. Terms are ASCII-lowercased words, deduplicated per
    query, and the IDF is ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Only documents containing a query
    term match, so a null or blank query has no hits. Ties are broken by ascending id, nulls last.
    Duplicate rows are treated as separate documents or queries.

    The index is scanned once per query block. A block's terms and hits take at most
    ``block_bytes`` plus one query, which bounds the broadcast size and per-task state.
    """
    if k < 1 or block_bytes < 1:
        raise ValueError("Expected k and block_bytes of at least 1")
    with Scratch(queries.sparkSession) as scratch:
        query_blocks_df = scratch.store(
            _assign_query_blocks(queries, k, block_bytes, scratch)
        )
        query_terms_df = query_blocks_df.select(
            "block", F.explode("terms").alias("term")
        ).distinct()
        matched_terms_df = scratch.store(query_terms_df.join(index.terms, "term"))
        block_results = []
        for block_id in [
            row.block for row in query_blocks_df.select("block").distinct().collect()
        ] or [0]:
            in_block = F.col("block") == block_id
            vocabulary = matched_terms_df.filter(in_block).toArrow()
            block = _query_block(
                query_blocks_df.filter(in_block), vocabulary["term"].combine_chunks()
            )
            bm25 = _Bm25.over(index, vocabulary["holders"].to_numpy(), k1, b)
            hits_df = index.segments.drop("doc_ids").mapInArrow(
                functools.partial(_search_shards, block=block, bm25=bm25, k=k),
                "query long, key long, score double",
            )
            top_hits_df = top_per_group(
                hits_df, ["query"], [F.desc("score"), "key"], k, "rank"
            )
            block_results.append(scratch.store(top_hits_df))
        result_df = union_by_name(block_results).join(index.ids(), "key")
        result_df = result_df.join(
            query_blocks_df.select("key", "doc_id").toDF("query", "query_id"), "query"
        )
        return scratch.keep(result_df.select("query_id", "rank", "doc_id", "score"))


def _assign_query_blocks(
    queries: DataFrame, k: int, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each query's ``key``, id (as ``doc_id``), distinct ``terms`` and ``block``."""
    keyed_df = assign_row_keys(
        queries.select(F.col("query_id").alias("doc_id"), "text"), scratch.store
    )
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = F.array_distinct(
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)
    ).alias("terms")
    size = F.octet_length(F.array_join("terms", " ")) + k * _HIT_BYTES
    sized_df = scratch.store(
        keyed_df.select("key", "doc_id", terms).withColumn("size", size)
    )
    block = F.expr(f"(total - size) div {block_bytes}").alias("block")
    return add_running_total(sized_df, ["key"], scratch).select(
        "key", "doc_id", "terms", block
    )


def _query_block(queries: DataFrame, vocabulary: pa.Array) -> _QueryBlock:
    """Collect the queries into a ``_QueryBlock``, dropping out-of-vocabulary terms."""
    table = queries.select("key", "terms").toArrow()
    terms = (
        pc.index_in(pc.list_flatten(table["terms"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    offsets = lengths_to_offsets(terms >= 0)[
        lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    ]
    return _QueryBlock(table["key"].to_numpy(), offsets, terms[terms >= 0], vocabulary)


class _Shard:
    """Merged segments. Sorting documents by dominant term and length keeps block maxima tight."""

    def __init__(self, segments: list[Postings], bm25: _Bm25):
        lengths = np.concatenate([segment.lengths for segment in segments])
        padded_size = -(-len(lengths) // _TILE_DOCS) * _TILE_DOCS
        doc_freqs = sum(
            np.bincount(segment.terms, minlength=len(bm25.idf)) for segment in segments
        )
        long_terms = np.flatnonzero(doc_freqs >= LONG_LIST_SHARE * padded_size)
        max_long_lists = min(_MOST_LONG_LISTS, _MOST_IMPACTS // padded_size)
        self._long_terms = long_terms = long_terms[np.argsort(-doc_freqs[long_terms])][
            :max_long_lists
        ]
        self._long_rows = np.full(len(doc_freqs), -1, np.int32)
        self._long_rows[long_terms] = np.arange(len(long_terms))

        order = np.lexsort(
            (
                lengths,
                np.concatenate([self._main_terms(segment) for segment in segments]),
            )
        )
        self.keys = np.concatenate([segment.keys for segment in segments])[order]
        self._bm25 = bm25
        self._damping = bm25.damping(lengths[order])
        doc_maps = np.split(
            np.argsort(order), np.cumsum([len(segment.keys) for segment in segments])
        )

        self._impacts = np.zeros((padded_size, len(long_terms)), np.float32)
        self._frequencies = np.zeros((padded_size, len(long_terms)), np.uint8)
        short_postings = map(self._fill_long_lists, segments, doc_maps)
        self._fill_short_lists(*map(np.concatenate, zip(*short_postings)))
        blocks = self._impacts.reshape(
            padded_size // BLOCK_DOCS, BLOCK_DOCS, len(long_terms)
        )
        self._block_maxima = blocks.max(axis=1)
        self._maxima = self._block_maxima.max(axis=0)
        self.queries_at_once = max(_MOST_SCORES // max(padded_size, len(long_terms)), 1)
        self._scores = np.empty((self.queries_at_once, padded_size))

    def _main_terms(self, segment: Postings) -> np.ndarray:
        """Return the long-list index of each document's most frequent repeated term, or -1."""
        repeated = np.flatnonzero(segment.frequencies > 1)
        list_ids = self._long_rows[segment.terms[repeated]]
        packed = segment.frequencies[repeated].astype(np.int64) << 32 | list_ids + 1
        max_packed = np.zeros(len(segment.keys), np.int64)
        np.maximum.at(max_packed, segment.docs[repeated], packed)
        return (max_packed & 0xFFFFFFFF) - 1

    def _fill_long_lists(
        self, segment: Postings, doc_map: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Store long-list postings with tf <= 255; return terms, docs and weights of the rest."""
        docs = doc_map[segment.docs]
        list_ids = self._long_rows[segment.terms]
        weights = self._bm25.weights(
            segment.terms, segment.frequencies, self._damping[docs]
        )
        fits_long_list = (list_ids >= 0) & (segment.frequencies <= 255)
        long_idx = np.flatnonzero(fits_long_list)
        short_idx = np.flatnonzero(~fits_long_list)
        flat_idx = docs[long_idx] * len(self._long_terms) + list_ids[long_idx]
        self._impacts.put(
            flat_idx, (weights[long_idx] * (1 + _RAISE)).astype(np.float32)
        )
        self._frequencies.put(flat_idx, segment.frequencies[long_idx].astype(np.uint8))
        return (
            segment.terms[short_idx],
            docs[short_idx].astype(np.int32),
            weights[short_idx],
        )

    def _fill_short_lists(
        self, terms: np.ndarray, docs: np.ndarray, weights: np.ndarray
    ) -> None:
        counts = np.bincount(terms, minlength=len(self._long_rows))
        self._sizes = -(-counts // _CHUNK)
        self._starts = lengths_to_offsets(self._sizes)
        self._docs = np.zeros((self._starts[-1], _CHUNK), np.int32)
        self._weights = np.zeros(self._docs.shape)
        term_order = np.sort(
            terms.astype(np.int64) << 32 | np.arange(len(terms))
        ).astype(np.uint32)
        flat_idx = concat_ranges(self._starts[:-1] * _CHUNK, counts)
        self._docs.put(flat_idx, docs[term_order])
        self._weights.put(flat_idx, weights[term_order])

    def contenders(
        self, queries: list[np.ndarray], k: int, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (query index, keys, scores) for top-``k`` candidates that reach the threshold."""
        scores = self._scores[: len(queries)]
        thresholds = thresholds.copy()
        term_mask = np.zeros((len(queries), len(self._long_terms)), np.float32)
        short_maxima = np.empty((len(queries), len(self._block_maxima)))
        long_lists = [
            list_ids[list_ids >= 0] for list_ids in map(self._long_rows.take, queries)
        ]
        for query, (terms, query_scores) in enumerate(zip(queries, scores)):
            chunks = concat_ranges(self._starts.take(terms), self._sizes.take(terms))
            docs = self._docs.take(chunks, axis=0)
            weights = self._weights.take(chunks, axis=0)
            query_scores.fill(0)
            np.add.at(query_scores, docs.ravel(), weights.ravel())
            term_mask[query, long_lists[query]], short_maxima[query] = 1, _block_maxima(
                query_scores
            )
            if not thresholds[query]:
                seed_docs = np.flatnonzero(
                    query_scores >= _kth_best_score(short_maxima[query], k)
                )[:k]
                thresholds[query] = _kth_best_score(
                    self._finished(query_scores, long_lists[query], seed_docs), k
                )

        for query, docs, upper_bounds in self._survivors(
            term_mask, scores, short_maxima, thresholds
        ):
            threshold = thresholds[query]
            if len(docs) > k:
                docs = docs[
                    upper_bounds >= _kth_best_score(upper_bounds, k) * (1 - 2 * _RAISE)
                ]
            exact_scores = self._finished(scores[query], long_lists[query], docs)
            yield query, self.keys[docs[exact_scores >= threshold]], exact_scores[
                exact_scores >= threshold
            ]

    def _survivors(
        self,
        term_mask: np.ndarray,
        scores: np.ndarray,
        short_maxima: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (query index, docs, upper bounds) for documents whose bound reaches the threshold.

        ``term_mask`` marks each query's long lists. ``scores`` holds the partial scores from the
        short lists, and ``short_maxima`` their maximum in each block.
        """
        active = np.flatnonzero(
            short_maxima.max(axis=1) + term_mask @ self._maxima >= thresholds
        )
        block_bounds = short_maxima[active] + term_mask[active] @ self._block_maxima.T
        tile_starts = np.arange(0, scores.shape[1], _TILE_DOCS)
        tile_mask = np.logical_or.reduceat(
            block_bounds >= thresholds[active, None], tile_starts // BLOCK_DOCS, 1
        )
        candidates = []
        for start, query_mask in zip(tile_starts, tile_mask.T):
            tile = slice(start, start + _TILE_DOCS)
            queries = active[query_mask]
            upper_bounds = scores[queries, tile]
            upper_bounds += term_mask[queries] @ self._impacts[tile].T
            flat_idx = np.flatnonzero(upper_bounds >= thresholds[queries, None])
            rows, docs = np.divmod(flat_idx, _TILE_DOCS)
            candidates.append(
                (queries[rows], start + docs, upper_bounds.take(flat_idx))
            )
        queries, docs, upper_bounds = map(np.concatenate, zip(*candidates))
        order = np.argsort(queries, kind="stable")
        for group_idx in np.split(order, run_starts(queries[order]))[1:]:
            yield queries[group_idx[0]], docs[group_idx], upper_bounds[group_idx]

    def _finished(
        self, scores: np.ndarray, long_lists: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for ``docs`` by looking up term frequencies in the long lists."""
        exact_scores = scores[docs]
        for start in range(0, len(docs), _TILE_DOCS):
            tile_docs = docs[start : start + _TILE_DOCS, None]
            term_freqs = self._frequencies.take(
                tile_docs * len(self._long_terms) + long_lists
            )
            weights = self._bm25.weights(
                self._long_terms[long_lists], term_freqs, self._damping[tile_docs]
            )
            exact_scores[start : start + _TILE_DOCS] += weights.sum(axis=1)
        return exact_scores


def _block_maxima(scores: np.ndarray) -> np.ndarray:
    """Return each block's maximum by pairwise reduction, which is faster than a row-wise max."""
    for _ in range(BLOCK_DOCS.bit_length() - 1):
        scores = np.maximum(scores[::2], scores[1::2])
    return scores


def _kth_best_score(scores: np.ndarray, k: int) -> float:
    """Return the top-``k`` threshold, or the minimum positive score with fewer than ``k`` hits."""
    return (
        max(np.sort(scores)[-k], _SCORE_RESOLUTION)
        if len(scores) >= k
        else _SCORE_RESOLUTION
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], block: _QueryBlock, bm25: _Bm25, k: int
) -> Iterator[pa.RecordBatch]:
    top_keys = np.zeros((len(block.keys), k), np.int64)
    top_scores = np.zeros((len(block.keys), k))
    queries = [
        block.terms[start:end] for start, end in itertools.pairwise(block.bounds)
    ]
    postings = read_postings(batches, block.vocabulary)
    for segments in batch_by_weight(
        postings, lambda segment: len(segment.docs) + len(segment.keys), SHARD_POSTINGS
    ):
        shard = _Shard(segments, bm25)
        segments.clear()
        for batch_start in range(0, len(queries), shard.queries_at_once):
            batch_slice = slice(batch_start, batch_start + shard.queries_at_once)
            for offset, keys, scores in shard.contenders(
                queries[batch_slice], k, top_scores[batch_slice, -1]
            ):
                query = batch_start + offset
                keys = np.concatenate([top_keys[query], keys])
                scores = np.concatenate([top_scores[query], scores])
                top_idx = np.lexsort((keys, -scores))[:k]
                top_keys[query], top_scores[query] = keys[top_idx], scores[top_idx]
        del shard
    hits = np.nonzero(top_scores)
    yield pa.record_batch(
        {"query": block.keys[hits[0]], "key": top_keys[hits], "score": top_scores[hits]}
    )
