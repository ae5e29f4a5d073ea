"""Substring deduplication by recompression: keep only the first occurrence of a long passage.

Texts are recompressed into progressively larger symbols, and two kinds of symbol are matched across
the corpus. A *long* symbol that also occurs earlier confirms every window inside it as a duplicate,
which resolves most of a long repeat at once. Short repeats and the boundaries of long ones are
found through *anchors*: a window's anchor is the largest symbol that its own words are guaranteed
to produce, together with the words that follow it. Identical windows have identical anchors, so
only windows that share an anchor need to be compared, each by a 128-bit hash.
"""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    TokenizedTexts,
    range_coverage_mask,
    from_raw_bytes,
    lengths_to_offsets,
    run_starts,
    rebatch_by_size,
    make_span_hasher,
)
from rooftally.llm.corpus import assign_row_keys, total_text_bytes
from rooftally.llm.recompression import recompress
from rooftally.llm.repeats import Entries, find_duplicate_entries
from rooftally.scratch import Scratch

# Every _LONG_LEVELS levels, emit the new symbols that span at least _LONG_WINDOWS window lengths.
_LONG_LEVELS, _LONG_WINDOWS = 8, 3


def remove_repeated_passages(docs_df: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove repeated passages, returning ``doc_id, n_words, n_removed, removed, text`` per row.

    A window is ``window_words`` consecutive words of one document. A word is removed if it lies in
    a window that also occurs earlier in the original input, in a previous document or the same one.
    ``removed`` lists the removed spans as ``start`` and ``end`` word offsets. ``text`` holds the
    remaining words, each with its trailing whitespace. Null or blank text has no words. Among
    duplicate rows, one keeps its words; rows with a null ID are ordered last.
    """
    if window_words < 1:
        raise ValueError("Expected a window of at least one word")
    with Scratch(docs_df.sparkSession) as scratch:
        keyed_df = assign_row_keys(
            docs_df.select("doc_id", "text"), scratch.store
        ).drop("row")
        texts_df = keyed_df.select("key", "text")
        duplicates_df = find_duplicate_entries(
            texts_df,
            functools.partial(_emit_symbols_and_anchors, width=window_words),
            hashes=["content", "symbol"],
            payload=["key", "start", "windows"],
            expected=total_text_bytes(texts_df) // window_words,
        )
        is_confirmed = F.col("symbol") != 0
        marks_df = scratch.store(
            duplicates_df.filter(~(is_confirmed & F.col("first"))).select(
                "key", "start", "windows", is_confirmed.alias("proven")
            )
        )
        duplicate_windows_df = find_duplicate_entries(
            texts_df.join(_group_marks_by_document(marks_df), "key"),
            functools.partial(_emit_candidate_windows, width=window_words),
            hashes=["content", "opening"],
            payload=["key", "start"],
            expected=marks_df.filter("NOT proven").agg(F.sum("windows")).first()[0]
            or 0,
            with_first=False,
        )
        duplicate_windows_df = duplicate_windows_df.select(
            "key", "start", F.lit(1).alias("windows")
        )
        removal_marks_df = scratch.store(
            _group_marks_by_document(
                duplicate_windows_df.union(marks_df.filter("proven").drop("proven"))
            )
        )
        return scratch.keep(
            keyed_df.join(removal_marks_df, "key", "left").mapInArrow(
                functools.partial(_remove_marked_words, width=window_words),
                "doc_id long, n_words long, n_removed long, "
                "removed array<struct<start: long, end: long>>, text string",
            )
        )


def _group_marks_by_document(marks_df: DataFrame) -> DataFrame:
    """Collect each document's marked window ranges into an array, bounded by document length."""
    mark = F.struct(*marks_df.drop("key").columns)
    return marks_df.groupBy("key").agg(F.collect_list(mark).alias("marks"))


def _emit_symbols_and_anchors(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Entries]:
    """Yield long symbols and anchors (``symbol`` = 0), each with the window range it represents.

    An anchor starts at least ``margin`` words into its window and spans ``anchor_length`` words.
    Only a symbol whose context stays within those limits is identical in every copy of the window.
    """
    anchor_length = (width + 1) // 2
    margin = width // 6
    for batch in rebatch_by_size(batches, 2**19):
        words = TokenizedTexts(batch["text"])
        word_hashes = words.hashes()
        doc_keys = batch["key"].to_numpy()
        hash_spans = make_span_hasher(word_hashes)
        priorities = _symbol_priority(np.ones(len(words)), word_hashes)
        emitted_ends = np.zeros(len(words), np.int32)
        for level_number, level in enumerate(recompress(word_hashes, words.bounds), 1):
            starts = level.cuts[level.new]
            stable_idx = level.new[
                (level.context_starts[level.new] >= starts - margin)
                & (level.context_ends[level.new] <= starts + anchor_length)
            ]
            starts = level.cuts[stable_idx]
            priorities[starts] = _symbol_priority(
                level.cuts[stable_idx + 1] - starts, level.names[stable_idx]
            )
            if level_number % _LONG_LEVELS == 0:
                long_idx = np.flatnonzero(np.diff(level.cuts) >= _LONG_WINDOWS * width)
                long_idx = long_idx[
                    emitted_ends[level.cuts[long_idx]] != level.cuts[long_idx + 1]
                ]
                starts = level.cuts[long_idx]
                ends = level.cuts[long_idx + 1]
                emitted_ends[starts] = ends
                locations = _locate_words(words, doc_keys, starts)
                window_counts = ends - starts - width + 1
                yield hash_spans(starts, ends), level.names[
                    long_idx
                ] | 1, *locations, window_counts

        windows = words.windows(width)
        anchors = _sliding_argmax(priorities, width - anchor_length - margin + 1)[
            windows + margin
        ]
        first_idx = run_starts(anchors)
        anchors = anchors[first_idx]
        window_counts = np.diff(first_idx, append=len(windows))
        yield hash_spans(anchors, anchors + anchor_length), 0, *_locate_words(
            words, doc_keys, windows[first_idx]
        ), window_counts


def _symbol_priority(lengths: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Return a 32-bit priority that ranks symbols by length, then by hash."""
    return np.minimum(lengths, 255).astype(np.uint64) << 24 | names >> 40


def _sliding_argmax(priorities: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the first maximum in each sliding window of ``span`` priorities."""
    index_mask = np.uint64(0xFFFFFFFF)
    maxima = priorities << 32 | (
        index_mask - np.arange(len(priorities), dtype=np.uint64)
    )
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        maxima = np.maximum(maxima[:-step], maxima[step:])
        covered = covered + step
    return (index_mask - (maxima & index_mask)).astype(np.int64)


def _locate_words(
    words: TokenizedTexts, doc_keys: np.ndarray, word_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map batch-level word indices to document keys and word offsets within each document."""
    doc_idx = words.owners[word_idx]
    return doc_keys[doc_idx], word_idx - words.bounds[doc_idx]


def _marked_window_ranges(
    words: TokenizedTexts, marks: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) window index of each mark."""
    doc_starts = np.repeat(
        words.bounds[:-1], marks.value_lengths().fill_null(0).to_numpy()
    )
    starts = doc_starts + marks.flatten().field("start").to_numpy()
    return starts, starts + marks.flatten().field("windows").to_numpy()


def _emit_candidate_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Entries]:
    """Yield the windows that share an anchor.

    Confirmed duplicates are skipped, since they can never be the first occurrence.
    """
    for batch in rebatch_by_size(batches):
        words = TokenizedTexts(batch["text"])
        starts, ends = _marked_window_ranges(words, batch["marks"])
        is_confirmed = np.asarray(batch["marks"].flatten().field("proven"))
        candidates = np.flatnonzero(
            range_coverage_mask(starts, ends, len(words))
            & ~range_coverage_mask(starts[is_confirmed], ends[is_confirmed], len(words))
        )
        hash_spans = make_span_hasher(words.hashes())
        yield (
            hash_spans(candidates, candidates + width),
            hash_spans(candidates, candidates + width // 2),
            *_locate_words(words, batch["key"].to_numpy(), candidates),
        )


def _remove_marked_words(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = TokenizedTexts(batch["text"])
        starts, ends = _marked_window_ranges(words, batch["marks"])
        is_removed = range_coverage_mask(starts, ends + width - 1, len(words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(
                    words.owners[is_removed], minlength=len(batch)
                ),
                "removed": _removed_spans(words, is_removed),
                "text": _rebuild_texts(words, is_removed),
            }
        )


def _removed_spans(words: TokenizedTexts, is_removed: np.ndarray) -> pa.ListArray:
    run_bounds = np.append(run_starts(2 * words.owners + is_removed), len(words))
    is_removed_run = is_removed[run_bounds[:-1]]
    starts = run_bounds[:-1][is_removed_run]
    ends = run_bounds[1:][is_removed_run]
    doc_starts = words.bounds[words.owners[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds).astype(np.int32), spans
    )


def _rebuild_texts(words: TokenizedTexts, is_removed: np.ndarray) -> pa.Array:
    """Rebuild each text from its remaining words, preserving their trailing whitespace."""
    next_starts = np.append(words.starts[1:], len(words.data))[: len(words)]
    ends = np.minimum(next_starts, words.text_offsets[words.owners + 1])
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts[~is_removed]] += 1
    deltas[ends[~is_removed]] -= 1
    data = words.data[np.cumsum(deltas[:-1], dtype=np.int8) > 0]
    offsets = lengths_to_offsets((ends - words.starts) * ~is_removed)[words.bounds]
    return from_raw_bytes(data, offsets, pa.string())
