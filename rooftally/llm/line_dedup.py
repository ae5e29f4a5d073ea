"""Exact and near-duplicate line removal using a partition-based edit distance join.

The join follows Li et al., "Pass-Join" (2011). Each line is split into ``max_edits + 1`` segments,
so a near-duplicate must contain one of them unchanged at a nearby position. Segments are indexed
by line length and segment number, and each line probes lengths up to its own at the few positions
where a segment could match. Candidate pairs are verified with banded edit distance.
"""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    combine_hashes,
    hamming_distances,
    lengths_to_offsets,
    rebatch_by_size,
    make_span_hasher,
)
from rooftally.llm.corpus import WORD_PATTERN, broadcast_if_few_rows, assign_row_keys
from rooftally.llm.edit_distance import within_edit_distance
from rooftally.llm.repeats import Entries, find_duplicate_entries
from rooftally.llm.tiles import search_groups
from rooftally.operators.joins import lookup_join
from rooftally.scratch import Scratch


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 3, min_chars: int = 30
) -> DataFrame:
    """Remove duplicate lines, returning ``doc_id, n_lines, n_exact, n_near, text`` per row.

    Texts are split on line feeds. A line is removed if it equals an earlier one (``n_exact``), or
    else if it is within ``max_edits`` code-point edits of an earlier one and both have at least
    ``min_chars`` characters (``n_near``). Lines are ordered by document, then line number, and
    compared against the original input. Blank lines are always kept and are not counted. A null
    text becomes an empty string. Only one copy of a duplicated row keeps its lines, and rows with
    a null id sort last.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("Expected max_edits from 0 to below min_chars")
    with Scratch(docs.sparkSession) as scratch:
        keyed_docs = assign_row_keys(docs.select("doc_id", "text"), scratch.store)
        keyed_docs = keyed_docs.select("key", "doc_id", F.split("text", "\n")).toDF(
            "doc", "doc_id", "lines"
        )
        distinct_lines = scratch.store(_distinct_lines(keyed_docs))
        near_duplicates = _find_near_duplicate_lines(
            distinct_lines, max_edits, min_chars, scratch
        )
        doc_summaries = (
            distinct_lines.join(
                near_duplicates.withColumn("near", F.lit(True)), "key", "left"
            )
            .groupBy("first.doc")
            .agg(
                F.collect_list(F.when(F.isnull("near"), F.col("first.number"))).alias(
                    "kept"
                ),
                F.count("near").alias("n_near"),
            )
        )
        doc_summaries = scratch.store(doc_summaries)
        return scratch.keep(
            _rebuild_documents(keyed_docs.join(doc_summaries, "doc", "left"))
        )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(WORD_PATTERN)


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with a unique ``key`` and its ``first`` position."""
    lines = docs.select("doc", F.posexplode("lines").alias("number", "text"))
    return (
        lines.filter(~_is_blank(F.col("text")))
        .groupBy("text")
        .agg(F.min(F.struct("doc", "number")).alias("first"))
        .withColumns(
            {"key": F.monotonically_increasing_id(), "chars": F.char_length("text")}
        )
    )


def _rebuild_documents(docs: DataFrame) -> DataFrame:
    lines = F.col("lines")
    kept_indices = F.coalesce("kept", F.array())
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
    )
    n_lines = (F.array_size(lines) - F.array_size("blanks")).cast("long")
    n_near = F.coalesce("n_near", F.lit(0))
    output_lines = F.transform(
        F.sort_array(F.concat(kept_indices, "blanks")), lambda i: lines[i]
    )
    return docs.withColumn("blanks", blank_indices).select(
        "doc_id",
        n_lines.alias("n_lines"),
        (n_lines - F.array_size(kept_indices) - n_near).alias("n_exact"),
        n_near.alias("n_near"),
        F.array_join(output_lines, "\n").alias("text"),
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_chars: int, scratch: Scratch
) -> DataFrame:
    """Return the ``key`` of each distinct line that is a near-duplicate of an earlier one.

    A bucket holds the lines that index or probe a segment. Buckets with the same minimum key are
    searched together, so a pair that shares several segments is shuffled once.
    """
    lines = lines.filter(F.col("chars") >= min_chars)
    shared_segments = find_duplicate_entries(
        lines.select("key", "text"),
        functools.partial(
            _generate_segment_probes, max_edits=max_edits, min_chars=min_chars
        ),
        hashes=["segment"],
        payload=["key", "bytes", "indexed"],
        expected=lines.count() * len(_probe_offsets(max_edits)),
    )
    shared_segments = scratch.store(shared_segments.drop("first"))
    buckets = (
        shared_segments.groupBy("segment")
        .agg(F.min("key"), F.max("key"), F.max("indexed"))
        .toDF("segment", "group", "last", "indexed")
        .filter("group < last AND indexed = 1")
    )
    members = lookup_join(shared_segments, buckets, ["segment"], "inner").select(
        "group", "key", "bytes"
    )
    members = scratch.store(members.distinct())
    candidate_lines = lines.join(
        broadcast_if_few_rows(members.select("key")), "key", "left_semi"
    )
    return search_groups(
        members.withColumn("seeks", F.lit(True)),
        candidate_lines.select("key", "text", "first.doc", "first.number"),
        functools.partial(_find_lines_with_earlier_match, max_edits=max_edits),
        "key long",
    ).distinct()


def _probe_offsets(max_edits: int) -> list[tuple[int, int, int]]:
    """List the ``length_diff, segment, shift`` probes for lines ``length_diff`` characters shorter.

    Shifts are bounded because at least one unchanged segment has no more edits on either side
    than there are segments on that side.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _generate_segment_probes(
    batches: Iterable[pa.RecordBatch], max_edits: int, min_chars: int
) -> Iterator[Entries]:
    """Yield every line's probes. Unshifted probes at a line's own length are its index entries."""
    n_segments = max_edits + 1
    for batch in rebatch_by_size(batches, most_rows=2**14):
        texts = batch["text"].to_pylist()
        keys = batch["key"].to_numpy()
        lengths = np.array(list(map(len, texts)))
        hash_spans = make_span_hasher(
            np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        )
        offsets = lengths_to_offsets(lengths)[:-1]
        for length_diff, segment, shift in _probe_offsets(max_edits):
            eligible = lengths - length_diff >= min_chars
            target_lengths = lengths[eligible] - length_diff
            base_offsets = offsets[eligible] + shift
            starts = base_offsets + target_lengths * segment // n_segments
            ends = base_offsets + target_lengths * (segment + 1) // n_segments
            segment_hashes = combine_hashes(
                hash_spans(starts, ends), target_lengths * n_segments + segment
            )
            yield segment_hashes, keys[eligible], lengths[
                eligible
            ], length_diff == shift == 0


def _bigram_parity_sketch(text: str) -> np.ndarray:
    """Build a 256-bit parity sketch of character bigrams; one edit flips at most four bits."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    bigram_hashes = (code_points[:-1] * 1021 + code_points[1:]) * np.uint32(
        0x9E3779B1
    ) >> 24
    return np.packbits(np.bincount(bigram_hashes, minlength=256) % 2).view(np.uint64)


def _find_lines_with_earlier_match(
    seekers: list[dict], targets: list[dict], max_edits: int
) -> Iterator[tuple[int]]:
    """Yield the key of each line in ``seekers`` within ``max_edits`` of an earlier target.

    Candidates are verified in order of sketch Hamming distance, stopping at the first match.
    """
    texts = {line["key"]: line["text"] for line in seekers + targets}
    sketch_by_key = {key: _bigram_parity_sketch(text) for key, text in texts.items()}
    target_sketches = np.stack([sketch_by_key[line["key"]] for line in targets])
    doc_keys, line_numbers = np.array(
        [(line["doc"], line["number"]) for line in targets]
    ).T
    for line in seekers:
        distances = hamming_distances(target_sketches, sketch_by_key[line["key"]])
        is_earlier = (doc_keys < line["doc"]) | (
            (doc_keys == line["doc"]) & (line_numbers < line["number"])
        )
        candidates = np.flatnonzero(is_earlier & (distances <= 4 * max_edits))
        ranked_candidates = candidates[np.argsort(distances[candidates])]
        if any(
            within_edit_distance(line["text"], targets[i]["text"], max_edits)
            for i in ranked_candidates
        ):
            yield (line["key"],)
