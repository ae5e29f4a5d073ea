"""Byte-level BPE that encodes long texts in parallel as overlapping chunks.

Merges never cross a pre-token boundary, and two regex scans that reach the same boundary from
different offsets produce the same splits from there on. Each chunk is therefore pre-tokenised
separately, adjacent chunks are stitched at the first common boundary in their overlap, and the
spans between stitch points are encoded independently. The ids match encoding the whole text.
"""

import base64
import functools
import itertools
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
    rebatch_by_size,
)
from rooftally.llm.corpus import assign_row_keys, get_shuffle_partitions, sanitize_text
from rooftally.llm.merges import BpeMerger
from rooftally.operators.joins import union_by_name
from rooftally.scratch import Scratch

# GPT-2 pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries this close to a chunk's end may be caused by truncation, e.g. ``'ll`` cut to ``'l``.
_LOOKAHEAD = 4


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank (also the token id), plus the split pattern.

    The installed ``regex`` version defines letters and digits. A tokenizer built on an older
    Unicode version splits differently around characters that have been added since.
    """

    ranks: dict[bytes, int]
    pattern: str = PRETOKEN_PATTERN

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens."""
        return regex.findall(self.pattern, text, concurrent=False)

    @functools.cached_property
    def merges(self) -> BpeMerger:
        return BpeMerger(self.ranks)

    @functools.cached_property
    def by_id(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 2**15,
    overlap_chars: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id, token_ids`` for every row, including duplicates and rows with a null id.

    No special tokens are added, and null or empty text yields no ids. Texts that fit in one chunk
    are encoded without a shuffle. If an overlap has no common boundary (e.g. inside a very long
    word), that text is retried with larger chunks and overlaps.

    ``round_trip`` adds a ``decoded`` column with the decoded bytes. This is equivalent to calling
    ``decode``, but avoids a second Python worker per task.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("Expected an overlap between one character and a whole chunk")
    df = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    fits_one_chunk = F.char_length("text") <= chunk_chars + overlap_chars
    encoded_dfs = [_encode_spans(df.filter(fits_one_chunk), vocabulary, round_trip)]
    with Scratch(docs.sparkSession) as scratch:
        pending = assign_row_keys(
            scratch.store(df.filter(~fits_one_chunk)), scratch.store
        ).drop("row")
        while not pending.isEmpty():
            chunks = scratch.store(
                _scan_chunk_boundaries(pending, vocabulary, chunk_chars, overlap_chars)
            )
            stitch_points = scratch.store(_find_stitch_points(chunks, chunk_chars))
            retry_keys = stitch_points.filter("start IS NULL").select("key")
            stitched = chunks.join(
                stitch_points.join(retry_keys, "key", "left_anti"), ["key", "number"]
            )
            encoded = scratch.keep(_encode_stitched(stitched, vocabulary))
            if round_trip:
                encoded = encoded.withColumn("decoded", decode("token_ids", vocabulary))
            encoded_dfs.append(encoded)
            pending = scratch.store(pending.join(retry_keys, "key", "left_semi"))
            chunk_chars, overlap_chars = 8 * chunk_chars, 8 * overlap_chars
    return union_by_name(encoded_dfs)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to raw bytes. A null array yields empty bytes; unknown ids raise."""
    tokens_by_id = vocabulary.by_id

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        parts = [
            _concat_token_bytes(ids.slice(start, 512), tokens_by_id)
            for start in range(0, len(ids), 512)
        ]
        return pa.chunked_array(parts, pa.binary()).combine_chunks()

    return decoded(token_ids)


def _concat_token_bytes(ids: pa.ListArray, tokens_by_id: pa.Array) -> pa.Array:
    tokens = tokens_by_id.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("A token id is not in the vocabulary")
    data, offsets = to_raw_bytes(tokens)
    counts = ids.value_lengths().fill_null(0).to_numpy()
    return from_raw_bytes(data, offsets[lengths_to_offsets(counts)], pa.binary())


def _encode_spans(
    df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with its ``token_ids``. Text must start and end on pre-token boundaries."""
    merger = vocabulary.merges
    tokens_by_id = vocabulary.by_id

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 2**21, 2**14):
            texts = batch["text"].to_pylist()
            pretokens = [
                pa.array(vocabulary.split(text), pa.string()) for text in texts
            ]
            ids = merger.encode(pa.concat_arrays(pretokens))
            row_offsets = ids.offsets.take(
                lengths_to_offsets(list(map(len, pretokens)))
            )
            ids = pa.ListArray.from_arrays(row_offsets, ids.values)
            batch = batch.drop_columns("text").append_column("token_ids", ids)
            yield (
                batch.append_column("decoded", _concat_token_bytes(ids, tokens_by_id))
                if round_trip
                else batch
            )

    schema = f"{df.drop('text').schema.toDDL()}, token_ids array<int>"
    return df.mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )


def _scan_chunk_boundaries(
    df: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Chunk each text and find the pre-token boundaries in the ``head`` and ``tail`` overlaps."""

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            for row_index, text in enumerate(batch["text"].to_pylist()):
                id_columns = batch.select(["key", "doc_id"]).slice(row_index, 1)
                starts = range(0, max(len(text) - overlap_chars, 1), chunk_chars)
                for chunk_index, start in enumerate(starts):
                    chunk = text[start : start + chunk_chars + overlap_chars]
                    yield id_columns.append_column(
                        "number", [chunk_index]
                    ).append_column("text", [chunk])

    def find_boundaries(text: str) -> dict[str, list[int]]:
        """Find overlap boundaries, skipping those after whitespace, which depend on lookahead."""
        ends = np.fromiter(
            itertools.accumulate(map(len, vocabulary.split(text))), np.int64
        )
        return {
            side: [
                end - start
                for end in ends[
                    (ends > start) & (ends <= start + overlap_chars - _LOOKAHEAD)
                ]
                if not text[end - 1].isspace()
            ]
            for side, start in (("head", 0), ("tail", chunk_chars))
        }

    @F.arrow_udf("head array<int>, tail array<int>")
    def find_boundaries_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}
        )
        return pa.array([find_boundaries(text.as_py()) for text in texts], result_type)

    chunks = df.mapInArrow(
        split_into_chunks, "key long, doc_id long, number long, text string"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), "key", "number"
    )
    return repartitioned.withColumn("found", find_boundaries_udf("text")).select(
        *chunks.columns, "found.*"
    )


def _find_stitch_points(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Return each chunk's span to encode. ``start`` is null if there is no common boundary."""
    window = Window.partitionBy("key").orderBy("number")
    common_boundary = F.array_min(F.array_intersect("head", F.lag("tail").over(window)))
    starts = chunks.select(
        "key",
        "number",
        F.when(F.col("number") == 0, 0).otherwise(common_boundary).alias("start"),
    )
    return starts.withColumn("end", F.lead("start").over(window) + chunk_chars)


def _encode_stitched(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    length = F.coalesce("end", F.char_length("text")) - F.col("start")
    span = F.col("text").substr(F.col("start") + 1, length).alias("text")
    encoded_spans = _encode_spans(
        chunks.select("key", "doc_id", "number", span), vocabulary
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("number", "token_ids")))[
        "token_ids"
    ]
    return (
        encoded_spans.groupBy("key", "doc_id")
        .agg(F.flatten(ordered_ids).alias("token_ids"))
        .drop("key")
    )
