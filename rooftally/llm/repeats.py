"""Duplicate detection over billions of small hashed entries, few of which share a hash.

Entries are shuffled in compressed packs, because the overhead of a Spark row exceeds the size of
an entry. Each task first resolves the duplicates within each chunk of its input and distributes
those ("settled") entries evenly, so the partition that owns a hot hash receives only one entry
per chunk.

The partition count grows with the corpus, so one pack per partition would soon hold a single
entry. Each chunk is therefore split into at most about ``FAN_OUT`` packs. With more partitions than
that, a pack goes to any task in a span of partitions, which resolves the duplicates it receives
and reshuffles the entries to narrower spans.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rooftally.llm.arrays import (
    compress_matrix,
    decompress_matrix,
    batch_by_weight,
    run_starts,
)
from rooftally.llm.corpus import get_shuffle_partitions

CHUNK_ENTRIES = 400_000
FAN_OUT = 2048

# Duplicate status stored in an entry's last field: unique, first occurrence or later occurrence.
_ALONE, _FIRST, _LATER = 0, 1, 2

_PACK_SCHEMA = "owner int, settled boolean, count long, data binary"

Entries = Sequence[np.ndarray]


def find_duplicate_entries(
    df: DataFrame,
    emit_entries: Callable[[Iterable[pa.RecordBatch]], Iterable[Entries]],
    hashes: Sequence[str],
    payload: Sequence[str],
    expected: int,
    with_first: bool = True,
) -> DataFrame:
    """Return entries with duplicate ``hashes``; ``first`` flags each group's lowest ``payload``.

    ``emit_entries`` converts batches of ``df`` to 64-bit columns: the hashes, then the payload.
    ``expected`` is the estimated total entry count, used to size the shuffle. ``df`` must have a
    unique ``key``; rows are processed in key order so that a retried task builds identical chunks.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), expected // (2 * CHUNK_ENTRIES)
    )
    names, width = [*hashes, *payload], len(hashes)
    first_span, *remaining_spans = _shuffle_spans(num_partitions)

    def build_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in batch_by_weight(
            emit_entries(batches), lambda part: len(part[0]), CHUNK_ENTRIES
        ):
            yield _pack_entries(
                _sort_and_mark_duplicates(
                    np.hstack(list(map(_to_entry_matrix, parts))), width
                ),
                num_partitions,
                first_span,
            )

    def merge_and_repack(
        batches: Iterable[pa.RecordBatch], span: int
    ) -> Iterator[pa.RecordBatch]:
        unresolved_packs = []
        for batch in batches:
            yield batch.filter(batch["settled"])
            unresolved_packs += _unpack_entries(batch, len(names), settled=False)
        if unresolved_packs:
            yield _pack_entries(_merged(unresolved_packs, width), num_partitions, span)

    packs_df = df.sortWithinPartitions("key").mapInArrow(build_packs, _PACK_SCHEMA)
    for span in remaining_spans:
        shuffled_df = packs_df.repartitionById(num_partitions, "owner")
        packs_df = shuffled_df.mapInArrow(
            functools.partial(merge_and_repack, span=span), _PACK_SCHEMA
        )
    return packs_df.repartitionById(num_partitions, "owner").mapInArrow(
        functools.partial(
            _reduce_packs, names=names, width=width, with_first=with_first
        ),
        "".join(f"{name} long, " for name in names) + "first boolean",
    )


def _shuffle_spans(num_partitions: int) -> list[int]:
    """Return how many adjacent partitions share a pack at each shuffle stage, ending with 1."""
    span = math.ceil(num_partitions / FAN_OUT)
    return [span, *_shuffle_spans(span)] if span > 1 else [1]


def _to_entry_matrix(columns: Entries) -> np.ndarray:
    entries = np.full((len(columns) + 1, len(columns[0])), _ALONE, np.int64)
    for field, values in zip(entries, columns):
        field[:] = values
    return entries


def _sort_and_mark_duplicates(entries: np.ndarray, width: int) -> np.ndarray:
    """Sort entries and mark duplicates, comparing the first ``width`` fields."""
    entries = entries.take(np.argsort(entries[0]), axis=1)
    matches_previous = np.zeros(entries.shape[1] + 1, bool)
    matches_previous[1:-1] = entries[0, 1:] == entries[0, :-1]
    candidate_idx = np.flatnonzero(matches_previous[1:] | matches_previous[:-1])
    candidates = entries.take(candidate_idx, axis=1)
    candidates = candidates.take(np.lexsort(candidates[-2::-1]), axis=1)
    is_duplicate = (candidates[:width, 1:] == candidates[:width, :-1]).all(axis=0)
    candidates[-1, :-1][is_duplicate] = _FIRST
    candidates[-1, 1:][is_duplicate] = _LATER
    entries[:, candidate_idx] = candidates
    return entries


def _pack_entries(
    entries: np.ndarray, num_partitions: int, span: int
) -> pa.RecordBatch:
    """Split sorted entries into packs: unresolved ones by partition span, resolved ones evenly.

    A pack's content determines its partition within the span, so routing is stable on task retry.
    """
    is_later = entries[-1] == _LATER
    unresolved = entries.compress(~is_later, axis=1)
    resolved = entries.compress(is_later, axis=1)
    hash_targets = ((unresolved[0] >> 32) + 2**31) * num_partitions >> 32
    uniform_targets = np.linspace(
        0, num_partitions, is_later.sum(), endpoint=False, dtype=np.int64
    )
    routes = (False, unresolved, hash_targets, span), (
        True,
        resolved,
        uniform_targets,
        _shuffle_spans(num_partitions)[0],
    )
    packs = []
    for settled, route_entries, targets, route_span in routes:
        span_starts = targets - targets % route_span
        for start, end in itertools.pairwise(
            [*run_starts(span_starts), len(span_starts)]
        ):
            pack = route_entries[:, start:end]
            span_start = span_starts[start]
            partition_id = span_start + pack.sum() % min(
                route_span, num_partitions - span_start
            )
            packs.append((partition_id, settled, end - start, compress_matrix(pack)))
    field_types = {
        "owner": pa.int32(),
        "settled": pa.bool_(),
        "count": pa.int64(),
        "data": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(packs, pa.struct(field_types)))


def _unpack_entries(
    packs: pa.RecordBatch, num_fields: int, settled: bool
) -> Iterator[np.ndarray]:
    for pack in packs.filter(np.asarray(packs["settled"]) == settled).to_pylist():
        yield decompress_matrix(pack["data"], num_fields + 1, pack["count"])


def _merged(unresolved_packs: list[np.ndarray], width: int) -> np.ndarray:
    """Merge packs and mark duplicates. Clears the input list to free memory for the sort."""
    entries = np.hstack(unresolved_packs)
    unresolved_packs.clear()
    return _sort_and_mark_duplicates(entries, width)


def _reduce_packs(
    batches: Iterable[pa.RecordBatch],
    names: Sequence[str],
    width: int,
    with_first: bool,
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(entries: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [*entries[:-1], entries[-1] == _FIRST], [*names, "first"]
        )

    unresolved_packs = []
    for batch in batches:
        yield from map(
            to_record_batch, _unpack_entries(batch, len(names), settled=True)
        )
        unresolved_packs += _unpack_entries(batch, len(names), settled=False)
    if unresolved_packs:
        entries = _merged(unresolved_packs, width)
        yield to_record_batch(
            entries.compress(entries[-1] >= (_FIRST if with_first else _LATER), axis=1)
        )
