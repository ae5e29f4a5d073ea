"""The merge step of byte-level BPE.

Within a pre-token, the adjacent pair whose concatenated bytes have the lowest rank merges first,
with ties going to the leftmost pair. A pre-token already in the vocabulary is a single token.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.arrays import lengths_to_offsets, concat_ranges, to_raw_bytes

# Short pieces use vectorized merging, one pair each per step; that is quadratic for long pieces.
_LONG_PIECE_BYTES = 128
_NO_MERGE, _ABSORBED = 2**30, -1


class BpeMerger:
    """Encodes pre-tokens as ids. During merging, each id is stored at its token's start offset."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = pa.array(list(ranks))
        self._token_ids = np.array(list(ranks.values()))
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._radix = int(self._token_ids.max()) + 1
        pair_ranks = {
            ranks[token[:split]] * self._radix + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks))
        self._merged = np.array([*pair_ranks.values(), _NO_MERGE])

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece. Each distinct piece is merged only once."""
        encoded = pieces.cast(pa.binary()).dictionary_encode()
        data, offsets = to_raw_bytes(encoded.dictionary)
        starts, sizes = offsets[:-1], np.diff(offsets)
        vocab_indices = (
            pc.index_in(encoded.dictionary, self._tokens).fill_null(-1).to_numpy()
        )
        is_short_oov = (vocab_indices < 0) & (sizes <= _LONG_PIECE_BYTES)

        ids = np.full(len(data), _ABSORBED)
        ids[starts[vocab_indices >= 0]] = self._token_ids[
            vocab_indices[vocab_indices >= 0]
        ]
        positions = concat_ranges(starts[is_short_oov], sizes[is_short_oov])
        ids[positions] = self._merge_short(data[positions], sizes[is_short_oov])
        for piece in np.flatnonzero((vocab_indices < 0) & ~is_short_oov):
            span = slice(offsets[piece], offsets[piece + 1])
            ids[span] = self._merge_long(data[span].tobytes())

        token_starts = np.flatnonzero(ids != _ABSORBED)
        list_offsets = np.searchsorted(token_starts, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, ids[token_starts].astype(np.int32)
        ).take(encoded.indices)

    def _merge_short(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        while len(sizes):
            active_ids = ids[positions]
            offsets = lengths_to_offsets(sizes)
            ranks = self._merged[
                self._pairs.get_indexer(
                    active_ids * self._radix + np.roll(active_ids, -1)
                )
            ]
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            left_indices = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions[left_indices]], ids[positions[left_indices + 1]] = (
                ranks[left_indices],
                _ABSORBED,
            )
            is_active = np.repeat(can_merge, sizes)
            is_active[left_indices + 1] = False
            positions = positions[is_active]
            sizes = sizes[can_merge] - 1
        return ids

    def _merge_long(self, piece: bytes) -> list[int]:
        ids = self._byte_ids[list(piece)].tolist()
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (end := next_pos[next_pos[start]]) <= len(piece):
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, end))

        for start in range(len(piece)):
            push_candidate(start)
        while merge_heap:
            rank, start, end = heapq.heappop(merge_heap)
            if ids[start] != _ABSORBED and next_pos[next_pos[start]] == end:
                ids[start], ids[next_pos[start]] = rank, _ABSORBED
                next_pos[start], prev_pos[end] = end, start
                push_candidate(prev_pos[start])
                push_candidate(start)
        return ids
