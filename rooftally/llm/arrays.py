"""Executor-side array helpers for size-bounded batching, tokenization and 64-bit hashing."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20, most_rows: int = 512
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        weights = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes // most_rows
        )
        starts = run_starts((np.cumsum(weights) - weights) // target_bytes)
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def batch_by_weight[Item](
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``limit``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += weight_fn(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking indices covered by any range; ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values + _HASH_BASE
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes."""
    return mix64(left * _HASH_BASE + right.astype(np.uint64, copy=False))


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the bitwise Hamming distance between each row and ``sketch``."""
    return np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)


def make_span_hasher(
    symbols: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps start and end offsets to rolling hashes in O(1) per span."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols * np.cumprod(np.full(len(symbols), _HASH_BASE)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(prefix_sums), _HASH_BASE_INVERSE))
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array; the inverse of ``to_raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a 64-bit matrix with zstd, byte-shuffling it first so small values compress well."""
    byte_planes = (
        np.ascontiguousarray(matrix).reshape(-1).view(np.uint8).reshape(-1, 8).T
    )
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def decompress_matrix(data: bytes, n_rows: int, n_cols: int) -> np.ndarray:
    """Restore a matrix compressed by ``compress_matrix``."""
    byte_planes = np.frombuffer(
        pa.decompress(data, 8 * n_rows * n_cols, "zstd"), np.uint8
    )
    return byte_planes.reshape(8, -1).T.copy().view(np.int64).reshape(n_rows, n_cols)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace, stored as flat arrays.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` has ``counts[i]`` words,
    starting at word index ``bounds[i]``, and ``owners`` maps each word to the index of its text.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.text_offsets = to_raw_bytes(
            pc.ascii_lower(texts) if lower else texts
        )
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_mid_word = np.zeros(len(self.data) + 1, bool)
        is_mid_word[1:-1] = self._solid[1:] & self._solid[:-1]
        is_mid_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._solid & ~is_mid_word[:-1])
        self.ends = np.flatnonzero(self._solid & ~is_mid_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        return from_raw_bytes(self.data[self._solid], offsets, pa.string())

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        extra_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, combine_hashes(mix64(extra_chunks), offsets))
        return combine_hashes(hashes, lengths)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))
