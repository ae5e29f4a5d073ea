"""Recompression of word sequences, after Jeż, "Recompression: a simple and powerful technique".

Each round replaces every run of one symbol by a new symbol, splits the alphabet into a left and a
right half, and replaces every left-right pair by a new symbol. Symbol IDs and the alphabet split
derive from content hashes, so they are consistent across tasks without a shared dictionary. Each
decision depends only on a symbol's neighbours, so identical passages produce identical symbols
except at their boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rooftally.llm.arrays import combine_hashes

# Each round shortens the sequence by a quarter, so the final symbols span thousands of words.
ROUNDS = 28


@dataclass(frozen=True)
class Level:
    """The symbol sequence after one compression step.

    ``names`` holds the symbol hashes and ``new`` the indices of the symbols created in this step.
    Symbol ``i`` covers the words from ``cuts[i]`` to ``cuts[i + 1]``. It is produced in any text
    that has the same words from ``context_starts[i]`` to ``context_ends[i]``.
    """

    names: np.ndarray
    cuts: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray
    new: np.ndarray


def recompress(names: np.ndarray, doc_bounds: np.ndarray) -> Iterator[Level]:
    """Yield each compression level of the word hashes. No symbol crosses a document boundary."""
    offsets = np.arange(len(names) + 1, dtype=np.int32)
    is_interior = np.ones(len(offsets), bool)
    is_interior[doc_bounds] = False
    level = Level(names, offsets, offsets[:-1], offsets[1:], offsets[:0])
    for round_idx in range(ROUNDS):
        if not is_interior[level.cuts].any():
            return
        yield (level := _name_runs(level, is_interior))
        yield (level := _name_pairs(level, is_interior, round_idx))


def _name_runs(level: Level, is_interior: np.ndarray) -> Level:
    """Replace each run of a repeated symbol with a new symbol.

    A run's context includes both neighbours, since either could have extended it.
    """
    merge_mask = is_interior[level.cuts]
    merge_mask[1:-1] &= level.names[1:] == level.names[:-1]
    bounds = np.flatnonzero(~merge_mask)
    hashes = level.names[bounds[:-1]]
    lengths = np.diff(bounds)
    new_idx = np.flatnonzero(lengths > 1)
    hashes[new_idx] = combine_hashes(hashes[new_idx], lengths[new_idx])
    return Level(
        hashes,
        level.cuts[bounds],
        *_merge_contexts(level, bounds[:-1] - 1, bounds[1:]),
        new_idx,
    )


def _name_pairs(level: Level, is_interior: np.ndarray, round_idx: int) -> Level:
    """Replace each left-right pair with a new symbol.

    An unpaired symbol's context includes the neighbour it could have paired with.
    """
    is_right = (level.names & np.uint64(1 << round_idx)) != 0
    merge_mask = is_interior[level.cuts]
    merge_mask[1:-1] &= ~is_right[:-1] & is_right[1:]
    bounds = np.flatnonzero(~merge_mask)
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    hashes = level.names[first_idx]
    new_idx = np.flatnonzero(first_idx < last_idx)
    hashes[new_idx] = combine_hashes(hashes[new_idx], level.names[last_idx[new_idx]])
    contexts = _merge_contexts(
        level, first_idx - is_right[first_idx], last_idx + ~is_right[last_idx]
    )
    return Level(hashes, level.cuts[bounds], *contexts, new_idx)


def _merge_contexts(
    level: Level, first_idx: np.ndarray, last_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the combined context of each symbol range. Indices may be one past either end."""
    starts = np.append(level.context_starts, np.int32(-1))
    ends = np.append(level.context_ends, level.cuts[-1] + 1)
    return starts[first_idx], ends[last_idx]
