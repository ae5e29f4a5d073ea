"""Bounded Levenshtein distance check using a banded bit-parallel algorithm.

The recurrence is from Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit
distances" (2003). Integer bit vectors encode the deltas between adjacent cells in a column of the
distance matrix, covering only the rows within the maximum distance of the main diagonal.
"""

import bisect


def within_edit_distance(source: str, target: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_distance``."""
    distance = abs(len(source) - len(target))
    if distance > max_distance:
        return False
    for _ in ("prefix", "suffix"):
        prefix_length = _common_prefix_length(source, target)
        source = source[prefix_length:][::-1]
        target = target[prefix_length:][::-1]

    band_mask = 2 ** (2 * max_distance + 1) - 1
    final_diagonal = 1 << (max_distance + len(source) - len(target))
    vert_neg = 2**max_distance - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each character to the column where it last entered the band and its match mask there.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        last_column, mask = match_masks.get(char, (column, 0))
        return mask >> (column - last_column)

    for column in range(-max_distance, len(target)):
        if column + max_distance < len(source):
            next_char = source[column + max_distance]
            match_masks[next_char] = (
                column,
                get_match_mask(next_char, column) | 1 << 2 * max_distance,
            )
        if column < 0:
            continue
        matches = get_match_mask(target[column], column)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal
        if distance > max_distance:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _common_prefix_length(source: str, target: str) -> int:
    lengths = range(1, min(len(source), len(target)) + 1)
    return bisect.bisect_left(
        lengths, True, key=lambda end: source[:end] != target[:end]
    )
