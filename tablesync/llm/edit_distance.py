"""Edit distances between sequences of hashable symbols.

Implements the bit-parallel algorithm of Myers ("A Fast Bit-Vector Algorithm for Approximate String
Matching Based on Dynamic Programming", 1999). Each column of the DP matrix is encoded as two Python
integers, so there is no limit on pattern length.
"""

from collections.abc import Hashable, Sequence


def edit_distance(source: Sequence[Hashable], target: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between two sequences."""
    if source == target:
        return 0
    return _last_dp_row(source, target, free_start=False)[-1] if source else len(target)


def best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return (distance, start, end) for the first span of ``text`` closest to ``pattern``."""
    distances_by_end = _last_dp_row(pattern, text, free_start=True)
    distance = min(distances_by_end)
    end = distances_by_end.index(distance)
    window = text[max(end - len(pattern) - distance, 0) : end]
    length = _last_dp_row(pattern[::-1], window[::-1], free_start=False).index(distance)
    return distance, end - length, end


def _last_dp_row(
    pattern: Sequence[Hashable], text: Sequence[Hashable], free_start: bool
) -> list[int]:
    """Return the edit distance from ``pattern`` to each prefix of ``text``.

    With ``free_start``, use the closest suffix of each prefix instead.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = (full_mask + 1) >> 1
    vert_pos = full_mask
    vert_neg = 0
    row = [len(pattern)]
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        row.append(row[-1] + bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit))
        horiz_pos = horiz_pos << 1 | (not free_start)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return row
