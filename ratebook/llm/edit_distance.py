"""Approximate substring matching on word sequences using exact edit distance."""

from collections import defaultdict
from collections.abc import Sequence


def find_closest_passage(
    pattern: Sequence[str], words: Sequence[str]
) -> tuple[int, int, int]:
    """Return `(distance, start, end)` for the first `words[start:end]` closest to `pattern`."""
    distance, end = _find_best_match_end(pattern, words)
    window = words[max(0, end - len(pattern) - distance) : end]
    return distance, end - _find_best_match_end(pattern[::-1], window[::-1])[1], end


def _find_best_match_end(
    pattern: Sequence[str], words: Sequence[str]
) -> tuple[int, int]:
    """Return the best match's `(distance, end)` using Myers' bit-vector algorithm (1999).

    Each column of the dynamic programming table is encoded as bit vectors of positive and negative
    vertical deltas (`pos_v`, `neg_v`). `pos_h` and `neg_h` hold the horizontal deltas.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_row_mask = (1 << len(pattern)) >> 1
    pos_v = column_mask
    neg_v = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (((match_mask & pos_v) + pos_v) ^ pos_v) | match_mask | neg_v
        pos_h = neg_v | ~(diag_zero | pos_v)
        neg_h = pos_v & diag_zero
        distance += bool(pos_h & last_row_mask) - bool(neg_h & last_row_mask)
        pos_v = (neg_h << 1 | ~(diag_zero | pos_h << 1)) & column_mask
        neg_v = pos_h << 1 & diag_zero & column_mask
        if distance < best[0]:
            best = (distance, end)
    return best
