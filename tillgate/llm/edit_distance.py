"""Myers' (1999) bit-parallel algorithm for approximate substring matching.

Each column of the edit distance matrix is encoded as two bit vectors: its positive and negative
vertical deltas. ``advance_column`` accepts either Python integers, for one pattern of any length,
or arrays of 64-bit words, for thousands of short patterns at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)

WORD_BITS = 64


def advance_column(
    match_mask: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance by one text character, where ``match_mask`` marks the pattern positions it matches.

    Returns the new column's positive and negative vertical deltas, then its horizontal deltas.
    """
    x_vertical = match_mask | v_neg
    x_horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
    h_pos = v_neg | ~(x_horizontal | v_pos)
    h_neg = v_pos & x_horizontal
    h_pos_shifted = h_pos << 1
    return (
        (h_neg << 1) | ~(x_vertical | h_pos_shifted),
        h_pos_shifted & x_vertical,
        h_pos,
        h_neg,
    )


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best-matching substring."""
    match_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        match_masks[char] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = all_rows_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        v_pos, v_neg, h_pos, h_neg = advance_column(match_masks[char], v_pos, v_neg)
        v_pos &= all_rows_mask
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        if distance < best[0]:
            best = (distance, end)
    return best


def find_best_match_span(
    pattern: str, text: str, max_distance: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the best match, or None if it exceeds ``max_distance``."""
    distance, end = find_best_match_end(pattern, text)
    if distance > max_distance:
        return None
    min_start = max(end - len(pattern) - distance, 0)
    _, length = find_best_match_end(pattern[::-1], text[min_start:end][::-1])
    return distance, end - length, end


def compute_min_distances(
    pattern_lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the minimum substring edit distance for each (pattern, text) pair in a batch.

    Patterns must have 1 to 64 characters. ``match_masks`` yields one array per text position,
    holding each pair's match mask.
    """
    last_row = (pattern_lengths - 1).astype(np.uint64)
    v_neg = np.zeros(len(pattern_lengths), np.uint64)
    v_pos = ~v_neg
    distance = pattern_lengths.astype(np.uint64)
    min_distance = distance.copy()
    for match_mask in match_masks:
        v_pos, v_neg, h_pos, h_neg = advance_column(match_mask, v_pos, v_neg)
        distance += h_pos >> last_row & 1
        distance -= h_neg >> last_row & 1
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance.view(np.int64)
