"""A signature tree over a bounded number of sets, with dual-tree traversal to find similar pairs.

A leaf stores one set as a bitmap with one bit per element. An internal node stores the OR of its
children's bitmaps and the range of their sizes. The number of bits two nodes share is an upper bound
on the overlap of any two sets in their subtrees, so node pairs that cannot reach the similarity
threshold are pruned along with their descendants. For two leaves, the bound is the exact overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np

from tillgate.llm.text import counts_to_offsets

Number = TypeVar("Number")

FANOUT = 4
_MAX_WORDS_PER_BATCH = 2**18


def meets_jaccard_threshold(
    overlap: Number, size: Number, other_size: Number, threshold_pct: int
) -> Number:
    """Check that Jaccard similarity is at least ``threshold_pct``, for scalars, arrays or columns."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


@dataclass(frozen=True)
class TreeLevel:
    """The nodes of one level: their bitmaps, and each subtree's min and max set size and group."""

    bitmaps: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> TreeLevel:
        """Build the parent level by merging every ``FANOUT`` adjacent nodes."""
        starts = np.arange(0, len(self), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.least, starts),
            np.maximum.reduceat(self.greatest, starts),
        )

    def promising(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Return a mask of node pairs whose subtrees may hold similar sets from different groups."""
        (min_size, min_group), (max_size, max_group) = self.least.T, self.greatest.T
        shared_bits = np.zeros(len(left), np.int64)
        batch_size = _MAX_WORDS_PER_BATCH // self.bitmaps.shape[1] + 1
        for start in range(0, len(left), batch_size):
            batch_slice = slice(start, start + batch_size)
            intersection = (
                self.bitmaps[left[batch_slice]] & self.bitmaps[right[batch_slice]]
            )
            shared_bits[batch_slice] = np.bitwise_count(intersection).sum(axis=1)
        overlap = np.minimum(shared_bits, np.minimum(max_size[left], max_size[right]))
        sizes = np.maximum(min_size[left], overlap), np.maximum(
            min_size[right], overlap
        )
        is_same_group = (min_group[left] == max_group[right]) & (
            max_group[left] == min_group[right]
        )
        return meets_jaccard_threshold(overlap, *sizes, threshold_pct) & ~is_same_group


class SignatureTree:
    """An index over sets of weighted tokens, where weight w represents w co-occurring elements.

    ``sizes`` are the full set sizes, including elements unique to a set, which may be omitted from
    ``tokens``. Sets in the same group are already known to belong together and are not compared.
    """

    def __init__(
        self,
        tokens: Sequence[np.ndarray],
        weights: Sequence[np.ndarray],
        sizes: np.ndarray,
        groups: np.ndarray,
    ) -> None:
        # Sort by size to keep node ranges narrow. Groups stay contiguous, ordered by minimum size.
        _, group_indices = np.unique(groups, return_inverse=True)
        group_min_sizes = np.full(len(sizes), sizes.max())
        np.minimum.at(group_min_sizes, group_indices, sizes)
        self._order = np.lexsort([sizes, groups, group_min_sizes[group_indices]])
        leaf_bounds = np.column_stack([sizes, groups])[self._order]
        self.levels = [
            TreeLevel(
                _build_bitmaps(tokens, weights)[self._order], leaf_bounds, leaf_bounds
            )
        ]
        while len(self.levels[-1]) > FANOUT:
            self.levels.append(self.levels[-1].parents())

    def similar_pairs(self, threshold_pct: int) -> tuple[np.ndarray, np.ndarray]:
        """Self-join the tree and return each similar pair once, as two arrays of input indices."""
        left = right = np.zeros(1, np.int64)
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        for level in reversed(self.levels):
            left = (FANOUT * left[:, None] + left_child).ravel()
            right = (FANOUT * right[:, None] + right_child).ravel()
            is_valid = (left <= right) & (right < len(level))
            left, right = left[is_valid], right[is_valid]
            is_candidate = level.promising(left, right, threshold_pct)
            left = left[is_candidate]
            right = right[is_candidate]
        return self._order[left], self._order[right]


def _build_bitmaps(
    tokens: Sequence[np.ndarray], weights: Sequence[np.ndarray]
) -> np.ndarray:
    """Build bitmaps with w bits per shared token of weight w. Unshared tokens cannot overlap."""
    _, first_indices, token_ids, doc_freqs = np.unique(
        np.concatenate(tokens),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    bit_widths = np.where(doc_freqs > 1, np.concatenate(weights)[first_indices], 0)
    bitmaps = np.zeros((len(tokens), 8 * (bit_widths.sum() // 64 + 1)), np.uint8)
    offsets = counts_to_offsets([len(set_tokens) for set_tokens in tokens])
    for bitmap, set_token_ids in zip(
        bitmaps, np.split(token_ids, offsets[1:-1]), strict=True
    ):
        has_token = np.zeros(len(bit_widths), bool)
        has_token[set_token_ids] = True
        packed = np.packbits(np.repeat(has_token, bit_widths))
        bitmap[: len(packed)] = packed
    return bitmaps.view(np.uint64)
