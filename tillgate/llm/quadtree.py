"""A k-squared tree (Brisaboa, Ladra and Navarro 2009) with k = 2 over one tile of a sparse matrix.

A tile is a row of squares, each recursively split into quadrants down to leaves of 4 x 4 cells.
Each level stores one bit per quadrant, and only quadrants whose bit is set have children, so the
n-th set bit of a level maps to the n-th group of four bits in the next. An all-zero quadrant takes
one bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_SIDE = 4

_LEAF_PAIRS_PER_BATCH = 2048


class LeafPairs(NamedTuple):
    """Column-aligned leaves of two trees, shaped (pair, row, column), with their row offsets."""

    left_rows: np.ndarray
    left: np.ndarray
    right_rows: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class TileShape:
    """Tile dimensions: a row of ``squares`` squares, each split into quadrants ``depth`` times."""

    depth: int = 4
    squares: int = 64

    @property
    def rows(self) -> int:
        """The height of a tile, equal to the side length of a square."""
        return LEAF_SIDE << self.depth

    @property
    def columns(self) -> int:
        """The width of a tile."""
        return self.rows * self.squares


@dataclass(frozen=True)
class Quadtree:
    """A bitmap per level, starting with one bit per square, and the cells of non-empty leaves."""

    levels: list[np.ndarray]
    leaves: np.ndarray

    @classmethod
    def build(
        cls, shape: TileShape, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> Quadtree:
        """Build the tree of a tile from its nonzero cells."""
        positions = columns // shape.rows
        size = shape.squares
        levels = []
        for height in range(shape.depth, -1, -1):
            bits = np.zeros(size, bool)
            bits[positions] = True
            levels.append(bits)
            nodes = (bits.cumsum() - 1)[positions]
            half = (LEAF_SIDE << height) // 2
            positions = 4 * nodes + rows // half % 2 * 2 + columns // half % 2
            size = 4 * bits.sum()
        leaves = np.zeros((levels[-1].sum(), LEAF_SIDE, LEAF_SIDE), np.int64)
        leaves[nodes, rows % LEAF_SIDE, columns % LEAF_SIDE] = values
        return cls(levels, leaves)

    @classmethod
    def empty(cls, shape: TileShape) -> Quadtree:
        """Return the tree of an all-zero tile."""
        return cls.build(shape, *np.zeros((3, 0), np.int64))

    def packed(self) -> tuple[bytes, bytes]:
        """Serialise to packed bitmaps (all levels, then leaf cells) and the nonzero values."""
        nonzero_mask = self.leaves != 0
        bits = np.packbits(np.concatenate([*self.levels, nonzero_mask.ravel()]))
        return bits.tobytes(), self.leaves[nonzero_mask].astype("<u4").tobytes()

    @classmethod
    def unpack(cls, shape: TileShape, packed_bits: bytes, values: bytes) -> Quadtree:
        """Deserialise a tree from the output of ``packed``."""
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8)).view(bool)
        levels, size = [], shape.squares
        for _ in range(shape.depth + 1):
            level, bits = np.split(bits, [size])
            levels.append(level)
            size = 4 * level.sum()
        leaves = np.zeros((levels[-1].sum(), LEAF_SIDE, LEAF_SIDE), np.int64)
        leaves[bits[: leaves.size].reshape(leaves.shape)] = np.frombuffer(values, "<u4")
        return cls(levels, leaves)

    def joint_leaves(self, other: Quadtree) -> Iterator[LeafPairs]:
        """Traverse two trees together, pairing all quadrants that cover the same columns.

        Pairs of all-zero quadrants are pruned immediately, whatever their size. A tree paired with
        itself yields each pair of leaves once, with the upper leaf on the left.
        """
        left = _assign_node_ids(self.levels[0])
        right = _assign_node_ids(other.levels[0])
        left_rows = right_rows = np.zeros(len(left), np.int64)
        # Eight child pairs: the upper or lower half of each node, in either column half.
        left_half, right_half, col_half = np.indices((2, 2, 2)).reshape(3, -1)
        for depth in range(len(self.levels)):
            if depth:
                left = self._children(depth)[left][:, 2 * left_half + col_half].ravel()
                right = other._children(depth)[right][
                    :, 2 * right_half + col_half
                ].ravel()
                left_rows = (2 * left_rows[:, None] + left_half).ravel()
                right_rows = (2 * right_rows[:, None] + right_half).ravel()
            keep_mask = ((left > 0) | (right > 0)) & (
                (left_rows <= right_rows) | (other is not self)
            )
            left, right = left[keep_mask], right[keep_mask]
            left_rows = left_rows[keep_mask]
            right_rows = right_rows[keep_mask]
        left_leaves = _prepend_zero_node(self.leaves)
        right_leaves = _prepend_zero_node(other.leaves)
        for start in range(0, len(left), _LEAF_PAIRS_PER_BATCH):
            batch = slice(start, start + _LEAF_PAIRS_PER_BATCH)
            row_offsets = LEAF_SIDE * left_rows[batch], LEAF_SIDE * right_rows[batch]
            yield LeafPairs(
                row_offsets[0],
                left_leaves[left[batch]],
                row_offsets[1],
                right_leaves[right[batch]],
            )

    def _children(self, depth: int) -> np.ndarray:
        return _prepend_zero_node(_assign_node_ids(self.levels[depth]).reshape(-1, 4))


def _assign_node_ids(bits: np.ndarray) -> np.ndarray:
    """Number the nodes of a level from 1; all-zero quadrants get id 0."""
    return bits.cumsum() * bits


def _prepend_zero_node(nodes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((1, *nodes.shape[1:]), nodes.dtype), nodes])
