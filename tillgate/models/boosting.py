"""Multiclass gradient boosting (Friedman 2001) as a series of Spark aggregations.

MLlib only supports binary boosting, and fitting one model per class and fold would scan the data
stages x depth x classes x folds times. Here one scan grows one level of a stage's trees for every
class and fold. Features are stored once as bin indices. Each task builds gradient histograms per
active node and emits only those histograms, whose size is independent of the row count. Only the
lower-weight sibling is aggregated; the other is derived exactly by subtraction from the parent.

There is no subsampling: each scan uses all rows, and each node evaluates all bins of all features.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import ClassVar, NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.models.examples import TrainingSet
from tillgate.models.stages import (
    FEATURES,
    PROBABILITIES,
    PersistableTransformer,
    declare_param,
)
from tillgate.models.trees import (
    TreeNodes,
    binned_blocks,
    cached,
    from_java,
    java,
    to_java,
)
from tillgate.operators.scaling import Scaler
from tillgate.session import run_concurrently
from tillgate.tasks import enable_malloc_reuse

# ScoredBlock.java quantises gradients to multiples of 1 / _GRADIENT_SCALE. This makes their sums
# exact, so the model does not depend on row order or partitioning.
_GRADIENT_SCALE = 2**14
# A row counts once for each model trained on it.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 1_500_000
# Maximum number of partial sums merged at one node of the aggregation tree.
MAX_FAN_IN = 64
# Re-cache the blocks at this interval to limit how many stages a block on disk can lag behind.
_STAGES_PER_REWRITE = 20
# L2 regularisation shrinks the values of leaves with few rows.
_LEAF_L2_PENALTY = 1.0
# Within these limits, score trees with 16-bit leaf masks; otherwise fall back to node traversal.
_MAX_MASKED_DEPTH, MAX_MASKS = 4, 2**22


class TreeEnsemble(NamedTuple):
    """Complete binary trees, with stages on the first axis and nodes level by level on the last.

    A row goes left if its feature value is at most the threshold; an infinite threshold means no
    split. Each level stores all left children followed by all right children.
    """

    inputs: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def part(self, index: int | slice | tuple) -> TreeEnsemble:
        """Select a sub-ensemble by indexing the leading axes."""
        return TreeEnsemble(*(array[index] for array in self))

    def as_nodes(self) -> TreeNodes:
        """Flatten the ensemble into nodes ordered by tree, with siblings adjacent."""
        feature_ids, thresholds, leaves = (
            array.reshape(-1, array.shape[-1]) for array in self
        )
        positions, order = np.zeros(1, np.intp), []
        while len(positions) < leaves.shape[1]:
            order += [*positions + len(positions) - 1]
            positions = np.column_stack([positions, positions + len(positions)]).ravel()
        node_ids = np.arange(len(order) + len(positions))
        roots = np.arange(len(leaves)) * len(node_ids)
        return TreeNodes(
            roots,
            np.hstack([feature_ids[:, order], np.zeros(leaves.shape, np.intp)]).ravel(),
            np.hstack([thresholds[:, order], np.full(leaves.shape, np.inf)]).ravel(),
            (
                roots[:, None]
                + np.where(node_ids < len(order), 2 * node_ids + 1, node_ids)
            ).ravel(),
            np.hstack([np.zeros(feature_ids.shape), leaves[:, positions]]).reshape(
                -1, 1
            ),
        )

    def probabilities(self, spark: SparkSession) -> Column:
        """Return softmax probabilities for ``features``, given trees indexed by (stage, class)."""
        nodes, (_, num_classes, num_splits) = self.as_nodes(), self.inputs.shape
        num_trees = len(nodes.roots)
        depth = num_splits.bit_length()
        feature_ids = nodes.inputs.reshape(num_trees, -1)[:, :num_splits]
        thresholds = np.fmin(nodes.thresholds + 0.0, np.inf).reshape(num_trees, -1)[
            :, :num_splits
        ]
        ends = [
            np.union1d(thresholds[feature_ids == i], np.inf)
            for i in range(feature_ids.max() + 1)
        ]
        offsets = np.cumsum([0, *map(len, ends)])
        if depth > _MAX_MASKED_DEPTH or offsets[-1] * num_trees > MAX_MASKS:
            return nodes.probabilities(spark, depth, num_classes, softmax=True)
        thresholds_by_feature = (
            np.where(feature_ids == i, thresholds, np.inf) for i in range(len(ends))
        )
        tables = (
            np.concatenate(ends).astype("<f8"),
            nodes.values.reshape(num_trees, -1)[:, num_splits:].astype("<f4"),
            np.concatenate(
                [*map(_build_leaf_masks, thresholds_by_feature, ends)]
            ).astype("<u2"),
        )
        broadcast_tables = spark._jsc.broadcast(
            b"".join(table.tobytes() for table in tables)
        )
        scorer = java(spark, "MaskScorer").of(
            broadcast_tables, to_java(offsets), num_trees, depth, num_classes
        )
        return Column(scorer.on(FEATURES))


def _build_leaf_masks(thresholds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return bitmasks of the leaves reachable from each value range, shaped (range, tree).

    ``thresholds`` holds one feature's splits, shaped (tree, node), with each level left to right.
    """
    masks = np.full((len(ends), len(thresholds)), 2**16 - 1, np.uint16)
    for node, node_thresholds in enumerate(thresholds.T, 1):
        level = node.bit_length() - 1
        leaves_per_child = (thresholds.shape[1] + 1) >> (level + 1)
        left_mask = np.uint16(
            (2**leaves_per_child - 1) << (2 * leaves_per_child * (node - 2**level))
        )
        masks &= ~((node_thresholds < ends[:, None]) * left_mask)
    return masks


class _TrainingRows:
    """Cached training blocks and their scores from ``trees``, shaped (stage, model, class, node).

    As in MLlib, scans run on an RDD, because planning hundreds of queries would take longer than
    executing them.
    """

    def __init__(
        self, spark: SparkSession, blocks: JavaObject, trees: TreeEnsemble, widths: list
    ) -> None:
        _, num_models, num_classes, num_splits = trees.inputs.shape
        offsets = to_java(np.cumsum([0, *widths]))
        self._scan = java(spark, "BoostingScan").of(
            num_models, num_classes, num_splits.bit_length(), offsets
        )
        self._height = math.ceil(math.log(blocks.getNumPartitions(), MAX_FAN_IN))
        self._spark = spark
        self._trees = trees
        self._cached_stage = 0
        self._cached = [
            cached(spark, self._scan.advanced(blocks, *self._recent_trees(0)))
        ]

    def sums(self, stage: int, level: int, use_right: np.ndarray) -> np.ndarray:
        """Return fixed-point gradient and Hessian sums, shaped (2, tree, parent, feature bin).

        ``use_right`` selects the right child instead of the left for each tree and parent.
        """
        if stage - self._cached_stage >= _STAGES_PER_REWRITE:
            updated_blocks = self._scan.advanced(
                self._cached[-1], *self._recent_trees(stage)
            )
            self._cached.append(cached(self._spark, updated_blocks))
            self._cached_stage = stage
        histograms = self._scan.total(
            self._cached[-1],
            *self._recent_trees(stage),
            level,
            to_java(use_right),
            self._height,
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist(False)
        return np.moveaxis(
            from_java(histograms).reshape(*use_right.shape, -1, 2), -1, 0
        )

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist(False)

    def _recent_trees(self, stage: int) -> tuple[int, int, bytes, bytes]:
        first_stage = self._cached_stage
        feature_ids, bins, leaves = self._trees.part(np.s_[first_stage : stage + 1])
        return (
            first_stage,
            stage,
            to_java(feature_ids * 256 + bins),
            leaves.astype("<f4").tobytes(),
        )


def bin_edges(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Return the upper edges of each feature's quantile bins; the last edge is infinite."""
    quantiles = F.lit([edge / bins for edge in range(bins)])
    [num_features] = rows.select(F.size("features")).first()
    # One sketch per column is much cheaper than exploding the values and grouping by feature.
    sketches = (
        F.percentile_approx(F.col("features")[i], quantiles)
        for i in range(num_features)
    )
    return [np.unique([*edges, np.inf]) for edges in rows.agg(*sketches).collect()[0]]


def _grow(
    stage_trees: TreeEnsemble,
    level: int,
    histograms: np.ndarray,
    widths: list,
    step_size: float,
) -> np.ndarray:
    """Set each active node's best split and, at the last level, set leaf values by Newton steps.

    Return whether each node's right child has a smaller Hessian sum than its left child.
    """
    feature_ids = np.repeat(np.arange(len(widths)), widths)
    bins = np.arange(len(feature_ids)) - feature_ids.searchsorted(feature_ids)
    # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum.
    increments = histograms.copy()
    total = histograms[..., : widths[0]].sum(axis=-1, keepdims=True)
    increments[..., np.cumsum(widths)[:-1]] -= total
    left_sums = increments.cumsum(axis=-1)
    child_sums = np.empty((2, *histograms.shape))
    np.multiply(left_sums, 1 / _GRADIENT_SCALE, out=child_sums[:, 0])
    np.multiply(total - left_sums, 1 / _GRADIENT_SCALE, out=child_sums[:, 1])
    gradient, hessian = child_sums
    newton_steps = gradient / (hessian + _LEAF_L2_PENALTY)
    gains = (gradient * newton_steps).sum(axis=0)
    # The final bin sends every row left, so it represents no split.
    best = np.where(gains.max(axis=-1) > gains[:, -1], gains.argmax(axis=-1), -1)
    nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
    shape = (*stage_trees.inputs.shape[:-1], -1)
    stage_trees.inputs[..., nodes] = feature_ids[best].reshape(shape)
    stage_trees.thresholds[..., nodes] = bins[best].reshape(shape)
    if 2 ** (level + 1) == stage_trees.leaves.shape[-1]:
        leaf_values = newton_steps[:, np.arange(len(best)), best].reshape(2, *shape)
        stage_trees.leaves[...] = step_size * np.concatenate(leaf_values, axis=-1)
    return np.greater(*hessian[:, np.arange(len(best)), best])


class BoostedModel(PersistableTransformer):
    """One tree per stage and class; probabilities are the softmax of the summed leaf values."""

    nodes = declare_param("nodes", "the inputs, thresholds and leaves of all trees")

    @classmethod
    def of(
        cls, binned_trees: TreeEnsemble, edges: list[np.ndarray], scaler: Scaler
    ) -> BoostedModel:
        """Build a model by converting bin indices to thresholds standardised with ``scaler``."""
        scaled_edges = [
            (feature_edges - mean) / (stddev or 1.0)
            for feature_edges, mean, stddev in zip(
                edges, scaler.means, scaler.deviations, strict=True
            )
        ]
        offsets = np.cumsum([0, *map(len, edges)])
        feature_ids = binned_trees.inputs
        # Clamp bins that exist only in other models to the last edge, which is infinite.
        edge_indices = np.minimum(
            offsets[feature_ids] + binned_trees.thresholds, offsets[feature_ids + 1] - 1
        )
        trees = TreeEnsemble(
            feature_ids, np.concatenate(scaled_edges)[edge_indices], binned_trees.leaves
        )
        return cls(nodes=[array.tolist() for array in trees])

    @property
    def trees(self) -> TreeEnsemble:
        """The trees, indexed by stage and class."""
        return TreeEnsemble(*map(np.array, self.getOrDefault("nodes")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            PROBABILITIES, self.trees.probabilities(dataset.sparkSession)
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Each stage adds one regression tree per class, fitted to the gradient of the log loss.

    Each feature is discretised into ``bins`` quantile bins (at most 255) using only training rows,
    so the held-out fold does not leak into its model. Training uses no randomness.
    """

    name: ClassVar[str] = "Gradient Boosting"
    stages: int = 200
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.bins <= 255:
            raise ValueError("bins must lie between 1 and 255")
        if not 0 < self.depth <= 16:
            raise ValueError("depth must lie between 1 and 16")

    def fit(
        self, examples: TrainingSet, held_out: Sequence[int]
    ) -> Generator[BoostedModel]:
        """Yield one model per fold in ``held_out``, fitted on the rows outside that fold.

        Models share scans as long as their combined rows fit into one task per core.
        """
        spark = examples.rows.sparkSession
        row_capacity = MAX_ROWS_PER_TASK * spark.sparkContext.defaultParallelism
        for folds in batched(
            held_out, max(1, row_capacity // examples.count(held_out[0]))
        ):
            train_dfs = [examples.rows.filter(F.col("fold") != fold) for fold in folds]
            edges = run_concurrently(
                spark, [partial(bin_edges, df, self.bins) for df in train_dfs]
            )
            trees = self._grow_all(examples, edges, folds)
            for i, fold in enumerate(folds):
                yield BoostedModel.of(
                    trees.part(np.s_[:, i]), edges[i], examples.scaler(fold)
                )

    def _grow_all(
        self,
        examples: TrainingSet,
        edges: list[list[np.ndarray]],
        held_out: Sequence[int],
    ) -> TreeEnsemble:
        num_classes = len(examples.labels)
        widths = [max(map(len, feature_edges)) for feature_edges in zip(*edges)]
        shape = (self.stages, len(held_out), num_classes)
        trees = TreeEnsemble(
            np.zeros((*shape, 2**self.depth - 1), np.intp),
            np.zeros((*shape, 2**self.depth - 1), np.uint8),
            np.zeros((*shape, 2**self.depth), np.float32),
        )
        step_size = self.learning_rate * (num_classes - 1) / num_classes
        trees_per_stage = len(held_out) * num_classes
        task_row_limits = (MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK)
        enable_malloc_reuse()
        with (
            binned_blocks(examples, held_out, edges, *task_row_limits) as blocks,
            closing(
                _TrainingRows(examples.rows.sparkSession, blocks, trees, widths)
            ) as rows,
        ):
            for stage, stage_trees in enumerate(map(trees.part, range(self.stages))):
                use_right, parent_histograms = (
                    np.zeros((trees_per_stage, 1), bool),
                    None,
                )
                for level in range(self.depth):
                    histograms = rows.sums(stage, level, use_right)
                    if level:
                        siblings = np.stack(
                            [histograms, parent_histograms - histograms]
                        )
                        histograms = np.concatenate(
                            np.where(use_right[..., None], siblings[::-1], siblings),
                            axis=2,
                        )
                    right_is_smaller = _grow(
                        stage_trees,
                        level,
                        histograms.reshape(2, -1, sum(widths)),
                        widths,
                        step_size,
                    )
                    use_right, parent_histograms = (
                        right_is_smaller.reshape(trees_per_stage, -1),
                        histograms,
                    )
        return trees
