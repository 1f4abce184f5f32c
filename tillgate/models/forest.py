"""Random forest training with one Spark aggregation per depth level across all trees.

MLlib stores a bootstrap weight and a node ID per row and tree, which costs kilobytes per row in a
large forest, and scans those rows once per group of nodes. Here a row stores only its bin indices,
and its bootstrap weights are derived from its sample key. Histogram counts are integers, so the
fitted forest does not depend on row order or partitioning.
"""

from __future__ import annotations

import base64
import io
import math
from collections.abc import Generator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_
from typing import ClassVar

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.models.examples import TrainingSet, as_matrix, group_cv_and_final_fits
from tillgate.models.stages import (
    FEATURES,
    PROBABILITIES,
    PersistableTransformer,
    declare_param,
)
from tillgate.models.trees import (
    TreeNodes,
    binned_pieces,
    cached,
    build_block_rdd,
    from_java,
    java,
    to_java,
)
from tillgate.operators.sampling import SEED
from tillgate.operators.scaling import Scaler
from tillgate.session import run_concurrently

# Each task shuffles a histogram for every active node, so this overhead dominates small tasks.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 4_000_000
# Maximum histogram cells a task fills at a time, unless a single node needs more.
MAX_COUNTS = 2**22
# Bins per feature and sample size for computing bin edges, both matching MLlib.
_BINS, _ROWS_FOR_EDGES = 32, 10_000
_NO_SPLIT = 255


def _is_binning_sample(examples: TrainingSet, held_out: int) -> Column:
    """Return a predicate selecting the rows used to compute bin edges for a fold's forest."""
    is_sampled = (
        F.pmod(F.xxhash64("ticket"), F.lit(examples.count(held_out))) < _ROWS_FOR_EDGES
    )
    return (F.col("fold") != held_out) & is_sampled


def _compute_bin_edges(examples: TrainingSet, held_out: int) -> list[np.ndarray]:
    """Return each feature's upper bin edges: midpoints between values, followed by infinity."""
    sample_df = examples.rows.filter(_is_binning_sample(examples, held_out)).select(
        FEATURES
    )
    edges = []
    for feature_values in as_matrix(sample_df.toArrow()[FEATURES].combine_chunks()).T:
        values, counts = np.unique(feature_values, return_counts=True)
        cut_indices = np.arange(len(values) - 1)
        if len(values) > _BINS:
            ranks = np.arange(1, _BINS) * len(feature_values) / _BINS
            cut_indices = np.unique(
                np.rint(np.interp(ranks, counts.cumsum()[:-1], cut_indices)).astype(int)
            )
        edges.append(
            np.append(values[cut_indices] / 2 + values[cut_indices + 1] / 2, np.inf)
        )
    return edges


def _compute_bin_edges_per_fold(
    examples: TrainingSet, held_out: Sequence[int]
) -> list[list[np.ndarray]]:
    """Run ``_compute_bin_edges`` for each fold, scanning the full dataset only once."""
    if len(held_out) == 1:
        return [_compute_bin_edges(examples, *held_out)]
    in_any_sample = reduce(
        or_, (_is_binning_sample(examples, fold) for fold in held_out)
    )
    with storage.scratch_tables() as materialize:
        sample = replace(
            examples, rows=materialize(examples.rows.filter(in_any_sample))
        )
        edge_jobs = [partial(_compute_bin_edges, sample, fold) for fold in held_out]
        return run_concurrently(sample.rows.sparkSession, edge_jobs)


def _batch_open_nodes(trees: np.ndarray, max_nodes: int) -> np.ndarray:
    """Split active nodes, given by their tree IDs, into single-tree batches: (tree, start, end)."""
    starts = np.flatnonzero(
        (np.arange(len(trees)) - trees.searchsorted(trees)) % max_nodes == 0
    )
    return np.column_stack([trees[starts], starts, [*starts[1:], len(trees)]])


def _prune_leaves(nodes: TreeNodes, depth: int) -> TreeNodes:
    """Merge sibling leaves that predict the same class, from the bottom up."""
    node_ids = np.arange(len(nodes.lefts))
    lefts = nodes.lefts.copy()
    majority = nodes.values.argmax(axis=1)
    keep_mask = np.ones(len(node_ids), bool)
    for _ in range(depth):
        is_leaf = lefts == node_ids
        parents = node_ids[~is_leaf]
        left = lefts[~is_leaf]
        is_redundant = (
            is_leaf[left] & is_leaf[left + 1] & (majority[left] == majority[left + 1])
        )
        keep_mask[left[is_redundant]] = keep_mask[left[is_redundant] + 1] = False
        lefts[parents[is_redundant]] = parents[is_redundant]
    bins = np.where(lefts == node_ids, _NO_SPLIT, nodes.thresholds)
    columns = (
        nodes.inputs,
        bins,
        (keep_mask.cumsum() - 1)[lefts],
        nodes.values * (lefts == node_ids)[:, None],
    )
    return TreeNodes(nodes.roots, *(column[keep_mask] for column in columns))


class ForestModel(PersistableTransformer):
    """A fitted random forest that averages the class proportions of the leaves a row reaches."""

    packed = declare_param(
        "packed", "the nodes of all trees, as a NumPy archive in base 64"
    )
    depth = declare_param("depth", "the most splits between a root and a leaf")

    @classmethod
    def of(
        cls,
        binned_nodes: TreeNodes,
        depth: int,
        edges: list[np.ndarray],
        scaler: Scaler,
    ) -> ForestModel:
        """Build a model, converting bin-index thresholds to values standardised by ``scaler``."""
        scaled_edges = np.full((len(edges), _NO_SPLIT + 1), np.inf)
        for i, feature_edges in enumerate(edges):
            scaled_edges[i, : len(feature_edges)] = (
                feature_edges - scaler.means[i]
            ) / (scaler.deviations[i] or 1.0)
        proportions = binned_nodes.values / np.maximum(
            binned_nodes.values.sum(axis=1, keepdims=True), 1
        )
        nodes = binned_nodes._replace(
            thresholds=scaled_edges[binned_nodes.inputs, binned_nodes.thresholds],
            values=proportions.astype(np.float32),
        )
        np.savez_compressed(archive := io.BytesIO(), **nodes._asdict())
        return cls(packed=base64.b64encode(archive.getvalue()).decode(), depth=depth)

    @property
    def nodes(self) -> TreeNodes:
        """The nodes of all trees. Leaf values are class proportions."""
        return TreeNodes(
            **np.load(io.BytesIO(base64.b64decode(self.getOrDefault("packed"))))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        nodes = self.nodes
        depth = self.getOrDefault("depth")
        probabilities = nodes.probabilities(
            spark, depth, nodes.values.shape[1], softmax=False
        )
        return dataset.withColumn(PROBABILITIES, probabilities)


@dataclass(frozen=True)
class RandomForest:
    """Bootstrapped Gini trees that consider sqrt(num_features) features per node (Breiman 2001)."""

    name: ClassVar[str] = "Random Forest"
    trees: int
    depth: int
    seed: int = SEED

    def fit(
        self, examples: TrainingSet, held_out: Sequence[int]
    ) -> Generator[ForestModel]:
        """Yield one forest per fold in ``held_out``, fitted on the rows outside that fold.

        A final fit on all rows is lazy and runs only if the caller consumes it.
        """
        for fold_group in group_cv_and_final_fits(held_out):
            yield from self._fit_together(examples, fold_group)

    def _fit_together(
        self, examples: TrainingSet, held_out: Sequence[int]
    ) -> list[ForestModel]:
        spark = examples.rows.sparkSession
        fit_fold = partial(self._fit, examples, len(held_out))
        edges = _compute_bin_edges_per_fold(examples, held_out)
        with binned_pieces(examples, held_out, edges) as chunks_df:
            fold_dfs = (
                chunks_df.filter(F.col("model") == i) for i in range(len(held_out))
            )
            fit_jobs = [
                partial(fit_fold, *args)
                for args in zip(held_out, edges, fold_dfs, strict=True)
            ]
            return run_concurrently(spark, fit_jobs)

    def _fit(
        self,
        examples: TrainingSet,
        num_models: int,
        held_out: int,
        edges: list,
        chunks_df: DataFrame,
    ) -> ForestModel:
        """Fit one forest, dividing cores among ``num_models`` concurrent fits to shuffle less."""
        spark = chunks_df.sparkSession
        num_rows = examples.count(held_out)
        num_cores = max(2, spark.sparkContext.defaultParallelism // num_models)
        row_limits = (
            max(MIN_ROWS_PER_TASK, math.ceil(num_rows / num_cores)),
            MAX_ROWS_PER_TASK,
        )
        bins_per_feature = [*map(len, edges)]
        num_classes = len(examples.labels)
        binned_rdd = build_block_rdd(
            chunks_df, num_models, len(bins_per_feature), num_rows, *row_limits
        )
        blocks = binned_rdd.map(
            java(spark, "PackedBlock$Pack").of(to_java(bins_per_feature), num_classes)
        )
        try:
            unpruned_nodes = self._grow(
                spark, cached(spark, blocks), bins_per_feature, num_classes
            )
        finally:
            blocks.unpersist(False)
        nodes = _prune_leaves(unpruned_nodes, self.depth)
        return ForestModel.of(nodes, self.depth, edges, examples.scaler(held_out))

    def _grow(
        self, spark: SparkSession, blocks: JavaObject, widths: list[int], classes: int
    ) -> TreeNodes:
        """Grow trees level by level, with bin indices as thresholds and class counts as values."""
        features_per_node = math.ceil(math.sqrt(len(widths)))
        batch_size = max(1, MAX_COUNTS // (features_per_node * max(widths) * classes))
        num_tasks = max(
            blocks.getNumPartitions(), min(spark.sparkContext.defaultParallelism, 4)
        )
        roots = active_nodes = tree_ids = np.arange(self.trees)
        splits = np.full(self.trees, _NO_SPLIT)
        lefts = roots.copy()
        class_counts = np.zeros((self.trees, classes), np.int64)
        for level in range(max(self.depth, 1)):
            active_indices = np.full(len(lefts), -1)
            active_indices[active_nodes] = np.arange(len(active_nodes))
            node_table = spark._jsc.broadcast(
                to_java(np.column_stack([splits, lefts, active_indices]))
            )
            scan = java(spark, "ForestScan").of(
                self.seed, classes, features_per_node, to_java(widths)
            )
            encoded = scan.splits(
                blocks,
                num_tasks,
                level,
                node_table,
                to_java(_batch_open_nodes(tree_ids, batch_size)),
            )
            node_table.unpersist()
            best_splits = from_java(encoded).reshape(len(active_nodes), -1)
            branch_counts = best_splits[:, 2:].reshape(-1, 2, classes)
            class_counts[active_nodes] = branch_counts.sum(axis=1)
            should_split = (best_splits[:, 0] >= 0) & (level < self.depth)
            child_counts = branch_counts[should_split].reshape(-1, classes)
            child_ids = len(lefts) + np.arange(len(child_counts))
            splits[active_nodes[should_split]] = (
                best_splits[should_split, 0] * 256 + best_splits[should_split, 1]
            )
            lefts[active_nodes[should_split]] = child_ids[::2]
            splits = np.append(splits, np.full(len(child_ids), _NO_SPLIT))
            lefts = np.append(lefts, child_ids)
            class_counts = np.concatenate([class_counts, child_counts])
            is_impure = np.count_nonzero(child_counts, axis=1) > 1
            active_nodes = child_ids[is_impure]
            tree_ids = tree_ids[should_split].repeat(2)[is_impure]
            if not len(active_nodes):
                break
        return TreeNodes(roots, splits // 256, splits % 256, lefts, class_counts)
