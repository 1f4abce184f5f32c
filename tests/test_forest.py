"""Tests for random forest training on synthetic data."""

import numpy as np
import pytest

from tests.tables import measure_cached_bytes
from tillgate import storage
from tillgate.models import forest
from tillgate.models.examples import NO_FOLD, TrainingSet
from tillgate.models.forest import RandomForest


@pytest.fixture(scope="module")
def examples(spark):
    points_df = spark.range(3000).selectExpr(
        "id", "sin(id) x", "id % 7 y", "int(id % 3) fold"
    )
    labeled_df = points_df.selectExpr(
        "*", "string(int(x + y / 4 + sin(id * id) + 2) % 3) kind"
    )
    return TrainingSet.prepare(labeled_df, "kind", ["x", "y"])


def test_forest_is_independent_of_partitioning_and_batching(examples, monkeypatch):
    learner = RandomForest(trees=5, depth=4)
    [baseline] = learner.fit(examples, [1])
    monkeypatch.setattr(forest, "MAX_ROWS_PER_TASK", 500)
    monkeypatch.setattr(forest, "MAX_COUNTS", 400)

    other_fold, partitioned = learner.fit(examples, [0, 1])

    np.testing.assert_equal(partitioned.nodes, baseline.nodes)
    assert not np.array_equal(other_fold.nodes.values, baseline.nodes.values)


def mixed(value):
    """Apply one step of SplitMix64."""
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def compute_split_purity(weights, left_mask):
    child_counts = weights[left_mask].sum(axis=0), weights[~left_mask].sum(axis=0)
    return sum((counts**2).sum() / max(counts.sum(), 1) for counts in child_counts)


def test_splits_are_optimal_per_bootstrap_and_scores_average_leaf_probabilities(
    examples,
):
    learner = RandomForest(trees=3, depth=4)
    [model] = learner.fit(examples, [NO_FOLD])
    rows = model.transform(examples.standardised()).collect()
    scaler = examples.scaler()
    features = np.array([row.features for row in rows])
    nodes = model.nodes
    sample_keys = np.array([row.ticket for row in rows]).view(np.uint64)
    per_feature = zip(
        forest._compute_bin_edges(examples, NO_FOLD),
        scaler.means,
        scaler.deviations,
        features.T,
    )
    splits = [
        column <= (edge - mean) / std
        for edges, mean, std, column in per_feature
        for edge in edges
    ]
    poisson_cdf = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
    probability_sums = np.zeros((3000, 3))

    def check_subtree(node, weights, node_mask):
        if nodes.lefts[node] == node:
            probability_sums[node_mask] += (
                weights[node_mask].sum(axis=0) / weights[node_mask].sum()
            )
            return
        left_mask = features[:, nodes.inputs[node]] <= nodes.thresholds[node]
        best_purity = max(
            compute_split_purity(weights[node_mask], split[node_mask])
            for split in splits
        )
        assert compute_split_purity(
            weights[node_mask], left_mask[node_mask]
        ) == pytest.approx(best_purity)
        check_subtree(nodes.lefts[node], weights, node_mask & left_mask)
        check_subtree(nodes.lefts[node] + 1, weights, node_mask & ~left_mask)

    for tree in range(learner.trees):
        draws = sample_keys * np.uint64(
            mixed(mixed(learner.seed) + tree) | 1
        ) >> np.uint64(50)
        bootstrap_counts = poisson_cdf.searchsorted((draws + 0.5) / 2**14)
        assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
            (1, 1), abs=0.1
        )
        check_subtree(
            tree,
            np.eye(3)[[row.label for row in rows]] * bootstrap_counts[:, None],
            np.ones(3000, bool),
        )
    assert len(nodes.lefts) > 5 * learner.trees
    np.testing.assert_allclose(
        [row.probabilities for row in rows], probability_sums / learner.trees, atol=1e-6
    )


def test_cached_row_with_few_bins_packs_into_one_word_plus_sample_key(
    spark, monkeypatch
):
    flags_df = spark.range(20_000).selectExpr(
        *(f"(id >> {n}) % 2 flag{n}" for n in range(14))
    )
    labeled_df = flags_df.selectExpr("*", "string(flag0 + flag1) kind")
    cached_sizes, original_cached = [], forest.cached

    def record_cached_size(spark, blocks):
        cached_sizes.append(measure_cached_bytes(spark, blocks))
        return original_cached(spark, blocks)

    monkeypatch.setattr(forest, "cached", record_cached_size)
    learner = RandomForest(trees=1, depth=1)

    list(
        learner.fit(
            TrainingSet.prepare(labeled_df, "kind", flags_df.columns), [NO_FOLD]
        )
    )

    assert cached_sizes[0] / 20_000 < 17


@pytest.mark.parametrize(
    "values", [4, 31], ids=["all inputs in a word", "some looked up"]
)
def test_leaf_values_match_bootstrap_class_proportions(spark, values):
    feature_exprs = (f"pmod(xxhash64(id, {n}), {values}) x{n}" for n in range(26))
    points_df = storage.materialize(
        spark.range(2000).selectExpr("xxhash64(id) ticket", *feature_exprs)
    )
    labeled_df = points_df.selectExpr(
        "*", f"string(int((x0 + x12 + x25) / {values})) kind"
    )
    training_set = TrainingSet.prepare(labeled_df, "kind", points_df.columns[1:])
    learner = RandomForest(6, 4)
    [model] = learner.fit(training_set, [NO_FOLD])
    rows = training_set.standardised().collect()
    nodes = model.nodes
    features = np.array([r.features for r in rows])
    one_hot = np.eye(3)[[r.label for r in rows]]
    sample_keys = np.array([row.ticket for row in rows]).view(np.uint64)
    poisson_cdf = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))

    for tree in range(learner.trees):
        draws = sample_keys * np.uint64(
            mixed(mixed(learner.seed) + tree) | 1
        ) >> np.uint64(50)
        bootstrap_counts = poisson_cdf.searchsorted((draws + 0.5) / 2**14)
        node_ids = np.full(2000, tree)
        for _ in range(learner.depth):
            node_ids = nodes.lefts[node_ids] + (
                features[range(2000), nodes.inputs[node_ids]]
                > nodes.thresholds[node_ids]
            )
        for leaf in np.unique(node_ids):
            class_counts = (
                bootstrap_counts[node_ids == leaf] @ one_hot[node_ids == leaf]
            )
            np.testing.assert_allclose(
                nodes.values[leaf], class_counts / class_counts.sum(), atol=1e-6
            )
    assert len(nodes.lefts) > 3 * learner.trees


def test_concurrently_trained_forests_split_available_cores(
    spark, examples, monkeypatch
):
    partition_counts = []
    original_cached = forest.cached

    def record_partition_count(spark, blocks):
        partition_counts.append(blocks.getNumPartitions())
        return original_cached(spark, blocks)

    monkeypatch.setattr(forest, "cached", record_partition_count)
    monkeypatch.setattr(forest, "MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 9)

    list(RandomForest(trees=1, depth=1).fit(examples, [0, 1, 2, NO_FOLD]))

    assert partition_counts == [3, 3, 3, 9]


def test_rows_are_binned_in_one_pass_for_all_folds(examples, monkeypatch):
    calls = []
    original_map_in_arrow = type(examples.rows).mapInArrow

    def record_call(*args):
        calls.append(args)
        return original_map_in_arrow(*args)

    monkeypatch.setattr(type(examples.rows), "mapInArrow", record_call)

    models = list(RandomForest(trees=1, depth=1).fit(examples, [0, 1, 2]))

    assert (len(models), len(calls)) == (3, 1)
