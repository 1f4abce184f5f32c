"""Tests for learners, model bundles and model selection on synthetic data."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.tables import assert_same_rows, collect_by_key, run_sql
from tillgate import storage
from tillgate.errors import CorruptBundleError, MissingBundleError, TrainingError
from tillgate.models import boosting, training
from tillgate.models.boosting import GradientBoosting
from tillgate.models.bundle import ModelBundle, get_pipeline_path, retire_bundle
from tillgate.models.examples import NO_FOLD, TrainingSet
from tillgate.models.forest import RandomForest
from tillgate.models.logistic import LogisticModel, LogisticRegression
from tillgate.operators import sampling
from tillgate.operators.features import PRODUCT_INPUTS
from tillgate.operators.scaling import Scaler
from tillgate.plans import preparation_sql
from tillgate.plans.training import product_logistic_regression

FEATURE_COLUMNS = ("x", "y", "noise", "constant")
LEARNERS = (
    RandomForest(trees=30, depth=5),
    GradientBoosting(stages=14, depth=3, learning_rate=0.5),
    LogisticRegression(max_iterations=30),
)
SPEC = training.ModelSpec(
    "toy", "kind", "predicted", ("id",), FEATURE_COLUMNS, 0.25, LEARNERS
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a three-class dataset separable by two features with very different scales."""
    points_df = spark.range(1200).selectExpr(
        "id",
        "sin(id) x",
        "1000 * sin(id * 2.3) y",
        "sin(id * id) noise",
        "0.1D constant",
    )
    return points_df.selectExpr(
        "*", "CASE WHEN x > 0.4 THEN 'b' WHEN y > 0 THEN 'B' ELSE 'a' END kind"
    )


@pytest.fixture(scope="module", params=LEARNERS, ids=lambda learner: learner.name)
def bundle(request, rows):
    return training.fit(rows.where("id < 900"), "kind", FEATURE_COLUMNS, request.param)


def test_learner_generalizes_to_held_out_rows(bundle, rows):
    predictions = bundle.predict(
        rows.where("id >= 900"), "predicted", "confidence", "kind"
    ).collect()

    assert bundle.labels == ["B", "a", "b"]
    assert np.mean([row.predicted == row.kind for row in predictions]) > 0.93
    for row in predictions:
        assert 0 <= row.true_probability <= row.confidence <= 1
        assert row.predicted != row.kind or row.true_probability == row.confidence


def test_probabilities_sum_to_one_with_no_mass_on_unknown_classes(bundle, rows):
    all_classes_df = rows.withColumn(
        "kind", F.explode(F.lit([*bundle.labels, "unknown"]))
    )

    scored_df = bundle.predict(all_classes_df, "predicted", "confidence", "kind")

    sums = (
        scored_df.groupBy("id")
        .agg(F.sum("true_probability").alias("total"))
        .toArrow()["total"]
    )
    np.testing.assert_allclose(sums, 1)


def test_reloaded_bundle_resolves_feature_columns_by_name(
    spark, bundle, rows, tmp_path_factory
):
    # All three bundle types share a path, so saving must overwrite a bundle of a different type.
    path = str(tmp_path_factory.getbasetemp() / "bundle")
    bundle.save(spark, path)

    loaded = ModelBundle.load(spark, path)

    expected_df = bundle.predict(rows, "predicted", "confidence")
    actual_df = loaded.predict(
        rows.select(*reversed(rows.columns)), "predicted", "confidence"
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df, 0)


def test_saved_bundle_loads_as_mllib_pipeline(spark, bundle, rows, tmp_path):
    bundle.save(spark, str(tmp_path))

    pipeline = PipelineModel.load(get_pipeline_path(spark, str(tmp_path)))

    assert_same_rows(
        pipeline.transform(rows), bundle.predict(rows, "prediction", "confidence"), 0
    )


def test_missing_columns_default_to_zero_but_null_or_nan_values_predict_null(
    spark, bundle
):
    df = spark.sql("SELECT explode(array(0.9D, NULL, double('NaN'))) AS x")

    predictions = bundle.predict(df, "predicted", "confidence").collect()

    assert [row.predicted for row in predictions] == ["b", None, None]


def test_load_distinguishes_missing_from_corrupt_bundle(spark, tmp_path):
    with pytest.raises(MissingBundleError, match="no model bundle at"):
        ModelBundle.load(spark, str(tmp_path))
    # Simulate a truncated manifest.
    (tmp_path / "bundle-000000001.json").write_text('{"candidate": "Ran')
    with pytest.raises(CorruptBundleError):
        ModelBundle.load(spark, str(tmp_path))
    retire_bundle(spark, str(tmp_path))
    with pytest.raises(MissingBundleError):
        ModelBundle.load(spark, str(tmp_path))


def test_interrupted_save_keeps_previous_bundle_active(spark, tmp_path, monkeypatch):
    classifier = LogisticModel(np.zeros((1, 2)))
    scaler = Scaler(["x"], [0.0], [1.0])
    previous_bundle = ModelBundle("earlier", classifier, scaler, ["a"])
    previous_bundle.save(spark, str(tmp_path))

    def fail_mid_write(_, path, record):
        Path(path).write_text("{")
        raise InterruptedError

    monkeypatch.setattr(storage, "write_json", fail_mid_write)
    with pytest.raises(InterruptedError):
        replace(previous_bundle, candidate="later").save(spark, str(tmp_path))

    assert ModelBundle.load(spark, str(tmp_path)).candidate == "earlier"


@pytest.mark.parametrize("learner", LEARNERS, ids=lambda learner: learner.name)
def test_fit_on_single_row_gives_single_class_model(rows, learner):
    bundle = training.fit(rows.where("id = 1"), "kind", FEATURE_COLUMNS, learner)

    scored_df = bundle.predict(rows, "predicted", "confidence").select(
        "predicted", "confidence"
    )

    assert scored_df.distinct().collect() == [("b", 1.0)]


def test_fit_raises_on_empty_input(rows):
    with pytest.raises(TrainingError, match="no complete training rows"):
        training.fit(rows.limit(0), "kind", FEATURE_COLUMNS, LEARNERS[0])


def test_forest_is_independent_of_row_order(rows):
    first, second = (
        training.fit(df, "kind", FEATURE_COLUMNS, LEARNERS[0])
        for df in (rows, rows.repartition(3).sortWithinPartitions("y"))
    )

    assert_same_rows(
        *(model.predict(rows, "class", "confidence") for model in (first, second)), 0
    )


def test_boosting_is_independent_of_fold_batching_and_partitioning(rows, monkeypatch):
    examples = TrainingSet.prepare(
        rows.selectExpr("*", "int(id % 2) AS fold"), "kind", FEATURE_COLUMNS
    )
    learner = GradientBoosting(stages=4, depth=2)
    [baseline] = learner.fit(examples, [1])
    monkeypatch.setattr(boosting, "_STAGES_PER_REWRITE", 3)
    monkeypatch.setattr(boosting, "MAX_FAN_IN", 2)
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TASK", 250)

    other_fold, batched = learner.fit(examples, [0, 1])

    np.testing.assert_array_equal(batched.trees.leaves, baseline.trees.leaves)
    assert not np.array_equal(other_fold.trees.leaves, baseline.trees.leaves)


def test_validation_fold_does_not_leak_into_boosted_trees(rows):
    folds_df = rows.selectExpr("*", "int(id % 2) AS fold")
    perturbed_df = folds_df.withColumn("x", F.expr("if(fold = 1, round(2 * x), x)"))
    learner = GradientBoosting(stages=2, depth=2)

    before, after = (
        [
            model.trees
            for model in learner.fit(
                TrainingSet.prepare(df, "kind", FEATURE_COLUMNS[::-1]), [0, 1]
            )
        ]
        for df in (folds_df, perturbed_df)
    )

    np.testing.assert_equal(after[1], before[1])
    assert not np.array_equal(after[0].thresholds, before[0].thresholds)


def compute_split_gains(left_masks, gradient, hessian):
    """Return the gain of each split, where each row of ``left_masks`` defines one split."""
    return sum(
        (mask @ gradient) ** 2 / (mask @ hessian + 1)
        for mask in (left_masks, ~left_masks)
    )


def test_boosted_splits_maximize_gain_and_leaves_match_newton_step(rows):
    examples = TrainingSet.prepare(rows, "kind", FEATURE_COLUMNS)
    [model] = LEARNERS[1].fit(examples, [NO_FOLD])
    records = examples.standardised().collect()
    features = np.array([row.features for row in records])
    one_hot = np.eye(3)[[row.label for row in records]]
    logits = np.zeros((len(records), 3))
    edges = [
        feature_edges[:-1]
        for feature_edges in boosting.bin_edges(
            examples.standardised(), LEARNERS[1].bins
        )
    ]
    feature_indices = np.repeat(range(4), [*map(len, edges)])
    thresholds = np.concatenate(edges)
    all_splits = features.T[feature_indices] <= thresholds[:, None]
    assert np.diff(all_splits[feature_indices == 1].sum(axis=1)) == pytest.approx(
        [1200 / 32] * 31, abs=1
    )

    for stage in range(LEARNERS[1].stages):
        probs = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        for label in range(3):
            tree = model.trees.part((stage, label))
            leaf_ids = np.zeros(len(records), int)
            for level in range(3):
                node_ids = 2**level - 1 + leaf_ids
                right_mask = (
                    features[range(len(records)), tree.inputs[node_ids]]
                    > tree.thresholds[node_ids]
                )
                for node_mask in (
                    node_ids == node_id for node_id in np.unique(node_ids)
                ):
                    derivatives = (one_hot - probs)[node_mask, label], (
                        probs * (1 - probs)
                    )[node_mask, label]
                    best_gain = compute_split_gains(
                        all_splits[:, node_mask], *derivatives
                    ).max()
                    assert compute_split_gains(
                        right_mask[node_mask], *derivatives
                    ) == pytest.approx(best_gain, rel=1e-3, abs=5e-3)
                leaf_ids += 2**level * right_mask
            gradient = np.bincount(leaf_ids, (one_hot - probs)[:, label], 8)
            hessian = np.bincount(leaf_ids, (probs * (1 - probs))[:, label], 8)
            np.testing.assert_allclose(
                tree.leaves, 0.5 * 2 / 3 * gradient / (hessian + 1), atol=2e-3
            )
            logits[:, label] += tree.leaves[leaf_ids]


def test_best_candidate_is_selected_and_refitted_on_training_rows_only(rows):
    stump = RandomForest(trees=1, depth=1)

    trained = training.train(rows, replace(SPEC, candidates=(stump, LEARNERS[1])))

    folds = collect_by_key(trained.comparison.folds, "candidate", "fold")
    assert [row.fold_rows for row in folds.values()] == [180] * 10
    assert trained.bundle.candidate == "Gradient Boosting"
    training_mean = training.get_training_rows(trained.rows).agg(F.avg("y")).first()[0]
    assert trained.bundle.scaler.means[1] == pytest.approx(training_mean)
    held_out = trained.predictions().where("split = 'test'").collect()
    assert len(held_out) == 300
    assert np.mean([row.predicted == row.kind for row in held_out]) > 0.93


def test_validation_fold_does_not_leak_into_scaler(rows, monkeypatch):
    keyed_df = storage.materialize(sampling.with_sample_keys(rows))
    folds_df = sampling.assign_folds_by_sample_key(keyed_df, "kind", 3).select(
        "id", "fold"
    )
    perturbed_df = keyed_df.join(folds_df, "id").withColumn(
        "x", F.expr("if(fold = 1, 50 * x + 7, x)")
    )
    spec = replace(SPEC, candidates=(RandomForest(trees=1, depth=1),))
    original_accuracy = training._accuracy

    def capture_scalers(df):
        scalers_by_fold = {}

        def record_scaler(bundle, validation_df, spec):
            scalers_by_fold[validation_df.first().fold] = bundle.scaler
            return original_accuracy(bundle, validation_df, spec)

        monkeypatch.setattr(training, "_accuracy", record_scaler)
        training.cross_validate(df, spec, folds=3)
        return scalers_by_fold

    before = capture_scalers(keyed_df)
    after = capture_scalers(perturbed_df.drop("fold"))

    assert [before[fold] == after[fold] for fold in range(3)] == [False, True, False]
    train_features = np.array(
        perturbed_df.where("fold != 0").select(*FEATURE_COLUMNS).collect()
    )
    assert after[0].means == pytest.approx(train_features.mean(axis=0))
    assert after[0].deviations == [
        *map(pytest.approx, train_features.std(axis=0)[:3]),
        0,
    ]


def test_grouping_keeps_near_duplicates_in_same_split_and_fold(rows):
    variants_df = rows.withColumn("noise", F.explode(F.lit([0.1, 0.2, 0.3])))

    split_df = training.assign_train_test_split(
        variants_df, replace(SPEC, keep_groups=True)
    )
    folds_df = sampling.grouped_folds(split_df, "id", "kind")

    assert folds_df.select("id", "split", "fold").distinct().count() == 1200
    assert folds_df.where("split = 'test'").count() == 3 * 300


def test_logistic_coefficients_minimize_objective(spark, tiny_dir):
    features_pdf = run_sql(preparation_sql.SELECT_FEATURES, tiny_dir).to_pandas()
    features = features_pdf[list(PRODUCT_INPUTS)].to_numpy()
    design = np.column_stack(
        [np.ones(len(features_pdf)), (features - features.mean(0)) / features.std(0)]
    )
    categories = sorted(set(features_pdf.product_category))
    one_hot = features_pdf.product_category.to_numpy()[:, None] == categories
    penalty_mask = np.tile(np.arange(18) > 0, len(categories))

    def predict_proba(coefficients):
        exp_logits = np.exp(design @ coefficients.reshape(-1, 18).T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def objective(coefficients):
        return -np.log(predict_proba(coefficients)[one_hot]).sum() + 0.5 * np.sum(
            coefficients[penalty_mask] ** 2
        )

    fitted = collect_by_key(
        product_logistic_regression(spark, tiny_dir), "product_category", "term"
    )

    terms = ("intercept", *PRODUCT_INPUTS)
    actual = optimum = np.array(
        [
            fitted[category, term].coefficient
            for category in categories
            for term in terms
        ]
    )
    for _ in range(8):
        p = predict_proba(optimum)
        gradient = ((p - one_hot).T @ design).ravel() + optimum * penalty_mask
        softmax_jacobian = p[:, :, None] * (np.eye(len(categories)) - p[:, None, :])
        hessian = np.einsum(
            "nkl,ni,nj->kilj", softmax_jacobian, design, design
        ).reshape(len(optimum), -1)
        optimum = (
            optimum
            - np.linalg.lstsq(hessian + np.diag(penalty_mask), gradient, rcond=1e-10)[0]
        )
    assert objective(optimum) <= objective(actual) <= 1.001 * objective(optimum)
    assert actual[~penalty_mask].sum() == pytest.approx(0, abs=1e-9)
