"""Tests for logistic regression input preparation and scoring on synthetic data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillgate.models import logistic, training
from tillgate.models.examples import NO_FOLD, TrainingSet
from tillgate.operators import sampling


@pytest.fixture
def rows(spark):
    return spark.range(2000).selectExpr("sin(id) x", "id % 7 y", "string(id % 3) kind")


def capture_solver_input(rows, monkeypatch):
    def intercept_input(_, solver_df):
        raise InterruptedError(solver_df)

    monkeypatch.setattr(TrainingSet, "cached_for_mllib", intercept_input)
    with pytest.raises(InterruptedError) as exc_info:
        training.fit(rows, "kind", ["x", "y"], logistic.LogisticRegression())
    return exc_info.value.args[0]


def test_split_and_rotation_avoid_interpreted_lambdas(rows, monkeypatch, capsys):
    split_df = sampling.split_by_sample_key(
        sampling.with_sample_keys(rows), "kind", 0.25
    )

    capture_solver_input(training.get_training_rows(split_df), monkeypatch).explain()

    assert "lambdafunction" not in capsys.readouterr().out


def test_partition_size_is_bounded_by_max_bytes_per_task(rows, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_BYTES_PER_TASK", 200 * 16)

    solver_df = capture_solver_input(rows, monkeypatch)

    partition_sizes = [
        size for _, size in solver_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 260


def test_rows_are_shuffled_before_rotation_makes_them_incompressible(
    rows, monkeypatch, capsys
):
    capture_solver_input(rows, monkeypatch).explain()

    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange", 1)
    assert (
        "ArrowEvalPython" in after_shuffle and "ArrowEvalPython" not in before_shuffle
    )


@pytest.fixture
def examples(rows):
    folds_df = rows.selectExpr(
        "*", "1000 * x + y * y z", "0.1D constant", "int(y % 3) fold"
    )
    return TrainingSet.prepare(folds_df, "kind", ["x", "y", "z", "constant"])


def test_single_pass_gives_principal_axes_for_each_training_split(examples):
    scatter_matrices = logistic._compute_scatter_matrices(examples)

    for fold in (0, 2, NO_FOLD):
        features = np.array(
            [row.features for row in examples.standardised(fold).collect()]
        )
        components = features @ logistic._compute_principal_axes(
            examples, scatter_matrices, fold
        )
        eigenvalues = np.linalg.eigvalsh(features.T @ features)[1:]
        np.testing.assert_allclose(
            components.T @ components, np.diag(eigenvalues), atol=1e-8
        )


def test_fit_on_all_rows_is_lazy(examples, monkeypatch):
    solved_folds = []
    monkeypatch.setattr(
        logistic.LogisticRegression,
        "_solve",
        lambda *args: solved_folds.append(args[-1]),
    )
    models = logistic.LogisticRegression().fit(examples, [0, NO_FOLD])

    next(models)
    assert solved_folds == [0]
    next(models)
    assert solved_folds == [0, NO_FOLD]


def test_scoring_matches_softmax_and_avoids_interpreted_lambdas(rows, capsys):
    weights = np.array([[0.5, 1, -2], [0, -300, 3], [-1, 900, 0.25]])

    scored_df = logistic.LogisticModel(weights).transform(
        rows.selectExpr("array(x, y) features")
    )

    scored_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    features, probabilities = map(np.array, zip(*scored_df.collect()))
    logits = weights[:, 0] + features @ weights[:, 1:].T
    expected = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    np.testing.assert_allclose(probabilities, expected, atol=1e-12)
