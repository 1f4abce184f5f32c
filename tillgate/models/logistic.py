"""Multinomial logistic regression with L2 regularisation, solved by MLlib.

Encoded categories, flags and interaction features are strongly correlated, so the solver needs well
over 100 passes to converge on them. It is fitted on their principal components instead. The L2
penalty is rotation invariant, so rotating the weights back gives the same optimum in a few dozen
passes.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.ml import classification
from pyspark.sql import Column, DataFrame

from tillgate.models.examples import (
    TrainingSet,
    as_matrix,
    repartition_by_sample_key,
    group_cv_and_final_fits,
    map_features,
)
from tillgate.models.stages import PROBABILITIES, PersistableTransformer, declare_param
from tillgate.models.trees import java
from tillgate.operators.scaling import Scaler
from tillgate.session import run_concurrently, ship_package

# Each iteration does little work per row, so overhead would dominate smaller tasks.
_MIN_ROWS_PER_TASK = 60_000
# Each task sorts and caches its entire partition, so cap its size regardless of feature count.
MAX_BYTES_PER_TASK = 64 * 2**20
# Components with less variance than this are rounding noise, and their optimal weight is 0.
_VARIANCE_TOLERANCE = 1e-11
# Replaces the infinite intercept that MLlib returns when all rows belong to one class.
_SATURATED_LOGIT = 1000.0


class LogisticModel(PersistableTransformer):
    """A fitted logistic regression model that applies softmax to linear scores."""

    weights = declare_param(
        "weights", "per class code, the intercept and then each input's weight"
    )

    def __init__(self, coefficients: ArrayLike = ()) -> None:
        super().__init__(weights=np.asarray(coefficients).tolist())

    @property
    def coefficients(self) -> np.ndarray:
        """The weight matrix of shape (classes, 1 + features), with the intercept first."""
        return np.array(self.getOrDefault("weights"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.coefficients.astype("<f8")
        scorer = java(dataset.sparkSession, "LinearScorer").of(
            len(weights), weights.tobytes()
        )
        return dataset.withColumn(PROBABILITIES, Column(scorer.on("features")))


def _get_scaling_params(scaler: Scaler) -> tuple[np.ndarray, np.ndarray]:
    return np.array(scaler.means), np.array([std or 1.0 for std in scaler.deviations])


def _get_scaling_params_per_fold(
    examples: TrainingSet,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    fold_moments = examples.moments.items()
    return {
        fold: _get_scaling_params(Scaler.of(examples.inputs, moments).rounded())
        for fold, moments in fold_moments
    }


def _compute_scatter_matrices(examples: TrainingSet) -> dict[int, np.ndarray]:
    """Compute per-fold scatter matrices in one pass, standardising each fold separately."""
    scaling_params = _get_scaling_params_per_fold(examples)
    num_features = len(examples.inputs)

    def compute_partition_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(scaling_params), num_features, num_features))
        for batch in filter(len, batches):
            features = as_matrix(batch["features"])
            folds = batch["fold"].to_numpy()
            for i, (fold, (means, stds)) in enumerate(scaling_params.items()):
                standardised = (features[folds == fold] - means) / stds
                scatter[i] += standardised.T @ standardised
        yield pa.record_batch(
            {"cell": np.arange(scatter.size), "product": scatter.ravel()}
        )

    ship_package(examples.rows.sparkSession)
    features_df = examples.rows.select("fold", "features")
    partial_sums_df = features_df.mapInArrow(
        compute_partition_scatter, "cell long, product double"
    )
    sums = [
        total
        for _, total in sorted(partial_sums_df.groupBy("cell").sum("product").collect())
    ]
    return dict(
        zip(
            scaling_params,
            np.reshape(sums, (-1, num_features, num_features)),
            strict=True,
        )
    )


def _compute_principal_axes(
    examples: TrainingSet, scatter_matrices: dict, held_out: int
) -> np.ndarray:
    """Return the standardised rows' orthonormal principal axes, shaped (features, components)."""
    (means, stds), total_scatter = _get_scaling_params(examples.scaler(held_out)), 0.0
    for fold, (fold_means, fold_stds) in _get_scaling_params_per_fold(examples).items():
        if fold != held_out:
            std_ratio = fold_stds / stds
            mean_shift = (fold_means - means) / stds
            total_scatter += scatter_matrices[fold] * np.outer(std_ratio, std_ratio)
            total_scatter += examples.moments[fold].count * np.outer(
                mean_shift, mean_shift
            )
    covariance = total_scatter / examples.count(held_out)
    variances, axes = np.linalg.eigh(covariance)
    return axes[:, variances >= min(_VARIANCE_TOLERANCE, variances.max())]


@dataclass(frozen=True)
class LogisticRegression:
    """Minimises ``c`` times the total log loss plus half the squared L2 norm of the weights."""

    name: ClassVar[str] = "Logistic Regression"
    c: float = 1.0
    max_iterations: int = 1000

    def fit(
        self, examples: TrainingSet, held_out: Sequence[int]
    ) -> Generator[LogisticModel]:
        """Yield one model per fold in ``held_out``, fitted on the rows outside that fold.

        A final fit on all rows is lazy and runs only if the caller consumes it.
        """
        scatter_matrices = _compute_scatter_matrices(examples)
        for fold_group in group_cv_and_final_fits(held_out):
            fit_jobs = [
                partial(self._solve, examples, scatter_matrices, fold)
                for fold in fold_group
            ]
            yield from run_concurrently(examples.rows.sparkSession, fit_jobs)

    def _solve(
        self, examples: TrainingSet, scatter_matrices: dict, held_out: int
    ) -> LogisticModel:
        train_df = examples.standardised(held_out)
        num_rows = examples.count(held_out)
        axes = _compute_principal_axes(examples, scatter_matrices, held_out)
        # Shuffle before projecting: category codes and flags compress well, but components do not.
        partitioned_df = repartition_by_sample_key(
            train_df,
            num_rows,
            _MIN_ROWS_PER_TASK,
            MAX_BYTES_PER_TASK // axes[:, 0].nbytes,
        )
        projected_df = map_features(
            partitioned_df, lambda features: features @ axes, "features"
        )
        with examples.cached_for_mllib(projected_df) as cached_df:
            mllib_model = classification.LogisticRegression(
                family="multinomial",
                # MLlib averages the loss, whereas this objective sums it.
                regParam=1 / (self.c * num_rows),
                standardization=False,
                maxIter=self.max_iterations,
            ).fit(cached_df)
        num_classes = len(examples.labels)
        weights = mllib_model.coefficientMatrix.toArray()[:num_classes] @ axes.T
        intercepts = np.minimum(
            mllib_model.interceptVector.toArray()[:num_classes], _SATURATED_LOGIT
        )
        return LogisticModel(np.column_stack([intercepts - intercepts.mean(), weights]))
