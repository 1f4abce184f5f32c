"""Model selection, training and holdout scoring for the face, voice and product models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.errors import TrainingError
from tillgate.functions.columns import quoted
from tillgate.models.boosting import GradientBoosting
from tillgate.models.bundle import ModelBundle
from tillgate.models.examples import NO_FOLD, TrainingSet, Learner
from tillgate.models.forest import RandomForest
from tillgate.models.logistic import LogisticRegression
from tillgate.operators import evaluation, sampling
from tillgate.operators.audio import VOICE_INPUTS
from tillgate.operators.features import PRODUCT_INPUTS
from tillgate.operators.images import FACE_INPUTS
from tillgate.session import run_concurrently
from tillgate.sources.tables import spread

NUM_FOLDS = 5


@dataclass(frozen=True)
class ModelSpec:
    """A model's label, features and candidate learners in order of preference.

    Rows that share the first column in ``keys`` are near-duplicates: augmentations of one file, or
    one purchase with several profiles. ``keep_groups`` keeps them in the same split and fold.
    """

    name: str
    label: str
    prediction: str
    keys: tuple[str, ...]
    inputs: tuple[str, ...]
    test_share: float
    candidates: tuple[Learner, ...]
    keep_groups: bool = False

    def only(self, candidate: str) -> ModelSpec:
        """Return a copy of this spec with a single candidate, so training skips cross-validation."""
        matches = tuple(
            learner for learner in self.candidates if learner.name == candidate
        )
        if not matches:
            raise ValueError(f"The {self.name} model has no candidate {candidate!r}")
        return replace(self, candidates=matches)


FACE_MODEL = ModelSpec(
    name="face",
    label="member",
    prediction="predicted_member",
    keys=("image_id", "augmentation"),
    inputs=FACE_INPUTS,
    test_share=0.3,
    candidates=(RandomForest(trees=200, depth=8),),
)
VOICE_MODEL = ModelSpec(
    name="voice",
    label="member",
    prediction="predicted_member",
    keys=("clip_id", "augmentation"),
    inputs=VOICE_INPUTS,
    test_share=0.3,
    candidates=(RandomForest(trees=200, depth=6),),
)
PRODUCT_MODEL = ModelSpec(
    name="product",
    label="product_category",
    prediction="predicted_category",
    keys=("transaction_id", "customer_id"),
    inputs=PRODUCT_INPUTS,
    test_share=0.25,
    candidates=(
        RandomForest(trees=300, depth=10),
        GradientBoosting(stages=200, depth=4, learning_rate=0.1),
        LogisticRegression(c=1.0, max_iterations=1000),
    ),
)


@dataclass(frozen=True)
class CrossValidationResult:
    """Accuracy per candidate and fold, a summary per candidate, and the best model if refitted."""

    folds: DataFrame
    candidates: DataFrame
    winner: ModelBundle | None


@dataclass(frozen=True)
class TrainedModel:
    """A fitted bundle, its dataset with the ``split`` column, and any cross-validation result."""

    spec: ModelSpec
    bundle: ModelBundle
    rows: DataFrame
    comparison: CrossValidationResult | None = None

    def predictions(self) -> DataFrame:
        """Score all rows in both the train and test splits."""
        spec = self.spec
        scored_df = self.bundle.predict(
            spread(self.rows), spec.prediction, "confidence", spec.label
        )
        return scored_df.select(
            *spec.keys,
            spec.label,
            "split",
            spec.prediction,
            "confidence",
            "true_probability",
        )


def assign_train_test_split(
    rows: DataFrame, spec: ModelSpec, with_inputs: bool = True
) -> DataFrame:
    """Select the model's columns by name and add ``ticket`` (the sample key) and ``split``.

    ``with_inputs=False`` omits the feature columns, which is cheaper and gives the same split.
    """
    key_and_label_cols = (*spec.keys, spec.label)
    selected_df = rows.select(*key_and_label_cols, *map(quoted, spec.inputs))
    keyed_df = sampling.with_sample_keys(
        selected_df, keep=selected_df.columns if with_inputs else key_and_label_cols
    )
    if spec.keep_groups:
        split_df = sampling.grouped_split(
            keyed_df, spec.keys[0], spec.label, spec.test_share
        )
        return storage.materialize(split_df)
    return sampling.split_by_sample_key(keyed_df, spec.label, spec.test_share)


def get_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows that ``assign_train_test_split`` assigned to the train split."""
    return split_df.filter(F.col("split") == "train").drop("split")


def fit(
    rows: DataFrame, label: str, inputs: Sequence[str], learner: Learner
) -> ModelBundle:
    """Fit the scaler, label encoding and one learner on all of ``rows``."""
    examples = TrainingSet.prepare(rows, label, inputs)
    [classifier] = learner.fit(examples, [NO_FOLD])
    return ModelBundle(learner.name, classifier, examples.scaler(), examples.labels)


def _accuracy(bundle: ModelBundle, unseen: DataFrame, spec: ModelSpec) -> DataFrame:
    """Compute validation accuracy eagerly, so the fold's model can be freed before the last fit."""
    predictions_df = bundle.predict(unseen, "predicted_class", "confidence").select(
        F.lit(spec.name).alias("model"),
        F.lit(bundle.candidate).alias("candidate"),
        "fold",
        F.col(spec.label).alias("true_class"),
        "predicted_class",
    )
    # Materialise the predictions first, as Spark re-serialises the model for each downstream stage.
    with storage.scratch_tables() as materialize:
        return storage.snapshot(
            evaluation.compute_fold_accuracies(materialize(predictions_df), ["model"])
        )


def cross_validate(
    rows: DataFrame, spec: ModelSpec, folds: int = NUM_FOLDS, refit: bool = False
) -> CrossValidationResult:
    """Cross-validate every candidate on stratified folds of the ``get_training_rows`` output.

    Each fold is scaled using statistics from the other folds only. With ``refit``, the best
    candidate is also fitted on all rows. Every learner receives the refit as its last fit, so
    learners that batch their fits get it at little extra cost, and the rest run it only if selected.
    """
    folds_df = storage.materialize(
        sampling.grouped_folds(rows, spec.keys[0], spec.label, folds)
        if spec.keep_groups
        else sampling.assign_folds_by_sample_key(rows, spec.label, folds)
    )
    examples = TrainingSet.prepare(folds_df, spec.label, spec.inputs)
    non_empty_folds = sorted(examples.moments)
    if len(non_empty_folds) < 2:
        raise TrainingError(
            f"One row is too few to compare candidates for {spec.label}."
        )
    held_out = [*non_empty_folds, NO_FOLD] if refit else non_empty_folds
    model_generators = {
        learner.name: learner.fit(examples, held_out) for learner in spec.candidates
    }

    def get_next_bundle(candidate: str, fold: int = NO_FOLD) -> ModelBundle:
        return ModelBundle(
            candidate,
            next(model_generators[candidate]),
            examples.scaler(fold),
            examples.labels,
        )

    def evaluate_candidate(candidate: str) -> list[DataFrame]:
        # Score each fold as soon as its model is ready, concurrently with the remaining fits.
        scoring_jobs = (
            partial(
                _accuracy,
                get_next_bundle(candidate, fold),
                folds_df.filter(F.col("fold") == fold),
                spec,
            )
            for fold in non_empty_folds
        )
        return run_concurrently(rows.sparkSession, scoring_jobs)

    try:
        results = run_concurrently(
            rows.sparkSession,
            [partial(evaluate_candidate, name) for name in model_generators],
        )
        accuracies_df = reduce(DataFrame.unionByName, chain(*results))
        ranking_df = evaluation.rank_candidates(
            accuracies_df, ["model"], list(model_generators)
        )
        best_bundle = (
            get_next_bundle(ranking_df.filter("is_best").first().candidate)
            if refit
            else None
        )
    finally:
        for generator in model_generators.values():
            generator.close()
    return CrossValidationResult(accuracies_df, ranking_df, best_bundle)


def train(rows: DataFrame, spec: ModelSpec) -> TrainedModel:
    """Split into train and test sets, then select and fit the best candidate on the train set."""
    split_df = assign_train_test_split(rows, spec)
    train_df = get_training_rows(split_df)
    if len(spec.candidates) == 1:
        return TrainedModel(
            spec, fit(train_df, spec.label, spec.inputs, *spec.candidates), split_df
        )
    cv_result = cross_validate(train_df, spec, refit=True)
    return TrainedModel(spec, cv_result.winner, split_df, cv_result)
