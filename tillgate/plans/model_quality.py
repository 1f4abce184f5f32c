"""Evaluate the models of previous training runs from their logged class probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.models.training import PRODUCT_MODEL
from tillgate.operators import evaluation
from tillgate.sources.tables import read_table

__all__ = [
    "class_report",
    "confusion_matrix",
    "metrics_summary",
    "predict_confidence",
    "select_best_model",
]

MODEL_KEYS = ("run_name", "model_name")


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.predictions_from_scores(
        read_table(spark, data_dir, "model_scores")
    )


def _load_holdout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout_df = _predictions(spark, data_dir).filter(F.col("fold").isNull())
    return evaluation.aggregate_outcomes(holdout_df, MODEL_KEYS)


def predict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the predicted class and its confidence from each logged array of probabilities."""
    is_correct = F.col("predicted_class") == F.col("true_class")
    return _predictions(spark, data_dir).select(
        "score_id", "predicted_class", "confidence", is_correct.alias("correct")
    )


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy, weighted F1 and log loss for each run and model."""
    return evaluation.metrics(_load_holdout_outcomes(spark, data_dir), MODEL_KEYS)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision, recall and F1 per class, with macro and weighted averages."""
    return evaluation.class_report(_load_holdout_outcomes(spark, data_dir), MODEL_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout samples by true and predicted class for each run and model."""
    return evaluation.confusion_matrix(
        _load_holdout_outcomes(spark, data_dir), MODEL_KEYS
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the candidate with the highest mean cross-validation accuracy for each run and model."""
    fold_accuracies = evaluation.compute_fold_accuracies(
        _predictions(spark, data_dir), MODEL_KEYS
    )
    tiebreak_order = [candidate.name for candidate in PRODUCT_MODEL.candidates]
    return evaluation.rank_candidates(fold_accuracies, MODEL_KEYS, tiebreak_order)
