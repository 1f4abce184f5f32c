"""Classifier evaluation metrics, computed from a DataFrame of predictions.

Predictions have ``true_class``, ``predicted_class`` and ``true_probability``, plus the ``keys``
columns that identify the model. They are aggregated in one pass to counts per true and predicted
class; every metric is derived from that aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.functions.scores import get_class_probability, with_top_class

# Keeps the log loss finite when the true class has zero predicted probability.
MIN_PROBABILITY = 1e-15
# Mean accuracies within this tolerance differ only by floating-point summation order.
TIE_TOLERANCE = 1e-12

_CLASS_METRICS = ("precision", "recall", "f1")


def predictions_from_scores(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted_class``, ``confidence`` and ``true_probability`` from a ``scores`` array."""
    return with_top_class(
        scored_df, "scores", "predicted_class", "confidence"
    ).withColumn(
        "true_probability", get_class_probability(F.col("scores"), F.col("true_class"))
    )


def aggregate_outcomes(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and sum ``loss`` per true and predicted class, dropping rows with either null."""
    loss = -F.log(F.greatest("true_probability", F.lit(MIN_PROBABILITY)))
    return storage.snapshot(
        predictions.dropna(subset=["true_class", "predicted_class"])
        .groupBy(*keys, "true_class", "predicted_class")
        .agg(F.count("*").alias("row_count"), F.sum(loss).alias("loss"))
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _compute_class_metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_true_class = F.col("class_name") == F.col("true_class")
    is_predicted_class = F.col("class_name") == F.col("predicted_class")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    true_positives = sum_if("row_count", is_true_class & is_predicted_class)
    support = sum_if("row_count", is_true_class)
    predicted_positives = sum_if("row_count", is_predicted_class)
    class_names = F.array_distinct(F.array("true_class", "predicted_class"))
    return (
        outcomes.withColumn("class_name", F.explode(class_names))
        .groupBy(*keys, "class_name")
        .agg(
            _safe_divide(true_positives, predicted_positives).alias("precision"),
            _safe_divide(true_positives, support).alias("recall"),
            _safe_divide(2 * true_positives, support + predicted_positives).alias("f1"),
            support.alias("support"),
            true_positives.alias("right"),
            sum_if("loss", is_true_class).alias("loss"),
        )
    )


def _weighted_mean(measure: str) -> Column:
    return F.sum(F.col(measure) * F.col("support")) / F.sum("support")


def metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each model's row count ``n``, ``accuracy``, ``f1_weighted`` and ``log_loss``."""
    row_count = F.sum("support")
    return (
        _compute_class_metrics(outcomes, keys)
        .groupBy(*keys)
        .agg(
            row_count.alias("n"),
            (F.sum("right") / row_count).alias("accuracy"),
            _weighted_mean("f1").alias("f1_weighted"),
            (F.sum("loss") / row_count).alias("log_loss"),
        )
    )


def class_report(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus macro and weighted averages."""
    class_metrics = _compute_class_metrics(outcomes, keys)
    averages = [
        F.struct(
            F.lit(name).alias("class_name"),
            *(average(metric).alias(metric) for metric in _CLASS_METRICS),
            F.sum("support").alias("support"),
        )
        for name, average in (("macro avg", F.avg), ("weighted avg", _weighted_mean))
    ]
    class_rows = class_metrics.select(
        *keys,
        F.lit("class").alias("row_kind"),
        "class_name",
        *_CLASS_METRICS,
        "support",
    )
    average_rows = (
        class_metrics.groupBy(*keys)
        .agg(F.array(*averages).alias("averages"))
        .select(*keys, F.lit("average").alias("row_kind"), F.inline("averages"))
    )
    return class_rows.unionByName(average_rows)


def confusion_matrix(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each model's confusion matrix as a ``row_count`` per cell, including zero counts."""
    cells = outcomes.select(
        F.struct(*keys).alias("model"), "true_class", "predicted_class", "row_count"
    )
    classes = cells.select(
        "model", F.explode(F.array("true_class", "predicted_class")).alias("true_class")
    ).distinct()
    return (
        classes.join(
            classes.withColumnRenamed("true_class", "predicted_class"), "model"
        )
        .join(cells, ["model", "true_class", "predicted_class"], "left")
        .select("model.*", "true_class", "predicted_class", "row_count")
        .fillna({"row_count": 0})
    )


def compute_fold_accuracies(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``fold_rows``, ``correct_rows`` and ``accuracy`` per ``candidate`` and ``fold``."""
    return (
        predictions.dropna(
            subset=["candidate", "fold", "true_class", "predicted_class"]
        )
        .groupBy(*keys, "candidate", "fold")
        .agg(
            F.count("*").alias("fold_rows"),
            F.count_if(F.col("true_class") == F.col("predicted_class")).alias(
                "correct_rows"
            ),
        )
        .withColumn("accuracy", F.col("correct_rows") / F.col("fold_rows"))
    )


def rank_candidates(
    folds: DataFrame, keys: Sequence[str], tie_break_order: Sequence[str]
) -> DataFrame:
    """Aggregate ``compute_fold_accuracies`` per candidate; ``is_best`` flags each model's best.

    Ties are broken by position in ``tie_break_order``; unlisted names follow in code point order.
    """
    candidates = storage.snapshot(
        folds.groupBy(*keys, "candidate").agg(
            F.count("*").cast("int").alias("folds"),
            F.avg("accuracy").alias("mean_accuracy"),
            F.stddev_pop("accuracy").alias("std_accuracy"),
        )
    )
    keyed_candidates = candidates.withColumn("_model", F.struct(*keys))
    max_accuracies = keyed_candidates.groupBy("_model").agg(
        F.max("mean_accuracy").alias("_highest")
    )
    candidate_order = F.array_append(F.lit(list(tie_break_order)), F.col("candidate"))
    tie_break_key = F.struct(
        F.array_position(candidate_order, F.col("candidate")), "candidate"
    )
    best_candidates = (
        keyed_candidates.join(max_accuracies, "_model")
        .filter(F.col("_highest") - F.col("mean_accuracy") <= TIE_TOLERANCE)
        .groupBy("_model")
        .agg(F.min_by("candidate", tie_break_key).alias("_winner"))
    )
    return keyed_candidates.join(best_candidates, "_model").select(
        *candidates.columns, (F.col("candidate") == F.col("_winner")).alias("is_best")
    )
