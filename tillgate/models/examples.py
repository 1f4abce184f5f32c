"""The training data format shared by all learners, and the ``Learner`` protocol."""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillgate.errors import TrainingError
from tillgate.functions.columns import quoted
from tillgate.functions.moments import Moments
from tillgate.operators import sampling, scaling
from tillgate.operators.scaling import Scaler
from tillgate.schemas import DOUBLE
from tillgate.session import run_concurrently, ship_package

# Sentinel for ``held_out``: exclude no fold and train on all rows.
NO_FOLD = -1


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with their class labels and per-fold feature moments.

    ``rows`` has the columns ``label`` (class index), ``features`` (unscaled), ``fold`` and
    ``ticket`` (sample key). Moments are computed once per fold. The scaler for a held-out fold
    merges the moments of the other folds, so validation data cannot leak through scaling.
    """

    rows: DataFrame
    labels: list[str]
    inputs: list[str]
    moments: dict[int, Moments]

    @classmethod
    def prepare(
        cls, df: DataFrame, label_col: str, feature_cols: Sequence[str]
    ) -> TrainingSet:
        """Compute labels and moments from the complete rows, keeping any ``fold`` and ``ticket``."""
        complete_df = prepare_training_rows(df, label_col, feature_cols)
        if "fold" not in df.columns:
            complete_df = complete_df.withColumn("fold", F.lit(0))
        class_rows, moments = run_concurrently(
            df.sparkSession,
            [
                complete_df.select("_class").distinct().collect,
                lambda: scaling.compute_moments_by_group(
                    complete_df, feature_cols, "fold"
                ),
            ],
        )
        if not class_rows:
            raise TrainingError(
                f"There are no complete training rows to learn {label_col} from."
            )
        labels = sorted(row[0] for row in class_rows)
        encoded_df = complete_df.select(
            (F.array_position(F.lit(labels), F.col("_class")) - 1)
            .cast("int")
            .alias("label"),
            scaling.as_array(feature_cols).alias("features"),
            "fold",
            "ticket",
        )
        return cls(encoded_df, labels, list(feature_cols), moments)

    def count(self, held_out: int = NO_FOLD) -> int:
        """Return the row count, excluding the held-out fold."""
        return self._outside(held_out).count

    def scaler(self, held_out: int = NO_FOLD) -> Scaler:
        """Return a scaler fitted on all rows outside the held-out fold."""
        return Scaler.of(self.inputs, self._outside(held_out)).rounded()

    def standardised(self, held_out: int = NO_FOLD) -> DataFrame:
        """Exclude the held-out fold and standardise ``features`` using the remaining rows."""
        train_df = self.rows.filter(F.col("fold") != held_out)
        return train_df.withColumn(
            "features", self.scaler(held_out).scaled_array("features")
        )

    @contextmanager
    def cached_for_mllib(self, df: DataFrame) -> Iterator[DataFrame]:
        """Cache the rows of ``df`` with ``features`` as vectors, and unpersist them on exit.

        Declaring the class count in the label metadata preserves classes missing from a fold and
        bypasses MLlib's limit on inferred classes.
        """
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(self.labels))}
        }
        mllib_df = df.select(
            F.col("label").cast("double").alias("label", metadata=label_metadata),
            array_to_vector("features").alias("features"),
        )
        try:
            mllib_df.persist().count()
            yield mllib_df
        finally:
            mllib_df.unpersist()

    def _outside(self, held_out: int) -> Moments:
        return sum(
            (moments for fold, moments in self.moments.items() if fold != held_out),
            Moments(),
        )


def prepare_training_rows(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Return complete rows with the label as ``_class``, features, sample key and any ``fold``."""
    passthrough_cols = [name for name in ("fold", "ticket") if name in df.columns]
    selected_df = df.select(
        F.col(label_col).alias("_class"), *passthrough_cols, *map(quoted, feature_cols)
    )
    complete_df = selected_df.dropna(
        subset=[quoted(name) for name in selected_df.columns]
    )
    return (
        complete_df
        if "ticket" in passthrough_cols
        else sampling.with_sample_keys(complete_df)
    )


def group_cv_and_final_fits(held_out: Sequence[int]) -> list[Sequence[int]]:
    """Separate the CV folds from a trailing fit on all rows, which only the best model needs."""
    cv_folds = held_out[:-1] if held_out[-1] == NO_FOLD else held_out
    return [
        fold_group for fold_group in (cv_folds, held_out[len(cv_folds) :]) if fold_group
    ]


def repartition_by_sample_key(
    df: DataFrame,
    num_rows: int,
    min_rows: int,
    max_rows: int,
    sort_cols: Sequence[Column] = (),
) -> DataFrame:
    """Repartition by sample key, targeting one partition per core.

    ``min_rows`` and ``max_rows`` bound the target partition size. Each partition is sorted by
    ``sort_cols`` and then by sample key, so the result does not depend on the input order.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_partition = min(max(math.ceil(num_rows / num_cores), min_rows), max_rows)
    num_partitions = math.ceil(num_rows / rows_per_partition)
    return df.repartition(num_partitions, "ticket").sortWithinPartitions(
        *sort_cols, "ticket"
    )


def as_matrix(features: pa.Array) -> np.ndarray:
    """View an Arrow column of equal-length arrays as a matrix of shape (rows, features)."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def map_features(
    df: DataFrame, func: Callable[[np.ndarray], np.ndarray], output_col: str
) -> DataFrame:
    """Add an array column by applying a matrix-to-matrix function to batches of ``features``."""
    ship_package(df.sparkSession)

    @F.arrow_udf(ArrayType(DOUBLE))
    def transform_batch(features: pa.Array) -> pa.Array:
        results = func(as_matrix(features))
        offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
        return pa.ListArray.from_arrays(offsets, results.ravel())

    return df.withColumn(output_col, transform_batch("features"))


class Learner(Protocol):
    """A classification algorithm and its hyperparameters."""

    name: ClassVar[str]

    def fit(
        self, examples: TrainingSet, held_out: Sequence[int]
    ) -> Generator[Transformer]:
        """Yield one classifier per fold in ``held_out``, for ``examples.standardised(fold)``."""
