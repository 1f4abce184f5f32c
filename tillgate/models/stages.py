"""Pre- and post-processing MLlib stages for a bundle's ``PipelineModel``.

The classifier between them reads ``features`` and adds ``probabilities``, one per class index. Both
columns are vectors for built-in MLlib models and arrays for this package's models.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.operators.scaling import Scaler

FEATURES = "features"
PROBABILITIES = "probabilities"
_COMPLETE_COL = "_complete"


def declare_param(name: str, doc: str) -> Param:
    """Declare a stage ``Param``. Its value is saved as JSON, so it must be JSON-serialisable."""
    return Param(Params._dummy(), name, doc)


class PersistableTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer that stores all its state in params, so MLlib can save and load it."""

    def __init__(self, **values: object) -> None:
        super().__init__()
        self._set(**values)


class InputScaler(PersistableTransformer):
    """Standardises named columns into ``features``, treating missing columns as 0."""

    fitted = declare_param(
        "fitted", "the inputs in order, with their means and deviations"
    )
    asVector = declare_param(
        "asVector", "whether the features are a vector rather than an array"
    )

    @property
    def scaler(self) -> Scaler:
        """The fitted scaler."""
        return Scaler(**self.getOrDefault("fitted"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_cols = self.scaler.scaled_inputs(dataset).values()
        features_col = F.col(FEATURES)
        is_complete = F.forall(
            features_col, lambda value: value.isNotNull() & ~F.isnan(value)
        )
        filled = F.when(F.col(_COMPLETE_COL), features_col).otherwise(
            F.array_repeat(F.lit(0.0), len(scaled_cols))
        )
        features = array_to_vector(filled) if self.getOrDefault("asVector") else filled
        return (
            dataset.withColumn(FEATURES, F.array(*scaled_cols))
            .withColumn(_COMPLETE_COL, is_complete)
            .withColumn(FEATURES, features)
        )


class LabelPredictor(PersistableTransformer):
    """Predicts the most probable label (the first on ties), or null if a feature is null or NaN."""

    labels = declare_param("labels", "the class names in the order of their codes")
    predictionCol = declare_param(
        "predictionCol", "the column for the most probable class"
    )
    confidenceCol = declare_param("confidenceCol", "the column for its probability")
    labelCol = declare_param(
        "labelCol", "if any, the class whose true_probability is wanted"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if isinstance(dataset.schema[PROBABILITIES].dataType, VectorUDT):
            dataset = dataset.withColumn(PROBABILITIES, vector_to_array(PROBABILITIES))
        labels = F.lit(self.getOrDefault("labels"))
        probabilities = F.col(PROBABILITIES)
        predicted_index = (
            F.array_position(probabilities, F.array_max(probabilities)).cast("int") - 1
        )
        outputs = {
            self.getOrDefault("predictionCol"): F.get(labels, predicted_index),
            self.getOrDefault("confidenceCol"): F.array_max(probabilities),
        }
        if label_col := self.getOrDefault("labelCol"):
            label_index = F.array_position(labels, F.col(label_col)).cast("int") - 1
            outputs["true_probability"] = F.coalesce(
                F.get(probabilities, label_index), F.lit(0.0)
            )
        masked_outputs = {
            name: F.when(F.col(_COMPLETE_COL), expr) for name, expr in outputs.items()
        }
        return dataset.withColumns(masked_outputs).drop(
            _COMPLETE_COL, FEATURES, PROBABILITIES
        )
