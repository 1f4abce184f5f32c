"""A classifier bundled with its feature order, scaler and labels for scoring named columns."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from tillgate import storage
from tillgate.errors import CorruptBundleError, MissingBundleError
from tillgate.models.stages import InputScaler, LabelPredictor, PersistableTransformer
from tillgate.operators.features import FittedFeatureParams
from tillgate.operators.scaling import Scaler

_MANIFEST_PATTERN = re.compile(r"bundle-([0-9]+)\.json")
_RETIRED_MANIFEST = {"retired": True}


@dataclass(frozen=True)
class ModelBundle:
    """A fitted classifier with its scaler and class labels.

    ``labels`` holds the class names in code point order, and ``candidate`` is the learner's name.
    Product models also store ``preparation``, the feature parameters used for their training rows.
    """

    candidate: str
    classifier: Transformer
    scaler: Scaler
    labels: list[str]
    preparation: FittedFeatureParams | None = None

    def pipeline(
        self,
        prediction_col: str = "prediction",
        confidence_col: str = "confidence",
        label_col: str | None = None,
    ) -> PipelineModel:
        """Build the MLlib pipeline used by ``predict``: scaler, classifier and label decoder."""
        as_vector = not isinstance(self.classifier, PersistableTransformer)
        output_cols = {"predictionCol": prediction_col, "confidenceCol": confidence_col}
        return PipelineModel(
            [
                InputScaler(fitted=asdict(self.scaler), asVector=as_vector),
                self.classifier,
                LabelPredictor(
                    labels=self.labels, labelCol=label_col or "", **output_cols
                ),
            ]
        )

    def predict(
        self,
        df: DataFrame,
        prediction_col: str,
        confidence_col: str,
        label_col: str | None = None,
    ) -> DataFrame:
        """Add the most probable class and its probability. Ties go to the first class by name.

        Features are matched by name, and missing columns are treated as 0. Rows with a null or NaN
        feature get null outputs. If ``label_col`` is given, also add ``true_probability``: the
        probability of the class in that column, or 0 if the class is unknown to the model.
        """
        return self.pipeline(prediction_col, confidence_col, label_col).transform(df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the bundle as the latest version at ``path``.

        The pipeline is written to a new directory and its manifest is then published atomically,
        so the previous version stays active until the write is complete.
        """
        pipeline_dir = f"pipeline-{uuid4().hex}"
        self.pipeline().write().session(spark).save(f"{path}/{pipeline_dir}")
        if self.preparation:
            self.preparation.save(f"{path}/{pipeline_dir}/preparation")
        _publish_manifest(
            spark, path, {"candidate": self.candidate, "folder": pipeline_dir}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        """Load the latest bundle using only its saved files.

        Raises ``MissingBundleError`` only if no save was ever started or the bundle was retired.
        Any other read failure raises ``CorruptBundleError``, which callers must not handle by
        continuing without the model.
        """
        with _wrap_read_errors(path):
            manifest = _read_current_manifest(spark, path)
            pipeline_path = f"{path}/{manifest['folder']}"
            scaler_stage, classifier, label_stage = (
                PipelineModel.read().session(spark).load(pipeline_path).stages
            )
            labels = label_stage.getOrDefault("labels")
            feature_params = FittedFeatureParams.load(
                spark, f"{pipeline_path}/preparation"
            )
            return cls(
                manifest["candidate"],
                classifier,
                scaler_stage.scaler,
                labels,
                feature_params,
            )


def get_pipeline_path(spark: SparkSession, path: str) -> str:
    """Return the latest bundle's pipeline directory, for use with ``PipelineModel.load``."""
    with _wrap_read_errors(path):
        return f"{path}/{_read_current_manifest(spark, path)['folder']}"


def retire_bundle(spark: SparkSession, path: str) -> None:
    """Mark the bundle at ``path`` as retired, if one exists."""
    if storage.list_names(spark, path):
        _publish_manifest(spark, path, _RETIRED_MANIFEST)


@contextmanager
def _wrap_read_errors(path: str) -> Iterator[None]:
    try:
        yield
    except MissingBundleError:
        raise
    except Exception as error:
        raise CorruptBundleError(f"The model bundle at {path} is damaged.") from error


def _read_current_manifest(spark: SparkSession, path: str) -> dict:
    if storage.list_names(spark, path):
        manifest = storage.read_json(
            spark, f"{path}/{_list_manifests(spark, path)[-1]}"
        )
        if manifest != _RETIRED_MANIFEST:
            return manifest
    raise MissingBundleError(
        f"There is no model bundle at {path}; train that model first."
    )


def _list_manifests(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in storage.list_names(spark, path)
        if _MANIFEST_PATTERN.fullmatch(name)
    ]


def _publish_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    versions = [
        int(_MANIFEST_PATTERN.fullmatch(name)[1])
        for name in _list_manifests(spark, path)
    ]
    storage.publish_json(
        spark, f"{path}/bundle-{max(versions, default=0) + 1:09d}.json", manifest
    )
