"""Jobs that train, evaluate and save the face, voice and product models.

A ``train_*`` job reads its feature table from the output directory, building it from the raw tables
if it is missing. It writes the predictions, the model bundle, and the test-set metrics,
classification report and confusion matrix. The train/test split is by row; ``keep_groups`` splits
by file or purchase instead, so that near-duplicates of test rows do not leak into training.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate import schemas, storage
from tillgate.errors import SchemaError
from tillgate.functions.columns import named
from tillgate.models import training
from tillgate.models.boosting import GradientBoosting
from tillgate.models.bundle import retire_bundle
from tillgate.models.forest import RandomForest
from tillgate.models.logistic import LogisticRegression
from tillgate.models.training import (
    FACE_MODEL,
    PRODUCT_MODEL,
    VOICE_MODEL,
    ModelSpec,
    TrainedModel,
)
from tillgate.operators import evaluation, features
from tillgate.operators.enrolment import (
    AUDIO_FEATURES,
    IMAGE_FEATURES,
    MediaFeatureSpec,
)
from tillgate.plans import enrolment
from tillgate.plans.customers import (
    FEATURE_TABLE_NAME,
    customer_features,
    load_feature_params,
)
from tillgate.plans.preparation import select_features
from tillgate.plans.spreadsheets import workbook_customer_features
from tillgate.schemas import DOUBLE, INT, LONG, STRING
from tillgate.session import run_concurrently
from tillgate.sources.csv_files import read_csv
from tillgate.sources.tables import has_table, literal_table
from tillgate.workspace import Workspace

__all__ = [
    "cross_validate",
    "product_gradient_boosting",
    "product_logistic_regression",
    "product_random_forest",
    "train_all_models",
    "train_face_model",
    "train_face_model_by_picture",
    "train_from_feature_csv",
    "train_product_model",
    "train_voice_model",
    "train_workbook_product_model",
]

logger = logging.getLogger(__name__)

WORKBOOK_PRODUCT = "workbook_product"

_INPUT_PREFIXES = {"face": ("hist_", "stat_"), "voice": ("mfcc_",)}
_CSV_SUMMARY_SCHEMA = schemas.table(
    **dict.fromkeys(("model", "inputs"), STRING),
    **dict.fromkeys(("n_features", "n_classes"), INT),
    **dict.fromkeys(("train_rows", "test_rows"), LONG),
    **dict.fromkeys(("accuracy", "f1_weighted", "log_loss"), DOUBLE),
)
_VOICE_PREDICTIONS_SCHEMA = schemas.table(
    clip_id=LONG,
    **dict.fromkeys(("augmentation", "member", "split", "predicted_member"), STRING),
    confidence=DOUBLE,
    true_probability=DOUBLE,
)


def load_media_features(
    workspace: Workspace, data_dir: str, table: MediaFeatureSpec
) -> DataFrame:
    """Load an image or audio feature table, building it first if it is not published."""
    if not workspace.is_published(table.name):
        return enrolment.publish_features(workspace, data_dir, table)
    return workspace.published_features(table.name)


def load_face_features(workspace: Workspace, data_dir: str) -> DataFrame:
    """Return the stored face feature table."""
    return load_media_features(workspace, data_dir, IMAGE_FEATURES)


def load_voice_features(workspace: Workspace, data_dir: str) -> DataFrame | None:
    """Return the stored voice features, or log a warning and return None if there are none."""
    has_recordings = has_table(workspace.spark, data_dir, AUDIO_FEATURES.layout.table)
    if has_recordings or workspace.is_published(AUDIO_FEATURES.name):
        features_df = load_media_features(workspace, data_dir, AUDIO_FEATURES)
        if not features_df.isEmpty():
            return features_df
    logger.warning("There are no voice features, so no voice model is trained.")
    return None


def load_customer_features(workspace: Workspace, data_dir: str) -> DataFrame:
    """Return the stored customer feature table."""
    if not workspace.is_published(FEATURE_TABLE_NAME):
        return customer_features(workspace.spark, data_dir, workspace.root)
    return workspace.published_features(FEATURE_TABLE_NAME)


def _build_model_summary(
    trained: TrainedModel, outcomes: DataFrame, predictions: DataFrame
) -> DataFrame:
    spec = trained.spec
    n_classes, n_rows = predictions.agg(
        F.count_distinct(spec.label), F.count("*")
    ).first()
    return evaluation.metrics(outcomes, ["model"]).select(
        "model",
        F.lit(trained.bundle.candidate).alias("candidate"),
        F.lit(len(spec.inputs)).alias("n_features"),
        F.lit(n_classes).alias("n_classes"),
        (n_rows - F.col("n")).alias("train_rows"),
        F.col("n").alias("test_rows"),
        "accuracy",
        "f1_weighted",
        "log_loss",
    )


def _evaluate(workspace: Workspace, trained: TrainedModel) -> DataFrame:
    """Write the predictions and the test-set evaluation reports, and return the predictions."""
    spec = trained.spec
    predictions = workspace.write_table(
        f"{spec.name}_predictions", trained.predictions()
    )
    test_predictions = predictions.filter(F.col("split") == "test").select(
        F.lit(spec.name).alias("model"),
        F.col(spec.label).alias("true_class"),
        F.col(spec.prediction).alias("predicted_class"),
        "true_probability",
    )
    outcomes = evaluation.aggregate_outcomes(test_predictions, ["model"])
    reports = {
        "metrics": _build_model_summary(trained, outcomes, predictions),
        "class_report": evaluation.class_report(outcomes, ["model"]),
        "confusion_matrix": evaluation.confusion_matrix(outcomes, ["model"]),
    }
    if trained.comparison:
        reports["candidates"] = trained.comparison.candidates
    else:
        workspace.clear("reports", f"{spec.name}_candidates")
    writes = [
        partial(workspace.report, f"{spec.name}_{name}", df)
        for name, df in reports.items()
    ]
    run_concurrently(workspace.spark, writes)
    return predictions


def save_bundle(workspace: Workspace, trained: TrainedModel) -> None:
    """Save a model bundle, including the fitted feature parameters for the product model."""
    name, bundle = trained.spec.name, trained.bundle
    if name == PRODUCT_MODEL.name:
        bundle = replace(bundle, preparation=load_feature_params(workspace))
    bundle.save(workspace.spark, workspace.path("models", name))


def train_and_publish(
    workspace: Workspace, rows: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Train one model, store its bundle and reports, and return its predictions for all rows."""
    trained = training.train(rows, spec)
    actions = [
        partial(action, workspace, trained) for action in (_evaluate, save_bundle)
    ]
    return run_concurrently(workspace.spark, actions)[0]


def _unpublish_model(workspace: Workspace, name: str) -> None:
    """Retire a previously published model and delete its predictions and evaluation reports."""
    retire_bundle(workspace.spark, workspace.path("models", name))
    workspace.clear("tables", f"{name}_predictions")
    for report in ("metrics", "class_report", "confusion_matrix"):
        workspace.clear("reports", f"{name}_{report}")


def train_face_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_groups: bool = False,
) -> DataFrame:
    """Train, evaluate and save the random forest that identifies members from image features."""
    workspace = Workspace.at(spark, output_dir)
    features_df = load_face_features(workspace, data_dir)
    return train_and_publish(
        workspace, features_df, replace(FACE_MODEL, keep_groups=keep_groups)
    )


def train_face_model_by_picture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a face model with the train/test split grouped by source image.

    No augmented variant of a test image is used for training. The bundle and reports are named
    ``face_by_picture``, so the active face model is not overwritten.
    """
    workspace = Workspace.at(spark, output_dir)
    spec = replace(FACE_MODEL, name="face_by_picture", keep_groups=True)
    return train_and_publish(workspace, load_face_features(workspace, data_dir), spec)


def train_voice_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_groups: bool = False,
) -> DataFrame:
    """Train, evaluate and save the random forest that identifies members from voice features.

    Without voice features, log a warning, retire any previous bundle and return an empty DataFrame.
    """
    workspace = Workspace.at(spark, output_dir)
    features_df = load_voice_features(workspace, data_dir)
    if features_df is None:
        _unpublish_model(workspace, VOICE_MODEL.name)
        return literal_table(spark, [], _VOICE_PREDICTIONS_SCHEMA)
    return train_and_publish(
        workspace, features_df, replace(VOICE_MODEL, keep_groups=keep_groups)
    )


def train_product_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_groups: bool = False,
    candidate: str | None = None,
) -> DataFrame:
    """Choose the best of three category classifiers by cross-validation, refit it and save it.

    Pass ``candidate`` to skip model selection and train only that classifier.
    """
    workspace = Workspace.at(spark, output_dir)
    examples = features.select_product_examples(
        load_customer_features(workspace, data_dir)
    )
    spec = replace(PRODUCT_MODEL, keep_groups=keep_groups)
    return _train_best_model(workspace, examples, spec, candidate)


def _train_best_model(
    workspace: Workspace, examples: DataFrame, spec: ModelSpec, candidate: str | None
) -> DataFrame:
    spec = spec.only(candidate) if candidate else spec
    predictions = train_and_publish(workspace, examples, spec)
    best_candidate = workspace.read("reports", f"{spec.name}_metrics").first().candidate
    return predictions.select(
        *spec.keys,
        spec.label,
        "split",
        F.lit(best_candidate).alias("candidate"),
        spec.prediction,
        "confidence",
        "true_probability",
    )


def train_workbook_product_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree: str | None = None,
    candidate: str | None = None,
    reuse_features: bool = False,
) -> DataFrame:
    """Train a product model from spreadsheets, one-hot encoding platform and sentiment.

    The categories are inferred from the data. ``platform_flags`` and ``sentiment_flags`` hold each
    row's encoding as a string of 0s and 1s. With ``reuse_features``, the customer feature table in
    the output directory is used instead of reading the spreadsheets.
    """
    workspace = Workspace.at(spark, output_dir)
    if not reuse_features:
        workbook_customer_features(spark, data_dir, workspace.root, tree)
    encoded, flags = features.with_observed_flags(
        workspace.published_features(FEATURE_TABLE_NAME)
    )
    published = workspace.publish_features(f"{WORKBOOK_PRODUCT}_features", encoded)
    flag_strings = {
        f"{prefix}_flags": F.concat_ws("", *(named(name).cast("int") for name in names))
        for prefix, names in flags.items()
    }
    keys = PRODUCT_MODEL.keys
    label = PRODUCT_MODEL.label
    inputs = (*features.NUMERIC_INPUTS, *chain.from_iterable(flags.values()))
    spec = replace(
        PRODUCT_MODEL, name=WORKBOOK_PRODUCT, keys=(*keys, *flag_strings), inputs=inputs
    )
    complete_df = published.dropna(subset=list(features.NUMERIC_INPUTS)).withColumns(
        flag_strings
    )
    examples = features.align_inputs(complete_df, inputs, [*spec.keys, label])
    predictions = _train_best_model(workspace, examples, spec, candidate)
    n_features = F.lit(len(inputs)).alias("n_features")
    prediction_columns = predictions.drop(*spec.keys, label).columns
    return predictions.select(
        *keys, label, *flag_strings, n_features, *prediction_columns
    )


def train_from_feature_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    face_csv: str | None = None,
    voice_csv: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the face and voice models from feature CSVs with no fixed schema.

    The files default to ``image_features.csv`` and ``audio_features.csv`` in ``data_dir``. They
    need a ``member`` column; feature columns are selected by name, in file order. If the voice file
    is missing, a warning is logged and the voice model is skipped. The bundles are saved as
    ``face_from_csv`` and ``voice_from_csv``.
    """
    workspace = Workspace.at(spark, output_dir)
    paths = {FACE_MODEL: face_csv or f"{data_dir}/{IMAGE_FEATURES.name}.csv"}
    if storage.exists(
        spark, path := voice_csv or f"{data_dir}/{AUDIO_FEATURES.name}.csv"
    ):
        paths[VOICE_MODEL] = path
    else:
        logger.warning("There is no file %s, so no voice model is trained.", path)
    jobs = [
        partial(_train_from_csv, workspace, path, spec) for spec, path in paths.items()
    ]
    return literal_table(
        spark, filter(None, run_concurrently(spark, jobs)), _CSV_SUMMARY_SCHEMA
    )


def _train_from_csv(workspace: Workspace, path: str, spec: ModelSpec) -> tuple | None:
    df = read_csv(workspace.spark, path, line_end=None, as_text=True)
    prefixes = _INPUT_PREFIXES[spec.name]
    inputs = [
        name for name in df.columns if name.startswith(prefixes) or name in spec.inputs
    ]
    if df.isEmpty():
        logger.warning("%s has no rows, so no %s model is trained.", path, spec.name)
        return None
    if not inputs or spec.label not in df.columns:
        raise SchemaError(
            f"{path} lacks the column {spec.label} or any {spec.name} features"
        )
    csv_spec = replace(
        spec, name=f"{spec.name}_from_csv", keys=(), inputs=tuple(inputs)
    )
    train_and_publish(
        workspace, features.align_inputs(df, inputs, [spec.label]), csv_spec
    )
    metrics = workspace.read("reports", f"{csv_spec.name}_metrics").first()
    return (
        spec.name,
        ",".join(inputs),
        *(metrics[name] for name in _CSV_SUMMARY_SCHEMA.names[2:]),
    )


def train_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_groups: bool = False,
    candidate: str | None = None,
) -> DataFrame:
    """Train the face, voice and product models concurrently and summarise their test metrics.

    If there are no voice features, the face and product models are still trained.
    """
    workspace = Workspace.at(spark, output_dir)
    jobs = {
        FACE_MODEL.name: train_face_model,
        VOICE_MODEL.name: train_voice_model,
        PRODUCT_MODEL.name: partial(train_product_model, candidate=candidate),
    }
    results = run_concurrently(
        spark,
        [
            partial(job, spark, data_dir, workspace.root, keep_groups)
            for job in jobs.values()
        ],
    )
    metrics = [
        workspace.read("reports", f"{name}_metrics")
        for name, predictions in zip(jobs, results, strict=True)
        if not predictions.isEmpty()
    ]
    return workspace.report("model_summary", reduce(DataFrame.unionByName, metrics))


def product_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest product model on the training split and score all rows."""
    spec = PRODUCT_MODEL.only(RandomForest.name)
    return training.train(select_features(spark, data_dir), spec).predictions()


def product_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gradient boosting product model on the training split and score all rows."""
    spec = PRODUCT_MODEL.only(GradientBoosting.name)
    return training.train(select_features(spark, data_dir), spec).predictions()


def product_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all rows and return its standardised coefficients per category."""
    spec = PRODUCT_MODEL.only(LogisticRegression.name)
    bundle = training.fit(
        select_features(spark, data_dir), spec.label, spec.inputs, *spec.candidates
    )
    rows = [
        (category, term, coefficient)
        for category, coefficients in zip(
            bundle.labels, bundle.classifier.coefficients.tolist()
        )
        for term, coefficient in zip(
            ("intercept", *spec.inputs), coefficients, strict=True
        )
    ]
    schema = schemas.table(product_category=STRING, term=STRING, coefficient=DOUBLE)
    return literal_table(spark, rows, schema)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three category classifiers by five-fold CV accuracy on the training split."""
    split = training.assign_train_test_split(
        select_features(spark, data_dir), PRODUCT_MODEL
    )
    comparison = training.cross_validate(
        training.get_training_rows(split), PRODUCT_MODEL
    )
    joined = comparison.folds.join(comparison.candidates, ["model", "candidate"])
    return joined.drop("model", "folds")
