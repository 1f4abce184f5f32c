"""Model preprocessing: encoding, feature selection, scaling, train/test splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.models.training import (
    FACE_MODEL,
    NUM_FOLDS,
    PRODUCT_MODEL,
    assign_train_test_split,
)
from tillgate.operators import cleaning, encoding, features, images, sampling
from tillgate.operators.features import ONE_HOT_PREFIXES, PRODUCT_INPUTS
from tillgate.operators.scaling import Scaler
from tillgate.plans.customers import feature_rows, merged_rows, read_raw_tables
from tillgate.sources import workbooks
from tillgate.sources.media_files import FACE_IMAGES, read_media
from tillgate.sources.pictures import scan_valid_pictures
from tillgate.sources.tables import read_table, write_table
from tillgate.workspace import Workspace

__all__ = [
    "align_features",
    "encode_with_saved_labels",
    "grouped_folds",
    "grouped_split",
    "label_dictionary",
    "latest_customer_features",
    "one_hot",
    "select_features",
    "standard_scale",
    "stratified_folds",
    "stratified_split",
]

_LABEL_DICTIONARY_NAME = "label_dictionary"


def label_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save label encodings for platform, sentiment and category in the merged data."""
    labels_df = merged_rows(spark, data_dir).select(*features.CODE_COLUMNS).distinct()
    path = Workspace.at(spark, output_dir).path("models", _LABEL_DICTIONARY_NAME)
    return write_table(encoding.fit_dictionary(labels_df, labels_df.columns), path)


def encode_with_saved_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the profiles in uploaded workbooks with a saved dictionary, then decode them.

    Uses the dictionary that ``label_dictionary`` saved in ``output_dir``. If ``output_dir`` is
    None, one is fitted and saved first. New rows never update it; ``unseen`` flags unknown labels.
    """
    workspace = Workspace.at(spark, output_dir)
    if output_dir is None:
        label_dictionary(spark, data_dir, workspace.root)
    dictionary_df = workspace.read("models", _LABEL_DICTIONARY_NAME)
    files_df = workbooks.read_workbooks(spark, data_dir)
    profiles = workbooks.sheet_rows(
        workbooks.scan_sheets(files_df, workbooks.PROFILE_SHEET)
    )
    has_unseen_label = F.lit(False)
    for column, prefix in ONE_HOT_PREFIXES.items():
        encoded_column = f"{prefix}_encoded"
        profiles = encoding.encode(profiles, dictionary_df, {column: encoded_column})
        profiles = encoding.decode(
            profiles, dictionary_df, column, encoded_column, f"{prefix}_decoded"
        )
        has_unseen_label |= F.col(column).isNotNull() & F.col(encoded_column).isNull()
    return profiles.select(
        "workbook_id",
        "sheet_row",
        "platform_encoded",
        "sentiment_encoded",
        "platform_decoded",
        "sentiment_decoded",
        has_unseen_label.alias("unseen"),
    )


def one_hot(
    spark: SparkSession, data_dir: str, as_columns: bool = False, max_columns: int = 0
) -> DataFrame:
    """One-hot encode the platform and sentiment of the cleaned profiles, keeping all categories.

    The output is two bit strings or, with ``as_columns``, one boolean column per category. In the
    latter case, a positive ``max_columns`` rejects any feature that would exceed that many columns.
    """
    profiles = read_table(spark, data_dir, "social_profiles")
    cleaned_df = cleaning.clean_profiles(profiles).select(
        "customer_id", *ONE_HOT_PREFIXES
    )
    valid_df = cleaning.with_customer_id(profiles).dropna(subset=["customer_id"])
    dictionary_df = encoding.fit_dictionary(valid_df, list(ONE_HOT_PREFIXES))
    if as_columns:
        return encoding.one_hot(
            cleaned_df, dictionary_df, ONE_HOT_PREFIXES, max_columns or None
        )
    return encoding.one_hot_encode_as_string(
        cleaned_df, dictionary_df, ONE_HOT_PREFIXES
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product model's label and 17 ordered features, dropping incomplete rows.

    ``tillgate.operators.features.PRODUCT_INPUTS`` lists the feature names in order.
    """
    return features.select_product_examples(feature_rows(spark, data_dir))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align transactions to the product model's features by name, filling missing columns with 0."""
    transactions = cleaning.clean_transactions(
        read_table(spark, data_dir, "customer_transactions")
    )
    return features.align_inputs(transactions, PRODUCT_INPUTS, ["transaction_id"])


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved: bool = False,
) -> DataFrame:
    """Standardise the product model's features and save their means and standard deviations.

    With ``use_saved``, apply the scaler previously saved in ``output_dir`` without refitting.
    """
    features_df = select_features(spark, data_dir).select(
        *PRODUCT_MODEL.keys, *PRODUCT_INPUTS
    )
    path = Workspace.at(spark, output_dir).path("models", "product_scaler.json")
    if not use_saved:
        features_df = storage.materialize(features_df)
        Scaler.fit(features_df, PRODUCT_INPUTS).save(spark, path)
    return Scaler.load(spark, path).transform(features_df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 25% of the product model's rows, stratified by category."""
    examples_df = select_features(spark, data_dir)
    return assign_train_test_split(examples_df, PRODUCT_MODEL, with_inputs=False).drop(
        "ticket"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the product model's rows to five shuffled folds, stratified by category."""
    examples_df = select_features(spark, data_dir).select(
        *PRODUCT_MODEL.keys, PRODUCT_MODEL.label
    )
    return sampling.stratified_folds(examples_df, PRODUCT_MODEL.label, NUM_FOLDS)


def grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the product model's rows to five folds, keeping each transaction in a single fold."""
    examples_df = select_features(spark, data_dir).select(
        *PRODUCT_MODEL.keys, PRODUCT_MODEL.label
    )
    return sampling.grouped_folds(
        storage.materialize(examples_df),
        "transaction_id",
        PRODUCT_MODEL.label,
        NUM_FOLDS,
    )


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 30% of the face images, keeping each image's four variants in the same split."""
    images_df = scan_valid_pictures(
        read_media(spark, data_dir, FACE_IMAGES), FACE_IMAGES
    )
    variants_df = storage.materialize(images_df.select("image_id", "member")).select(
        "image_id",
        F.explode(F.lit(list(images.AUGMENTATIONS))).alias("augmentation"),
        "member",
    )
    return sampling.grouped_split(
        variants_df, "image_id", "member", FACE_MODEL.test_share
    )


def latest_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest complete feature row, used as input for recommendations."""
    return features.get_latest_examples_from_raw(*read_raw_tables(spark, data_dir))
