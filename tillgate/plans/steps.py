"""Individual pipeline steps, exposed as standalone jobs so their output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.functions.columns import (
    is_valid_date,
    last_token,
    nan_to_null,
    title_case,
    strip_parenthetical,
)
from tillgate.models import training
from tillgate.models.logistic import LogisticRegression
from tillgate.operators import (
    audio,
    cleaning,
    encoding,
    features,
    merging,
    profiling,
    validation,
)
from tillgate.operators.enrolment import with_member_name
from tillgate.plans import attempts, model_quality, recordings, scoring
from tillgate.plans.customers import feature_rows, merged_rows, read_raw_tables
from tillgate.plans.model_quality import MODEL_KEYS
from tillgate.plans.pictures import picture_variants
from tillgate.sources.tables import read_table
from tillgate.workspace import Workspace

__all__ = [
    "accuracy",
    "attach_names",
    "clean_labels",
    "csv_scan",
    "csv_sink",
    "dedup_rows",
    "image_grayscale",
    "image_mirror",
    "image_rotate",
    "impute_median",
    "interactions",
    "label_decode",
    "label_encode",
    "log_loss",
    "logistic_regression",
    "normalize_keys",
    "parse_dates",
    "recency_days",
    "rms_energy",
    "spectral_centroid",
    "spectral_rolloff",
    "validate_not_null",
    "value_shares",
    "verify_face",
    "verify_voice",
    "weighted_f1",
    "widen_vector",
    "zero_crossing_rate",
]

_PAIR_KEYS = ("transaction_id", "customer_id")
_EXPORT_NAME = "clean_transactions"


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated social profiles, before ID validation."""
    return cleaning.distinct_profiles(read_table(spark, data_dir, "social_profiles"))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw profile ID to its numeric customer ID, if it has one."""
    raw_ids = (
        read_table(spark, data_dir, "social_profiles")
        .select("customer_id_new")
        .distinct()
    )
    return cleaning.with_customer_id(raw_ids)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing transaction ratings with the median and flag the imputed rows."""
    transactions = read_table(spark, data_dir, "customer_transactions")
    ratings = nan_to_null(transactions).select(
        "transaction_id",
        "customer_rating",
        F.col("customer_rating").isNull().alias("was_missing"),
    )
    return cleaning.fill_ratings(ratings, cleaning.median_rating(transactions))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct purchase date string with its row count and parsed date."""
    raw_date = F.col("purchase_date")
    return (
        read_table(spark, data_dir, "customer_transactions")
        .groupBy(raw_date)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "parsed_date", F.when(is_valid_date(raw_date), raw_date.try_cast("date"))
        )
    )


def validate_not_null(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count joined rows with a null customer or category, before they are filtered out.

    With ``strict``, any violation fails the job with the name of the failed rule.
    """
    pairs = merging.clean_and_join(*read_raw_tables(spark, data_dir))
    results = storage.snapshot(
        validation.check_not_null(pairs, merging.REQUIRED_AFTER_MERGE)
    )
    if strict:
        validation.enforce(results)
    return results


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's percentage of the merged rows."""
    counts = profiling.value_counts(
        merged_rows(spark, data_dir), ["social_media_platform"]
    )
    return counts.select(F.col("value").alias("social_media_platform"), "percent")


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each merged purchase and the latest one."""
    merged = merged_rows(spark, data_dir).select(*_PAIR_KEYS, "purchase_date")
    return features.with_recency(merged, features.get_latest_purchase_date(merged))


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement * interest and imputed rating * amount for each merged row."""
    transactions, profiles = read_raw_tables(spark, data_dir)
    merged = merging.clean_and_merge(transactions, profiles)
    imputed = cleaning.fill_ratings(merged, cleaning.median_rating(transactions))
    return features.with_interactions(imputed).select(
        *_PAIR_KEYS, "engagement_x_interest", "rating_x_amount"
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each merged row's platform, sentiment and category, keeping the originals."""
    labels = merged_rows(spark, data_dir).select(*_PAIR_KEYS, *features.CODE_COLUMNS)
    dictionary = encoding.fit_dictionary(labels, list(features.CODE_COLUMNS))
    return encoding.encode(labels, dictionary, features.CODE_COLUMNS)


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each capture session's member ID through label encoding and decoding."""
    sessions = read_table(spark, data_dir, "capture_sessions")
    dictionary = encoding.fit_dictionary(sessions, ["member_id"])
    encoded = encoding.encode(sessions, dictionary, {"member_id": "member_code"})
    codes = encoded.select("session_id", "member_code")
    return encoding.decode(codes, dictionary, "member_id", "member_code", "member")


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture session with its member's display name."""
    sessions = read_table(spark, data_dir, "capture_sessions").select(
        "session_id", "member_id"
    )
    return with_member_name(
        sessions, read_table(spark, data_dir, "members"), "member_id"
    )


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption each recording by its path: ``member_3/yes_approve (1).wav`` is 3's Yes Approve."""
    folder = F.get(F.split("file_path", "/"), 1)
    stem = F.regexp_replace(F.substring_index("file_path", "/", -1), r"\.[^.]*\z", "")
    return read_table(spark, data_dir, "voice_clips").select(
        "clip_id",
        last_token(folder).alias("member_number"),
        title_case(strip_parenthetical(stem)).alias("caption"),
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned transactions as CSV and read them back with an explicit schema."""
    workspace = Workspace.at(spark, output_dir)
    purchases = cleaning.clean_transactions(
        read_table(spark, data_dir, "customer_transactions")
    )
    workspace.write_features(_EXPORT_NAME, purchases)
    return workspace.read_features(_EXPORT_NAME, purchases.schema)


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the ``csv_sink`` export with schema inference, creating it first if it is missing."""
    workspace = Workspace.at(spark, output_dir)
    if not workspace.has_features(_EXPORT_NAME):
        csv_sink(spark, data_dir, workspace.root)
    return workspace.read_features(_EXPORT_NAME, schema=None)


def widen_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each login's face vector into the model's 54 named input columns."""
    return scoring.probe_faces(spark, data_dir)


def _build_image_variant(
    spark: SparkSession, data_dir: str, augmentation: str
) -> DataFrame:
    variants = picture_variants(spark, data_dir, [augmentation]).filter(
        F.isnotnull("pixel_sha256")
    )
    return variants.select("image_id", "height", "width", "pixel_sha256")


def image_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's pixel hash after rotating it 15 degrees anticlockwise."""
    return _build_image_variant(spark, data_dir, "rotated")


def image_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's pixel hash after flipping it horizontally."""
    return _build_image_variant(spark, data_dir, "flipped")


def image_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's pixel hash after converting it to grayscale."""
    return _build_image_variant(spark, data_dir, "grayscale")


def spectral_rolloff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's 85% spectral roll-off frequency."""
    return recordings.spectral_shape(spark, data_dir).select("clip_id", *audio.ROLLOFF)


def spectral_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's mean spectral centroid."""
    return recordings.spectral_shape(spark, data_dir).select(
        "clip_id", "spectral_centroid_mean"
    )


def rms_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's RMS energy and its variation across frames."""
    return recordings.frame_energy(spark, data_dir).select("clip_id", *audio.LOUDNESS)


def zero_crossing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's mean zero-crossing rate."""
    return recordings.frame_energy(spark, data_dir).select("clip_id", "zcr_mean")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression product model on the training split and score all rows."""
    examples = features.select_product_examples(feature_rows(spark, data_dir))
    spec = training.PRODUCT_MODEL.only(LogisticRegression.name)
    return training.train(examples, spec).predictions()


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's held-out accuracy."""
    return model_quality.metrics_summary(spark, data_dir).select(
        *MODEL_KEYS, "accuracy"
    )


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's held-out F1 score, weighted by class support."""
    return model_quality.metrics_summary(spark, data_dir).select(
        *MODEL_KEYS, "f1_weighted"
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's held-out log loss."""
    return model_quality.metrics_summary(spark, data_dir).select(
        *MODEL_KEYS, "log_loss"
    )


def verify_face(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each attempt's claimed identity using only the face modality."""
    return attempts.verify_claims(spark, data_dir, ["face"]).drop("modality")


def verify_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each attempt's claimed identity using only the voice modality."""
    return attempts.verify_claims(spark, data_dir, ["voice"]).drop("modality")
