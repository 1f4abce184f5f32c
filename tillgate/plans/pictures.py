"""Decode, resize, augment and compute statistics for member images.

Jobs that produce images write them to a table and return it without the pixel data. A very large
image is split across multiple rows, each holding a band that starts at vertical offset ``top``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.operators import images, strips
from tillgate.sources.media_files import (
    FACE_IMAGES,
    PHONE_PHOTOS,
    MediaLayout,
    read_media,
)
from tillgate.sources.pictures import (
    FACE_SIZE,
    PICTURE,
    decode_valid_uploads,
    split_into_bands,
    scan_pictures,
    scan_valid_pictures,
    split_uploads_by_size,
)
from tillgate.workspace import Workspace

__all__ = [
    "color_histogram",
    "image_augment",
    "image_resize",
    "image_scan",
    "jpeg_scan",
    "pixel_stats",
]

_SCAN_COLUMNS = ("member", "expression", "status", "height", "width")


def load_enrolment_images(
    spark: SparkSession, data_dir: str, size: int | None = None
) -> DataFrame:
    """Decode the valid enrolment images, resizing them if ``size`` is given."""
    return decode_valid_uploads(
        read_media(spark, data_dir, FACE_IMAGES), FACE_IMAGES, size
    )


def load_image_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid enrolment images with ``level_counts`` instead of pixel data."""
    return scan_valid_pictures(read_media(spark, data_dir, FACE_IMAGES), FACE_IMAGES)


def picture_variants(
    spark: SparkSession,
    data_dir: str,
    augmentations: Sequence[str] = images.AUGMENTATIONS,
) -> DataFrame:
    """Augment the valid enrolment images, setting ``pixel_sha256`` on one row per variant.

    Only images split into multiple bands require a shuffle; their variants span multiple rows.
    """
    whole_images_df, bands_df = split_uploads_by_size(
        read_media(spark, data_dir, FACE_IMAGES), FACE_IMAGES
    )
    whole_variants_df = images.augment(whole_images_df, augmentations).withColumn(
        "top", F.lit(0)
    )
    banded_variants_df = strips.augment(bands_df, FACE_IMAGES.id_column, augmentations)
    return whole_variants_df.select("*", images.pixel_digest()).unionByName(
        banded_variants_df
    )


def _scan(
    workspace: Workspace, table_name: str, files_df: DataFrame, layout: MediaLayout
) -> DataFrame:
    """Decode the images, write all their bands to a table and return one row per upload."""
    stored_df = workspace.write_table(
        table_name, split_into_bands(scan_pictures(files_df, layout))
    )
    return stored_df.filter(F.col("top") == 0)


def image_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Decode the enrolment images, or those in directory ``tree``, and flag invalid files."""
    files_df = read_media(spark, data_dir, FACE_IMAGES, tree)
    scanned_df = _scan(
        Workspace.at(spark, output_dir), "decoded_pictures", files_df, FACE_IMAGES
    )
    return scanned_df.select("image_id", *_SCAN_COLUMNS, "pixel_sha256")


def jpeg_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Decode the phone photos, or those in directory ``tree``, and flag invalid files."""
    files_df = read_media(spark, data_dir, PHONE_PHOTOS, tree)
    scanned_df = _scan(
        Workspace.at(spark, output_dir), "decoded_photos", files_df, PHONE_PHOTOS
    )
    return scanned_df.select("photo_id", *_SCAN_COLUMNS, *images.channel_means())


def image_resize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resize each image to the 128 x 128 pixels required for face feature extraction."""
    resized_df = images.with_colour_and_sharpness(
        load_enrolment_images(spark, data_dir, FACE_SIZE)
    )
    stored_df = Workspace.at(spark, output_dir).write_table(
        "scaled_pictures", resized_df
    )
    return stored_df.drop("member", "expression", *PICTURE.names)


def image_augment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add rotated, flipped and greyscale variants of each image at its original resolution."""
    variants_df = picture_variants(spark, data_dir)
    stored_df = Workspace.at(spark, output_dir).write_table(
        "picture_variants", variants_df
    )
    return stored_df.filter(F.isnotnull("pixel_sha256")).select(
        "image_id",
        "augmentation",
        "member",
        "expression",
        "height",
        "width",
        "pixel_sha256",
    )


def color_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's colour histogram with 16 bins per channel."""
    return images.color_histogram(
        load_image_histograms(spark, data_dir).drop("member", "expression")
    )


def pixel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's brightness and contrast per channel."""
    return images.pixel_stats(
        load_image_histograms(spark, data_dir).drop("member", "expression")
    )
