"""Decode PNG, BMP and JPEG bytes to RGB in the executor JVM with bounded memory.

Spark's built-in image source uses Java's ImageIO, but it only reads files, not binary columns, and
loads each image fully into memory. The ``Picture*.java`` classes expose the same decoder as UDFs.
They first validate that a file has enough data for its declared dimensions, then decode one band
(a horizontal strip of rows) at a time, streaming each row into resizing or histogram counting.

A decoded image has ``height``, ``width`` and ``pixels``: RGB bytes in row-major order from the top
left. Indexed and greyscale images are converted to RGB, and alpha is dropped. Files are unreadable
if they have 2^31 pixels or more (an ImageIO limit) or are more than 2^24 pixels wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillgate import schemas
from tillgate.schemas import BINARY, INT, LONG, STRING
from tillgate.sources.java_functions import call_java
from tillgate.sources.media_files import MediaLayout, content_if_valid_path, file_status

FACE_SIZE = 128
# Maximum pixels decoded at once. Each additional band rereads the file from the beginning.
BAND_PIXELS = 2**24

PICTURE = schemas.table(height=INT, width=INT, pixels=BINARY)

_SIZE_SCHEMA = schemas.table(height=INT, width=INT)
_SCALED_SCHEMA = StructType(
    [*schemas.table(source_height=INT, source_width=INT), *PICTURE]
)
_SUMMARY_SCHEMA = StructType(
    [*PICTURE, *schemas.table(pixel_sha256=STRING, level_counts=ArrayType(LONG))]
)
_SHARED_CLASSES = ("PictureCheck", "PictureRows", "PictureFunction")
_ALL_ROWS = 2**31 - 1


def _call_picture_udf(
    df: DataFrame,
    class_name: str,
    return_type: StructType,
    content: Column,
    *args: Column | int,
) -> Column:
    udf_args = F.struct(content, *map(F.lit, (BAND_PIXELS, *args)))
    return call_java(
        df.sparkSession, class_name, udf_args, return_type, uses=_SHARED_CLASSES
    )


def _expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct using a generator, so downstream filters do not re-evaluate the UDF."""
    return df.select("*", F.inline_outer(F.array(struct_col)))


def _rows_per_band() -> Column:
    return F.greatest(F.floor(BAND_PIXELS / F.col("width")).cast("int"), F.lit(1))


def resize_pictures(df: DataFrame, content: Column, size: int = FACE_SIZE) -> DataFrame:
    """Add the image resized to a square, along with its ``source_height`` and ``source_width``.

    Uses bicubic interpolation, horizontal then vertical, and does not preserve the aspect ratio.
    All added columns are null if ``content`` is not a valid image.
    """
    return _expand_struct(
        df, _call_picture_udf(df, "PictureScaler", _SCALED_SCHEMA, content, size)
    )


def decode_pictures(df: DataFrame, content: Column) -> DataFrame:
    """Add the full-resolution image; all added columns are null if ``content`` is invalid.

    Above about 715 million pixels, which exceeds Spark's row size limit, only ``pixels`` is null.
    """
    return _expand_struct(
        df, _call_picture_udf(df, "PictureDecoder", PICTURE, content, 0, _ALL_ROWS)
    )


def scan_pictures(df: DataFrame, layout: MediaLayout) -> DataFrame:
    """Add labels and ``status`` to every upload, plus a pixel summary for those that are ``ok``.

    The summary has the dimensions, ``pixel_sha256`` and ``level_counts``, a 256-bin histogram for
    each RGB channel. ``pixels`` is also populated for images that fit in a single band.
    """
    summary = _call_picture_udf(
        df, "PictureSummary", _SUMMARY_SCHEMA, content_if_valid_path()
    )
    summary_df = _expand_struct(layout.label(df), summary)
    return summary_df.withColumn("status", file_status(F.col("height")))


def split_into_bands(scan_df: DataFrame) -> DataFrame:
    """Explode ``scan_pictures`` output to one row per band, with ``pixels`` starting at ``top``.

    Only very large images have multiple bands. Every upload has one row where ``top`` is 0.
    """
    band_height = _rows_per_band()
    band_offsets = F.sequence(
        F.lit(0), F.coalesce(F.col("height") - 1, F.lit(0)), band_height
    )
    bands_df = scan_df.withColumn("top", F.explode(band_offsets))
    content = F.when(F.col("status") == "ok", F.col("file_bytes"))
    band = _call_picture_udf(
        scan_df, "PictureDecoder", PICTURE, content, F.col("top"), band_height
    )
    return bands_df.withColumn("pixels", F.coalesce("pixels", band["pixels"])).drop(
        "file_bytes"
    )


def scan_valid_pictures(df: DataFrame, layout: MediaLayout) -> DataFrame:
    """Return the ID, labels and ``level_counts`` of the uploads whose status is ``ok``."""
    valid_df = scan_pictures(df, layout).filter(F.col("status") == "ok")
    return valid_df.select(
        layout.id_column, "member", layout.kind_column, "level_counts"
    )


def decode_valid_uploads(
    df: DataFrame, layout: MediaLayout, size: int | None = None
) -> DataFrame:
    """Return the ID, labels and decoded image of valid uploads, resized if ``size`` is given."""
    metadata_cols = (layout.id_column, "member", layout.kind_column)
    content = F.col("file_bytes")
    raw_df = layout.expected(df).select(*metadata_cols, content)
    images_df = (
        resize_pictures(raw_df, content, size)
        if size
        else decode_pictures(raw_df, content)
    )
    return images_df.drop("file_bytes").filter(F.col("height").isNotNull())


def split_uploads_by_size(
    df: DataFrame, layout: MediaLayout
) -> tuple[DataFrame, DataFrame]:
    """Split valid uploads into fully decoded small images and per-band rows for large images.

    Images that fit in one band use ``decode_valid_uploads`` and the rest use ``split_into_bands``.
    The split needs only the header, so neither DataFrame decodes the other's images.
    """
    sizes_df = _expand_struct(
        df, _call_picture_udf(df, "PictureSize", _SIZE_SCHEMA, F.col("file_bytes"))
    )
    is_small = F.col("height") <= _rows_per_band()
    small_df, large_df = (
        sizes_df.filter(cond).select(df.columns) for cond in (is_small, ~is_small)
    )
    images_df = decode_valid_uploads(small_df, layout)
    bands_df = split_into_bands(
        scan_pictures(large_df, layout).filter(F.col("status") == "ok")
    )
    return images_df, bands_df.select(*images_df.columns, "top")
