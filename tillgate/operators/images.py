"""Transformations on decoded images, stored one per row as ``height``, ``width`` and ``pixels``.

Those that only need colour counts use a scan's ``level_counts`` instead, so they work at any image
size. None of them triggers a shuffle, and all pass other columns through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillgate import schemas
from tillgate.functions import pixels
from tillgate.functions.columns import expand_array_column
from tillgate.schemas import BINARY, DOUBLE, STRING
from tillgate.sources.pictures import PICTURE
from tillgate.tasks import flat_map_rows

CHANNELS = ("R", "G", "B")
MEAN_COLUMNS = ("red_mean", "green_mean", "blue_mean")
STAT_COLUMNS = tuple(f"stat_{i}" for i in range(2 * len(CHANNELS)))
FACE_INPUTS = (
    *(f"hist_{i}" for i in range(len(CHANNELS) * pixels.HISTOGRAM_BINS)),
    *STAT_COLUMNS,
)

AUGMENTATION_FUNCTIONS = {
    "original": np.asarray,
    "rotated": pixels.rotate,
    "flipped": pixels.mirror,
    "grayscale": pixels.grayscale,
}
AUGMENTATIONS = tuple(AUGMENTATION_FUNCTIONS)


def _map_images(
    images: DataFrame,
    func: Callable[[np.ndarray], Iterable[tuple]],
    output_types: dict[str, DataType],
    drop: Sequence[str] = ("pixels",),
) -> DataFrame:
    """Apply ``func`` to each image's colour planes. Rows without pixels get null outputs."""

    def process_image(
        height: int, width: int, pixel_bytes: bytes | None
    ) -> Iterable[tuple]:
        return func(pixels.to_planes(height, width, pixel_bytes)) if pixel_bytes else ()

    schema = schemas.table(**output_types)
    return flat_map_rows(
        images, PICTURE.names, process_image, schema, drop=drop, outer=True
    )


def pixel_digest() -> Column:
    """Return the SHA-256 hash of the decoded pixels, which is independent of the file format."""
    return F.sha2("pixels", 256).alias("pixel_sha256")


def with_colour_and_sharpness(images: DataFrame) -> DataFrame:
    """Add per-channel means and horizontal and vertical sharpness, keeping the pixels."""

    def compute_metrics(planes: np.ndarray) -> Iterator[tuple]:
        rms_x = pixels.compute_rms_gradient(planes, axis=2)
        rms_y = pixels.compute_rms_gradient(planes, axis=1)
        yield *planes.mean(axis=(1, 2)), rms_x, rms_y

    output_types = dict.fromkeys((*MEAN_COLUMNS, "across_rms", "down_rms"), DOUBLE)
    return _map_images(images, compute_metrics, output_types, drop=())


def augment(
    images: DataFrame, augmentations: Sequence[str] = AUGMENTATIONS
) -> DataFrame:
    """Return one row per image and ``augmentation``, each applied to the original image."""
    transforms = {name: AUGMENTATION_FUNCTIONS[name] for name in augmentations}
    return _map_images(
        images,
        lambda planes: (
            (name, pixels.to_bytes(func(planes))) for name, func in transforms.items()
        ),
        {"augmentation": STRING, "pixels": BINARY},
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _power_sum(channel: int, power: int) -> Column:
    """Compute the exact sum of ``level ** power`` over a channel's pixels from ``level_counts``."""
    counts = F.slice("level_counts", 256 * channel + 1, 256)
    return _array_sum(
        F.transform(counts, lambda count, level: count * (level**power).cast("long"))
    )


def channel_means() -> list[Column]:
    """Return the mean red, green and blue intensities, computed from ``level_counts``."""
    return [
        (_power_sum(i, 1) / _power_sum(i, 0)).alias(name)
        for i, name in enumerate(MEAN_COLUMNS)
    ]


def color_histogram(df: DataFrame) -> DataFrame:
    """Replace ``level_counts`` with a ``pixel_count`` and ``share`` per ``channel`` and ``bin``."""
    num_bins = pixels.HISTOGRAM_BINS
    flat_index = F.col("_place")
    flat_indices = F.sequence(F.lit(0), F.lit(len(CHANNELS) * num_bins - 1))
    pixel_count = _array_sum(
        F.slice("level_counts", flat_index * (256 // num_bins) + 1, 256 // num_bins)
    )
    return (
        df.withColumn("_pixels", _power_sum(0, 0))
        .withColumn("_place", F.explode(flat_indices))
        .withColumn(
            "channel", F.lit(list(CHANNELS))[(flat_index / num_bins).cast("int")]
        )
        .withColumns({"bin": flat_index % num_bins, "pixel_count": pixel_count})
        .withColumn("share", F.col("pixel_count") / F.col("_pixels"))
        .drop("level_counts", "_pixels", "_place")
    )


def pixel_stats(df: DataFrame) -> DataFrame:
    """Replace ``level_counts`` with each channel's mean and population standard deviation."""
    statistics = []
    for channel in range(len(CHANNELS)):
        mean, mean_square = (
            _power_sum(channel, power) / _power_sum(0, 0) for power in (1, 2)
        )
        statistics += [mean, F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0)))]
    return df.withColumns(dict(zip(STAT_COLUMNS, statistics, strict=True))).drop(
        "level_counts"
    )


def extract_face_vectors(
    resized: DataFrame, augmentations: Sequence[str] = ("original",)
) -> DataFrame:
    """Replace each image from ``resize_pictures`` with one ``face_vector`` per ``augmentation``.

    Augmentation and extraction of the 54 features run in one step, so augmented pixels never
    leave the task.
    """
    transforms = {name: AUGMENTATION_FUNCTIONS[name] for name in augmentations}
    images = resized.drop("source_height", "source_width")

    def compute_vectors(planes: np.ndarray) -> Iterator[tuple]:
        return (
            (name, pixels.face_vector(func(planes)))
            for name, func in transforms.items()
        )

    output_types = {"augmentation": STRING, "face_vector": ArrayType(DOUBLE)}
    return _map_images(images, compute_vectors, output_types, drop=PICTURE.names)


def extract_face_features(
    resized: DataFrame, augmentations: Sequence[str] = ("original",)
) -> DataFrame:
    """Return the output of ``extract_face_vectors`` with one column per feature."""
    return expand_array_column(
        extract_face_vectors(resized, augmentations), "face_vector", FACE_INPUTS
    )
