"""Transforms and features for a single image, stored as 8-bit planes of shape (3, height, width)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

ROTATION_DEGREES = 15
ROTATION_FILL = 128
HISTOGRAM_BINS = 16
# Large images are processed in strips of whole rows, each with about this many pixels.
STRIP_PIXELS = 2**19

# ITU-R BT.601 luma weights of red, green and blue, in units of 1/65536.
LUMA_WEIGHTS = (19595, 38470, 7471)

_INTENSITY_LEVELS = np.arange(256)
_COS = math.cos(math.radians(ROTATION_DEGREES))
_SIN = math.sin(math.radians(ROTATION_DEGREES))


def to_planes(height: int, width: int, pixels: bytes) -> np.ndarray:
    """Unpack RGB bytes into one plane per channel; a height of -1 is inferred from the length."""
    interleaved = np.frombuffer(pixels, np.uint8).reshape(height, width, 3)
    return np.ascontiguousarray(interleaved.transpose(2, 0, 1))


def to_bytes(planes: np.ndarray) -> bytes:
    """Pack planes into RGB bytes."""
    return np.stack(tuple(planes), axis=-1).tobytes()


def iter_strips(height: int, width: int) -> Iterator[range]:
    """Yield the row range of each strip."""
    step = max(1, STRIP_PIXELS // width)
    return (range(top, min(top + step, height)) for top in range(0, height, step))


@lru_cache(maxsize=2)
def _compute_source_indices(
    height: int, width: int, band: range, rows: range, columns: range
) -> np.ndarray:
    """Map rotated pixels to flat source indices in a band, or one past its end if out of bounds."""
    dx = np.arange(columns.start, columns.stop) + 0.5 - width / 2
    dy = np.arange(rows.start, rows.stop)[:, None] + 0.5 - height / 2
    src_col = np.floor(width / 2 + dx * _COS - dy * _SIN).astype(np.intp)
    src_row = np.floor(height / 2 + dx * _SIN + dy * _COS).astype(np.intp) - band.start
    in_bounds = (
        (src_col >= 0) & (src_col < width) & (src_row >= 0) & (src_row < len(band))
    )
    return np.where(in_bounds, src_row * width + src_col, len(band) * width)


def _append_fill_pixel(planes: np.ndarray) -> np.ndarray:
    return np.hstack([planes.reshape(3, -1), np.full((3, 1), ROTATION_FILL, np.uint8)])


def rotate(planes: np.ndarray) -> np.ndarray:
    """Rotate anticlockwise about the centre, keeping the size and filling the corners with grey."""
    (height, width), flat = planes.shape[1:], _append_fill_pixel(planes)
    rotated_strips = [
        flat.take(
            _compute_source_indices(height, width, range(height), rows, range(width)),
            axis=1,
        )
        for rows in iter_strips(height, width)
    ]
    return np.concatenate(rotated_strips, axis=1)


def iter_rotated_patches(
    planes: np.ndarray, top: int, height: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Rotate the horizontal image band starting at row ``top``, independently of other bands.

    Yields a ``(top, left, planes)`` patch for each output strip the band overlaps. Pixels whose
    source is outside the band are grey. Every strip overlaps at least one band, if only in the
    middle column.
    """
    width = planes.shape[2]
    flat = _append_fill_pixel(planes)
    band = range(top, top + planes.shape[1])

    def compute_intersection_x(src_row: int, dst_row: int) -> float:
        return width / 2 + (src_row - height / 2 - (dst_row - height / 2) * _COS) / _SIN

    for rows in iter_strips(height, width):
        left = compute_intersection_x(band.start, rows.stop)
        right = compute_intersection_x(band.stop, rows.start)
        if columns := range(max(0, math.floor(left)), min(width, math.ceil(right))):
            src_indices = _compute_source_indices(height, width, band, rows, columns)
            yield rows.start, columns.start, flat.take(src_indices, axis=1)


def merge_patches(patches: Sequence[tuple[int, np.ndarray]], width: int) -> np.ndarray:
    """Merge ``(left, patch)`` pairs into one strip, treating the fill value as transparent."""
    strip = np.full((*patches[0][1].shape[:2], width), ROTATION_FILL, np.uint8)
    for left, patch in patches:
        np.copyto(
            strip[:, :, left : left + patch.shape[2]],
            patch,
            where=patch != ROTATION_FILL,
        )
    return strip


def mirror(planes: np.ndarray) -> np.ndarray:
    """Flip the image horizontally."""
    return planes[:, :, ::-1]


def grayscale(planes: np.ndarray) -> np.ndarray:
    """Convert to grayscale by broadcasting the rounded luma to all three channels."""
    weighted = sum(
        plane * np.uint32(weight) for plane, weight in zip(planes, LUMA_WEIGHTS)
    )
    return np.broadcast_to(((weighted + 32768) >> 16).astype(np.uint8), planes.shape)


def level_counts(planes: np.ndarray) -> np.ndarray:
    """Count pixels per channel and intensity level, as input for histograms and moments."""
    # ``grayscale`` returns three views of the same plane, so count it only once.
    unique_planes = planes if planes.strides[0] else planes[:1]
    counts = [np.bincount(plane.ravel(), minlength=256) for plane in unique_planes]
    return np.array(counts * (len(planes) // len(unique_planes)))


def histogram(counts: np.ndarray) -> np.ndarray:
    """Sum ``level_counts`` into equal-width bins, returning an array of shape (3, bins)."""
    return counts.reshape(3, HISTOGRAM_BINS, -1).sum(axis=2)


def moments(counts: np.ndarray) -> np.ndarray:
    """Return each channel's mean and population std from ``level_counts``, in RGB order."""
    pixel_count = counts[0].sum()
    means = counts @ _INTENSITY_LEVELS / pixel_count
    variances = (counts * (_INTENSITY_LEVELS - means[:, None]) ** 2).sum(
        axis=1
    ) / pixel_count
    return np.column_stack([means, np.sqrt(variances)]).ravel()


def face_vector(planes: np.ndarray) -> np.ndarray:
    """Return the face feature vector: 48 normalised histogram bins and 6 moments."""
    counts = level_counts(planes)
    return np.concatenate(
        [histogram(counts).ravel() / counts[0].sum(), moments(counts)]
    )


def compute_rms_gradient(planes: np.ndarray, axis: int) -> float:
    """Return the root mean square difference between neighbouring pixels along an axis."""
    diffs = np.diff(planes.astype(np.int32), axis=axis)
    return math.sqrt(np.mean(diffs * diffs)) if diffs.size else 0.0
