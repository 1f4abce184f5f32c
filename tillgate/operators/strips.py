"""Augmentation of images too large to fit in memory, as a table of horizontal strips.

Mirroring and greyscale conversion preserve row positions, but rotation spreads a band over many
strips. Each band is therefore split into patches by target strip, and one shuffle sorts each
variant's patches from top to bottom. They are then merged and hashed as a stream, strip by strip.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgate import schemas
from tillgate.functions import pixels
from tillgate.operators.images import AUGMENTATIONS, AUGMENTATION_FUNCTIONS
from tillgate.schemas import BINARY, INT, STRING
from tillgate.tasks import flat_map_rows

_PATCH_SCHEMA = schemas.table(
    augmentation=STRING, top=INT, _left=INT, _columns=INT, pixels=BINARY
)


def augment(
    bands: DataFrame, id_column: str, augmentations: Sequence[str] = AUGMENTATIONS
) -> DataFrame:
    """Convert image bands into strips per ``augmentation``, with ``pixels`` starting at ``top``.

    Concatenated from top to bottom, the strips exactly match the variant from ``images.augment``.
    Each variant's last strip holds the full image's ``pixel_sha256``. Other columns pass through.
    """

    def split_band(
        height: int, width: int, top: int, pixel_bytes: bytes
    ) -> Iterator[tuple]:
        planes = pixels.to_planes(-1, width, pixel_bytes)
        for name in augmentations:
            for patch_top, left, patch in _generate_patches(name, planes, top, height):
                yield name, patch_top, left, patch.shape[2], pixels.to_bytes(patch)

    patches = flat_map_rows(
        bands, ["height", "width", "top", "pixels"], split_band, _PATCH_SCHEMA
    )
    variant_keys = (id_column, "augmentation")
    base_schema = patches.drop("_left", "_columns").schema
    schema = StructType([*base_schema, *schemas.table(pixel_sha256=STRING)])
    arrow_schema = to_arrow_schema(schema)

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for _, variant_patches in groupby(rows, itemgetter(*variant_keys)):
            for strip in _assemble_strips(variant_patches):
                yield pa.RecordBatch.from_pylist([strip], arrow_schema)

    sorted_patches = patches.repartition(*variant_keys).sortWithinPartitions(
        *variant_keys, "top"
    )
    return sorted_patches.mapInArrow(assemble_partition, schema)


def _generate_patches(
    augmentation: str, band: np.ndarray, top: int, height: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(top, left, planes)`` for each patch that a band contributes to a variant."""
    if augmentation == "rotated":
        yield from pixels.iter_rotated_patches(band, top, height)
        return
    for rows in pixels.iter_strips(*band.shape[1:]):
        yield top + rows.start, 0, AUGMENTATION_FUNCTIONS[augmentation](
            band[:, rows.start : rows.stop]
        )


def _assemble_strips(patches: Iterable[dict]) -> Iterator[dict]:
    """Merge one variant's patches into strips. The patches must be sorted by ``top``."""
    digest = hashlib.sha256()
    for top, strip_patches in groupby(patches, itemgetter("top")):
        rows = list(strip_patches)
        offset_patches = [
            (row["_left"], pixels.to_planes(-1, row["_columns"], row["pixels"]))
            for row in rows
        ]
        strip = pixels.merge_patches(offset_patches, rows[0]["width"])
        pixel_bytes = pixels.to_bytes(strip)
        digest.update(pixel_bytes)
        image_hash = (
            digest.hexdigest() if top + strip.shape[1] == rows[0]["height"] else None
        )
        yield rows[0] | {"pixels": pixel_bytes, "pixel_sha256": image_hash}
