"""Member name lookup, feature extraction per upload, and detection of missing uploads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillgate import schemas, storage
from tillgate.operators import audio, images
from tillgate.schemas import DOUBLE, LONG, STRING
from tillgate.sources.media_files import (
    FACE_IMAGES,
    PHONE_PHOTOS,
    VOICE_CLIPS,
    MediaLayout,
)
from tillgate.sources.pictures import resize_pictures


def with_member_name(
    df: DataFrame,
    members: DataFrame,
    id_column: str = "member",
    name_column: str = "member_name",
) -> DataFrame:
    """Add the display name for the member in ``id_column``, falling back to the id."""
    name_lookup = members.select(
        F.col("member_id").alias(id_column), F.col("member_name").alias(name_column)
    )
    return df.join(storage.prepare_lookup_table(name_lookup), id_column, "left").select(
        *df.columns, F.coalesce(name_column, id_column).alias(name_column)
    )


def find_missing_files(
    sessions: DataFrame, members: DataFrame, files: DataFrame, layout: MediaLayout
) -> DataFrame:
    """List the files required by ``layout`` that are missing from each session.

    For a member with no sessions, all files are reported missing with a null ``session_id``. Only
    paths are read, so a corrupt file counts as present.
    """
    member_sessions = sessions.select("session_id", F.col("member_id").alias("member"))
    members_without_sessions = members.select(F.col("member_id").alias("member")).join(
        member_sessions.select("member").distinct(), "member", "left_anti"
    )
    expected_files = (
        member_sessions.unionByName(members_without_sessions, allowMissingColumns=True)
        .withColumn("kind", F.explode(F.lit(list(layout.kinds))))
        .withColumn("stem", F.concat_ws("/", F.lit(layout.folder), "member", "kind"))
    )
    stem = F.regexp_extract(
        "file_path", rf"(?s)\A(.*)\.(?:{'|'.join(layout.extensions)})\z", 1
    )
    uploaded_files = files.select("session_id", stem.alias("stem")).distinct()
    missing_files = expected_files.join(
        uploaded_files, uploaded_files.columns, "left_anti"
    )
    return with_member_name(missing_files, members).select(
        "session_id",
        "member",
        "member_name",
        F.lit(layout.modality).alias("modality"),
        "kind",
    )


def _extract_image_features(files: DataFrame) -> DataFrame:
    resized_images = resize_pictures(files, F.col("file_bytes")).drop("file_bytes")
    features = images.extract_face_features(resized_images, images.AUGMENTATIONS)
    return features.withColumn("reason", F.lit("unreadable"))


def _extract_audio_features(files: DataFrame, described: bool = False) -> DataFrame:
    features = audio.extract_voice_features(files, augmented=True, described=described)
    return features.fillna({"reason": "unreadable"})


@dataclass(frozen=True)
class MediaFeatureSpec:
    """Defines a feature table with one row per valid upload and augmentation.

    ``details`` holds any additional file metadata fields.
    """

    name: str
    layout: MediaLayout
    inputs: tuple[str, ...]
    extractor: Callable[[DataFrame], DataFrame]
    details: dict[str, DataType] = field(default_factory=dict, compare=False)

    @property
    def schema(self) -> StructType:
        """The schema of the feature table."""
        label_columns = (
            "member",
            "member_name",
            self.layout.kind_column,
            "augmentation",
        )
        return schemas.table(
            **{self.layout.id_column: LONG},
            **dict.fromkeys(label_columns, STRING),
            **self.details,
            **dict.fromkeys(self.inputs, DOUBLE),
        )

    def measure(self, files: DataFrame) -> DataFrame:
        """Decode, augment and extract features once per upload, for ``rows`` and ``unreadable``."""
        return self.extractor(self.layout.expected(files))

    def rows(
        self, features: DataFrame, members: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Return the valid feature rows, with ``extra_columns`` before the schema's columns."""
        valid_features = features.filter(F.col("augmentation").isNotNull())
        return with_member_name(valid_features, members).select(
            *extra_columns, *self.schema.names
        )

    def unreadable(self, features: DataFrame) -> DataFrame:
        """Return the uploads that failed feature extraction, with a ``reason``."""
        rejected_uploads = features.filter(F.col("augmentation").isNull())
        return rejected_uploads.drop("augmentation", *self.details, *self.inputs)


IMAGE_FEATURES = MediaFeatureSpec(
    "image_features", FACE_IMAGES, images.FACE_INPUTS, _extract_image_features
)
PHOTO_FEATURES = MediaFeatureSpec(
    "jpeg_image_features", PHONE_PHOTOS, images.FACE_INPUTS, _extract_image_features
)
AUDIO_FEATURES = MediaFeatureSpec(
    "audio_features", VOICE_CLIPS, audio.VOICE_INPUTS, _extract_audio_features
)
FLOAT_WAV_FEATURES = MediaFeatureSpec(
    "float_wav_features",
    VOICE_CLIPS,
    audio.VOICE_INPUTS,
    partial(_extract_audio_features, described=True),
    audio.FILE_METADATA_FIELDS,
)
