"""Face and voice feature tables, and reports on members' enrolment media.

The four feature jobs publish their table as CSV, quarantine unreadable files and report row counts
per member, kind and augmentation. If ``media_dir`` is given, they read files from that directory.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate import schemas, storage
from tillgate.functions.columns import title_case
from tillgate.operators import audio, enrolment, images, ranking
from tillgate.operators.enrolment import (
    AUDIO_FEATURES,
    FLOAT_WAV_FEATURES,
    IMAGE_FEATURES,
    PHOTO_FEATURES,
    MediaFeatureSpec,
    with_member_name,
)
from tillgate.plans.pictures import load_image_histograms
from tillgate.plans.recordings import read_enrolment_clips
from tillgate.session import run_concurrently
from tillgate.sources.media_files import (
    FACE_IMAGES,
    VOICE_CLIPS,
    MediaLayout,
    read_media,
)
from tillgate.sources.pictures import resize_pictures
from tillgate.sources.tables import has_table, literal_table, read_table, spread
from tillgate.workspace import Workspace

__all__ = [
    "audio_features",
    "first_per_member",
    "float_wav_features",
    "image_features",
    "jpeg_image_features",
    "missing_media",
    "probe_features",
    "variant_counts",
]


def _missing(spark: SparkSession, data_dir: str, layout: MediaLayout) -> DataFrame:
    names = ("capture_sessions", "members", layout.table)
    sessions, members, files = (read_table(spark, data_dir, name) for name in names)
    return enrolment.find_missing_files(sessions, members, files, layout)


def publish_features(
    workspace: Workspace,
    data_dir: str,
    spec: MediaFeatureSpec,
    media_dir: str | None = None,
) -> DataFrame:
    """Build and publish a feature table from the uploads in ``data_dir``, or from ``media_dir``."""
    files = read_media(workspace.spark, data_dir, spec.layout, media_dir)
    return publish_uploads(workspace, data_dir, spec, files)


def publish_uploads(
    workspace: Workspace, data_dir: str, spec: MediaFeatureSpec, files: DataFrame
) -> DataFrame:
    """Build and publish a feature table with its quarantine table and reports, and return it.

    Without a members table, names fall back to ids. The missing files report is skipped unless
    both members and capture sessions are available.
    """
    spark, layout = workspace.spark, spec.layout
    has_members = has_table(spark, data_dir, "members")
    create_empty_members = partial(
        literal_table, spark, [], schemas.INPUT_TABLES["members"]
    )
    members = (
        read_table(spark, data_dir, "members")
        if has_members
        else create_empty_members()
    )
    with storage.scratch_tables() as materialize:
        extracted = materialize(spec.measure(files))
        features_df = spec.rows(extracted, members)
        counts = features_df.groupBy(
            "member", "member_name", layout.kind_column, "augmentation"
        ).agg(F.count("*").alias("row_count"))
        write_tasks = [
            partial(workspace.publish_features, spec.name, features_df),
            partial(workspace.quarantine, layout.table, spec.unreadable(extracted)),
            partial(workspace.report, f"{spec.name}_counts", counts),
        ]
        has_sessions = has_members and has_table(spark, data_dir, "capture_sessions")
        if has_sessions and "session_id" in files.columns:
            name = f"missing_{layout.table}"
            write_tasks.append(
                lambda: workspace.report(name, _missing(spark, data_dir, layout))
            )
        return run_concurrently(spark, write_tasks)[0]


def image_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    media_dir: str | None = None,
) -> DataFrame:
    """Extract 54 features per variant from enrolment images, and report missing images."""
    return publish_features(
        Workspace.at(spark, output_dir), data_dir, IMAGE_FEATURES, media_dir
    )


def jpeg_image_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    media_dir: str | None = None,
) -> DataFrame:
    """Extract 54 features per variant from members' phone photos."""
    return publish_features(
        Workspace.at(spark, output_dir), data_dir, PHOTO_FEATURES, media_dir
    )


def audio_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    media_dir: str | None = None,
) -> DataFrame:
    """Extract 32 features per variant from enrolment recordings, and report missing recordings."""
    return publish_features(
        Workspace.at(spark, output_dir), data_dir, AUDIO_FEATURES, media_dir
    )


def float_wav_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    media_dir: str | None = None,
) -> DataFrame:
    """Extract 32 features per variant from audio editor exports, with each file's format.

    Floating-point and integer files may be mixed. Float samples are used as stored, without
    rescaling or clipping, so a ``peak`` above 1 indicates an export that is too loud.
    """
    return publish_features(
        Workspace.at(spark, output_dir), data_dir, FLOAT_WAV_FEATURES, media_dir
    )


def probe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the face and voice features of each login's readable captures, without augmentation."""
    probes = spread(read_table(spark, data_dir, "login_probes"))
    faces = resize_pictures(
        probes.select("probe_id", "face_bytes"), F.col("face_bytes")
    )
    voices = probes.select("probe_id", F.col("voice_bytes").alias("file_bytes"))

    def explode_features(
        vectors: DataFrame, modality: str, names: tuple[str, ...]
    ) -> DataFrame:
        feature_map = F.map_from_arrays(F.lit(list(names)), f"{modality}_vector")
        return vectors.select(
            "probe_id",
            F.lit(modality).alias("modality"),
            F.explode(feature_map).alias("feature", "value"),
        )

    face_features = explode_features(
        images.extract_face_vectors(faces.drop("face_bytes")),
        "face",
        images.FACE_INPUTS,
    )
    return face_features.unionByName(
        explode_features(
            audio.extract_voice_vectors(voices), "voice", audio.VOICE_INPUTS
        )
    )


def missing_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing images and recordings per capture session, or per member with no session."""
    missing_images, missing_clips = run_concurrently(
        spark,
        [
            partial(_missing, spark, data_dir, layout)
            for layout in (FACE_IMAGES, VOICE_CLIPS)
        ],
    )
    return missing_images.unionByName(missing_clips)


def variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature rows per member, expression or phrase, and augmentation.

    Every readable file yields each variant once, so the files are only decoded, not augmented.
    """

    def count_variants(
        readable_files: DataFrame, layout: MediaLayout, augmentations: tuple[str, ...]
    ) -> DataFrame:
        return (
            readable_files.groupBy("member", F.col(layout.kind_column).alias("kind"))
            .agg(F.count("*").alias("row_count"))
            .withColumn("modality", F.lit(layout.modality))
            .withColumn("augmentation", F.explode(F.lit(list(augmentations))))
        )

    clips = audio.filter_readable_clips(
        read_enrolment_clips(spark, data_dir, "member", "phrase")
    )
    image_counts = count_variants(
        load_image_histograms(spark, data_dir), FACE_IMAGES, images.AUGMENTATIONS
    )
    counts = image_counts.unionByName(
        count_variants(clips, VOICE_CLIPS, audio.AUGMENTATIONS)
    )
    return with_member_name(counts, read_table(spark, data_dir, "members")).select(
        "modality",
        "member",
        "member_name",
        "kind",
        "augmentation",
        title_case(F.col("kind")).alias("kind_title"),
        title_case(F.col("augmentation")).alias("augmentation_title"),
        "row_count",
    )


def first_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's earliest readable recording, with its RMS energy and zero-crossing rate.

    Only each member's earliest clip is decoded at first. If it is unreadable, later clips are tried
    in batches that double in size, until every member has a readable clip or no clips left.
    """
    order_by = ["uploaded_at", "clip_id"]
    clips = VOICE_CLIPS.expected(read_table(spark, data_dir, VOICE_CLIPS.table)).select(
        "clip_id", "member", "phrase", "uploaded_at", "file_bytes"
    )
    pending = ranking.with_row_number(
        clips.select("member", *order_by), ["member"], order_by, "place", 1
    )
    results, start_rank = [], 1
    while not results or not pending.isEmpty():
        in_batch = F.col("place") < 2 * start_rank
        candidates = storage.prepare_lookup_table(
            pending.filter(in_batch).select("clip_id")
        )
        results.append(
            storage.snapshot(audio.frame_energy(clips.join(candidates, "clip_id")))
        )
        resolved_members = storage.prepare_lookup_table(results[-1]).select("member")
        pending = pending.filter(~in_batch).join(
            resolved_members, "member", "left_anti"
        )
        start_rank = 2 * start_rank
    earliest_clips = ranking.least_per_key(
        reduce(DataFrame.unionByName, results), ["member"], order_by
    )
    return with_member_name(
        earliest_clips, read_table(spark, data_dir, "members")
    ).select(
        "member",
        "member_name",
        "clip_id",
        "phrase",
        "uploaded_at",
        "rms_energy_mean",
        "zcr_mean",
    )
