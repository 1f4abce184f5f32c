"""Streaming updates to the face and voice feature tables from uploads and retakes.

The latest readable upload is kept per session, member and expression or phrase. Features are
extracted from new files only. Unreadable files are quarantined and never overwrite existing rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillgate import schemas
from tillgate.operators.enrolment import (
    AUDIO_FEATURES,
    IMAGE_FEATURES,
    MediaFeatureSpec,
)
from tillgate.schemas import LONG, STRING, TIMESTAMP
from tillgate.session import run_concurrently
from tillgate.sources.tables import read_table, read_table_stream, spread
from tillgate.storage import ScratchTable
from tillgate.streaming.sinks import UpsertTable, append_batch, run_stream
from tillgate.workspace import Workspace

__all__ = ["stream_audio_features", "stream_image_features"]

_UPLOAD_METADATA_SCHEMA = schemas.table(
    session_id=LONG, uploaded_at=TIMESTAMP, variant=STRING
)


def _stream_upload_features(
    workspace: Workspace,
    data_dir: str,
    features: MediaFeatureSpec,
    interval: str | None,
) -> DataFrame:
    spark = workspace.spark
    layout = features.layout
    table_name = f"current_{features.name}"
    members_df = read_table(spark, data_dir, "members")
    quarantine_path = workspace.path("quarantine", f"streamed_{layout.table}")
    target_table = UpsertTable(
        spark,
        workspace.path("tables", table_name),
        StructType([*_UPLOAD_METADATA_SCHEMA, *features.schema]),
        keys=["session_id", "member", layout.kind_column, "variant"],
        order=["uploaded_at", layout.id_column],
    )
    # A variant and its fallback share an upsert key, so a retake overwrites either one.
    variant_col = F.regexp_replace("augmentation", "_fallback$", "")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        extracted = ScratchTable(features.measure(spread(batch_df)))
        features_df = features.rows(
            extracted.rows, members_df, "session_id", "uploaded_at"
        )
        writes = [
            partial(
                target_table.upsert, features_df.withColumn("variant", variant_col)
            ),
            partial(
                append_batch,
                features.unreadable(extracted.rows),
                quarantine_path,
                batch_id,
            ),
        ]
        run_concurrently(batch_df.sparkSession, writes)
        extracted.discard()

    writer = read_table_stream(spark, data_dir, layout.table).writeStream.foreachBatch(
        process_batch
    )
    run_stream(writer, workspace, table_name, interval)
    return target_table.read().select("session_id", *features.schema.names)


def stream_image_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the face feature table from uploaded images and retakes."""
    return _stream_upload_features(
        Workspace.at(spark, output_dir), data_dir, IMAGE_FEATURES, interval
    )


def stream_audio_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the voice feature table from uploaded recordings and retakes."""
    return _stream_upload_features(
        Workspace.at(spark, output_dir), data_dir, AUDIO_FEATURES, interval
    )
