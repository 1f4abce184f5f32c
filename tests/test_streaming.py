"""Test that streaming results match batch despite out-of-order input, restarts and replays."""

import time
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_rows import MEMBERS, START_TIME, TRANSACTIONS
from tests.files import make_noise_image, png, make_sine_wave, wav
from tests.tables import add_rows, assert_same_rows
from tillgate import storage
from tillgate.operators.enrolment import AUDIO_FEATURES, IMAGE_FEATURES
from tillgate.sources.tables import read_table
from tillgate.streaming import uploads
from tillgate.streaming.sinks import UpsertTable
from tillgate.workspace import Workspace


def delete_last_commit(output_dir):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commit = max(Path(output_dir).glob("progress/*/commits/[0-9]*"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "features", "path", "make"),
    [
        (
            uploads.stream_image_features,
            IMAGE_FEATURES,
            "images/member_1/neutral.png",
            lambda n: png(make_noise_image(9, 9, seed=n)),
        ),
        (
            uploads.stream_audio_features,
            AUDIO_FEATURES,
            "audio/member_1/yes_approve.wav",
            lambda n: wav(make_sine_wave(100 * n, 0.1)),
        ),
    ],
    ids=["pictures", "recordings"],
)
def test_only_newer_readable_upload_replaces_features(
    spark, data_dir, output_dir, monkeypatch, job, features, path, make
):
    layout = features.layout

    def make_upload(file_id, session_id, minute, content=None):
        return (
            file_id,
            session_id,
            path,
            START_TIME + timedelta(minutes=minute),
            content or make(file_id),
        )

    def simulate_crash(*_):
        raise InterruptedError

    add_rows(data_dir, "members", MEMBERS)
    add_rows(
        data_dir,
        layout.table,
        [make_upload(n, session_id=n, minute=5) for n in (1, 2, 3, 4)],
    )
    job(spark, data_dir, output_dir)
    newer = make_upload(5, 1, minute=9)
    late = make_upload(6, 2, minute=1)
    tied = make_upload(7, 3, minute=5)
    corrupt = make_upload(8, 4, minute=9, content=b"junk")
    add_rows(data_dir, layout.table, [newer, late, tied, corrupt], days_old=30)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(uploads, "append_batch", simulate_crash)
        job(spark, data_dir, output_dir)

    result_df = job(spark, data_dir, output_dir)

    assert {row[:2] for row in result_df.collect()} == {(1, 5), (2, 2), (3, 7), (4, 4)}
    files_df = read_table(spark, data_dir, layout.table).filter(
        f"{layout.id_column} IN (2, 4, 5, 7)"
    )
    members_df = read_table(spark, data_dir, "members")
    assert_same_rows(
        result_df, features.rows(features.measure(files_df), members_df, "session_id")
    )
    quarantine_df = Workspace(spark, output_dir).read(
        "quarantine", f"streamed_{layout.table}"
    )
    assert quarantine_df.select(layout.id_column).collect() == [(8,)]


def test_small_upserts_do_not_rewrite_large_table(spark, output_dir, monkeypatch):
    monkeypatch.setattr(UpsertTable, "MAX_CHANGE_PARTS", 2)
    base_df = spark.range(20_000).selectExpr(
        "id", "0 AS version", "md5(string(id)) AS payload"
    )
    table = UpsertTable(spark, output_dir, base_df.schema, ["id"], ["version"])
    table.upsert(base_df)
    base_files = set(table.read().inputFiles())

    for version in (2, 4, 3, 1):
        table.upsert(
            spark.sql(f"SELECT 7L AS id, {version} AS version, 'v{version}' AS payload")
        )

    assert base_files < set(table.read().inputFiles())
    assert table.read().count() == 20_000
    assert table.read().filter("id = 7").collect() == [(7, 4, "v4")]
