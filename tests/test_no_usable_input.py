"""Tests that jobs without a SQL equivalent also handle empty or unreadable input."""

import pytest

from tests.awkward_rows import START_TIME
from tests.tables import add_rows
from tillgate import cli
from tillgate.plans import exploration
from tillgate.schemas import INPUT_TABLES

# Synthetic data: one unreadable file per upload table.
UNREADABLE_INPUTS = {
    "workbook_files": [(1, "data/customer_transactions.xlsx", START_TIME, b"junk")],
    "face_images": [(1, 1, "images/m/neutral.png", START_TIME, b"junk")],
    "voice_clips": [(1, 1, "audio/m/yes_approve.wav", START_TIME, b"junk")],
    "login_probes": [(1, "m", START_TIME, b"junk", None)],
}


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("nothing"))
    for table_name in INPUT_TABLES:
        add_rows(input_dir, table_name, UNREADABLE_INPUTS.get(table_name, []))
    return input_dir


@pytest.mark.parametrize(
    "job",
    [
        "audio_augment",
        "audio_features",
        "encode_with_saved_labels",
        "first_per_member",
        "float_wav_features",
        "grouped_split",
        "image_resize",
        "jpeg_image_features",
        "probe_features",
        "seeded_sample",
        "stratified_folds",
        "stratified_split",
        "stream_image_features",
        "train_voice_model",
        "variant_counts",
    ],
)
def test_job_returns_no_rows_without_usable_input(spark, nothing, job):
    assert cli.discover_jobs()[job](spark, nothing).collect() == []


def test_approx_quartiles_are_null_for_empty_input(spark, nothing):
    rows = exploration.approx_describe(spark, nothing).collect()

    assert [row[1:] for row in rows] == [(0, None, None, None, None, None)] * 7
