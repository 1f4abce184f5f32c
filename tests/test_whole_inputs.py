"""Test that no input is dropped or rejected because of its name, arrival time or size."""

import math
import struct
import tracemalloc
import zlib
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward_rows
from tests import arrays
from tests.awkward_rows import START_TIME
from tests.files import encode_float_wav, make_sine_wave, wav, write_tree
from tests.tables import add_rows, assert_same_rows, run_sql, read_input_table
from tests.test_recordings import make_white_noise, reference_features
from tillgate import storage
from tillgate.functions import spectra, streams
from tillgate.functions.streams import Signal
from tillgate.models import training
from tillgate.models.forest import RandomForest
from tillgate.operators import audio
from tillgate.plans import customers_sql, enrolment, refresh
from tillgate.sources.media_files import FACE_IMAGES, list_files_recursive
from tillgate.sources.pictures import split_into_bands, scan_pictures
from tillgate.sources.recordings import read_wav
from tillgate.sources.tables import read_table


def make_striped_png(side, num_rows):
    """Encode a square greyscale PNG with row y set to y % 251, truncated if ``num_rows < side``."""
    scanlines = b"".join(b"\0" + bytes([y % 251]) * side for y in range(num_rows))
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", side, side, 8, 0, 0, 0, 0)),
        (b"IDAT", zlib.compress(scanlines, 1)),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + tag
        + data
        + struct.pack(">I", zlib.crc32(tag + data))
        for tag, data in chunks
    )


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_large_directory_is_listed_in_chunks_with_each_file_once(
    spark, tmp_path, monkeypatch
):
    names = [
        *(f"é{n}.wav" for n in range(60)),
        *(f"day/{n}.wav" for n in range(5)),
        "a/b/c.wav",
    ]
    root = storage.qualify_path(
        spark, write_tree(tmp_path / "tree", dict.fromkeys(names, b"12"))
    )
    storage.write_json(spark, f"{root}/with_checksum.json", {})
    monkeypatch.setattr("tillgate.sources.media_files.MAX_LISTED_ENTRIES", 4)

    files_df, _ = list_files_recursive(spark, root)

    expected = sorted((f"{root}/{name}", 2) for name in (*names, "with_checksum.json"))
    assert sorted(files_df.select("location", "bytes").collect()) == expected


def test_large_image_is_decoded_and_truncated_images_are_unreadable(spark, data_dir):
    side = 11_600
    # Synthetic images: the last two headers declare more rows than the files contain.
    files = [
        make_striped_png(side, side),
        make_striped_png(side, 1),
        make_striped_png(27_000, 2_000),
    ]
    rows = [
        (n, 1, "images/m/neutral.png", START_TIME, content)
        for n, content in enumerate(files)
    ]
    add_rows(data_dir, "face_images", rows)

    bands_df = split_into_bands(
        scan_pictures(read_table(spark, data_dir, "face_images"), FACE_IMAGES)
    )

    actual = bands_df.select(
        "status", F.length("pixels"), F.substring("pixels", -3, 3)
    ).collect()
    assert actual[-2:] == [("unreadable", None, None)] * 2
    assert sum(size for _, size, _ in actual[:-2]) == 3 * side**2
    assert actual[-3][::2] == ("ok", bytes([(side - 1) % 251] * 3))


@pytest.mark.parametrize("rate", [50, 1_411_200, 2**31 - 1])
def test_extreme_sample_rates_are_read_and_resampled_with_bounded_memory(rate):
    recording = read_wav(wav(np.sin(np.arange(200)) / 2, rate))
    ratio = Fraction(16_000, recording.rate)

    result, peak_mb = measure_peak_memory_mb(
        lambda: arrays.resample(recording.samples, ratio)
    )

    assert (
        len(result) == math.ceil(200 * Fraction(16_000, rate))
        and np.isfinite(result).all()
    )
    assert peak_mb < 50


@pytest.mark.parametrize(("rate", "seconds"), [(50, 600), (8_000, 600), (44_100, 200)])
def test_long_clip_is_resampled_with_bounded_memory_and_no_boundary_artifacts(
    rate, seconds
):
    def make_tone(n_samples, sample_rate):
        return np.sin(2 * np.pi * (rate / 19) * np.arange(n_samples) / sample_rate) / 2

    source = make_tone(rate * seconds + 7, rate)

    result, peak_mb = measure_peak_memory_mb(
        lambda: arrays.resample(source, Fraction(16_000, rate))
    )

    assert len(result) == math.ceil(len(source) * Fraction(16_000, rate))
    assert (
        np.abs(result - make_tone(len(result), 16_000))[100_000:-100_000].max() < 1e-3
    )
    assert peak_mb < result.nbytes / 2**20 + 60


def test_extracts_features_from_hour_long_clip_with_bounded_memory():
    # The signal has a 25-frame period, so expected values can be extrapolated from two short clips.
    period = (
        make_white_noise(12_800) / 2 + make_sine_wave(440, 0.8, amplitude=0.4)
    ) * np.linspace(0, 1, 12_800) ** 6
    period, n_periods = np.rint(period * 2**15) / 2**15, 4500
    recording = read_wav(
        encode_float_wav(np.tile(period.astype(np.float32), n_periods))
    )

    def compute_frame_sums(repeats):
        features = reference_features(np.tile(period, repeats), 16_000)
        for name in features:
            if name.endswith("_std"):
                features[name] = (
                    features[name] ** 2 + features[name.replace("std", "mean")] ** 2
                )
        return np.array([*features.values()]) * (1 + 25 * repeats)

    actual, peak_mb = measure_peak_memory_mb(
        lambda: spectra.voice_vector(recording.signal, 16_000)
    )

    two_period_sums = compute_frame_sums(2)
    three_period_sums = compute_frame_sums(3)
    expected = (
        two_period_sums + (n_periods - 2) * (three_period_sums - two_period_sums)
    ) / (1 + 25 * n_periods)
    expected[1:30:2] = np.sqrt(expected[1:30:2] - expected[0:30:2] ** 2)
    assert recording.length == 3600 * 16_000
    assert actual == pytest.approx(expected, abs=1e-6)
    assert peak_mb < 50


def test_augmentation_memory_does_not_grow_with_clip_length(monkeypatch):
    def profile_extraction(seconds):
        recording = read_wav(wav(make_white_noise(8_000 * seconds) / 2, 8_000))
        variants = audio.generate_variants(
            streams.resample(recording.signal, Fraction(2)), clip_id=1
        )
        return measure_peak_memory_mb(
            lambda: [spectra.voice_vector(signal, 16_000) for _, signal in variants]
        )

    monkeypatch.setattr(streams, "BLOCK_SAMPLES", 2**15)
    monkeypatch.setattr(spectra, "MAX_KEPT_BLOCKS", 2)

    (_, short_peak_mb), (_, long_peak_mb) = profile_extraction(10), profile_extraction(
        60
    )

    assert long_peak_mb < 1.1 * short_peak_mb < 20


def test_variants_are_independent_of_block_size(monkeypatch):
    def make_variant_arrays():
        return [
            signal.array()
            for _, signal in audio.generate_variants(
                Signal.of(make_white_noise(70_001)), clip_id=1
            )
        ]

    original, _, stretched, noisy = make_variant_arrays()
    monkeypatch.setattr(streams, "BLOCK_SAMPLES", 999)
    monkeypatch.setattr(streams, "FRAMES_PER_BLOCK", 3)

    np.testing.assert_allclose(
        np.delete(make_variant_arrays(), 1, 0), [original, stretched, noisy], atol=1e-9
    )


def test_incremental_load_is_applied_once_regardless_of_timestamps(
    spark, data_dir, output_dir
):
    def run_refresh():
        return refresh.refresh_customer_features(
            spark, data_dir, output_dir, cutoffs=()
        )

    add_rows(data_dir, "social_profiles", awkward_rows.PROFILES)
    for offset in (0, 1):
        add_rows(
            data_dir, "customer_transactions", awkward_rows.TRANSACTIONS[offset::2]
        )
        features_df = run_refresh()

    assert_same_rows(features_df, run_sql(customers_sql.CUSTOMER_FEATURES, data_dir))
    assert sorted(run_refresh().inputFiles()) == sorted(features_df.inputFiles())
    rewritten_path = f"{data_dir}/customer_transactions.parquet/part-1.parquet"
    pq.write_table(read_input_table(data_dir, "customer_transactions"), rewritten_path)
    assert_same_rows(run_refresh(), run_sql(customers_sql.CUSTOMER_FEATURES, data_dir))


def test_training_supports_1001_classes(spark):
    train_df = spark.range(1001).selectExpr("string(id) AS member", "double(id) AS x")

    bundle = training.fit(train_df, "member", ["x"], RandomForest(trees=2, depth=3))

    assert len(bundle.labels) == 1001
    assert bundle.predict(train_df, "predicted", "confidence").dropna().count() == 1001


@pytest.mark.parametrize("count", [10, 60_000])
def test_snapshot_evaluates_large_input_once(spark, monkeypatch, count):
    monkeypatch.setattr(storage, "MAX_REREAD_BYTES", 0)
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    snapshot_df = storage.snapshot(spark.range(count).mapInArrow(count_rows, "id long"))

    assert snapshot_df.count() == rows_processed.value == count
    assert snapshot_df.isLocal() == (count <= storage.MAX_LOCAL_ROWS)


def test_first_per_member_skips_any_number_of_corrupt_clips(spark, data_dir):
    valid = wav(make_sine_wave(440, 0.1))
    corrupt = b"made-up junk"
    clips_by_member = {
        "early": [valid, valid],
        "late": [corrupt] * 4 + [valid] * 3,
        "never": [corrupt] * 2,
    }
    uploads = [
        (member, content)
        for member, clips in clips_by_member.items()
        for content in clips
    ]
    rows = [
        (n, 1, f"audio/{m}/yes_approve.wav", START_TIME, c)
        for n, (m, c) in enumerate(uploads)
    ]
    add_rows(data_dir, "voice_clips", rows[::-1])
    add_rows(data_dir, "members", [])

    actual = (
        enrolment.first_per_member(spark, data_dir)
        .select("member", "clip_id")
        .collect()
    )

    assert dict(actual) == {"early": 0, "late": 6}
