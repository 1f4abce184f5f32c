"""Test audio jobs against exact round trips, per-frame reference results and known tones."""

import math
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import arrays
from tests.awkward_rows import MEMBERS, START_TIME
from tests.files import (
    encode_float_wav,
    make_noise_image,
    png,
    make_sine_wave,
    wav,
    write_tree,
)
from tests.tables import add_rows, assert_same_rows, collect_by_key
from tillgate import storage
from tillgate.functions import spectra, streams
from tillgate.functions.streams import Signal
from tillgate.operators import audio
from tillgate.plans import enrolment, recordings, steps
from tillgate.workspace import Workspace

PATH = "audio/member_1/yes_approve.wav"


def make_white_noise(shape, bits=16):
    limit = 2 ** (bits - 1)
    return np.random.default_rng(bits).integers(-limit, limit, shape) / limit


# (signal, sample rate, bit depth) per file. Each signal encodes losslessly at its bit depth.
CLIPS = [
    (np.rint(make_sine_wave(440, 0.5) * 2**15) / 2**15, 16_000, 16),
    (make_white_noise(1025, 8), 8_000, 8),
    (make_white_noise((3000, 2), 24), 44_100, 24),
    (np.zeros(700), 16_000, 16),
    (np.array([-1.0]), 48_000, 16),
    (make_white_noise(17_000), 8_000, 16),
]
MONO_CLIPS = [(s.mean(axis=1) if s.ndim > 1 else s, rate) for s, rate, _ in CLIPS]
# Synthetic bad inputs: null, empty, non-WAV, zero-sample and truncated files.
CORRUPT_RECORDINGS = [
    None,
    b"",
    b"upload failed",
    wav(np.zeros(0)),
    wav(make_white_noise(99))[:-1],
    wav(make_white_noise(99))[:30],
]


def reference_frames(signal, mode="constant"):
    padded = np.pad(signal, 1024, mode)
    return [padded[512 * n : 512 * n + 2048] for n in range(1 + len(signal) // 512)]


def reference_magnitudes(signal):
    window = np.sin(np.pi * np.arange(2048) / 2048) ** 2
    return np.array(
        [
            np.abs(np.fft.fft(frame * window))[:1025]
            for frame in reference_frames(signal)
        ]
    )


def reference_log_mel_spectrogram(signal, rate, n_mels):
    max_mel = 15 + 27 * math.log(rate / 2000) / math.log(6.4)
    mels = [max_mel * n / (n_mels + 1) for n in range(n_mels + 2)]
    edges = [
        200 * mel / 3 if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27) for mel in mels
    ]
    hz = np.arange(1025) * rate / 2048
    power = reference_magnitudes(signal) ** 2
    mel_power = []
    for low, middle, high in zip(edges, edges[1:], edges[2:]):
        slopes = np.minimum((hz - low) / (middle - low), (high - hz) / (high - middle))
        mel_power.append(power @ slopes.clip(0) * 2 / (high - low))
    return 10 * np.log10(np.maximum(mel_power, 1e-10)).T


def reference_features(signal, rate):
    log_mel = reference_log_mel_spectrogram(signal, rate, 128)
    features = {}
    log_mel = log_mel.clip(log_mel.max() - 80)
    for i in range(13):
        basis = np.cos(np.pi * i * (2 * np.arange(128) + 1) / 256) * math.sqrt(
            (2 if i else 1) / 128
        )
        features[f"mfcc_{i}_mean"] = np.mean(log_mel @ basis)
        features[f"mfcc_{i}_std"] = np.std(log_mel @ basis)
    hz = np.arange(1025) * rate / 2048
    magnitudes = reference_magnitudes(signal)
    rolloffs = [hz[np.searchsorted(np.cumsum(m), 0.85 * m.sum())] for m in magnitudes]
    centroids = [np.average(hz, weights=m) if m.any() else 0 for m in magnitudes]
    frame_rms = [math.sqrt(np.mean(frame**2)) for frame in reference_frames(signal)]
    signs = [frame < -1e-10 for frame in reference_frames(signal, "edge")]
    return features | {
        "spectral_rolloff_mean": np.mean(rolloffs),
        "spectral_rolloff_std": np.std(rolloffs),
        "rms_energy_mean": np.mean(frame_rms),
        "rms_energy_std": np.std(frame_rms),
        "zcr_mean": np.mean([np.sum(sign[1:] != sign[:-1]) / 2048 for sign in signs]),
        "spectral_centroid_mean": np.mean(centroids),
    }


def share(df, condition):
    return df.selectExpr(f"avg(int({condition}))").first()[0]


@pytest.fixture(scope="module")
def uploads(tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("recordings"))
    files = [
        (PATH, content)
        for content in (*(wav(*clip) for clip in CLIPS), *CORRUPT_RECORDINGS)
    ]
    files.append(("audio/member_1/yes_approve (1).wav", wav(make_white_noise(99))))
    # Timestamps decrease every two uploads, so invalid files sort first and valid ones tie.
    times = [START_TIME - timedelta(minutes=n // 2) for n in range(len(files))]
    add_rows(
        input_dir,
        "voice_clips",
        [(n, 1, p, times[n], c) for n, (p, c) in enumerate(files)],
    )
    add_rows(
        input_dir,
        "face_images",
        [(1, 1, "images/x/smiling.bmp", START_TIME, png(make_noise_image(2, 2)))],
    )
    add_rows(input_dir, "members", MEMBERS)
    add_rows(input_dir, "capture_sessions", [(1, "member_1", START_TIME, None)])
    return input_dir


def test_scan_decodes_losslessly_and_flags_invalid_files(spark, uploads, output_dir):
    rows = sorted(recordings.audio_scan(spark, uploads, output_dir).collect())

    stored = collect_by_key(
        Workspace(spark, output_dir).read("tables", "decoded_clips"), "clip_id"
    )
    statuses = (
        ["ok"] * len(CLIPS) + ["unreadable"] * len(CORRUPT_RECORDINGS) + ["ignored"]
    )
    assert [row.status for row in rows] == statuses
    assert [row.channels for row in rows[: len(CLIPS)]] == [1, 1, 2, 1, 1, 1]
    for row, (signal, rate) in zip(rows, MONO_CLIPS):
        assert (row.sample_rate, row.n_samples, row.peak) == (
            rate,
            len(signal),
            abs(signal).max(),
        )
        assert row.rms == pytest.approx(np.sqrt(np.mean(signal**2)))
        assert np.array_equal(np.frombuffer(stored[row.clip_id].samples, "<f4"), signal)
    assert all(row[4:] == (None,) * 5 for row in rows[len(CLIPS) :])


def test_scan_reads_directory_tree(spark, data_dir, tmp_path):
    files = {
        PATH: wav(make_white_noise(10)),
        "audio/member_1/test.wav": wav(make_white_noise(10)),
    }
    tree = write_tree(tmp_path / "tree", files)

    actual = {
        row[1:4] for row in recordings.audio_scan(spark, data_dir, tree=tree).collect()
    }

    assert actual == {("member_1", "yes_approve", "ok"), (None, None, "ignored")}


@pytest.mark.parametrize(
    "job",
    [
        recordings.mfcc_stats,
        recordings.spectral_shape,
        recordings.frame_energy,
        steps.spectral_rolloff,
        steps.spectral_centroid,
        steps.rms_energy,
        steps.zero_crossing_rate,
    ],
)
def test_summary_stats_match_per_frame_reference(spark, uploads, job):
    rows = sorted(job(spark, uploads).collect())

    for clip_id, (row, (signal, rate)) in enumerate(zip(rows, MONO_CLIPS, strict=True)):
        expected = reference_features(signal, rate) | {
            "clip_id": clip_id,
            "n_frames": 1 + len(signal) // 512,
        }
        assert row.asDict() == pytest.approx(
            {col: expected[col] for col in row.asDict()}, abs=1e-7
        )


def test_multi_block_clip_features_match_reference():
    signal = make_white_noise(200_000) * np.linspace(0, 1, 200_000) ** 8

    expected = list(reference_features(signal, 16_000).values())
    assert spectra.voice_vector(Signal.of(signal), 16_000) == pytest.approx(
        expected, abs=1e-7
    )


def test_mel_spectrogram_and_envelope(spark, uploads):
    mel_rows = sorted(recordings.mel_spectrogram(spark, uploads).collect())
    envelope_rows = sorted(recordings.waveform_envelope(spark, uploads).collect())

    spectrograms = [
        reference_log_mel_spectrogram(signal, rate, 64) for signal, rate in MONO_CLIPS
    ]
    expected = [
        (clip_id, *index, max(log_mel[index] - log_mel.max(), -80))
        for clip_id, log_mel in enumerate(spectrograms)
        for index in np.ndindex(log_mel.shape)
    ]
    np.testing.assert_allclose(mel_rows, expected, atol=1e-7)
    assert envelope_rows == [
        (clip_id, start // 512, start / rate, abs(signal[start : start + 512]).max())
        for clip_id, (signal, rate) in enumerate(MONO_CLIPS)
        for start in range(0, len(signal), 512)
    ]


@pytest.mark.parametrize("rate", [8_000, 22_050, 44_100, 48_000])
def test_resampling_preserves_sine_wave(rate):
    result = arrays.resample(make_sine_wave(440, rate=rate), Fraction(16_000, rate))

    np.testing.assert_allclose(
        result[500:-500], make_sine_wave(440)[500:-500], atol=1e-3
    )


def test_resampling_attenuates_frequencies_above_nyquist():
    source = make_sine_wave(9_001, rate=44_100)

    assert (
        arrays.rms(arrays.resample(source, Fraction(160, 441)))
        < arrays.rms(source) / 100
    )


@settings(deadline=None, max_examples=60, database=None)
@given(st.integers(1, 6000), st.sampled_from([0.5, 0.85, 1.0, 1.7, 4.0]))
def test_time_stretch_handles_any_length(length, speed):
    stretched = arrays.time_stretch(make_white_noise(length), speed)

    assert len(stretched) == max(1, round(length / speed))
    assert np.abs(stretched).max() < 4
    assert not arrays.time_stretch(np.zeros(length), speed).any()
    if speed == 1:
        np.testing.assert_allclose(stretched, make_white_noise(length), atol=1e-9)


def test_effects_on_sample_recordings(spark, sample_dir):
    def run_and_filter_clips(job):
        eligible_df = scanned_df.filter("n_samples >= 4096 AND peak > 0")
        return job(spark, sample_dir).join(eligible_df, "clip_id", "left_semi")

    scanned_df = recordings.audio_scan(spark, sample_dir)
    resampled_df = run_and_filter_clips(recordings.audio_resample).filter(
        "source_rate != 16000"
    )
    same_pitch = "abs(peak_hz - source_peak_hz) <= 0.02 * source_peak_hz"
    higher_pitch = (
        "abs(peak_hz / pow(2, 1 / 6) - source_peak_hz) <= 0.04 * source_peak_hz"
    )
    similar_rms = "rms / source_rms BETWEEN 0.4 AND 1.2"
    slower = "abs(last_loud * 0.85 - source_last_loud) <= 0.09 * source_last_loud"

    assert share(resampled_df, same_pitch) >= 0.95
    assert (
        share(
            run_and_filter_clips(recordings.audio_pitch_shift),
            f"{higher_pitch} AND {similar_rms}",
        )
        >= 0.8
    )
    assert (
        share(
            run_and_filter_clips(recordings.audio_time_stretch),
            f"{same_pitch} AND {slower}",
        )
        >= 0.8
    )


def test_fix_length_is_idempotent(spark, uploads, output_dir):
    rows = sorted(recordings.audio_fix_length(spark, uploads, output_dir).collect())

    for row, (signal, rate) in zip(rows, MONO_CLIPS, strict=True):
        trimmed = signal[: 2 * rate]
        excess = len(signal) - 2 * rate
        rms_and_peak = math.sqrt(np.sum(trimmed**2) / (2 * rate)), abs(trimmed).max()
        assert row[1:] == pytest.approx(
            (2 * rate, max(excess, 0), max(-excess, 0), *rms_and_peak)
        )
    stored_df = Workspace(spark, output_dir).read("tables", "fixed_length_clips")
    rerun_df = audio.fix_length(stored_df)
    assert sorted(rerun_df.select("clip_id", "samples").collect()) == sorted(
        stored_df.select("clip_id", "samples").collect()
    )


def test_noise_depends_only_on_clip_id(spark, data_dir):
    add_rows(
        data_dir,
        "voice_clips",
        [(n, 1, PATH, START_TIME, wav(make_white_noise(10_000))) for n in (-1, 0, 1)],
    )

    noisy_df = recordings.audio_add_noise(spark, data_dir)

    rows = noisy_df.collect()
    assert len({row.noise_mean for row in rows}) == 3
    assert all(
        abs(row.noise_mean) < 5e-4 and abs(row.noise_std - 0.008) < 4e-4 for row in rows
    )
    reordered_df = recordings.read_enrolment_clips(spark, data_dir).orderBy(
        "clip_id", ascending=False
    )
    assert_same_rows(
        audio.add_noise(reordered_df).select(*noisy_df.columns), noisy_df, 0
    )


def test_augment_produces_four_equal_length_variants(spark, uploads):
    rows = collect_by_key(
        recordings.audio_augment(spark, uploads), "clip_id", "augmentation"
    )

    assert {key: row.n_samples for key, row in rows.items()} == {
        (clip_id, name): math.ceil(len(signal) * 16_000 / rate)
        for clip_id, (signal, rate) in enumerate(MONO_CLIPS)
        for name in audio.AUGMENTATIONS
    }
    assert rows[0, "original"].change_rms == 0
    assert rows[0, "background_noise"].change_rms == pytest.approx(0.008, rel=0.1)
    assert (
        min(rows[0, "pitch_shift"].change_rms, rows[0, "time_stretch"].change_rms) > 0
    )


def test_failed_augmentation_falls_back_to_tagged_copy(monkeypatch):
    monkeypatch.setattr(
        streams, "time_stretch", lambda *_: Signal.of(np.full(100, np.nan))
    )

    variants = dict(
        audio.generate_variants(Signal.of(make_white_noise(100)), clip_id=1)
    )

    assert list(variants)[1:3] == ["pitch_shift_fallback", "time_stretch_fallback"]
    assert np.array_equal(
        variants["pitch_shift_fallback"].array(), make_white_noise(100)
    )


def test_feature_job_publishes_quarantines_and_reports(spark, uploads, output_dir):
    df = enrolment.audio_features(spark, uploads, output_dir)

    rows = collect_by_key(df, "clip_id", "augmentation")
    assert len(rows) == 4 * len(CLIPS)
    assert np.isfinite([row[5:] for row in rows.values()]).all()
    for clip_id in (0, 3):
        expected = list(reference_features(*MONO_CLIPS[clip_id]).values())
        assert rows[clip_id, "original"][5:] == pytest.approx(expected, abs=1e-7)
    assert rows[3, "original"].mfcc_0_mean == pytest.approx(-100 * math.sqrt(128))
    for name in ("pitch_shift", "background_noise"):
        assert (
            rows[0, name].spectral_centroid_mean
            > rows[0, "original"].spectral_centroid_mean
        )
    workspace = Workspace(spark, output_dir)
    assert_same_rows(workspace.read_features("audio_features", df.schema), df, 0)
    assert workspace.read("quarantine", "voice_clips").count() == len(
        CORRUPT_RECORDINGS
    )
    assert workspace.read("reports", "missing_voice_clips").count() == 1 + 2 * 2


def test_float_wavs_are_read_unclipped_alongside_integer_pcm(
    spark, data_dir, tmp_path, output_dir
):
    loud_signal = 3 * make_white_noise((3000, 2))
    formats = {
        f"{bits}{'x' * extensible}": (bits, extensible)
        for bits in (32, 64)
        for extensible in (False, True)
    }
    files = {
        name: encode_float_wav(loud_signal, 16_000, *fmt)
        for name, fmt in formats.items()
    }
    files["integer"] = wav(make_white_noise(500), 8_000)
    # Synthetic bad inputs: zero-sample files, truncated files and non-finite samples.
    corrupt_files = [
        encode_float_wav(np.array(samples))
        for samples in ([], [0.5, np.nan], [np.inf], [0.0, -np.inf])
    ]
    files |= dict(
        enumerate(
            [
                *corrupt_files,
                encode_float_wav(loud_signal)[:-4],
                encode_float_wav(loud_signal, bits=16),
            ]
        )
    )
    tree = write_tree(
        tmp_path / "tree", {f"{n}/yes_approve.wav": c for n, c in files.items()}
    )

    df = enrolment.float_wav_features(spark, data_dir, output_dir, tree)

    rows = collect_by_key(df, "member", "augmentation")
    mono = loud_signal.mean(axis=1)
    assert len(rows) == 4 * 5 and abs(mono).max() > 1
    for name, (bits, _) in formats.items():
        assert rows[name, "time_stretch"][5:10] == (
            bits,
            16_000,
            2,
            3000,
            abs(mono).max(),
        )
        expected = list(reference_features(mono, 16_000).values())
        assert rows[name, "original"][10:] == pytest.approx(expected, abs=1e-7)
    assert rows["integer", "original"][5:9] == (16, 8_000, 1, 500)
    workspace = Workspace(spark, output_dir)
    assert_same_rows(workspace.read_features("float_wav_features", df.schema), df, 0)
    reasons = workspace.read("quarantine", "voice_clips").select("reason").collect()
    assert reasons == [("unreadable",)] * 6


def test_first_per_member_skips_invalid_files(spark, uploads):
    [row] = enrolment.first_per_member(spark, uploads).collect()

    assert (row.member, row.member_name, row.clip_id) == ("member_1", "Ona", 4)
    assert row.rms_energy_mean == pytest.approx(math.sqrt(1 / 2048))


def test_variant_counts_cover_both_modalities(spark, uploads):
    rows = collect_by_key(
        enrolment.variant_counts(spark, uploads), "modality", "augmentation"
    )

    assert len(rows) == 8
    assert rows["audio", "pitch_shift"][5:] == (
        "Yes Approve",
        "Pitch Shift",
        len(CLIPS),
    )
    assert rows["image", "flipped"][1:4] == ("x", "x", "smiling")


def test_labels_are_derived_from_file_paths(spark, uploads):
    labels = steps.clean_labels(spark, uploads).collect()

    assert {row[1:] for row in labels} == {("1", "Yes Approve")}
