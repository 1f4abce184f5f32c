"""Tests for feature extraction optimizations on synthetic noise."""

import numpy as np
import pytest

from tillgate.functions import pixels, spectra, streams
from tillgate.functions.streams import FRAME_LENGTH, HOP_LENGTH, Signal
from tillgate.operators import audio


@pytest.mark.parametrize("length", [1, 512, 1025, 40_000])
def test_per_hop_counts_match_per_frame_zero_crossing_rate(length):
    samples = np.random.default_rng(length).normal(size=length)
    frames = streams.frame_samples(np.pad(samples, FRAME_LENGTH // 2))
    crossing_rates = (frames[:, 1:] * frames[:, :-1] < 0).sum(axis=1) / FRAME_LENGTH

    *_, actual = spectra.frame_energy(Signal.of(samples))

    assert actual == pytest.approx(crossing_rates.mean(), abs=1e-12)


def test_grayscale_histogram_is_computed_once_for_all_channels(monkeypatch):
    grey = pixels.grayscale(
        np.random.default_rng(1).integers(0, 256, (3, 9, 7), np.uint8)
    )
    expected = pixels.level_counts(np.stack(tuple(grey)))
    calls = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, **kwargs: calls.append(x) or original_bincount(x, **kwargs),
    )

    np.testing.assert_array_equal(pixels.level_counts(grey), expected)

    assert len(calls) == 1


@pytest.mark.parametrize("length", [1, 512, 1025, 12_000, 12_512, 16_384, 40_000])
def test_reusing_stft_gives_identical_voice_features(length, monkeypatch):
    samples = np.random.default_rng(length).normal(size=length)
    samples[3000:9000] = 0

    def extract_features():
        variants = audio.generate_variants(Signal.of(samples), clip_id=1)
        return [
            spectra.voice_vector(variant, audio.VOICE_SAMPLE_RATE)
            for _, variant in variants
        ]

    shared_stft_features = extract_features()
    monkeypatch.setattr(streams, "MAX_ANALYSED_FRAMES", 0)

    np.testing.assert_array_equal(shared_stft_features, extract_features())


def test_short_clip_reuses_stft_for_augmentations_and_features(monkeypatch):
    samples = np.random.default_rng(1).normal(size=99 * HOP_LENGTH)
    frame_counts = []
    original_rfft = np.fft.rfft

    def record_frame_count(values, *args):
        frame_counts.append(len(np.atleast_2d(values)))
        return original_rfft(values, *args)

    monkeypatch.setattr(np.fft, "rfft", record_frame_count)

    for _, variant in audio.generate_variants(Signal.of(samples), clip_id=1):
        spectra.voice_vector(variant, audio.VOICE_SAMPLE_RATE)

    assert sum(frame_counts) < 4.5 * 100
