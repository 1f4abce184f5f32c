"""Frame-level features of a mono signal. "Std" is the population standard deviation over frames.

Signals are processed one block of frames at a time, retaining only the merged frame moments.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np

from tillgate.functions import streams
from tillgate.functions.moments import Moments
from tillgate.functions.replay import ReplayableIterable
from tillgate.functions.streams import (
    FRAME_LENGTH,
    FRAMES_PER_BLOCK,
    HOP_LENGTH,
    WINDOW,
    SignalReader,
    Signal,
)

CEPSTRAL_BANDS = 128
CEPSTRAL_COEFFICIENTS = 13
ROLLOFF_FRACTION = 0.85
DYNAMIC_RANGE_DB = 80.0
# Power and amplitude values below this threshold are treated as silence.
POWER_FLOOR = 1e-10
# The dB floor depends on the peak across all frames, which requires a second pass. Up to this many
# blocks (8 MB) are cached for that pass; longer signals are transformed again.
MAX_KEPT_BLOCKS = 256

# Slaney's (1998) mel scale is linear up to 1 kHz, which is 15 mel, and logarithmic above.
_KNEE_HZ, _KNEE_MEL = 1000.0, 15.0
_LOG_PER_MEL = math.log(6.4) / 27


@lru_cache(maxsize=16)
def _build_mel_filterbank(rate: int, bands: int) -> np.ndarray:
    """Build unit-area triangular filters (bin, band), evenly spaced in mel up to Nyquist."""
    nyquist_ratio = rate / 2 / _KNEE_HZ
    max_mel = (
        _KNEE_MEL * nyquist_ratio
        if nyquist_ratio < 1
        else _KNEE_MEL + math.log(nyquist_ratio) / _LOG_PER_MEL
    )
    mels = np.linspace(0, max_mel, bands + 2)
    growth = np.exp((mels - _KNEE_MEL) * _LOG_PER_MEL)
    edges = _KNEE_HZ * np.where(mels < _KNEE_MEL, mels / _KNEE_MEL, growth)
    corner_freqs = (edges[band : band + 3] for band in range(bands))
    return np.column_stack(
        [
            np.interp(_fft_frequencies(rate), hz, [0, 2 / (hz[2] - hz[0]), 0])
            for hz in corner_freqs
        ]
    )


@lru_cache(maxsize=1)
def _build_dct_basis() -> np.ndarray:
    """Build the truncated orthonormal DCT-II basis, with shape (band, coefficient)."""
    angles = np.outer(np.arange(CEPSTRAL_BANDS) + 0.5, np.arange(CEPSTRAL_COEFFICIENTS))
    basis = np.cos(angles * np.pi / CEPSTRAL_BANDS)
    return basis / np.linalg.norm(basis, axis=0)


def _fft_frequencies(rate: int) -> np.ndarray:
    return np.arange(FRAME_LENGTH // 2 + 1) * (rate / FRAME_LENGTH)


class _FrameBlock:
    """A block of consecutive frames. Each feature method returns one row per frame."""

    def __init__(
        self, segment: np.ndarray, unpadded_slice: slice, magnitudes: np.ndarray | None
    ) -> None:
        self._stretch = segment
        self._inside = unpadded_slice
        self._known = magnitudes

    @classmethod
    def of(cls, signal: Signal) -> Iterator[_FrameBlock]:
        """Yield blocks covering all 1 + n // HOP_LENGTH frames, centred by zero-padding both ends."""
        reader = SignalReader(signal)
        n_frames = 1 + signal.length // HOP_LENGTH
        for first in range(0, n_frames, FRAMES_PER_BLOCK):
            start, stop = streams.frame_span(
                first, min(FRAMES_PER_BLOCK, n_frames - first)
            )
            segment = reader.between(start, stop)
            magnitudes = (
                signal.analysis.part(first, segment).sizes if signal.analysis else None
            )
            yield cls(segment, slice(max(-start, 0), signal.length - start), magnitudes)

    @cached_property
    def _magnitudes(self) -> np.ndarray:
        if self._known is not None:
            return self._known
        return np.abs(np.fft.rfft(streams.frame_samples(self._stretch) * WINDOW))

    def levels(self, rate: int, bands: int = CEPSTRAL_BANDS) -> np.ndarray:
        """Return the power per mel band in decibels."""
        return 10 * np.log10(
            np.maximum(
                self._magnitudes**2 @ _build_mel_filterbank(rate, bands), POWER_FLOOR
            )
        )

    def brightness(self, rate: int) -> np.ndarray:
        """Return the spectral roll-off and centroid, both 0 for a silent frame."""
        hz = _fft_frequencies(rate)
        cumulative = self._magnitudes.cumsum(axis=1)
        totals = cumulative[:, -1]
        rolloff = hz[(cumulative >= ROLLOFF_FRACTION * totals[:, None]).argmax(axis=1)]
        return np.column_stack(
            [rolloff, self._magnitudes @ hz / np.where(totals > 0, totals, 1)]
        )

    def energy(self) -> np.ndarray:
        """Return the RMS and zero-crossing rate, ignoring crossings at the padding boundary."""
        is_negative = self._stretch[self._inside] < -POWER_FLOOR
        # A crossing is flagged on its second sample, so exclude the flag on a frame's first sample.
        crossings = np.zeros(len(self._stretch), np.float32)
        crossings[self._inside][1:] = is_negative[1:] != is_negative[:-1]
        rms = np.sqrt(streams.frame_samples(self._stretch**2).mean(axis=1))
        hops = crossings.reshape(-1, HOP_LENGTH)
        n_crossings = np.convolve(
            hops.sum(axis=1), np.ones(FRAME_LENGTH // HOP_LENGTH), "valid"
        )
        return np.column_stack(
            [rms, (n_crossings - hops[: len(n_crossings), 0]) / FRAME_LENGTH]
        )


def _aggregate_moments(blocks: Iterable[np.ndarray]) -> Moments:
    return sum(map(Moments.of, blocks), Moments())


def _summarize_mfccs(mel_blocks: Iterable[np.ndarray], peak: float) -> list[float]:
    floor_db = peak - DYNAMIC_RANGE_DB
    moments = _aggregate_moments(
        np.maximum(mel_db, floor_db) @ _build_dct_basis() for mel_db in mel_blocks
    )
    return np.column_stack([moments.mean, moments.deviation]).ravel().tolist()


def mel_spectrogram(signal: Signal, rate: int, bands: int) -> Iterator[np.ndarray]:
    """Yield mel spectrogram blocks (frame, band) in dB relative to the peak, clipped at -80."""
    blocks = ReplayableIterable(
        lambda: (block.levels(rate, bands) for block in _FrameBlock.of(signal)),
        MAX_KEPT_BLOCKS,
    )
    peak = max(mel_db.max() for mel_db in blocks)
    return (np.maximum(mel_db - peak, -DYNAMIC_RANGE_DB) for mel_db in blocks)


def mfcc_stats(signal: Signal, rate: int) -> list[float]:
    """Return the mean and std of each MFCC (Davis and Mermelstein 1980)."""
    blocks = ReplayableIterable(
        lambda: (block.levels(rate) for block in _FrameBlock.of(signal)),
        MAX_KEPT_BLOCKS,
    )
    return _summarize_mfccs(blocks, max(mel_db.max() for mel_db in blocks))


def spectral_shape(signal: Signal, rate: int) -> tuple[float, float, float]:
    """Return the mean and std of the spectral roll-off, and the mean spectral centroid."""
    moments = _aggregate_moments(
        block.brightness(rate) for block in _FrameBlock.of(signal)
    )
    return moments.mean[0], moments.deviation[0], moments.mean[1]


def frame_energy(signal: Signal) -> tuple[float, float, float]:
    """Return the mean and std of the per-frame RMS, and the mean zero-crossing rate."""
    moments = _aggregate_moments(block.energy() for block in _FrameBlock.of(signal))
    return moments.mean[0], moments.deviation[0], moments.mean[1]


def voice_vector(signal: Signal, rate: int) -> np.ndarray:
    """Return the 32 voice features, sharing each frame's FFT across all of them."""

    def extract_features() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in _FrameBlock.of(signal):
            yield block.levels(rate), np.hstack(
                [block.brightness(rate), block.energy()]
            )

    blocks = ReplayableIterable(extract_features, MAX_KEPT_BLOCKS)
    peak = -np.inf
    moments = Moments()
    for mel_db, frame_features in blocks:
        peak = max(peak, mel_db.max())
        moments = moments + Moments.of(frame_features)
    mfcc_features = _summarize_mfccs((mel_db for mel_db, _ in blocks), peak)
    (rolloff, centroid, rms, zcr), std = moments.mean, moments.deviation
    return np.array([*mfcc_features, rolloff, std[0], rms, std[2], zcr, centroid])
