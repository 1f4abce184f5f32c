"""Block-wise streaming and audio effects for mono signals of any length.

Effects are evaluated lazily: samples are computed one block at a time on each read, so the memory
used by a chain of effects does not grow with the signal length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FRAME_LENGTH = 2048
HOP_LENGTH = 512
# The periodic Hann window.
WINDOW = np.hanning(FRAME_LENGTH + 1)[:-1]

# Frames per FFT batch, small enough to fit in the CPU cache.
FRAMES_PER_BLOCK = 32
# Approximate block size in samples for all other processing.
BLOCK_SAMPLES = 2**20
# Maximum number of STFT frames cached with a signal: 10 MB, or 8 seconds at 16 kHz.
MAX_ANALYSED_FRAMES = 256

# Maximum zero-padding that resampling adds to keep the ratio of its two FFT lengths exact.
_MAX_EXACT_PADDING = 2**18
_HOPS_PER_FRAME = FRAME_LENGTH // HOP_LENGTH


class Spectrogram(NamedTuple):
    """STFT magnitudes (``sizes``) and unit phasors (``turns``) per frame and frequency bin."""

    sizes: np.ndarray
    turns: np.ndarray

    @classmethod
    def of(cls, segment: np.ndarray) -> Spectrogram:
        """Compute the STFT of a signal segment."""
        phasors = np.fft.rfft(frame_samples(segment) * WINDOW)
        magnitudes = np.abs(phasors)
        is_nonzero = magnitudes > 0
        phasors *= 1 / np.where(is_nonzero, magnitudes, 1)
        phasors[~is_nonzero] = 1
        return cls(magnitudes, phasors)

    def part(self, first: int, segment: np.ndarray) -> Spectrogram:
        """Return the cached equivalent of ``of`` for the segment starting at frame ``first``.

        NumPy transforms frames in pairs and may round an unpaired last frame differently. The
        holdout split hashes feature values, so that frame is transformed separately here too.
        """
        count = 1 + (len(segment) - FRAME_LENGTH) // HOP_LENGTH
        paired = Spectrogram(
            *(values[first : first + count - count % 2] for values in self)
        )
        if count % 2 == 0:
            return paired
        return Spectrogram(
            *map(np.concatenate, zip(paired, Spectrogram.of(segment[-FRAME_LENGTH:])))
        )


@dataclass(frozen=True)
class Signal:
    """A lazy signal of ``length`` samples. Each call to ``blocks`` iterates from the start."""

    length: int
    blocks: Callable[[], Iterator[np.ndarray]]
    analysis: Spectrogram | None = None

    @classmethod
    def of(cls, samples: np.ndarray) -> Signal:
        """Create a signal that streams an array in blocks."""
        offsets = range(0, len(samples), BLOCK_SAMPLES)
        return cls(
            len(samples), lambda: (samples[i : i + BLOCK_SAMPLES] for i in offsets)
        )

    def array(self) -> np.ndarray:
        """Return all samples as a single array."""
        return SignalReader(self).between(0, self.length)

    def cut(self, size: int) -> Iterator[np.ndarray]:
        """Yield blocks of ``size`` samples; the last block may be shorter."""
        reader = SignalReader(self)
        for start in range(0, self.length, size):
            yield reader.between(start, min(start + size, self.length))

    def settled(self, limit: int | None = None) -> Signal:
        """Materialise the signal for reuse if it fits in ``limit`` samples (default: one block)."""
        return (
            Signal.of(self.array()) if self.length <= (limit or BLOCK_SAMPLES) else self
        )

    def analysed(self) -> Signal:
        """Precompute the STFT of a short signal for reuse by effects and features."""
        # Include the two extra frames the phase vocoder may read, and round up to an even count.
        count = 2 * math.ceil((3 + self.length // HOP_LENGTH) / 2)
        if count > MAX_ANALYSED_FRAMES:
            return self
        return replace(
            self,
            analysis=Spectrogram.of(SignalReader(self).between(*frame_span(0, count))),
        )


class SignalReader:
    """Forward-only reader of a signal zero-padded at both ends. Neither read bound may decrease."""

    def __init__(self, signal: Signal) -> None:
        self._blocks = signal.blocks()
        self._held = np.zeros(0)
        self._end = 0
        self._last, self._last_start = np.zeros(0), 0

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the samples in ``[start, stop)``."""
        segment = np.zeros(stop - start)

        def copy_overlap(source: np.ndarray, offset: int) -> None:
            low = max(offset, start)
            high = min(offset + len(source), stop)
            if low < high:
                segment[low - start : high - start] = source[
                    low - offset : high - offset
                ]

        copy_overlap(self._last, self._last_start)
        copy_overlap(self._held, self._end - len(self._held))
        while self._end < stop and (block := next(self._blocks, None)) is not None:
            copy_overlap(block, self._end)
            self._held, self._end = block, self._end + len(block)
        self._last, self._last_start = segment, start
        return segment


def frame_samples(segment: np.ndarray) -> np.ndarray:
    """Return a strided view of a segment as overlapping frames."""
    shape = (1 + (len(segment) - FRAME_LENGTH) // HOP_LENGTH, FRAME_LENGTH)
    itemsize = segment.itemsize
    return np.ndarray(
        shape,
        segment.dtype,
        np.ascontiguousarray(segment),
        0,
        (HOP_LENGTH * itemsize, itemsize),
    )


def frame_span(first: int, count: int) -> tuple[int, int]:
    """Return the sample range covered by the frames; frame n is centred on n * HOP_LENGTH."""
    return (
        first * HOP_LENGTH - FRAME_LENGTH // 2,
        (first + count - 1) * HOP_LENGTH + FRAME_LENGTH // 2,
    )


def levels(signal: Signal) -> tuple[float, float]:
    """Return the RMS and the peak absolute amplitude."""
    sum_squares = peak = 0.0
    for block in signal.blocks():
        sum_squares = sum_squares + (block * block).sum()
        peak = max(peak, np.abs(block).max())
    return math.sqrt(sum_squares / signal.length), float(peak)


def last_loud(signal: Signal) -> int | None:
    """Return the last index with at least 1/8 of the peak amplitude, or None for silence.

    That index never precedes the global peak, so a running peak gives the same result.
    """
    last_index, start, peak = None, 0, 0.0
    for amplitudes in map(np.abs, signal.blocks()):
        peak = max(peak, amplitudes.max())
        if peak and len(loud_indices := np.flatnonzero(amplitudes >= peak / 8)):
            last_index = start + int(loud_indices[-1])
        start += len(amplitudes)
    return last_index


def slice_signal(signal: Signal, length: int, skipped: int = 0) -> Signal:
    """Return ``length`` samples from offset ``skipped``, zero-padding past the end of the signal."""

    def iter_blocks() -> Iterator[np.ndarray]:
        reader = SignalReader(signal)
        stop = skipped + length
        for start in range(skipped, stop, BLOCK_SAMPLES):
            yield reader.between(start, min(start + BLOCK_SAMPLES, stop))

    return Signal(length, iter_blocks)


def subtract_signals(signal: Signal, other: Signal) -> Signal:
    """Subtract a signal of the same length."""
    return Signal(
        signal.length,
        lambda: map(np.subtract, signal.cut(BLOCK_SAMPLES), other.cut(BLOCK_SAMPLES)),
    )


def resample(signal: Signal, ratio: Fraction) -> Signal:
    """Resample to ceil(n * ratio) samples, band-limited to the lower Nyquist frequency.

    Blocks start where the input and output sample grids align. Each block is transformed with a
    margin on both sides, which lets the ringing at its boundaries decay.
    """
    if ratio == 1:
        return signal
    periods = max(1, BLOCK_SAMPLES // max(ratio.numerator, ratio.denominator))
    block_size = periods * ratio.denominator
    margin = math.ceil(periods / 8) * ratio.denominator

    def iter_blocks() -> Iterator[np.ndarray]:
        reader = SignalReader(signal)
        for start in range(0, signal.length, block_size):
            left_margin = min(start, margin)
            segment = reader.between(
                start - left_margin, min(start + block_size + margin, signal.length)
            )
            yield _resample_block(segment, ratio)[
                int(left_margin * ratio) : int((left_margin + block_size) * ratio)
            ]

    return Signal(math.ceil(signal.length * ratio), iter_blocks)


def _resample_block(samples: np.ndarray, ratio: Fraction) -> np.ndarray:
    # Zero-pad to prevent wraparound ringing and to get fast lengths for both FFTs.
    periods = -(-(len(samples) + HOP_LENGTH) // ratio.denominator)
    step = 1 << max(0, periods.bit_length() - 3)
    periods = -(-periods // step) * step
    n_fft_in = periods * ratio.denominator
    n_fft_out = periods * ratio.numerator
    if n_fft_in > _MAX_EXACT_PADDING + 2 * len(samples):
        # For unusual sample rates the period can far exceed the clip length. Rounding it shifts
        # each sample by less than half a sampling interval.
        n_fft_out = math.ceil((len(samples) + HOP_LENGTH) * ratio)
        n_fft_in = round(n_fft_out / ratio)
    passband = np.fft.rfft(samples, n_fft_in)[: (min(n_fft_in, n_fft_out) + 1) // 2]
    return np.fft.irfft(passband, n_fft_out)[: math.ceil(len(samples) * ratio)] * float(
        ratio
    )


def time_stretch(signal: Signal, speed: float) -> Signal:
    """Change the speed but not the pitch, with the phase vocoder of Flanagan and Golden (1966)."""
    count = math.ceil((1 + signal.length // HOP_LENGTH) / speed)
    length = (count + _HOPS_PER_FRAME - 1) * HOP_LENGTH
    stretched = Signal(
        length, lambda: _overlap_add(_iter_phase_vocoder_frames(signal, speed, count))
    )
    return slice_signal(
        stretched, max(1, round(signal.length / speed)), skipped=FRAME_LENGTH // 2
    )


def _iter_phase_vocoder_frames(
    signal: Signal, speed: float, count: int
) -> Iterator[np.ndarray]:
    """Yield blocks of frames synthesised at fractional input frame positions.

    Each output frame interpolates the magnitudes of the two adjacent input frames. The phase
    advance between those two is applied to the next output frame.
    """
    reader = SignalReader(signal)
    cached_stft = signal.analysis
    phase = None
    for start in range(0, count, FRAMES_PER_BLOCK):
        positions = np.arange(start, min(start + FRAMES_PER_BLOCK, count)) * speed
        left = positions.astype(int) - int(positions[0])
        alpha = (positions % 1)[:, None]
        segment = reader.between(*frame_span(int(positions[0]), left[-1] + 2))
        magnitudes, phasors = (
            cached_stft.part(int(positions[0]), segment)
            if cached_stft
            else Spectrogram.of(segment)
        )
        advances = (phasors[1:] * phasors[:-1].conj())[left]
        phases = np.cumprod(
            np.vstack([phasors[0] if phase is None else phase, advances]), axis=0
        )
        phase = phases[-1] / np.abs(phases[-1])
        phases[:-1] *= (1 - alpha) * magnitudes[left] + alpha * magnitudes[left + 1]
        frames = np.fft.irfft(phases[:-1])
        yield np.multiply(frames, WINDOW, out=frames)


def _overlap_add(frame_blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Overlap-add windowed frames, yielding each hop once no later frame overlaps it."""

    def normalize(hops: np.ndarray) -> np.ndarray:
        return np.divide(
            hops[0], hops[1], out=np.zeros_like(hops[0]), where=hops[1] > 0
        ).ravel()

    overlap = np.zeros((2, _HOPS_PER_FRAME - 1, HOP_LENGTH))
    for frames in frame_blocks:
        hops = np.concatenate([overlap, np.zeros((2, len(frames), HOP_LENGTH))], axis=1)
        for i in range(_HOPS_PER_FRAME):
            hop_slice = slice(i * HOP_LENGTH, (i + 1) * HOP_LENGTH)
            hops[0, i : i + len(frames)] += frames[:, hop_slice]
            hops[1, i : i + len(frames)] += WINDOW[hop_slice] ** 2
        yield normalize(hops[:, : len(frames)])
        overlap = hops[:, len(frames) :]
    yield normalize(overlap)


def pitch_shift(signal: Signal, semitones: float) -> Signal:
    """Shift the pitch by time-stretching, then resampling to the original length."""
    # This approximation is accurate to within a cent for every whole semitone in an octave.
    ratio = Fraction(2 ** (-semitones / 12)).limit_denominator(100)
    return slice_signal(
        resample(time_stretch(signal, float(ratio)), ratio), signal.length
    )


def add_noise(signal: Signal, std: float, seed: int, clip_id: int) -> Signal:
    """Add Gaussian noise seeded only by ``seed`` and ``clip_id``, so task retries are deterministic."""

    def iter_blocks() -> Iterator[np.ndarray]:
        rng = np.random.default_rng([seed, clip_id % 2**64])
        return (block + rng.normal(0.0, std, len(block)) for block in signal.blocks())

    return Signal(signal.length, iter_blocks)
