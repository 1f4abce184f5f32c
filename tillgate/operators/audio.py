"""Audio transformations on DataFrames with one clip per row.

A clip is either decoded, as ``sample_rate`` and ``samples``, or a WAV file in ``file_bytes``.
Files are decoded in the task that processes them, and unreadable files are dropped. The
transformations do not shuffle, and they pass other columns through. Those that produce a new
signal return it as a decoded clip, with a few metrics describing the change.

An output signal longer than ``PIECE_SAMPLES`` is split into chunks, one per row, each with its
``first_sample`` offset and the metrics of the full signal. A signal that would exceed the maximum
row size, e.g. due to a corrupt sample rate, yields a single row whose ``reason`` is ``too_large``.

The peak frequency of a multi-chunk signal is the only metric a single task cannot compute. The
effects leave it null, and ``fill_peak_frequencies`` computes it by shuffling only those signals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillgate import schemas, storage
from tillgate.functions import signals, spectra, streams
from tillgate.functions.columns import expand_array_column
from tillgate.functions.moments import Moments
from tillgate.functions.streams import Signal
from tillgate.operators import peaks
from tillgate.schemas import BINARY, DOUBLE, INT, LONG, STRING
from tillgate.sources.recordings import (
    MAX_ROW_SAMPLES,
    PIECE_SAMPLES,
    Recording,
    serialize_signal_pieces,
    read_wav,
)
from tillgate.tasks import flat_map_rows

VOICE_SAMPLE_RATE = 16_000
PITCH_SHIFT_SEMITONES = 2
TIME_STRETCH_RATE = 0.85
NOISE_STDDEV = 0.008
NOISE_SEED = 42

AUGMENTATIONS = ("original", "pitch_shift", "time_stretch", "background_noise")

MFCC = tuple(
    f"mfcc_{i}_{statistic}"
    for i in range(spectra.CEPSTRAL_COEFFICIENTS)
    for statistic in ("mean", "std")
)
ROLLOFF = ("spectral_rolloff_mean", "spectral_rolloff_std")
LOUDNESS = ("rms_energy_mean", "rms_energy_std")
VOICE_INPUTS = (*MFCC, *ROLLOFF, *LOUDNESS, "zcr_mean", "spectral_centroid_mean")

FILE_METADATA_FIELDS = {
    "bits": INT,
    "sample_rate": INT,
    "channels": INT,
    "n_samples": LONG,
    "peak": DOUBLE,
}

_OUTPUT_CLIP_FIELDS = {
    "sample_rate": INT,
    "n_samples": LONG,
    "rms": DOUBLE,
    "peak": DOUBLE,
    "first_sample": LONG,
    "samples": BINARY,
}
_PEAK_FREQUENCY_FIELDS = {"source_peak_hz": DOUBLE, "peak_hz": DOUBLE}


class _SignalTooLargeError(Exception):
    """Raised when a signal would exceed the maximum number of samples per row."""


def _map_clips(
    clips: DataFrame,
    func: Callable[..., Iterable[tuple]],
    output_fields: dict[str, DataType],
    extra_inputs: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Apply ``func(recording, *extra_inputs)`` to each clip."""

    def process_samples(
        sample_bytes: bytes | None, rate: int, *extra_args: object
    ) -> Iterable[tuple]:
        return func(Recording(sample_bytes, rate), *extra_args) if sample_bytes else ()

    def process_file(file_bytes: bytes | None, *extra_args: object) -> Iterable[tuple]:
        recording = read_wav(file_bytes)
        return func(recording, *extra_args) if recording else ()

    if "samples" in clips.columns:
        payload_columns = ["samples", "sample_rate"]
        process_row = process_samples
    else:
        payload_columns = ["file_bytes"]
        process_row = process_file
    schema = schemas.table(**output_fields)
    return flat_map_rows(
        clips,
        [*payload_columns, *extra_inputs],
        process_row,
        schema,
        drop=payload_columns,
        outer=outer,
    )


def _map_clips_with_size_check(
    clips: DataFrame,
    func: Callable[..., Iterable[tuple]],
    output_fields: dict[str, DataType],
    extra_inputs: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Like ``_map_clips``, but an oversized clip yields null outputs and a ``reason``."""

    def try_process_clip(*args: object) -> Iterator[tuple]:
        try:
            yield from ((*row, None) for row in func(*args))
        except _SignalTooLargeError:
            yield *[None] * len(output_fields), "too_large"

    return _map_clips(
        clips,
        try_process_clip,
        {**output_fields, "reason": STRING},
        extra_inputs,
        outer,
    )


def _check_signal_length(signal: Signal) -> Signal:
    """Validate the signal's length before any samples are computed."""
    if signal.length > MAX_ROW_SAMPLES:
        raise _SignalTooLargeError
    return signal.settled()


def _resample_recording(source: Recording, rate: int) -> Signal:
    return _check_signal_length(
        streams.resample(source.signal, Fraction(rate, source.rate))
    )


def _pieces(signal: Signal, rate: int, *leading_values: object) -> Iterator[tuple]:
    """Yield one row per chunk of an output clip, each prefixed with ``leading_values``."""
    clip_metadata = *leading_values, rate, signal.length, *streams.levels(signal)
    return ((*clip_metadata, *chunk) for chunk in serialize_signal_pieces(signal))


def _find_peak_frequency(signal: Signal, rate: int) -> float | None:
    """Return the peak frequency of a single-chunk signal, or None for a longer one."""
    is_single_chunk = signal.length <= PIECE_SAMPLES
    return (
        signals.strongest_frequency(signal.array(), rate) if is_single_chunk else None
    )


def decode(clips: DataFrame) -> DataFrame:
    """Decode each clip into chunks of unmodified mono samples."""
    return _map_clips(
        clips, lambda source: _pieces(source.signal, source.rate), _OUTPUT_CLIP_FIELDS
    )


def fill_peak_frequencies(
    transformed_clips: DataFrame, source_clips: DataFrame
) -> DataFrame:
    """Fill the peak frequencies left null by an effect on ``source_clips``, joining on ``clip_id``.

    ``transformed_clips`` is scanned several times, so it should be materialized.
    """
    peak_frequencies = transformed_clips.filter("first_sample = 0").select(
        "clip_id", *_PEAK_FREQUENCY_FIELDS
    )
    missing_peaks = storage.snapshot(
        peak_frequencies.filter(F.isnull("source_peak_hz") | F.isnull("peak_hz"))
    )
    if missing_peaks.isEmpty():
        return transformed_clips

    def filter_clips_missing_peak(peak_column: str, clips: DataFrame) -> DataFrame:
        clip_ids = storage.prepare_lookup_table(
            missing_peaks.filter(F.isnull(peak_column)).select("clip_id")
        )
        return clips.join(clip_ids, "clip_id", "semi")

    chunks_by_column = {
        "source_peak_hz": decode(
            filter_clips_missing_peak("source_peak_hz", source_clips)
        ),
        "peak_hz": filter_clips_missing_peak("peak_hz", transformed_clips),
    }
    filled_clips = transformed_clips
    for peak_column, chunks in chunks_by_column.items():
        peak_lookup = storage.prepare_lookup_table(
            peaks.strongest_frequencies(chunks).toDF("clip_id", "_hz")
        )
        filled_clips = filled_clips.join(peak_lookup, "clip_id", "left").withColumn(
            peak_column, F.coalesce(peak_column, "_hz")
        )
        filled_clips = filled_clips.select(transformed_clips.columns)
    return filled_clips


def resample(clips: DataFrame, rate: int = VOICE_SAMPLE_RATE) -> DataFrame:
    """Resample each clip to ``rate``, removing frequencies above Nyquist to prevent aliasing.

    A long output upsampled to several times the source rate has the source's spectrum, so the
    source's peak frequency is reused.
    """

    def resample_clip(source: Recording) -> Iterator[tuple]:
        result = _resample_recording(source, rate).settled(PIECE_SAMPLES)
        source_peak_hz = peak_hz = _find_peak_frequency(source.signal, source.rate)
        if rate != source.rate and result.length <= max(
            PIECE_SAMPLES, 2 * source.length
        ):
            peak_hz = _find_peak_frequency(result, rate)
        return _pieces(result, rate, source.rate, source_peak_hz, peak_hz)

    return _map_clips_with_size_check(
        clips,
        resample_clip,
        {"source_rate": INT, **_PEAK_FREQUENCY_FIELDS, **_OUTPUT_CLIP_FIELDS},
    )


def pitch_shift(
    clips: DataFrame, semitones: float = PITCH_SHIFT_SEMITONES
) -> DataFrame:
    """Raise the pitch of each clip by ``semitones``, preserving its length and timing."""

    def shift_clip(recording: Recording) -> Iterator[tuple]:
        source = recording.signal.settled()
        rate = recording.rate
        result = streams.pitch_shift(source, semitones).settled(PIECE_SAMPLES)
        source_rms, _ = streams.levels(source)
        return _pieces(
            result,
            rate,
            source_rms,
            _find_peak_frequency(source, rate),
            _find_peak_frequency(result, rate),
        )

    return _map_clips_with_size_check(
        clips,
        shift_clip,
        {"source_rms": DOUBLE, **_PEAK_FREQUENCY_FIELDS, **_OUTPUT_CLIP_FIELDS},
    )


def time_stretch(clips: DataFrame, speed: float = TIME_STRETCH_RATE) -> DataFrame:
    """Change the speed of each clip, preserving its pitch."""

    def stretch_clip(recording: Recording) -> Iterator[tuple]:
        source = recording.signal.settled()
        rate = recording.rate
        result = streams.time_stretch(source, speed).settled(PIECE_SAMPLES)
        last_loud_indices = streams.last_loud(source), streams.last_loud(result)
        return _pieces(
            result,
            rate,
            *last_loud_indices,
            _find_peak_frequency(source, rate),
            _find_peak_frequency(result, rate),
        )

    output_fields = {
        "source_last_loud": LONG,
        "last_loud": LONG,
        **_PEAK_FREQUENCY_FIELDS,
        **_OUTPUT_CLIP_FIELDS,
    }
    return _map_clips_with_size_check(clips, stretch_clip, output_fields)


def fix_length(clips: DataFrame, seconds: float = 2.0) -> DataFrame:
    """Truncate or zero-pad the end of each clip to a fixed duration."""

    def pad_or_truncate(source: Recording) -> Iterator[tuple]:
        result = _check_signal_length(
            streams.slice_signal(source.signal, max(1, round(seconds * source.rate)))
        )
        excess_samples = source.length - result.length
        return _pieces(
            result, source.rate, max(excess_samples, 0), max(-excess_samples, 0)
        )

    return _map_clips_with_size_check(
        clips, pad_or_truncate, {"dropped": LONG, "padded": LONG, **_OUTPUT_CLIP_FIELDS}
    )


def add_noise(
    clips: DataFrame, stddev: float = NOISE_STDDEV, seed: int = NOISE_SEED
) -> DataFrame:
    """Add unclipped Gaussian noise that is deterministic for a given seed and ``clip_id``."""

    def add_clip_noise(source: Recording, clip_id: int) -> Iterator[tuple]:
        result = streams.add_noise(source.signal, stddev, seed, clip_id).settled()
        noise_moments = sum(
            map(Moments.of, streams.subtract_signals(result, source.signal).blocks()),
            Moments(),
        )
        return _pieces(result, source.rate, noise_moments.mean, noise_moments.deviation)

    output_fields = {"noise_mean": DOUBLE, "noise_std": DOUBLE, **_OUTPUT_CLIP_FIELDS}
    return _map_clips_with_size_check(clips, add_clip_noise, output_fields, ["clip_id"])


def generate_variants(original: Signal, clip_id: int) -> Iterator[tuple[str, Signal]]:
    """Yield ``(name, signal)`` for the four augmentations, each the same length as the original.

    A failed pitch shift or time stretch yields the original, with ``_fallback`` added to the name.
    """
    original = original.analysed()
    effects = {
        "pitch_shift": lambda: streams.pitch_shift(original, PITCH_SHIFT_SEMITONES),
        "time_stretch": lambda: streams.time_stretch(original, TIME_STRETCH_RATE),
    }
    yield "original", original
    for name, effect in effects.items():
        try:
            variant = streams.slice_signal(effect(), original.length).settled()
            is_valid = all(np.isfinite(block).all() for block in variant.blocks())
        except (ArithmeticError, ValueError):
            is_valid = False
        yield (name, variant) if is_valid else (f"{name}_fallback", original)
    yield "background_noise", streams.add_noise(
        original, NOISE_STDDEV, NOISE_SEED, clip_id
    )


def augment(clips: DataFrame) -> DataFrame:
    """Generate each clip's augmentations at 16 kHz, with their RMS difference from the original."""

    def augment_clip(source: Recording, clip_id: int) -> Iterator[tuple]:
        original = _resample_recording(source, VOICE_SAMPLE_RATE)
        for name, variant in generate_variants(original, clip_id):
            change_rms, _ = streams.levels(streams.subtract_signals(variant, original))
            yield from _pieces(variant, VOICE_SAMPLE_RATE, name, change_rms)

    output_fields = {
        "augmentation": STRING,
        "change_rms": DOUBLE,
        **_OUTPUT_CLIP_FIELDS,
    }
    return _map_clips_with_size_check(clips, augment_clip, output_fields, ["clip_id"])


def mel_spectrogram(clips: DataFrame, n_mels: int = 64) -> DataFrame:
    """Return one row per clip, ``frame`` and ``band``, with ``db`` relative to the clip's peak."""

    def compute_spectrogram(source: Recording) -> Iterator[tuple]:
        for block_index, levels in enumerate(
            spectra.mel_spectrogram(source.signal, source.rate, n_mels)
        ):
            yield block_index * streams.FRAMES_PER_BLOCK, levels.ravel()

    spectrograms = _map_clips(
        clips, compute_spectrogram, {"_first": INT, "_levels": ArrayType(DOUBLE)}
    )
    return spectrograms.select(
        "*", F.posexplode("_levels").alias("_cell", "db")
    ).select(
        *spectrograms.drop("_first", "_levels").columns,
        (F.col("_first") + (F.col("_cell") / n_mels).cast("int")).alias("frame"),
        (F.col("_cell") % n_mels).alias("band"),
        "db",
    )


def waveform_envelope(clips: DataFrame, block_size: int = 512) -> DataFrame:
    """Return one row per clip and ``block`` of samples, with its ``start_seconds`` and ``peak``."""

    def compute_block_peaks(source: Recording) -> Iterator[tuple]:
        amplitude_chunks = map(np.abs, source.signal.cut(block_size * 2**10))
        block_peaks = [
            np.maximum.reduceat(chunk, np.arange(0, len(chunk), block_size))
            for chunk in amplitude_chunks
        ]
        yield source.rate, np.concatenate(block_peaks)

    envelopes = _map_clips(
        clips.drop("peak"),
        compute_block_peaks,
        {"_rate": INT, "_peaks": ArrayType(DOUBLE)},
    )
    start_seconds = F.col("block").cast("long") * block_size / F.col("_rate")
    return envelopes.select("*", F.posexplode("_peaks").alias("block", "peak")).select(
        *envelopes.drop("_rate", "_peaks").columns,
        "block",
        start_seconds.alias("start_seconds"),
        "peak",
    )


def mfcc_stats(clips: DataFrame) -> DataFrame:
    """Compute each clip's timbre features: the mean and standard deviation of 13 MFCCs."""
    return _map_clips(
        clips,
        lambda source: [spectra.mfcc_stats(source.signal, source.rate)],
        dict.fromkeys(MFCC, DOUBLE),
    )


def spectral_shape(clips: DataFrame) -> DataFrame:
    """Compute each clip's brightness features: spectral roll-off and centroid."""
    return _map_clips(
        clips,
        lambda source: [spectra.spectral_shape(source.signal, source.rate)],
        dict.fromkeys((*ROLLOFF, "spectral_centroid_mean"), DOUBLE),
    )


def frame_energy(clips: DataFrame) -> DataFrame:
    """Compute each clip's frame count, RMS energy statistics and mean zero-crossing rate."""
    return _map_clips(
        clips,
        lambda source: [
            (
                1 + source.length // streams.HOP_LENGTH,
                *spectra.frame_energy(source.signal),
            )
        ],
        {"n_frames": INT, **dict.fromkeys((*LOUDNESS, "zcr_mean"), DOUBLE)},
    )


def filter_readable_clips(clips: DataFrame) -> DataFrame:
    """Keep clips usable for voice feature extraction, replacing the audio with ``n_samples``."""

    def count_samples(source: Recording) -> Iterator[tuple]:
        if source.length * VOICE_SAMPLE_RATE <= MAX_ROW_SAMPLES * source.rate:
            yield (source.length,)

    return _map_clips(clips, count_samples, {"n_samples": LONG})


def extract_voice_vectors(
    clips: DataFrame, augmented: bool = False, described: bool = False
) -> DataFrame:
    """Extract a 32-feature ``voice_vector`` at 16 kHz per clip and ``augmentation``.

    Samples are streamed through decoding, effects and feature extraction, so a full signal is never
    held in memory. ``described`` adds the ``FILE_METADATA_FIELDS``. An unreadable or oversized clip
    yields one row with nulls in these columns.
    """

    def extract_clip_vectors(
        source: Recording, clip_id: int | None = None
    ) -> Iterator[tuple]:
        original = _resample_recording(source, VOICE_SAMPLE_RATE)
        file_metadata = ()
        if described:
            _, peak = streams.levels(source.signal)
            file_metadata = (
                source.bits,
                source.rate,
                source.channels,
                source.length,
                peak,
            )
        for name, signal in (
            generate_variants(original, clip_id)
            if augmented
            else [("original", original)]
        ):
            yield name, spectra.voice_vector(signal, VOICE_SAMPLE_RATE), *file_metadata

    output_fields = {"augmentation": STRING, "voice_vector": ArrayType(DOUBLE)}
    output_fields |= FILE_METADATA_FIELDS if described else {}
    return _map_clips_with_size_check(
        clips,
        extract_clip_vectors,
        output_fields,
        ["clip_id"] if augmented else [],
        outer=True,
    )


def extract_voice_features(
    clips: DataFrame, augmented: bool = False, described: bool = False
) -> DataFrame:
    """Return the output of ``extract_voice_vectors`` with one column per feature."""
    return expand_array_column(
        extract_voice_vectors(clips, augmented, described), "voice_vector", VOICE_INPUTS
    )
