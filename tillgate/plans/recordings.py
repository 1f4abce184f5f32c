"""Decode, transform, augment and extract features from member voice recordings.

Jobs that produce audio write it to a table and return summary statistics without the samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillgate.operators import audio
from tillgate.sources.media_files import VOICE_CLIPS, read_media
from tillgate.sources.recordings import scan_recordings
from tillgate.workspace import Workspace

__all__ = [
    "audio_add_noise",
    "audio_augment",
    "audio_fix_length",
    "audio_pitch_shift",
    "audio_resample",
    "audio_scan",
    "audio_time_stretch",
    "frame_energy",
    "mel_spectrogram",
    "mfcc_stats",
    "spectral_shape",
    "waveform_envelope",
]

_PEAK_FREQUENCY_COLUMNS = ("source_peak_hz", "peak_hz")


def read_enrolment_clips(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the ID, ``extra_columns`` and bytes of clips whose paths match the expected layout."""
    files_df = VOICE_CLIPS.expected(read_media(spark, data_dir, VOICE_CLIPS))
    return files_df.select("clip_id", *extra_columns, "file_bytes")


def _read_labelled_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_enrolment_clips(spark, data_dir, "member", "phrase")


def _store(
    workspace: Workspace,
    table_name: str,
    clips_df: DataFrame,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Write clips to a table, quarantine oversized ones and return one row per remaining clip.

    If ``source_df`` is given, also fill in the peak frequencies of long clips.
    """
    stored_df = workspace.write_table(table_name, clips_df)
    workspace.quarantine(
        table_name, stored_df.select("clip_id", "member", "phrase", "reason").dropna()
    )
    result_df = (
        stored_df
        if source_df is None
        else audio.fill_peak_frequencies(stored_df, source_df)
    )
    return result_df.filter("first_sample = 0")


def audio_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Decode the recordings, or those in directory ``tree``, to mono and flag invalid files."""
    scanned_df = scan_recordings(read_media(spark, data_dir, VOICE_CLIPS, tree))
    stored_df = Workspace.at(spark, output_dir).write_table("decoded_clips", scanned_df)
    stat_columns = ("sample_rate", "channels", "n_samples", "peak", "rms")
    uploads_df = stored_df.filter("first_sample = 0")
    return uploads_df.select("clip_id", "member", "phrase", "status", *stat_columns)


def audio_resample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample each recording to 16 kHz without aliasing."""
    workspace = Workspace.at(spark, output_dir)
    source_df = _read_labelled_clips(spark, data_dir)
    stored_df = _store(
        workspace, "resampled_clips", audio.resample(source_df), source_df
    )
    return stored_df.select(
        "clip_id", "source_rate", "n_samples", *_PEAK_FREQUENCY_COLUMNS, "rms"
    )


def audio_pitch_shift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pitch-shift each recording up by two semitones without changing its duration."""
    workspace = Workspace.at(spark, output_dir)
    source_df = _read_labelled_clips(spark, data_dir)
    stored_df = _store(
        workspace, "shifted_clips", audio.pitch_shift(source_df), source_df
    )
    return stored_df.select(
        "clip_id", "n_samples", *_PEAK_FREQUENCY_COLUMNS, "source_rms", "rms"
    )


def audio_time_stretch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Time-stretch each recording to 0.85x speed without changing its pitch."""
    workspace = Workspace.at(spark, output_dir)
    source_df = _read_labelled_clips(spark, data_dir)
    stored_df = _store(
        workspace, "stretched_clips", audio.time_stretch(source_df), source_df
    )
    return stored_df.select(
        "clip_id",
        "n_samples",
        *_PEAK_FREQUENCY_COLUMNS,
        "source_last_loud",
        "last_loud",
    )


def audio_fix_length(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate or pad each recording to two seconds."""
    clips_df = audio.fix_length(_read_labelled_clips(spark, data_dir))
    stored_df = _store(Workspace.at(spark, output_dir), "fixed_length_clips", clips_df)
    return stored_df.select("clip_id", "n_samples", "dropped", "padded", "rms", "peak")


def audio_add_noise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add reproducible background noise to each recording."""
    clips_df = audio.add_noise(_read_labelled_clips(spark, data_dir))
    stored_df = _store(Workspace.at(spark, output_dir), "noisy_clips", clips_df)
    return stored_df.select("clip_id", "n_samples", "noise_mean", "noise_std", "rms")


def audio_augment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add pitch-shifted, time-stretched and noisy variants of each recording, all at 16 kHz."""
    clips_df = audio.augment(_read_labelled_clips(spark, data_dir))
    stored_df = _store(Workspace.at(spark, output_dir), "clip_variants", clips_df)
    return stored_df.select(
        "clip_id", "augmentation", "member", "phrase", "n_samples", "rms", "change_rms"
    )


def mel_spectrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's 64-band mel spectrogram in dB relative to its peak."""
    return audio.mel_spectrogram(read_enrolment_clips(spark, data_dir))


def waveform_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's peak amplitude per 512 samples, for waveform plots."""
    return audio.waveform_envelope(read_enrolment_clips(spark, data_dir))


def mfcc_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of 13 MFCCs for each recording."""
    return audio.mfcc_stats(read_enrolment_clips(spark, data_dir))


def spectral_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each recording's spectral roll-off and centroid."""
    return audio.spectral_shape(read_enrolment_clips(spark, data_dir))


def frame_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each recording's frame-level energy and zero-crossing rate."""
    return audio.frame_energy(read_enrolment_clips(spark, data_dir))
