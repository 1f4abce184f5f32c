"""Decode WAV bytes to mono samples. Integer PCM is scaled to [-1, 1); floats are left unscaled.

A decoded clip has ``sample_rate`` and ``samples``: little-endian 32-bit floats packed into bytes.
Parquet encodes array columns element by element, which would cost more than most of the processing.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate import schemas
from tillgate.functions import signals, streams
from tillgate.functions.streams import Signal
from tillgate.schemas import BINARY, DOUBLE, INT, LONG
from tillgate.sources.media_files import VOICE_CLIPS, content_if_valid_path, file_status
from tillgate.tasks import flat_map_rows

# Maximum samples in a 2 GiB Spark row, leaving room for other columns: 9.3 hours at 16 kHz.
MAX_ROW_SAMPLES = (2**31 - 2**20) // 4
# Signals longer than this are split across multiple rows.
PIECE_SAMPLES = 2**22

# WAV format tags. An extensible header stores the actual tag in a GUID with the suffix below.
INTEGER = 0x0001
FLOAT = 0x0003
EXTENSIBLE = 0xFFFE
SUBFORMAT_GUID_SUFFIX = bytes.fromhex("0000 0000 1000 8000 00aa 0038 9b71")
_SAMPLE_BITS = {INTEGER: (8, 16, 24, 32), FLOAT: (32, 64)}

_SCAN_SCHEMA = schemas.table(
    sample_rate=INT,
    channels=INT,
    n_samples=LONG,
    rms=DOUBLE,
    peak=DOUBLE,
    first_sample=LONG,
    samples=BINARY,
)


@dataclass(frozen=True)
class Recording:
    """Raw interleaved audio samples. The defaults describe a decoded clip (mono float32)."""

    data: bytes | memoryview
    rate: int
    channels: int = 1
    bits: int = 32
    encoding: int = FLOAT

    @property
    def length(self) -> int:
        """The number of samples per channel."""
        return len(self.data) // (self.channels * self.bits // 8)

    @property
    def signal(self) -> Signal:
        """The mono downmix (mean of all channels), decoded one block at a time."""
        step = max(1, streams.BLOCK_SAMPLES // self.channels)
        ones = np.ones(self.channels)

        def iter_blocks() -> Iterator[np.ndarray]:
            for start in range(0, self.length, step):
                values = self.by_channel(start, start + step)
                yield (
                    values @ ones / self.channels if self.channels > 1 else values[:, 0]
                )

        return Signal(self.length, iter_blocks)

    @property
    def samples(self) -> np.ndarray:
        """The entire ``signal`` as a single array."""
        return self.signal.array()

    def by_channel(self, start: int, stop: int) -> np.ndarray:
        """Return the scaled samples in ``[start, stop)`` with shape (samples, channels)."""
        width = self.bits // 8
        data = self.data[start * width * self.channels : stop * width * self.channels]
        if self.encoding == FLOAT:
            return (
                np.frombuffer(data, f"<f{width}")
                .astype(np.float64)
                .reshape(-1, self.channels)
            )
        if width == 1:
            values = np.frombuffer(data, np.uint8) - 128.0
        elif width == 3:
            # Read each 24-bit sample and its preceding byte as an int32, then shift to sign-extend.
            values = np.ndarray(len(data) // 3, "<i4", b"\0" + data, strides=3) >> 8
        else:
            values = np.frombuffer(data, f"<i{width}")
        return (values / 2.0 ** (self.bits - 1)).reshape(-1, self.channels)


def read_wav(content: bytes | None) -> Recording | None:
    """Parse an integer PCM or floating-point WAV file with a standard or extensible header.

    Returns None if the format is unsupported, the data is empty or truncated, or any sample is NaN
    or infinite. Values outside the float32 range are treated as infinite.
    """
    chunks = dict(_iter_riff_chunks(memoryview(content or b"")))
    header = chunks.get(b"fmt ", b"")
    data = chunks.get(b"data", b"")
    if len(header) < 16:
        return None
    encoding, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", header)
    if encoding == EXTENSIBLE and header[26:40] == SUBFORMAT_GUID_SUFFIX:
        [encoding] = struct.unpack_from("<H", header, 24)
    width = -(-bits // 8)
    if (
        8 * width not in _SAMPLE_BITS.get(encoding, ())
        or not channels
        or not 0 < rate < 2**31
    ):
        return None
    frames = data[: len(data) - len(data) % (channels * width)]
    if (
        not frames
        or encoding == FLOAT
        and not _are_finite(np.frombuffer(frames, f"<f{width}"))
    ):
        return None
    return Recording(frames, rate, channels, 8 * width, encoding)


def _iter_riff_chunks(buffer: memoryview) -> Iterator[tuple[bytes, memoryview]]:
    """Yield the ID and payload of each complete RIFF chunk, up to and including ``data``."""
    if buffer[:4] != b"RIFF" or buffer[8:12] != b"WAVE":
        return
    remaining = buffer[12 : 8 + int.from_bytes(buffer[4:8], "little")]
    chunk_id = None
    while len(remaining) >= 8 and chunk_id != b"data":
        chunk_id, size = struct.unpack_from("<4sI", remaining)
        if 8 + size <= len(remaining):
            yield chunk_id, remaining[8 : 8 + size]
        remaining = remaining[8 + size + size % 2 :]


def _are_finite(values: np.ndarray) -> bool:
    limit = np.finfo(np.float32).max
    return bool(-limit <= values.min() and values.max() <= limit)


def _scan_recording(content: bytes | None) -> Iterator[tuple]:
    if recording := read_wav(content):
        signal = recording.signal.settled()
        metadata = (
            recording.rate,
            recording.channels,
            signal.length,
            *streams.levels(signal),
        )
        yield from ((*metadata, *chunk) for chunk in serialize_signal_pieces(signal))


def serialize_signal_pieces(signal: Signal) -> Iterator[tuple[int, bytes]]:
    """Split a signal into chunks and yield a ``(first_sample, samples)`` row for each."""
    for index, chunk in enumerate(signal.cut(PIECE_SAMPLES)):
        yield index * PIECE_SAMPLES, signals.to_bytes(chunk)


def scan_recordings(files_df: DataFrame) -> DataFrame:
    """Add labels and ``status`` to every upload, plus decoded samples for those that are ``ok``.

    Long recordings span multiple rows. Every upload has one row where ``first_sample`` is 0.
    """
    labelled_df = VOICE_CLIPS.label(files_df).withColumn(
        "file_bytes", content_if_valid_path()
    )
    decoded_df = flat_map_rows(
        labelled_df,
        ["file_bytes"],
        _scan_recording,
        _SCAN_SCHEMA,
        drop=["file_bytes"],
        outer=True,
    )
    status = file_status(F.col("sample_rate"))
    return decoded_df.withColumn("status", status).fillna(0, "first_sample")
