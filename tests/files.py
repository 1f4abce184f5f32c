"""Encoders that generate image, audio and spreadsheet test files with known content."""

import io
import struct
import uuid
import wave
import zipfile
import zlib
from xml.sax.saxutils import escape

import numpy as np

_PNG_COLOR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}
_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_noise_image(height, width, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def png(samples, palette=None, extra_chunks=()):
    """Encode (height, width, channels) samples as PNG, cycling through the five scanline filters."""
    height, width, channels = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictions = [0 * left, left, up, (left + up) // 2, paeth]
    scanlines = b"".join(
        bytes([y % 5]) + (samples[y] - predictions[y % 5][y]).astype(np.uint8).tobytes()
        for y in range(height)
    )
    color_type = _PNG_COLOR_TYPES[channels] if palette is None else 3
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)),
        *([] if palette is None else [(b"PLTE", palette.tobytes())]),
        *extra_chunks,
        (b"IDAT", zlib.compress(scanlines)),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + tag
        + data
        + struct.pack(">I", zlib.crc32(tag + data))
        for tag, data in chunks
    )


def bmp(rgb, top_down=False):
    height, width, _ = rgb.shape
    rows = rgb if top_down else rgb[::-1]
    data = b"".join(row[:, ::-1].tobytes() + bytes(width % 4) for row in rows)
    signed_height = -height if top_down else height
    info_header = struct.pack(
        "<IiiHHIIiiII", 40, width, signed_height, 1, 24, 0, len(data), 0, 0, 0, 0
    )
    return b"BM" + struct.pack("<III", 54 + len(data), 0, 54) + info_header + data


def encode_jpeg(blocks, progressive=False):
    """Encode (rows, columns, 1 or 3) greyscale or YCbCr values as a JPEG of solid 8 x 8 blocks."""
    rows, columns, channels = blocks.shape
    bits = ""
    for dc_diff in np.diff(
        blocks.reshape(-1, channels).astype(int), axis=0, prepend=128
    ).flat:
        size = int(abs(dc_diff)).bit_length()
        value_bits = (
            f"{dc_diff if dc_diff > 0 else dc_diff + 2**size - 1:0{size}b}"
            if size
            else ""
        )
        bits += f"{size:04b}{value_bits}" + ("" if progressive else "0")
    bits += "1" * (-len(bits) % 8)
    components = range(1, channels + 1)
    scan_params = bytes([0, 0 if progressive else 63, 0])
    segments = [
        (0xDB, bytes([0] + [8] * 64)),
        (
            0xC2 if progressive else 0xC0,
            struct.pack(">BHHB", 8, 8 * rows, 8 * columns, channels)
            + b"".join(bytes([n, 0x11, 0]) for n in components),
        ),
        (0xC4, bytes([0x00, 0, 0, 0, 12] + [0] * 12 + list(range(12)))),
        (0xC4, bytes([0x10, 1] + [0] * 15 + [0])),
        (
            0xDA,
            bytes([channels])
            + b"".join(bytes([n, 0]) for n in components)
            + scan_params,
        ),
    ]
    header = b"".join(
        struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data
        for marker, data in segments
    )
    scan = int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\x00")
    return b"\xff\xd8" + header + scan + b"\xff\xd9"


def make_sine_wave(frequency_hz, seconds=1.0, rate=16_000, amplitude=0.5):
    return amplitude * np.sin(
        2 * np.pi * frequency_hz * np.arange(round(seconds * rate)) / rate
    )


def wav(signal, rate=16_000, bits=16):
    """Encode samples in [-1, 1), shaped (frames,) or (frames, channels), as PCM WAV."""
    pcm = np.rint(signal * 2 ** (bits - 1)).astype("<i4") + (128 if bits == 8 else 0)
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as file:
        file.setparams(
            (signal.shape[1] if signal.ndim > 1 else 1, bits // 8, rate, 0, "NONE", "")
        )
        file.writeframes(pcm.reshape(-1, 1).view(np.uint8)[:, : bits // 8].tobytes())
    return buffer.getvalue()


def encode_float_wav(signal, rate=16_000, bits=32, extensible=False):
    """Encode samples of any amplitude as float WAV, with an odd-length chunk before the data."""
    channels = signal.shape[1] if signal.ndim > 1 else 1
    format_tag = 0xFFFE if extensible else 3
    block_align = channels * bits // 8
    header = struct.pack(
        "<HHIIHH", format_tag, channels, rate, rate * block_align, block_align, bits
    )
    if extensible:
        guid = uuid.UUID("00000003-0000-0010-8000-00aa00389b71")
        header += struct.pack("<HHI", 22, bits, 0) + guid.bytes_le
    chunks = {
        b"fmt ": header,
        b"note": b"odd",
        b"data": signal.astype(f"<f{bits // 8}").tobytes(),
    }
    body = b"".join(
        chunk_id + struct.pack("<I", len(data)) + data + bytes(len(data) % 2)
        for chunk_id, data in chunks.items()
    )
    return b"RIFF" + struct.pack("<I", len(body) + 4) + b"WAVE" + body


def _cell(address, value):
    if isinstance(value, tuple):
        return f'<c r="{address}" t="{value[0]}">{value[1]}</c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def _build_sheet_xml(rows):
    xml_rows = (
        f'<row r="{n}">{"".join(_cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row))}</row>'
        for n, row in enumerate(rows, 1)
        if row
    )
    return f"<worksheet {_SHEET_NAMESPACE}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>"


def xlsx(rows, shared=()):
    """Encode rows of numbers, strings, None or (cell type, XML) tuples as an XLSX workbook.

    The data is on the first tab, which is stored as the last worksheet in the archive.
    """
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared)
    parts = {
        "xl/worksheets/sheet1.xml": _build_sheet_xml([["notes"], ["not the data"]]),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows),
        "xl/sharedStrings.xml": f"<sst {_SHEET_NAMESPACE}>{shared_strings_xml}</sst>",
        "xl/workbook.xml": (
            f'<workbook {_SHEET_NAMESPACE} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
            '<sheet name="data" sheetId="2" r:id="b"/><sheet name="notes" sheetId="1" r:id="a"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_tree(root, files):
    """Write each file to its relative path under ``root`` and return the root path."""
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)
