"""Vectorised tokenisation and hashing of text batches, computed on UTF-8 bytes within a task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size so the arrays stay in the CPU cache.
SLICE_BYTES = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers."""
    return mix64(
        first.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
        + second.astype(np.uint64, copy=False)
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes; window i starts at index i."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[shift : shift + num_windows]
    return mix64(window_hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def index_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its group: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def find(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes and return the indices of the matches in ``hashes`` and ``sorted_hashes``."""
    # Most lookups miss, so prefilter on the low bits to avoid the binary search.
    low_bit_mask = np.uint64(2 ** (len(sorted_hashes).bit_length() + 4) - 1)
    prefilter = np.zeros(low_bit_mask + 1, bool)
    prefilter[sorted_hashes & low_bit_mask] = True
    candidates = np.flatnonzero(prefilter[(hashes & low_bit_mask).view(np.int64)])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, hashes[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into slices of about ``target_bytes``, keeping each text whole."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = find_run_starts(counts_to_offsets(lengths)[:-1] // target_bytes).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows to about ``max_bytes`` of ``text`` each, keeping every text whole."""
    pending, pending_bytes = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = counts_to_offsets(np.maximum(lengths, -(-max_bytes // max_rows)))
        start = 0
        while start < len(batch):
            end = min(
                int(offsets.searchsorted(offsets[start] + max_bytes - pending_bytes)),
                len(batch),
            )
            pending.append(batch[start:end])
            pending_bytes = pending_bytes + offsets[end] - offsets[start]
            start = end
            if pending_bytes >= max_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in a batch; spans ``offsets[i]:offsets[i + 1]`` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBatch:
    """Texts in one byte array, each followed by ``padding`` newlines. Nulls count as empty."""

    def __init__(self, texts: pa.Array, padding: int = 1) -> None:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        self.raw = (b"\n" * padding).join([*encoded, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.offsets = counts_to_offsets([len(text) + padding for text in encoded])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def is_space(self) -> np.ndarray:
        """Mask of ASCII whitespace bytes: spaces, tabs, line breaks and form feeds."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) < 5)

    @cached_property
    def is_continuation(self) -> np.ndarray:
        """Mask of UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    @cached_property
    def is_letter(self) -> np.ndarray:
        """Mask of bytes in letters, digits and rare symbols, excluding punctuation."""
        data = self.data
        mask = ((data | 0x20) - np.uint8(ord("a")) < 26) | (
            data - np.uint8(ord("0")) < 10
        )
        mask |= data >= 0x80
        # UTF-8 prefixes of the punctuation blocks U+0080-00BF, U+2000-203F and U+3000-303F.
        latin = np.flatnonzero(data == 0xC2)
        general = np.flatnonzero(data | 1 == 0xE3)
        general = general[data[general + 1] == 0x80]
        mask[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
            False
        )
        return mask

    def words(self) -> Spans:
        """Return the spans of whitespace-delimited tokens."""
        return self.runs(~self.is_space)

    def terms(self) -> Spans:
        """Return the spans of alphanumeric tokens."""
        return self.runs(self.is_letter)

    def terms_and_marks(self) -> Spans:
        """Return the spans of alphanumeric tokens and punctuation runs."""
        byte_classes = self.is_letter.view(np.uint8) + (~self.is_space).view(np.uint8)
        boundaries = find_run_starts(byte_classes)
        token_indices = np.flatnonzero(byte_classes[boundaries])
        return self.spans(boundaries[token_indices], boundaries[token_indices + 1])

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the spans of consecutive bytes set in ``mask``, which must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted byte ranges by text."""
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        blocks = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return combine_hashes(
                remaining, blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            )

        lengths = spans.ends - spans.starts
        hashes = hash_blocks(spans.starts, lengths)
        long_span_ids = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_span_ids] - 1) // 8
        span_ids = np.repeat(long_span_ids, extra_blocks)
        offsets = 8 * index_within_groups(extra_blocks) + 8
        np.add.at(
            hashes,
            span_ids,
            hash_blocks(spans.starts[span_ids] + offsets, lengths[span_ids] - offsets),
        )
        return hashes

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes set in ``mask`` for each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def char_positions(
        self, text_id: int | np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within their text."""
        start = self.offsets[text_id]
        continuations_before = self._continuations.searchsorted
        return (
            byte_offsets
            - start
            - (continuations_before(byte_offsets) - continuations_before(start))
        )

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.is_continuation)


def compile_byte_class(pattern: str) -> np.ndarray:
    """Build a byte lookup table for a regex character class that treats all non-ASCII alike."""
    return np.array(
        [re.fullmatch(pattern, chr(byte)) is not None for byte in range(256)]
    )


def encode_terms(
    texts: pa.Array, byte_class: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts with a ``compile_byte_class`` table and dictionary-encode the terms.

    Terms are ASCII-lowercased and compared bytewise. Returns the vocabulary, the vocabulary index
    of each token, and the token count of each text.
    """
    batch = TextBatch(pc.ascii_lower(texts))
    mask = byte_class[batch.data]
    runs = batch.runs(mask)
    buffers = [
        None,
        *map(
            pa.py_buffer, (counts_to_offsets(runs.ends - runs.starts), batch.data[mask])
        ),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(runs.starts), buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), runs.counts


def hash_ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each n-gram of ``width`` tokens within a single text."""
    window_hashes = hash_windows(hashes, width)
    start_text_ids = text_ids[: len(window_hashes)]
    in_same_text = start_text_ids == text_ids[width - 1 :]
    return window_hashes[in_same_text], start_text_ids[in_same_text]
