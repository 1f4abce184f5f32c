"""Substring deduplication using content-defined chunking.

A gear rolling hash is computed over each text, and a chunk starts at each local maximum of the
hash (Bjørner et al. 2010). Boundaries therefore depend only on nearby bytes, so a passage is
chunked the same way regardless of its position or earlier insertions. The first chunk with a given
digest is kept as the original, and sufficiently long runs of duplicate chunks are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType
from xxhash import xxh3_128_digest

from tillgate.llm import frames
from tillgate.llm.text import Spans, TextBatch, mix64, index_within_groups, slices
from tillgate.schemas import INT, LONG, STRING, table
from tillgate.session import ship_package

# A boundary is the maximum within this many bytes on either side, so chunks average twice this size.
CHUNK_WINDOW_RADIUS = 20
MAX_CHUNK_BYTES = 256
# Shorter duplicates are common phrases. A 50-word passage has over twice this in whole chunks.
MIN_SPAN_BYTES = 100

DEDUP_COLUMNS = table(
    text=STRING,
    removed_chars=LONG,
    removed_spans=ArrayType(table(start=LONG, end=LONG)),
)

_FORCED_CUT_MARGIN = 32
_GEAR_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)
# Only 96 bits of each digest are shuffled. The collision probability is 10^-5 for 10^12 chunks.
_CHUNK_SCHEMA = table(digest=LONG, digest_tail=INT, key=LONG, place=INT)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_span_bytes: int = MIN_SPAN_BYTES,
    window_radius: int = CHUNK_WINDOW_RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove substrings that already occur earlier in the same text or in a document with a lower id.

    Every row is returned with its deduplicated text, ``removed_chars``, and ``removed_spans`` as code
    point ranges in the original text (end exclusive). The edges of a duplicate are retained up to
    the nearest chunk boundaries. Null and empty texts are unchanged. Each row is a separate document,
    so a duplicate row loses its text like any other copy; null ids sort last. Time and memory are
    linear in the text length. Input columns with the same name as an added column are overwritten.

    Digests are aggregated map-side before the shuffle, so a passage shared by a third of the corpus
    costs one row per task. The texts are shuffled once, by document.
    """
    ship_package(docs.sparkSession)
    keyed_docs = frames.with_row_key(docs, id_col, [text_col])
    text = frames.field(text_col)
    chunk_index = F.col("place")

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                yield _get_distinct_chunks(
                    batch["key"][row_slice], batch["text"][row_slice], window_radius
                )

    original_bitmaps = (
        keyed_docs.select("key", frames.sanitize_utf8(text).alias("text"))
        .mapInArrow(extract_chunks, _CHUNK_SCHEMA)
        .groupBy("digest", "digest_tail")
        .agg(F.min("key").alias("key"), F.min_by("place", "key").alias("place"))
        # Build a per-document bitmap, in 64-bit words, marking which chunks are first occurrences.
        .groupBy("key", F.shiftright(chunk_index, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("word", "bits")).alias("originals"))
    )

    def deduplicate_texts(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        results = [
            _remove_duplicate_spans(
                texts[row_slice], bitmaps[row_slice], window_radius, min_span_bytes
            )
            for row_slice in slices(texts)
        ]
        return pa.concat_arrays(results)

    result = F.arrow_udf(deduplicate_texts, DEDUP_COLUMNS)(
        frames.sanitize_utf8(text), F.col("originals")
    )
    return frames.unpack_rows(
        keyed_docs.join(original_bitmaps, "key", "left").withColumn("result", result),
        {
            text_col: F.coalesce("result.text", text),
            "removed_chars": F.col("result.removed_chars"),
            "removed_spans": F.col("result.removed_spans"),
        },
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the 16-bit hashes ``h[i] = 2 * h[i - 1] + _GEAR_TABLE[data[i]]`` (16-byte window)."""
    hashes = _GEAR_TABLE[data]
    for exponent in range(_GEAR_BITS.bit_length() - 1):
        shift = 2**exponent
        hashes[shift:] += hashes[:-shift] << np.uint16(shift)
    return hashes


def chunks(
    texts: pa.Array, window_radius: int = CHUNK_WINDOW_RADIUS
) -> tuple[TextBatch, Spans]:
    """Split each text into chunks, at word boundaries where it has spaces and never mid-character."""
    # Neither the hash nor the local maximum search reaches across this gap, so chunk boundaries do
    # not depend on adjacent texts. The gap after the last text wraps around to precede the first.
    gap = max(window_radius, _GEAR_BITS)
    batch = TextBatch(texts, gap)
    text_ends = batch.offsets[1:] - gap
    scores = (
        compute_gear_hashes(np.concatenate([batch.data[-gap:], batch.data]))[
            gap:
        ].astype(np.int32)
        + 1
    )
    scores += (np.roll(batch.is_space, 1) & ~batch.is_space).astype(
        np.int32
    ) << _GEAR_BITS + 1
    scores *= ~batch.is_continuation
    scores[text_ends[:, None] + np.arange(gap)] = 0
    window_max = _sliding_window_max(np.pad(scores, window_radius), window_radius)
    is_boundary = (scores > window_max[: len(scores)]) & (
        scores >= window_max[window_radius + 1 :]
    )
    is_boundary[batch.offsets[:-1]] = is_boundary[text_ends] = True
    starts, ends = _get_chunk_bounds(is_boundary, text_ends)
    # Periodic text has no local maxima, so force boundaries at fixed intervals. Each moves back to the
    # highest nearby score, which is at the same offset in every period, so the chunks repeat too.
    interval = MAX_CHUNK_BYTES - _FORCED_CUT_MARGIN
    forced_counts = (ends - starts - 1) // interval
    forced_positions = (
        np.repeat(starts, forced_counts)
        + (index_within_groups(forced_counts) + 1) * interval
    )
    is_boundary[
        forced_positions
        - scores[forced_positions[:, None] - np.arange(_FORCED_CUT_MARGIN)].argmax(
            axis=1
        )
    ] = True
    return batch, batch.spans(*_get_chunk_bounds(is_boundary, text_ends))


def _get_chunk_bounds(
    is_boundary: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.delete(
        np.arange(len(boundaries)), np.searchsorted(boundaries, text_ends)
    )
    return boundaries[start_indices], boundaries[start_indices + 1]


def _sliding_window_max(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum of every ``width`` consecutive values, doubling the window each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.maximum(values[:-step], values[step:])
        current_width += step
    return values


def _get_distinct_chunks(
    keys: pa.Array, texts: pa.Array, window_radius: int
) -> pa.RecordBatch:
    """Return each text's distinct chunks with the index of their first occurrence."""
    batch, spans = chunks(texts, window_radius)
    bounds = zip(spans.starts.tolist(), spans.ends.tolist(), strict=True)
    digests = [xxh3_128_digest(batch.raw[start:end]) for start, end in bounds]
    first_indices = []
    for begin, end in pairwise(spans.offsets.tolist()):
        reversed_indices = range(end - 1, begin - 1, -1)
        first_indices.extend(
            dict(
                zip(reversed(digests[begin:end]), reversed_indices, strict=True)
            ).values()
        )
    first_indices = np.array(first_indices, np.int64)
    digest_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)[
        first_indices
    ]
    chunk_indices = index_within_groups(spans.counts)[first_indices].astype(np.int32)
    doc_keys = keys.take(spans.owners[first_indices])
    return pa.record_batch(
        [
            digest_halves[:, 0],
            digest_halves[:, 1].astype(np.int32),
            doc_keys,
            chunk_indices,
        ],
        _CHUNK_SCHEMA.names,
    )


def _remove_duplicate_spans(
    texts: pa.Array, original_bitmaps: pa.Array, window_radius: int, min_span_bytes: int
) -> pa.Array:
    """Remove duplicate spans and return ``DEDUP_COLUMNS``, with a null text for unchanged rows."""
    batch, spans = chunks(texts, window_radius)
    duplicates = _find_duplicate_spans(batch, spans, original_bitmaps, min_span_bytes)
    starts = batch.char_positions(duplicates.owners, duplicates.starts)
    ends = batch.char_positions(duplicates.owners, duplicates.ends)
    results = [(None, 0, [])] * len(batch)
    for doc_index in np.flatnonzero(duplicates.counts):
        doc_slice = slice(
            duplicates.offsets[doc_index], duplicates.offsets[doc_index + 1]
        )
        original_text = texts[doc_index].as_py()
        retained_ranges = zip(
            [0, *ends[doc_slice]], [*starts[doc_slice], len(original_text)], strict=True
        )
        deduped_text = "".join(
            original_text[start:end] for start, end in retained_ranges
        )
        results[doc_index] = (
            deduped_text,
            len(original_text) - len(deduped_text),
            list(zip(starts[doc_slice], ends[doc_slice], strict=True)),
        )
    return pa.array(results, to_arrow_type(DEDUP_COLUMNS))


def _find_duplicate_spans(
    batch: TextBatch, spans: Spans, original_bitmaps: pa.Array, min_bytes: int
) -> Spans:
    """Merge adjacent duplicate chunks and return the spans of at least ``min_bytes``."""
    word_indices, bits = (
        column.to_numpy() for column in original_bitmaps.flatten().flatten()
    )
    doc_indices = np.repeat(
        np.arange(len(batch)), original_bitmaps.value_lengths().fill_null(0)
    )
    is_original = np.unpackbits(bits.view(np.uint8), bitorder="little")
    entry_indices, bit_indices = np.divmod(np.flatnonzero(is_original), 64)
    is_duplicate = np.ones(len(spans.starts), bool)
    is_duplicate[
        spans.offsets[doc_indices[entry_indices]]
        + 64 * word_indices[entry_indices]
        + bit_indices
    ] = False
    starts = spans.starts[is_duplicate]
    ends = spans.ends[is_duplicate]
    merge_indices = np.flatnonzero(starts[1:] == ends[:-1])
    starts = np.delete(starts, merge_indices + 1)
    ends = np.delete(ends, merge_indices)
    meets_min_length = ends - starts >= min_bytes
    return batch.spans(starts[meets_min_length], ends[meets_min_length])
